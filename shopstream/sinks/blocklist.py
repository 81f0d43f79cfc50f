"""The persistent blocklist of suspicious IPs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopstream.operators.joins import prune_lookup
from shopstream.sinks.versioned import Version, VersionedTable

# The rule recorded for IPs imported from another list rather than detected here.
IMPORTED = "imported"


class Blocklist(VersionedTable):
    """A set of blocked IPs: one row per non-null `ip`, with the `rule` that first flagged it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "ip string, rule string")

    def add(self, ips: DataFrame, rule: str) -> None:
        """Insert the `ips` that are not already listed. If there are none, the current version is unchanged."""
        candidates = ips.select("ip").dropna().distinct()

        def insert_ips(base: Version) -> None:
            new_ips = candidates.join(
                prune_lookup(self._scan(base.folders), candidates, ["ip"]),
                "ip",
                "left_anti",
            )
            folder = self._write(new_ips.withColumn("rule", lit(rule)))
            if not base.folders or not self._scan([folder]).isEmpty():
                self._publish(base, [*self._merged_if_many(base.folders), folder], None)

        self._change(insert_ips)

    def remove(self, ips: DataFrame) -> None:
        """Remove `ips` from the blocklist. If none are listed, the current version is unchanged."""

        def delete_ips(base: Version) -> None:
            existing_ips = self._scan(base.folders)
            if not existing_ips.join(ips, "ip", "left_semi").isEmpty():
                self._publish(
                    base, [self._write(existing_ips.join(ips, "ip", "left_anti"))], None
                )

        self._change(delete_ips)

    def expose(self, name: str) -> None:
        """Register the blocklist as the catalog view `name`, for jobs and SQL queries that read by name.

        The view name is stored with the blocklist, so any job that later modifies it also refreshes the view.
        """
        self._point_at(name, self.latest())
        table = self.spark.catalog.getTable(name)
        self._files.make_folder(
            f"{self.path}/views/{'.'.join([table.catalog, *table.namespace, table.name])}"
        )
        self._refresh_views()

    def _change(self, apply_update: Callable[[Version], None]) -> None:
        """Apply an update, retrying on commit conflicts because batch and streaming jobs share the blocklist."""
        while True:
            base = self.latest()
            try:
                apply_update(base)
                return self._refresh_views()
            except FileExistsError:
                if self.latest() == base:
                    raise

    def _refresh_views(self) -> None:
        """Point the views that exist in this catalog at the latest version, repeating after a concurrent commit."""
        names = list(
            filter(
                self.spark.catalog.tableExists,
                self._files.names_in(f"{self.path}/views"),
            )
        )
        applied = None
        while names and (latest := self.latest()) != applied:
            for name in names:
                self._point_at(name, latest)
            applied = latest

    def _point_at(self, name: str, version: Version) -> None:
        data_path = self._files.qualified(f"{self.path}/data").replace("`", "``")
        folders = ",".join(version.folders)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT ip, rule FROM parquet.`{data_path}/{{{folders}}}`"
        )

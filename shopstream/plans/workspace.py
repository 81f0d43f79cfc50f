"""Per-run output locations for a plan's jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopstream.jobs.fraud import import_blocklist
from shopstream.scratch import create_scratch_folder
from shopstream.sinks.blocklist import IMPORTED, Blocklist
from shopstream.sinks.catalog import register_table
from shopstream.sources.shop import TABLE_SCHEMAS, Shop


class Workspace(Shop):
    """The shop's tables, together with a scratch folder and a catalog database for one run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self._root = create_scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return a path in the run's scratch folder."""
        return f"{self._root}/{name}"

    def table(self, name: str) -> str:
        """Return a qualified table name that is unique to this run."""
        return f"{self.database}.{name}"

    def cataloged(self, table: str) -> str:
        """Register one of the shop's tables in the catalog and return its qualified name."""
        register_table(
            self._spark,
            self.table(table),
            self.location(table),
            TABLE_SCHEMAS[table],
            "parquet",
        )
        return self.table(table)

    @cached_property
    def blocklist(self) -> str:
        """The path of a blocklist seeded with the shop's blocked IPs."""
        import_blocklist(
            self._spark, self.location("blocked_ips"), self.path("blocklist")
        )
        return self.path("blocklist")

    def stored_ips(self) -> DataFrame:
        """Return the blocklisted IPs, with `is_new` marking those added by this run."""
        return (
            Blocklist(self._spark, self.blocklist)
            .read()
            .select("ip", (col("rule") != IMPORTED).alias("is_new"))
        )

    @cached_property
    def database(self) -> str:
        """The name of the run's database, which is created on first access."""
        name = self._root.rpartition("/")[2]
        sql_args = {"name": name, "path": self.path("catalog")}
        self._spark.sql(
            "CREATE DATABASE IDENTIFIER(:name) LOCATION :path", args=sql_args
        )
        return name

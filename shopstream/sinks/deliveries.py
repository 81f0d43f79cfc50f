"""Files under the literal paths that a delivery service's consumers read, such as `views_2020/12/30/00`.

Spark can only write folders named `column=value`. So a run writes everything to a folder of its own, records
that folder, and only then moves each finished file to its place. If it stops before the record, nothing has
been published; if it stops after, the next run moves the rest.
"""

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id, translate

from shopstream.sinks.files import partitioned_writer, write_json, write_quoted_csv
from shopstream.sinks.versioned import VersionedStore

# Concurrent writers let a task keep one file open per hour, avoiding a sort by hour and the resulting spill.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

_PUBLISHED_UNTIL = "published_until"

# Shuffle only to avoid small files. The limit is a per-folder allowance plus one file per `_RECORDS_PER_FILE` records.
_FILES_PER_FOLDER = 2
_RECORDS_PER_FILE = 10_000


class DeliveryPublisher(VersionedStore):
    """Publishes files under `root` and records each run in the hidden `_runs` folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root.rstrip("/")
        super().__init__(spark, f"{self._root}/_runs")

    def resume(self) -> datetime | None:
        """Move any remaining staged files from the last committed run and return its run time, if any."""
        version = self.latest()
        for staging_path in map(self._data_path, version.folders):
            for partition in self._files.folders_like(f"{staging_path}/path=*"):
                path = (
                    f"{self._root}/{partition.removeprefix('path=').replace('-', '/')}"
                )
                for name in self._files.names_in(f"{staging_path}/{partition}"):
                    target = path if path.endswith(".csv") else f"{path}/{name}"
                    self._files.move(f"{staging_path}/{partition}/{name}", target)
        published_until = version.progress.get(_PUBLISHED_UNTIL)
        return datetime.fromisoformat(published_until) if published_until else None

    def publish(
        self,
        run_time: datetime,
        records: Mapping[str, DataFrame],
        exports: DataFrame | None,
    ) -> None:
        """Append `records` as JSON to each row's `path` folder, and write `exports` as CSV to each row's `path` file."""
        run_id = uuid.uuid4().hex
        folders = [f"{run_id}-{name}" for name in records]
        for folder, df in zip(folders, records.values(), strict=True):
            write_json(_folder_writer(df), self._data_path(folder), "error")
        if exports is not None:
            folders.append(f"{run_id}-exports")
            # Consumers expect one file per hour, so each hour is written by a single task.
            writer = (
                exports.withColumn("path", _flattened_path())
                .repartition("path")
                .write.option("maxRecordsPerFile", 0)
            )
            write_quoted_csv(
                writer.partitionBy("path"), self._data_path(folders[-1]), "error"
            )
        self._publish(self.latest(), folders, {_PUBLISHED_UNTIL: run_time.isoformat()})
        self.resume()


def _folder_writer(records: DataFrame) -> DataFrameWriter:
    """Return a writer partitioned by `path`, rebalancing only if it would produce too many small files."""
    rows_per_file = records.groupBy(spark_partition_id(), "path").count()
    num_files, num_folders, num_rows = rows_per_file.agg(
        count("*"), count_distinct("path"), F.sum("count")
    ).first()
    flattened_df = records.withColumn("path", _flattened_path())
    needs_rebalance = (
        num_files
        > _FILES_PER_FOLDER * num_folders + (num_rows or 0) // _RECORDS_PER_FILE
    )
    return (
        partitioned_writer(flattened_df, ["path"])
        if needs_rebalance
        else flattened_df.write.partitionBy("path")
    )


def _flattened_path() -> Column:
    return translate("path", "/", "-")

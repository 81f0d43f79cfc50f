"""Scratch space in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shopstream.filesystem import FileSystem
from shopstream.session import is_single_machine


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a single machine may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_single_machine(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopstream-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that exists for the lifetime of the application."""
    parent = get_shared_folder(spark)
    return FileSystem(spark, parent).make_temporary_folder(parent)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in shared storage and read them back, so they are computed only once.

    Like a checkpoint, this truncates the lineage and survives executor loss. Unlike one, it allows
    downstream column pruning and gives the optimizer accurate size statistics.
    """
    return _read_materialized(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession)
    )


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so downstream joins and aggregations on it do not shuffle them."""
    spark = rows.sparkSession
    folder = create_scratch_folder(rows.sparkSession)
    name = folder.rpartition("/")[2]
    path = FileSystem(spark, folder).qualified(f"{folder}/rows")
    rows.write.bucketBy(num_buckets, key).saveAsTable(name, format="parquet", path=path)
    try:
        return spark.table(name)
    finally:
        # Bucketing requires a catalog table. It is external, so the files and the DataFrame stay valid after the drop.
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and clean up on exit, so long-running streams do not accumulate scratch files.

    The result is bound to `spark` because a stateful stream's session has adaptive query execution disabled.
    """
    parent = get_shared_folder(spark)
    with FileSystem(spark, parent).short_lived_folder(parent) as folder:
        yield _read_materialized(spark, rows, folder)


def _read_materialized(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")

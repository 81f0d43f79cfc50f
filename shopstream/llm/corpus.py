"""Reader for a text corpus folder that stores each table as `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` table, including any extra columns."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")

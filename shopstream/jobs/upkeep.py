"""Maintenance jobs for versioned tables."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.sinks.versioned import open_table


def show_table(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest snapshot of a versioned table, such as the blocklist or a streaming job's output."""
    return open_table(spark, path).read()


def list_unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data folders that a versioned table no longer references, for a retention policy to expire.

    Do not delete recent folders: a reader may still use an older version, and a write may be in progress.
    """
    return open_table(spark, path).unused_folders()

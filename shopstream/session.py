"""Spark session setup for the CLI.

The library itself runs on any session: it does not depend on the session's time zone or ANSI mode,
and it does not modify the session's configuration.
"""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state scales with the last day's traffic, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each application runs a single job, so its streams can share Spark's codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Spark's defaults assume remote storage, where opening and listing files is slow.
SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single process)."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session, including its temporary views, and apply `settings` to the clone only."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def build_session(
    app_name: str = "shopstream", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying defaults only for keys not set by the cluster or `settings`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    defaults = (
        DEFAULTS | SINGLE_MACHINE_DEFAULTS if is_single_machine(spark) else DEFAULTS
    )
    for key, value in defaults.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark

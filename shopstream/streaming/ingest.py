"""Streaming ingestion of log files into the JSON landing zone."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.clock import HOUR_COLUMNS, hour_parts
from shopstream.schemas import EVENT_FIELDS, LOG_FILES, Source
from shopstream.sinks.files import JSON_OPTIONS
from shopstream.sources.datasets import stream_dataset
from shopstream.sources.logs import parse_log_files
from shopstream.streaming.batches import start


def ingest_logs(
    spark: SparkSession,
    source: Source,
    logs: str,
    landed: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Parse incoming `views` or `reviews` logs and write them as JSON, partitioned by arrival hour."""
    events = parse_log_files(
        stream_dataset(spark, logs, LOG_FILES), EVENT_FIELDS[source]
    )
    writer = events.withColumns(hour_parts("arrived_at")).writeStream.partitionBy(
        *HOUR_COLUMNS
    )
    return start(
        writer.format("json").options(**JSON_OPTIONS, path=landed), checkpoint, every
    )

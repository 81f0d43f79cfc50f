"""Read a dataset by location, in batch or streaming mode."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shopstream.filesystem import FileSystem
from shopstream.functions.clock import HOUR_COLUMNS
from shopstream.schemas import EVENTS
from shopstream.sinks.versioned import read_current
from shopstream.sources.landing import load_landed, with_folder_arrival

LOCATION_HELP = """\
The location of an input takes one of these forms:
  NAME, DATABASE.NAME   a table or view of the catalog
  PATH, parquet:PATH    Parquet files; a bare path must contain a slash
  json:PATH             JSON lines, such as landed events in either layout; the path may be a glob
  text:PATH             whole text files, such as logs, one row each
  versioned:PATH        a table that this library keeps, such as the blocklist
"""

# When set, streams process a backlog at most this many files per micro-batch, oldest first.
FILES_PER_BATCH_SETTING = "spark.shopstream.filesPerBatch"

_FORMATS = ("parquet", "json", "text", "versioned")


def read_dataset(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a dataset and select the columns in `schema`."""
    return read_partitioned(spark, location, schema).select(*schema.names)


def read_partitioned(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a dataset like `read_dataset`, but keep the partition columns to allow partition pruning."""
    source_format, path = _parse_location(location)
    if source_format == "versioned":
        return read_current(spark, path)
    return _load(spark, spark.read, source_format, path, schema)


def stream_dataset(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Stream a dataset's existing and new rows. Files must be fully written when they become visible."""
    source_format, path = _parse_location(location)
    if source_format == "versioned":
        raise ValueError(f"a versioned table cannot be read as a stream: {location}")
    if source_format != "catalog" and FileSystem(spark, path).is_file(path):
        # The streaming file source only accepts folders and globs, so convert the file path to a matching glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream
    if files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, None):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load(spark, reader, source_format, path, schema).select(*schema.names)


def _parse_location(location: str) -> tuple[str, str]:
    source_format, _, path = location.partition(":")
    if path and source_format in _FORMATS:
        return source_format, path
    return ("parquet" if "/" in location else "catalog"), location


def _load(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    source_format: str,
    path: str,
    schema: StructType,
) -> DataFrame:
    if source_format == "catalog":
        table = reader.table(path)
        return (
            with_folder_arrival(table)
            if {"arrived_at", *HOUR_COLUMNS} <= set(table.columns)
            else table
        )
    if source_format == "text":
        return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_modification_time").alias("arrived_at"),
            col("value").alias("file_text"),
        )
    for source, event_schema in EVENTS.items():
        if source_format == "json" and schema == event_schema:
            return load_landed(spark, reader.schema(schema), path, source)
    return reader.schema(schema).format(source_format).load(path)

"""Writers for the file formats that jobs publish, with matching readers that round-trip the values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import translate
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from shopstream.functions.clock import HOUR_COLUMNS
from shopstream.schemas import LOG_HEADINGS

# The JSON writer's default timestamp format would truncate microseconds to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# Ingestion reads each log file whole, so exported logs are split into files of at most this many lines.
LINES_PER_LOG_FILE = 100_000

_VERBATIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "lineSep": "\n",
}
_QUOTED_CSV_OPTIONS = {**_VERBATIM_OPTIONS, "escape": '"', "multiLine": "true"}

# Quoting cannot be disabled, so set quote, escape and comment to a character that never appears in values.
_UNQUOTED_CSV_OPTIONS = {
    **_VERBATIM_OPTIONS,
    "header": "true",
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
}


def with_hour_columns(schema: StructType) -> StructType:
    """Return `schema` with the hourly partition columns appended."""
    return StructType(
        [*schema, *(StructField(name, IntegerType()) for name in HOUR_COLUMNS)]
    )


def partitioned_writer(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """Return a writer that produces few, evenly sized files per partition, splitting skewed partitions across tasks."""
    return (
        df.hint("rebalance", *columns)
        .write.partitionBy(*columns)
        .option("partitionOverwriteMode", "static")
    )


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet from `paths`, or return an empty DataFrame if there are no paths."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def write_json(writer: DataFrameWriter, path: str, mode: str) -> None:
    """Write JSON Lines with microsecond-precision timestamps."""
    writer.options(**JSON_OPTIONS).mode(mode).json(path)


def write_quoted_csv(writer: DataFrameWriter, path: str, mode: str) -> None:
    """Write headerless CSV, preserving commas, quotes, spaces and line breaks in values."""
    writer.options(**_QUOTED_CSV_OPTIONS).mode(mode).csv(path)


def read_quoted_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read the output of `write_quoted_csv`. Empty strings are read as null."""
    return spark.read.schema(schema).options(**_QUOTED_CSV_OPTIONS).csv(paths)


def write_hourly_csv(df: DataFrame, path: str) -> None:
    """Write headerless CSV, overwriting only the hourly partitions present in `df`."""
    writer = partitioned_writer(df, HOUR_COLUMNS).option(
        "partitionOverwriteMode", "dynamic"
    )
    write_quoted_csv(writer, path, "overwrite")


def read_hourly_csv(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read the output of `write_hourly_csv`, including its partition columns. Empty strings are read as null."""
    schema = StructType([StructField(name, StringType()) for name in fields])
    return read_quoted_csv(spark, path, with_hour_columns(schema))


def write_event_logs(events: DataFrame, fields: Sequence[str], path: str) -> None:
    """Overwrite `path` with logs in the ingestion format: tab-separated, with a header.

    The format has no quoting, so within a field tabs become spaces and line breaks are removed.
    """
    columns = [
        translate(name, "\t\n\r", " ").alias(LOG_HEADINGS.get(name, name))
        for name in fields
    ]
    writer = events.select(*columns).write.options(
        **_UNQUOTED_CSV_OPTIONS, maxRecordsPerFile=LINES_PER_LOG_FILE
    )
    writer.mode("overwrite").csv(path, sep="\t")


def write_unquoted_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with unquoted CSV with a header. Commas and line breaks in values become spaces."""
    columns = [translate(name, ",\n\r", "   ").alias(name) for name in df.columns]
    df.select(*columns).write.options(**_UNQUOTED_CSV_OPTIONS).mode("overwrite").csv(
        path
    )


def read_unquoted_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_unquoted_csv`. Empty fields are read as empty strings."""
    return (
        spark.read.schema(schema).options(**_UNQUOTED_CSV_OPTIONS).csv(path).fillna("")
    )

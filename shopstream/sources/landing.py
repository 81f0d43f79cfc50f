"""Readers for landed events, stored as JSON Lines partitioned by UTC arrival hour.

Jobs write to `<root>/year=2020/month=12/day=21/hour=0`. A delivery service writes records without `arrived_at` to
`<root>/views_2020/12/21/00`. Every job can read either layout, but each layout needs its own root.
"""

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    substring,
    substring_index,
)
from pyspark.sql.streaming import DataStreamReader

from shopstream.filesystem import FileSystem
from shopstream.functions.clock import HOUR_COLUMNS, partition_hour
from shopstream.schemas import EVENTS, Source
from shopstream.sinks.files import with_hour_columns

# Hourly partition path in the delivery layout, following the source name prefix.
DELIVERY_FORMAT = "%Y/%m/%d/%H"
_YEAR_GLOB = "[0-9]" * 4
_DELIVERY_GLOB = _YEAR_GLOB + "/[0-9][0-9]" * 3
_DIGITS_OR_GLOB = r"[0-9*?,{}\[\]-]+"
_DELIVERY_SUBPATH_PATTERN = (
    rf"{_DIGITS_OR_GLOB}((/{_DIGITS_OR_GLOB}){{0,3}}/?|(/{_DIGITS_OR_GLOB}){{3}}/[^/]+)"
)


def is_streaming_output(spark: SparkSession, root: str) -> bool:
    """Whether a stream lands under `root`. Its log of committed files then decides what Spark reads there."""
    return FileSystem(spark, root).exists(f"{root}/_spark_metadata")


def delivered_years(spark: SparkSession, root: str, source: Source) -> list[str]:
    """List the names of the delivery service's year folders under `root`, such as `views_2020`."""
    return FileSystem(spark, root).folders_like(f"{root}/{source}_{_YEAR_GLOB}")


def read_landed(spark: SparkSession, root: str, source: Source) -> DataFrame:
    """Read all landed `views` or `reviews`, including their hourly partition columns."""
    return load_landed(
        spark, spark.read.schema(with_hour_columns(EVENTS[source])), root, source
    )


def load_landed(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    source: Source,
) -> DataFrame:
    """Load JSON events with a batch or streaming reader. `path` is a root, or a folder or glob within one."""
    hive_years = FileSystem(spark, path).folders_like(f"{path}/year=*")
    delivery_years = delivered_years(spark, path, source)
    if hive_years and delivery_years:
        raise ValueError(f"{path} holds events in two layouts")
    if not hive_years and re.search(
        rf"(^|/){source}_{_DELIVERY_SUBPATH_PATTERN}$", path
    ):
        return _with_hour_from_path(reader.json(path, recursiveFileLookup=True))
    if not delivery_years:
        return reader.json(path)
    return _with_hour_from_path(
        reader.json(f"{path}/{source}_{_DELIVERY_GLOB}")
    ).filter(isnotnull(partition_hour()))


def with_folder_arrival(events: DataFrame) -> DataFrame:
    """Fill null `arrived_at` values with the end of the partition hour, the latest possible arrival time.

    This ensures an hour is processed only once it has ended, and no arrival time precedes its event time.
    """
    hour_end = partition_hour() + expr("INTERVAL '59:59.999999' MINUTE TO SECOND")
    return events.withColumn("arrived_at", coalesce("arrived_at", hour_end))


def read_landed_month(
    spark: SparkSession, root: str, source: Source, year: int, month: int
) -> DataFrame:
    """Read the events that arrived in one month without listing or scanning other months' partitions."""
    schema = EVENTS[source]
    candidate_paths = (
        f"{root}/year={year}/month={month}",
        f"{root}/{source}_{year:04d}/{month:02d}",
    )
    folders = list(filter(FileSystem(spark, root).exists, candidate_paths))
    if folders and not is_streaming_output(spark, root):
        return _with_hour_from_path(
            spark.read.schema(schema).json(folders, recursiveFileLookup=True)
        ).select(*schema.names)
    in_month = (col("year") == year) & (col("month") == month)
    return read_landed(spark, root, source).filter(in_month).select(*schema.names)


def arrived_between(
    events: DataFrame, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter to `after < arrived_at <= until` and prune hourly partitions. Either bound may be None."""
    if after is not None:
        events = events.filter(col("arrived_at") > after)
    if until is not None:
        events = events.filter(col("arrived_at") <= until)
    if set(HOUR_COLUMNS) <= set(events.columns):
        hour_key = expr("((bigint(year) * 100 + month) * 100 + day) * 100 + hour")
        first_hour, last_hour = (
            _hour_number(bound) if bound else hour_key for bound in (after, until)
        )
        events = events.filter(
            hour_key.between(first_hour, last_hour) | isnull(hour_key)
        )
    return events


def _with_hour_from_path(df: DataFrame) -> DataFrame:
    """Derive the hourly partition columns from the end of each file path, so filters on them prune whole files."""
    hour_path = substring_index(substring_index("_metadata.file_path", "/", -5), "/", 4)
    date_parts = (
        substring(hour_path, -offset, width)
        for offset, width in ((13, 4), (8, 2), (5, 2), (2, 2))
    )
    partition_cols = {
        name: part.try_cast("int")
        for name, part in zip(HOUR_COLUMNS, date_parts, strict=True)
    }
    return with_folder_arrival(df.withColumns(partition_cols))


def _hour_number(timestamp: datetime) -> int:
    return int(timestamp.astimezone(UTC).strftime("%Y%m%d%H"))

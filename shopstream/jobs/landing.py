"""Jobs that audit log files, partition events by arrival hour, and query and archive those partitions."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopstream.filesystem import FileSystem
from shopstream.functions.clock import (
    EPOCH_SECONDS_PATTERN,
    HOUR_COLUMNS,
    partition_hour,
    hour_parts,
    utc_date,
)
from shopstream.operators.quality import (
    find_groups_with_extra_rows,
    flag_duplicate_files,
    reconcile,
)
from shopstream.schemas import EVENT_FIELDS, EVENTS, LOG_FILES, Source
from shopstream.scratch import create_scratch_folder
from shopstream.sinks.catalog import add_partitions, register_table, relocate_table
from shopstream.sinks.files import partitioned_writer, with_hour_columns, write_json
from shopstream.sources.datasets import read_dataset
from shopstream.sources.landing import (
    DELIVERY_FORMAT,
    delivered_years,
    is_streaming_output,
    read_landed,
)
from shopstream.sources.logs import describe_log_files

_HOURLY_TRAFFIC_SQL = """
SELECT make_timestamp(year, month, day, hour, 0, 0, 'UTC') AS arrival_hour,
       count(*) AS view_count,
       count(DISTINCT ip) AS ip_count,
       min(event_time) AS first_event,
       max(event_time) AS last_event
FROM (
    SELECT year, month, day, hour, ip,
           CASE WHEN date_timestamp RLIKE :epoch_text
                THEN timestamp_seconds(try_cast(date_timestamp AS DECIMAL(16, 6))) END AS event_time
    FROM IDENTIFIER(:table)
    WHERE year = :year AND month = :month
)
GROUP BY year, month, day, hour
"""


class CrawlResult(NamedTuple):
    """The tables that a crawl created or updated, and the folders that did not match the partition layout."""

    tables: list[str]
    misfits: list[str]


def audit_logs(spark: SparkSession, source: Source, logs: str) -> DataFrame:
    """Summarize the events and corrupt lines in each `views` or `reviews` log file, and flag duplicate files."""
    return flag_duplicate_files(
        describe_log_files(read_dataset(spark, logs, LOG_FILES), EVENT_FIELDS[source])
    )


def land_events(spark: SparkSession, source: Source, events: str, landed: str) -> None:
    """Append a table of `views` or `reviews` to the hourly JSON partitions, as if it had been ingested."""
    if is_streaming_output(spark, landed):
        raise ValueError(
            f"a stream lands under {landed}, so readers would not see files that are added to it"
        )
    events_df = read_dataset(spark, events, EVENTS[source]).withColumns(
        hour_parts("arrived_at")
    )
    write_json(partitioned_writer(events_df, HOUR_COLUMNS), landed, "append")


def register_landed(
    spark: SparkSession, source: Source, landed: str, table: str
) -> None:
    """Create an external table over the hourly folders if it does not exist, and register new partitions."""
    FileSystem(spark, landed).make_folder(landed)
    _create_external_table(spark, source, landed, table)
    spark.catalog.recoverPartitions(table)
    for year_folder in delivered_years(spark, landed, source):
        _add_hourly_partitions(spark, landed, year_folder, table)


def crawl_deliveries(
    spark: SparkSession, root: str, database: str | None = None
) -> CrawlResult:
    """Register each yearly folder of a delivery service, such as `views_2020`, as an external table of that name.

    Tables are partitioned by `year`, `month`, `day` and `hour`, and no files are modified. Rerunning adds
    new hours and years. Returns the tables and the folders skipped for not matching the layout.
    """
    tables = []
    unmatched_folders = set(FileSystem(spark, root).folders_like(f"{root}/[^_.]*"))
    for source in EVENTS:
        for year_folder in delivered_years(spark, root, source):
            tables.append(f"{database}.{year_folder}" if database else year_folder)
            _create_external_table(spark, source, f"{root}/{year_folder}", tables[-1])
            unmatched_folders.remove(year_folder)
            unmatched_folders.update(
                _add_hourly_partitions(spark, root, year_folder, tables[-1])
            )
    return CrawlResult(tables, sorted(unmatched_folders))


def count_hourly_views(
    spark: SparkSession, table: str, year: int, month: int
) -> DataFrame:
    """Return view count, distinct IPs and event time range per arrival hour, scanning only the given month."""
    return spark.sql(
        _HOURLY_TRAFFIC_SQL,
        args={
            "table": table,
            "year": year,
            "month": month,
            "epoch_text": EPOCH_SECONDS_PATTERN,
        },
    )


def archive_landed(
    spark: SparkSession,
    source: Source,
    landed: str,
    archive: str,
    since: datetime | None = None,
) -> DataFrame:
    """Compact the small JSON files of landed events into Parquet, partitioned by arrival date.

    Any job can read the archive instead of the JSON and benefit from column pruning. If `since` is given,
    processing starts at that date. Returns a per-day reconciliation of the archive against the JSON, which
    is left for a retention policy to expire. An archived partition is overwritten only if the JSON still
    contains all of its rows, so a day whose JSON has partly expired is left unchanged.
    """
    landed_df = read_landed(spark, landed, source).withColumn(
        "arrival_date", utc_date(partition_hour())
    )
    date_filter = (
        lit(True) if since is None else col("arrival_date") >= utc_date(lit(since))
    )
    source_df = landed_df.drop(*HOUR_COLUMNS).filter(date_filter)

    def read_archive() -> DataFrame:
        return spark.read.schema(source_df.schema).parquet(archive).filter(date_filter)

    complete_df = source_df
    if FileSystem(spark, archive).exists(archive):
        incomplete_dates = [
            day
            for (day,) in find_groups_with_extra_rows(
                read_archive(), source_df, ["arrival_date"]
            ).collect()
        ]
        complete_df = source_df.filter(~col("arrival_date").isin(incomplete_dates))
    writer = partitioned_writer(complete_df, ["arrival_date"]).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(archive, compression="zstd")
    return reconcile(source_df, read_archive(), ["arrival_date"])


def _create_external_table(
    spark: SparkSession, source: Source, location: str, table: str
) -> None:
    """Create an external table partitioned by hour if it does not exist. No partitions are registered."""
    if not spark.catalog.tableExists(table):
        # Creating the table directly over streaming output would lose its schema and partitions.
        register_table(
            spark,
            table,
            create_scratch_folder(spark),
            with_hour_columns(EVENTS[source]),
            "json",
            HOUR_COLUMNS,
        )
        relocate_table(spark, table, location)


def _add_hourly_partitions(
    spark: SparkSession, root: str, year_folder: str, table: str
) -> list[str]:
    """Register the hourly partitions under a folder like `views_2020`, and return subfolders that do not match."""
    fs = FileSystem(spark, root)
    root, folders, unmatched_folders = fs.qualified(root), [year_folder], []
    for depth in range(2, len(HOUR_COLUMNS) + 1):
        subfolders = [
            f"{folder}/{name}"
            for folder in folders
            for name in fs.folders_like(f"{root}/{folder}/*")
        ]
        folders = [
            folder for folder in subfolders if _is_valid_partition_folder(folder, depth)
        ]
        unmatched_folders += set(subfolders).difference(folders)
    unmatched_folders += [
        f"{folder}/{name}"
        for folder in folders
        for name in fs.folders_like(f"{root}/{folder}/*")
    ]
    add_partitions(
        spark,
        table,
        HOUR_COLUMNS,
        {_parse_partition_values(folder): f"{root}/{folder}" for folder in folders},
    )
    return unmatched_folders


def _is_valid_partition_folder(folder: str, depth: int) -> bool:
    """Return whether a folder `depth` levels below the root names a valid, zero-padded month, day or hour."""
    date_format = "/".join(DELIVERY_FORMAT.split("/")[:depth])
    date_path = folder.partition("_")[2]
    try:
        return (
            datetime.strptime(date_path, date_format).strftime(date_format) == date_path
        )
    except ValueError:
        return False


def _parse_partition_values(folder: str) -> tuple[int, ...]:
    return tuple(map(int, folder.partition("_")[2].split("/")))

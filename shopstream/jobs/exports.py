"""Jobs that export events to downstream systems."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import rand, timestamp_seconds

from shopstream.functions.clock import format_hour_path, hour_parts
from shopstream.operators.events import filter_complete_hours
from shopstream.schemas import EVENT_FIELDS, EVENTS, VIEW_FIELDS, VIEWS, Source
from shopstream.session import session_with
from shopstream.sinks.deliveries import UNSORTED_WRITES, DeliveryPublisher
from shopstream.sinks.files import write_event_logs, write_hourly_csv, write_json
from shopstream.sources.datasets import read_dataset, read_partitioned
from shopstream.sources.landing import arrived_between


def export_hourly_views(
    spark: SparkSession,
    views: str,
    output: str,
    run_time: datetime,
    since: datetime | None = None,
    arrived_after: datetime | None = None,
) -> None:
    """Export views as CSV, with one partition per event-time hour that is complete at `run_time`.

    `since` sets the first hour to export. `arrived_after`, typically the previous run time, limits the export
    to hours that have ended or received new views since then. Each exported partition is overwritten with all
    of its views, regardless of arrival time. Other partitions are unchanged.
    """
    export_df = filter_complete_hours(
        read_dataset(spark, views, VIEWS), run_time, since, arrived_after
    )
    partition_cols = hour_parts(timestamp_seconds("second"))
    write_hourly_csv(
        export_df.withColumns(partition_cols).select(*VIEW_FIELDS, *partition_cols),
        output,
    )


def publish_deliveries(
    spark: SparkSession,
    views: str,
    reviews: str,
    root: str,
    run_time: datetime,
    without_csv: bool = False,
) -> None:
    """Incrementally publish events up to `run_time` to the paths that existing consumers read under `root`.

    Events that arrived since the last run are appended as JSON to `views_yyyy/MM/dd/HH` and `reviews_yyyy/MM/dd/HH`.
    Each event-time hour that has ended or received new views is written as a single file, `yyyy/MM/dd/HH.csv`.
    All events arriving by `run_time` must already have landed. The job is idempotent: repeated or interrupted
    runs neither lose nor duplicate records.
    """
    spark = session_with(spark, UNSORTED_WRITES)
    publisher = DeliveryPublisher(spark, root)
    last_run_time = publisher.resume()
    if last_run_time is not None and last_run_time >= run_time:
        return

    locations = {"views": views, "reviews": reviews}
    records_by_source = {}
    for source, location in locations.items():
        new_events_df = arrived_between(
            read_partitioned(spark, location, EVENTS[source]), last_run_time, run_time
        )
        path_col = format_hour_path(f"{source}_").alias("path")
        records_by_source[source] = new_events_df.withColumns(
            hour_parts("arrived_at")
        ).select(*EVENT_FIELDS[source], path_col)
    csv_df = None
    if not without_csv:
        views_df = arrived_between(
            read_partitioned(spark, views, VIEWS), None, run_time
        )
        export_df = filter_complete_hours(
            views_df, run_time, None, last_run_time
        ).withColumns(hour_parts(timestamp_seconds("second")))
        csv_df = export_df.select(
            *VIEW_FIELDS, format_hour_path("", ".csv").alias("path")
        )
    publisher.publish(run_time, records_by_source, csv_df)


def export_logs(spark: SparkSession, source: Source, events: str, output: str) -> None:
    """Export landed `views` or `reviews` as TSV logs with headers, which ingestion can replay."""
    write_event_logs(
        read_dataset(spark, events, EVENTS[source]), EVENT_FIELDS[source], output
    )


def spread_events(
    spark: SparkSession, source: Source, events: str, output: str, shards: int = 16
) -> None:
    """Write `views` or `reviews` as JSON to evenly sized partitions, numbered from `shard=0`.

    Shards are assigned at random, so even identical rows are distributed evenly. No shuffle is required.
    """
    sharded_df = read_dataset(spark, events, EVENTS[source]).withColumn(
        "shard", (rand(seed=0) * shards).cast("int")
    )
    write_json(
        sharded_df.write.partitionBy("shard").option(
            "partitionOverwriteMode", "static"
        ),
        output,
        "overwrite",
    )

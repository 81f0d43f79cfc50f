"""Jobs that detect suspicious IPs, maintain the blocklist and filter out events from blocked IPs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, unix_seconds

from shopstream.functions.clock import SECONDS_PER, Unit, floor_to_multiple, utc_hour
from shopstream.operators import detection, sketches
from shopstream.operators.detection import VIEW_LIMIT, Rule
from shopstream.operators.events import (
    clean,
    mark_blocked,
    where_ip_not_in,
    filter_non_null_ip,
)
from shopstream.operators.joins import lookup_join
from shopstream.schemas import EVENTS, IPS, REVIEWS, VIEWS, Source
from shopstream.scratch import materialize
from shopstream.sinks.blocklist import IMPORTED, Blocklist
from shopstream.sinks.files import write_json
from shopstream.sinks.versioned import PartitionedTable
from shopstream.sources.datasets import read_dataset
from shopstream.sources.landing import read_landed_month


class FilterCounts(NamedTuple):
    """Input, blocklist and output row counts for one run of `append_filtered_events`."""

    rows_read: int
    blocked_count: int
    rows_written: int


def import_blocklist(
    spark: SparkSession, ips: str, blocklist: str, table: str | None = None
) -> None:
    """Add IPs from an external list to the blocklist, optionally registering it in the catalog as `table`."""
    _update_blocklist(spark, read_dataset(spark, ips, IPS), IMPORTED, blocklist, table)


def detect_ips(
    spark: SparkSession,
    landed: str,
    blocklist: str,
    year: int,
    month: int,
    rule: Rule = "hourly",
    threshold: int = VIEW_LIMIT,
    table: str | None = None,
) -> None:
    """Add suspicious IPs from a month of landed views to the blocklist, optionally registering it as `table`."""
    views_df = read_landed_month(spark, landed, "views", year, month)
    _update_blocklist(
        spark,
        detection.find_suspicious_ips(views_df, rule, threshold),
        rule,
        blocklist,
        table,
    )


def list_bursts(
    spark: SparkSession, views: str, unit: Unit = "second", threshold: int = VIEW_LIMIT
) -> DataFrame:
    """List each second, minute, hour or day in which an IP exceeded `threshold` views, largest burst first."""
    return detection.rank_bursts(read_dataset(spark, views, VIEWS), unit, threshold)


def filter_events(
    spark: SparkSession, source: Source, events: str, blocked: str, output: str
) -> None:
    """Overwrite a JSON directory with the `views` or `reviews` whose IP is not blocked."""
    filtered_df = where_ip_not_in(
        read_dataset(spark, events, EVENTS[source]), read_dataset(spark, blocked, IPS)
    )
    write_json(filtered_df.write, output, "overwrite")


def append_filtered_events(
    spark: SparkSession, source: Source, events: str, blocked: str, output: str
) -> FilterCounts:
    """Append the `views` or `reviews` whose IP is not blocked to a JSON directory, and return row counts."""
    events_df = read_dataset(spark, events, EVENTS[source])
    blocked_df = read_dataset(spark, blocked, IPS)
    input_metrics = Observation()
    output_metrics = Observation()
    count_expr = count("*").alias("rows")
    filtered_df = where_ip_not_in(
        events_df.observe(input_metrics, count_expr), blocked_df, like=events_df
    )
    write_json(filtered_df.observe(output_metrics, count_expr).write, output, "append")
    # If the output is empty, Spark may have optimized away the scan, so count the input separately.
    rows_read = (
        input_metrics.get["rows"] if output_metrics.get["rows"] else events_df.count()
    )
    return FilterCounts(rows_read, blocked_df.count(), output_metrics.get["rows"])


def detect_and_filter(
    spark: SparkSession,
    views: str,
    reviews: str,
    blocklist: str,
    filtered_views: str,
    filtered_reviews: str,
    rule: Rule = "burst",
    threshold: int = VIEW_LIMIT,
) -> None:
    """Add suspicious IPs from the views to the blocklist, then use it to rebuild both filtered JSON outputs.

    Each stage is idempotent, so an interrupted run can safely be retried.
    """
    views_df = read_dataset(spark, views, VIEWS)
    blocklist_store = Blocklist(spark, blocklist)
    blocklist_store.add(detection.find_suspicious_ips(views_df, rule, threshold), rule)
    blocked_df = blocklist_store.read()
    write_json(clean(views_df, blocked_df).write, filtered_views, "overwrite")
    write_json(
        clean(read_dataset(spark, reviews, REVIEWS), blocked_df).write,
        filtered_reviews,
        "overwrite",
    )


def publish_clean_views(
    spark: SparkSession, views: str, blocked: str, store: str
) -> None:
    """Overwrite the published views table with clean views, partitioned by arrival hour."""
    _view_store(spark, store).replace(
        clean(read_dataset(spark, views, VIEWS), read_dataset(spark, blocked, IPS))
    )


def purge_views(
    spark: SparkSession, store: str, blocklist: str, threshold: int = VIEW_LIMIT
) -> DataFrame:
    """Block IPs with traffic bursts in the published views table, then delete all its views from blocked IPs.

    Only affected hourly partitions are rewritten, and they are committed atomically as one table version.
    Returns the row counts per hour: `rows_before`, `rows_deleted` and `rows_after`.
    """
    views_table = _view_store(spark, store)
    blocklist_store = Blocklist(spark, blocklist)
    views_df = views_table.read()
    blocklist_store.add(
        detection.find_suspicious_ips(views_df, "burst", threshold), "burst"
    )
    blocked_df = blocklist_store.read()

    hourly_counts_df = materialize(
        mark_blocked(views_df.select("ip", "arrived_at"), blocked_df)
        .groupBy(_arrival_hour())
        .agg(
            count("*").alias("rows_before"),
            count_if("is_blocked").alias("rows_deleted"),
        )
    )
    affected_hours_df = hourly_counts_df.filter(col("rows_deleted") > 0).select(
        col("arrival_hour").alias("arrived_at")
    )
    if affected_partitions := views_table.partitions_of(affected_hours_df):
        views_table.replace(
            clean(views_table.read(affected_partitions), blocked_df),
            affected_partitions,
        )
    return hourly_counts_df.join(
        _count_rows_per_hour(views_table.read(), "rows_after"), "arrival_hour", "left"
    ).fillna(0)


def release_ips(
    spark: SparkSession, ips: str, views: str, store: str, blocklist: str
) -> DataFrame:
    """Unblock `ips` and backfill their previously filtered `views` into the published views table.

    Only affected hourly partitions are rewritten. The IPs are removed from the blocklist last, so an interrupted
    run can be retried without creating duplicates. Returns the restored and final row counts per hour.
    """
    views_table = _view_store(spark, store)
    blocklist_store = Blocklist(spark, blocklist)
    unblocked_ips_df = materialize(
        blocklist_store.read()
        .select("ip")
        .join(read_dataset(spark, ips, IPS), "ip", "left_semi")
    )
    backfill_df = materialize(
        lookup_join(
            read_dataset(spark, views, VIEWS), unblocked_ips_df, "ip", "left_semi"
        )
    )
    if affected_partitions := views_table.partitions_of(backfill_df):
        views_table.replace(
            clean(views_table.read(affected_partitions), unblocked_ips_df).unionByName(
                backfill_df
            ),
            affected_partitions,
        )
    blocklist_store.remove(unblocked_ips_df)

    restored_counts_df = _count_rows_per_hour(backfill_df, "rows_restored")
    return restored_counts_df.join(
        _count_rows_per_hour(views_table.read(), "rows_after"), "arrival_hour", "right"
    ).fillna(0)


def summarize_blocklist(spark: SparkSession, blocked: str, summary: str) -> None:
    """Write a Bloom filter of the blocked IPs as ORC, for jobs that cannot afford to read the full blocklist."""
    sketches.build_bloom_filter(read_dataset(spark, blocked, IPS)).hint(
        "rebalance"
    ).write.mode("overwrite").orc(summary)


def screen_traffic(spark: SparkSession, views: str, summary: str) -> DataFrame:
    """Count views per IP and flag IPs that match the stored Bloom filter as `maybe_blocked`."""
    ip_counts_df = (
        filter_non_null_ip(read_dataset(spark, views, VIEWS))
        .groupBy("ip")
        .agg(count("*").alias("view_count"))
    )
    return sketches.probe_bloom_filter(
        ip_counts_df, spark.read.schema(sketches.BLOOM_COLUMNS).orc(summary)
    )


def _update_blocklist(
    spark: SparkSession, ips: DataFrame, rule: str, blocklist: str, table: str | None
) -> None:
    blocklist_store = Blocklist(spark, blocklist)
    blocklist_store.add(ips, rule)
    if table:
        blocklist_store.expose(table)


def _view_store(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        VIEWS.toDDL(),
        floor_to_multiple(unix_seconds("arrived_at"), SECONDS_PER["hour"]),
    )


def _arrival_hour() -> Column:
    return utc_hour("arrived_at").alias("arrival_hour")


def _count_rows_per_hour(views: DataFrame, name: str) -> DataFrame:
    return views.groupBy(_arrival_hour()).agg(count("*").alias(name))

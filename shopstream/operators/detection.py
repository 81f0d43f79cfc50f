"""Fraud detection rules: an IP is suspicious if it makes more than five views per second.

Each rule implements one interpretation of that definition. All of them start by counting views
per IP and time bucket, so even the busiest IP is partially aggregated before any shuffle.
Duplicate rows are counted, since fast clients naturally produce identical rows.
"""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from shopstream.functions import clock
from shopstream.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER,
    Unit,
    floor_to_multiple,
)
from shopstream.functions.fields import is_ipv4, subnet
from shopstream.operators.events import filter_non_null_ip, with_event_time
from shopstream.operators.joins import lookup_join
from shopstream.scratch import materialize

# An IP is suspicious if it exceeds this many views within a rule's time unit.
VIEW_LIMIT = 5

Rule = Literal["hourly", "burst", "active_seconds", "span", "sliding"]
RULES = get_args(Rule)
CANDIDATE_THRESHOLDS = (2, 5, 10, 20, 50, 100)

# Sliding windows are partitioned by IP and by time slices of this many seconds.
_SLICE_SECONDS = 10


def find_suspicious_ips(
    views: DataFrame, rule: Rule = "burst", threshold: int = VIEW_LIMIT
) -> DataFrame:
    """Return the distinct, non-null IPs flagged by `rule`, which must be one of `RULES`."""
    detectors = {
        "hourly": crowded_hours,
        "burst": bursts,
        "active_seconds": fast_while_active,
        "span": fast_over_span,
        "sliding": sliding_bursts,
    }
    if rule not in detectors:
        raise ValueError(f"unknown rule {rule!r}; choose one of {', '.join(RULES)}")
    return (
        detectors[rule](filter_non_null_ip(views), threshold=threshold)
        .select("ip")
        .distinct()
    )


def views_per_bucket(views: DataFrame, unit: Unit = "second") -> DataFrame:
    """Return `view_count` per IP and UTC time bucket, keyed by the bucket's starting epoch `second`."""
    if unit not in SECONDS_PER:
        raise ValueError(
            f"unknown unit {unit!r}; choose one of {', '.join(SECONDS_PER)}"
        )
    bucket = floor_to_multiple("second", SECONDS_PER[unit]).alias("second")
    return (
        with_event_time(filter_non_null_ip(views))
        .groupBy("ip", bucket)
        .agg(count("*").alias("view_count"))
    )


def bursts(
    views: DataFrame, unit: Unit = "second", threshold: int = VIEW_LIMIT
) -> DataFrame:
    """Return every time bucket in which a single IP made more than `threshold` views."""
    burst_buckets = views_per_bucket(views, unit).filter(col("view_count") > threshold)
    return burst_buckets.select(
        "ip", timestamp_seconds("second").alias(f"{unit}_start"), "view_count"
    )


def rank_bursts(
    views: DataFrame, unit: Unit = "second", threshold: int = VIEW_LIMIT
) -> DataFrame:
    """Return `bursts` sorted by descending view count, then by IP and start time."""
    return bursts(views, unit, threshold).orderBy(
        desc("view_count"), "ip", f"{unit}_start"
    )


def crowded_hours(views: DataFrame, threshold: int = VIEW_LIMIT) -> DataFrame:
    """Return the buckets and string keys flagged by the hourly rule, which originally built the stored IP set.

    Unlike the other rules, this treats a missing timestamp as its own bucket and a null IP as its own visitor.
    """
    hour = floor_to_multiple(clock.event_second(), SECONDS_PER["hour"]).alias("hour")
    flagged_hours = (
        views.groupBy("ip", hour)
        .agg(count("*").alias("amount"))
        .filter(col("amount") > threshold)
    )
    return flagged_hours.select(
        "ip",
        clock.legacy_bucket_key(timestamp_seconds("hour")).alias("bucket_key"),
        "amount",
    )


def activity_stats(views: DataFrame) -> DataFrame:
    """Return each IP's `view_count`, number of `active_seconds` and `peak_views` in a single second."""
    per_second = views_per_bucket(views)
    return per_second.groupBy("ip").agg(
        F.sum("view_count").alias("view_count"),
        count("*").alias("active_seconds"),
        F.max("view_count").alias("peak_views"),
    )


def fast_while_active(views: DataFrame, threshold: float = VIEW_LIMIT) -> DataFrame:
    """Return the IPs that average more than `threshold` views per active second."""
    rate = (col("view_count") / col("active_seconds")).alias("views_per_second")
    return (
        activity_stats(views)
        .select("ip", "view_count", "active_seconds", rate)
        .filter(col("views_per_second") > threshold)
    )


def span_rates(views: DataFrame) -> DataFrame:
    """Compute each IP's views per second from its first to its last active second. Supports batch and streaming."""
    timestamped = with_event_time(filter_non_null_ip(views))
    spans = timestamped.groupBy("ip").agg(
        count("*").alias("view_count"),
        F.min("second").alias("first"),
        F.max("second").alias("last"),
    )
    span_seconds = col("last") - col("first") + 1
    return spans.select(
        "ip",
        "view_count",
        timestamp_seconds("first").alias("first_second"),
        timestamp_seconds("last").alias("last_second"),
        span_seconds.alias("span_seconds"),
        (col("view_count") / span_seconds).alias("views_per_second"),
    )


def fast_over_span(views: DataFrame, threshold: float = VIEW_LIMIT) -> DataFrame:
    """Return the IPs that average more than `threshold` views per second between their first and last view."""
    return span_rates(views).filter(col("views_per_second") > threshold)


def sliding_bursts(views: DataFrame, threshold: int = VIEW_LIMIT) -> DataFrame:
    """Return the IPs with more than `threshold` views in any one-second sliding window.

    Each IP's views are partitioned into time slices that overlap the next slice by one second. A window's
    count is the difference of two running totals, which takes linear time regardless of burst density.
    """
    slice_micros = _SLICE_SECONDS * MICROS_PER_SECOND
    micros = col("micros")
    slices = array_distinct(
        array(
            floor_to_multiple(micros, slice_micros),
            floor_to_multiple(micros - MICROS_PER_SECOND, slice_micros),
        )
    )
    sliced = views_per_instant(views).withColumn("slice", explode(slices))

    def running_total(offset: int) -> Column:
        slice_window = Window.partitionBy("ip", "slice").orderBy("micros")
        return F.sum("view_count").over(
            slice_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    per_second_window = Window.partitionBy(
        "ip", "slice", floor_to_multiple(micros, MICROS_PER_SECOND)
    )
    burst_windows = sliced.withColumns(
        {
            "in_window": running_total(MICROS_PER_SECOND - 1)
            - running_total(0)
            + col("view_count"),
            "in_second": F.sum("view_count").over(per_second_window),
        }
    ).filter(
        (floor_to_multiple(micros, slice_micros) == col("slice"))
        & (col("in_window") > threshold)
    )
    peaks = burst_windows.groupBy("ip").agg(
        F.max(struct("in_window", (-micros).alias("earliness"))).alias("peak"),
        F.max("in_second").alias("clock_peak"),
    )
    return peaks.select(
        "ip",
        col("peak.in_window").alias("peak_views"),
        timestamp_micros(-col("peak.earliness")).alias("peak_start"),
        (col("clock_peak") <= threshold).alias("missed_by_clock"),
    )


def views_per_instant(views: DataFrame) -> DataFrame:
    """Return `view_count` per IP and exact timestamp, in epoch `micros`."""
    micros = unix_micros("event_time").alias("micros")
    return (
        with_event_time(filter_non_null_ip(views))
        .groupBy("ip", micros)
        .agg(count("*").alias("view_count"))
    )


def subnet_bursts(views: DataFrame, threshold: int = VIEW_LIMIT) -> DataFrame:
    """Return the /24 subnets that exceed `threshold` views in a second while none of their IPs does."""
    counts = views_per_bucket(views.filter(is_ipv4("ip"))).withColumn(
        "subnet", subnet("ip")
    )
    # A /24 subnet has 256 addresses, so each window partition holds at most 256 rows.
    subnet_window = Window.partitionBy("subnet", "second")
    is_distributed = (F.sum("view_count").over(subnet_window) > threshold) & (
        F.max("view_count").over(subnet_window) <= threshold
    )
    distributed_bursts = counts.withColumn("is_shared", is_distributed).filter(
        "is_shared"
    )
    return distributed_bursts.groupBy("subnet").agg(
        count_distinct("second").alias("burst_count"),
        F.sum("view_count").alias("view_count"),
        count_distinct("ip").alias("ip_count"),
        timestamp_seconds(F.min("second")).alias("first_burst"),
    )


def peak_view_counts(
    views: DataFrame, units: Sequence[str] = ("minute", "hour", "day")
) -> DataFrame:
    """Return each IP's view count, time span, `peak_second` and a `peak_<unit>` for each of `units`.

    `units` must be in ascending order: each is rolled up from the previous one, so the views are scanned once.
    """
    stats = views_per_bucket(views).withColumns(
        {
            "active_seconds": lit(1),
            "first_second": col("second"),
            "last_second": col("second"),
            "peak_second": col("view_count"),
        }
    )
    aggregations = {
        "view_count": F.sum,
        "active_seconds": F.sum,
        "first_second": F.min,
        "last_second": F.max,
        "peak_second": F.max,
    }

    def roll_up(*keys: Column | str) -> DataFrame:
        return stats.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )

    for unit in units:
        stats = roll_up(
            "ip", floor_to_multiple("second", SECONDS_PER[unit]).alias("second")
        )
        stats = stats.withColumn(f"peak_{unit}", col("view_count"))
        aggregations[f"peak_{unit}"] = F.max
    return roll_up("ip")


def compare_rules(views: DataFrame, threshold: int = VIEW_LIMIT) -> DataFrame:
    """Report which rules flag each IP. Every other compared rule flags a subset of the hourly rule's IPs."""
    view_count = col("view_count")
    flags = peak_view_counts(views, ["hour"]).select(
        "ip",
        "view_count",
        (col("peak_hour") > threshold).alias("by_hour"),
        (col("peak_second") > threshold).alias("by_second"),
        (view_count > threshold * col("active_seconds")).alias("by_active_seconds"),
        (view_count > threshold * (col("last_second") - col("first_second") + 1)).alias(
            "by_span"
        ),
    )
    return flags.filter("by_hour")


def sweep_thresholds(
    views: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the IPs and views the burst rule would remove for each bucket unit and threshold."""

    def build_metrics(unit: str, threshold: int) -> Column:
        is_flagged = col(f"peak_{unit}") > threshold
        return struct(
            lit(unit).alias("bucket_unit"),
            lit(threshold).alias("threshold"),
            count_if(is_flagged).alias("flagged_ips"),
            coalesce(F.sum(when(is_flagged, col("view_count"))), lit(0)).alias(
                "removed_views"
            ),
        )

    metrics = [
        build_metrics(unit, threshold)
        for unit in SECONDS_PER
        for threshold in thresholds
    ]
    summary = peak_view_counts(views).agg(
        array(*metrics).alias("outcomes"), F.sum("view_count").alias("all_views")
    )
    results = summary.select(inline("outcomes"), "all_views")
    return results.withColumn(
        "removed_share", col("removed_views") / col("all_views")
    ).drop("all_views")


def detection_delays(views: DataFrame, threshold: int = VIEW_LIMIT) -> DataFrame:
    """Return each bursting IP's earliest detection time and the number of views that arrived by and after it."""
    timestamped = with_event_time(filter_non_null_ip(views)).select(
        "ip", "second", "arrived_at"
    )
    # Spark pushes the row number limit below the shuffle, so even a huge burst shuffles few rows.
    arrival_rank = row_number().over(
        Window.partitionBy("ip", "second").orderBy("arrived_at")
    )
    triggering_views = timestamped.withColumn("arrival_no", arrival_rank).filter(
        col("arrival_no") == threshold + 1
    )
    detections = triggering_views.groupBy("ip").agg(
        timestamp_seconds(F.min("second")).alias("first_burst"),
        F.min("arrived_at").alias("detected_at"),
    )
    arrived_by_detection = col("arrived_at") <= col("detected_at")
    return (
        lookup_join(timestamped, materialize(detections), "ip")
        .groupBy("ip", "first_burst", "detected_at")
        .agg(
            count_if(arrived_by_detection).alias("views_before"),
            count_if(~arrived_by_detection).alias("views_after"),
        )
    )

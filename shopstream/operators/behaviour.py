"""Per-IP behaviour over time: sessions, view timing and views preceding reviews.

No window function here runs over an IP's raw events. Each timeline is split into time slices that are sorted
independently. Only one summary row per slice is sorted per IP, so the time range bounds the partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from shopstream.functions.clock import MICROS_PER_SECOND, SECONDS_PER, floor_to_multiple
from shopstream.functions.fields import parse_item_id
from shopstream.operators.detection import VIEW_LIMIT, views_per_instant
from shopstream.operators.events import (
    mark_blocked_ips,
    filter_non_null_ip,
    with_parsed_item_id,
    with_event_time,
)
from shopstream.operators.joins import lookup_join
from shopstream.scratch import materialize

SESSION_GAP_SECONDS = 30 * SECONDS_PER["minute"]

_SLICE_MICROS = SECONDS_PER["minute"] * MICROS_PER_SECOND


def sessions(
    views: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    threshold: float = VIEW_LIMIT,
) -> DataFrame:
    """Return each IP's sessions with their view rates. A session ends after more than `gap_seconds` of inactivity.

    Views in the same `gap_seconds` time slice always share a session, so sessions are built from whole slices.
    """
    timestamped_views = with_event_time(filter_non_null_ip(views))
    slices = timestamped_views.groupBy(
        "ip", floor_to_multiple("second", gap_seconds)
    ).agg(
        F.min(unix_micros("event_time")).alias("first"),
        F.max(unix_micros("event_time")).alias("last"),
        count("*").alias("view_count"),
    )
    ip_window = Window.partitionBy("ip").orderBy("first")
    is_new_session = (
        col("first") - lag("last").over(ip_window) > gap_seconds * MICROS_PER_SECOND
    )
    session_slices = slices.withColumn(
        "session_no", count_if(is_new_session).over(ip_window)
    )
    session_stats = session_slices.groupBy("ip", "session_no").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("view_count").alias("view_count"),
    )
    duration_seconds = greatest(
        (col("last") - col("first")) / MICROS_PER_SECOND, lit(1.0)
    )
    return session_stats.select(
        "ip",
        timestamp_micros("first").alias("session_start"),
        timestamp_micros("last").alias("session_end"),
        "view_count",
        (col("view_count") / duration_seconds).alias("views_per_second"),
    ).withColumn("is_suspicious", col("views_per_second") > threshold)


def activity_profiles(
    views: DataFrame, reviews: DataFrame, blocked: DataFrame
) -> DataFrame:
    """Return event counts, distinct item count, view timing and block status for each IP with views or reviews."""
    item_count = count_distinct(parse_item_id()).alias("item_count")
    view_counts = (
        filter_non_null_ip(views)
        .groupBy("ip")
        .agg(count("*").alias("view_count"), item_count)
    )
    review_counts = (
        filter_non_null_ip(reviews).groupBy("ip").agg(count("*").alias("review_count"))
    )
    profiles = view_counts.join(view_timing_stats(views), "ip", "left").join(
        review_counts, "ip", "full"
    )
    filled = profiles.fillna(
        0, ["view_count", "review_count", "item_count", "peak_views"]
    )
    return mark_blocked_ips(filled, blocked).select(
        "ip",
        "view_count",
        "review_count",
        "item_count",
        "first_view",
        "last_view",
        "peak_views",
        "median_gap_seconds",
        "is_blocked",
    )


def view_timing_stats(views: DataFrame) -> DataFrame:
    """Compute `first_view`, `last_view`, `peak_views` and `median_gap_seconds` for each IP with timestamped views."""
    per_second_window = Window.partitionBy(
        "ip", "slice", floor_to_multiple("micros", MICROS_PER_SECOND)
    )
    instants = materialize(
        _instants_with_slice_gaps(views).withColumn(
            "in_second", F.sum("view_count").over(per_second_window)
        )
    )
    view_stats = instants.groupBy("ip").agg(
        timestamp_micros(F.min("micros")).alias("first_view"),
        timestamp_micros(F.max("micros")).alias("last_view"),
        F.max("in_second").alias("peak_views"),
    )

    zero_gaps = instants.filter(col("view_count") > 1).select(
        "ip", lit(0), col("view_count") - 1
    )
    lower_median = _min_gap_where(2 * col("up_to") >= col("gap_count"))
    upper_median = _min_gap_where(2 * col("up_to") > col("gap_count"))
    median = ((lower_median + upper_median) / (2 * MICROS_PER_SECOND)).alias(
        "median_gap_seconds"
    )
    medians = (
        _cumulative_gap_counts(_compute_gaps(instants).union(zero_gaps))
        .groupBy("ip")
        .agg(median)
    )
    return view_stats.join(medians, "ip", "left")


def steady_ips(
    views: DataFrame, blocked: DataFrame, min_gaps: int = 15, max_spread: float = 1.5
) -> DataFrame:
    """Find IPs with regular view intervals, typical of crawlers that deliberately stay below the rate limit.

    A gap is the time between two consecutive, distinct view timestamps. `gap_spread` is the ratio of an IP's
    third to first gap quartile, so inactivity between sessions does not mask a steady rate within them.
    """
    cumulative_counts = _cumulative_gap_counts(
        _compute_gaps(materialize(_instants_with_slice_gaps(views)))
    ).filter(col("gap_count") >= min_gaps)
    q1, median, q3 = (
        _min_gap_where(4 * col("up_to") >= n * col("gap_count")) for n in (1, 2, 3)
    )
    gap_stats = cumulative_counts.groupBy("ip", "gap_count").agg(
        (median / MICROS_PER_SECOND).alias("usual_gap_seconds"),
        (q3 / q1).alias("gap_spread"),
    )
    return mark_blocked_ips(gap_stats.filter(col("gap_spread") <= max_spread), blocked)


def _instants_with_slice_gaps(views: DataFrame) -> DataFrame:
    """Return `views_per_instant` with the time `slice` and the `gap` since the previous instant in that slice, if any."""
    instants = views_per_instant(views).withColumn(
        "slice", floor_to_multiple("micros", _SLICE_MICROS)
    )
    slice_window = Window.partitionBy("ip", "slice").orderBy("micros")
    return instants.withColumn("gap", col("micros") - lag("micros").over(slice_window))


def _compute_gaps(instants: DataFrame) -> DataFrame:
    """Return every `gap` between an IP's consecutive instants, within and across slices, with `times` set to 1."""
    slices = instants.groupBy("ip", "slice").agg(
        F.min("micros").alias("first"), F.max("micros").alias("last")
    )
    cross_slice_gap = col("first") - lag("last").over(
        Window.partitionBy("ip").orderBy("slice")
    )
    gaps = instants.select("ip", "gap").union(slices.select("ip", cross_slice_gap))
    return gaps.dropna(subset="gap").withColumn("times", lit(1))


def _cumulative_gap_counts(gaps: DataFrame) -> DataFrame:
    """Build a gap histogram per IP, with the cumulative count (`up_to`) and total count (`gap_count`).

    An IP's gaps sum to its time span of T microseconds, so there are at most sqrt(2T) distinct values.
    """
    histogram = gaps.groupBy("ip", "gap").agg(F.sum("times").alias("times"))
    cumulative_window = Window.partitionBy("ip").orderBy("gap")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "up_to": F.sum("times").over(cumulative_window),
            "gap_count": F.sum("times").over(full_window),
        }
    )


def _min_gap_where(condition: Column) -> Column:
    return F.min(when(condition, col("gap")))


def views_before_reviews(reviews: DataFrame, views: DataFrame) -> DataFrame:
    """For each review, return the view count and latest view time for its IP and item as of the review time."""
    join_keys = ["ip", "item_id"]

    def select_event_times(events: DataFrame) -> DataFrame:
        return with_parsed_item_id(with_event_time(filter_non_null_ip(events))).select(
            *join_keys, unix_micros("event_time").alias("micros")
        )

    review_events = materialize(select_event_times(reviews))
    view_events = lookup_join(
        select_event_times(views),
        review_events.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    timeline = (
        view_events.withColumns({"views": lit(1), "posted": lit(False)})
        .unionByName(review_events.withColumns({"views": lit(0), "posted": lit(True)}))
        .groupBy(*join_keys, "micros")
        .agg(F.sum("views").alias("views"), bool_or("posted").alias("posted"))
        .withColumns(
            {
                "slice": floor_to_multiple("micros", _SLICE_MICROS),
                "seen": when(col("views") > 0, col("micros")),
            }
        )
    )
    timeline = materialize(timeline)

    slice_window = Window.partitionBy(*join_keys, "slice").orderBy("micros")
    running_totals = timeline.withColumns(
        {
            "views": F.sum("views").over(slice_window),
            "seen": F.max("seen").over(slice_window),
        }
    )
    prior_slices_window = (
        Window.partitionBy(*join_keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = timeline.groupBy(*join_keys, "slice").agg(
        coalesce(F.sum(F.sum("views")).over(prior_slices_window), lit(0)).alias(
            "earlier_views"
        ),
        F.max(F.max("seen")).over(prior_slices_window).alias("earlier_seen"),
    )
    totals_at_review = running_totals.filter("posted").join(
        prior_totals, [*join_keys, "slice"]
    )
    prior_view_stats = totals_at_review.select(
        *join_keys,
        "micros",
        (col("views") + col("earlier_views")).alias("prior_views"),
        timestamp_micros(coalesce("seen", "earlier_seen")).alias("last_view_time"),
    )
    return lookup_join(review_events, prior_view_stats, [*join_keys, "micros"]).select(
        *join_keys,
        timestamp_micros("micros").alias("review_time"),
        "prior_views",
        "last_view_time",
    )

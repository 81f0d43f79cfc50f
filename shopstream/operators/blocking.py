"""Blocklist maintenance: audit existing entries and backtest block durations."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    date_diff,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from shopstream.functions.clock import epoch_second_to_date, event_second
from shopstream.operators.detection import (
    VIEW_LIMIT,
    Rule,
    find_suspicious_ips,
    views_per_bucket,
)
from shopstream.operators.joins import lookup_join

CANDIDATE_BLOCK_DAYS = (1, 2, 3, 7, 14, 30)


def audit_blocklist(
    blocked: DataFrame,
    views: DataFrame,
    reviews: DataFrame,
    threshold: int = VIEW_LIMIT,
) -> DataFrame:
    """Return each blocked IP with its recent activity and a status: `bursting`, `quiet` or `absent`."""
    ips = blocked.select("ip")
    events = views.select(
        "ip", "arrived_at", "date_timestamp", lit(True).alias("is_view")
    ).unionByName(
        reviews.select("ip", "arrived_at", lit(False).alias("is_view")),
        allowMissingColumns=True,
    )
    blocked_ip_events = lookup_join(events, ips, "ip", "left_semi")
    per_second = blocked_ip_events.groupBy("ip", event_second().alias("second")).agg(
        count_if("is_view").alias("views"),
        count_if(~col("is_view")).alias("reviews"),
        F.max("arrived_at").alias("arrived_at"),
    )
    is_burst = isnotnull("second") & (col("views") > threshold)
    activity = per_second.groupBy("ip").agg(
        F.sum("views").alias("view_count"),
        F.sum("reviews").alias("review_count"),
        F.max("arrived_at").alias("last_arrival"),
        when(bool_or(is_burst), "bursting").otherwise("quiet").alias("status"),
    )
    return ips.join(activity, "ip", "left").fillna(
        {"view_count": 0, "review_count": 0, "status": "absent"}
    )


def harmless_ips(
    blocked: DataFrame,
    views: DataFrame,
    rule: Literal[Rule, "any"] = "any",
    threshold: int = VIEW_LIMIT,
) -> DataFrame:
    """Return the blocked IPs that `rule` does not flag in `views`; by default, those that no rule flags.

    Two rules are enough for `any`: `sliding` covers all the others, except for slow crawlers that only `hourly` detects.
    """
    ips = blocked.select("ip")
    blocked_ip_views = lookup_join(
        views.select("ip", "date_timestamp"), ips, "ip", "left_semi"
    )
    for rule_name in ("hourly", "sliding") if rule == "any" else (rule,):
        ips = ips.join(
            find_suspicious_ips(blocked_ip_views, rule_name, threshold),
            "ip",
            "left_anti",
        )
    return ips


def backtest_expiry(
    views: DataFrame,
    block_days: Sequence[int] = CANDIDATE_BLOCK_DAYS,
    threshold: int = VIEW_LIMIT,
) -> DataFrame:
    """Backtest each duration in `block_days`, assuming a burst blocks its IP for that many subsequent days.

    Views on a day when an IP had a burst count as `stopped_views` if it was already blocked and `missed_views`
    otherwise. `calm_views_lost` counts views blocked on days without a burst, and `blocks_begun` counts
    additions to the blocklist.
    """
    by_ip_and_date = views_per_bucket(views).groupBy(
        "ip", epoch_second_to_date(col("second")).alias("event_date")
    )
    daily = by_ip_and_date.agg(
        F.sum("view_count").alias("view_count"),
        (F.max("view_count") > threshold).alias("bursts"),
    )
    has_burst = col("bursts")
    date = col("event_date")
    prior_days_window = (
        Window.partitionBy("ip")
        .orderBy(date)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_burst_age = daily.withColumn(
        "days_since_burst",
        date_diff(date, F.max(when(has_burst, date)).over(prior_days_window)),
    )

    def sum_views_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("view_count"))), lit(0))

    def build_metrics(duration_days: int) -> Column:
        is_blocked = coalesce(col("days_since_burst") <= duration_days, lit(False))
        return struct(
            lit(duration_days).alias("block_days"),
            count_if(has_burst & ~is_blocked).alias("blocks_begun"),
            sum_views_where(has_burst & is_blocked).alias("stopped_views"),
            sum_views_where(has_burst & ~is_blocked).alias("missed_views"),
            sum_views_where(~has_burst & is_blocked).alias("calm_views_lost"),
        )

    return with_burst_age.agg(
        array(*map(build_metrics, block_days)).alias("outcomes")
    ).select(inline("outcomes"))

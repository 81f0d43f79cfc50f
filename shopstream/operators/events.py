"""Preprocessing shared by most jobs: filter out invalid events and events from blocked IPs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from shopstream.functions import clock
from shopstream.functions.fields import is_item_number
from shopstream.operators.joins import lookup_join
from shopstream.scratch import materialize


def filter_non_null_ip(events: DataFrame) -> DataFrame:
    """Keep events with a non-null IP. IPs are treated as raw strings, so empty and malformed values are kept."""
    return events.filter(col("ip").isNotNull())


def with_event_time(events: DataFrame) -> DataFrame:
    """Keep events with a parseable timestamp, adding it as `event_time` and as the epoch `second`."""
    return events.filter(clock.is_epoch_text("date_timestamp")).withColumns(
        {
            "event_time": clock.epoch_to_timestamp("date_timestamp"),
            "second": clock.epoch_to_second("date_timestamp"),
        }
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Apply `with_event_time` and add the UTC `event_date`."""
    return with_event_time(events).withColumn(
        "event_date", clock.epoch_second_to_date(col("second"))
    )


def with_parsed_item_id(events: DataFrame) -> DataFrame:
    """Keep events with a parseable `item_id` and cast it to bigint."""
    return events.filter(is_item_number("item_id")).withColumn(
        "item_id", col("item_id").try_cast("bigint")
    )


def filter_on_time(events: DataFrame) -> DataFrame:
    """Apply `with_event_time` and keep events that arrived within the allowed lateness."""
    return with_event_time(events).filter(clock.is_on_time("event_time"))


def filter_complete_hours(
    events: DataFrame,
    run_time: datetime,
    since: datetime | None,
    last_run: datetime | None,
) -> DataFrame:
    """Apply `with_event_time` and keep the event-time hours from `since` onward that had ended by `run_time`.

    If `last_run` is given, keep only hours that have ended or received new events since then, with all their events.
    """
    hour = clock.utc_hour("event_time")
    eligible = with_event_time(events).filter(hour < clock.utc_hour(lit(run_time)))
    if since is not None:
        eligible = eligible.filter(hour >= clock.utc_hour(lit(since)))
    if last_run is None:
        return eligible
    unprocessed = eligible.filter(
        (col("arrived_at") > last_run) | (hour >= clock.utc_hour(lit(last_run)))
    )
    changed_hours = materialize(unprocessed.select(hour.alias("event_hour")).distinct())
    return lookup_join(
        eligible.withColumn("event_hour", hour),
        changed_hours,
        "event_hour",
        "left_semi",
    ).drop("event_hour")


def clean(
    events: DataFrame, blocked: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Keep events whose IP is neither null nor blocked. For `like`, see `lookup_join`."""
    return lookup_join(
        filter_non_null_ip(events), blocked.select("ip"), "ip", "left_anti", like
    ).select(*events.columns)


def where_ip_not_in(
    events: DataFrame, blocked: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Filter with the semantics of SQL's `ip NOT IN (SELECT ip FROM blocked)`. For `like`, see `lookup_join`.

    This differs from `clean` in two cases: an empty blocklist keeps events with a null IP, and a blocklist containing
    a null returns no rows. For the SQL version, Spark would broadcast the blocklist regardless of its size.
    """
    total_count, non_null_count = blocked.agg(count("*"), count("ip")).first()
    if total_count == 0:
        return events
    return (
        clean(events, blocked, like)
        if non_null_count == total_count
        else events.filter(lit(False))
    )


def mark_blocked(
    df: DataFrame, blocked: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add a non-null `is_blocked` flag. For `like`, see `lookup_join`."""
    blocked_flags = blocked.select("ip", lit(True).alias("is_blocked"))
    joined = lookup_join(df, blocked_flags, "ip", "left", like)
    return joined.select(*df.columns, isnotnull("is_blocked").alias("is_blocked"))


def mark_blocked_ips(per_ip: DataFrame, blocked: DataFrame) -> DataFrame:
    """Add `is_blocked` like `mark_blocked`, for a DataFrame with one row per IP and therefore no key skew."""
    blocked_flags = blocked.select("ip", lit(True).alias("is_blocked"))
    return per_ip.join(blocked_flags, "ip", "left").withColumn(
        "is_blocked", isnotnull("is_blocked")
    )


def union_with_source(views: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union views and reviews on their common columns and add a `source` column."""
    common_columns = [name for name in views.columns if name in reviews.columns]
    return views.select(lit("views").alias("source"), *common_columns).unionByName(
        reviews.select(lit("reviews").alias("source"), *common_columns)
    )

"""Detect hours in which an item's views from multiple IPs far exceed its seasonal baseline.

An item's expected views in an hour are `level * day weight * hour share`:

- the level is the item's traffic on all other days, so an attack cannot inflate its own baseline;
- the day weight is the ratio of shop-wide traffic on this day to that on all other days;
- the hour share is the fraction of the item's traffic in this hour of the day. For items with few
  views, it is smoothed towards the category's share.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, sqrt, timestamp_seconds, try_divide

from shopstream.functions.clock import SECONDS_PER, floor_to_multiple
from shopstream.operators.events import with_parsed_item_id, with_event_time
from shopstream.operators.items import trim_padding
from shopstream.operators.joins import lookup_join
from shopstream.scratch import materialize

# View count at which an item's own hourly profile and its category prior have equal weight.
_PRIOR_VIEWS = 100


def traffic_anomalies(
    views: DataFrame,
    items: DataFrame,
    min_score: float = 6.0,
    min_ips: int = 3,
    min_views: int = 10,
) -> DataFrame:
    """Return the item-hours in clean views whose `crowd_views` are at least `min_score` deviations above expected.

    `crowd_views` counts the hour's most active IP only once, so no single IP can trigger an alert. The score
    is the square root of the Poisson deviance, which is approximately standard normal for ordinary hours.
    """
    hourly_counts = materialize(_count_hourly_item_views(views, items))
    observed = col("crowd_views")
    expected = col("expected_views")
    candidates = _with_expected_views(hourly_counts).filter(
        (col("ip_count") >= min_ips)
        & (observed >= min_views)
        & (observed > 2 * expected)
    )
    score = sqrt(2 * (observed * log(observed / expected) - observed + expected))
    return candidates.select(
        "item_id",
        "category",
        timestamp_seconds(col("day") + col("time_of_day")).alias("hour_start"),
        "view_count",
        "ip_count",
        "crowd_views",
        "expected_views",
        score.alias("anomaly_score"),
    ).filter(col("anomaly_score") >= min_score)


def _count_hourly_item_views(views: DataFrame, items: DataFrame) -> DataFrame:
    hour = floor_to_multiple("second", SECONDS_PER["hour"]).alias("hour")
    per_ip = (
        with_parsed_item_id(with_event_time(views))
        .groupBy("item_id", hour, "ip")
        .count()
    )
    per_hour = per_ip.groupBy("item_id", "hour").agg(
        F.sum("count").alias("view_count"),
        count("*").alias("ip_count"),
        (F.sum("count") - F.max("count") + 1).alias("crowd_views"),
    )
    time_columns = {
        "day": floor_to_multiple("hour", SECONDS_PER["day"]),
        "time_of_day": col("hour") % SECONDS_PER["day"],
    }
    return (
        per_hour.join(trim_padding(items.select("item_id", "category")), "item_id")
        .withColumns(time_columns)
        .drop("hour")
    )


def _with_expected_views(hourly_counts: DataFrame) -> DataFrame:
    """Add `expected_views`. Each window partition has at most one row per calendar hour."""
    total_views = F.sum("crowd_views")

    def sum_item_views(*keys: str) -> Column:
        return total_views.over(Window.partitionBy("item_id", *keys))

    baselines = hourly_counts.withColumns(
        {
            "level": sum_item_views() - sum_item_views("day"),
            "at_this_time": sum_item_views("time_of_day") - col("crowd_views"),
        }
    )
    category_share = (total_views + 1) / (
        F.sum(total_views).over(Window.partitionBy("category")) + 24
    )
    category_profiles = hourly_counts.groupBy("category", "time_of_day").agg(
        category_share.alias("category_share")
    )
    daily_totals = hourly_counts.groupBy("day").agg(total_views.alias("views"))
    day_weights = daily_totals.select(
        "day",
        try_divide(
            "views", hourly_counts.agg(total_views).scalar() - col("views")
        ).alias("day_weight"),
    )

    with_profiles = lookup_join(
        baselines, category_profiles, ["category", "time_of_day"], like=hourly_counts
    )
    with_weights = lookup_join(with_profiles, day_weights, "day", like=hourly_counts)
    category_prior = _PRIOR_VIEWS * col("category_share")
    hour_share = (col("at_this_time") + category_prior) / (col("level") + _PRIOR_VIEWS)
    return with_weights.withColumn(
        "expected_views", (col("level") + 1) * col("day_weight") * hour_share
    )

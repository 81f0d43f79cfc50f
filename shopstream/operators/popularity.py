"""View counts and popularity rankings. Functions without a `blocked` parameter expect already cleaned views.

Rankings aggregate views per item before joining the catalog, so their joins have one row per key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    unix_date,
)

from shopstream.functions.clock import event_time
from shopstream.operators.events import (
    mark_blocked,
    with_event_date,
    with_parsed_item_id,
)
from shopstream.operators.items import catalog_views, trim_padding
from shopstream.operators.ordering import top_n, top_n_per_group, with_ranks, with_share
from shopstream.scratch import materialize

DEFAULT_TOP_N = 10


def views_per_item(views: DataFrame) -> DataFrame:
    """Return `view_count` per item, skipping unparseable item IDs."""
    return (
        with_parsed_item_id(views)
        .groupBy("item_id")
        .agg(count("*").alias("view_count"))
    )


def views_per_device(views: DataFrame) -> DataFrame:
    """Return `view_count` per device type, without normalizing the client-reported value."""
    return views.groupBy("device_type").agg(count("*").alias("view_count"))


def views_per_catalog_item(views: DataFrame, items: DataFrame) -> DataFrame:
    """Return `view_count` and `category` for each viewed item in the catalog."""
    return views_per_item(views).join(
        trim_padding(items.select("item_id", "category")), "item_id"
    )


def daily_item_views(views: DataFrame) -> DataFrame:
    """Return `view_count` and `last_arrival` per event date and item."""
    parsed = with_parsed_item_id(with_event_date(views))
    return parsed.groupBy("event_date", "item_id").agg(
        count("*").alias("view_count"), F.max("arrived_at").alias("last_arrival")
    )


def most_viewed(counts: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top items by `view_count` with their `item_rank`, breaking ties by ascending item ID."""
    return top_n(counts, limit, [desc("view_count"), "item_id"], "item_rank")


def top_items(
    views: DataFrame, items: DataFrame, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the most viewed items with their titles. Items missing from the catalog are kept with a null title."""
    counts = views_per_item(views).join(
        trim_padding(items.select("item_id", "title")), "item_id", "left"
    )
    return most_viewed(counts.select("item_id", "title", "view_count"), limit)


def top_categories(
    views: DataFrame, items: DataFrame, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the most viewed categories. Ties are broken lexicographically, so `10` sorts before `2`."""
    counts = (
        views_per_catalog_item(views, items)
        .groupBy("category")
        .agg(F.sum("view_count").alias("view_count"))
    )
    return top_n(counts, limit, [desc("view_count"), "category"], "category_rank")


def device_shares(views: DataFrame) -> DataFrame:
    """Return the count and share of views per device type."""
    return with_share(views_per_device(views), "view_count", "view_share")


def top_items_per_category(
    views: DataFrame, items: DataFrame, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return items ranked up to `limit` in their category, including ties, with their shop-wide rank."""
    counts = materialize(views_per_catalog_item(views, items))
    ranked = with_ranks(
        counts, shop_rank=["view_count"], category_rank=["category", "view_count"]
    )
    top_ranked = ranked.filter(col("category_rank") <= limit)
    return top_ranked.select(
        "item_id", "category", "view_count", "shop_rank", "category_rank"
    )


def rank_shifts(views: DataFrame, blocked: DataFrame) -> DataFrame:
    """Return each item's rank by raw views and by clean views, and the difference between the two."""
    is_clean = isnotnull("ip") & ~col("is_blocked")
    flagged = mark_blocked(with_parsed_item_id(views).select("item_id", "ip"), blocked)
    counts = materialize(
        flagged.groupBy("item_id").agg(
            count("*").alias("raw_views"), count_if(is_clean).alias("clean_views")
        )
    )
    ranked = with_ranks(counts, raw_rank=["raw_views"], clean_rank=["clean_views"])
    return ranked.withColumn("places_lost", col("clean_rank") - col("raw_rank"))


def retired_items(
    views: DataFrame, items: DataFrame, former_items: DataFrame
) -> DataFrame:
    """Return viewed items missing from the catalog, enriched from an earlier snapshot where available."""
    unmatched = views_per_item(views).join(items, "item_id", "left_anti")
    enriched = unmatched.join(trim_padding(former_items), "item_id", "left")
    return enriched.select("item_id", "title", "category", "view_count")


def trending_items(views: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the items with the largest day-over-day increase in views for each calendar date."""
    previous_day_window = (
        Window.partitionBy("item_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    gains = (
        daily_item_views(views)
        .drop("last_arrival")
        .withColumn(
            "previous_views",
            coalesce(F.sum("view_count").over(previous_day_window), lit(0)),
        )
        .withColumn("view_gain", col("view_count") - col("previous_views"))
        .filter(col("view_gain") > 0)
    )
    return top_n_per_group(
        gains, "event_date", limit, [desc("view_gain"), "item_id"], "trend_rank"
    )


def category_device_cube(
    views: DataFrame, blocked: DataFrame, items: DataFrame
) -> DataFrame:
    """Count clean views and distinct IPs by category and device, with subtotals and a grand total."""
    clean_views = catalog_views(views, blocked, items, "category")
    per_ip = clean_views.groupBy("category", "device_type", "ip").agg(
        count("*").alias("views")
    )
    grouping_level = get(
        lit(["both", "category", "device", "total"]), grouping_id().cast("int")
    )
    cube = per_ip.cube("category", "device_type").agg(
        grouping_level.alias("grouped_by"),
        F.sum("views").alias("view_count"),
        count_distinct("ip").alias("ip_count"),
    )
    share = col("view_count") / per_ip.agg(F.sum("views")).scalar()
    return cube.select(
        "grouped_by",
        "category",
        "device_type",
        "view_count",
        "ip_count",
        share.alias("view_share"),
    )


def enriched_views(views: DataFrame, blocked: DataFrame, items: DataFrame) -> DataFrame:
    """Return clean views of catalog items with typed columns, enriched with item title and category."""
    return catalog_views(views, blocked, items, "title", "category").select(
        "item_id",
        "title",
        "category",
        event_time().alias("event_time"),
        "device_type",
        "ip",
    )

"""View and rating statistics over warehouse tables, and the pre-aggregations that keep them cheap to refresh."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from shopstream.operators import popularity, ratings, sketches
from shopstream.operators.events import clean
from shopstream.operators.popularity import DEFAULT_TOP_N
from shopstream.schemas import IPS, ITEMS, REVIEWS, VIEWS
from shopstream.scratch import materialize
from shopstream.sinks.catalog import register_table
from shopstream.sinks.files import write_json
from shopstream.sinks.versioned import PartitionedTable
from shopstream.sources.datasets import read_dataset, read_partitioned
from shopstream.sources.landing import arrived_between

_DAILY_COLUMNS = (
    "event_date date, item_id bigint, view_count bigint, last_arrival timestamp"
)
_PROCESSED_UNTIL = "processed_until"


def expose_clean_views(
    spark: SparkSession, views: str, blocked: str, path: str, table: str
) -> None:
    """Overwrite `path` with the clean views as JSON and register it as an external table."""
    write_json(
        clean(
            read_dataset(spark, views, VIEWS), read_dataset(spark, blocked, IPS)
        ).write,
        path,
        "overwrite",
    )
    register_table(spark, table, path, VIEWS, "json")


def expose_item_export(spark: SparkSession, path: str, table: str) -> None:
    """Register the JSON export of the item table as an external table."""
    register_table(spark, table, path, ITEMS, "json")


def rank_items(
    spark: SparkSession, clean_views: str, items: str, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the `limit` most viewed items. The views must already be filtered."""
    return popularity.top_items(
        read_dataset(spark, clean_views, VIEWS),
        read_dataset(spark, items, ITEMS),
        limit,
    )


def rank_categories(
    spark: SparkSession, clean_views: str, items: str, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the `limit` most viewed categories. The views must already be filtered."""
    return popularity.top_categories(
        read_dataset(spark, clean_views, VIEWS),
        read_dataset(spark, items, ITEMS),
        limit,
    )


def rate_items(spark: SparkSession, reviews: str, blocked: str) -> DataFrame:
    """Return each item's mean rating over non-spam reviews that have a title and text, excluding blocked IPs.

    Pass unfiltered reviews, since a duplicate posted by a blocked IP also marks a text as spam.
    """
    accepted = ratings.accepted_ratings(
        read_dataset(spark, reviews, REVIEWS), read_dataset(spark, blocked, IPS)
    )
    return ratings.average_ratings(accepted)


def update_daily_views(
    spark: SparkSession, views: str, blocked: str, counts: str, until: datetime
) -> None:
    """Merge the clean views that arrived since the last run, up to `until`, into daily counts per item.

    All views that arrive by `until` must have landed. Only date partitions with new views are rewritten, and
    `until` is saved as the high-water mark in the same commit, so reruns and interrupted runs never double count.
    """
    table = PartitionedTable(spark, counts, _DAILY_COLUMNS, unix_date("event_date"))
    stored_watermark = table.latest().progress.get(_PROCESSED_UNTIL)
    watermark = datetime.fromisoformat(stored_watermark) if stored_watermark else None
    if watermark is not None and watermark >= until:
        return

    new_views = arrived_between(read_partitioned(spark, views, VIEWS), watermark, until)
    new_counts = materialize(
        popularity.daily_item_views(clean(new_views, read_dataset(spark, blocked, IPS)))
    )
    affected_partitions = table.partitions_of(new_counts)
    combined_counts = table.read(affected_partitions).unionByName(new_counts)
    merged = combined_counts.groupBy("event_date", "item_id").agg(
        F.sum("view_count").alias("view_count"),
        F.max("last_arrival").alias("last_arrival"),
    )
    table.replace(merged, affected_partitions, {_PROCESSED_UNTIL: until.isoformat()})


def summarize_audience(
    spark: SparkSession, views: str, blocked: str, items: str, summaries: str
) -> None:
    """Write a count of clean views and a distinct-visitor sketch for each category and day."""
    daily_summaries = sketches.daily_audience_summaries(
        read_dataset(spark, views, VIEWS),
        read_dataset(spark, blocked, IPS),
        read_dataset(spark, items, ITEMS),
    )
    daily_summaries.write.mode("overwrite").parquet(summaries)


def estimate_audience(spark: SparkSession, summaries: str, days: int = 7) -> DataFrame:
    """Return views and estimated distinct visitors per category over the trailing `days`, using only `summaries`."""
    return sketches.trailing_audience(
        spark.read.schema(sketches.AUDIENCE_COLUMNS).parquet(summaries), days
    )

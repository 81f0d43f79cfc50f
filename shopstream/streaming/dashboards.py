"""Dashboard metrics that are updated incrementally from view, message and review streams.

The IP blocklist and item catalog are reloaded for every micro-batch, and hot keys are detected within each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.clock import utc_hour
from shopstream.operators.events import clean, filter_on_time
from shopstream.operators.items import catalog_views
from shopstream.operators.popularity import DEFAULT_TOP_N, most_viewed
from shopstream.operators.ratings import candidate_ratings
from shopstream.schemas import IPS, ITEMS, MESSAGES, REVIEWS, VIEWS
from shopstream.scratch import staged
from shopstream.sinks.versioned import KeyedTable, VersionedTable
from shopstream.sources.datasets import read_dataset, stream_dataset
from shopstream.sources.messages import decode_messages
from shopstream.streaming.batches import (
    IdempotentJsonSink,
    Batch,
    apply_deltas,
    for_each_batch,
)
from shopstream.streaming.state import OccurrenceCounter

_HOURLY_COLUMNS = (
    "hour_start timestamp, category string, device_type string, view_count bigint"
)
_RATING_COLUMNS = (
    "item_id bigint, rating_count bigint, star_sum bigint, avg_rating double"
)


def track_category_views(
    spark: SparkSession,
    views: str,
    blocked: str,
    items: str,
    counts: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of cleaned, on-time views by event hour, category and device type.

    Each batch increments the stored counts, so files may arrive out of order.
    """
    table = KeyedTable(
        spark, counts, _HOURLY_COLUMNS, ["hour_start", "category", "device_type"]
    ).created()

    def process_batch(batch: Batch) -> None:
        if batch.is_in(table.latest().progress):
            return
        lookups = read_dataset(spark, blocked, IPS), read_dataset(spark, items, ITEMS)
        enriched = catalog_views(batch.rows, *lookups, "category").withColumn(
            "hour_start", utc_hour("event_time")
        )
        deltas = enriched.groupBy(*table.keys).agg(count("*").alias("view_count"))
        table.upsert(apply_deltas(table, deltas), progress=batch.progress)

    on_time = filter_on_time(stream_dataset(spark, views, VIEWS)).select(
        "ip", "item_id", "device_type", "event_time"
    )
    return for_each_batch(on_time, process_batch, checkpoint, every, cache=False)


def track_top_items(
    spark: SparkSession,
    messages: str,
    blocked: str,
    leaders: str,
    checkpoint: str,
    limit: int = DEFAULT_TOP_N,
    remember: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate the message stream and publish the most viewed items after each batch.

    Message IDs stay in state indefinitely unless `remember` sets a watermark delay such as "2 days". A message
    that falls behind the watermark cannot be checked for duplicates, so it is excluded from the counts and
    quarantined as JSON in the `set_aside` folder under the checkpoint.
    """
    counts = KeyedTable(
        spark,
        f"{checkpoint}/item_counts",
        "item_id bigint, view_count bigint",
        ["item_id"],
    )
    top_items = VersionedTable(
        spark, leaders, "item_rank int, item_id bigint, view_count bigint"
    ).created()
    quarantine_sink = IdempotentJsonSink(spark, f"{checkpoint}/set_aside")

    decoded = decode_messages(stream_dataset(spark, messages, MESSAGES))
    views = decoded.select("message_id", "arrived_at", "item_id", "ip")
    if remember:
        occurrences = OccurrenceCounter(
            views.withWatermark("arrived_at", remember), "message_id", "arrived_at"
        )
    else:
        occurrences = OccurrenceCounter(views, "message_id")

    def process_batch(batch: Batch) -> None:
        progress = counts.latest().progress
        if batch.is_in(progress):
            return
        if remember:
            quarantine_sink.append(occurrences.forgotten(batch.rows), batch.name)
        new_views = clean(
            occurrences.new(batch.rows).dropna(subset="item_id"),
            read_dataset(spark, blocked, IPS),
        )
        deltas = new_views.groupBy("item_id").agg(count("*").alias("view_count"))
        with staged(spark, apply_deltas(counts, deltas)) as updated:
            # Counts never decrease, so only the previous top N and the updated items can be in the new top N.
            previous = (
                top_items.read().drop("item_rank")
                if limit <= progress.get("limit", 0)
                else counts.read()
            )
            candidates = (
                previous.unionByName(updated)
                .groupBy("item_id")
                .agg(F.max("view_count").alias("view_count"))
            )
            top_items.replace(most_viewed(candidates, limit))
            counts.upsert(updated, progress={"limit": limit, **batch.progress})

    return for_each_batch(occurrences.stream, process_batch, checkpoint, every)


def track_item_ratings(
    spark: SparkSession,
    reviews: str,
    blocked: str,
    ratings: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain per-item aggregates of accepted ratings, retracting a rating when a duplicate of its text arrives.

    The state holds the digest and occurrence count of every review text ever seen. Accepted ratings are stored
    alongside it, so retractions match exactly what was counted, even if the blocklist has since changed.
    """
    table = KeyedTable(spark, ratings, _RATING_COLUMNS, ["item_id"]).created()
    accepted = VersionedTable(
        spark, f"{checkpoint}/accepted", "text_key binary, item_id bigint, stars int"
    )
    occurrences = OccurrenceCounter(
        candidate_ratings(stream_dataset(spark, reviews, REVIEWS)), "text_key"
    )

    def process_batch(batch: Batch) -> None:
        if batch.is_in(table.latest().progress):
            return
        sign = when(col("copies") == 1, 1).when(col("earlier_copies") == 1, -1)
        with staged(
            spark,
            occurrences.tally(batch.rows)
            .withColumn("sign", sign)
            .dropna(subset="sign"),
        ) as changes:
            if not batch.is_in(accepted.latest().progress):
                new_ratings = changes.filter(col("sign") > 0).dropna(subset="stars")
                accepted.append(
                    clean(new_ratings, read_dataset(spark, blocked, IPS)),
                    batch.progress,
                )
            deltas = _rating_deltas(
                accepted.read().join(changes.select("text_key", "sign"), "text_key")
            )
            updated = apply_deltas(table, deltas).withColumn(
                "avg_rating", try_divide("star_sum", "rating_count")
            )
            table.upsert(
                updated, delete_if=col("rating_count") == 0, progress=batch.progress
            )

    return for_each_batch(occurrences.stream, process_batch, checkpoint, every)


def _rating_deltas(signed: DataFrame) -> DataFrame:
    """Compute per-item deltas, adding ratings with new unique text and subtracting those with newly duplicated text."""
    return signed.groupBy("item_id").agg(
        F.sum("sign").alias("rating_count"),
        F.sum(col("sign") * col("stars")).alias("star_sum"),
    )

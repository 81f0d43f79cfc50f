"""Streaming detection of reviews whose IP did not view the item in the preceding hour.

A stream-stream join would pair every review from a hot IP with every one of its views. It is enough to
track each IP's first and last view of an item per clock hour: the hour before a review contains a view
if and only if it contains the first view of the review's clock hour or the last view of the previous one.
These hourly summaries and the pending reviews are stored in a state table alongside the checkpoint.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.clock import MICROS_PER_SECOND, SECONDS_PER, floor_to_multiple
from shopstream.operators.events import (
    filter_on_time,
    union_with_source,
    filter_non_null_ip,
    with_parsed_item_id,
)
from shopstream.operators.joins import lookup_join
from shopstream.schemas import EVENTS, REVIEWS, VIEWS
from shopstream.scratch import staged
from shopstream.sinks.versioned import Progress, VersionedTable
from shopstream.sources.datasets import stream_dataset
from shopstream.streaming.batches import IdempotentJsonSink, Batch, for_each_batch
from shopstream.streaming.order import ArrivalOrderTracker

FLAGGED_COLUMNS = "ip string, item_id bigint, review_time timestamp"

# A pending row is either a view summary or a review (`posted` is set). All times are in microseconds.
_PENDING_COLUMNS = "ip string, item_id bigint, hour bigint, first_view bigint, last_view bigint, posted bigint"
_HOUR_MICROS = SECONDS_PER["hour"] * MICROS_PER_SECOND
_JOIN_KEYS = ["ip", "item_id"]


def flag_unviewed_reviews(
    spark: SparkSession,
    reviews: str,
    views: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a review to `output` once it has no on-time view in the preceding hour and none can still arrive.

    Either stream may run ahead of the other. At the end of the input, call `flag_remaining_reviews` to
    evaluate the reviews that are still pending.
    """
    pending_table = _pending_table(spark, checkpoint)
    sink = IdempotentJsonSink(spark, output)
    order_trackers = {
        source: ArrivalOrderTracker(spark, checkpoint, source) for source in EVENTS
    }

    def process_batch(batch: Batch) -> None:
        previous_progress = pending_table.latest().progress
        if batch.is_in(previous_progress):
            return
        with staged(spark, _to_pending_rows(batch.rows)) as incoming_df:
            timestamped_df = incoming_df.withColumn(
                "event_time", timestamp_micros(coalesce("first_view", "posted"))
            )
            watermarks = {
                source: tracker.advance(
                    batch, timestamped_df.filter(col("source") == source)
                ).after
                for source, tracker in order_trackers.items()
            }

            state_df = (
                pending_table.read()
                .filter(_should_retain(previous_progress))
                .unionByName(incoming_df.drop("source", "arrived_at"))
            )
            ready_reviews_df = state_df.filter(
                col("posted") < _get_watermark(watermarks, "views")
            )
            sink.append(_find_unviewed_reviews(ready_reviews_df, state_df), batch.name)
            pending_table.append(
                incoming_df.filter(_should_retain(watermarks)),
                {**watermarks, **batch.progress},
                retain=_should_retain(watermarks),
            )

    events = union_with_source(
        stream_dataset(spark, views, VIEWS), stream_dataset(spark, reviews, REVIEWS)
    )
    return for_each_batch(
        events.drop("device_type"), process_batch, checkpoint, every, cache=False
    )


def flag_remaining_reviews(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Evaluate the pending reviews once `flag_unviewed_reviews` has stopped and no more views are expected."""
    pending_table = _pending_table(spark, checkpoint)
    version = pending_table.latest()
    state_df = pending_table.read().filter(_should_retain(version.progress))
    IdempotentJsonSink(spark, output).append(
        _find_unviewed_reviews(state_df.dropna(subset="posted"), state_df),
        f"end-{version.number:012d}",
    )
    pending_table.replace(state_df.filter(isnull("posted")))


def _pending_table(spark: SparkSession, checkpoint: str) -> VersionedTable:
    return VersionedTable(spark, f"{checkpoint}/waiting", _PENDING_COLUMNS)


def _get_watermark(progress: Progress, source: str) -> int:
    """Return the event time before which all of a stream's on-time rows have arrived."""
    return progress.get(source, 0)


def _should_retain(progress: Progress) -> Column:
    """Return a predicate matching pending reviews and the summaries that a pending or future review may need."""
    views_watermark = _get_watermark(progress, "views")
    min_watermark = min(views_watermark, _get_watermark(progress, "reviews"))
    return (col("posted") >= views_watermark) | (
        col("last_view") >= min_watermark - _HOUR_MICROS
    )


def _to_pending_rows(events: DataFrame) -> DataFrame:
    """Convert a batch to pending rows (reviews and hourly view summaries) with their `source` and `arrived_at`."""

    def prepare_events(source: str) -> DataFrame:
        on_time_df = with_parsed_item_id(
            filter_on_time(filter_non_null_ip(events.filter(col("source") == source)))
        )
        return on_time_df.withColumn(
            "hour", floor_to_multiple(col("second") * MICROS_PER_SECOND, _HOUR_MICROS)
        )

    keys = ["source", *_JOIN_KEYS, "hour"]
    event_micros = unix_micros("event_time")
    views = prepare_events("views")
    reviews = prepare_events("reviews")
    summaries_df = views.groupBy(*keys).agg(
        F.min(event_micros).alias("first_view"),
        F.max(event_micros).alias("last_view"),
        F.max("arrived_at").alias("arrived_at"),
    )
    return summaries_df.unionByName(
        reviews.select(*keys, event_micros.alias("posted"), "arrived_at"),
        allowMissingColumns=True,
    )


def _find_unviewed_reviews(reviews: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the `reviews` for which no summary in `state_df` shows a view in the preceding hour."""
    # A batch evaluates reviews from a short time range, so most of the day's summaries can be skipped.
    first_hour, last_hour = (
        hour or 0 for hour in reviews.agg(F.min("hour"), F.max("hour")).first()
    )
    in_range_df = state_df.filter(
        isnotnull("last_view")
        & col("hour").between(first_hour - _HOUR_MICROS, last_hour)
    )
    candidates_df = in_range_df.join(
        reviews.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "left_semi"
    )

    exploded_df = candidates_df.withColumn("ahead", explode(lit([0, _HOUR_MICROS])))
    boundary_views_df = exploded_df.groupBy(
        *_JOIN_KEYS, (col("hour") + col("ahead")).alias("hour")
    ).agg(
        F.min(when(col("ahead") == 0, col("first_view"))).alias("first_of_hour"),
        F.max(when(col("ahead") > 0, col("last_view"))).alias("last_before_hour"),
    )
    joined_df = lookup_join(
        reviews.select(*_JOIN_KEYS, "hour", "posted"),
        boundary_views_df,
        [*_JOIN_KEYS, "hour"],
        "left",
    )
    posted = col("posted")
    was_viewed = (col("first_of_hour") <= posted) | (
        col("last_before_hour") >= posted - _HOUR_MICROS
    )
    return joined_df.filter(~was_viewed.eqNullSafe(True)).select(
        *_JOIN_KEYS, timestamp_micros(posted).alias("review_time")
    )

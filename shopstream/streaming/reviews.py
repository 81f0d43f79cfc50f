"""Streaming deduplication and spam labelling of reviews."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.clock import event_time, is_on_time
from shopstream.learning import spam_model
from shopstream.operators.events import filter_on_time
from shopstream.schemas import REVIEW_FIELDS, REVIEWS
from shopstream.sinks.models import ModelStore
from shopstream.sources.datasets import stream_dataset
from shopstream.streaming.batches import IdempotentJsonSink, Batch, for_each_batch
from shopstream.streaming.state import WATERMARK, MultiplexedStream, OccurrenceCounter


def deduplicate_reviews(
    spark: SparkSession,
    reviews: str,
    output: str,
    set_aside: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated on-time reviews to `output` and quarantine rows that are not on time in `set_aside`.

    An on-time review is also quarantined if it is read more than a day after later ones, since its
    deduplication state would already have been evicted.
    """
    stream = stream_dataset(spark, reviews, REVIEWS)
    on_time_df = (
        filter_on_time(stream).drop("second").withWatermark("event_time", WATERMARK)
    )
    counter = OccurrenceCounter(on_time_df, *REVIEW_FIELDS, "event_time")
    multiplexed = MultiplexedStream(
        timely=counter.stream, untimely=stream.filter(~is_on_time(event_time()))
    )
    output_sink = IdempotentJsonSink(spark, output)
    quarantine_sink = IdempotentJsonSink(spark, set_aside)

    def process_batch(batch: Batch) -> None:
        occurrences_df = multiplexed.part(batch.rows, "timely")
        expired_df = counter.forgotten(occurrences_df).drop("event_time")
        output_sink.append(
            counter.new(occurrences_df).select(*REVIEW_FIELDS), batch.name
        )
        quarantine_sink.append(
            multiplexed.part(batch.rows, "untimely").unionByName(expired_df), batch.name
        )

    return for_each_batch(multiplexed.stream, process_batch, checkpoint, every)


def label_review_stream(
    spark: SparkSession,
    reviews: str,
    model: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score and label every review with the saved spam model and append it to a JSON directory.

    A newly trained model is loaded on the next micro-batch, without a restart. Each review records the
    `model_version` that scored it.
    """
    model_store, sink = ModelStore(spark, model), IdempotentJsonSink(spark, output)
    version = model_store.latest()
    current_model = model_store.load(version)

    def process_batch(batch: Batch) -> None:
        nonlocal version, current_model
        if (latest_version := model_store.latest()) != version:
            version, current_model = latest_version, model_store.load(latest_version)
        labelled_df = spam_model.label_reviews(current_model, batch.rows)
        sink.append(
            labelled_df.withColumn("model_version", lit(version.number)), batch.name
        )

    return for_each_batch(
        stream_dataset(spark, reviews, REVIEWS),
        process_batch,
        checkpoint,
        every,
        cache=False,
    )

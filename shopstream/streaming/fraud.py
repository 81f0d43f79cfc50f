"""Streaming detection and blocking of suspicious IPs in view events."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    row_number,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.clock import (
    MICROS_PER_SECOND,
    event_time,
    is_on_time,
    utc_hour,
)
from shopstream.operators.detection import VIEW_LIMIT, span_rates
from shopstream.operators.events import clean, filter_on_time, filter_non_null_ip
from shopstream.operators.joins import lookup_join
from shopstream.schemas import IPS, VIEWS
from shopstream.scratch import staged
from shopstream.sinks.blocklist import Blocklist
from shopstream.sinks.versioned import KeyedTable, VersionedTable
from shopstream.sources.datasets import read_dataset, stream_dataset
from shopstream.streaming.batches import IdempotentJsonSink, Batch, for_each_batch
from shopstream.streaming.order import WatermarkAdvance, ArrivalOrderTracker
from shopstream.streaming.state import MultiplexedStream, windowed_counts

ALERT_COLUMNS = "ip string, second_start timestamp, view_count bigint"
_UNTIMELY_COLUMNS = "arrival_hour timestamp, row_count bigint"
_CATCH_COLUMNS = "ip string, caught_at timestamp, batch string"
_RATE_COLUMNS = (
    "ip string, view_count bigint, first_second timestamp, last_second timestamp, "
    "views_per_second double, is_suspicious boolean"
)
_BURST = ["ip", "second"]
_LOGGED_UNTIL = "logged_until"


def alert_on_bursts(
    spark: SparkSession,
    views: str,
    alerts: str,
    untimely: str,
    checkpoint: str,
    threshold: int = VIEW_LIMIT,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert an alert for each one-second window in which an IP has more than `threshold` on-time views.

    Rows that are not on time are counted by arrival hour in the `untimely` table.
    """
    alert_table = KeyedTable(
        spark, alerts, ALERT_COLUMNS, ["ip", "second_start"]
    ).created()
    untimely_table = KeyedTable(
        spark, untimely, _UNTIMELY_COLUMNS, ["arrival_hour"]
    ).created()

    # Count untimely rows in the same aggregation, keyed by a null IP and the start of their arrival hour.
    views_df = stream_dataset(spark, views, VIEWS).withColumn(
        "event_time", event_time()
    )
    on_time = is_on_time("event_time")
    keyed_df = views_df.filter(isnotnull("ip") | ~on_time).select(
        when(on_time, col("ip")).alias("ip"),
        when(on_time, col("event_time"))
        .otherwise(utc_hour("arrived_at"))
        .alias("event_time"),
        "arrived_at",
    )
    counts_df = windowed_counts(keyed_df, "1 second", "ip").filter(
        isnull("ip") | (col("view_count") > threshold)
    )

    def process_batch(batch: Batch, _: WatermarkAdvance) -> None:
        alert_table.upsert(
            filter_non_null_ip(batch.rows).withColumnRenamed(
                "window_start", "second_start"
            )
        )
        untimely_table.upsert(
            batch.rows.filter(isnull("ip")).drop("ip").toDF("arrival_hour", "row_count")
        )

    return _for_each_ordered_batch(
        spark, keyed_df, counts_df, process_batch, checkpoint, every
    )


def log_closed_bursts(
    spark: SparkSession,
    views: str,
    output: str,
    checkpoint: str,
    threshold: int = VIEW_LIMIT,
    every: str | None = None,
) -> StreamingQuery:
    """Append each burst to a JSON directory exactly once, after the watermark closes its window.

    Output lags `alert_on_bursts` by a day, but suits consumers that cannot handle updated counts. At the
    end of the input, call `log_remaining_bursts` to flush the last day's bursts.
    """
    open_bursts_table = _open_bursts_table(spark, checkpoint)
    sink = IdempotentJsonSink(spark, output)
    on_time_df = _on_time_views(stream_dataset(spark, views, VIEWS))

    def process_batch(batch: Batch, watermark: WatermarkAdvance) -> None:
        if not batch.is_in(open_bursts_table.latest().progress):
            updates_df = batch.rows.withColumn(
                "second_start", timestamp_seconds("second")
            )
            progress = {_LOGGED_UNTIL: watermark.after, **batch.progress}
            open_bursts_table.append(
                updates_df, progress, retain=_is_open(watermark.before)
            )
        closed_df = open_bursts_table.read().filter(
            _is_open(watermark.before) & ~_is_open(watermark.after)
        )
        sink.append(_final_counts(closed_df), batch.name)

    return _for_each_ordered_batch(
        spark,
        on_time_df,
        _running_bursts(on_time_df, threshold),
        process_batch,
        checkpoint,
        every,
    )


def log_remaining_bursts(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Flush the open bursts once `log_closed_bursts` has stopped and no more views are expected."""
    open_bursts_table = _open_bursts_table(spark, checkpoint)
    version = open_bursts_table.latest()
    remaining_df = open_bursts_table.read().filter(
        _is_open(version.progress.get(_LOGGED_UNTIL, 0))
    )
    IdempotentJsonSink(spark, output).append(
        _final_counts(remaining_df), f"end-{version.number:012d}"
    )
    open_bursts_table.replace(remaining_df.limit(0))


def grow_blocklist(
    spark: SparkSession,
    views: str,
    blocklist: str,
    checkpoint: str,
    threshold: int = VIEW_LIMIT,
    every: str | None = None,
) -> StreamingQuery:
    """Add an IP to the blocklist once it has more than `threshold` on-time views in a one-second window."""
    blocklist_table = Blocklist(spark, blocklist).created()
    on_time_df = _on_time_views(stream_dataset(spark, views, VIEWS))

    def process_batch(batch: Batch, _: WatermarkAdvance) -> None:
        if not batch.rows.isEmpty():
            blocklist_table.add(batch.rows, "burst")

    return _for_each_ordered_batch(
        spark,
        on_time_df,
        _running_bursts(on_time_df, threshold),
        process_batch,
        checkpoint,
        every,
    )


def filter_view_stream(
    spark: SparkSession,
    views: str,
    blocked: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the cleaned views to a JSON directory, reloading the blocked IPs for every micro-batch."""
    sink = IdempotentJsonSink(spark, output)

    def process_batch(batch: Batch) -> None:
        sink.append(clean(batch.rows, read_dataset(spark, blocked, IPS)), batch.name)

    return for_each_batch(
        stream_dataset(spark, views, VIEWS),
        process_batch,
        checkpoint,
        every,
        cache=False,
    )


def block_live(
    spark: SparkSession,
    views: str,
    blocklist: str,
    output: str,
    checkpoint: str,
    threshold: int = VIEW_LIMIT,
    every: str | None = None,
) -> StreamingQuery:
    """Detect and filter in one query, dropping an IP's views that arrive after its first burst is detected.

    Detection times are persisted, so each view is filtered by its own arrival time, regardless of batch
    boundaries. Emitted views cannot be retracted, so batches must be in strict arrival order.
    """
    blocklist_table = Blocklist(spark, blocklist).created()
    sink = IdempotentJsonSink(spark, output)
    detections_table = VersionedTable(spark, f"{checkpoint}/catches", _CATCH_COLUMNS)
    stream = filter_non_null_ip(stream_dataset(spark, views, VIEWS))
    multiplexed = MultiplexedStream(
        views=stream, bursts=_running_bursts(_on_time_views(stream), threshold)
    )
    order_tracker = ArrivalOrderTracker(spark, checkpoint, strict=True)

    def record_detections(batch: Batch, arrived: DataFrame, bursts: DataFrame) -> None:
        on_time_df = filter_on_time(arrived).select(*_BURST, "arrived_at")
        with (
            staged(spark, clean(bursts, blocklist_table.read())) as new_bursts_df,
            staged(
                spark, lookup_join(on_time_df, new_bursts_df, _BURST)
            ) as burst_views_df,
        ):
            detections_table.append(
                _first_detection_times(burst_views_df, threshold).withColumn(
                    "batch", lit(batch.name)
                ),
                batch.progress,
            )

    def process_batch(batch: Batch) -> None:
        # The batch contains every view, so it is too large to cache.
        with staged(spark, batch.rows) as batch_df:
            if batch_df.isEmpty():
                return
            views_df = multiplexed.part(batch_df, "views")
            order_tracker.advance(batch, filter_on_time(views_df))
            if not batch.is_in(detections_table.latest().progress):
                record_detections(batch, views_df, multiplexed.part(batch_df, "bursts"))
            detections_df = detections_table.read()
            new_detections_df = detections_df.filter(col("batch") == batch.name)
            if not new_detections_df.isEmpty():
                blocklist_table.add(new_detections_df, "burst")
            sink.append(
                _filter_allowed_views(views_df, blocklist_table.read(), detections_df),
                batch.name,
            )

    return for_each_batch(
        multiplexed.stream, process_batch, checkpoint, every, cache=False
    )


def track_ip_rates(
    spark: SparkSession,
    views: str,
    rates: str,
    checkpoint: str,
    threshold: float = VIEW_LIMIT,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each IP's views per second, measured from its first view to its last, into a table keyed by IP."""
    rates_df = span_rates(stream_dataset(spark, views, VIEWS)).drop("span_seconds")
    labelled_df = rates_df.withColumn(
        "is_suspicious", col("views_per_second") > threshold
    )
    table = KeyedTable(spark, rates, _RATE_COLUMNS, ["ip"]).created()
    return for_each_batch(
        labelled_df,
        lambda batch: table.upsert(batch.rows),
        checkpoint,
        every,
        cache=False,
    )


def _on_time_views(views: DataFrame) -> DataFrame:
    return filter_on_time(filter_non_null_ip(views))


def _for_each_ordered_batch(
    spark: SparkSession,
    counted: DataFrame,
    counts: DataFrame,
    handle: Callable[[Batch, WatermarkAdvance], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Call `handle` on each batch of `counts` after checking that the watermark dropped no rows of `counted`."""
    multiplexed = MultiplexedStream(
        counts=counts, times=counted.select("event_time", "arrived_at")
    )
    order_tracker = ArrivalOrderTracker(spark, checkpoint)

    def process_batch(batch: Batch) -> None:
        watermark = order_tracker.advance(batch, multiplexed.part(batch.rows, "times"))
        handle(replace(batch, rows=multiplexed.part(batch.rows, "counts")), watermark)

    return for_each_batch(multiplexed.stream, process_batch, checkpoint, every)


def _open_bursts_table(spark: SparkSession, checkpoint: str) -> VersionedTable:
    """Return the state table that stores each burst's running counts until the burst is logged."""
    return VersionedTable(spark, f"{checkpoint}/open_bursts", ALERT_COLUMNS)


def _is_open(watermark_micros: int) -> Column:
    return unix_micros("second_start") + MICROS_PER_SECOND > watermark_micros


def _final_counts(bursts: DataFrame) -> DataFrame:
    return bursts.groupBy("ip", "second_start").agg(
        F.max("view_count").alias("view_count")
    )


def _running_bursts(timely: DataFrame, threshold: int) -> DataFrame:
    """Return the running `view_count` for each IP and second with more than `threshold` on-time views."""
    counts_df = windowed_counts(timely, "1 second", "ip").filter(
        col("view_count") > threshold
    )
    return counts_df.select(
        "ip", unix_seconds("window_start").alias("second"), "view_count"
    )


def _first_detection_times(burst_views_df: DataFrame, threshold: int) -> DataFrame:
    """Return, for each IP, the earliest arrival time at which one of its bursts exceeded the threshold.

    `burst_views_df` holds the batch's views that belong to a burst, each with that burst's running `view_count`.
    """
    prior_counts_df = burst_views_df.groupBy(*_BURST).agg(
        (F.max("view_count") - count("*")).alias("earlier_views")
    )
    arrival_no = row_number().over(Window.partitionBy(*_BURST).orderBy("arrived_at"))
    first_arrivals_df = burst_views_df.withColumn("arrival_no", arrival_no).filter(
        col("arrival_no") <= threshold + 1
    )
    over_threshold_df = first_arrivals_df.join(prior_counts_df, _BURST).filter(
        col("earlier_views") + col("arrival_no") > threshold
    )
    return over_threshold_df.groupBy("ip").agg(F.min("arrived_at").alias("caught_at"))


def _filter_allowed_views(
    arrived: DataFrame, blocked: DataFrame, detections_df: DataFrame
) -> DataFrame:
    """Keep views from unblocked IPs and views that arrived no later than this stream's detection of their IP."""
    combined_df = blocked.select("ip", lit(True).alias("is_blocked")).unionByName(
        detections_df, allowMissingColumns=True
    )
    ip_status_df = combined_df.groupBy("ip").agg(
        F.max("is_blocked").alias("is_blocked"), F.max("caught_at").alias("caught_at")
    )
    is_allowed = isnull("is_blocked") | (col("arrived_at") <= col("caught_at"))
    return (
        lookup_join(arrived, ip_status_df, "ip", "left")
        .filter(is_allowed)
        .select(*arrived.columns)
    )

"""Skew-tolerant stateful streaming operators.

All state is held in aggregations, which Spark partially aggregates before the shuffle. Its other
stateful operators would send every row of a hot IP, or every duplicate of a row, to a single task.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, window

from shopstream.functions.clock import ALLOWED_DELAY_SECONDS

# One second longer than the allowed delay, as Spark drops rows that lie exactly on the watermark.
WATERMARK = f"{ALLOWED_DELAY_SECONDS + 1} seconds"


def windowed_counts(events: DataFrame, window_duration: str, *keys: str) -> DataFrame:
    """Return the running `view_count` per key and tumbling `event_time` window, identified by `window_start`.

    State is evicted once no on-time event can update it, provided events are read in arrival order.
    """
    counts_df = (
        events.withWatermark("event_time", WATERMARK)
        .groupBy(window("event_time", window_duration), *keys)
        .count()
    )
    return counts_df.select(
        col("window.start").alias("window_start"),
        *keys,
        col("count").alias("view_count"),
    )


class OccurrenceCounter:
    """Count how often each key in a batch occurred in earlier batches. A watermarked key enables state eviction.

    `stream` emits the running count of each key in the batch, plus a count of -1 for each of the
    batch's input rows. Summing them gives the count before the batch.
    """

    def __init__(self, events: DataFrame, *keys: str):
        self._keys, self._columns = keys, events.columns
        self._others = [name for name in events.columns if name not in keys]
        decrements_df = events.withColumn("count", lit(-1))
        self.stream = (
            events.groupBy(*keys)
            .count()
            .unionByName(decrements_df, allowMissingColumns=True)
        )

    def tally(self, batch_df: DataFrame) -> DataFrame:
        """Return one event per key in a batch of `stream`, with its running `copies` and `earlier_copies` counts."""
        counts_df = batch_df.groupBy(*self._keys).agg(
            F.max(struct(*self._others)).alias("others"),
            F.max("count").alias("copies"),
            F.sum("count").alias("earlier_copies"),
        )
        return counts_df.select(*self._keys, "others.*", "copies", "earlier_copies")

    def new(self, batch_df: DataFrame) -> DataFrame:
        """Return one event for each key first seen in this batch."""
        return (
            self.tally(batch_df)
            .filter(col("earlier_copies") == 0)
            .select(*self._columns)
        )

    def forgotten(self, batch_df: DataFrame) -> DataFrame:
        """Return one event for each key behind the watermark, where no state remains to detect duplicates."""
        return (
            self.tally(batch_df)
            .filter(col("earlier_copies") < 0)
            .select(*self._columns)
        )


class MultiplexedStream:
    """Union several named streams into one `stream` so that they share micro-batches and a checkpoint."""

    def __init__(self, **streams: DataFrame):
        self._columns = {name: stream.columns for name, stream in streams.items()}
        tagged_streams = (
            stream.withColumn("_origin", lit(name)) for name, stream in streams.items()
        )
        self.stream = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
        )

    def part(self, batch_df: DataFrame, name: str) -> DataFrame:
        """Return the rows of a batch that came from the stream `name`."""
        return batch_df.filter(col("_origin") == name).select(*self._columns[name])

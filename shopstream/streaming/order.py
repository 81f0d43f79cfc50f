"""Detection of out-of-order rows in a stream.

A stream evicts state that no on-time row can update, which assumes files are read in arrival order. If a file is
so far out of order that rows may have been dropped, the stream records those rows and fails before the batch has
any effect. A restart resumes processing; to include the rows, replay the events with a new checkpoint.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, lit, unix_micros

from shopstream.functions.clock import ALLOWED_DELAY_SECONDS, MICROS_PER_SECOND
from shopstream.sinks.versioned import VersionedTable
from shopstream.streaming.batches import Batch

DELAY_MICROS = ALLOWED_DELAY_SECONDS * MICROS_PER_SECOND


class OutOfOrderError(RuntimeError):
    """Raised when on-time rows are read after rows with a much later arrival time."""


class WatermarkAdvance(NamedTuple):
    """The event-time watermark (microseconds) `before` and `after` a batch. All earlier on-time rows have arrived."""

    before: int
    after: int


class ArrivalOrderTracker:
    """Track a stream's watermark and record rows behind it in the versioned table `<checkpoint>/overtaken_<source>`.

    With `strict`, a row is out of order if an earlier batch had any later arrival, even within the allowed delay.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        source: str = "views",
        strict: bool = False,
    ):
        schema = "event_time timestamp, arrived_at timestamp"
        self._table = VersionedTable(spark, f"{checkpoint}/overtaken_{source}", schema)
        self._due = (
            unix_micros("arrived_at") - DELAY_MICROS
            if strict
            else unix_micros("event_time")
        )

    def advance(self, batch: Batch, on_time_df: DataFrame) -> WatermarkAdvance:
        """Advance the watermark using a batch's on-time rows. Raise if any are out of order, except on a retry."""
        progress = self._table.latest().progress
        if batch.is_in(progress):
            return WatermarkAdvance(progress["before"], progress["after"])

        before = progress.get("after", -DELAY_MICROS)
        next_watermark = greatest(
            unix_micros(F.max("arrived_at")) - DELAY_MICROS, lit(before)
        )
        after, out_of_order_count = on_time_df.agg(
            next_watermark, count_if(self._due < before)
        ).first()
        progress = {"before": before, "after": after, **batch.progress}
        if out_of_order_count:
            self._table.append(on_time_df.filter(self._due < before), progress)
            raise OutOfOrderError(
                f"{out_of_order_count} rows came out of order; they are listed in {self._table.path}"
            )
        self._table.record(progress)
        return WatermarkAdvance(before, after)

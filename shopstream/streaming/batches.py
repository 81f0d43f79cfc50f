"""Helpers for starting streaming queries and processing micro-batches idempotently.

Every streaming job accepts `every`, a trigger interval such as "1 minute". When it is set, the job runs
indefinitely at that interval. Otherwise, the job processes all available data and returns.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstream.filesystem import FileSystem
from shopstream.sinks.files import write_json
from shopstream.sinks.versioned import KeyedTable, Progress

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure, Spark replays it with the same stream ID and batch number."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def name(self) -> str:
        """A unique batch name that is stable across replays."""
        return f"{self.stream_id}-{self.number:012d}"

    @property
    def progress(self) -> Progress:
        """The progress marker to commit with this batch's data, so that `is_in` can detect a replay."""
        return {self.stream_id: self.number}

    def is_in(self, progress: Progress) -> bool:
        """Return whether a table's `progress` shows that this batch is already committed."""
        return progress.get(self.stream_id, -1) >= self.number


class IdempotentJsonSink:
    """A JSON Lines sink that writes one subfolder per batch and skips batches it has already written."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._files = FileSystem(spark, path)
        self._files.make_folder(path)

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Write a batch unless a previous attempt already succeeded."""
        folder = f"{self._path}/batch={batch_name}"
        if not self._files.exists(f"{folder}/_SUCCESS"):
            write_json(df.write, folder, "overwrite")


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start the query with trigger interval `every`, or, if unset, block until all available data is processed."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    every: str | None,
    cache: bool = True,
) -> StreamingQuery:
    """Call `handler` on each micro-batch of new rows and updated aggregates.

    With `cache`, each batch is materialized once, which also commits its state, so `handler` may read it any
    number of times or not at all. Empty batches are skipped in this mode.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(
            batch_df,
            batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            ),
            batch_id,
        )
        if not cache:
            handler(batch)
            return
        try:
            row_count = batch_df.persist().count()
            logger.info("batch %d of %s has %d rows", batch_id, checkpoint, row_count)
            if row_count:
                handler(batch)
        finally:
            batch_df.unpersist()

    return start(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        every,
    )


def apply_deltas(table: KeyedTable, deltas: DataFrame) -> DataFrame:
    """Return updated totals for the keys in `deltas` by adding its non-key columns to the values in `table`."""
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas.columns if name not in table.keys
    ]
    current_totals = table.read(among=deltas.select(*table.keys)).select(
        *deltas.columns
    )
    return current_totals.unionByName(deltas).groupBy(*table.keys).agg(*sum_exprs)

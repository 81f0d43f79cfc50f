"""Documents stored in bundles of a few megabytes, for operators that perform a lookup for every word.

One row per word would shuffle many times the corpus size and cause skew by sending all occurrences of a common
phrase to one task. Instead, each bundle batches its lookups, and the results are joined back by bundle ID.
Bundles are bucketed by that ID, so only the lookup results are shuffled, not the texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from shopstream.llm.tasks import (
    apply_cogrouped,
    ship_library,
    get_shuffle_partitions,
    iter_slices,
)
from shopstream.scratch import materialize_bucketed

_BUNDLE_ROWS = 1 << 14

BatchConverter = Callable[[pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class Bundles:
    """A materialized table with one row per `bundle`: its `rows` as compressed Arrow and their uncompressed `size`."""

    table: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        content_col: str,
        bundle_bytes: int,
        convert: BatchConverter | None = None,
    ) -> Self:
        """Materialize `df` as bundles that each hold up to `bundle_bytes` of `content_col`, or a single row.

        If given, `convert` first transforms each batch into the columns to store, in the same Python worker.
        """
        ship_library(df.sparkSession)
        schema = pa.schema({"size": pa.int64(), "rows": pa.binary()})

        def build_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in map(convert, batches) if convert else batches:
                for row_slice in iter_slices(
                    batch[content_col], bundle_bytes, _BUNDLE_ROWS
                ):
                    yield pa.record_batch(
                        [
                            [batch[row_slice].nbytes],
                            [_serialize_batch(batch[row_slice])],
                        ],
                        schema=schema,
                    )

        bundled = df.mapInArrow(build_bundles, from_arrow_schema(schema))
        # The IDs are materialized with the rows, so they are stable across downstream tasks and retries.
        with_ids = bundled.withColumn("bundle", monotonically_increasing_id())
        return cls(
            materialize_bucketed(
                with_ids, "bundle", get_shuffle_partitions(df.sparkSession)
            )
        )

    def total_bytes(self) -> int:
        """Return the total uncompressed size of all rows."""
        return self.table.agg(F.sum("size")).first()[0] or 0

    def map(
        self, func: Callable[[int, pa.Table], list], schema: pa.Schema
    ) -> DataFrame:
        """Apply `func` to each bundle's ID and rows, and return the resulting columns as a DataFrame."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bundle_id, payload in zip(
                    batch["bundle"], batch["rows"], strict=True
                ):
                    yield pa.record_batch(
                        func(bundle_id.as_py(), _deserialize_rows(payload)),
                        schema=schema,
                    )

        return self.table.mapInArrow(process_batches, from_arrow_schema(schema))

    def meet(
        self,
        other: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], list],
        schema: pa.Schema,
    ) -> DataFrame:
        """Like `map`, but cogroup with `other` on `bundle` and also pass the matching rows to `func`."""

        def process_group(bundle: pa.Table, matched_rows: pa.Table) -> list:
            return func(
                bundle["bundle"][0].as_py(),
                _deserialize_rows(bundle["rows"][0]),
                matched_rows,
            )

        return apply_cogrouped(
            self.table.select("bundle", "rows"), other, "bundle", process_group, schema
        )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", compression_level=1), use_threads=False
    )
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_rows(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()

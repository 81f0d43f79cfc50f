"""Helpers for running vectorised text processing in Spark tasks on size-limited slices of Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import from_arrow_schema

from shopstream.filesystem import FileSystem
from shopstream.scratch import create_scratch_folder

# Intermediate arrays use tens of bytes per byte of text, so Spark's batches are sliced to this size.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 11

_PACKAGE_DIR = Path(__file__).parent.parent
_shipped_contexts = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per SparkContext, unless it was already submitted as an archive."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_scratch_folder(spark)}/shopstream-tasks.zip"
        fs = FileSystem(spark, path)
        fs.publish_bytes(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(fs.qualified(path))
        _shipped_contexts.add(spark.sparkContext)


def quoted(name: str) -> Column:
    """Return a column reference, quoting the name to escape special characters."""
    return col("`" + name.replace("`", "``") + "`")


def as_text(name: str = "text") -> Column:
    """Cast a column to string, since an all-null column may have a different type."""
    return quoted(name).cast("string")


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of texts or token lists within both limits. An oversized row gets its own slice."""
    lengths = (
        pc.list_value_length(texts)
        if pa.types.is_nested(texts.type)
        else pc.binary_length(texts)
    )
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        size_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                "right",
            )
        )
        stop = min(max(size_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def with_computed_columns(
    df: DataFrame, compute: Callable[..., list], schema: pa.Schema, *inputs: Column
) -> DataFrame:
    """Add or replace the columns in `schema` by running `compute` in an Arrow UDF.

    `compute` receives a slice of each input and returns one sequence per output column. The first input must be
    text. Only the inputs are serialised to Python. Each such step in a stage uses its own Python worker.
    """
    ship_library(df.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                yield pa.record_batch(
                    compute(*batch[row_slice].flatten()), schema=schema
                ).to_struct_array()

    aliased_inputs = (
        column.alias(f"input_{index}") for index, column in enumerate(inputs)
    )
    result = arrow_udf(process_batches, from_arrow_schema(schema))(
        struct(*aliased_inputs)
    )
    passthrough_columns = [
        quoted(name) for name in df.columns if name.lower() not in schema.names
    ]
    # Use a generator instead of a projection so downstream filters do not re-evaluate the UDF.
    return df.select(*passthrough_columns, inline(array(result)))


def map_slices(
    df: DataFrame, compute: Callable[..., list], schema: pa.Schema
) -> DataFrame:
    """Map each slice of `df` to any number of rows matching `schema`. The first input column must be text."""
    ship_library(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch.column(0)):
                yield pa.record_batch(compute(*batch[row_slice].columns), schema=schema)

    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    key: str,
    compute: Callable[[pa.Table, pa.Table], list],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup both sides by `key` and apply `compute`, which returns the output columns. Groups must be small."""
    ship_library(left.sparkSession)

    def process_group(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return pa.table(compute(left_rows, right_rows), schema=schema)

    # Both sides may share lineage, so re-alias the columns to avoid ambiguous references.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(key) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        process_group, from_arrow_schema(schema)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Link 64-bit fingerprints within a Hamming distance using pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on
their distance. A pair is pruned if the largest difference between its rows of the table exceeds the threshold,
and only the remaining candidates are compared bit by bit.

A single table of all fingerprints would not fit in one task, so they are first bucketed into cells, each with its
own table. The bits are split into more bands than the number of bits allowed to differ, so similar fingerprints
match on some bands and share the corresponding cell.

An oversized cell is split into parts, and each part is first linked independently. Such cells mostly hold near
duplicates of one text, so this already connects most of the cell into one component, its core. Further edges within
the core would be redundant, so only fingerprints outside it are compared with all others. Connectivity is preserved
regardless of cell size.
"""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shopstream.llm.arrays import run_start_mask, mix64
from shopstream.llm.tasks import ship_library
from shopstream.operators.graphs import connected_components
from shopstream.operators.joins import join_group_aggregates
from shopstream.scratch import materialize

BITS = 64
MAX_DISTANCE = 10
PIVOTS = mix64(np.arange(1, 33))

_TARGET_CELL_SIZE = 128
_MAX_PART_SIZE = 1024


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, largest_part: int = _MAX_PART_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct `fingerprint` values just as all pairs within `max_distance` would.

    A cell emits at most one edge per fingerprint, so a group of near duplicates does not yield all its pairs.
    No distance table has more than about twice `largest_part` rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    ship_library(fingerprints.sparkSession)
    masks = lit(build_cell_masks(fingerprints.count(), max_distance))
    cells = transform(
        masks, lambda mask: xxhash64(mask, col("fingerprint").bitwiseAND(mask))
    )
    bucketed = fingerprints.select("fingerprint", explode(cells).alias("cell"))
    oversized_cells = materialize(
        bucketed.groupBy("cell").count().filter(col("count") > 2 * largest_part)
    )
    if oversized_cells.isEmpty():
        return _find_cell_edges(bucketed, max_distance)

    with_counts = join_group_aggregates(
        bucketed, oversized_cells, "cell", "count", "left"
    )
    salt = pmod(
        xxhash64("cell", "fingerprint"), ceil(col("count") / (2 * largest_part))
    )
    part_edges = materialize(
        _find_cell_edges(
            with_counts.withColumn("cell", xxhash64("cell", salt)), max_distance
        )
    )
    members = _with_core_components(
        with_counts.filter(col("count").isNotNull()), part_edges
    )
    return part_edges.union(
        _find_cell_edges(_split_and_pair_cells(members, largest_part), max_distance)
    )


def build_cell_masks(num_fingerprints: int, max_distance: int) -> np.ndarray:
    """Build masks such that at least one excludes any `max_distance` bits, wide enough to keep typical cells small."""
    matching_bands = next(
        n
        for n in count(1)
        if num_fingerprints <= _TARGET_CELL_SIZE << BITS * n // (max_distance + n)
    )
    num_bands = max_distance + matching_bands
    band_combinations = combinations(range(num_bands), matching_bands)
    masks = [
        sum(1 << bit for bit in range(BITS) if bit % num_bands in bands)
        for bands in band_combinations
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _find_cell_edges(cells: DataFrame, max_distance: int) -> DataFrame:
    """Find the edges between fingerprints within each `cell`."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, values in _iter_complete_cells(batches):
            yield pa.record_batch(
                list(_link_within_cells(cell_ids, values, max_distance)),
                names=["a", "b"],
            )

    sorted_cells = (
        cells.select("cell", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return sorted_cells.mapInArrow(link_partition, "a long, b long")


def _with_core_components(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the rows of cells with multiple components, adding `component` and the cell's `size` and `core`."""
    components = connected_components(edges).toDF("fingerprint", "component")
    component = coalesce("component", "fingerprint").alias("component")
    members = materialize(
        cells.join(components, "fingerprint", "left").select(
            "cell", "fingerprint", component
        )
    )
    sizes = members.groupBy("cell", "component").agg(F.count("*").alias("size"))
    cores = sizes.groupBy("cell").agg(
        F.max(struct("size", "component")).alias("core"), F.sum("size").alias("size")
    )
    return join_group_aggregates(
        members, cores.filter("core.size < size"), "cell", "size"
    )


def _split_and_pair_cells(members: DataFrame, largest_part: int) -> DataFrame:
    """Split each cell into parts, core parts last, and create a cell for every pair except core-core pairs."""
    non_core_parts = ceil((col("size") - col("core.size")) / largest_part)
    core_parts = ceil(col("core.size") / largest_part)
    in_core = col("component") == col("core.component")
    hashed = xxhash64("fingerprint")
    part = when(in_core, non_core_parts + pmod(hashed, core_parts)).otherwise(
        pmod(hashed, non_core_parts)
    )
    partner_parts = when(in_core, non_core_parts).otherwise(non_core_parts + core_parts)
    paired = members.withColumn(
        "partner", explode(array_remove(sequence(lit(0), partner_parts - 1), part))
    )
    return paired.withColumn(
        "cell", xxhash64("cell", least(part, "partner"), greatest(part, "partner"))
    )


def _iter_complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into arrays of cell ids and fingerprints so that no cell spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _link_within_cells(
    cell_ids: np.ndarray, values: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root fingerprint to the root of its component within its cell."""
    pivot_table = np.bitwise_count(values.view(np.uint64) ^ PIVOTS[:, None]).astype(
        np.int8
    )
    # Only rows with nearby sort keys share a cell and pass the first pivot's filter.
    sort_keys = np.cumsum(run_start_mask(cell_ids)) * 2 * BITS + pivot_table[0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    pivot_table = np.ascontiguousarray(pivot_table[1:, order])
    values = values[order]

    roots = np.arange(len(values))
    active = roots.copy()
    for gap in count(1):
        active = active[active + gap < len(values)]
        active = active[sort_keys[active + gap] - sort_keys[active] <= max_distance]
        if not len(active):
            break
        left = active[roots[active] != roots[active + gap]]
        for distances in pivot_table:
            left = left[np.abs(distances[left] - distances[left + gap]) <= max_distance]
        left = left[
            np.bitwise_count((values[left] ^ values[left + gap]).view(np.uint64))
            <= max_distance
        ]
        _union_components(roots, left, left + gap)
    is_non_root = values != values[roots]
    return values[is_non_root], values[roots[is_non_root]]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each pair in place, compressing paths so every member points directly to its root."""
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents

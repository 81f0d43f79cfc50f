"""Remove passages duplicated from earlier documents using relative Lempel-Ziv parsing (Kuruppu et al. 2010).

Each document is split into reference blocks, which overlap so that every window of words fits within one block.
An index over all windows maps each bundle of documents to the blocks that contain the first occurrence of any of
its windows. Those blocks are sent to the bundle, and its documents are greedily factorized against them, word by
word. Hashes only select candidate blocks: every removed passage is verified by direct comparison.

The index is built in two steps. Adjacent windows usually share an anchor (minimizer), the smallest hash of a
shorter n-gram within them, and a window whose anchor is unique in the corpus needs no lookup.
The remaining windows are partitioned by anchor for lookup, so adjacent windows request their block only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    transform,
)

from shopstream.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    expand_ranges,
    run_start_mask,
    sequence_hashes,
)
from shopstream.llm.bundles import Bundles
from shopstream.llm.tasks import as_text, iter_slices
from shopstream.llm.words import to_utf8_bytes, split_words
from shopstream.scratch import materialize

_BUNDLE_BYTES = 4 << 20
_WINDOWS_PER_BLOCK = 128

# An anchor collision only costs an extra lookup, so anchors are truncated.
_ANCHOR_MASK = np.uint64((1 << 48) - 1)

# Above this anchor frequency, windows are partitioned by their own hashes to avoid skew.
_COMMON_ANCHOR = 1_000
_SHARD_MASK = (1 << 24) - 1

_ANCHORS = pa.schema(dict.fromkeys(("anchor", "bundle", "occurrences"), pa.int64()))
_PLACES = pa.schema(
    dict.fromkeys(("window", "shard", "doc_id", "bundle", "block"), pa.int64())
    | {"recurs": pa.bool_()}
)
_BLOCKS = pa.schema(
    dict.fromkeys(("reader", "bundle", "block", "doc_id", "first_word"), pa.int64())
    | {"text": pa.binary()}
)


class Factor(NamedTuple):
    """A run of `length` words at word offset `start` that matches document `source_id` at offset `source_start`."""

    start: int
    length: int
    source_id: int
    source_start: int


_RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "factors": pa.list_(pa.struct(dict.fromkeys(Factor._fields, pa.int64()))),
    }
)


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 13, bundle_bytes: int = _BUNDLE_BYTES
) -> DataFrame:
    """Remove each run of at least `min_words` words that also occurs in a document with a smaller `doc_id`.

    For each row, returns `doc_id`, the remaining `text`, `n_words`, `n_removed` and the removed `factors`, which
    may overlap. Words are split on ASCII whitespace and compared without normalization, against the original input
    rather than the deduplicated text. The whitespace following a removed word is also removed.

    Duplicates within a document or between rows with the same id are kept. A row with a null id is neither
    deduplicated nor used as a source. Null text stays null and has no words. Other columns are ignored,
    texts are never truncated, and empty input yields empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    bundles = Bundles.of(
        documents.select(col("doc_id").cast("long"), as_text()), "text", bundle_bytes
    )
    index = _Index(min_words)

    repeated_anchors = _find_repeated_anchors(bundles.map(index.anchors, _ANCHORS))
    requests = materialize(
        _build_block_requests(
            bundles.meet(repeated_anchors, index.shared_windows, _PLACES)
        )
    )
    references = _fetch_reference_blocks(bundles, index, requests)
    deduped = bundles.meet(
        references,
        lambda _, rows, blocks: _deduplicate_bundle(rows, blocks, min_words),
        _RESULT,
    )
    return deduped.withColumn("text", as_text())


class _Windows:
    """Sliding word windows over a batch of documents, each identified by the position of its first word."""

    def __init__(self, rows: pa.Table, size: int):
        self.size = size
        self.texts = to_utf8_bytes(rows["text"])
        self.doc_ids = rows["doc_id"].fill_null(0).to_numpy()
        self.words = split_words(self.texts)
        self.counts = np.where(
            rows["doc_id"].is_valid().to_numpy(),
            (self.words.counts - size + 1).clip(min=0),
            0,
        )
        self.block_bounds = lengths_to_offsets(-(-self.counts // _WINDOWS_PER_BLOCK))

    @cached_property
    def starts(self) -> np.ndarray:
        return expand_ranges(
            self.words.bounds[:-1], self.words.bounds[:-1] + self.counts
        )[1]

    def hashes(self) -> np.ndarray:
        return self._phrase_hashes(self.size)[self.starts].view(np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Run-length encode each document's window anchors, returning the anchors and run lengths."""
        max_offset = 2 * self.size // 5
        ngram_hashes = self._phrase_hashes(self.size - max_offset)
        anchors = reduce(
            np.minimum,
            (ngram_hashes[self.starts + offset] for offset in range(max_offset + 1)),
        )
        run_starts = np.flatnonzero(
            run_start_mask(anchors, self.words.owners[self.starts])
        )
        return (anchors[run_starts] & _ANCHOR_MASK).view(np.int64), np.diff(
            run_starts, append=len(anchors)
        )

    def byte_at(self, doc_idx: int, word: int) -> int:
        """Return a word's byte offset in its document, or the text length if the word index is past the end."""
        position = self.words.bounds[doc_idx] + word
        in_bounds = position < self.words.bounds[doc_idx + 1]
        return (
            self.words.byte_starts[position] if in_bounds else len(self.texts[doc_idx])
        )

    def _phrase_hashes(self, length: int) -> np.ndarray:
        return sequence_hashes(
            self.words.distinct_hashes.view(np.uint64)[self.words.codes], length
        )


@dataclass(frozen=True)
class _Index:
    """Per-bundle steps for finding the reference blocks for windows of `size` words."""

    size: int

    def anchors(self, bundle: int, rows: pa.Table) -> list:
        anchors, _ = _Windows(rows, self.size).anchors()
        keys, occurrences = np.unique(anchors, return_counts=True)
        return [keys, np.full(len(keys), bundle), occurrences]

    def shared_windows(
        self, bundle: int, rows: pa.Table, repeated_anchors: pa.Table
    ) -> list:
        """Find the first document and block in this bundle for each window with a repeated anchor.

        Also flags whether the window recurs in a later document of the bundle.
        """
        windows = _Windows(rows, self.size)
        anchors, run_lengths = windows.anchors()
        anchor_idx = (
            pc.index_in(anchors, repeated_anchors["anchor"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        anchor_idx = np.repeat(anchor_idx, run_lengths)
        is_shared = anchor_idx >= 0

        hashes, starts, anchor_idx = (
            windows.hashes()[is_shared],
            windows.starts[is_shared],
            anchor_idx[is_shared],
        )
        is_common, anchors = (
            repeated_anchors[name].to_numpy()[anchor_idx]
            for name in ("is_common", "anchor")
        )
        shards = np.where(is_common, hashes, anchors) & _SHARD_MASK
        doc_indices = windows.words.owners[starts]
        blocks = (
            windows.block_bounds[doc_indices]
            + (starts - windows.words.bounds[doc_indices]) // _WINDOWS_PER_BLOCK
        )
        order = np.lexsort((windows.doc_ids[doc_indices], hashes))
        hashes = hashes[order]
        doc_ids = windows.doc_ids[doc_indices[order]]
        blocks = blocks[order]
        first = run_start_mask(hashes)
        recurs = doc_ids[np.roll(first, -1)] > doc_ids[first]
        columns = (
            hashes[first],
            shards[order[first]],
            doc_ids[first],
            np.full(len(recurs), bundle),
            blocks[first],
            recurs,
        )
        # Adjacent windows differ in little except their hash, so sorting by position improves compression.
        by_position = np.argsort(starts[order[first]])
        return [column[by_position] for column in columns]

    def cut_blocks(self, _: int, rows: pa.Table, requests: pa.Table) -> list:
        windows = _Windows(rows, self.size)
        blocks = requests["block"].to_numpy()
        doc_indices = np.searchsorted(windows.block_bounds, blocks, "right") - 1
        word_offsets = (blocks - windows.block_bounds[doc_indices]) * _WINDOWS_PER_BLOCK
        length = _WINDOWS_PER_BLOCK + self.size - 1
        texts = [
            windows.texts[doc_idx][
                windows.byte_at(doc_idx, start) : windows.byte_at(
                    doc_idx, start + length
                )
            ]
            for doc_idx, start in zip(doc_indices, word_offsets, strict=True)
        ]
        return [
            requests["reader"],
            requests["bundle"],
            blocks,
            windows.doc_ids[doc_indices],
            word_offsets,
            texts,
        ]


def _find_repeated_anchors(anchors: DataFrame) -> DataFrame:
    """Return each bundle's anchors that occur more than once in the corpus, at most one row per anchor and bundle."""
    totals = anchors.withColumn(
        "total", F.sum("occurrences").over(Window.partitionBy("anchor"))
    )
    return totals.filter("total > 1").select(
        "bundle", "anchor", (col("total") > _COMMON_ANCHOR).alias("is_common")
    )


def _build_block_requests(locations: DataFrame) -> DataFrame:
    """Return the (`bundle`, `block`) pairs that each `reader` needs. A window has at most one location per bundle."""
    first_location = F.min(struct("doc_id", "bundle", "block")).over(
        Window.partitionBy("window", "shard")
    )
    with_first = locations.repartition("shard").withColumn("first", first_location)
    duplicates = with_first.filter(
        (col("doc_id") > col("first.doc_id")) | col("recurs")
    )
    requests = duplicates.select(
        col("bundle").alias("reader"), "first.bundle", "first.block"
    )
    # A long passage's windows request the same blocks from every task, so pack 64 adjacent blocks into one bitmap row.
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("block") % 64).cast("int")
    )
    start = (col("block") - col("block") % 64).alias("start")
    bitmaps = requests.groupBy("reader", "bundle", start).agg(bit_or(bit).alias("bits"))
    offsets = F.filter(
        sequence(lit(0), lit(63)), lambda offset: bit_get("bits", offset) == 1
    )
    blocks = transform(offsets, lambda offset: col("start") + offset)
    return bitmaps.select("reader", "bundle", explode(blocks).alias("block"))


def _fetch_reference_blocks(
    bundles: Bundles, index: _Index, requests: DataFrame
) -> DataFrame:
    """Extract each requested block once and key it by the `bundle` that reads it.

    A block with one reader is routed directly. A join replicates the others to every bundle that requested them.
    """
    blocks = requests.groupBy("bundle", "block").agg(
        F.min("reader").alias("reader"), count("*").alias("readers")
    )
    single_reader = bundles.meet(
        blocks.filter("readers = 1"), index.cut_blocks, _BLOCKS
    )
    multi_reader = bundles.meet(blocks.filter("readers > 1"), index.cut_blocks, _BLOCKS)
    routed = single_reader.unionByName(
        requests.join(multi_reader.drop("reader"), ["bundle", "block"])
    )
    return routed.select(col("reader").alias("bundle"), "doc_id", "first_word", "text")


def _deduplicate_bundle(rows: pa.Table, references: pa.Table, size: int) -> list:
    """Remove repeated passages from a bundle's documents, processing reference blocks in bundle-sized batches."""
    references = references.sort_by(
        [(name, "ascending") for name in ("doc_id", "first_word", "text")]
    )
    factors = [[] for _ in range(len(rows))]
    for batch in list(
        iter_slices(references["text"], _BUNDLE_BYTES, len(references))
    ) or [slice(0, 0)]:
        windows = _Windows(
            pa.concat_tables([rows, references[batch]], promote_options="permissive"),
            size,
        )
        for doc_idx, factor in _greedy_factors(
            windows, references["first_word"][batch].to_numpy()
        ):
            factors[doc_idx].append(factor)

    factors = [_merge_factors(matches) for matches in factors]
    cleaned, n_removed = zip(
        *(_remove_factors(windows, i, matches) for i, matches in enumerate(factors)),
        strict=True,
    )
    texts = pa.array(cleaned, pa.binary(), mask=rows["text"].is_null().to_numpy())
    return [
        rows["doc_id"],
        texts,
        windows.words.counts[: len(rows)],
        list(n_removed),
        factors,
    ]


def _greedy_factors(
    windows: _Windows, word_offsets: np.ndarray
) -> Iterator[tuple[int, Factor]]:
    """Factorize documents against the reference blocks that follow them in `windows`.

    `word_offsets` gives each block's start in its source document. A factor is extended for as long as its source
    matches. Parsing then resumes at the first window that crosses the factor's end, rather than at the end itself,
    because that window may start a match with another source.
    """
    num_docs = len(windows.texts) - len(word_offsets)
    codes = windows.words.codes
    doc_indices = windows.words.owners
    bounds = windows.words.bounds
    num_doc_windows = windows.counts[:num_docs].sum()
    hashes, reference_hashes = np.split(windows.hashes(), [num_doc_windows])
    unique_hashes, first_indices = np.unique(reference_hashes, return_index=True)
    match_indices = find_in_sorted(unique_hashes, hashes)
    starts = windows.starts[:num_doc_windows][match_indices >= 0]
    sources = windows.starts[
        num_doc_windows + first_indices[match_indices[match_indices >= 0]]
    ]
    has_earlier_source = (
        windows.doc_ids[doc_indices[starts]] > windows.doc_ids[doc_indices[sources]]
    )
    starts = starts[has_earlier_source]
    sources = sources[has_earlier_source]

    cursor = 0
    while cursor < len(starts):
        start, source = starts[cursor], sources[cursor]
        doc_idx = doc_indices[start]
        block_idx = doc_indices[source]
        max_length = min(bounds[doc_idx + 1] - start, bounds[block_idx + 1] - source)
        mismatches = np.flatnonzero(
            codes[start : start + max_length] != codes[source : source + max_length]
        )
        length = mismatches[0] if len(mismatches) else max_length
        if length >= windows.size:
            source_start = (
                word_offsets[block_idx - num_docs] + source - bounds[block_idx]
            )
            yield doc_idx, Factor(
                start - bounds[doc_idx],
                length,
                windows.doc_ids[block_idx],
                source_start,
            )
        cursor = starts.searchsorted(start + max(length - windows.size, 0), "right")


def _merge_factors(factors: list[Factor]) -> list[Factor]:
    """Sort the factors, drop those contained in another, and merge those split only by a block boundary."""
    merged = []
    for factor in sorted(factors, key=lambda factor: (factor.start, -factor.length)):
        last = merged[-1] if merged else None
        if last is None or factor.start > last.start + last.length:
            merged.append(factor)
        elif (
            merged_length := factor.start + factor.length - last.start
        ) <= last.length:
            continue
        elif (factor.source_id, factor.source_start - factor.start) == (
            last.source_id,
            last.source_start - last.start,
        ):
            merged[-1] = last._replace(length=merged_length)
        else:
            merged.append(factor)
    return merged


def _remove_factors(
    windows: _Windows, doc_idx: int, factors: list[Factor]
) -> tuple[bytes, int]:
    """Remove the words covered by the sorted `factors`; return the remaining text and the number of words removed."""
    text = windows.texts[doc_idx]
    segments = []
    n_removed = 0
    word_offset = 0
    byte_offset = 0
    for start, length, *_ in factors:
        segments.append(text[byte_offset : windows.byte_at(doc_idx, start)])
        n_removed += start + length - max(start, word_offset)
        word_offset = start + length
        byte_offset = windows.byte_at(doc_idx, word_offset)
    return b"".join([*segments, text[byte_offset:]]), n_removed

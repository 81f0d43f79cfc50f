"""Detect benchmark contamination in documents using word-level Wu-Manber search."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct

from shopstream.llm.arrays import distinct_pairs, expand_ranges, run_start_mask
from shopstream.llm.tasks import as_text, quoted, with_computed_columns
from shopstream.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    to_utf8_bytes,
    split_words,
)
from shopstream.llm.wu_manber import Patterns
from shopstream.scratch import materialize

# The search tables take about 30 bytes per byte of benchmark text, and every Python worker holds a copy.
_MAX_BENCHMARK_BYTES = 8 << 20
_BYTES_PER_ITEM = 16

_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_MATCHES_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    benchmark_bytes: int = _MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Search the documents for benchmark windows and add `n_words`, `n_hit`, `hit_spans` and `item_ids`.

    Words are ASCII-lowercased runs of letters, digits and non-ASCII characters. A window is `window` consecutive
    words of an item's `text`, or the whole item if it is shorter. `hit_spans` holds the word ranges covered by
    any match, and `item_ids` holds the distinct ids of the matched items as sorted strings.

    Texts are never truncated, and null texts have no words. An empty benchmark matches nothing, duplicate items
    count once, and an item with a null `item_id` still matches but is not listed. Each input row produces one output
    row, and other columns are preserved unless they share a name with an output column. The benchmark is broadcast
    to avoid a shuffle. If it exceeds `benchmark_bytes`, it is split into partitions of that size that are searched
    sequentially, and any item over the limit is split across partitions. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    previous_matches = [
        array().cast("array<struct<start: long, stop: long>>"),
        array().cast("array<string>"),
    ]
    for partition_idx, items in enumerate(
        _partition_benchmark(benchmark, window, benchmark_bytes)
    ):
        if partition_idx:
            documents = materialize(documents)
            previous_matches = [col("hit_spans"), col("item_ids")]
        documents = _with_benchmark_matches(
            documents, _Index.of(items, window), previous_matches
        )
    return documents


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents in which `find_benchmark_passages` finds a match, leaving the rest unchanged."""
    rows = documents.select(
        struct(*map(quoted, documents.columns)).alias("row"), "text"
    )
    return (
        find_benchmark_passages(rows, benchmark, window)
        .filter("n_hit = 0")
        .select("row.*")
    )


@dataclass(frozen=True)
class _WindowTable:
    """Search table for windows of one length. Pattern `i` occurs in `items[bounds[i]:bounds[i + 1]]`."""

    patterns: Patterns
    bounds: np.ndarray
    items: np.ndarray


@dataclass(frozen=True)
class _Index:
    """Index of a benchmark partition. One table per window length keeps short items from limiting shift distances."""

    symbols: dict[bytes, int]
    item_ids: list[str | None]
    tables: list[_WindowTable]

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], window: int) -> "_Index":
        words = _tokenize([text for _, text in items])
        lengths = words.counts.clip(max=window)
        tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            range_idx, starts = expand_ranges(
                words.bounds[item_idx], words.bounds[item_idx + 1] - length + 1
            )
            patterns, pattern_ids = Patterns.of(
                sliding_window_view(words.codes, length)[starts]
            )
            pattern_ids, pattern_items = distinct_pairs(
                pattern_ids, item_idx[range_idx]
            )
            tables.append(
                _WindowTable(
                    patterns,
                    np.searchsorted(pattern_ids, np.arange(len(patterns.keys) + 1)),
                    pattern_items,
                )
            )
        return cls(
            {word: code for code, word in enumerate(words.distinct)},
            [item_id for item_id, _ in items],
            tables,
        )

    def search(
        self, texts: pa.Array, previous_spans: pa.Array, previous_item_ids: pa.Array
    ) -> list:
        words = _tokenize(to_utf8_bytes(texts))
        token_ids = np.fromiter(
            map(self.symbols.get, words.distinct, repeat(-1)), np.int32
        )[words.codes]
        matched_ids = [set(ids) for ids in previous_item_ids.to_pylist()]
        is_hit = np.zeros(len(token_ids), bool)
        for doc_start, spans in zip(
            words.bounds[:-1], previous_spans.to_pylist(), strict=True
        ):
            for span in spans:
                is_hit[doc_start + span["start"] : doc_start + span["stop"]] = True

        for table in self.tables:
            starts, pattern_ids = table.patterns.search(token_ids)
            in_same_doc = (
                words.owners[starts] == words.owners[starts + table.patterns.length - 1]
            )
            starts = starts[in_same_doc]
            pattern_ids = pattern_ids[in_same_doc]
            for offset in range(table.patterns.length):
                is_hit[starts + offset] = True
            for doc_idx, pattern_id in zip(
                *distinct_pairs(words.owners[starts], pattern_ids), strict=True
            ):
                item_idx = table.items[
                    table.bounds[pattern_id] : table.bounds[pattern_id + 1]
                ]
                matched_ids[doc_idx].update(
                    map(self.item_ids.__getitem__, item_idx.tolist())
                )

        n_hit = np.bincount(words.owners[is_hit], minlength=len(texts))
        spans = [
            _flags_to_spans(is_hit[a:b]) if count else []
            for count, (a, b) in zip(n_hit, pairwise(words.bounds), strict=True)
        ]
        return [
            words.counts,
            n_hit,
            spans,
            [sorted(ids - {None}) for ids in matched_ids],
        ]


def _with_benchmark_matches(
    documents: DataFrame, index: _Index, previous_matches: list[Column]
) -> DataFrame:
    broadcast_index = documents.sparkSession.sparkContext.broadcast(index)
    return with_computed_columns(
        documents,
        lambda *columns: broadcast_index.value.search(*columns),
        _MATCHES_SCHEMA,
        as_text(),
        *previous_matches
    )


def _partition_benchmark(
    benchmark: DataFrame, window: int, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield the items in one or more partitions, each exceeding `max_bytes` by at most one window."""
    items = benchmark.select(as_text("item_id"), as_text().cast("binary")).filter(
        col("text").isNotNull()
    )
    partition, partition_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        for chunk in _split_with_overlap(bytes(text), window, max_bytes):
            if partition and partition_bytes + len(chunk) > max_bytes:
                yield partition
                partition, partition_bytes = [], 0
            partition.append((item_id, chunk))
            partition_bytes += len(chunk) + _BYTES_PER_ITEM
    yield partition


def _split_with_overlap(text: bytes, window: int, max_bytes: int) -> list[bytes]:
    """Split `text` into overlapping chunks, each with exactly the windows that start in one `max_bytes` range."""
    if len(text) <= max_bytes:
        return [text]
    word_starts = _tokenize([text]).byte_starts
    window_starts = word_starts[: max(len(word_starts) - window + 1, 1)]
    first_word_idx = np.flatnonzero(run_start_mask(window_starts // max_bytes))
    stops = [*word_starts[first_word_idx[1:] + window - 1], len(text)]
    return [
        text[start:stop]
        for start, stop in zip(word_starts[first_word_idx], stops, strict=False)
    ]


def _tokenize(texts: list[bytes]) -> TokenizedTexts:
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def _flags_to_spans(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2], strict=True))

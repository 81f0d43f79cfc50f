import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from shopstream.llm import repeats
from shopstream.llm.repeats import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.shapes import measure_shuffle_bytes


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def brute_force(rows: list[tuple], window_size: int) -> Counter:
    tokenized = [(doc_id, tokenize(text)) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(words) - window_size + 1):
            first_doc_ids.setdefault(words[i : i + window_size], doc_id)
    results = Counter()
    for doc_id, words in tokenized:
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        removed = {
            i + offset
            for i in starts
            if first_doc_ids[words[i : i + window_size]] < doc_id
            for offset in range(window_size)
        }
        results[
            doc_id,
            tuple(word for i, word in enumerate(words) if i not in removed),
            len(words),
            len(removed),
        ] += 1
    return results


def make_overlapping_documents(seed: int, vocab_size: int) -> list[tuple]:
    """Generate documents that copy passages from each other, with randomly assigned IDs."""
    rng = random.Random(seed)
    texts = [prose(seed, 700, vocab_size).split(), ["same"] * 400]
    for doc_index in range(80):
        words = []
        for passage_index in range(rng.randint(1, 5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            words += source[start : start + rng.choice([6, 7, 12, 13, 14, 140, 300])]
            words += prose(
                (doc_index, passage_index), rng.choice([0, 0, 1, 20]), vocab_size
            ).split()
        texts.append(words)
    rows = [
        (rng.randrange(-40, 200) << 50, rng.choice(" \n\t").join(words))
        for words in texts
    ]
    return [*rows, *rows[:3], (None, rows[0][1]), *enumerate(EDGE_CASE_TEXTS * 2)]


@pytest.mark.parametrize(
    ("size", "vocabulary", "bundle_bytes"),
    [(13, 5_000, 3_000), (13, 2, 1 << 20), (2, 50, 500)],
)
def test_passage_deduplication_matches_brute_force(
    spark, size, vocabulary, bundle_bytes
):
    rows = make_overlapping_documents(size, vocabulary)
    actual = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "factors"), size, bundle_bytes
    ).collect()
    assert Counter(
        (row.doc_id, tokenize(row.text), *row[2:4]) for row in actual
    ) == brute_force(rows, size)


def test_detects_duplicate_windows_with_frequent_anchors(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_COMMON_ANCHOR", 4)
    rows = make_overlapping_documents(13, 5_000)
    actual = remove_repeated_passages(
        documents(spark, rows), bundle_bytes=3_000
    ).collect()
    assert Counter(
        (row.doc_id, tokenize(row.text), *row[2:4]) for row in actual
    ) == brute_force(rows, 13)


def test_detects_window_across_factor_boundary_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, "x c d e"),
        (3, " keep\n\na b\tc d e  this\n"),
        (4, None),
        (5, "p q r p q r"),
    ]
    result = sorted(
        remove_repeated_passages(documents(spark, rows), min_words=3).collect()
    )
    assert [row.text for row in result] == [
        "a b c d",
        "x c d e",
        " keep\n\nthis\n",
        None,
        "p q r p q r",
    ]
    assert result[2].factors == [(1, 4, 1, 0), (3, 3, 2, 1)]


def test_frequent_and_long_duplicates_yield_one_factor_each(spark):
    words = prose("long", 200_000).split()
    rows = [
        (0, " ".join(words)),
        (1, " ".join(["new", *words])),
        *((n, " ".join(words[500:560])) for n in range(2, 500)),
    ]
    result = sorted(
        remove_repeated_passages(documents(spark, rows), bundle_bytes=100_000).collect()
    )
    assert [row.factors for row in result] == [
        [],
        [(1, 200_000, 0, 0)],
        *[[(0, 60, 0, 500)]] * 498,
    ]


def test_index_shards_are_not_materialized_in_python_workers(spark, monkeypatch):
    monkeypatch.setattr(
        GroupedData,
        "applyInArrow",
        lambda *_: pytest.fail("a group in Python cannot spill"),
    )
    rows = [(doc_id, f"a b c own{doc_id}") for doc_id in range(3)]
    result_df = remove_repeated_passages(
        documents(spark, rows), min_words=3, bundle_bytes=1
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        "a b c own0",
        "own1",
        "own2",
    ]


def test_texts_without_duplicate_passages_are_not_shuffled(spark):
    # Use long, incompressible random words so the index is small relative to the text.
    rng = random.Random(0)
    tables_before = spark.catalog.listTables()
    rows = [
        (doc_id, " ".join(rng.randbytes(200).hex() for _ in range(50)))
        for doc_id in range(50)
    ]
    actual = []

    def run_deduplication():
        actual.extend(
            remove_repeated_passages(
                documents(spark, rows), bundle_bytes=100_000
            ).collect()
        )

    assert (
        measure_shuffle_bytes(spark, run_deduplication)
        < sum(len(text) for _, text in rows) / 10
    )
    assert sorted(row[:2] for row in actual) == rows
    assert spark.catalog.listTables() == tables_before


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        repeats,
        "sequence_hashes",
        lambda values, length: np.zeros(len(values), np.uint64),
    )
    references = pa.table({"doc_id": [1], "first_word": [0], "text": [b"a b c"]})
    _, texts, *_ = repeats._deduplicate_bundle(
        pa.table({"doc_id": [2], "text": ["a b x a b c y"]}), references, size=3
    )
    assert texts.to_pylist() == [b"a b x y"]

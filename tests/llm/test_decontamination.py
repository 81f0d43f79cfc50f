import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstream.llm.decontamination import drop_contaminated, find_benchmark_passages
from shopstream.llm.wu_manber import Patterns
from tests.llm.corpora import (
    SCHEMAS,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (9, "a b c d e"),
    (10, "C, d; E f!"),
    (2, "Éé"),
    (None, "orphan words"),
    (3, None),
    (4, "..."),
    (9, "a b c"),
]


@settings(max_examples=200, database=None, deadline=None)
@given(
    st.integers(0, 10**6), st.integers(1, 10), st.integers(1, 9), st.integers(0, 700)
)
def test_pattern_search_matches_brute_force(
    seed, pattern_length, alphabet_size, text_length
):
    rng = np.random.default_rng(seed)
    text = rng.integers(-1, alphabet_size, text_length)
    sampled_patterns = [
        text[start : start + pattern_length]
        for start in range(0, text_length - pattern_length + 1, 41)
    ]
    rows = np.array(
        [*sampled_patterns, *rng.integers(0, alphabet_size, (5, pattern_length))]
    )
    patterns, pattern_ids = Patterns.of(rows)
    assert (patterns.symbols[pattern_ids] == rows).all()
    id_by_pattern = {
        tuple(row): pattern_id for pattern_id, row in enumerate(patterns.symbols)
    }
    windows = enumerate(
        tuple(text[start : start + pattern_length]) for start in range(text_length)
    )
    expected = [
        (start, id_by_pattern[window])
        for start, window in windows
        if window in id_by_pattern
    ]
    assert sorted(zip(*patterns.search(text), strict=True)) == expected


def test_most_blocks_have_maximum_shift():
    patterns, _ = Patterns.of(np.random.default_rng(0).integers(0, 5_000, (1_000, 10)))
    assert patterns.shifts.mean() > 7


@pytest.mark.parametrize("benchmark_bytes", [1 << 20, 40])
def test_single_and_chunked_broadcasts_find_same_matches(spark, benchmark_bytes):
    expected = {
        "x A-b-C d_e f x a b c": (11, 9, [(1, 7), (8, 11)], ["10", "9"]),
        "ends with a b": (4, 0, [], []),
        "c begins, ÉÉ Éé": (4, 1, [(3, 4)], ["2"]),
        "orphan words": (2, 2, [(0, 2)], []),
        f"{prose('long', 300_000)} b c d": (300_003, 3, [(300_000, 300_003)], ["9"]),
        "": (0, 0, [], []),
        None: (0, 0, [], []),
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in expected]).coalesce(1),
        "item_ids",
        "N_HIT",
    )
    result_df = find_benchmark_passages(
        docs_df,
        with_conflicting_columns(make_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])),
        3,
        benchmark_bytes,
    )
    assert {row.text: row[-4:] for row in result_df.collect()} == expected


def test_splits_item_over_broadcast_limit_without_losing_windows(spark, monkeypatch):
    words = [f"w{n}" for n in range(10, 70)]
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda index: broadcasts.append(index) or original_broadcast(index),
    )
    rows = [
        (length, " ".join(words[i : i + length]))
        for length in (3, 4)
        for i in range(len(words) - length + 1)
    ]
    benchmark_df = make_df(
        spark, [(1, " ".join(words)), (2, "?" * 200)], SCHEMAS["benchmark"]
    )
    result_df = find_benchmark_passages(
        documents(spark, rows), benchmark_df, window=4, benchmark_bytes=100
    )
    assert sorted(
        result_df.select("doc_id", "n_hit", "item_ids").distinct().collect()
    ) == [(3, 0, []), (4, 4, ["1"])]
    assert [len(index.symbols) for index in broadcasts] == [28, 28, 10]


def test_clean_rows_pass_unchanged(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "clean"), (1, "clean"), (2, None), (3, "see Éé")]),
        "n_hit",
    )
    benchmark_df = make_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    assert (
        drop_contaminated(docs_df, benchmark_df).collect()
        == docs_df.filter("doc_id < 3").collect()
    )
    assert (
        drop_contaminated(docs_df, benchmark_df.limit(0)).collect() == docs_df.collect()
    )

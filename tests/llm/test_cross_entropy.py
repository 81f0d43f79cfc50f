import math
import re
from collections import Counter

import numpy as np
import pytest

from shopstream.llm import cross_entropy
from shopstream.llm.corpus import read_table
from shopstream.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

ROWS = list(
    enumerate(
        [prose(n, 5 + n, vocabulary=6 + 3 * n) for n in range(25)] + EDGE_CASE_TEXTS
    )
)
ROWS += [
    ROWS[3],
    (4, "w1 w2"),
    (None, "W1, w2?! w3,w1"),
    (99, prose("long", 5_000, vocabulary=20)),
]
TARGET_IDS = [0, 1, 2, 3, 3, 4, 25, 26, None, 1000]


def brute_force(
    rows: list[tuple], target_ids: set[int], order: int, share: float, weight: float
) -> list[tuple]:
    texts = [
        re.sub(rb"[!-/:-@\[-`{-~]+", rb" \g<0> ", (text or "").encode().lower()).split()
        for _, text in rows
    ]
    frequencies = Counter(word for words in texts for word in words)
    vocabulary = {
        word
        for word, count in frequencies.items()
        if count >= max(2, share * frequencies.total())
    }

    def extract_ngrams(words: list[bytes]) -> list[tuple]:
        tokens = (
            ["start"] * (order - 1)
            + [word if word in vocabulary else "unknown" for word in words]
            + ["end"]
        )
        return (
            [tuple(tokens[i : i + order]) for i in range(len(words) + 1)]
            if words
            else []
        )

    def compute_loss(
        eval_ngrams: list[tuple], train_ngrams: list[tuple], scale: float
    ) -> float | None:
        ngram_counts = Counter(
            ngram[-n:] for ngram in train_ngrams for n in range(1, order + 1)
        )
        context_counts = Counter(
            ngram[-n:-1] for ngram in train_ngrams for n in range(1, order + 1)
        )
        total = 0
        for ngram in eval_ngrams:
            prob = (scale * ngram_counts[ngram[-1:]] + 1) / (
                scale * len(train_ngrams) + len(vocabulary) + 2
            )
            for n in range(2, order + 1):
                prob = (scale * ngram_counts[ngram[-n:]] + weight * prob) / (
                    scale * context_counts[ngram[-n:-1]] + weight
                )
            total -= math.log2(prob)
        return total / len(eval_ngrams) if eval_ngrams else None

    docs = [
        (doc_id, extract_ngrams(words))
        for (doc_id, _), words in zip(rows, texts, strict=True)
    ]
    scale = sum(len(ngrams) for doc_id, ngrams in docs if doc_id in target_ids) / sum(
        len(ngrams) for _, ngrams in docs
    )
    results = []
    for i, (doc_id, ngrams) in enumerate(docs):
        others = [
            (other_id, ngram)
            for other_id, other_ngrams in docs[:i] + docs[i + 1 :]
            for ngram in other_ngrams
        ]
        target_loss = compute_loss(
            ngrams, [ngram for other_id, ngram in others if other_id in target_ids], 1
        )
        results.append(
            (
                doc_id,
                doc_id in target_ids,
                len(ngrams),
                target_loss,
                compute_loss(ngrams, [ngram for _, ngram in others], scale),
            )
        )
    return results


@pytest.mark.parametrize("order", [1, 3])
def test_losses_match_leave_one_out_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(cross_entropy, "_BUNDLE_TOKENS", 40)
    target_df = with_conflicting_columns(
        documents(spark, [(doc_id, None) for doc_id in TARGET_IDS]), "in_target"
    )
    docs_df = with_conflicting_columns(
        documents(spark, ROWS), "score", "tokens", "in_target"
    )
    actual = cross_entropy_difference(
        docs_df, target_df, order, min_word_share=0.001, prior_weight=7
    ).collect()
    expected = brute_force(ROWS, set(TARGET_IDS) - {None}, order, share=0.001, weight=7)
    for row, expected_row in zip(
        *(sorted(rows, key=lambda row: str(row[:3])) for rows in (actual, expected)),
        strict=True,
    ):
        assert row[:5] == pytest.approx(expected_row)
        assert row.score == (
            row.target_loss - row.background_loss if row.n_tokens else None
        )


@pytest.mark.parametrize("short_ids", [0, 12])
def test_losses_match_brute_force_when_vocabulary_exceeds_short_ids(
    spark, monkeypatch, no_broadcast, short_ids
):
    monkeypatch.setattr(cross_entropy, "_BUNDLE_TOKENS", 40)
    monkeypatch.setattr(cross_entropy, "_SHORT_IDS", short_ids)
    target_df = documents(spark, [(doc_id, None) for doc_id in TARGET_IDS])
    actual = cross_entropy_difference(
        documents(spark, ROWS), target_df, prior_weight=7
    ).collect()
    expected = brute_force(ROWS, set(TARGET_IDS) - {None}, order=3, share=0, weight=7)
    for row, expected_row in zip(
        *(sorted(rows, key=lambda row: str(row[:3])) for rows in (actual, expected)),
        strict=True,
    ):
        assert row[:5] == pytest.approx(expected_row)


def test_vocabulary_includes_word_seen_twice_in_millions_of_tokens(spark):
    rows = list(
        enumerate(["quince", "quince", "gravel", "gravel", *["a " * 100_000] * 21])
    )
    scored_df = cross_entropy_difference(
        documents(spark, rows), documents(spark, rows[:1])
    )
    losses = dict(scored_df.select("doc_id", "target_loss").collect())
    assert losses[1] < losses[2]


def test_empty_target_yields_zero_scores(spark):
    scored_df = cross_entropy_difference(
        documents(spark, ROWS[:10]), documents(spark, [])
    )
    assert [row.score for row in scored_df.collect()] == [0] * 10


def test_held_out_low_quality_documents_score_higher(spark, sample_corpus):
    target_df = read_table(spark, sample_corpus, "labels").filter(
        "quality = 1 AND doc_id % 2 = 0"
    )
    scored_df = cross_entropy_difference(
        read_table(spark, sample_corpus, "documents"), target_df
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    held_out = [
        label
        for label in read_table_rows(sample_corpus, "labels")
        if label["doc_id"] % 2
    ]
    low_quality, high_quality = (
        [scores[label["doc_id"]] for label in held_out if label["quality"] == quality]
        for quality in (0, 1)
    )
    assert np.greater.outer(low_quality, high_quality).mean() > 0.8


def test_rejects_ngram_order_too_high_for_exact_counts(spark):
    with pytest.raises(ValueError, match="order"):
        cross_entropy_difference(documents(spark, []), documents(spark, []), order=4)

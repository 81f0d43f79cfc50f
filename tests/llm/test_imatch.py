import math
import re
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col
from xxhash import xxh3_64_digest, xxh3_64_hexdigest

from shopstream.llm import imatch
from shopstream.llm.imatch import (
    build_lexicon,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

TEXTS = (
    [f"The {prose(n, 150)} only{n}" for n in range(200)]
    + EDGE_CASE_TEXTS
    + [prose("long", 300_000)]
)
IDF_RANGE = {"min_idf": 1.0, "max_idf": 5.0}


def terms(text: str | None) -> set[int]:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return {int.from_bytes(xxh3_64_digest(word), signed=True) for word in words}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, list(enumerate(TEXTS))), **IDF_RANGE)


def compute_similarities(spark, lexicon, pairs: list[tuple]) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    fingerprint_cols = (fingerprint(col(name), lexicon) for name in pairs_df.columns)
    return [
        value
        for (value,) in pairs_df.select(
            fingerprint_similarity(*fingerprint_cols)
        ).collect()
    ]


def test_lexicon_and_first_signature_match_brute_force(spark, lexicon):
    doc_frequencies = Counter(term for text in TEXTS for term in terms(text))
    expected_terms = {
        term
        for term, count in doc_frequencies.items()
        if 1 <= math.log(len(TEXTS) / count) <= 5
    }
    assert lexicon.terms.value.tolist() == sorted(expected_terms)
    assert not expected_terms & terms("the only7")

    for row in with_fingerprints(
        documents(spark, list(enumerate(TEXTS))), lexicon
    ).collect():
        doc_terms = sorted(terms(row.text) & expected_terms or terms(row.text))
        assert len(row.fingerprint) == 64 * 16
        assert row.fingerprint[:16] == (
            xxh3_64_hexdigest(struct.pack(f"<{len(doc_terms)}q", *doc_terms))
            if doc_terms
            else "0" * 16
        )


def test_fingerprint_ignores_order_case_repeats_and_terms_outside_idf_range(
    spark, lexicon
):
    variant = " , ".join(reversed(TEXTS[0].upper().split())) + f" the typo {TEXTS[0]}"
    assert compute_similarities(
        spark, lexicon, [(TEXTS[0], variant), (None, ""), ("x", "X!")]
    ) == [1, 1, 1]


def test_distinct_texts_without_lexicon_terms_have_zero_similarity(spark, lexicon):
    assert compute_similarities(
        spark, lexicon, [("the only1", "the only2"), ("x", None)]
    ) == [0, 0]


def test_similarity_decreases_as_more_words_change(spark, lexicon):
    edit_counts = (1, 15, 50, 150)
    pairs = [
        (prose(n, 150), f"{prose(n, 150 - k)} {prose(-n - 1, k)}")
        for k in edit_counts
        for n in range(20)
    ]
    similarities = compute_similarities(spark, lexicon, pairs)
    one_changed, tenth_changed, third_changed, all_changed = (
        sum(similarities[start : start + 20]) / 20 for start in range(0, 80, 20)
    )
    assert one_changed > 0.6 > tenth_changed > third_changed > 0.08 > 0.02 > all_changed


def test_preserves_other_columns_and_duplicate_rows(spark, lexicon):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, TEXTS[0])] * 2), "Fingerprint"
    )
    first, second = with_fingerprints(docs_df, lexicon).collect()
    assert first == second
    assert list(first.asDict()) == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "fingerprint",
    ]


def test_empty_corpus_yields_empty_lexicon(spark):
    empty_df = documents(spark, [])
    lexicon = build_lexicon(empty_df)
    assert len(lexicon.terms.value) == 0
    assert with_fingerprints(empty_df, lexicon).count() == 0


def test_rejects_lexicon_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(imatch, "MAX_LEXICON_TERMS", 10)
    with pytest.raises(ValueError, match="lower max_idf"):
        build_lexicon(documents(spark, list(enumerate(TEXTS[:20]))), **IDF_RANGE)

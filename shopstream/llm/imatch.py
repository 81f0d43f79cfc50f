"""I-Match fingerprints with lexicon randomisation (Chowdhury et al. 2002; Kolcz et al. 2004).

A document is reduced to its distinct mid-frequency terms, since common terms are uninformative and rare ones
are often typos. Changing a single term changes the hash of that set, so additional signatures are computed over
random subsets of the lexicon. The subsets get progressively sparser: dense subsets match only near-duplicates,
while sparse subsets also match documents with substantial term overlap.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    lit,
    log,
    regexp_extract_all,
    try_divide,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from shopstream.llm.arrays import distinct_pairs, find_in_sorted, run_start_mask, mix64
from shopstream.llm.tasks import as_text, map_slices, ship_library, iter_slices
from shopstream.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    to_utf8_bytes,
    split_words,
)
from shopstream.scratch import materialize

SIGNATURES = 64
SIGNATURE_DIGITS = 16
MAX_LEXICON_TERMS = 1 << 24

_THINNEST_SHARE = 2.0**-12
_TERM_COUNTS = pa.schema({"term": pa.int64(), "documents": pa.int64()})


@dataclass(frozen=True)
class Lexicon:
    """The sorted hashes of the terms used for fingerprinting."""

    terms: Broadcast


def build_lexicon(
    documents: DataFrame, min_idf: float = 3.0, max_idf: float = 9.0
) -> Lexicon:
    """Build a lexicon of the terms in `text` whose IDF, ln(documents / document frequency), is in the given range.

    Terms are ASCII-lowercased runs of letters and digits. Every row counts as a document, including nulls and
    duplicates. A selected term occurs in at least e^-max_idf of the documents, so the lexicon has at most e^max_idf
    times as many distinct terms as an average document, regardless of corpus size. Raises `ValueError` if more
    than `MAX_LEXICON_TERMS` terms fall in the range.
    """

    def count_terms(texts: pa.Array) -> list:
        words = _tokenize(texts)
        _, codes = distinct_pairs(words.owners, words.codes)
        return [words.distinct_hashes, np.bincount(codes)]

    counts = map_slices(documents.select(as_text()), count_terms, _TERM_COUNTS)
    idf = log(lit(documents.count()) / F.sum("documents"))
    terms_in_range = (
        counts.groupBy("term")
        .agg(idf.alias("idf"))
        .filter(col("idf").between(min_idf, max_idf))
    )
    terms = materialize(terms_in_range.select("term"))
    if terms.count() > MAX_LEXICON_TERMS:
        raise ValueError(
            f"more than {MAX_LEXICON_TERMS} terms lie in the band; lower max_idf"
        )
    return Lexicon(
        documents.sparkSession.sparkContext.broadcast(
            np.sort(terms.toArrow()["term"].to_numpy())
        )
    )


def with_fingerprints(
    documents: DataFrame, lexicon: Lexicon, n_signatures: int = SIGNATURES
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, replacing any existing column of that name.

    Duplicate rows and other columns are preserved, empty input gives empty output, and no shuffle is needed.
    """
    return documents.drop("fingerprint").withColumn(
        "fingerprint", fingerprint(as_text(), lexicon, n_signatures)
    )


def fingerprint(
    text: Column, lexicon: Lexicon, n_signatures: int = SIGNATURES
) -> Column:
    """Return `n_signatures` concatenated hashes of the full text, each 16 hex digits long.

    The first covers the whole lexicon and is the key for exact grouping. A signature is zero if the text has
    no term in its subset. A text with no lexicon terms falls back to hashing all of its terms, so that unrelated
    short texts do not collide. Null and empty texts produce all zeros, and equal texts have equal fingerprints.
    """
    sample_rates = np.geomspace(1, _THINNEST_SHARE, n_signatures)
    thresholds = [
        np.uint64(math.ceil(rate * 2**64) - 1) for rate in sample_rates.tolist()
    ]
    multipliers = mix64(np.arange(1, n_signatures + 1)) | np.uint64(1)

    def compute_fingerprints(texts: pa.Array) -> list[str]:
        words = _tokenize(texts)
        vocabulary, ranks = np.unique(words.distinct_hashes, return_inverse=True)
        all_doc_idx, codes = distinct_pairs(words.owners, ranks[words.codes])
        all_terms = vocabulary.view(np.uint64)[codes]
        in_lexicon = (find_in_sorted(lexicon.terms.value, vocabulary) >= 0)[codes]
        doc_idx = all_doc_idx[in_lexicon]
        terms = all_terms[in_lexicon]

        hashes = np.zeros((len(texts), n_signatures), ">u8")
        needs_fallback = ~np.isin(all_doc_idx, doc_idx, kind="table")
        _hash_term_sets(
            all_doc_idx[needs_fallback], all_terms[needs_fallback], into=hashes[:, 0]
        )
        for subset_idx, (multiplier, threshold) in enumerate(
            zip(multipliers, thresholds, strict=True)
        ):
            in_subset = terms * multiplier <= threshold
            _hash_term_sets(
                doc_idx[in_subset], terms[in_subset], into=hashes[:, subset_idx]
            )
        return [row.tobytes().hex() for row in hashes]

    # As a scalar (non-iterator) UDF, this shares one Python worker with other fingerprints of the same row.
    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                digest
                for row_slice in iter_slices(texts)
                for digest in compute_fingerprints(texts[row_slice])
            ],
            pa.string(),
        )

    ship_library(SparkSession.active())
    return fingerprint_udf(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those that are zero in both. Equal fingerprints score 1."""
    signatures = (
        regexp_extract_all(column, lit(f".{{{SIGNATURE_DIGITS}}}"), 0)
        for column in (left, right)
    )

    def compare_signatures(left_sig: Column, right_sig: Column) -> Column:
        return when(left_sig != right_sig, 0).when(
            left_sig != "0" * SIGNATURE_DIGITS, 1
        )

    def update_counts(acc: Column, is_match: Column) -> Column:
        return array(acc[0] + is_match, acc[1] + 1)

    def compute_match_ratio(counts: Column) -> Column:
        return coalesce(try_divide(counts[0], counts[1]), lit(1.0))

    match_flags = array_compact(zip_with(*signatures, compare_signatures))
    return aggregate(
        match_flags, lit([0, 0]).cast("array<int>"), update_counts, compute_match_ratio
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(to_utf8_bytes(texts), NOT_ALPHANUMERIC, lower=True)


def _hash_term_sets(doc_idx: np.ndarray, terms: np.ndarray, into: np.ndarray) -> None:
    """Hash each document's sorted terms and write the result to `into` at that document's index."""
    starts = np.flatnonzero(run_start_mask(doc_idx))
    buffer = memoryview(terms)
    ranges = pairwise([*starts.tolist(), len(terms)])
    into[doc_idx[starts]] = np.fromiter(
        (xxh3_64_intdigest(buffer[start:stop]) for start, stop in ranges), np.uint64
    )

"""Near-duplicate detection with SimHash (Charikar 2002), based on the Hamming distance between fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from shopstream.llm.pivots import BITS, find_spanning_edges
from shopstream.llm.tasks import as_text, quoted, with_computed_columns
from shopstream.llm.words import to_utf8_bytes
from shopstream.operators.graphs import connected_components
from shopstream.operators.joins import bloom_filter_predicate, join_group_aggregates
from shopstream.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def with_simhash(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add or replace the `fingerprint` column with the signed 64-bit SimHash of `text`.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64 of more than
    half the shingles, counting duplicates. A text shorter than `shingle_words` words is a single shingle.
    Null and blank texts get a fingerprint of 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            np.array(
                [
                    _compute_simhash(text, shingle_words)
                    for text in to_utf8_bytes(texts)
                ],
                np.int64,
            )
        ]

    return with_computed_columns(
        documents,
        compute_fingerprints,
        pa.schema({"fingerprint": pa.int64()}),
        as_text(),
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest ID in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and blank texts are
    matched like any other, and duplicate rows are preserved. A row with a null ID belongs to its group but never
    supplies the `component_id`, which is null if all IDs in the group are null. Other columns are ignored, and
    empty input gives empty output. Texts are never truncated or shuffled.
    """
    fingerprinted = with_simhash(documents.select("doc_id", "text"), shingle_words)
    groups = _find_group_representatives(
        fingerprinted.select(col("doc_id").alias("member"), "fingerprint"), max_distance
    )
    return groups.select(
        col("member").alias("doc_id"), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, preserving all columns.

    The row with the smallest `doc_id` is kept, with nulls last. Ties are broken by a hash of the text, and
    arbitrarily if both ID and text match. Only rows that match a Bloom filter of the duplicate IDs are
    shuffled, and only once.
    """
    fingerprinted = with_simhash(documents.select("doc_id", "text"), shingle_words)
    groups = _find_group_representatives(
        fingerprinted.select(_row_key().alias("member"), "fingerprint"), max_distance
    )
    member_counts = groups.groupBy(
        "member", (col("member") == col("first")).alias("stays")
    ).count()
    # Use JSON join keys: struct keys would need a cast, which would shuffle the texts a second time.
    keyed = member_counts.filter("NOT stays OR count > 1").select(
        "member.doc_id", to_json("member").alias("key"), "stays"
    )
    duplicates = materialize(keyed)

    is_candidate = bloom_filter_predicate(duplicates, "doc_id")
    row_struct = struct(*map(quoted, documents.columns))
    candidates = documents.filter(is_candidate).select(
        to_json(_row_key()).alias("key"), row_struct.alias("row")
    )
    deduplicated = candidates.dropDuplicates(["key"]).join(
        duplicates.filter("NOT stays"), "key", "left_anti"
    )
    return documents.filter(~is_candidate).union(deduplicated.select("row.*"))


def _row_key() -> Column:
    """Build a key that sorts rows by precedence and distinguishes them even if IDs are null or duplicated."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64(as_text()).alias("digest"),
    )


def _find_group_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Return each `member` and `fingerprint` with its group's representative, `first`.

    Fingerprints are deduplicated before the search.
    """
    members = materialize(members)
    aggregations = F.min("member").alias("member"), count("*").alias("size")
    distinct = materialize(members.groupBy("fingerprint").agg(*aggregations))
    components = connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    linked = materialize(
        distinct.join(components, "fingerprint", "left").filter(
            "component IS NOT NULL OR size > 1"
        )
    )
    linked = linked.withColumn("component", coalesce("component", "fingerprint"))
    representatives = linked.groupBy("component").agg(
        F.min("member").alias("first"), count("*").alias("fingerprints")
    )
    labels = join_group_aggregates(
        linked, representatives, "component", "fingerprints"
    ).select("fingerprint", "first", "size")
    labelled = join_group_aggregates(members, labels, "fingerprint", "size", "left")
    return labelled.select(
        "member", "fingerprint", coalesce("first", "member").alias("first")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0]

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from shopstream.llm import plans
from shopstream.llm.pivots import build_cell_masks, find_spanning_edges
from shopstream.llm.simhash import drop_near_duplicates, with_simhash
from tests.llm.corpora import (
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.shapes import count_shuffled_rows, get_operator_details


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> set[frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def brute_force(values: set[int], max_distance: int) -> set[frozenset[int]]:
    return connected_components(
        values,
        [
            (a, b)
            for a, b in combinations(values, 2)
            if (a ^ b).bit_count() <= max_distance
        ],
    )


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus"])
def test_groups_match_brute_force(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    doc_fingerprints = [
        (row["doc_id"], simhash(row["text"]))
        for row in read_table_rows(data_dir, "documents")
    ]
    expected = Counter()
    for group in brute_force({value for _, value in doc_fingerprints}, 4):
        members = [
            (doc_id, value) for doc_id, value in doc_fingerprints if value in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members
        )
    assert (
        Counter(map(tuple, plans.simhash_groups(spark, data_dir).collect())) == expected
    )


@pytest.mark.parametrize(("limit", "largest_part"), [(4, 1024), (4, 20), (7, 1024)])
def test_spanning_edges_preserve_connectivity_in_chains_and_skewed_cells(
    spark, limit, largest_part
):
    rng = random.Random(limit)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(600):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 8)))
        )
    values += [
        sum(1 << bit for bit in rng.sample(range(0, 64, 2), 3)) for _ in range(400)
    ]
    distinct = np.array(list(set(values)), np.uint64).view(np.int64)
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": distinct})), limit, largest_part
    ).collect()
    assert connected_components(
        set(values), [(a % 2**64, b % 2**64) for a, b in edges]
    ) == brute_force(set(values), limit)
    assert largest_part < 1024 or len(edges) <= (limit + 1) * len(distinct)


def test_dense_cluster_yields_few_edges_and_connects_border_points(spark):
    cluster = [
        sum(1 << 5 * bit for bit in range(11) if subset >> bit & 1)
        for subset in range(1 << 11)
    ]
    # Each border point is at Hamming distance 4 from exactly one cluster member; the outlier is at distance 5 from the cluster.
    border_points = [
        cluster[100 * offset] | sum(1 << offset + 5 * bit for bit in range(4))
        for offset in (1, 2, 3)
    ]
    outlier = sum(1 << 4 + 5 * bit for bit in range(5))
    values = [*cluster, *border_points, outlier]
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": values})), 4, largest_part=32
    ).collect()
    assert connected_components(set(values), edges) == {
        frozenset(cluster + border_points),
        frozenset([outlier]),
    }
    assert len(edges) < 10 * len(values)


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**11])
def test_at_least_one_mask_excludes_any_four_flipped_bits(fingerprints):
    masks = build_cell_masks(fingerprints, 4).view(np.uint64).tolist()
    rng = random.Random(0)
    assert fingerprints >> min(mask.bit_count() for mask in masks) <= 256
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_single_shingle_matches_xxhash64_and_long_text_is_not_truncated(spark):
    long_text = prose("long", 80_000)
    hashed_df = with_simhash(
        documents(spark, [(0, " Two\tWÖRDS "), (1, long_text)])
    ).orderBy("doc_id")
    short_row, long_row = hashed_df.select(
        "fingerprint", xxhash64(lit("two wÖrds"))
    ).collect()
    assert short_row[0] == short_row[1]
    assert long_row[0] % 2**64 == simhash(long_text)


def test_keeps_one_row_per_group_and_shuffles_text_once(spark, no_broadcast):
    text_a, text_b, text_c = (prose(n, 3_000) for n in range(3))
    rows = [
        (5, text_a),
        (None, text_a),
        (3, f"{text_a} more"),
        (7, text_b),
        (7, text_b),
        (7, "other"),
        (None, text_c),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (9, None), (8, " ")]), "fingerprint"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert (
        sum(
            bool(re.search("(text|row|valueSet)#", shuffle))
            for shuffle in get_operator_details(deduped_df, "Exchange")
        )
        == 1
    )
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [rows[2], rows[3], rows[5], rows[6], (8, " ")]
    )


def test_unique_documents_skip_shuffle(spark, configure, no_broadcast):
    configure("spark.sql.adaptive.enabled", "false")
    deduped_df = drop_near_duplicates(
        documents(spark, [(n, prose(n % 900, 30)) for n in range(1_000)])
    )
    assert 100 <= count_shuffled_rows(deduped_df, "first") < 130
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(900))

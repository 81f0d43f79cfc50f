from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shopstream.llm.arrays import run_start_mask
from shopstream.llm.pooling import MESSAGE_SCHEMA, KeyedAggregator, sums


def least(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the lexicographically smallest column of `values` for each group code."""
    order = np.lexsort((*values[::-1], codes))
    return values[:, order[run_start_mask(codes[order])]]


def make_bundle_entries(bundle_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate keys with two values each: some spanning int64, some clustered and one shared by all bundles."""
    rng = np.random.default_rng(bundle_id)
    keys = np.unique(
        [
            7,
            *rng.integers(-40, 40, bundle_id),
            *(rng.integers(-128, 128, bundle_id) << 56),
        ]
    )
    return keys, rng.integers(-5, 5, (2, len(keys)))


@pytest.mark.parametrize("relays", [1, 4])
@pytest.mark.parametrize(
    ("combine", "plainly"),
    [(sums, lambda values: np.sum(values, axis=0).tolist()), (least, min)],
)
def test_each_bundle_receives_aggregates_for_its_keys(spark, combine, plainly, relays):
    aggregator = KeyedAggregator(combine, width=2, shards=5, relays=relays)
    bundles = {n: make_bundle_entries(n) for n in range(60)}
    values_by_key = defaultdict(list)
    for keys, values in bundles.values():
        for key, pair in zip(keys, values.T.tolist(), strict=True):
            values_by_key[key].append(pair)

    messages = [
        pa.table(aggregator.parcels(n, keys, *values), schema=MESSAGE_SCHEMA)
        for n, (keys, values) in bundles.items()
    ]
    responses = aggregator.answers(
        spark.createDataFrame(pa.concat_tables(messages).combine_chunks())
    ).toArrow()
    for n, (keys, _) in bundles.items():
        bundle_responses = responses.filter(responses["bundle"].to_numpy() == n)
        assert aggregator.read(bundle_responses, keys).T.tolist() == [
            plainly(values_by_key[key]) for key in keys
        ]


@pytest.mark.parametrize("entries", [0, 10**9, 10**11, 10**14])
def test_entries_per_task_and_messages_per_bundle_are_bounded(spark, entries):
    aggregator = KeyedAggregator.sized(spark, sums, 1, entries)
    assert entries / (aggregator.shards * aggregator.relays) < 2_200_000
    assert max(aggregator.shards, aggregator.relays) <= 1 << 14


def test_keys_are_sharded_evenly_with_minimal_size_overhead():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 48, 400_000))
    few_shard_payloads, many_shard_payloads = (
        KeyedAggregator(sums, 1, shards, 1).parcels(0, keys, np.ones_like(keys))[2]
        for shards in (8, 512)
    )
    assert sum(map(len, many_shard_payloads)) < 1.05 * sum(map(len, few_shard_payloads))
    strided_payloads = KeyedAggregator(sums, 1, 64, 1).parcels(
        0, keys << 6, np.ones_like(keys)
    )[2]
    assert len(strided_payloads) == 64 and max(map(len, strided_payloads)) < 1.2 * min(
        map(len, strided_payloads)
    )

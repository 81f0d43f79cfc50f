"""Aggregate values by key across all bundles, for example n-gram counts.

Each bundle pre-aggregates its own keys and sends one message, a row of packed arrays, to each shard of the key space.
A key is therefore shuffled once per bundle, however often it occurs, and costs a few bytes. Its remainder modulo the
shard count selects the shard and is not sent, so the deltas between a message's keys do not grow as shards are added.

When there would be so many shards that messages were nearly empty, each shard is served by several relays. A relay
partially aggregates the messages from a subset of the bundles and then acts as a bundle itself. This also prevents
a hot key present in every bundle from being concentrated in a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shopstream.llm.arrays import lengths_to_offsets, run_start_mask, mix64
from shopstream.llm.tasks import apply_cogrouped, ship_library, get_shuffle_partitions

MESSAGE_SCHEMA = pa.schema(
    {"shard": pa.int64(), "bundle": pa.int64(), "entries": pa.binary()}
)

_ENTRIES_PER_TASK = 1 << 21
_MAX_SHARDS = 1 << 14
_SHARDS_PER_PARTITION = 3

Combiner = Callable[[np.ndarray, np.ndarray], np.ndarray]


def sums(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum each row of `values`, grouped by `codes`."""
    return np.stack([np.bincount(codes, row).astype(np.int64) for row in values])


class MessageBatch:
    """Decoded messages received by one task. Entry `i` has key `keys[codes[i]]` and values `values[:, i]`.

    The keys have been floor-divided by the shard count, so they are unique only within their shard.
    """

    def __init__(self, messages: pa.Table, width: int):
        parts = _decompress_ranges(messages["entries"], 1 + width)
        for part in parts:
            np.cumsum(part[0], out=part[0])
        entries = np.concatenate(parts, axis=1)
        self.parcels = messages
        self.bounds = lengths_to_offsets([part.shape[1] for part in parts])
        self.keys, self.codes = np.unique(entries[0], return_inverse=True)
        self.values = entries[1:]


@dataclass(frozen=True)
class KeyedAggregator:
    """Reduces vectors of `width` integers by key. `combine` must be associative and commutative."""

    combine: Combiner
    width: int
    shards: int
    relays: int

    @classmethod
    def sized(
        cls, spark: SparkSession, combine: Combiner, width: int, entries: int
    ) -> Self:
        """Create an aggregator that spreads up to `entries` entries across all tasks and fits in task memory."""
        num_parts = max(
            _SHARDS_PER_PARTITION * get_shuffle_partitions(spark),
            entries // _ENTRIES_PER_TASK,
        )
        # Dividing by a power of two keeps a key's bit fields separate, which compresses best.
        bits = (num_parts - 1).bit_length()
        relay_bits = 0 if num_parts <= _MAX_SHARDS else bits // 2
        return cls(combine, width, 1 << bits - relay_bits, 1 << relay_bits)

    def parcels(self, bundle: int, keys: np.ndarray, *values: np.ndarray) -> list:
        """Pack a bundle's sorted distinct keys and their values into `MESSAGE_SCHEMA` columns, one row per shard."""
        order, shard_ids = self._by_shard(keys)
        entries = np.stack(
            [keys[order] // self.shards, *(row[order] for row in values)]
        ).astype(np.int64, copy=False)
        starts = np.flatnonzero(run_start_mask(shard_ids))
        first_keys = entries[0, starts]
        entries[0, 1:] = np.diff(entries[0])
        entries[0, starts] = first_keys
        return [
            shard_ids[starts],
            np.full(len(starts), bundle),
            _compress_ranges(entries, [*starts, len(keys)]),
        ]

    def answers(self, messages: DataFrame) -> DataFrame:
        """Return one response per message, addressed to its bundle, with the aggregated values of its keys."""

        def build_responses(batch: MessageBatch, aggregates: np.ndarray) -> list:
            return [
                batch.parcels["shard"],
                batch.parcels["bundle"],
                _compress_ranges(aggregates, batch.bounds),
            ]

        return self.settle(messages, build_responses, MESSAGE_SCHEMA)

    def read(self, responses: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Decode the aggregated values for the `keys` that a bundle sent, one column per key."""
        result = np.empty((self.width, len(keys)), np.int64)
        if len(keys):
            order, _ = self._by_shard(keys)
            result[:, order] = np.concatenate(
                _decompress_ranges(responses.sort_by("shard")["entries"], self.width),
                axis=1,
            )
        return result

    def settle(
        self,
        messages: DataFrame,
        finalize: Callable[[MessageBatch, np.ndarray], list],
        schema: pa.Schema,
    ) -> DataFrame:
        """Aggregate by key, then build output columns by calling `finalize` on each batch and its entries' aggregates."""
        ship_library(messages.sparkSession)
        if self.relays > 1:
            return self._settle_by_relays(messages, finalize, schema)

        def aggregate_shard(shard_messages: pa.Table) -> pa.Table:
            batch = MessageBatch(shard_messages, self.width)
            aggregates = self.combine(batch.codes, batch.values)
            return pa.table(
                finalize(batch, aggregates.take(batch.codes, axis=1)), schema=schema
            )

        return messages.groupBy("shard").applyInArrow(
            aggregate_shard, from_arrow_schema(schema)
        )

    def _settle_by_relays(
        self, messages: DataFrame, finalize: Callable, schema: pa.Schema
    ) -> DataFrame:
        # Partition each shard's keys into `relays` subshards.
        final_stage = replace(self, shards=self.relays, relays=1)
        relay = col("shard") * self.relays + pmod(xxhash64("bundle"), lit(self.relays))
        routed = messages.withColumn("relay", relay)

        def pre_aggregate(relay_messages: pa.Table) -> pa.Table:
            batch = MessageBatch(relay_messages, self.width)
            shard = relay_messages["shard"][0].as_py()
            relay_id = relay_messages["relay"][0].as_py()
            subshards, *other_cols = final_stage.parcels(
                relay_id, batch.keys, *self.combine(batch.codes, batch.values)
            )
            return pa.table(
                [shard * self.relays + subshards, *other_cols], schema=MESSAGE_SCHEMA
            )

        def finalize_relay(relay_messages: pa.Table, relay_responses: pa.Table) -> list:
            batch = MessageBatch(relay_messages, self.width)
            return finalize(
                batch,
                final_stage.read(relay_responses, batch.keys).take(batch.codes, axis=1),
            )

        responses = final_stage.answers(
            routed.groupBy("relay").applyInArrow(
                pre_aggregate, from_arrow_schema(MESSAGE_SCHEMA)
            )
        )
        return apply_cogrouped(
            routed,
            responses.withColumnRenamed("bundle", "relay"),
            "relay",
            finalize_relay,
            schema,
        )

    def _by_shard(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort the keys by shard, and the shard ids in that order."""
        quotients, remainders = np.divmod(keys, self.shards)
        hash_offsets = (mix64(quotients) >> np.uint64(32)).view(np.int64)
        shard_ids = ((hash_offsets + remainders) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        return order, shard_ids[order].astype(np.int64)


def _compress_ranges(rows: np.ndarray, bounds: list[int]) -> list[bytes]:
    """Compress ranges of integers, grouping their bytes by significance so small values take almost no space."""
    planes = rows.view(np.uint8).reshape(*rows.shape, 8).transpose(0, 2, 1)
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(planes[:, :, start:stop].tobytes())
        for start, stop in pairwise(bounds)
    ]


def _decompress_ranges(packed: pa.ChunkedArray, num_rows: int) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = (
        np.frombuffer(decompress(part), np.uint8).reshape(num_rows, 8, -1)
        for part in packed.to_pylist()
    )
    return [part.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0] for part in planes]

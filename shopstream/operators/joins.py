"""Skew-tolerant joins between events and lookup tables.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. That is not the
case when the lookup is an aggregate or the join runs in a stateful stream, so hot keys are salted explicitly.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DoubleType, FloatType

from shopstream.scratch import materialize

# Salting the most frequent 1,000 keys covers every key that has more than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MIN_HOT_ROWS = 1_000
_SAMPLED_SHARE = 0.01
_SALTS_PER_PARTITION = 4
_SALT = "_salt"

# The Bloom filter on a lookup's keys is capped at 16 MB. Its false positive rate is 0.5% for up to 8 million keys;
# beyond 50 million keys the rate is too high to justify a second scan.
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_PROBES = 4
_MAX_BLOOM_WORDS = 1 << 21
_MAX_BLOOM_KEYS = 50_000_000


def lookup_join(
    events: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an `inner`, `left`, `left_semi` or `left_anti` join whose left side may be skewed.

    - If the lookup fits the session's broadcast threshold, it is broadcast to avoid shuffling the events.
    - If the events fit that threshold, as in a micro-batch, the lookup is first pruned to their join keys,
      so the full lookup is scanned but not shuffled.
    - Otherwise an extra pass over the events' join keys finds the hot keys to salt. If given, `like` is scanned
      instead: a DataFrame with a similar key distribution, such as the input of an expensive step. In a semi or
      anti join, only events that pass a Bloom filter on the lookup's keys are shuffled.
    """
    keys = _as_list(keys)
    if fits_broadcast(lookup):
        return events.join(broadcast(lookup), keys, how)
    if fits_broadcast(events):
        return events.join(prune_lookup(lookup, events, keys), keys, how)
    hot_key_hashes = find_hot_keys(events if like is None else like, keys)
    supports_bloom = (
        how in ("left_semi", "left_anti")
        and events.select(*keys).dtypes == lookup.select(*keys).dtypes
    )
    if not supports_bloom or (lookup_count := lookup.count()) > _MAX_BLOOM_KEYS:
        return salted_join(events, lookup, keys, hot_key_hashes, how)
    may_match = _might_contain(lookup, keys, lookup_count)
    joined = salted_join(events.filter(may_match), lookup, keys, hot_key_hashes, how)
    return (
        joined if how == "left_semi" else joined.unionByName(events.filter(~may_match))
    )


def join_group_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    keys: str | Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to their own group aggregates, like `lookup_join`. `size` names the row count column.

    Spark often overestimates an aggregate's size, so one that appears too large to broadcast is materialized
    and rechecked. Its row counts then identify the hot keys without an extra pass over `rows`.
    """
    keys = _as_list(keys)
    if not fits_broadcast(aggregates):
        aggregates = materialize(aggregates)
    if fits_broadcast(aggregates):
        return rows.join(broadcast(aggregates), keys, how)
    return salted_join(
        rows,
        aggregates,
        keys,
        _get_largest_group_hashes(aggregates, keys, col(size)),
        how,
    )


def prune_lookup(lookup: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter `lookup` to the join keys in `rows` if `rows` fits the broadcast threshold and `lookup` does not."""
    if fits_broadcast(lookup) or not fits_broadcast(rows):
        return lookup
    return lookup.join(
        broadcast(rows.select(*keys).distinct()), list(keys), "left_semi"
    )


def bloom_filter_predicate(lookup: DataFrame, keys: str | Sequence[str]) -> Column:
    """Build a Bloom filter predicate on the lookup's keys, always true if it is too large. Key types must match."""
    lookup_count = lookup.count()
    return (
        lit(True)
        if lookup_count > _MAX_BLOOM_KEYS
        else _might_contain(lookup, _as_list(keys), lookup_count)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold_bytes = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold_bytes
    )


def find_hot_keys(events: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the most frequent keys in a sample. They affect partitioning only, never the join result."""
    sample_counts = events.sample(_SAMPLED_SHARE, seed=0).groupBy(*keys).count()
    return _get_largest_group_hashes(sample_counts, keys, col("count") / _SAMPLED_SHARE)


def salted_join(
    events: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: Sequence[int],
    how: str = "inner",
    spread_by: Column | None = None,
) -> DataFrame:
    """Join with the `hot` keys salted, spreading their events across all partitions and replicating their lookup rows.

    By default the salt is derived from row content and input partition ID. This distributes both a key concentrated
    in one file and identical rows across many files, and gives each row the same salt when a task is retried.
    """
    if not hot:
        return events.join(lookup, list(keys), how)
    num_salts = _SALTS_PER_PARTITION * int(
        events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_hot = xxhash64(*keys).isin(list(hot))
    row_hash = (
        F.hash(spark_partition_id(), *_get_deterministic_columns(events))
        if spread_by is None
        else F.hash(spread_by)
    )
    event_salt = when(is_hot, pmod(row_hash, lit(num_salts))).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = events.withColumn(_SALT, event_salt)
    return salted.join(
        lookup.withColumn(_SALT, lookup_salts), [*keys, _SALT], how
    ).drop(_SALT)


def _get_deterministic_columns(rows: DataFrame) -> list[str]:
    """Return the atomic, non-floating-point columns, since float sums and array order can change on task retry."""
    atomic_fields = (
        field for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    return [
        field.name
        for field in atomic_fields
        if not isinstance(field.dataType, DoubleType | FloatType)
    ]


def _might_contain(lookup: DataFrame, keys: Sequence[str], size: int) -> Column:
    """Build a Bloom filter predicate for a lookup of `size` rows, with few false positives and no false negatives."""
    word_count = min(1 + size // _BLOOM_KEYS_PER_WORD, _MAX_BLOOM_WORDS)
    word_index = pmod(xxhash64(*keys), lit(word_count))
    one = lit(1).cast("bigint")
    probes = (
        call_function("shiftleft", one, shiftright(F.hash(*keys), 6 * n))
        for n in range(_BLOOM_PROBES)
    )
    mask = reduce(lambda acc, probe: acc.bitwiseOR(probe), probes)

    zero_words = lookup.sparkSession.range(word_count).select(
        "id", lit(0).alias("bits")
    )
    words = (
        zero_words.union(lookup.select(word_index, mask))
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
    )
    bloom = words.agg(sort_array(collect_list(struct("id", "bits")))["bits"]).scalar()
    return get(bloom, word_index.cast("int")).bitwiseAND(mask) == mask


def _get_largest_group_hashes(
    groups: DataFrame, keys: Sequence[str], size: Column
) -> list[int]:
    largest_groups = (
        groups.filter(size >= _MIN_HOT_ROWS).orderBy(size.desc()).limit(_MAX_HOT_KEYS)
    )
    return [
        key_hash for (key_hash,) in largest_groups.select(xxhash64(*keys)).collect()
    ]


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)

"""Approximate aggregations using mergeable sketches, for metrics that need a row per visitor to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from shopstream.functions.clock import epoch_second_to_date, floor_to_multiple
from shopstream.operators.detection import views_per_bucket
from shopstream.operators.events import with_event_date, with_parsed_item_id
from shopstream.operators.items import catalog_views

# HyperLogLog sketches of 2^14 registers: at most 8 KB each, with a standard error of 0.8%.
_HLL_BITS = 14
AUDIENCE_COLUMNS = "category string, event_date date, view_count bigint, ips binary"

# At this capacity, the frequent-items sketch has a count error below 0.03% of the total row count.
_TRACKED_VALUES = 10_000
_SKETCH_MERGE_PARTITIONS = 256

RATE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
_QUANTILE_ACCURACY = 10_000

# Each IP sets 8 bits in one 64-bit word. At 24 bits per IP, the false positive rate is 0.1%.
_BLOOM_BITS_PER_IP = 24
_BLOOM_PROBES = 8
_BLOOM_WORDS_PER_ROW = 256
BLOOM_COLUMNS = "first_word bigint, word_count bigint, words array<bigint>"


def item_audience(views: DataFrame) -> DataFrame:
    """Return the exact view count and approximate distinct IP count per item, given clean views."""
    per_item = (
        with_parsed_item_id(views)
        .groupBy("item_id")
        .agg(count("*").alias("view_count"), _ip_sketch())
    )
    return per_item.select(
        "item_id",
        "view_count",
        _estimate_distinct_count(col("ips"), "view_count").alias("approx_ips"),
    )


def daily_audience_summaries(
    views: DataFrame, blocked: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate clean views by category and event date into `view_count` and an HLL sketch, `ips`."""
    matched_views = catalog_views(
        with_event_date(views), blocked, items, "category", like=views
    )
    return matched_views.groupBy("category", "event_date").agg(
        count("*").alias("view_count"), _ip_sketch()
    )


def trailing_audience(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Return view counts and approximate distinct IPs over a rolling window of `days` ending on each summary date."""
    exploded = summaries.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    windows = exploded.groupBy(
        "category", date_add("event_date", "age").alias("event_date")
    ).agg(
        F.min("age").alias("age"),
        F.sum("view_count").alias("week_views"),
        hll_union_agg("ips").alias("ips"),
    )
    approx_ips = _estimate_distinct_count(col("ips"), "week_views").alias(
        "approx_week_ips"
    )
    return windows.filter(col("age") == 0).select(
        "category", "event_date", "week_views", approx_ips
    )


def _ip_sketch() -> Column:
    # Hash first: the sketch ignores empty strings, which count as a distinct IP here.
    return hll_sketch_agg(xxhash64("ip"), _HLL_BITS).alias("ips")


def _estimate_distinct_count(sketch: Column, upper_bound_col: str) -> Column:
    return least(hll_sketch_estimate(sketch), col(upper_bound_col))


def heavy_hitters(
    views: DataFrame, fields: Sequence[str] = ("ip", "item_id"), share: float = 0.0015
) -> DataFrame:
    """Return values whose estimated frequency exceeds `share` of their field's non-null rows.

    Each task builds a partial sketch. Merging runs in two stages so no single task receives every sketch.
    """
    values = views.unpivot([], list(fields), "field_name", "field_value").dropna(
        subset="field_value"
    )
    bucketed = values.withColumn(
        "merger", spark_partition_id() % _SKETCH_MERGE_PARTITIONS
    )
    partial_sketches = bucketed.groupBy("field_name", "merger").agg(
        count("*").alias("total"),
        call_function(
            "approx_top_k_accumulate", col("field_value"), lit(_TRACKED_VALUES)
        ).alias("sketch"),
    )
    merged = partial_sketches.groupBy("field_name").agg(
        F.sum("total").alias("total"),
        call_function(
            "approx_top_k_combine", col("sketch"), lit(_TRACKED_VALUES)
        ).alias("sketch"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(_TRACKED_VALUES))
    frequent = merged.select("field_name", "total", inline(top_k)).filter(
        col("count") > share * col("total")
    )
    return frequent.select(
        "field_name",
        col("item").alias("field_value"),
        col("count").alias("approx_views"),
    )


def rate_percentiles(views: DataFrame) -> DataFrame:
    """Return approximate percentiles of views per IP per active second for each event date."""
    quantiles = percentile_approx(
        "view_count", list(RATE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    rates = views_per_bucket(views).withColumn(
        "event_date", epoch_second_to_date(col("second"))
    )
    daily_stats = rates.groupBy("event_date").agg(
        count("*").alias("rate_count"),
        F.max("view_count").alias("max_rate"),
        quantiles.alias("quantiles"),
    )
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(RATE_QUANTILES)
    ]
    return daily_stats.select("event_date", "rate_count", "max_rate", *quantile_cols)


def build_bloom_filter(ips: DataFrame) -> DataFrame:
    """Build a Bloom filter using three bytes per IP, stored as rows of `words` starting at index `first_word`.

    Each IP hashes to a single word, so the filter can be built with an aggregation and probed with a join.
    It does not need to fit in memory on a single machine.
    """
    word_count = max(1, math.ceil(ips.count() * _BLOOM_BITS_PER_IP / 64))
    words = ips.groupBy(_bloom_word_index(word_count).alias("word_no")).agg(
        bit_or(_bloom_bit_mask()).alias("bits")
    )
    chunks = words.groupBy(
        floor_to_multiple("word_no", _BLOOM_WORDS_PER_ROW).alias("first_word")
    ).agg(map_from_entries(collect_list(struct("word_no", "bits"))).alias("filled"))
    last_word = least(col("first_word") + _BLOOM_WORDS_PER_ROW, lit(word_count)) - 1
    dense_words = transform(
        sequence("first_word", last_word),
        lambda index: coalesce(try_element_at("filled", index), lit(0)),
    )
    return chunks.select(
        "first_word",
        lit(word_count).cast("bigint").alias("word_count"),
        dense_words.alias("words"),
    )


def probe_bloom_filter(per_ip: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_blocked` to a DataFrame with one row per IP. The flag has no false negatives."""
    size_row = bloom_filter.select("word_count").first()
    indexed = per_ip.withColumn(
        "word_no", _bloom_word_index(size_row.word_count if size_row else 1)
    )
    exploded = bloom_filter.select(
        "first_word", posexplode("words").alias("offset", "word")
    )
    words = exploded.select(
        (col("first_word") + col("offset")).alias("word_no"), "word"
    )
    # Distinct IPs hash uniformly across words, so the join key is not skewed.
    joined = indexed.join(words, "word_no", "left")
    mask = _bloom_bit_mask()
    return joined.select(
        *per_ip.columns,
        col("word").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_blocked"),
    )


def _bloom_word_index(word_count: int) -> Column:
    return pmod(xxhash64("ip"), lit(word_count))


def _bloom_bit_mask() -> Column:
    """Return the IP's 64-bit mask. Each 6-bit slice of a second hash selects one bit to set."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64(1, ip), {6 * probe}) & 63))"
        for probe in range(_BLOOM_PROBES)
    )
    return expr(" | ".join(bit_exprs))

"""Ranks, row numbers, shares and percentiles computed without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from shopstream.operators.joins import join_group_aggregates, lookup_join
from shopstream.scratch import materialize

# Number of bits resolved in each pass of the percentile radix selection.
_DIGIT_BITS = 20


def top_n(
    df: DataFrame, limit: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, numbered from 1. Each task emits only its local top N."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    limit: int,
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Return `top_n` for each group. Spark applies the limit before the shuffle, so full groups are not shuffled."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    ranked = df.select(
        group_col, row_number.alias(rank_col), *df.drop(group_col).columns
    )
    return ranked.filter(col(rank_col) <= limit)


def with_share(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add `share_col` with each count as a fraction of the total."""
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, col(count_col) / total)


def with_ranks(df: DataFrame, **rankings: Sequence[str]) -> DataFrame:
    """Add a rank column per keyword argument: 1 plus the number of rows in the group with a higher count.

    Each ranking lists its grouping columns, if any, followed by the count column. Only distinct counts
    are sorted, and counts that sum to N have at most sqrt(2N) distinct values.
    """
    ranked = df
    for rank_col, keys in rankings.items():
        *group_cols, count_col = keys
        window = Window.partitionBy(*group_cols).orderBy(desc(count_col))
        rank = F.sum("ties").over(window) - col("ties") + 1
        ranks = (
            df.groupBy(*keys).agg(count("*").alias("ties")).withColumn(rank_col, rank)
        )
        ranked = join_group_aggregates(ranked, ranks, keys, size="ties").drop("ties")
    return ranked.select(*df.columns, *rankings)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. `order_by` must not produce ties.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions. The offset table has one row per shuffle partition.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_exprs = {"_range": spark_partition_id(), "_mark": monotonically_increasing_id()}
    indexed = materialize(partitioned.withColumns(id_exprs))
    partition_sizes = indexed.groupBy("_range").agg(
        count("*").alias("size"), F.max("_mark").alias("last_mark")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("last_mark")
    offsets = partition_sizes.select("_range", offset.alias("_shift"))
    joined = indexed.join(broadcast(offsets), "_range")
    return joined.select(*df.columns, (col("_mark") + col("_shift")).alias(output_col))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return exact nearest-rank percentiles of the integer `value_col`, one row per group and `percent`.

    Uses radix selection over histograms, resolving bits 40 and above first, then the next 20, then
    the lowest 20. Rows are only counted, never sorted, so this scales to groups of any size.
    """
    df = df.select(*keys, value_col).dropna(subset=value_col)
    histogram = materialize(
        df.groupBy(*keys, shiftright(value_col, _DIGIT_BITS).alias("prefix")).count()
    )
    parent_prefix = shiftright("prefix", _DIGIT_BITS)
    coarse_histogram = histogram.groupBy(*keys, parent_prefix.alias("prefix")).agg(
        F.sum("count").alias("count")
    )
    target_ranks = (
        coarse_histogram.withColumn(
            "total", F.sum("count").over(Window.partitionBy(*keys))
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("rank", expr("(total * percent + 99) div 100"))
    )

    def join_parent_bins(children: DataFrame, bins: DataFrame) -> DataFrame:
        parents = materialize(bins).withColumnRenamed("prefix", "parent")
        return lookup_join(
            children.withColumn("parent", parent_prefix), parents, [*keys, "parent"]
        )

    target_bins = _find_bin_at_rank(
        join_parent_bins(histogram, _find_bin_at_rank(target_ranks, keys)), keys
    )
    values = join_parent_bins(df.withColumnRenamed(value_col, "prefix"), target_bins)
    result = _find_bin_at_rank(
        values.groupBy(*keys, "percent", "rank", "prefix").count(), keys
    )
    return result.select(*keys, "percent", col("prefix").alias(value_col))


def _find_bin_at_rank(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bin of each histogram that contains the target rank, and the relative rank within that bin."""
    offset = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy("prefix")
    ) - col("count")
    rebased = histogram.withColumn("rank", col("rank") - offset)
    return rebased.filter(col("rank").between(1, col("count"))).select(
        *keys, "percent", "prefix", "rank"
    )

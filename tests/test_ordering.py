import math
import random

from pyspark.sql.functions import col, desc

from shopstream.operators.ordering import (
    exact_percentiles,
    number_rows,
    top_n,
    top_n_per_group,
    with_ranks,
)
from tests.tables import make_df, collect_sorted_rows


def test_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = number_rows(spark.range(5_000).repartition(7), [desc("id")], "position")
    assert collect_sorted_rows(numbered) == [
        (value, 5_000 - value) for value in range(5_000)
    ]


def test_ties_share_a_rank_and_leave_gaps(spark):
    counts = make_df(
        spark,
        [("a", 9), ("a", 7), ("b", 7), ("b", 7), ("b", 2)],
        "kind string, views bigint",
    )
    ranked = with_ranks(counts, overall=["views"], in_kind=["kind", "views"])
    assert collect_sorted_rows(ranked) == [
        ("a", 7, 2, 2),
        ("a", 9, 1, 1),
        ("b", 2, 5, 3),
        ("b", 7, 2, 1),
        ("b", 7, 2, 1),
    ]


def test_top_n_handles_fewer_rows_than_limit(spark):
    assert collect_sorted_rows(top_n(spark.range(3), 10, [desc("id")], "rank")) == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]


def test_top_n_per_group_ranks_groups_independently(spark):
    numbers = spark.range(5).withColumn("parity", col("id") % 2)
    top_rows = top_n_per_group(numbers, "parity", 2, [desc("id")], "rank")
    assert collect_sorted_rows(top_rows) == [(0, 1, 4), (0, 2, 2), (1, 1, 3), (1, 2, 1)]


def test_percentiles_are_exact_at_every_magnitude(spark):
    rng = random.Random(3)
    groups = {
        "one": [5],
        "tied": [1] * 95 + [2] * 5,
        "edges": [
            sign * 2**bits + offset
            for sign in (-1, 1)
            for bits in (0, 20, 40, 62)
            for offset in (-1, 0, 1)
        ],
        "wide": [
            rng.randint(-(2 ** rng.randint(1, 55)), 2 ** rng.randint(1, 55))
            for _ in range(3_000)
        ],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = (1, 50, 95, 99, 100)
    expected = [
        (
            name,
            percentile,
            sorted(values)[math.ceil(len(values) * percentile / 100) - 1],
        )
        for name, values in sorted(groups.items())
        for percentile in percentiles
    ]
    actual = exact_percentiles(
        make_df(spark, rows, "name string, value bigint"),
        ["name"],
        "value",
        percentiles,
    )
    assert collect_sorted_rows(actual) == expected

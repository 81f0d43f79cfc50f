import pytest
from pyspark.sql.functions import col, when

from shopstream.operators import joins
from shopstream.operators.joins import (
    bloom_filter_predicate,
    fits_broadcast,
    find_hot_keys,
    join_group_aggregates,
    lookup_join,
)
from shopstream.schemas import IPS, VIEWS
from tests.shapes import count_rows_per_partition, get_operator_details
from tests.tables import add_parquet_file, make_df, collect_sorted_rows, view


@pytest.fixture
def events(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id"))
    return spark.range(40_000, numPartitions=32).select(key.alias("key"))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    lookup_rows = [
        (0, "hot"),
        (0, "hot again"),
        (5, "cold"),
        (-1, "unused"),
        (None, "null"),
    ]
    lookup_df = make_df(spark, lookup_rows, "key bigint, name string")
    assert len(find_hot_keys(events, ["key"])) == 2
    assert collect_sorted_rows(
        lookup_join(events, lookup_df, "key", how)
    ) == collect_sorted_rows(events.join(lookup_df, "key", how))


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_is_distributed_across_partitions(spark, configure, events):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(
        events, make_df(spark, [(0, "hot")], "key bigint, name string"), "key"
    )
    assert sum(count_rows_per_partition(joined_df)) == 20_000
    assert max(count_rows_per_partition(joined_df)) < 20_000 / 3


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_hot_key_from_single_file_is_distributed_across_partitions(
    spark, configure, tmp_path, how
):
    configure("spark.sql.adaptive.enabled", "false")
    views_df = spark.read.parquet(
        add_parquet_file(
            tmp_path, [view("bot", second, arrived=0) for second in range(8_000)], VIEWS
        )
    )
    partition_sizes = count_rows_per_partition(
        lookup_join(views_df, make_df(spark, [("bot",)], IPS), "ip", how)
    )
    assert sum(partition_sizes) == 8_000
    assert max(partition_sizes) < 8_000 / 3


@pytest.mark.usefixtures("no_broadcast")
def test_join_group_aggregates_matches_plain_join_and_avoids_skew(configure, events):
    configure("spark.sql.adaptive.enabled", "false")
    counts_df = events.groupBy("key").count()
    joined_df = join_group_aggregates(
        events, counts_df, "key", size="count", how="left"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        events.join(counts_df, "key", "left")
    )
    assert max(count_rows_per_partition(joined_df)) < 40_000 / 4


def test_aggregate_is_broadcast_when_actual_size_is_below_threshold(configure, events):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    counts_df = events.groupBy("key").count().filter(col("count") > 1)
    assert not fits_broadcast(counts_df)
    assert (
        get_operator_details(
            join_group_aggregates(events, counts_df, "key", size="count"), "Exchange"
        )
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_is_prefiltered_by_broadcast_semi_join_for_small_input(
    spark, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    small_df = make_df(spark, [(3,), (3,), (-1,), (None,)], "key bigint")
    lookup_df = spark.range(100_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = lookup_join(small_df, lookup_df, "key", how)
    assert any(
        "LeftSemi" in details
        for details in get_operator_details(joined_df, "BroadcastHashJoin")
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        small_df.join(lookup_df, "key", how)
    )


def test_bloom_filter_has_no_false_negatives_and_is_skipped_above_key_limit(
    spark, monkeypatch, events
):
    lookup_df = make_df(spark, [(5,), (None,)], "key bigint")
    candidate_keys = (
        events.filter(bloom_filter_predicate(lookup_df, "key")).distinct().collect()
    )
    assert {(5,), (None,)} <= set(candidate_keys) and len(candidate_keys) < 100
    monkeypatch.setattr(joins, "_MAX_BLOOM_KEYS", 1)
    assert events.filter(bloom_filter_predicate(lookup_df, "key")).count() == 40_000


def test_fits_broadcast_respects_size_threshold(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**9))

"""Compare sketch-based estimates with exact results."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from shopstream.jobs.fraud import summarize_blocklist
from shopstream.operators.sketches import (
    RATE_QUANTILES,
    item_audience,
    probe_bloom_filter,
)
from shopstream.plans import estimates
from shopstream.plans import sql_parts as sql
from shopstream.schemas import IPS
from tests.compare import sql_rows
from tests.tables import add_parquet_file, collect_sorted_rows, read_table_rows


@pytest.fixture(params=["medium_shop", "odd_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def zip_with_sql_rows(df, statement, data_dir):
    return zip(
        collect_sorted_rows(df), sorted(sql_rows(statement, data_dir)), strict=True
    )


def test_item_audience(spark, shop):
    exact_sql = f"""
    WITH {sql.CLEAN_VIEWS} SELECT item, count(*), count(DISTINCT ip) FROM clean WHERE item NOT NULL GROUP BY 1
    """
    for (*actual, estimate), (*expected, ip_count) in zip_with_sql_rows(
        estimates.approx_item_audience(spark, shop), exact_sql, shop
    ):
        assert actual == expected
        assert 1 <= estimate <= actual[1]
        assert estimate == pytest.approx(ip_count, rel=0.05, abs=2)


def test_item_audience_is_accurate_at_high_cardinality(spark):
    views = spark.range(600_000).select(
        lit("1").alias("item_id"), (col("id") % 200_000).cast("string").alias("ip")
    )
    assert collect_sorted_rows(item_audience(views)) == [
        (1, 600_000, pytest.approx(200_000, rel=0.03))
    ]


def test_weekly_category_audience(spark, shop):
    exact_sql = f"""
    WITH {sql.CLEAN_VIEWS}, {sql.ITEMS}, known AS (SELECT * FROM clean JOIN items USING (item))
    SELECT d.category, d.event_date, count(*), count(DISTINCT ip)
    FROM (SELECT DISTINCT category, event_date FROM known) d
    JOIN known v ON v.category = d.category AND v.event_date BETWEEN d.event_date - 6 AND d.event_date GROUP BY 1, 2
    """
    weekly = estimates.approx_weekly_category_audience(spark, shop)
    for (*actual, estimate), (*expected, ip_count) in zip_with_sql_rows(
        weekly, exact_sql, shop
    ):
        assert actual == expected
        assert estimate == pytest.approx(ip_count, rel=0.05, abs=3)


def test_heavy_hitters(spark, shop):
    actual = collect_sorted_rows(estimates.approx_heavy_hitters(spark, shop))
    for field in ("ip", "item_id"):
        counts = Counter(
            row[field]
            for row in read_table_rows(shop, "item_views")
            if row[field] is not None
        )
        total = counts.total()
        reported = {
            value: estimate for name, value, estimate in actual if name == field
        }
        assert {
            value for value, count in counts.items() if count > 0.002 * total
        } <= reported.keys()
        for value, estimate in reported.items():
            assert counts[value] >= 0.001 * total >= abs(estimate - counts[value])


def test_rate_percentiles(spark, shop):
    exact_sql = f"""
    WITH {sql.VIEWS_PER_SECOND} SELECT second_start::DATE, count(*), max(view_count), list(view_count) FROM seconds GROUP BY 1
    """
    for actual, (*expected, rates) in zip_with_sql_rows(
        estimates.approx_ip_rate_percentiles(spark, shop), exact_sql, shop
    ):
        assert list(actual[:3]) == expected
        for estimate, quantile in zip(actual[3:], RATE_QUANTILES.values(), strict=True):
            assert estimate in rates
            assert sum(rate < estimate for rate in rates) <= (quantile + 0.001) * len(
                rates
            )
            assert sum(rate <= estimate for rate in rates) >= (quantile - 0.001) * len(
                rates
            )


def test_blocklist_screen(spark, shop):
    exact_sql = "SELECT ip, count(*), ip IN (SELECT ip FROM blocked_ips) FROM item_views WHERE ip NOT NULL GROUP BY 1"
    screened = estimates.approx_blocklist_screen(spark, shop)
    false_positives = 0
    unblocked_count = 0
    for (*actual, maybe_blocked), (*expected, is_blocked) in zip_with_sql_rows(
        screened, exact_sql, shop
    ):
        assert actual == expected
        assert maybe_blocked >= is_blocked
        false_positives += maybe_blocked > is_blocked
        unblocked_count += not is_blocked
    assert false_positives <= min(max(0.01 * unblocked_count, 5), 15)


@pytest.mark.parametrize("size", [0, 1, 30, 300, 50_000])
def test_stored_bloom_filter_is_compact_and_has_no_false_negatives(
    spark, tmp_path, size
):
    bloom_filter_dir = tmp_path / "summary"
    blocklist_path = add_parquet_file(
        tmp_path / "blocked", [(str(i),) for i in range(size)], IPS
    )
    summarize_blocklist(spark, blocklist_path, str(bloom_filter_dir))
    assert (
        sum(file.stat().st_size for file in bloom_filter_dir.iterdir())
        <= 4 * size + 1_024
    )

    ips = spark.range(size + 20_000).select("id", col("id").cast("string").alias("ip"))
    hits = probe_bloom_filter(ips, spark.read.orc(str(bloom_filter_dir))).filter(
        "maybe_blocked"
    )
    assert hits.filter(col("id") < size).count() == size
    assert hits.filter(col("id") >= size).count() <= (100 if size else 0)

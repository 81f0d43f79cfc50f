"""Test the query plan properties that the jobs rely on at scale."""

import pytest

from shopstream.commands import PLANS
from shopstream.operators import popularity
from shopstream.operators.events import where_ip_not_in
from shopstream.scratch import materialize
from shopstream.sources.shop import Shop
from tests.shapes import (
    assert_scalable,
    get_scanned_columns,
    get_formatted_plan,
    count_shuffled_rows,
    get_operator_details,
)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("burst_seconds", {"ip", "date_timestamp"}),
        ("ip_sessions", {"ip", "date_timestamp"}),
        ("device_distribution", {"ip", "device_type"}),
        ("approx_item_audience", {"ip", "item_id"}),
        ("daily_trending_items", {"ip", "item_id", "date_timestamp"}),
        ("review_bombing_days", {"ip", "item_id", "date_timestamp", "stars"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_shop, name, columns):
    result = PLANS[name](spark, small_shop)
    assert get_scanned_columns(result) == columns
    assert "IsNotNull(ip)" in get_formatted_plan(result)


@pytest.mark.parametrize(
    "name",
    ["burst_seconds", "suspicious_ips_by_span", "sliding_second_bursts", "ip_sessions"],
)
def test_views_are_partially_aggregated_before_shuffle(spark, small_shop, name):
    first_shuffle = get_operator_details(PLANS[name](spark, small_shop), "Exchange")[0]
    assert "count#" in first_shuffle


@pytest.mark.parametrize("name", ["daily_trending_items", "best_rated_items"])
def test_top_n_per_group_applies_limit_before_shuffle(spark, small_shop, name):
    assert any(
        "Partial" in node
        for node in get_operator_details(
            PLANS[name](spark, small_shop), "WindowGroupLimit"
        )
    )


def test_top_items_avoids_global_sort(spark, small_shop):
    shop = Shop(spark, small_shop)
    top_items = popularity.top_items(shop.views, shop.items)
    assert get_operator_details(top_items, "TakeOrderedAndProject")
    assert "rangepartitioning" not in get_formatted_plan(top_items)


def test_small_blocklist_filters_without_shuffle(spark, small_shop):
    shop = Shop(spark, small_shop)
    assert (
        get_operator_details(where_ip_not_in(shop.views, shop.blocked), "Exchange")
        == []
    )


@pytest.mark.usefixtures("no_broadcast")
def test_large_blocklist_is_not_broadcast(spark, small_shop):
    shop = Shop(spark, small_shop)
    assert "Broadcast" not in get_formatted_plan(
        where_ip_not_in(shop.views, shop.blocked)
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "average_item_ratings",
        "item_scorecard",
        "review_exclusion_funnel",
        "rating_shift_from_spam",
        "spam_poster_ips",
    ],
)
def test_aggregations_do_not_shuffle_review_text(spark, small_shop, name):
    shuffles = get_operator_details(PLANS[name](spark, small_shop), "Exchange")
    assert shuffles
    assert not any("review_text" in shuffle for shuffle in shuffles)


@pytest.mark.usefixtures("no_broadcast")
def test_most_views_bypass_shuffle_with_large_blocklist(spark, configure, medium_shop):
    configure("spark.sql.adaptive.enabled", "false")
    shop = Shop(spark, medium_shop)
    blocked_view_count = shop.views.join(shop.blocked, "ip").count()
    shuffled_count = count_shuffled_rows(
        where_ip_not_in(shop.views, shop.blocked), "device_type"
    )
    assert (
        blocked_view_count
        <= shuffled_count
        < blocked_view_count + 0.02 * shop.views.count()
    )


@pytest.mark.usefixtures("scalable_writes")
def test_scalability_check_detects_cross_join_before_write(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.mark.usefixtures("scalable_writes")
@pytest.mark.parametrize(
    "name", ["spam_rings", "spam_lookalike_reviews", "detect_item_traffic_anomalies"]
)
def test_plans_without_reference_sql_avoid_cartesian_products(
    spark, small_shop, together, name
):
    together(lambda name: assert_scalable(PLANS[name](spark, small_shop)), name)

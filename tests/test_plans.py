"""Compare each plan with its reference SQL on sample, edge-case and empty tables."""

import sys
from functools import partial

import pytest

from shopstream.commands import PLANS
from tests.compare import assert_same_table, run_sql
from tests.shapes import assert_scalable
from tests.tables import make_edge_case_tables, write_tables

pytestmark = pytest.mark.usefixtures("scalable_writes")

STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}
COLUMNS_WITHOUT_STATEMENT = {
    "spread_views_evenly": (
        "item_id string, date_timestamp string, device_type string, ip string, arrived_at timestamp, shard int"
    ),
    "export_item_table_json": "item_id bigint, title string, description string, category string, record_json string",
    "read_item_export": (
        "file_name string, object_no int, item_id bigint, title string, description string, category string"
    ),
    "sync_item_copy": (
        "item_id bigint, change_type string, title string, description string, category string, old_category string"
    ),
    "shuffle_item_ids": "item_id bigint, shuffle_position bigint",
    "retired_item_views": "item_id bigint, title string, category string, view_count bigint",
    "spam_rings": "ip string, ring_id string, ring_size bigint, blocked_members bigint",
    "spam_lookalike_reviews": "review_text string, review_count bigint, label_id bigint, similarity double",
    "stream_spam_labels": (
        "item_id string, date_timestamp string, device_type string, ip string, review_title string, "
        "review_text string, stars string, arrived_at timestamp, "
        "spam_score double, spam_label string, model_version int"
    ),
    "approx_item_audience": "item_id bigint, view_count bigint, approx_ips bigint",
    "approx_weekly_category_audience": "category string, event_date date, week_views bigint, approx_week_ips bigint",
    "approx_heavy_hitters": "field_name string, field_value string, approx_views bigint",
    "approx_ip_rate_percentiles": (
        "event_date date, rate_count bigint, max_rate bigint, p50 bigint, p90 bigint, p99 bigint, p999 bigint"
    ),
    "approx_blocklist_screen": "ip string, view_count bigint, maybe_blocked boolean",
    "learn_spam_labels": "review_text string, review_count bigint, spam_score double, spam_label string",
    "cross_validate_spam_model": (
        "label_id bigint, is_spam boolean, fold int, spam_score double, predicted_spam boolean"
    ),
    "learn_bot_scores": "ip string, view_count bigint, is_blocked boolean, bot_score double",
    "cluster_ip_behaviour": "ip string, view_count bigint, active_seconds bigint, peak_views bigint, cluster_id int",
    "detect_item_traffic_anomalies": (
        "item_id bigint, category string, hour_start timestamp, view_count bigint, ip_count bigint, "
        "crowd_views bigint, expected_views double, anomaly_score double"
    ),
}
FILTER_PLANS = (
    "filter_views_overwrite",
    "filter_views_append",
    "filter_reviews",
    "stream_filter_views",
    "detect_then_filter_events",
)


def check(spark, data_dir, name):
    """Assert that the plan matches its reference SQL and is scalable, then return the row count."""
    result = PLANS[name](spark, data_dir)
    expected = run_sql(STATEMENTS[name], data_dir)
    assert_same_table(result, expected)
    assert_scalable(result)
    return expected.num_rows


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_sample_data(spark, small_shop, together, name):
    together(partial(check, spark, small_shop), name)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_edge_case_and_skewed_data(spark, odd_shop, together, name):
    assert together(partial(check, spark, odd_shop), name) > 0


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_shop, together, name):
    def check_empty(name):
        if name in STATEMENTS:
            check(spark, empty_shop, name)
        else:
            result = PLANS[name](spark, empty_shop)
            assert (
                ", ".join(map(" ".join, result.dtypes))
                == COLUMNS_WITHOUT_STATEMENT[name]
            )
            assert result.collect() == []

    together(check_empty, name)


@pytest.mark.parametrize("name", FILTER_PLANS)
def test_filter_null_ip_handling_matches_sql_with_empty_blocklist(
    spark, tmp_path, together, name
):
    data_dir = write_tables(
        tmp_path, **make_edge_case_tables(seed=2) | {"blocked_ips": []}
    )
    together(partial(check, spark, data_dir), name)


@pytest.mark.parametrize(
    ("name", "order"),
    [("burst_seconds", ["view_count", "ip"]), ("hourly_bucket_report", ["amount"])],
)
def test_fraud_reports_are_sorted_by_descending_severity(spark, odd_shop, name, order):
    actual = PLANS[name](spark, odd_shop).toArrow()
    assert (
        actual.select(order).to_pylist()
        == run_sql(STATEMENTS[name], odd_shop).select(order).to_pylist()
    )

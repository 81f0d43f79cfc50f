"""Tests for the behaviour, blocking and rating operators, using small inputs that can be verified by hand."""

import pytest

from shopstream.operators import behaviour, blocking, ratings
from shopstream.schemas import IPS, ITEMS, REVIEWS, VIEWS
from tests.tables import DAY, HOUR, at, make_df, review, collect_sorted_rows, view


def make_views_df(spark, **offsets_by_ip):
    return make_df(
        spark,
        [
            view(ip, offset)
            for ip, offsets in offsets_by_ip.items()
            for offset in offsets
        ],
        VIEWS,
    )


def test_gap_equal_to_timeout_continues_session(spark):
    views_df = make_views_df(spark, a=[0, 1_800, 3_600, 5_400.000001], b=[7] * 6)
    assert [
        row[:4] + row[5:] for row in collect_sorted_rows(behaviour.sessions(views_df))
    ] == [
        ("a", at(0), at(3_600), 3, False),
        ("a", at(5_400.000001), at(5_400.000001), 1, False),
        ("b", at(7), at(7), 6, True),
    ]


def test_median_gap_includes_tied_timestamps_and_spans_time_buckets(spark):
    stats_df = behaviour.view_timing_stats(
        make_views_df(spark, one=[0], even=[0, 0, 59, 61, DAY], odd=[0, 0, 0, HOUR])
    )
    assert collect_sorted_rows(
        stats_df.select("ip", "peak_views", "median_gap_seconds")
    ) == [
        ("even", 2, 30.5),
        ("odd", 3, 0.0),
        ("one", 1, None),
    ]


def test_steady_ips_detects_crawler_despite_pauses_and_duplicate_events(spark):
    crawl_offsets = [40 * step for step in range(10)]
    views_df = make_views_df(
        spark,
        crawler=crawl_offsets
        + crawl_offsets
        + [DAY + offset for offset in crawl_offsets],
        brief=crawl_offsets,
        person=[step**2 for step in range(20)],
    )
    blocked_df = make_df(spark, [("person",)], IPS)
    assert collect_sorted_rows(behaviour.steady_ips(views_df, blocked_df)) == [
        ("crawler", 19, 40.0, 1.0, False)
    ]


def test_longer_expiry_blocks_more_attacks_and_more_legitimate_views(spark):
    views_df = make_views_df(
        spark,
        bot=[0] * 6 + [DAY] + [2 * DAY] * 7 + [4 * DAY] * 2,
        person=[0] * 5 + [DAY],
    )
    assert collect_sorted_rows(
        blocking.backtest_expiry(views_df, block_days=[1, 2])
    ) == [(1, 2, 0, 13, 1), (2, 1, 7, 6, 3)]


def test_views_before_reviews_counts_views_at_or_before_review_time(spark):
    reviews_df = make_df(
        spark, [review("a", "x", offset) for offset in (5, 10, 10, DAY)], REVIEWS
    )
    result_df = behaviour.views_before_reviews(
        reviews_df, make_views_df(spark, a=[10, 10, HOUR], b=[0])
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (at(5), 0, None),
        (at(10), 2, at(10)),
        (at(10), 2, at(10)),
        (at(DAY), 3, at(HOUR)),
    ]


def test_bayesian_average_ranks_many_good_ratings_above_single_top_rating(spark):
    ratings_df = make_df(
        spark,
        [(1, 9)] + [(2, 8)] * 10 + [(3, 1)] * 9 + [(99, 9)],
        "item_id bigint, stars int",
    )
    items_df = make_df(
        spark, [(item_id, "lamp ", None, "7 ") for item_id in (1, 2, 3, 4)], ITEMS
    )
    assert collect_sorted_rows(ratings.best_rated(ratings_df, items_df, limit=2)) == [
        ("7", 1, 2, "lamp", 10, 8.0, pytest.approx((80 + 5 * 4.9) / 15)),
        ("7", 2, 1, "lamp", 1, 9.0, pytest.approx((9 + 5 * 4.9) / 6)),
    ]

"""Tests for batch jobs: idempotency, failure recovery and output files."""

import json
import math
from collections import Counter

import pytest

from shopstream.jobs import curation, exports, fraud, from_logs, landing, statistics
from shopstream.operators import joins
from shopstream.operators.blocking import harmless_ips
from shopstream.operators.detection import RULES, find_suspicious_ips
from shopstream.operators.events import where_ip_not_in
from shopstream.operators.quality import reconcile
from shopstream.plans.events import spread_views_evenly
from shopstream.plans.reviews import ITEM_RATINGS_FROM_LOGS_SQL
from shopstream.plans.statistics import VIEW_STATISTICS_FROM_LOGS_SQL
from shopstream.schemas import (
    IPS,
    ITEMS,
    LOG_FILES,
    REVIEW_FIELDS,
    REVIEWS,
    VIEW_FIELDS,
    VIEWS,
)
from shopstream.sinks.blocklist import Blocklist
from shopstream.sinks.versioned import PartitionedTable, open_table, read_current
from shopstream.sources.datasets import read_dataset
from shopstream.sources.landing import read_landed_month
from shopstream.sources.shop import Shop
from shopstream.streaming.fraud import block_live, grow_blocklist
from shopstream.streaming.ingest import ingest_logs
from tests.compare import assert_same_table, run_sql
from tests.failures import InjectedFailure, stop_at
from tests.shapes import count_rows_per_partition
from tests.tables import (
    DAY,
    HOUR,
    at,
    add_parquet_file,
    format_epoch,
    make_df,
    sort_rows,
    review,
    collect_sorted_rows,
    view,
)


@pytest.fixture
def place(tmp_path):
    return lambda name: str(tmp_path / name)


def read_part_files(directory):
    return {
        file.relative_to(directory): file.read_bytes()
        for file in directory.rglob("part-*")
    }


def add_corrupt_file(directory):
    """Write a corrupt file to `directory` so that any query that reads it fails."""
    directory.mkdir(parents=True)
    (directory / "unreadable.json.gz").write_text(
        "made up for the test, and no gzip data"
    )


def test_each_rule_flags_expected_attack_patterns(spark):
    offsets_by_ip = {
        "at the limit": [0] * 5,
        "slow": range(0, 600, 100),
        "straddling": [0.9] * 3 + [1.1] * 3,
        "one burst": [0] * 6 + [50],
        "two bursts": [0] * 6 + [50] * 6,
        "flood": [0] * 6,
        None: [0] * 6,
    }
    views_df = make_df(
        spark,
        [
            view(ip, offset)
            for ip, offsets in offsets_by_ip.items()
            for offset in offsets
        ],
        VIEWS,
    )
    assert {
        rule: {ip for (ip,) in collect_sorted_rows(find_suspicious_ips(views_df, rule))}
        for rule in RULES
    } == {
        "span": {"flood"},
        "active_seconds": {"flood", "two bursts"},
        "burst": {"flood", "two bursts", "one burst"},
        "sliding": {"flood", "two bursts", "one burst", "straddling"},
        "hourly": {"flood", "two bursts", "one burst", "straddling", "slow"},
    }


def test_list_bursts_accepts_time_unit_and_threshold(spark, tmp_path):
    views_path = add_parquet_file(
        tmp_path, [view("a", offset) for offset in (0, 30, 59.9, 60)], VIEWS
    )
    assert collect_sorted_rows(fraud.list_bursts(spark, views_path, "minute", 2)) == [
        ("a", at(0), 3)
    ]


@pytest.mark.parametrize("blocked", [["a"], ["a", None], []])
def test_ip_filter_matches_sql_not_in_semantics(spark, blocked):
    events_df, ips_df = (
        make_df(spark, [(ip,) for ip in values], IPS)
        for values in (["a", "b", "b", None], blocked)
    )
    expected_df = spark.sql(
        "SELECT * FROM {events} WHERE ip NOT IN (SELECT ip FROM {ips})",
        events=events_df,
        ips=ips_df,
    )
    assert collect_sorted_rows(
        where_ip_not_in(events_df, ips_df)
    ) == collect_sorted_rows(expected_df)


def test_detection_prunes_to_one_month_and_registers_blocklist_for_filtering(
    spark, tmp_path, place
):
    views = (
        [view("december", 0)] * 3
        + [view("january", 3 * DAY)] * 3
        + [view("calm", 0)] * 2
    )
    landing.land_events(
        spark,
        "views",
        add_parquet_file(tmp_path / "views", views, VIEWS),
        place("landed"),
    )
    add_corrupt_file(tmp_path / "landed/year=2020/month=11/day=1/hour=0")
    for _ in range(2):
        fraud.detect_ips(
            spark,
            place("landed"),
            place("blocklist"),
            2020,
            12,
            threshold=2,
            table="detected_ips",
        )
        fraud.filter_events(
            spark, "views", place("views"), "detected_ips", place("filtered")
        )
    assert collect_sorted_rows(spark.table("detected_ips")) == [("december", "hourly")]
    assert open_table(spark, place("blocklist")).latest().number == 1
    assert collect_sorted_rows(
        read_dataset(spark, f"json:{place('filtered')}", VIEWS)
    ) == sort_rows(views[3:])


def test_detection_reads_archive_in_delivery_service_layout(spark, tmp_path, place):
    record = json.dumps(dict(zip(VIEW_FIELDS, view("bot")[:4], strict=True))) + "\n"
    (tmp_path / "views_2020/12/30/00").mkdir(parents=True)
    (tmp_path / "views_2020/12/30/00/delivery-1").write_text(record * 6)
    add_corrupt_file(tmp_path / "views_2020/11/30/00")
    fraud.detect_ips(spark, str(tmp_path), place("blocklist"), 2020, 12)
    assert collect_sorted_rows(read_current(spark, place("blocklist"))) == [
        ("bot", "hourly")
    ]


def test_append_preserves_existing_files(spark, tmp_path, place):
    views_path = add_parquet_file(
        tmp_path / "views", [view("a"), view("b"), view("b"), view(None)], VIEWS
    )
    blocked_path = add_parquet_file(tmp_path / "blocked", [("a",)], IPS)
    assert fraud.append_filtered_events(
        spark, "views", views_path, blocked_path, place("out")
    ) == (4, 1, 2)
    files_before = read_part_files(tmp_path / "out")
    fraud.append_filtered_events(spark, "views", views_path, blocked_path, place("out"))
    assert files_before.items() < read_part_files(tmp_path / "out").items()


def test_detect_and_filter_commits_blocklist_first_and_can_be_retried(
    spark, tmp_path, place
):
    views_path = add_parquet_file(
        tmp_path / "views", [view("bot")] * 6 + [view("a")], VIEWS
    )
    reviews_path = add_parquet_file(
        tmp_path / "reviews", [review("bot", "x"), review("a", "y")], REVIEWS
    )
    args = (
        spark,
        views_path,
        reviews_path,
        place("blocklist"),
        place("kept_views"),
        place("kept_reviews"),
    )
    with stop_at(fraud, "write_json", call=2), pytest.raises(InjectedFailure):
        fraud.detect_and_filter(*args)
    assert collect_sorted_rows(read_current(spark, place("blocklist"))) == [
        ("bot", "burst")
    ]

    fraud.detect_and_filter(*args)
    assert collect_sorted_rows(
        read_dataset(spark, f"json:{place('kept_views')}", VIEWS)
    ) == [view("a")]
    assert collect_sorted_rows(
        read_dataset(spark, f"json:{place('kept_reviews')}", REVIEWS)
    ) == [review("a", "y")]


def test_purge_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, place
):
    legitimate_views = [view("a", HOUR), view("a", 2 * HOUR)]
    views = [view("bot")] * 6 + [view("bot", HOUR), *legitimate_views]
    blocked_path = add_parquet_file(tmp_path / "blocked", [], IPS)
    fraud.publish_clean_views(
        spark,
        add_parquet_file(tmp_path / "views", views, VIEWS),
        blocked_path,
        place("store"),
    )
    table = open_table(spark, place("store"))
    unaffected_partition = table.latest().folders[-1]

    with stop_at(PartitionedTable, "_publish"), pytest.raises(InjectedFailure):
        fraud.purge_views(spark, place("store"), place("blocklist"))
    assert collect_sorted_rows(table.read()) == sort_rows(views)

    report_df = fraud.purge_views(spark, place("store"), place("blocklist"))
    assert collect_sorted_rows(report_df) == [
        (at(0), 6, 6, 0),
        (at(HOUR), 2, 1, 1),
        (at(2 * HOUR), 1, 0, 1),
    ]
    assert collect_sorted_rows(table.read()) == legitimate_views
    assert collect_sorted_rows(read_current(spark, place("blocklist"))) == [
        ("bot", "burst")
    ]
    version = table.latest()
    assert unaffected_partition in version.folders

    assert [
        row[2]
        for row in collect_sorted_rows(
            fraud.purge_views(spark, place("store"), place("blocklist"))
        )
    ] == [0, 0]
    assert table.latest() == version


def test_release_ips_restores_views_exactly_once_after_failure(spark, tmp_path, place):
    legitimate_views = [
        view("a", 0),
        view("a", 2 * HOUR),
        view("wronged", 0),
        view("wronged", 0),
        view("wronged", HOUR),
    ]
    views_path = add_parquet_file(
        tmp_path / "views", [*legitimate_views, view("bot", 0)], VIEWS
    )
    blocked_path = add_parquet_file(tmp_path / "blocked", [("bot",), ("wronged",)], IPS)
    appeals_path = add_parquet_file(
        tmp_path / "appeals", [("wronged",), ("wronged",), ("a",), (None,)], IPS
    )
    fraud.import_blocklist(spark, blocked_path, place("blocklist"))
    fraud.publish_clean_views(spark, views_path, blocked_path, place("store"))
    table = open_table(spark, place("store"))
    unaffected_partition = table.latest().folders[-1]

    args = spark, appeals_path, views_path, place("store"), place("blocklist")
    with stop_at(Blocklist, "remove"), pytest.raises(InjectedFailure):
        fraud.release_ips(*args)
    assert collect_sorted_rows(fraud.release_ips(*args)) == [
        (at(0), 2, 3),
        (at(HOUR), 1, 1),
        (at(2 * HOUR), 0, 1),
    ]
    assert collect_sorted_rows(table.read()) == sort_rows(legitimate_views)
    assert collect_sorted_rows(read_current(spark, place("blocklist"))) == [
        ("bot", "imported")
    ]
    version = table.latest()
    assert unaffected_partition in version.folders

    assert [row[1] for row in collect_sorted_rows(fraud.release_ips(*args))] == [
        0,
        0,
        0,
    ]
    assert table.latest() == version


@pytest.mark.usefixtures("no_broadcast")
def test_purge_and_release_avoid_skew_from_hot_ip_in_single_file(
    spark, configure, monkeypatch, tmp_path, place
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    max_partition_sizes = []
    original_join = joins.salted_join

    def salted_join_spy(*args):
        max_partition_sizes.append(
            max(count_rows_per_partition(joined_df := original_join(*args)), default=0)
        )
        return joined_df

    views_path = add_parquet_file(
        tmp_path / "views", [view("bot", i / 10) for i in range(6_000)], VIEWS
    )
    fraud.publish_clean_views(
        spark,
        views_path,
        add_parquet_file(tmp_path / "nobody", [], IPS),
        place("store"),
    )
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    assert collect_sorted_rows(
        fraud.purge_views(spark, place("store"), place("blocklist"))
    ) == [(at(0), 6_000, 6_000, 0)]
    report_df = fraud.release_ips(
        spark, views_path, views_path, place("store"), place("blocklist")
    )
    assert collect_sorted_rows(report_df) == [(at(0), 6_000, 6_000)]
    assert 0 < max(max_partition_sizes) < 6_000 / 3


def test_archive_overwrites_only_selected_days_and_is_readable_as_dataset(
    spark, tmp_path, place
):
    early = [view("a", 0), view(None, HOUR), view("a", DAY)]
    late = [view("b", DAY + HOUR)]
    landing.land_events(
        spark,
        "views",
        add_parquet_file(tmp_path / "early", early, VIEWS),
        place("landed"),
    )
    landing.archive_landed(spark, "views", place("landed"), place("archive"))
    landing.land_events(
        spark,
        "views",
        add_parquet_file(tmp_path / "late", late, VIEWS),
        place("landed"),
    )
    add_corrupt_file(tmp_path / "landed/year=2020/month=12/day=30/hour=9")

    report_df = landing.archive_landed(
        spark, "views", place("landed"), place("archive"), since=at(DAY + 5 * HOUR)
    )
    assert collect_sorted_rows(report_df) == [(at(DAY).date(), 2, 2, True)]
    assert len(read_part_files(tmp_path / "archive")) == 2
    assert collect_sorted_rows(
        read_dataset(spark, place("archive"), VIEWS)
    ) == sort_rows(early + late)


@pytest.mark.parametrize("latecomers", [0, 2])
def test_partially_expired_day_does_not_overwrite_archive(
    spark, tmp_path, place, latecomers
):
    expired = [view("a", 0), view("b", 0)]
    remaining = [view("c", HOUR)]
    late = [view("d", HOUR)] * latecomers
    for name, views in {
        "whole": expired + remaining,
        "later": [*remaining, *late, view("e", DAY)],
    }.items():
        landing.land_events(
            spark,
            "views",
            add_parquet_file(tmp_path / f"{name}_views", views, VIEWS),
            place(name),
        )
        report_rows = collect_sorted_rows(
            landing.archive_landed(spark, "views", place(name), place("archive"))
        )
    assert report_rows == [
        (at(0).date(), 1 + latecomers, 3, False),
        (at(DAY).date(), 1, 1, True),
    ]
    assert collect_sorted_rows(read_dataset(spark, place("archive"), VIEWS)) == [
        *expired,
        *remaining,
        view("e", DAY),
    ]


def test_harmless_ips_excludes_burst_across_hour_boundary(spark):
    offsets_by_ip = {
        "straddling": [HOUR - 0.1] * 5 + [HOUR + 0.1] * 5,
        "slow": range(0, 600, 100),
        "calm": [0] * 5,
    }
    views_df = make_df(
        spark,
        [
            view(ip, offset)
            for ip, offsets in offsets_by_ip.items()
            for offset in offsets
        ],
        VIEWS,
    )
    blocked_df = make_df(spark, [(ip,) for ip in (*offsets_by_ip, "absent")], IPS)
    assert collect_sorted_rows(harmless_ips(blocked_df, views_df)) == [
        ("absent",),
        ("calm",),
    ]


def test_filter_sees_blocklist_updates_from_every_writer_via_catalog(
    spark, configure, tmp_path, place
):
    configure("spark.sql.shuffle.partitions", "2")
    blocklist_path = place("blocklist")
    store_path = place("store")
    empty_ips_path = add_parquet_file(tmp_path / "nobody", [], IPS)
    bot_paths = {
        name: add_parquet_file(tmp_path / name, [view(name)] * 6, VIEWS)
        for name in ("chained", "grown", "live", "purged")
    }
    views_path = add_parquet_file(
        tmp_path / "visitors", [view(name) for name in bot_paths], VIEWS
    )
    reviews_path = add_parquet_file(tmp_path / "reviews", [], REVIEWS)

    def get_allowed_ips():
        fraud.filter_events(
            spark, "views", views_path, "current_ips", place("filtered")
        )
        return [
            row[3]
            for row in collect_sorted_rows(
                read_dataset(spark, f"json:{place('filtered')}", VIEWS)
            )
        ]

    fraud.import_blocklist(spark, empty_ips_path, blocklist_path, table="current_ips")
    fraud.detect_and_filter(
        spark,
        bot_paths["chained"],
        reviews_path,
        blocklist_path,
        place("kept_views"),
        place("kept_reviews"),
    )
    assert get_allowed_ips() == ["grown", "live", "purged"]
    grow_blocklist(spark, bot_paths["grown"], blocklist_path, place("growing"))
    assert get_allowed_ips() == ["live", "purged"]
    block_live(
        spark, bot_paths["live"], blocklist_path, place("passed"), place("blocking")
    )
    assert get_allowed_ips() == ["purged"]
    fraud.publish_clean_views(spark, bot_paths["purged"], empty_ips_path, store_path)
    fraud.purge_views(spark, store_path, blocklist_path)
    assert get_allowed_ips() == []
    fraud.release_ips(spark, bot_paths["live"], views_path, store_path, blocklist_path)
    assert get_allowed_ips() == ["live"]


def test_reconcile_detects_missing_rows_and_changed_or_shifted_values(spark):
    schema = "kind string, first string, second string"
    source_rows = [
        ("same", "a", None),
        ("same", "b", "c"),
        ("changed", "a", "b"),
        ("shifted", "a", None),
    ]
    target_rows = [
        ("same", "b", "c"),
        ("same", "a", None),
        ("changed", "a", "c"),
        ("shifted", None, "a"),
    ]
    result_df = reconcile(
        make_df(spark, source_rows + [("lost", "a", "b")] * 2, schema),
        make_df(spark, target_rows, schema),
        ["kind"],
    )
    assert collect_sorted_rows(result_df) == [
        ("changed", 1, 1, False),
        ("lost", 2, 0, False),
        ("same", 2, 2, True),
        ("shifted", 1, 1, False),
    ]


def test_external_table_discovers_new_partitions_and_prunes_other_months(
    spark, tmp_path, place
):
    add_corrupt_file(tmp_path / "landed/year=2020/month=11/day=1/hour=0")
    for hour in range(2):
        views_path = add_parquet_file(
            tmp_path / f"{hour}", [view("a", hour * HOUR)], VIEWS
        )
        landing.land_events(spark, "views", views_path, place("landed"))
        landing.register_landed(spark, "views", place("landed"), "landed_views")
        counts = collect_sorted_rows(
            landing.count_hourly_views(spark, "landed_views", 2020, 12)
        )
        assert [row[:3] for row in counts] == [
            (at(landed_hour * HOUR), 1, 1) for landed_hour in range(hour + 1)
        ]


def test_uncommitted_files_in_streaming_sink_are_ignored(spark, tmp_path, place):
    log_text = "header\n" + f"1\t{format_epoch(0)}\tmobile\ta\n" * 3
    logs_path = add_parquet_file(
        tmp_path / "logs", [("log", at(0), log_text)], LOG_FILES
    )
    ingest_logs(spark, "views", logs_path, place("landed"), place("checkpoint"))
    (committed_file,) = (tmp_path / "landed").rglob("part-*")
    committed_file.with_name("part-uncommitted.json").write_bytes(
        committed_file.read_bytes()
    )

    assert read_landed_month(spark, place("landed"), "views", 2020, 12).count() == 3
    landing.register_landed(spark, "views", place("landed"), "streamed_views")
    assert collect_sorted_rows(
        landing.count_hourly_views(spark, "streamed_views", 2020, 12)
    ) == [(at(0), 3, 1, at(0), at(0))]
    with pytest.raises(ValueError, match="a stream lands"):
        landing.land_events(
            spark,
            "views",
            add_parquet_file(tmp_path / "views", [view("b")], VIEWS),
            place("landed"),
        )


def test_log_audit_detects_malformed_lines_and_duplicate_files(spark, tmp_path):
    # These synthetic logs deliberately contain lines with missing or extra fields.
    header = "item_id\ttimestamp\tdevice_type\tip\n"
    malformed_log = header + "1\t2\t3\t4\n\t\t\n1\t2\n\n1\t2\t3\t4\t5"
    files = [
        ("z", at(0), malformed_log),
        ("a", at(1), malformed_log),
        ("b", at(0), header),
        ("c", at(1), header),
        ("d", at(0), ""),
    ]
    audit_df = landing.audit_logs(
        spark, "views", add_parquet_file(tmp_path, files, LOG_FILES)
    )
    assert collect_sorted_rows(audit_df.drop("arrived_at")) == [
        ("a", True, 3, 1, 1, "z"),
        ("b", True, 0, 0, 0, None),
        ("c", True, 0, 0, 0, None),
        ("d", False, 0, 0, 0, None),
        ("z", True, 3, 1, 1, None),
    ]


def test_daily_counts_update_incrementally_and_count_each_view_once(
    spark, tmp_path, place
):
    views = [view("a", 0), view("a", DAY), view("a", 5, arrived=2 * DAY)]
    landing.land_events(
        spark,
        "views",
        add_parquet_file(tmp_path / "views", views, VIEWS),
        place("landed"),
    )
    args = (
        spark,
        f"json:{place('landed')}",
        add_parquet_file(tmp_path / "blocked", [], IPS),
        place("daily"),
    )
    statistics.update_daily_views(*args, at(DAY))
    second_day_partition = open_table(spark, place("daily")).latest().folders[-1]
    add_corrupt_file(tmp_path / "landed/year=2020/month=12/day=30/hour=9")

    with stop_at(PartitionedTable, "_publish"), pytest.raises(InjectedFailure):
        statistics.update_daily_views(*args, at(2 * DAY))
    for until in (2 * DAY, 2 * DAY, DAY, 3 * DAY):
        statistics.update_daily_views(*args, at(until))
    table = open_table(spark, place("daily"))
    assert collect_sorted_rows(table.read()) == [
        (at(0).date(), 1, 2, at(2 * DAY)),
        (at(DAY).date(), 1, 1, at(DAY)),
    ]
    assert second_day_partition in table.latest().folders


def test_reexporting_an_hour_overwrites_only_that_partition(spark, tmp_path, place):
    views_path = add_parquet_file(
        tmp_path / "views",
        [view("a,b", 0), view("c", HOUR), view("open hour", 2 * HOUR)],
        VIEWS,
    )
    exports.export_hourly_views(spark, views_path, place("out"), at(2.5 * HOUR))
    add_parquet_file(
        tmp_path / "views", [view("late", 1), view("late", HOUR + 1)], VIEWS
    )
    exports.export_hourly_views(
        spark, views_path, place("out"), at(2.5 * HOUR), since=at(HOUR)
    )
    files = read_part_files(tmp_path / "out")
    assert {
        str(path.parent): sorted(content.decode().splitlines())
        for path, content in files.items()
    } == {
        "year=2020/month=12/day=30/hour=0": [f'1,{format_epoch(0)},mobile,"a,b"'],
        "year=2020/month=12/day=30/hour=1": [
            f"1,{format_epoch(HOUR)},mobile,c",
            f"1,{format_epoch(HOUR + 1)},mobile,late",
        ],
    }


def test_incremental_export_fully_rewrites_only_changed_partitions(
    spark, tmp_path, place
):
    existing_views = [
        view("old", 0),
        view("unchanged", HOUR),
        view("fast clock", DAY, arrived=0),
    ]
    views_path = add_parquet_file(
        tmp_path / "views", [*existing_views, view("late", 1, arrived=DAY + 60)], VIEWS
    )
    exports.export_hourly_views(
        spark, views_path, place("out"), at(DAY + HOUR), arrived_after=at(DAY)
    )
    files = read_part_files(tmp_path / "out")
    assert {
        str(path.parent): sorted(content.decode().splitlines())
        for path, content in files.items()
    } == {
        "year=2020/month=12/day=30/hour=0": [
            f"1,{format_epoch(0)},mobile,old",
            f"1,{format_epoch(1)},mobile,late",
        ],
        "year=2020/month=12/day=31/hour=0": [
            f"1,{format_epoch(DAY)},mobile,fast clock"
        ],
    }


def test_exported_logs_have_headers_and_round_trip_through_ingestion(
    spark, tmp_path, place, monkeypatch
):
    monkeypatch.setattr("shopstream.sinks.files.LINES_PER_LOG_FILE", 2)
    reviews = [
        review("a", text, item="#1")
        for text in [' "quoted" \\', "é😀" * 20_000, None, "nul\0", "x", "x"]
    ]
    exports.export_logs(
        spark,
        "reviews",
        add_parquet_file(tmp_path / "reviews", reviews, REVIEWS),
        place("logs"),
    )
    headers = [
        content.partition(b"\n")[0]
        for content in read_part_files(tmp_path / "logs").values()
    ]
    assert (
        headers
        == [b"item_id\ttimestamp\tdevice_type\tip\treview_title\treview_text\tstars"]
        * 3
    )

    ingest_logs(
        spark, "reviews", f"text:{place('logs')}", place("landed"), place("checkpoint")
    )
    landed_df = read_dataset(spark, f"json:{place('landed')}", REVIEWS).select(
        *REVIEW_FIELDS
    )
    assert collect_sorted_rows(landed_df) == sort_rows([row[:-1] for row in reviews])


def test_shards_are_balanced_overall_and_for_hot_ip(spark, odd_shop):
    sharded_rows = collect_sorted_rows(spread_views_evenly(spark, odd_shop))
    assert [row[:-1] for row in sharded_rows] == collect_sorted_rows(
        Shop(spark, odd_shop).views
    )
    for rows in (
        sharded_rows,
        [row for row in sharded_rows if row[3] == "203.0.113.9"],
    ):
        shard_sizes, mean_size = Counter(row[-1] for row in rows), len(rows) / 16
        assert sorted(shard_sizes) == list(range(16))
        assert all(
            abs(size - mean_size) <= 4 * math.sqrt(mean_size)
            for size in shard_sizes.values()
        )


def test_curation_partitions_by_date_quarantines_raw_rejects_and_overwrites_outputs(
    spark, tmp_path, place
):
    items_path = add_parquet_file(tmp_path / "items", [(1, "lamp", None, "7")], ITEMS)
    for run, rows in enumerate(
        [[view("a", 0), view(" ", 0)], [view("a", DAY), view("a", item="sku-1")]]
    ):
        views_path = add_parquet_file(tmp_path / f"{run}", rows, VIEWS)
        curation.curate_views(
            spark, views_path, items_path, place("typed"), place("quarantine")
        )
    assert [str(path.parent) for path in read_part_files(tmp_path / "typed")] == [
        "event_date=2020-12-31"
    ]
    quarantined_df = spark.read.parquet(place("quarantine")).select(
        "raw.*", "reject_reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (*view("a", item="sku-1"), "bad_item")
    ]


def test_label_spam_accepts_phrases_and_patterns_and_overwrites_table(
    spark, tmp_path, place
):
    texts = (" ", "$$$ DEAL", "free lamp", "win a prize")
    reviews_path = add_parquet_file(
        tmp_path / "reviews", [review("a", text) for text in texts], REVIEWS
    )
    curation.label_spam(spark, reviews_path, "labelled", place("labelled"))
    curation.label_spam(
        spark,
        reviews_path,
        "labelled",
        place("labelled"),
        phrases=["$$ Deal"],
        patterns=["pri.e", "^ *$"],
    )
    labels = collect_sorted_rows(
        spark.table("labelled").select("review_text", "spam_label")
    )
    assert labels == [
        (" ", "ham"),
        ("$$$ DEAL", "spam"),
        ("free lamp", "ham"),
        ("win a prize", "spam"),
    ]


def test_rankings_read_external_tables_and_apply_limit(spark, tmp_path, place):
    views_path = add_parquet_file(
        tmp_path / "views",
        [view("a", item=item) for item in "3221"] + [view("bot")] * 9,
        VIEWS,
    )
    items_path = add_parquet_file(
        tmp_path / "items", [(1, "lamp ", None, "2 "), (3, "kite", None, "10")], ITEMS
    )
    blocked_path = add_parquet_file(tmp_path / "blocked", [("bot",)], IPS)
    statistics.expose_clean_views(
        spark, views_path, blocked_path, place("clean"), "clean_views"
    )
    assert spark.sql("SELECT count(*) FROM clean_views").first()[0] == 4
    assert collect_sorted_rows(
        statistics.rank_items(spark, "clean_views", items_path, 2)
    ) == [(1, 2, None, 2), (2, 1, "lamp", 1)]
    assert collect_sorted_rows(
        statistics.rank_categories(spark, "clean_views", items_path, 1)
    ) == [(1, "10", 1)]


def test_view_statistics_pipeline_recovers_from_failure_at_each_stage(
    spark, odd_shop, place
):
    shop = Shop(spark, odd_shop)
    fraud.import_blocklist(spark, shop.location("blocked_ips"), place("blocklist"))
    args = (
        spark,
        shop.location("view_log_files"),
        shop.location("item_catalog"),
        place("blocklist"),
        place("run"),
    )
    for failure_point in [
        (Blocklist, "_publish", 1),
        (from_logs, "_stage", 1),
        (from_logs, "_stage", 2),
    ]:
        with stop_at(*failure_point), pytest.raises(InjectedFailure):
            from_logs.build_view_statistics(*args)
    assert_same_table(
        from_logs.build_view_statistics(*args),
        run_sql(VIEW_STATISTICS_FROM_LOGS_SQL, odd_shop),
    )


def test_item_ratings_retry_does_not_treat_previously_landed_reviews_as_duplicates(
    spark, odd_shop, place
):
    shop = Shop(spark, odd_shop)
    args = (
        spark,
        shop.location("review_log_files"),
        shop.location("blocked_ips"),
        place("run"),
    )
    with stop_at(from_logs, "_stage", call=2), pytest.raises(InjectedFailure):
        from_logs.build_item_ratings(*args)
    assert_same_table(
        from_logs.build_item_ratings(*args),
        run_sql(ITEM_RATINGS_FROM_LOGS_SQL, odd_shop),
    )

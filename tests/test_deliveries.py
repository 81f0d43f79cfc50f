"""Tests for reading and writing the delivery service's directory layout, whose records have no `arrived_at`."""

import csv
import json

import pytest

from shopstream.filesystem import FileSystem
from shopstream.jobs import exports, fraud, landing, statistics
from shopstream.schemas import IPS, REVIEW_FIELDS, REVIEWS, VIEW_FIELDS, VIEWS
from shopstream.sinks.deliveries import DeliveryPublisher
from shopstream.sinks.versioned import read_current
from shopstream.sources.datasets import read_dataset
from shopstream.streaming.fraud import grow_blocklist
from tests.failures import InjectedFailure, stop_at
from tests.shapes import measure_shuffle_bytes
from tests.tables import (
    DAY,
    HOUR,
    at,
    add_parquet_file,
    format_epoch,
    make_df,
    review,
    collect_sorted_rows,
    view,
)
from tests.test_batch_jobs import add_corrupt_file

LAST_MICROSECOND_OF_HOUR = HOUR - 0.000001


def write_review_events(path, *events):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            json.dumps(dict(zip(REVIEW_FIELDS, event[:-1], strict=False))) + "\n"
            for event in events
        )
    )


@pytest.fixture
def root(tmp_path):
    write_review_events(
        tmp_path / "root/views_2020/12/30/00/delivery-1", view("bot", 5), view("a", 9)
    )
    write_review_events(
        tmp_path / "root/views_2020/12/30/00/delivery-2.json", *[view("bot", 5)] * 5
    )
    write_review_events(
        tmp_path / "root/reviews_2020/12/31/00/delivery-1", review("a", "x", DAY)
    )
    return tmp_path / "root"


@pytest.fixture
def blocked(tmp_path):
    return add_parquet_file(tmp_path / "blocked", [("bot",)], IPS)


@pytest.mark.parametrize("part", ["", "/views_2020", "/views_2020/12/*/*/*"])
def test_arrival_time_is_end_of_partition_hour(spark, root, part):
    expected = [view("bot", 5, arrived=LAST_MICROSECOND_OF_HOUR)] * 6 + [
        view("a", 9, arrived=LAST_MICROSECOND_OF_HOUR)
    ]
    assert (
        collect_sorted_rows(read_dataset(spark, f"json:{root}{part}", VIEWS))
        == expected
    )


def test_delivered_views_are_registered_archived_counted_and_streamed(
    spark, tmp_path, root, blocked
):
    landing.register_landed(spark, "views", str(root), "delivered_views")
    assert collect_sorted_rows(
        landing.count_hourly_views(spark, "delivered_views", 2020, 12)
    ) == [(at(0), 7, 2, at(5), at(9))]
    archive_report_df = landing.archive_landed(
        spark, "views", str(root), str(tmp_path / "archive")
    )
    assert collect_sorted_rows(archive_report_df) == [(at(0).date(), 7, 7, True)]
    grow_blocklist(
        spark, f"json:{root}", str(tmp_path / "stored"), str(tmp_path / "checkpoint")
    )
    assert collect_sorted_rows(read_current(spark, str(tmp_path / "stored"))) == [
        ("bot", "burst")
    ]

    daily_path = str(tmp_path / "daily")
    statistics.update_daily_views(
        spark, f"json:{root}", blocked, daily_path, at(HOUR / 2)
    )
    write_review_events(root / "views_2020/12/30/00/delivery-3", view("b", 3_000))
    add_corrupt_file(root / "views_2020/12/29/23")
    statistics.update_daily_views(spark, f"json:{root}", blocked, daily_path, at(HOUR))
    assert collect_sorted_rows(read_current(spark, daily_path)) == [
        (at(0).date(), 1, 2, at(LAST_MICROSECOND_OF_HOUR))
    ]


def test_rejects_root_with_mixed_partition_layouts(spark, root):
    (root / "year=2020").mkdir()
    with pytest.raises(ValueError, match="two layouts"):
        read_dataset(spark, f"json:{root}", VIEWS)


def test_crawl_registers_new_partitions_and_tables_for_downstream_jobs(
    spark, tmp_path, root, blocked
):
    spark.sql("CREATE DATABASE crawled")
    invalid_dirs = [
        "errors",
        "views_2020/02/30",
        "views_2020/12/30/7",
        "views_2020/copy",
    ]
    for directory in (*invalid_dirs, "views_2020/11/30/00"):
        add_corrupt_file(root / directory)
    tables = ["crawled.views_2020", "crawled.views_2021", "crawled.reviews_2020"]
    assert landing.crawl_deliveries(spark, str(root), "crawled") == (
        tables[::2],
        invalid_dirs,
    )
    assert landing.count_hourly_views(spark, tables[0], 2020, 12).count() == 1

    write_review_events(root / "views_2020/12/30/00/delivery-3", (None,) * 5)
    write_review_events(root / "views_2020/12/30/01/delivery-1", view("b", HOUR))
    write_review_events(
        root / "views_2021/01/01/00/delivery-1",
        view("bot", 2 * DAY),
        view("c", 2 * DAY),
    )
    assert landing.crawl_deliveries(spark, str(root), "crawled").tables == tables
    hourly_counts = collect_sorted_rows(
        landing.count_hourly_views(spark, tables[0], 2020, 12)
    )
    assert [row[:2] for row in hourly_counts] == [(at(0), 8), (at(HOUR), 1)]

    arrival_seconds = 2 * DAY + LAST_MICROSECOND_OF_HOUR
    fraud.filter_events(spark, "views", tables[1], blocked, str(tmp_path / "kept"))
    assert collect_sorted_rows(read_dataset(spark, f"json:{tmp_path}/kept", VIEWS)) == [
        view("c", 2 * DAY, arrived=arrival_seconds)
    ]
    statistics.update_daily_views(
        spark, tables[1], blocked, str(tmp_path / "daily"), at(3 * DAY)
    )
    assert collect_sorted_rows(read_current(spark, str(tmp_path / "daily"))) == [
        (at(2 * DAY).date(), 1, 1, at(arrival_seconds))
    ]


@pytest.mark.parametrize(
    "step", [(DeliveryPublisher, "_publish", 1), (FileSystem, "move", 2)]
)
def test_publish_overwrites_only_changed_hours_and_recovers_from_failure(
    spark, tmp_path, step
):
    special_chars_ip = ' a,"b"\r\nc '
    views = [
        view(special_chars_ip, 0),
        view("calm", HOUR),
        view("late", 1, arrived=3 * HOUR),
        view("open", 4 * HOUR),
    ]
    root = tmp_path / "root"
    input_paths = add_parquet_file(tmp_path / "views", views, VIEWS), add_parquet_file(
        tmp_path / "reviews", [review("a", "x")], REVIEWS
    )

    def publish(hour):
        exports.publish_deliveries(spark, *input_paths, str(root), at(hour * HOUR))

    publish(2)
    original_stat = (root / "2020/12/30/01.csv").stat()
    with stop_at(*step), pytest.raises(InjectedFailure):
        publish(3)
    for _ in range(2):
        publish(4.5)

    files = sorted(root.glob("views_2020/12/*/*/part-*"))
    assert [file.parent.name for file in files] == ["00", "01", "03", "04"]
    expected_records = [dict(zip(VIEW_FIELDS, row, strict=False)) for row in views]
    assert [json.loads(file.read_text()) for file in files] == expected_records
    assert len(list(root.glob("reviews_2020/12/30/00/part-*"))) == 1
    assert sorted(file.name for file in root.glob("2020/12/30/*.csv")) == [
        "00.csv",
        "01.csv",
    ]
    assert (root / "2020/12/30/01.csv").stat().st_mtime_ns == original_stat.st_mtime_ns
    with (root / "2020/12/30/00.csv").open(newline="") as csv_file:
        assert sorted(csv.reader(csv_file)) == [
            ["1", format_epoch(0), "mobile", special_chars_ip],
            ["1", format_epoch(1), "mobile", "late"],
        ]


@pytest.mark.parametrize("tasks", [1, 8])
def test_publish_shuffles_only_to_avoid_small_files(spark, tmp_path, tasks):
    views = [
        view(f"visitor {second}", second, arrived=second) for second in range(2 * HOUR)
    ]
    make_df(spark, views, VIEWS).repartition(
        tasks
    ).localCheckpoint().createOrReplaceTempView("views_to_publish")
    reviews_path = add_parquet_file(tmp_path / "reviews", [review("a", "x")], REVIEWS)
    root = tmp_path / "root"
    original_conf = spark.conf.getAll

    def publish():
        exports.publish_deliveries(
            spark,
            "views_to_publish",
            reviews_path,
            str(root),
            at(2 * HOUR),
            without_csv=True,
        )

    assert (measure_shuffle_bytes(spark, publish) > len(views)) == (tasks > 1)
    files = sorted(root.glob("views_2020/12/*/*/part-*"))
    assert [len(file.read_text().splitlines()) for file in files] == [HOUR, HOUR]
    assert spark.conf.getAll == original_conf


def test_writes_one_file_per_hour_when_task_exceeds_open_file_limit(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "1")
    views = [view(ip, hour * HOUR, arrived=0) for ip in "abc" for hour in range(70)]
    input_paths = add_parquet_file(tmp_path / "views", views, VIEWS), add_parquet_file(
        tmp_path / "reviews", [review("a", "x")], REVIEWS
    )
    exports.publish_deliveries(
        spark, *input_paths, str(tmp_path / "root"), at(70 * HOUR)
    )
    assert [
        len(file.read_text().splitlines())
        for file in tmp_path.glob("root/202?/*/*/*.csv")
    ] == [3] * 70

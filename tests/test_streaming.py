"""Test streaming jobs across micro-batch boundaries, restarts and replays."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shopstream.jobs.fraud import import_blocklist
from shopstream.jobs.models import train_spam_model
from shopstream.learning import spam_model
from shopstream.plans import events, streams
from shopstream.schemas import (
    IPS,
    ITEMS,
    MESSAGES,
    REVIEW_FIELDS,
    REVIEWS,
    SPAM_LABELS,
    VIEWS,
)
from shopstream.sinks.blocklist import Blocklist
from shopstream.sinks.models import ModelStore
from shopstream.sinks.versioned import VersionedTable, open_table, read_current
from shopstream.sources.datasets import FILES_PER_BATCH_SETTING, read_dataset
from shopstream.sources.shop import TABLE_SCHEMAS, Shop
from shopstream.streaming import dashboards, fraud, ingest, reviews, unviewed
from shopstream.streaming.batches import IdempotentJsonSink
from shopstream.streaming.replay import replay
from tests.compare import assert_same_table, run_sql
from tests.failures import InjectedFailure, stop_at
from tests.shapes import count_rows_per_partition
from tests.tables import (
    DAY,
    HOUR,
    at,
    add_parquet_file,
    make_df,
    sort_rows,
    make_edge_case_tables,
    review,
    collect_sorted_rows,
    view,
)

STREAM_PLANS = {
    "ingest_view_logs": events,
    **{name: streams for name in vars(streams) if name.startswith("stream_")},
}

# This plan has no reference SQL, so it is tested separately.
del STREAM_PLANS["stream_spam_labels"]

PLANS_WITH_ONE_DAY_WATERMARK = (
    "stream_burst_seconds",
    "stream_closed_bursts",
    "stream_blocklist_upsert",
    "stream_hourly_category_views",
    "stream_drop_redelivered_reviews",
    "stream_live_blocking",
    "stream_unviewed_reviews",
)


class JobFolders:
    """Input, output and checkpoint directories for a job under test."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.inbox, self.output, self.side, self.checkpoint = (
            str(root / name) for name in ("inbox", "output", "side", "checkpoint")
        )
        self.nobody = add_parquet_file(root / "nobody", [], IPS)

    def feed(self, job, rows, schema=VIEWS, inbox=None):
        add_parquet_file(Path(inbox or self.inbox), rows, schema)
        job()

    def appended(self, schema=VIEWS, path=None):
        return collect_sorted_rows(
            self.spark.read.schema(schema).json(path or self.output).drop("batch")
        )

    def table(self, path=None):
        return collect_sorted_rows(read_current(self.spark, path or self.output))


@pytest.fixture
def run(spark, tmp_path):
    return JobFolders(spark, tmp_path)


def replay_with_lost_commits(archives, drain):
    """Replay in five deliveries, reprocessing each run's last micro-batch to simulate a crash before commit."""

    def drain_twice():
        drain()
        checkpoint = next(
            Path(arg) for arg in drain.args if str(arg).endswith("checkpoint")
        )
        last_commit = max(
            (checkpoint / "commits").glob("[0-9]*"), key=lambda file: int(file.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()
        drain()

    replay(archives, drain_twice, deliveries=5)


@pytest.mark.parametrize("name", STREAM_PLANS)
def test_extra_batches_and_replays_do_not_change_result(
    spark, configure, monkeypatch, odd_shop, together, name
):
    # Disable no-data micro-batches, which only evict state, so the replayed batch always contains rows.
    configure("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr("shopstream.sinks.versioned.MAX_FOLDERS", 2)
    monkeypatch.setattr(events, "replay", replay_with_lost_commits)
    monkeypatch.setattr(streams, "replay", replay_with_lost_commits)

    def assert_matches_sql(name):
        module = STREAM_PLANS[name]
        expected = run_sql(getattr(module, f"{name.upper()}_SQL"), odd_shop)
        assert_same_table(getattr(module, name)(spark, odd_shop), expected)

    together(assert_matches_sql, name)


@pytest.fixture(scope="module")
def shuffled_shop(tmp_path_factory):
    """Write a shop dataset with four files per table, each spanning the full time range."""
    data_dir = tmp_path_factory.mktemp("shuffled_shop")
    for table, rows in make_edge_case_tables(seed=3).items():
        shuffled = random.Random(0).sample(rows, len(rows))
        for part in range(4):
            add_parquet_file(
                data_dir / f"{table}.parquet", shuffled[part::4], TABLE_SCHEMAS[table]
            )
    return str(data_dir)


def check_plan(spark, data_dir, name):
    expected = run_sql(getattr(streams, f"{name.upper()}_SQL"), data_dir)
    assert_same_table(getattr(streams, name)(spark, data_dir), expected)


@pytest.fixture
def three_files_per_delivery(configure):
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.usefixtures("three_files_per_delivery")
@pytest.mark.parametrize("name", PLANS_WITH_ONE_DAY_WATERMARK)
def test_one_file_per_batch_does_not_change_result(
    spark, configure, shuffled_shop, together, name
):
    configure(FILES_PER_BATCH_SETTING, "1")
    together(partial(check_plan, spark, shuffled_shop), name)


@pytest.mark.usefixtures("three_files_per_delivery")
@pytest.mark.parametrize("name", PLANS_WITH_ONE_DAY_WATERMARK)
def test_two_files_per_batch_do_not_change_result(
    spark, configure, shuffled_shop, together, name
):
    configure(FILES_PER_BATCH_SETTING, "2")
    together(partial(check_plan, spark, shuffled_shop), name)


@pytest.mark.parametrize(
    "name",
    [
        "alert_on_bursts",
        "log_closed_bursts",
        "grow_blocklist",
        "block_live",
        "unviewed",
    ],
)
def test_view_behind_watermark_is_recorded_and_fails_stream_once(
    spark, configure, tmp_path, together, name
):
    configure("spark.sql.shuffle.partitions", "2")

    def assert_fails_once(name):
        run = JobFolders(spark, tmp_path / name)
        if name == "unviewed":
            empty_reviews = add_parquet_file(Path(run.side), [], REVIEWS)
            job = partial(
                unviewed.flag_unviewed_reviews,
                spark,
                empty_reviews,
                run.inbox,
                run.output,
                run.checkpoint,
            )
        else:
            outputs = (
                (run.output, run.side)
                if name in ("alert_on_bursts", "block_live")
                else (run.output,)
            )
            job = partial(
                getattr(fraud, name), spark, run.inbox, *outputs, run.checkpoint
            )
        run.feed(job, [view("a", 3 * DAY)])
        with pytest.raises(StreamingQueryException, match="1 rows came out of order"):
            run.feed(job, [view("a", 0), view("a", 3 * DAY)])
        job()
        assert run.table(f"{run.checkpoint}/overtaken_views") == [(at(0), at(0))]

    together(assert_fails_once, name)


def test_log_files_are_ingested_once_and_partitioned_by_hour(spark, run):
    log_dir = run.root / "logs" / "node"
    log_dir.mkdir(parents=True)
    files = {
        "first.tsv": "\n1\t2\n \t\n",
        "empty.tsv": "",
        "second.tsv": 'header\n"3"\t\t\tip\textra',
    }
    for name, text in files.items():
        (log_dir / name).write_text(text)
        ingest.ingest_logs(
            spark, "views", f"text:{log_dir.parent}", run.output, run.checkpoint
        )
    ingested = read_dataset(spark, f"json:{run.output}", VIEWS)
    assert collect_sorted_rows(ingested.drop("arrived_at")) == [
        ('"3"', None, None, "ip"),
        ("1", "2", None, None),
    ]
    assert len(list(Path(run.output).glob("year=*/month=*/day=*/hour=*/*.json"))) == 2


def test_late_views_update_alerts_and_rejected_rows_are_counted(spark, run):
    job = partial(
        fraud.alert_on_bursts, spark, run.inbox, run.output, run.side, run.checkpoint
    )
    run.feed(
        job,
        [view("a", 0.5)] * 5
        + [view("a", 9, arrived=8), (None, None, None, None, at(1))],
    )
    assert run.table() == []
    run.feed(job, [view("a", 0, arrived=DAY), view("b", DAY)])
    assert run.table() == [("a", at(0), 6)]
    run.feed(job, [view("a", 0, arrived=DAY), view("a", 0, arrived=DAY + 1)])
    assert run.table() == [("a", at(0), 7)]
    assert run.table(run.side) == [(at(0), 2), (at(DAY), 1)]


def test_burst_is_logged_once_after_window_closes(spark, run):
    job = partial(fraud.log_closed_bursts, spark, run.inbox, run.output, run.checkpoint)
    run.feed(job, [view("a", 0)] * 6 + [view("b", DAY)])
    assert run.appended(fraud.ALERT_COLUMNS) == []
    run.feed(job, [view("a", 0.5, arrived=DAY), view("b", DAY + 2)])
    run.feed(job, [view("b", 3 * DAY)])
    assert run.appended(fraud.ALERT_COLUMNS) == [("a", at(0), 7)]
    run.feed(job, [view("b", 3 * DAY)] * 5)
    for _ in range(2):
        fraud.log_remaining_bursts(spark, run.output, run.checkpoint)
        assert run.appended(fraud.ALERT_COLUMNS) == [
            ("a", at(0), 7),
            ("b", at(3 * DAY), 6),
        ]


def test_backlog_is_processed_in_bounded_batches(spark, configure, run):
    configure(FILES_PER_BATCH_SETTING, "2")
    for second in range(5):
        add_parquet_file(Path(run.inbox), [view("a", second)], VIEWS)
    query = fraud.filter_view_stream(
        spark, run.inbox, run.nobody, run.output, run.checkpoint
    )
    assert [batch.numInputRows for batch in query.recentProgress] == [2, 2, 1]
    assert run.appended() == [view("a", second) for second in range(5)]


def test_state_is_evicted_after_watermark_passes(spark, run):
    job = partial(fraud.grow_blocklist, spark, run.inbox, run.output, run.checkpoint)
    run.feed(
        job, [view(f"ip {second}", second) for second in range(50)] + [view("bot")] * 6
    )
    version = open_table(spark, run.output).latest()
    add_parquet_file(Path(run.inbox), [view("a", 2 * DAY)], VIEWS)
    assert job().lastProgress.stateOperators[0].numRowsTotal == 1
    assert open_table(spark, run.output).latest() == version
    assert run.table() == [("bot", "burst")]


def test_running_filter_picks_up_blocklist_updates(spark, run):
    import_blocklist(spark, run.nobody, run.side)
    add_parquet_file(Path(run.inbox), [view("a"), view(None)], VIEWS)
    blocklist = f"versioned:{run.side}"
    query = fraud.filter_view_stream(
        spark,
        run.inbox,
        blocklist,
        run.output,
        run.checkpoint,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        import_blocklist(
            spark, add_parquet_file(run.root / "ips", [("a",)], IPS), run.side
        )
        run.feed(query.processAllAvailable, [view("a", 1), view("b", 1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert run.appended() == [view("a"), view("b", 1)]


@pytest.mark.parametrize(
    "step",
    [(VersionedTable, "append"), (IdempotentJsonSink, "append"), (Blocklist, "add")],
)
def test_live_blocking_uses_arrival_time_across_batch_boundaries_and_failures(
    spark, run, step
):
    job = partial(
        fraud.block_live, spark, run.inbox, run.side, run.output, run.checkpoint
    )
    initial_views = [view("bot", arrived=1)] * 4
    triggering_views = [view("bot", arrived=2)] * 3
    same_arrival_views = [view("bot", 1, arrived=2)]
    run.feed(job, initial_views)
    with stop_at(*step), pytest.raises(StreamingQueryException):
        run.feed(job, triggering_views)
    run.feed(job, [*same_arrival_views, view("bot", arrived=2.000001)])
    assert run.appended() == sort_rows(
        initial_views + triggering_views + same_arrival_views
    )
    assert run.table(run.side) == [("bot", "burst")]


def test_unblocked_ip_is_allowed_until_next_burst(spark, run):
    job = partial(
        fraud.block_live, spark, run.inbox, run.side, run.output, run.checkpoint
    )
    first_burst = [view("bot", 0)] * 6
    normal_views = [view("bot", 10)]
    second_burst = [view("bot", 20)] * 6
    run.feed(job, [*first_burst, view("bot", 1)])
    Blocklist(spark, run.side).remove(make_df(spark, [("bot",)], IPS))
    run.feed(job, normal_views)
    assert run.table(run.side) == []
    run.feed(job, [*second_burst, view("bot", 21)])
    assert run.appended() == first_burst + normal_views + second_burst


def test_suspicious_flag_is_set_and_cleared_as_ip_rate_changes(spark, run):
    job = partial(fraud.track_ip_rates, spark, run.inbox, run.output, run.checkpoint)
    run.feed(job, [view("a", 6)] * 6)
    assert run.table() == [("a", 6, at(6), at(6), 6.0, True)]
    run.feed(job, [view("a", 0, arrived=30 * DAY)])
    assert run.table() == [("a", 7, at(0), at(6), 1.0, False)]


@pytest.mark.usefixtures("no_broadcast")
def test_dashboard_started_on_empty_source_handles_skew_and_lookup_updates(
    spark, configure, monkeypatch, run
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partition_sizes = []
    original_catalog_views = dashboards.catalog_views

    def catalog_views_spy(*args):
        partition_sizes.append(
            count_rows_per_partition(joined := original_catalog_views(*args))
        )
        return joined

    monkeypatch.setattr(dashboards, "catalog_views", catalog_views_spy)
    Path(run.inbox).mkdir()
    items_path = add_parquet_file(run.root / "items", [(1, "lamp", None, "7")], ITEMS)
    job_args = spark, run.inbox, run.nobody, items_path, run.output, run.checkpoint
    query = dashboards.track_category_views(*job_args, every="100 milliseconds")
    try:
        run.feed(query.processAllAvailable, [view("bot", i / 10) for i in range(6_000)])
        query.processAllAvailable()
        add_parquet_file(Path(run.nobody), [("bot",)], IPS)
        add_parquet_file(Path(items_path), [(2, "kite", None, "9")], ITEMS)
        run.feed(query.processAllAvailable, [view("bot"), view("a", item="2")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert run.table() == [(at(0), "7", "mobile", 6_000), (at(0), "9", "mobile", 1)]
    assert max(partition_sizes[0]) < 6_000 / 3


def message(message_id, item):
    return (message_id, at(message_id), f'{{"item_id": "{item}", "ip": "a"}}')


def test_message_older_than_deduplication_window_is_quarantined(spark, run):
    job = partial(
        dashboards.track_top_items,
        spark,
        run.inbox,
        run.nobody,
        run.output,
        run.checkpoint,
        5,
        "1 day",
    )
    run.feed(job, [message(3 * DAY, 7)], MESSAGES)
    run.feed(job, [message(1, 8)], MESSAGES)
    assert run.table() == [(1, 7, 1)]
    assert run.appended(
        "message_id bigint, item_id bigint", f"{run.checkpoint}/set_aside"
    ) == [(1, 8)]


def test_top_items_promotes_unranked_items_and_backfills_when_limit_increases(
    spark, run
):
    job = partial(
        dashboards.track_top_items,
        spark,
        run.inbox,
        run.nobody,
        run.output,
        run.checkpoint,
    )
    run.feed(
        partial(job, 1),
        [message(message_id, item) for message_id, item in enumerate([8, 8, 7, 6])],
        MESSAGES,
    )
    run.feed(partial(job, 1), [message(10, 7)], MESSAGES)
    assert run.table() == [(1, 7, 2)]
    run.feed(partial(job, 3), [message(11, 9)], MESSAGES)
    assert run.table() == [(1, 7, 2), (2, 8, 2), (3, 6, 1)]


@pytest.mark.parametrize("remember", [None, "1 day"])
def test_top_items_publishes_each_batch_without_double_counting_after_failure(
    spark, run, remember
):
    job = partial(
        dashboards.track_top_items,
        spark,
        run.inbox,
        run.nobody,
        run.output,
        run.checkpoint,
        1,
        remember,
    )
    run.feed(job, [message(1, 7), message(1, 7)], MESSAGES)
    assert run.table() == [(1, 7, 1)]
    with stop_at(VersionedTable, "replace"), pytest.raises(StreamingQueryException):
        run.feed(job, [message(1, 7), message(2, 8), message(3, 8)], MESSAGES)
    job()
    assert run.table() == [(1, 8, 2)]


def test_later_duplicate_text_retracts_rating_once(spark, run):
    job = partial(
        dashboards.track_item_ratings,
        spark,
        run.inbox,
        run.nobody,
        run.output,
        run.checkpoint,
    )
    originals = [
        review("a", "good", stars="9"),
        review("b", "fair", stars="4"),
        review("c", "only", item="2"),
    ]
    run.feed(job, originals, REVIEWS)
    assert run.table() == [(1, 2, 13, 6.5), (2, 1, 5, 5.0)]
    for _ in range(2):
        run.feed(
            job,
            [review(None, " GOOD", item="3"), review("d", "only"), review("d", "only")],
            REVIEWS,
        )
        assert run.table() == [(1, 1, 4, 4.0)]


def test_only_counted_ratings_are_retracted_regardless_of_blocklist_changes(spark, run):
    blocklist = Blocklist(spark, run.side)
    job = partial(
        dashboards.track_item_ratings,
        spark,
        run.inbox,
        f"versioned:{run.side}",
        run.output,
        run.checkpoint,
    )
    blocklist.add(make_df(spark, [("released",)], IPS), "burst")
    run.feed(
        job,
        [
            review("released", "one", stars="1"),
            review("caught", "two"),
            review("a", "three"),
        ],
        REVIEWS,
    )
    blocklist.remove(make_df(spark, [("released",)], IPS))
    blocklist.add(make_df(spark, [("caught",)], IPS), "burst")
    run.feed(
        job, [review("b", "one"), review("b", "two"), review("caught", "four")], REVIEWS
    )
    assert run.table() == [(1, 1, 5, 5.0)]


def test_review_behind_watermark_is_quarantined(spark, run):
    job = partial(
        reviews.deduplicate_reviews,
        spark,
        run.inbox,
        run.output,
        run.side,
        run.checkpoint,
    )
    run.feed(job, [review("a", "x", 3 * DAY)], REVIEWS)
    run.feed(job, [review("b", "y")], REVIEWS)
    assert run.appended(REVIEWS, run.side) == [review("b", "y")]


def test_redelivered_reviews_are_deduplicated_and_late_rows_are_quarantined(spark, run):
    job = partial(
        reviews.deduplicate_reviews,
        spark,
        run.inbox,
        run.output,
        run.side,
        run.checkpoint,
    )
    distinct_reviews = [review("a", None), review("a", ""), review("b", "x", DAY)]
    late_review = review("a", None, arrived=DAY + 1)
    run.feed(job, distinct_reviews + distinct_reviews, REVIEWS)
    run.feed(job, [review("a", None, arrived=DAY), late_review, late_review], REVIEWS)
    assert run.appended(REVIEWS[: len(REVIEW_FIELDS)]) == [
        row[:-1] for row in distinct_reviews
    ]
    assert run.appended(REVIEWS, run.side) == [late_review, late_review]


def test_streaming_spam_labels_match_batch_despite_replays(
    spark, monkeypatch, odd_shop
):
    monkeypatch.setattr(streams, "replay", replay_with_lost_commits)
    shop = Shop(spark, odd_shop)
    expected = spam_model.label_reviews(spam_model.train(shop.verdicts), shop.reviews)
    assert_same_table(
        streams.stream_spam_labels(spark, odd_shop).drop("model_version"),
        expected.toArrow(),
    )


def test_running_stream_reloads_only_published_models(spark, run):
    def train(name, spam, ham):
        labels_path = add_parquet_file(
            run.root / name, [(1, None, spam, True), (2, None, ham, False)], SPAM_LABELS
        )
        train_spam_model(spark, labels_path, run.side)

    def post_review(second):
        run.feed(query.processAllAvailable, [review("a", "lamp", second)], REVIEWS)
        query.processAllAvailable()

    train("first", spam="prize", ham="lamp")
    Path(run.inbox).mkdir()
    query = reviews.label_review_stream(
        spark, run.inbox, run.side, run.output, run.checkpoint, "100 milliseconds"
    )
    try:
        with stop_at(ModelStore, "_publish"), pytest.raises(InjectedFailure):
            train("stopped", spam="lamp", ham="prize")
        post_review(0)
        train("second", spam="lamp", ham="prize")
        post_review(1)
    finally:
        query.stop()
    assert run.appended("model_version int, spam_label string") == [
        (1, "ham"),
        (2, "spam"),
    ]


def test_unviewed_review_is_flagged_only_after_view_watermark_passes(spark, run):
    job = partial(
        unviewed.flag_unviewed_reviews,
        spark,
        run.inbox,
        run.side,
        run.output,
        run.checkpoint,
    )

    def get_flagged_ips():
        return [ip for ip, _, _ in run.appended(unviewed.FLAGGED_COLUMNS)]

    add_parquet_file(Path(run.side), [view("seen", 0), view("slow and seen", 0)], VIEWS)
    run.feed(
        job,
        [review(ip, "x", HOUR) for ip in ("seen", "seen late", "blind", "blind")],
        REVIEWS,
    )
    run.feed(job, [view("other", DAY + HOUR)], inbox=run.side)
    assert get_flagged_ips() == []
    run.feed(
        job,
        [view("seen late", HOUR, arrived=DAY + HOUR), view("other", 9 * DAY)],
        inbox=run.side,
    )
    assert get_flagged_ips() == ["blind", "blind"]

    lagging_reviews = [
        review("slow and seen", "x", HOUR),
        review("slow", "x", HOUR),
        review("last", "x", 9 * DAY),
    ]
    run.feed(job, lagging_reviews, REVIEWS)
    assert get_flagged_ips() == ["blind", "blind", "slow"]
    for _ in range(2):
        unviewed.flag_remaining_reviews(spark, run.output, run.checkpoint)
        assert get_flagged_ips() == ["blind", "blind", "last", "slow"]

"""Plans that replay the shop's tables through the streaming jobs in arrival order, with restarts mid-stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopstream.jobs.models import train_spam_model
from shopstream.plans import sql_parts as sql
from shopstream.plans.reviews import AVERAGE_ITEM_RATINGS_SQL
from shopstream.plans.workspace import Workspace
from shopstream.schemas import REVIEW_FIELDS, REVIEWS, VIEWS
from shopstream.sinks.versioned import read_current
from shopstream.sources.datasets import read_dataset
from shopstream.streaming import dashboards, fraud, reviews, unviewed
from shopstream.streaming.replay import replay


class _StreamRun(Workspace):
    """A workspace with the input, output and checkpoint folders that every streaming job needs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self.inbox = self.path("inbox")
        self.output = self.path("output")
        self.checkpoint = self.path("checkpoint")

    @property
    def view_times(self) -> DataFrame:
        """The views, projected to the columns that rate-monitoring jobs read."""
        return self.views.select("date_timestamp", "ip", "arrived_at")


def stream_burst_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view stream's alert table: one row per IP and second with more than five on-time views."""
    run = _StreamRun(spark, data_dir)
    job = partial(
        fraud.alert_on_bursts,
        spark,
        run.inbox,
        run.output,
        run.path("untimely"),
        run.checkpoint,
    )
    replay({run.inbox: run.view_times}, job)
    return read_current(spark, run.output)


STREAM_BURST_SECONDS_SQL = f"""
WITH {sql.TIMED_VIEWS}
SELECT ip, second_start, count(*) AS view_count FROM timed WHERE {sql.IS_ON_TIME} GROUP BY ALL HAVING view_count > 5
"""


def stream_closed_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the append-only burst log, flushing the last day's bursts once the input ends."""
    run = _StreamRun(spark, data_dir)
    replay(
        {run.inbox: run.view_times},
        partial(fraud.log_closed_bursts, spark, run.inbox, run.output, run.checkpoint),
    )
    fraud.log_remaining_bursts(spark, run.output, run.checkpoint)
    return spark.read.schema(fraud.ALERT_COLUMNS).json(run.output).drop("batch")


STREAM_CLOSED_BURSTS_SQL = STREAM_BURST_SECONDS_SQL


def stream_blocklist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocklist after adding every IP with a burst in the view stream."""
    run = _StreamRun(spark, data_dir)
    replay(
        {run.inbox: run.view_times},
        partial(fraud.grow_blocklist, spark, run.inbox, run.blocklist, run.checkpoint),
    )
    return run.stored_ips()


STREAM_BLOCKLIST_UPSERT_SQL = f"""
SELECT ip, false AS is_new FROM blocked_ips UNION SELECT ip, true FROM ({STREAM_BURST_SECONDS_SQL}) WHERE {sql.IS_CLEAN}
"""


def stream_filter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views that the streaming filter appended to its JSON output."""
    run = _StreamRun(spark, data_dir)
    job = partial(
        fraud.filter_view_stream,
        spark,
        run.inbox,
        f"versioned:{run.blocklist}",
        run.output,
        run.checkpoint,
    )
    replay({run.inbox: run.views}, job)
    return read_dataset(spark, f"json:{run.output}", VIEWS)


STREAM_FILTER_VIEWS_SQL = f"WITH {sql.CLEAN_VIEWS} SELECT {sql.VIEW_COLUMNS}, arrival AS arrived_at FROM clean"


def stream_live_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views that remain when each IP is blocked as soon as its first burst is detected."""
    run = _StreamRun(spark, data_dir)
    job = partial(
        fraud.block_live, spark, run.inbox, run.blocklist, run.output, run.checkpoint
    )
    replay({run.inbox: run.views}, job)
    return read_dataset(spark, f"json:{run.output}", VIEWS)


STREAM_LIVE_BLOCKING_SQL = f"""
WITH {sql.CLEAN_VIEWS}, bursts AS (
    SELECT ip, list(arrival ORDER BY arrival)[6] AS visible_at
    FROM clean WHERE {sql.IS_ON_TIME} GROUP BY ip, second_start)
SELECT {sql.VIEW_COLUMNS}, arrival AS arrived_at
FROM clean LEFT JOIN (SELECT ip, min(visible_at) AS caught_at FROM bursts GROUP BY ip) USING (ip)
WHERE caught_at IS NULL OR arrival <= caught_at
"""


def stream_running_ip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's running views per second at the end of the view stream."""
    run = _StreamRun(spark, data_dir)
    replay(
        {run.inbox: run.view_times},
        partial(fraud.track_ip_rates, spark, run.inbox, run.output, run.checkpoint),
    )
    return read_current(spark, run.output)


STREAM_RUNNING_IP_RATE_SQL = f"""
WITH {sql.TIMED_VIEWS}
SELECT ip, count(*) AS view_count, min(second_start) AS first_second, max(second_start) AS last_second,
       view_count / (date_diff('second', first_second, last_second) + 1) AS views_per_second,
       views_per_second > 5 AS is_suspicious
FROM timed GROUP BY ip
"""


def stream_hourly_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard table of clean, on-time views per event hour, category and device."""
    run = _StreamRun(spark, data_dir)
    blocked = run.location("blocked_ips")
    items = run.location("item_catalog")
    job = partial(
        dashboards.track_category_views,
        spark,
        run.inbox,
        blocked,
        items,
        run.output,
        run.checkpoint,
    )
    replay({run.inbox: run.views}, job)
    return read_current(spark, run.output)


STREAM_HOURLY_CATEGORY_VIEWS_SQL = f"""
WITH {sql.CLEAN_VIEWS}, {sql.ITEMS}
SELECT date_trunc('hour', event_time) AS hour_start, category, device_type, count(*) AS view_count
FROM clean JOIN items USING (item) WHERE {sql.IS_ON_TIME} GROUP BY ALL
"""


def stream_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest top ten items published from the JSON message stream."""
    run = _StreamRun(spark, data_dir)
    job = partial(
        dashboards.track_top_items,
        spark,
        run.inbox,
        run.location("blocked_ips"),
        run.output,
        run.checkpoint,
    )
    replay({run.inbox: run.read("view_messages")}, job)
    return read_current(spark, run.output)


STREAM_TOP_ITEMS_SQL = f"""
WITH {sql.MESSAGES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, item))::INTEGER AS item_rank, item AS item_id, count(*) AS view_count
FROM messages WHERE item IS NOT NULL AND {sql.IS_CLEAN} GROUP BY item QUALIFY item_rank <= 10
"""


def stream_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review stream's final ratings table, excluding ratings retracted by later duplicates."""
    run = _StreamRun(spark, data_dir)
    blocked = run.location("blocked_ips")
    job = partial(
        dashboards.track_item_ratings,
        spark,
        run.inbox,
        blocked,
        run.output,
        run.checkpoint,
    )
    replay({run.inbox: run.reviews}, job)
    return read_current(spark, run.output).drop("star_sum")


STREAM_ITEM_RATINGS_SQL = AVERAGE_ITEM_RATINGS_SQL


def stream_drop_redelivered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time reviews emitted by the stream, with redeliveries deduplicated."""
    run = _StreamRun(spark, data_dir)
    job = partial(
        reviews.deduplicate_reviews,
        spark,
        run.inbox,
        run.output,
        run.path("set_aside"),
        run.checkpoint,
    )
    replay({run.inbox: run.reviews}, job)
    return read_dataset(spark, f"json:{run.output}", REVIEWS).select(*REVIEW_FIELDS)


STREAM_DROP_REDELIVERED_REVIEWS_SQL = f"""
WITH {sql.REVIEWS} SELECT DISTINCT {sql.REVIEW_COLUMNS} FROM reviews WHERE {sql.IS_ON_TIME}
"""


def stream_spam_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every streamed review with a spam model trained on moderator labels."""
    run = _StreamRun(spark, data_dir)
    train_spam_model(spark, run.location("moderated_reviews"), run.path("model"))
    job = partial(
        reviews.label_review_stream,
        spark,
        run.inbox,
        run.path("model"),
        run.output,
        run.checkpoint,
    )
    replay({run.inbox: run.reviews}, job)
    schema = (
        f"{REVIEWS.toDDL()}, spam_score double, spam_label string, model_version int"
    )
    return spark.read.schema(schema).json(run.output).drop("batch")


def stream_unviewed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed reviews with no matching view of the item in the preceding hour of the view stream."""
    run = _StreamRun(spark, data_dir)
    view_inbox = run.path("view_inbox")
    job = partial(
        unviewed.flag_unviewed_reviews,
        spark,
        run.inbox,
        view_inbox,
        run.output,
        run.checkpoint,
    )
    replay({run.inbox: run.reviews, view_inbox: run.views}, job)
    unviewed.flag_remaining_reviews(spark, run.output, run.checkpoint)
    return spark.read.schema(unviewed.FLAGGED_COLUMNS).json(run.output).drop("batch")


STREAM_UNVIEWED_REVIEWS_SQL = f"""
WITH {sql.BOTH_SOURCES}, usable AS (
    SELECT * FROM sources WHERE ip IS NOT NULL AND item IS NOT NULL AND {sql.IS_ON_TIME})
SELECT ip, item AS item_id, event_time AS review_time FROM usable r
WHERE source = 'reviews' AND NOT EXISTS (
    SELECT 1 FROM usable v
    WHERE v.source = 'views' AND v.ip = r.ip AND v.item = r.item
      AND v.event_time BETWEEN r.event_time - INTERVAL 1 HOUR AND r.event_time)
"""

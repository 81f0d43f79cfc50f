"""Plans for event ingestion, decoding, type casting, data quality reporting and export."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    nullif,
    substring_index,
)

from shopstream.filesystem import FileSystem
from shopstream.functions.clock import (
    event_time,
    partition_hour,
    format_hour_path,
    utc_date,
)
from shopstream.jobs import curation, exports, landing
from shopstream.operators import quality
from shopstream.operators.events import mark_blocked, union_with_source
from shopstream.plans import sql_parts as sql
from shopstream.plans.workspace import Workspace
from shopstream.schemas import EVENT_FIELDS, TEXT_FILES, VIEW_FIELDS, VIEWS
from shopstream.sinks.files import read_hourly_csv, read_quoted_csv, with_hour_columns
from shopstream.sources.datasets import read_dataset
from shopstream.sources.landing import read_landed
from shopstream.sources.logs import body_lines
from shopstream.sources.messages import decode_messages, deduplicate_messages
from shopstream.sources.shop import Shop
from shopstream.streaming.ingest import ingest_logs
from shopstream.streaming.replay import arrival_cutoffs, replay


def _ingest_and_read(
    spark: SparkSession, data_dir: str, source: str, table: str
) -> DataFrame:
    work = Workspace(spark, data_dir)
    input_dir = work.path("inbox")
    landing_dir = work.path(source)
    replay(
        {input_dir: work.read(table)},
        partial(
            ingest_logs, spark, source, input_dir, landing_dir, work.path("checkpoint")
        ),
    )
    return read_landed(spark, landing_dir, source).select(
        format_hour_path(f"{source}_").alias("folder"), *EVENT_FIELDS[source]
    )


def ingest_view_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream view logs into hourly JSON partitions, with a mid-run restart, and return the ingested records."""
    return _ingest_and_read(spark, data_dir, "views", "view_log_files")


INGEST_VIEW_LOGS_SQL = f"""
WITH {sql.LOGGED_VIEWS}
SELECT strftime(arrival, 'views_%Y/%m/%d/%H') AS folder, {sql.VIEW_COLUMNS} FROM views
"""


def ingest_review_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream review logs into hourly JSON partitions, with a mid-run restart, and return the ingested records."""
    return _ingest_and_read(spark, data_dir, "reviews", "review_log_files")


INGEST_REVIEW_LOGS_SQL = f"""
WITH {sql.LOGGED_REVIEWS}
SELECT strftime(arrival, 'reviews_%Y/%m/%d/%H') AS folder, {sql.REVIEW_COLUMNS} FROM reviews
"""


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pending log file's event count, malformed line counts, and any earlier file it duplicates."""
    shop = Shop(spark, data_dir)
    view_audit = landing.audit_logs(spark, "views", shop.location("view_log_files"))
    review_audit = landing.audit_logs(
        spark, "reviews", shop.location("review_log_files")
    )
    return union_with_source(view_audit, review_audit)


LOG_FILE_AUDIT_SQL = f"""
WITH files(source, fields, file_name, arrived_at, file_text) AS (
    SELECT 'views', '{sql.VIEW_COLUMNS}', file_name, arrived_at, file_text FROM view_log_files
    UNION ALL SELECT 'reviews', '{sql.REVIEW_COLUMNS}', file_name, arrived_at, file_text FROM review_log_files
), split AS (
    SELECT *, string_split(replace(fields, 'date_timestamp', 'timestamp'), ', ') AS headings,
           string_split(file_text, chr(10)) AS lines,
           [len(string_split(line, chr(9))) FOR line IN lines[2:] IF trim(line, ' ' || chr(9)) <> ''] AS widths,
           first(file_name) OVER (PARTITION BY source, file_text ORDER BY arrived_at, file_name) AS original
    FROM files)
SELECT source, file_name, arrived_at, string_split(lines[1], chr(9)) = headings AS has_header,
       len(widths)::INTEGER AS event_count,
       len([w FOR w IN widths IF w < len(headings)])::INTEGER AS short_lines,
       len([w FOR w IN widths IF w > len(headings)])::INTEGER AS long_lines,
       CASE WHEN event_count > 0 AND original <> file_name THEN original END AS copy_of
FROM split
"""


def register_landed_views(
    spark: SparkSession, data_dir: str, year: int = 2020, month: int = 12
) -> DataFrame:
    """Count a month's views per arrival hour using SQL on an external table registered before ingestion."""
    work = Workspace(spark, data_dir)
    landing_dir = work.path("landed")
    table = work.table("landed_views")
    landing.register_landed(spark, "views", landing_dir, table)
    landing.land_events(spark, "views", work.location("item_views"), landing_dir)
    landing.register_landed(spark, "views", landing_dir, table)
    return landing.count_hourly_views(spark, table, year, month)


REGISTER_LANDED_VIEWS_SQL = f"""
WITH {sql.VIEWS}
SELECT date_trunc('hour', arrival) AS arrival_hour, count(*) AS view_count, count(DISTINCT ip) AS ip_count,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM views WHERE strftime(arrival, '%Y-%m') = '2020-12' GROUP BY ALL
"""


def _publish_events(
    spark: SparkSession, work: Workspace, runs: int, without_csv: bool = False
) -> str:
    """Publish views and reviews in a delivery service's directory layout and return the root path."""
    views = work.location("item_views")
    reviews = work.location("item_reviews")
    root = work.path("deliveries")
    for run_time in arrival_cutoffs(union_with_source(work.views, work.reviews), runs):
        exports.publish_deliveries(spark, views, reviews, root, run_time, without_csv)
    return root


def crawl_delivery_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register yearly delivery directories as external tables and count records by arrival hour and event date."""
    work = Workspace(spark, data_dir)
    tables, _ = landing.crawl_deliveries(
        spark, _publish_events(spark, work, runs=1, without_csv=True), work.database
    )
    table_dfs = (
        spark.table(table).withColumn("table_name", lit(table.rpartition(".")[2]))
        for table in tables
    )
    empty_df = spark.createDataFrame(
        [], with_hour_columns(VIEWS).add("table_name", "string")
    ).limit(0)
    records = reduce(
        DataFrame.union,
        (table.select(*empty_df.columns) for table in table_dfs),
        empty_df,
    )
    group_keys = (
        "table_name",
        partition_hour().alias("arrival_hour"),
        utc_date(event_time()).alias("event_date"),
    )
    is_clean = isnotnull("ip") & ~col("is_blocked")
    counts = count("*").alias("row_count"), count_if(is_clean).alias("clean_count")
    return mark_blocked(records, work.blocked).groupBy(*group_keys).agg(*counts)


CRAWL_DELIVERY_FOLDERS_SQL = f"""
WITH {sql.BOTH_SOURCES}
SELECT source || strftime(arrival, '_%Y') AS table_name, date_trunc('hour', arrival) AS arrival_hour, event_date,
       count(*) AS row_count, count(*) FILTER ({sql.IS_CLEAN}) AS clean_count
FROM sources GROUP BY 1, 2, 3
"""


def publish_delivery_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events and hourly CSV files to consumer paths in two runs, then count records and IPs per path."""
    root = _publish_events(spark, Workspace(spark, data_dir), runs=2)
    fs = FileSystem(spark, root)
    schema = VIEWS[: len(VIEW_FIELDS)]
    json_dirs, csv_dirs = (
        [f"{root}/{name}" for name in fs.folders_like(f"{root}/{glob}")]
        for glob in ("*s_*", "????")
    )
    file_path = col("_metadata.file_path")
    json_records = spark.read.schema(schema).json(json_dirs, recursiveFileLookup=True)
    csv_records = read_quoted_csv(
        spark, [f"{year_dir}/*/*" for year_dir in csv_dirs], schema
    )
    records = csv_records.select(
        substring_index(file_path, "/", -4).alias("path"), "ip"
    ).union(
        json_records.select(
            substring_index(substring_index(file_path, "/", -5), "/", 4), "ip"
        )
    )
    ip_count = count_distinct(nullif("ip", lit("")))
    return records.groupBy("path").agg(
        count("*").alias("record_count"), ip_count.alias("ip_count")
    )


PUBLISH_DELIVERY_PATHS_SQL = f"""
WITH {sql.BOTH_SOURCES}, records AS (
    SELECT source || strftime(arrival, '_%Y/%m/%d/%H') AS path, ip FROM sources
    UNION ALL SELECT strftime(event_time, '%Y/%m/%d/%H.csv'), ip FROM views
    WHERE event_time < (SELECT date_trunc('hour', max(arrival)) FROM sources))
SELECT path, count(*) AS record_count, count(DISTINCT nullif(ip, '')) AS ip_count FROM records GROUP BY path
"""


def archive_landed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest view logs, compact the JSON into daily Parquet partitions, and reconcile each day with its source."""
    work = Workspace(spark, data_dir)
    ingest_logs(
        spark,
        "views",
        work.location("view_log_files"),
        work.path("landed"),
        work.path("checkpoint"),
    )
    return landing.archive_landed(
        spark, "views", work.path("landed"), work.path("archive")
    )


ARCHIVE_LANDED_VIEWS_SQL = f"""
WITH {sql.LOGGED_VIEWS}
SELECT arrival::DATE AS arrival_date, count(*) AS original_rows, count(*) AS copied_rows, true AS is_identical
FROM views GROUP BY 1
"""


def parse_view_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate JSON messages and parse them into typed view events, with a status that flags parse failures."""
    return decode_messages(
        deduplicate_messages(Shop(spark, data_dir).read("view_messages"))
    )


PARSE_VIEW_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}, parsed AS (SELECT *, try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') AS instant FROM messages)
SELECT message_id, item AS item_id,
       CASE WHEN year(instant) >= 1970 AND strftime(instant, '%Y-%m-%dT%H:%M:%SZ') = ts THEN instant END AS event_time,
       device_type, ip,
       CASE WHEN NOT is_readable THEN 'bad_json' WHEN event_time IS NULL THEN 'bad_ts' ELSE 'ok' END AS status
FROM parsed
"""


def curate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and validate views, returning both curated rows and quarantined rows with their reject reason."""
    work = Workspace(spark, data_dir)
    views = work.location("item_views")
    items = work.location("item_catalog")
    return curation.curate_views(
        spark, views, items, work.path("accepted"), work.path("quarantine")
    )


CURATE_VIEWS_SQL = f"""
WITH {sql.VIEWS}, {sql.ITEMS}
SELECT item AS item_id, event_time, device_type, ip, arrival AS arrived_at,
       CASE WHEN event_time IS NULL THEN 'bad_time'
            WHEN item IS NULL THEN 'bad_item'
            WHEN item NOT IN (SELECT item FROM items) THEN 'unknown_item'
            WHEN ip IS NULL OR trim(ip, ' ') = '' THEN 'no_ip' END AS reject_reason
FROM views
"""


def curate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and validate reviews, returning both curated rows and quarantined rows with their reject reason."""
    work = Workspace(spark, data_dir)
    return curation.curate_reviews(
        spark,
        work.location("item_reviews"),
        work.path("accepted"),
        work.path("quarantine"),
    )


CURATE_REVIEWS_SQL = f"""
WITH {sql.REVIEWS}, joined AS (SELECT *, replace(review_text, chr(10), '') AS one_line FROM reviews)
SELECT item AS item_id, event_time, device_type, ip, review_title, one_line AS review_text, rating AS stars,
       coalesce(trim(review_title, ' ') <> '' AND trim(one_line, ' ') <> '', false) AS has_content,
       CASE WHEN event_time IS NULL THEN 'bad_time'
            WHEN item IS NULL THEN 'bad_item'
            WHEN rating IS NULL THEN 'bad_stars' END AS reject_reason
FROM joined
"""


def repair_view_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views that can be recovered from quarantine by normalizing their timestamp format."""
    return curation.repair_times(
        spark, "views", Shop(spark, data_dir).location("item_views")
    )


REPAIR_VIEW_TIMES_SQL = f"""
WITH {sql.VIEWS}, classified AS (
    SELECT *, date_timestamp AS sent, try_strptime(sent, '%Y-%m-%dT%H:%M:%SZ') AS iso,
           CASE WHEN regexp_full_match(sent, '[0-9]{{13}}') THEN 'milliseconds'
                WHEN regexp_full_match(sent, '[0-9]{{1,10}},[0-9]{{1,6}}') THEN 'decimal_comma'
                WHEN strftime(iso, '%Y-%m-%dT%H:%M:%SZ') = sent THEN 'iso' END AS time_format
    FROM views
), repaired AS (
    SELECT *, TRY_CAST(CASE time_format WHEN 'milliseconds' THEN sent[:10] || '.' || sent[11:]
                                        WHEN 'decimal_comma' THEN replace(sent, ',', '.')
                                        WHEN 'iso' THEN epoch(iso)::BIGINT::VARCHAR END AS DECIMAL(28, 6)) AS seconds
    FROM classified)
SELECT item_id, seconds::VARCHAR AS date_timestamp, device_type, ip, arrival AS arrived_at,
       time_format, sent AS original_time
FROM repaired WHERE abs(epoch_us(arrival) - seconds * 1000000) <= 7 * 86400000000
"""


def drop_redelivered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate views, reporting each view's first and last arrival times and occurrence count."""
    return quality.deduplicate_events(Shop(spark, data_dir).views)


DROP_REDELIVERED_VIEWS_SQL = f"""
WITH {sql.VIEWS}
SELECT {sql.VIEW_COLUMNS}, min(arrival) AS first_arrival, max(arrival) AS last_arrival, count(*) AS copy_count
FROM views GROUP BY ALL
"""


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, valid and malformed values per source, arrival date and field."""
    shop = Shop(spark, data_dir)
    return quality.field_quality(shop.views, shop.reviews)


EVENT_QUALITY_REPORT_SQL = f"""
WITH {sql.BOTH_SOURCES}, fields(source, arrival, field_name, content, is_valid) AS (
    SELECT source, arrival, 'item_id', item_id, item IS NOT NULL FROM sources
    UNION ALL SELECT source, arrival, 'date_timestamp', date_timestamp, event_time IS NOT NULL FROM sources
    UNION ALL SELECT source, arrival, 'device_type', device_type, device_type IN ('desktop', 'mobile', 'tablet')
              FROM sources
    UNION ALL SELECT source, arrival, 'ip', ip, {sql.IS_IPV4} FROM sources
    UNION ALL SELECT 'reviews', arrival, 'stars', stars, rating IS NOT NULL FROM reviews)
SELECT source, arrival::DATE AS arrival_date, field_name,
       count(*) FILTER (content IS NULL) AS null_count,
       count(*) FILTER (trim(content, ' ') = '') AS blank_count,
       count(*) FILTER (is_valid) AS valid_count,
       count(*) FILTER (trim(content, ' ') <> '' AND NOT is_valid) AS malformed_count
FROM fields GROUP BY ALL
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival latency for views and reviews, with exact percentiles."""
    shop = Shop(spark, data_dir)
    return quality.delay_profile(shop.views, shop.reviews)


ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH {sql.BOTH_SOURCES}, delays AS (
    SELECT source, arrival::DATE AS arrival_date, (epoch_us(arrival) - epoch_us(event_time)) / 1e6 AS delay
    FROM sources WHERE event_time IS NOT NULL
), placed AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY source, arrival_date ORDER BY delay)
              // count(*) OVER (PARTITION BY source, arrival_date) AS covered
    FROM delays)
SELECT source, arrival_date, count(*) AS row_count,
       count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 86400) AS late_count,
       min(delay) FILTER (covered >= 50) AS p50_seconds, min(delay) FILTER (covered >= 95) AS p95_seconds,
       min(delay) FILTER (covered >= 99) AS p99_seconds, max(delay) AS max_seconds
FROM placed GROUP BY ALL
"""


def export_hourly_views_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export views to CSV for each event-time hour that had ended by the latest arrival, and read them back."""
    work = Workspace(spark, data_dir)
    (run_time,) = arrival_cutoffs(work.views, 1)
    exports.export_hourly_views(
        spark, work.location("item_views"), work.path("export"), run_time
    )
    exported = read_hourly_csv(spark, work.path("export"), VIEW_FIELDS)
    return exported.select(
        format_hour_path("/", ".csv").alias("hour_path"), *VIEW_FIELDS
    )


EXPORT_HOURLY_VIEWS_CSV_SQL = f"""
WITH {sql.VIEWS}
SELECT strftime(event_time, '/%Y/%m/%d/%H.csv') AS hour_path, nullif(item_id, '') AS item_id, date_timestamp,
       nullif(device_type, '') AS device_type, nullif(ip, '') AS ip
FROM views WHERE event_time < (SELECT date_trunc('hour', max(arrival)) FROM views)
"""


def export_events_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export views and reviews as TSV logs and return the data lines, excluding headers."""
    work = Workspace(spark, data_dir)

    def export_and_read_lines(source: str) -> DataFrame:
        exports.export_logs(
            spark, source, work.location(f"item_{source}"), work.path(source)
        )
        files = read_dataset(spark, f"text:{work.path(source)}", TEXT_FILES)
        return body_lines(files).select(col("line").alias("tsv_line"))

    return union_with_source(
        export_and_read_lines("views"), export_and_read_lines("reviews")
    )


EXPORT_EVENTS_TSV_SQL = f"""
SELECT source,
       array_to_string([translate(coalesce(f, ''), chr(9) || chr(10) || chr(13), ' ') FOR f IN fields], chr(9))
           AS tsv_line
FROM (SELECT 'views' AS source, [{sql.VIEW_COLUMNS}] AS fields FROM item_views
      UNION ALL SELECT 'reviews', [{sql.REVIEW_COLUMNS}] FROM item_reviews)
"""


def spread_views_evenly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write views to 16 evenly sized JSON shards and return each view with its shard ID."""
    work = Workspace(spark, data_dir)
    exports.spread_events(
        spark, "views", work.location("item_views"), work.path("shards")
    )
    return spark.read.schema(f"{VIEWS.toDDL()}, shard int").json(work.path("shards"))

"""Plans for detecting suspicious IPs, filtering their events and building fraud analysis reports."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shopstream.functions.clock import utc_date
from shopstream.jobs import fraud, landing
from shopstream.operators import behaviour, blocking, detection, networks, quality
from shopstream.operators.events import union_with_source
from shopstream.plans import sql_parts as sql
from shopstream.plans.workspace import Workspace
from shopstream.schemas import EVENTS, REVIEWS, VIEWS
from shopstream.sources.datasets import read_dataset
from shopstream.sources.shop import Shop

_APPEND_REPORT_SCHEMA = pa.schema(
    {
        "arrival_year": pa.int32(),
        "views_read": pa.int64(),
        "blocked_count": pa.int64(),
        "views_written": pa.int64(),
        "folder_rows": pa.int64(),
    }
)


def detect_and_store_suspicious_ips(
    spark: SparkSession, data_dir: str, year: int = 2020, month: int = 12
) -> DataFrame:
    """Apply the hourly rule to one month of landed views and return the updated blocklist."""
    workspace = Workspace(spark, data_dir)
    landing.land_events(
        spark, "views", workspace.location("item_views"), workspace.path("landed")
    )
    fraud.detect_ips(spark, workspace.path("landed"), workspace.blocklist, year, month)
    return workspace.stored_ips()


DETECT_AND_STORE_SUSPICIOUS_IPS_SQL = f"""
WITH {sql.VIEWS}, detected AS (
    SELECT ip FROM views WHERE strftime(arrival, '%Y-%m') = '2020-12' AND {sql.IS_CLEAN}
    GROUP BY ip, date_trunc('hour', event_time) HAVING count(*) > 5)
SELECT ip, false AS is_new FROM blocked_ips UNION SELECT ip, true FROM detected
"""


def _filter_and_read(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    events_table = workspace.cataloged(f"item_{source}")
    blocked_table = workspace.cataloged("blocked_ips")
    output_path = workspace.path("filtered")
    fraud.filter_events(spark, source, events_table, blocked_table, output_path)
    return read_dataset(spark, f"json:{output_path}", EVENTS[source])


def filter_views_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the JSON output with views from non-blocked IPs and read it back."""
    return _filter_and_read(spark, data_dir, "views")


FILTER_VIEWS_OVERWRITE_SQL = f"""
WITH {sql.VIEWS}
SELECT {sql.VIEW_COLUMNS}, arrival AS arrived_at FROM views WHERE ip NOT IN (SELECT ip FROM blocked_ips)
"""


def filter_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the JSON output with reviews from non-blocked IPs and read it back."""
    return _filter_and_read(spark, data_dir, "reviews")


FILTER_REVIEWS_SQL = f"""
WITH {sql.REVIEWS}
SELECT {sql.REVIEW_COLUMNS}, arrival AS arrived_at FROM reviews WHERE ip NOT IN (SELECT ip FROM blocked_ips)
"""


def filter_views_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each arrival year's filtered views to one JSON directory and return row counts per run."""
    workspace = Workspace(spark, data_dir)
    views_table = workspace.cataloged("item_views")
    blocked_table = workspace.cataloged("blocked_ips")
    output_path = workspace.path("filtered")
    run_metrics = []
    for (year,) in sorted(
        workspace.views.select(F.year(utc_date("arrived_at"))).distinct().collect()
    ):
        yearly_view_name = workspace.table(f"views_{year}")
        spark.sql(
            f"CREATE VIEW {yearly_view_name} AS SELECT * FROM {views_table}"
            f" WHERE arrived_at >= TIMESTAMP '{year:04d}-01-01 00:00:00Z'"
            f" AND arrived_at < TIMESTAMP '{year + 1:04d}-01-01 00:00:00Z'"
        )
        counts = fraud.append_filtered_events(
            spark, "views", yearly_view_name, blocked_table, output_path
        )
        run_metrics.append(
            dict(
                zip(
                    _APPEND_REPORT_SCHEMA.names,
                    (year, *counts, spark.read.text(output_path).count()),
                    strict=True,
                )
            )
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(run_metrics, _APPEND_REPORT_SCHEMA)
    )


FILTER_VIEWS_APPEND_SQL = f"""
WITH {sql.VIEWS}, runs AS (
    SELECT year(arrival)::INTEGER AS arrival_year, count(*) AS views_read,
           (SELECT count(*) FROM blocked_ips) AS blocked_count,
           count(*) FILTER (ip NOT IN (SELECT ip FROM blocked_ips)) AS views_written
    FROM views GROUP BY 1)
SELECT *, (sum(views_written) OVER (ORDER BY arrival_year))::BIGINT AS folder_rows FROM runs
"""


def detect_then_filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add IPs with bursts to the blocklist, filter views and reviews against it, and reconcile row counts."""
    workspace = Workspace(spark, data_dir)
    views_path = workspace.path("filtered_views")
    reviews_path = workspace.path("filtered_reviews")
    fraud.detect_and_filter(
        spark,
        views=workspace.location("item_views"),
        reviews=workspace.location("item_reviews"),
        blocklist=workspace.blocklist,
        filtered_views=views_path,
        filtered_reviews=reviews_path,
    )
    filtered_df = union_with_source(
        read_dataset(spark, f"json:{views_path}", VIEWS),
        read_dataset(spark, f"json:{reviews_path}", REVIEWS),
    )
    return quality.reconcile_filter_counts(
        union_with_source(workspace.views, workspace.reviews),
        filtered_df,
        workspace.stored_ips(),
    )


DETECT_THEN_FILTER_EVENTS_SQL = f"""
WITH {sql.BOTH_SOURCES}, detected AS (
    SELECT ip FROM views WHERE event_time IS NOT NULL AND {sql.IS_CLEAN} GROUP BY ip, second_start HAVING count(*) > 5)
SELECT source, arrival::DATE AS arrival_date, count(*) AS rows_read, count(*) FILTER (ip IS NULL) AS no_ip,
       count(*) FILTER (ip IN (SELECT ip FROM blocked_ips)) AS already_blocked,
       count(*) FILTER (ip IN (SELECT ip FROM detected)) AS newly_blocked,
       rows_read - no_ip - already_blocked - newly_blocked AS rows_kept
FROM sources GROUP BY 1, 2
"""


def purge_newly_blocked_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean views, delete those from IPs newly flagged for bursts, and return deletion counts per hour."""
    workspace = Workspace(spark, data_dir)
    fraud.publish_clean_views(
        spark,
        workspace.location("item_views"),
        workspace.location("blocked_ips"),
        workspace.path("store"),
    )
    return fraud.purge_views(spark, workspace.path("store"), workspace.blocklist)


PURGE_NEWLY_BLOCKED_VIEWS_SQL = f"""
WITH {sql.CLEAN_VIEWS}, marked AS (
    SELECT arrival, ip IN (SELECT ip FROM clean WHERE event_time IS NOT NULL
                           GROUP BY ip, second_start HAVING count(*) > 5) AS is_purged
    FROM clean)
SELECT date_trunc('hour', arrival) AS arrival_hour, count(*) AS rows_before,
       count(*) FILTER (is_purged) AS rows_deleted, count(*) FILTER (NOT is_purged) AS rows_after
FROM marked GROUP BY ALL
"""


def release_harmless_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unblock IPs that are no longer flagged by any rule and return restored view counts per hour."""
    workspace = Workspace(spark, data_dir)
    views_location = workspace.location("item_views")
    store_path = workspace.path("store")
    fraud.publish_clean_views(
        spark, views_location, workspace.location("blocked_ips"), store_path
    )
    blocking.harmless_ips(workspace.blocked, workspace.views).write.parquet(
        workspace.path("harmless")
    )
    return fraud.release_ips(
        spark,
        workspace.path("harmless"),
        views_location,
        store_path,
        workspace.blocklist,
    )


RELEASE_HARMLESS_IPS_SQL = f"""
WITH {sql.VIEWS}, still_blocked AS (
    SELECT ip FROM views JOIN blocked_ips USING (ip) GROUP BY ip, date_trunc('hour', event_time) HAVING count(*) > 5
    UNION SELECT ip FROM views JOIN blocked_ips USING (ip)
    QUALIFY lead(event_time, 5) OVER (PARTITION BY ip ORDER BY event_time) < event_time + INTERVAL 1 SECOND)
SELECT date_trunc('hour', arrival) AS arrival_hour,
       count(*) FILTER (ip IN (SELECT ip FROM blocked_ips)) AS rows_restored, count(*) AS rows_after
FROM views WHERE ip IS NOT NULL AND ip NOT IN (SELECT ip FROM still_blocked) GROUP BY 1
"""


def burst_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-second tumbling windows with more than five views from one IP, highest count first."""
    return detection.rank_bursts(Shop(spark, data_dir).views)


BURST_SECONDS_SQL = f"""
WITH {sql.VIEWS_PER_SECOND}
SELECT * FROM seconds WHERE view_count > 5 ORDER BY view_count DESC, ip, second_start
"""


def hourly_bucket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly buckets over the threshold with their string keys, for comparison with earlier runs."""
    return detection.crowded_hours(Shop(spark, data_dir).views).orderBy(
        desc("amount"), "ip", "bucket_key"
    )


HOURLY_BUCKET_REPORT_SQL = f"""
WITH {sql.VIEWS}
SELECT ip, strftime(event_time, '%d/%m/%Y %H:%m:00') AS bucket_key, count(*) AS amount
FROM views GROUP BY ALL HAVING amount > 5 ORDER BY amount DESC
"""


def suspicious_ips_by_active_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs that average more than five views per active second."""
    return detection.fast_while_active(Shop(spark, data_dir).views)


SUSPICIOUS_IPS_BY_ACTIVE_SECONDS_SQL = f"""
WITH {sql.TIMED_VIEWS}
SELECT ip, count(*) AS view_count, count(DISTINCT second_start) AS active_seconds,
       view_count / active_seconds AS views_per_second
FROM timed GROUP BY ip HAVING views_per_second > 5
"""


def suspicious_ips_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs that average more than five views per second between their first and last view."""
    return detection.fast_over_span(Shop(spark, data_dir).views)


SUSPICIOUS_IPS_BY_SPAN_SQL = f"""
WITH {sql.TIMED_VIEWS}
SELECT ip, count(*) AS view_count, min(second_start) AS first_second, max(second_start) AS last_second,
       date_diff('second', first_second, last_second) + 1 AS span_seconds, view_count / span_seconds AS views_per_second
FROM timed GROUP BY ip HAVING views_per_second > 5
"""


def sliding_second_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs with more than five views in a sliding one-second window, even across a second boundary."""
    return detection.sliding_bursts(Shop(spark, data_dir).views)


SLIDING_SECOND_BURSTS_SQL = f"""
WITH {sql.VIEWS_PER_SECOND}, opened AS (
    SELECT ip, event_time, count(*) OVER (PARTITION BY ip ORDER BY epoch_us(event_time)
                                          RANGE BETWEEN CURRENT ROW AND 999999 FOLLOWING) AS held
    FROM timed)
SELECT ip, held AS peak_views, event_time AS peak_start,
       ip NOT IN (SELECT ip FROM seconds WHERE view_count > 5) AS missed_by_clock
FROM opened WHERE held > 5 QUALIFY row_number() OVER (PARTITION BY ip ORDER BY held DESC, event_time) = 1
"""


def subnet_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return /24 subnets that exceed five views per second while each of their IPs stays within the limit."""
    return detection.subnet_bursts(Shop(spark, data_dir).views)


SUBNET_BURSTS_SQL = f"""
WITH {sql.VIEWS_PER_SECOND}, shared AS (
    SELECT *, regexp_replace(ip, '[0-9]+$', '0/24') AS subnet FROM seconds WHERE {sql.IS_IPV4}
    WINDOW together AS (PARTITION BY subnet, second_start)
    QUALIFY sum(view_count) OVER together > 5 AND max(view_count) OVER together <= 5)
SELECT subnet, count(DISTINCT second_start) AS burst_count, sum(view_count)::BIGINT AS view_count,
       count(DISTINCT ip) AS ip_count, min(second_start) AS first_burst
FROM shared GROUP BY subnet
"""


def compare_detection_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the four fraud rule variants flag each IP."""
    return detection.compare_rules(Shop(spark, data_dir).views)


COMPARE_DETECTION_RULES_SQL = f"""
WITH {sql.TIMED_VIEWS}, counted AS (
    SELECT ip, second_start, count(*) OVER (PARTITION BY ip, second_start) AS in_second,
           count(*) OVER (PARTITION BY ip, date_trunc('hour', event_time)) AS in_hour
    FROM timed)
SELECT ip, count(*) AS view_count, max(in_hour) > 5 AS by_hour, max(in_second) > 5 AS by_second,
       view_count > 5 * count(DISTINCT second_start) AS by_active_seconds,
       view_count > 5 * (date_diff('second', min(second_start), max(second_start)) + 1) AS by_span
FROM counted GROUP BY ip HAVING by_hour OR by_second OR by_active_seconds OR by_span
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IPs and views that each combination of bucket size and threshold would block."""
    return detection.sweep_thresholds(Shop(spark, data_dir).views)


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.TIMED_VIEWS}, units AS (SELECT unnest(['second', 'minute', 'hour', 'day']) AS bucket_unit),
settings AS (SELECT bucket_unit, unnest([2, 5, 10, 20, 50, 100]) AS threshold FROM units),
buckets AS (
    SELECT bucket_unit, ip, count(*) AS held
    FROM (SELECT ip, event_time, unnest(['second', 'minute', 'hour', 'day']) AS bucket_unit FROM timed)
    GROUP BY bucket_unit, ip, date_trunc(bucket_unit, event_time)
), peaks AS (SELECT bucket_unit, max(held) AS peak, sum(held) AS total FROM buckets GROUP BY bucket_unit, ip)
SELECT bucket_unit, threshold, count(*) FILTER (peak > threshold) AS flagged_ips,
       coalesce(sum(total) FILTER (peak > threshold), 0)::BIGINT AS removed_views,
       removed_views / sum(total) AS removed_share
FROM settings LEFT JOIN peaks USING (bucket_unit) GROUP BY 1, 2
"""


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each IP with a burst, return the earliest possible detection time and the views received by then."""
    return detection.detection_delays(Shop(spark, data_dir).views)


DETECTION_DELAY_SQL = f"""
WITH {sql.TIMED_VIEWS}, bursts AS (
    SELECT ip, second_start, list(arrival ORDER BY arrival)[6] AS visible_at
    FROM timed GROUP BY 1, 2 HAVING count(*) > 5
), caught AS (SELECT ip, min(second_start) AS first_burst, min(visible_at) AS detected_at FROM bursts GROUP BY ip)
SELECT ip, first_burst, detected_at,
       count(*) FILTER (arrival <= detected_at) AS views_before, count(*) FILTER (arrival > detected_at) AS views_after
FROM caught JOIN timed USING (ip) GROUP BY ALL
"""


def blocklist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each blocked IP as bursting, quiet (no bursts) or absent (no events)."""
    shop = Shop(spark, data_dir)
    return blocking.audit_blocklist(shop.blocked, shop.views, shop.reviews)


BLOCKLIST_AUDIT_SQL = f"""
WITH {sql.BOTH_SOURCES}, bursting AS (
    SELECT ip FROM views WHERE event_time IS NOT NULL GROUP BY ip, second_start HAVING count(*) > 5)
SELECT ip, count(*) FILTER (source = 'views') AS view_count, count(*) FILTER (source = 'reviews') AS review_count,
       max(arrival) AS last_arrival,
       CASE WHEN ip IN (SELECT ip FROM bursting) THEN 'bursting'
            WHEN count(source) = 0 THEN 'absent' ELSE 'quiet' END AS status
FROM blocked_ips LEFT JOIN sources USING (ip) GROUP BY ip
"""


def block_expiry_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attack and normal views that blocks of 1 to 30 days would have dropped, to tune block expiry."""
    return blocking.backtest_expiry(Shop(spark, data_dir).views)


BLOCK_EXPIRY_BACKTEST_SQL = f"""
WITH {sql.VIEWS_PER_SECOND}, daily AS (
    SELECT ip, second_start::DATE AS day, sum(view_count) AS seen, max(view_count) > 5 AS bursts
    FROM seconds GROUP BY ALL
), tried AS (
    SELECT *, EXISTS (SELECT 1 FROM daily past WHERE past.ip = today.ip AND past.bursts
                      AND today.day - past.day BETWEEN 1 AND block_days) AS is_blocked
    FROM (SELECT *, unnest([1, 2, 3, 7, 14, 30]) AS block_days FROM daily) today)
SELECT block_days, count(*) FILTER (bursts AND NOT is_blocked) AS blocks_begun,
       coalesce(sum(seen) FILTER (bursts AND is_blocked), 0)::BIGINT AS stopped_views,
       coalesce(sum(seen) FILTER (bursts AND NOT is_blocked), 0)::BIGINT AS missed_views,
       coalesce(sum(seen) FILTER (is_blocked AND NOT bursts), 0)::BIGINT AS calm_views_lost
FROM (SELECT unnest([1, 2, 3, 7, 14, 30]) AS block_days) LEFT JOIN tried USING (block_days) GROUP BY 1
"""


def ip_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per IP with its view count, distinct items, view rate, review count and block status."""
    shop = Shop(spark, data_dir)
    return behaviour.activity_profiles(shop.views, shop.reviews, shop.blocked)


IP_ACTIVITY_PROFILE_SQL = f"""
WITH {sql.BOTH_SOURCES}, volume AS (
    SELECT ip, count(*) FILTER (source = 'views') AS view_count, count(*) FILTER (source = 'reviews') AS review_count,
           count(DISTINCT item) FILTER (source = 'views') AS item_count
    FROM sources WHERE ip IS NOT NULL GROUP BY ip
), steps AS (
    SELECT ip, event_time, count(*) OVER (PARTITION BY ip, second_start) AS in_second,
           (epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY ip ORDER BY event_time)) / 1e6 AS gap
    FROM views WHERE event_time IS NOT NULL)
SELECT ip, view_count, review_count, item_count, min(event_time) AS first_view, max(event_time) AS last_view,
       coalesce(max(in_second), 0) AS peak_views, median(gap) AS median_gap_seconds,
       ip IN (SELECT ip FROM blocked_ips) AS is_blocked
FROM volume LEFT JOIN steps USING (ip) GROUP BY 1, 2, 3, 4
"""


def ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize views by IP and apply the average-rate rule per session, so idle time cannot mask an attack."""
    return behaviour.sessions(Shop(spark, data_dir).views)


IP_SESSIONS_SQL = f"""
WITH {sql.TIMED_VIEWS}, starts AS (
    SELECT ip, event_time,
           event_time > lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) + INTERVAL 30 MINUTE AS is_start
    FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY ip ORDER BY event_time) AS session_no FROM starts)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS view_count,
       view_count / greatest((epoch_us(session_end) - epoch_us(session_start)) / 1e6, 1) AS views_per_second,
       views_per_second > 5 AS is_suspicious
FROM numbered GROUP BY ip, session_no
"""


def steady_pace_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs with near-constant intervals between views, to detect slow crawlers below the rate limit."""
    shop = Shop(spark, data_dir)
    return behaviour.steady_ips(shop.views, shop.blocked)


STEADY_PACE_IPS_SQL = f"""
WITH {sql.TIMED_VIEWS}, steps AS (
    SELECT ip, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY ip ORDER BY event_time) AS gap
    FROM (SELECT DISTINCT ip, event_time FROM timed)
), paces AS (
    SELECT ip, count(*) AS gap_count, list(gap ORDER BY gap) AS gaps FROM steps WHERE gap IS NOT NULL GROUP BY ip)
SELECT ip, gap_count, gaps[(gap_count + 1) // 2] / 1e6 AS usual_gap_seconds,
       gaps[(3 * gap_count + 3) // 4] / gaps[(gap_count + 3) // 4] AS gap_spread,
       ip IN (SELECT ip FROM blocked_ips) AS is_blocked
FROM paces WHERE gap_count >= 15 AND gap_spread <= 1.5
"""


def lockstep_ip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP pairs that repeatedly view the same items in the same second, which suggests a single actor."""
    return networks.lockstep_pairs(Shop(spark, data_dir).views)


LOCKSTEP_IP_PAIRS_SQL = f"""
WITH {sql.TIMED_VIEWS}, visits AS (SELECT DISTINCT ip, item, second_start FROM timed WHERE item IS NOT NULL)
SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_moments, count(DISTINCT item) AS shared_items
FROM visits a JOIN visits b USING (item, second_start) WHERE a.ip < b.ip GROUP BY 1, 2 HAVING shared_moments >= 3
"""


def lockstep_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lockstep IP pairs into connected components, so that one actor's IPs can be blocked together."""
    shop = Shop(spark, data_dir)
    return networks.lockstep_rings(shop.views, shop.blocked)


LOCKSTEP_RINGS_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({LOCKSTEP_IP_PAIRS_SQL}),
links(ip, other) AS (SELECT ip_a, ip_b FROM pairs UNION ALL SELECT ip_b, ip_a FROM pairs),
reached(ip, other) AS (
    SELECT * FROM links UNION SELECT reached.ip, links.other FROM reached JOIN links ON links.ip = reached.other)
SELECT ip, min(other) AS ring_id, count(*) AS ring_size,
       count(*) FILTER (other IN (SELECT ip FROM blocked_ips)) AS blocked_members
FROM reached GROUP BY ip
"""


def spread_suspicion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate suspicion scores from blocked IPs to other IPs over the bipartite IP-item view graph."""
    shop = Shop(spark, data_dir)
    return networks.suspicion_scores(shop.views, shop.blocked)


_SUSPICION_STEPS = "".join(f""", scores_{step + 1} AS MATERIALIZED (
    SELECT ip, is_blocked, count(*) AS item_count, CASE WHEN is_blocked THEN 1 ELSE 0.85 * avg(taint) END AS suspicion
    FROM links
    JOIN (SELECT item, avg(suspicion) AS taint FROM links JOIN scores_{step} USING (ip) GROUP BY item) USING (item)
    GROUP BY 1, 2)""" for step in range(10))
SPREAD_SUSPICION_SQL = f"""
WITH {sql.VIEWS}, links AS MATERIALIZED (
    SELECT DISTINCT ip, item, ip IN (SELECT ip FROM blocked_ips) AS is_blocked
    FROM views WHERE ip IS NOT NULL AND item IS NOT NULL
), scores_0 AS (SELECT DISTINCT ip, is_blocked::DOUBLE AS suspicion FROM links){_SUSPICION_STEPS}
SELECT * FROM scores_10
"""

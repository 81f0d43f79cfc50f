"""View statistics, excluding views from blocked IPs."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.jobs import curation, from_logs, items, statistics
from shopstream.operators import popularity
from shopstream.operators.events import clean
from shopstream.operators.items import deduplicate_export
from shopstream.plans import sql_parts as sql
from shopstream.plans.workspace import Workspace
from shopstream.sinks.versioned import read_current
from shopstream.sources.item_files import parse_item_exports
from shopstream.sources.shop import Shop
from shopstream.streaming.replay import arrival_cutoffs


def _register_clean_views(spark: SparkSession, workspace: Workspace) -> str:
    views = workspace.location("item_views")
    blocked = workspace.location("blocked_ips")
    table = workspace.table("clean_views")
    statistics.expose_clean_views(
        spark, views, blocked, workspace.path("clean_views"), table
    )
    return table


def top_items_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed items, using an external table over the filtered JSON views."""
    workspace = Workspace(spark, data_dir)
    return statistics.rank_items(
        spark,
        _register_clean_views(spark, workspace),
        workspace.location("item_catalog"),
    )


TOP_ITEMS_BY_VIEWS_SQL = f"""
WITH {sql.CLEAN_VIEWS}, {sql.ITEMS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, item))::INTEGER AS item_rank,
       item AS item_id, title, count(*) AS view_count
FROM clean LEFT JOIN items USING (item) WHERE item IS NOT NULL GROUP BY item, title QUALIFY item_rank <= 10
"""


def top_categories_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed categories, using external tables over the filtered views and the item export."""
    workspace = Workspace(spark, data_dir)
    items.export_items(
        spark, workspace.cataloged("item_catalog"), workspace.path("item_export")
    )
    statistics.expose_item_export(
        spark, workspace.path("item_export"), workspace.table("item_export")
    )
    return statistics.rank_categories(
        spark, _register_clean_views(spark, workspace), workspace.table("item_export")
    )


TOP_CATEGORIES_BY_VIEWS_SQL = f"""
WITH {sql.CLEAN_VIEWS}, {sql.ITEMS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, category))::INTEGER AS category_rank,
       category, count(*) AS view_count
FROM clean JOIN items USING (item) GROUP BY category QUALIFY category_rank <= 10
"""


def device_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of clean views per device type."""
    shop = Shop(spark, data_dir)
    return popularity.device_shares(clean(shop.views, shop.blocked))


DEVICE_DISTRIBUTION_SQL = f"""
WITH {sql.CLEAN_VIEWS}
SELECT device_type, count(*) AS view_count, count(*) / (SELECT count(*) FROM clean) AS view_share FROM clean GROUP BY 1
"""


def view_statistics_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item, category and device counts from raw view logs in one run, with fraud detection and filtering."""
    workspace = Workspace(spark, data_dir)
    logs = workspace.location("view_log_files")
    catalog = workspace.location("item_catalog")
    return from_logs.build_view_statistics(
        spark, logs, catalog, workspace.blocklist, workspace.path("run")
    )


VIEW_STATISTICS_FROM_LOGS_SQL = f"""
WITH {sql.LOGGED_VIEWS}, {sql.ITEMS}, kept AS (
    SELECT * FROM views WHERE {sql.IS_CLEAN} AND ip NOT IN (
        SELECT ip FROM views WHERE ip IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ip, second_start HAVING count(*) > 5))
(SELECT 'item' AS statistic, item::VARCHAR AS label, count(*) AS view_count
 FROM kept WHERE item IS NOT NULL GROUP BY item ORDER BY 3 DESC, item LIMIT 10)
UNION ALL
(SELECT 'category', category, count(*) FROM kept JOIN items USING (item) GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
SELECT 'device', device_type, count(*) FROM kept GROUP BY 2
"""


def enrich_views_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table for ad-hoc reports: clean views enriched with item title and category."""
    workspace = Workspace(spark, data_dir)
    curation.enrich_views(
        spark,
        views=workspace.location("item_views"),
        blocked=workspace.location("blocked_ips"),
        items=workspace.location("item_catalog"),
        table=workspace.table("view_facts"),
        path=workspace.path("view_facts"),
    )
    return spark.table(workspace.table("view_facts"))


ENRICH_VIEWS_WITH_ITEMS_SQL = f"""
WITH {sql.CLEAN_VIEWS}, {sql.ITEMS}
SELECT item AS item_id, title, category, event_time, device_type, ip FROM clean JOIN items USING (item)
"""


def item_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items before and after filtering to show whose popularity is inflated by blocked IPs."""
    shop = Shop(spark, data_dir)
    return popularity.rank_shifts(shop.views, shop.blocked)


ITEM_RANK_SHIFT_SQL = f"""
WITH {sql.VIEWS}, counts AS (
    SELECT item AS item_id, count(*) AS raw_views, count(*) FILTER ({sql.IS_CLEAN}) AS clean_views
    FROM views WHERE item IS NOT NULL GROUP BY item)
SELECT *, rank() OVER (ORDER BY raw_views DESC) AS raw_rank, rank() OVER (ORDER BY clean_views DESC) AS clean_rank,
       clean_rank - raw_rank AS places_lost
FROM counts
"""


def top_items_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed items per category, including ties, with their shop-wide rank."""
    shop = Shop(spark, data_dir)
    return popularity.top_items_per_category(
        clean(shop.views, shop.blocked), shop.items
    )


TOP_ITEMS_WITH_TIES_SQL = f"""
WITH {sql.CLEAN_VIEWS}, {sql.ITEMS}
SELECT item AS item_id, category, count(*) AS view_count, rank() OVER (ORDER BY count(*) DESC) AS shop_rank,
       rank() OVER (PARTITION BY category ORDER BY count(*) DESC) AS category_rank
FROM clean JOIN items USING (item) GROUP BY item, category QUALIFY category_rank <= 10
"""


def retired_item_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clean views of retired items, which category statistics omit, using names from the older export."""
    shop = Shop(spark, data_dir)
    historical_items = deduplicate_export(
        parse_item_exports(shop.read("item_export_files"))
    )
    return popularity.retired_items(
        clean(shop.views, shop.blocked), shop.items, historical_items
    )


def daily_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten items per day with the largest day-over-day increase in clean views."""
    shop = Shop(spark, data_dir)
    return popularity.trending_items(clean(shop.views, shop.blocked))


DAILY_TRENDING_ITEMS_SQL = f"""
WITH {sql.CLEAN_VIEWS}, daily AS (
    SELECT event_date, item, count(*) AS seen FROM clean WHERE item IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT today.event_date, today.item AS item_id, today.seen AS view_count, coalesce(eve.seen, 0) AS previous_views,
           view_count - previous_views AS view_gain
    FROM daily today LEFT JOIN daily eve ON eve.item = today.item AND eve.event_date = today.event_date - 1)
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY view_gain DESC, item_id))::INTEGER AS trend_rank,
       item_id, view_count, previous_views, view_gain
FROM gains WHERE view_gain > 0 QUALIFY trend_rank <= 10
"""


def category_device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct visitors by category and device, with subtotals and a grand total."""
    shop = Shop(spark, data_dir)
    return popularity.category_device_cube(shop.views, shop.blocked, shop.items)


CATEGORY_DEVICE_TOTALS_SQL = f"""
WITH {sql.CLEAN_VIEWS}, {sql.ITEMS}, known AS (SELECT * FROM clean JOIN items USING (item))
SELECT ['both', 'category', 'device', 'total'][grouping(category, device_type) + 1] AS grouped_by,
       category, device_type, count(*) AS view_count, count(DISTINCT ip) AS ip_count,
       count(*) / (SELECT count(*) FROM known) AS view_share
FROM known GROUP BY CUBE (category, device_type) HAVING count(*) > 0
"""


def incremental_daily_item_views(
    spark: SparkSession, data_dir: str, num_runs: int = 3
) -> DataFrame:
    """Return daily view counts per item after merging the views incrementally over several runs."""
    workspace = Workspace(spark, data_dir)
    views = workspace.location("item_views")
    blocked = workspace.location("blocked_ips")
    counts_path = workspace.path("daily")
    for cutoff in arrival_cutoffs(workspace.views, num_runs):
        statistics.update_daily_views(spark, views, blocked, counts_path, cutoff)
    return read_current(spark, counts_path)


INCREMENTAL_DAILY_ITEM_VIEWS_SQL = f"""
WITH {sql.CLEAN_VIEWS}
SELECT event_date, item AS item_id, count(*) AS view_count, max(arrival) AS last_arrival
FROM clean WHERE item IS NOT NULL AND event_time IS NOT NULL GROUP BY event_date, item
"""

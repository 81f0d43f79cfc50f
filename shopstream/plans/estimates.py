"""Plans that compute approximate metrics from sketches."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.jobs import fraud, statistics
from shopstream.operators import sketches
from shopstream.operators.events import clean
from shopstream.plans.workspace import Workspace
from shopstream.sources.shop import Shop


def approx_item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per item, a popularity metric that repeat views cannot inflate."""
    shop = Shop(spark, data_dir)
    return sketches.item_audience(clean(shop.views, shop.blocked))


def approx_weekly_category_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per category over the trailing week from stored daily sketches."""
    work = Workspace(spark, data_dir)
    statistics.summarize_audience(
        spark,
        views=work.location("item_views"),
        blocked=work.location("blocked_ips"),
        items=work.location("item_catalog"),
        summaries=work.path("summaries"),
    )
    return statistics.estimate_audience(spark, work.path("summaries"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs and items with a large share of traffic without keeping a count for every distinct value."""
    return sketches.heavy_hitters(Shop(spark, data_dir).views)


def approx_ip_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of views per IP per second, to compare the rate threshold with real traffic."""
    return sketches.rate_percentiles(Shop(spark, data_dir).views)


def approx_blocklist_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each viewer IP against a stored Bloom filter of the blocklist, with no false negatives."""
    work = Workspace(spark, data_dir)
    fraud.summarize_blocklist(spark, work.location("blocked_ips"), work.path("summary"))
    return fraud.screen_traffic(
        spark, work.location("item_views"), work.path("summary")
    )

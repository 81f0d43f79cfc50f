"""End-to-end pipelines from raw log files to statistics.

Each pipeline writes its stages to directories under `output`. Ingestion resumes from its checkpoint and every
later stage overwrites its output, so an interrupted run can safely be retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopstream.operators import popularity, ratings, spam
from shopstream.operators.detection import VIEW_LIMIT, find_suspicious_ips
from shopstream.operators.events import clean
from shopstream.operators.popularity import DEFAULT_TOP_N
from shopstream.schemas import IPS, ITEMS, REVIEWS, VIEWS
from shopstream.sinks.blocklist import Blocklist
from shopstream.sources.datasets import read_dataset
from shopstream.streaming.ingest import ingest_logs


def build_view_statistics(
    spark: SparkSession,
    logs: str,
    items: str,
    blocklist: str,
    output: str,
    threshold: int = VIEW_LIMIT,
    limit: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Ingest view logs, block IPs with traffic bursts, and write clean view counts by item, category and device."""
    ingest_logs(spark, "views", logs, f"{output}/landed", f"{output}/checkpoint")
    views_df = read_dataset(spark, f"json:{output}/landed", VIEWS)

    blocklist_store = Blocklist(spark, blocklist)
    blocklist_store.add(find_suspicious_ips(views_df, "burst", threshold), "burst")
    filtered_df = _stage(clean(views_df, blocklist_store.read()), f"{output}/filtered")

    item_counts_df = popularity.most_viewed(
        popularity.views_per_item(filtered_df), limit
    )
    category_counts_df = popularity.top_categories(
        filtered_df, read_dataset(spark, items, ITEMS), limit
    )
    statistics_df = (
        _to_statistic_rows("item", item_counts_df, "item_id")
        .union(_to_statistic_rows("category", category_counts_df, "category"))
        .union(
            _to_statistic_rows(
                "device", popularity.views_per_device(filtered_df), "device_type"
            )
        )
    )
    return _stage(statistics_df, f"{output}/statistics")


def build_item_ratings(
    spark: SparkSession, logs: str, blocked: str, output: str
) -> DataFrame:
    """Ingest review logs, label and filter the reviews, and write the average rating per item."""
    ingest_logs(spark, "reviews", logs, f"{output}/landed", f"{output}/checkpoint")
    reviews_df = read_dataset(spark, f"json:{output}/landed", REVIEWS)
    labelled_df = clean(
        spam.label_reviews(reviews_df),
        read_dataset(spark, blocked, IPS),
        like=reviews_df,
    )
    filtered_df = _stage(labelled_df, f"{output}/filtered")
    return _stage(
        ratings.average_ratings(ratings.labelled_ratings(filtered_df)),
        f"{output}/ratings",
    )


def _to_statistic_rows(name: str, counts: DataFrame, label: str) -> DataFrame:
    return counts.select(
        lit(name).alias("statistic"),
        col(label).cast("string").alias("label"),
        "view_count",
    )


def _stage(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

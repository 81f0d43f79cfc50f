"""Plans for spam classification, bot scoring, visitor clustering and traffic anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.jobs import models
from shopstream.learning import anomalies, spam_model
from shopstream.operators.events import clean
from shopstream.plans.workspace import Workspace
from shopstream.sources.shop import Shop


def learn_spam_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a spam model on moderator labels, then return its prediction for each distinct review text."""
    workspace = Workspace(spark, data_dir)
    models.train_spam_model(
        spark, workspace.location("moderated_reviews"), workspace.path("model")
    )
    models.apply_spam_model(
        spark,
        workspace.location("item_reviews"),
        workspace.path("model"),
        workspace.path("labelled"),
    )
    return spam_model.distinct_texts(spark.read.parquet(workspace.path("labelled")))


def cross_validate_spam_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each moderator label with the spam model's out-of-fold prediction."""
    workspace = Workspace(spark, data_dir)
    return models.assess_spam_model(
        spark, workspace.location("moderated_reviews"), workspace.path("fold_accuracy")
    )


def learn_bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores for how closely each IP's viewing behaviour resembles that of blocked IPs."""
    workspace = Workspace(spark, data_dir)
    return models.train_bot_model(
        spark,
        workspace.location("item_views"),
        workspace.location("blocked_ips"),
        workspace.path("model"),
    )


def cluster_ip_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs into six clusters by view volume and rate to separate visitors, crawlers and attackers."""
    workspace = Workspace(spark, data_dir)
    return models.cluster_ips(
        spark, workspace.location("item_views"), workspace.path("clusters")
    )


def detect_item_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours when an item's clean views far exceed its time-of-day baseline, excluding single-IP spikes."""
    shop = Shop(spark, data_dir)
    return anomalies.traffic_anomalies(clean(shop.views, shop.blocked), shop.items)

"""Jobs that train, save, apply and evaluate the ML models."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.learning import bot_model, clusters, spam_model
from shopstream.schemas import IPS, REVIEWS, SPAM_LABELS, VIEWS
from shopstream.scratch import materialize
from shopstream.sinks.files import write_json
from shopstream.sinks.models import ModelStore
from shopstream.sources.datasets import read_dataset


def train_spam_model(spark: SparkSession, labels: str, model: str) -> None:
    """Train a spam classifier on moderator labels and save the model."""
    ModelStore(spark, model).save(
        spam_model.train(read_dataset(spark, labels, SPAM_LABELS))
    )


def apply_spam_model(
    spark: SparkSession, reviews: str, model: str, output: str
) -> None:
    """Write every review with the spam score and label that the saved model predicts from its text."""
    labelled = spam_model.label_reviews(
        ModelStore(spark, model).load(), read_dataset(spark, reviews, REVIEWS)
    )
    labelled.write.mode("overwrite").parquet(output)


def assess_spam_model(
    spark: SparkSession, labels: str, report: str, folds: int = spam_model.FOLDS
) -> DataFrame:
    """Cross-validate the spam model: report precision and recall per fold, and return every prediction."""
    predictions = materialize(
        spam_model.cross_validate(read_dataset(spark, labels, SPAM_LABELS), folds)
    )
    write_json(spam_model.fold_accuracy(predictions).write, report, "overwrite")
    return predictions


def train_bot_model(
    spark: SparkSession, views: str, blocked: str, model: str
) -> DataFrame:
    """Train and save a bot model with blocked IPs as positives, and return each training IP's out-of-fold score."""
    examples = bot_model.build_labelled_features(
        read_dataset(spark, views, VIEWS), read_dataset(spark, blocked, IPS)
    )
    ModelStore(spark, model).save(bot_model.train(examples))
    return bot_model.score_held_out(examples)


def apply_bot_model(spark: SparkSession, views: str, model: str) -> DataFrame:
    """Score each IP in new traffic with the saved model."""
    return bot_model.score_traffic(
        ModelStore(spark, model).load(), read_dataset(spark, views, VIEWS)
    )


def cluster_ips(
    spark: SparkSession, views: str, report: str, groups: int = 6
) -> DataFrame:
    """Cluster IPs by view volume and rate, report cluster sizes and centroids, and return the assignments."""
    clustered = clusters.cluster_ips(read_dataset(spark, views, VIEWS), groups)
    write_json(clusters.describe_clusters(clustered).write, report, "overwrite")
    return clustered

"""Bot detection model that finds IPs whose views resemble those of blocked IPs. The address is not a feature."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    when,
)

from shopstream.functions.clock import event_second
from shopstream.functions.fields import KNOWN_DEVICES, parse_item_id
from shopstream.learning import classifiers
from shopstream.operators.events import mark_blocked_ips, filter_non_null_ip
from shopstream.scratch import materialize

FOLDS = 3

FEATURES = (
    "view_count",
    "active_seconds",
    "peak_views",
    "span_seconds",
    "views_per_active_second",
    "seconds_per_view",
    "untimed_share",
    "item_count",
    "views_per_item",
    "main_device_share",
    *(f"{device}_share" for device in KNOWN_DEVICES),
)


def build_view_features(views: DataFrame) -> DataFrame:
    """Compute one row of `FEATURES` per IP. Features that need a timestamp or item are 0 if the IP has none."""
    events = filter_non_null_ip(views)
    per_second = events.groupBy("ip", event_second().alias("second")).agg(
        count("*").alias("views"),
        *(
            count_if(col("device_type") == device).alias(device)
            for device in KNOWN_DEVICES
        ),
    )
    total_views = F.sum("views")
    timestamped_views = when(isnotnull("second"), col("views"))
    span_seconds = F.max("second") - F.min("second") + 1
    activity_features = per_second.groupBy("ip").agg(
        total_views.alias("view_count"),
        count("second").alias("active_seconds"),
        F.max(timestamped_views).alias("peak_views"),
        span_seconds.alias("span_seconds"),
        avg(timestamped_views).alias("views_per_active_second"),
        (span_seconds / total_views).alias("seconds_per_view"),
        (F.sum(when(isnull("second"), col("views"))) / total_views).alias(
            "untimed_share"
        ),
        (greatest(*(F.sum(device) for device in KNOWN_DEVICES)) / total_views).alias(
            "main_device_share"
        ),
        *(
            (F.sum(device) / total_views).alias(f"{device}_share")
            for device in KNOWN_DEVICES
        ),
    )
    per_item = events.groupBy("ip", parse_item_id().alias("item")).count()
    item_features = per_item.groupBy("ip").agg(
        count("item").alias("item_count"), avg("count").alias("views_per_item")
    )
    return activity_features.join(item_features, "ip").fillna(0).select("ip", *FEATURES)


def build_labelled_features(views: DataFrame, blocked_ips: DataFrame) -> DataFrame:
    """Return `build_view_features` with a `label` that marks blocked IPs, materialized for multi-pass training."""
    return materialize(
        mark_blocked_ips(build_view_features(views), blocked_ips).withColumnRenamed(
            "is_blocked", "label"
        )
    )


def train(examples: DataFrame) -> PipelineModel:
    """Train a model on the full output of `build_labelled_features`, for scoring new traffic."""
    return classifiers.fit(_build_pipeline(), examples)


def score_traffic(model: PipelineModel, views: DataFrame) -> DataFrame:
    """Compute each IP's `bot_score` with a trained model."""
    scored = classifiers.score(model, build_view_features(views))
    return scored.select("ip", "view_count", col("score").alias("bot_score"))


def score_held_out(examples: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Compute each IP's out-of-fold `bot_score`, using a model that was not trained on its label.

    A model trained on an unblocked bot would have learned to classify it as benign.
    """
    if examples.select("label").distinct().count() > 1:
        with_folds = examples.withColumn(
            "fold", classifiers.assign_fold("ip", num_folds)
        )
        scored = classifiers.score_out_of_fold(_build_pipeline(), with_folds, num_folds)
    else:
        scored = examples.withColumn("score", col("label").cast("double"))
    return scored.select(
        "ip",
        "view_count",
        col("label").alias("is_blocked"),
        col("score").alias("bot_score"),
    )


def _build_pipeline() -> Pipeline:
    """Build a random forest regression pipeline. With 0/1 labels, its prediction is a probability."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(
        stages=[
            assembler,
            RandomForestRegressor(
                numTrees=20, maxDepth=5, minInstancesPerNode=3, seed=7
            ),
        ]
    )

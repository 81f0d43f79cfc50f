"""Helpers for fitting and applying binary classifiers, including on single-class training data.

Examples have a boolean `label`. Scoring adds `score`, the estimated probability of the positive class.

Use estimators whose models keep no training summary. A summary references the Spark session, which
Spark 4.1 cannot serialize to executors once any query in that session has used `observe`.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64


def fit(pipeline: Pipeline, examples: DataFrame) -> PipelineModel:
    """Train on all examples. If either class is missing, return a constant model that predicts the positive rate."""
    total, positives = examples.agg(count("*"), count_if("label")).first()
    return _fit(pipeline, examples, total, positives)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply the model and return the input with a `score` column."""
    scored = model.transform(df)
    score_col = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else col("prediction")
    )
    return scored.select(*df.columns, score_col.alias("score"))


def assign_fold(key: Column | str, num_folds: int) -> Column:
    """Hash the key to a fold number, so rows with the same key share a fold."""
    return pmod(xxhash64(key), lit(num_folds)).cast("int")


def score_out_of_fold(
    pipeline: Pipeline, examples: DataFrame, num_folds: int
) -> DataFrame:
    """Score each example with a model trained only on examples outside its `fold`.

    The examples are read many times, so materialize them first to avoid expensive recomputation.
    """
    fold_counts = (
        examples.groupBy("fold")
        .agg(count("*").alias("total"), count_if("label").alias("positives"))
        .collect()
    )

    def score_fold(fold: int) -> DataFrame:
        train_counts = [row for row in fold_counts if row.fold != fold]
        total = sum(row.total for row in train_counts)
        positives = sum(row.positives for row in train_counts)
        model = _fit(
            pipeline.copy(), examples.filter(col("fold") != fold), total, positives
        )
        return score(model, examples.filter(col("fold") == fold))

    with ThreadPoolExecutor(num_folds) as pool:
        scored_folds = list(
            pool.map(
                inheritable_thread_target(examples.sparkSession)(score_fold),
                range(num_folds),
            )
        )
    return reduce(DataFrame.unionByName, scored_folds)


def _fit(
    pipeline: Pipeline, examples: DataFrame, total: int, positives: int
) -> PipelineModel:
    if 0 < positives < total:
        return pipeline.fit(examples.withColumn("label", col("label").cast("double")))
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {1 if positives else 0}D AS prediction FROM __THIS__"
            )
        ]
    )

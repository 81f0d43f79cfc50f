"""Spam classifier trained on moderator labels, using naive Bayes on hashed tokens.

Training takes one pass, and feature hashing keeps the model size fixed regardless of vocabulary size.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    transform,
    try_divide,
    when,
)

from shopstream.functions.text import is_blank, normalized
from shopstream.learning import classifiers
from shopstream.operators.spam import spam_label
from shopstream.scratch import materialize

SPAM_THRESHOLD = 0.5
FOLDS = 5

_NUM_FEATURES = 1 << 17

# Lower than the default of 1, because most hashed features never occur and would dilute those that do.
_SMOOTHING = 0.2


def train(labels: DataFrame) -> PipelineModel:
    """Train a model on all review texts that have a non-null label."""
    return classifiers.fit(
        _build_pipeline(),
        _to_training_examples(labels).select(
            _tokenize("review_text").alias("terms"), "label"
        ),
    )


def label_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add `spam_score` and `spam_label` to the reviews. Blank text is labelled ham, with score 0."""
    scored = classifiers.score(
        model, reviews.withColumn("terms", _tokenize("review_text"))
    )
    score = when(is_blank("review_text"), 0.0).otherwise(col("score"))
    labelled = scored.select(*reviews.columns, score.alias("spam_score"))
    return labelled.withColumn(
        "spam_label", spam_label(col("spam_score") >= SPAM_THRESHOLD)
    )


def distinct_texts(labelled_reviews: DataFrame) -> DataFrame:
    """Return each distinct non-blank review text with its review count, score and label."""
    text_counts = (
        labelled_reviews.filter(~is_blank("review_text"))
        .groupBy("review_text", "spam_score", "spam_label")
        .count()
    )
    return text_counts.select(
        "review_text", col("count").alias("review_count"), "spam_score", "spam_label"
    )


def cross_validate(labels: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Return an out-of-fold prediction for each row with a non-null label, using title and text features.

    Duplicate texts share a fold to prevent leakage: recognising a duplicate says nothing about unseen spam.
    """
    fold = classifiers.assign_fold(
        coalesce(normalized("review_text"), lit("")), num_folds
    )
    title_terms = transform(
        _tokenize("review_title"), lambda token: concat(lit("title:"), token)
    )
    terms = concat(_tokenize("review_text"), title_terms)
    examples = _to_training_examples(labels).select(
        "label_id", "label", fold.alias("fold"), terms.alias("terms")
    )
    return classifiers.score_out_of_fold(
        _build_pipeline(), materialize(examples), num_folds
    ).select(
        "label_id",
        col("label").alias("is_spam"),
        "fold",
        col("score").alias("spam_score"),
        (col("score") >= SPAM_THRESHOLD).alias("predicted_spam"),
    )


def fold_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute spam precision and recall per fold from the output of `cross_validate`."""
    true_positives = count_if(col("is_spam") & col("predicted_spam"))
    return predictions.groupBy("fold").agg(
        count("*").alias("verdict_count"),
        try_divide(true_positives, count_if("predicted_spam")).alias("spam_precision"),
        try_divide(true_positives, count_if("is_spam")).alias("spam_recall"),
    )


def _build_pipeline() -> Pipeline:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=_SMOOTHING)])


def _to_training_examples(labels: DataFrame) -> DataFrame:
    return labels.dropna(subset="is_spam").withColumnRenamed("is_spam", "label")


def _tokenize(text_col: str) -> Column:
    """Split text into lowercase Unicode words, treating each digit and "@" as a separate token."""
    return regexp_extract_all(
        coalesce(lower(text_col), lit("")), lit(r"\p{L}++|[\d@]"), 0
    )

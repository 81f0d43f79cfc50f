"""Evaluate the models on held-out data. The review texts and attack traffic built here are synthetic."""

import random

import numpy as np
import pandas as pd
import pytest

from shopstream.jobs import models as jobs
from shopstream.learning import anomalies, bot_model, clusters, spam_model
from shopstream.plans import models
from shopstream.schemas import IPS, ITEMS, REVIEWS, SPAM_LABELS, VIEWS
from shopstream.sources.shop import Shop
from tests.tables import (
    DAY,
    HOUR,
    at,
    add_parquet_file,
    make_df,
    review,
    collect_sorted_rows,
    view,
)


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_spam_predictions_match_moderator_labels_and_flag_advertising(
    spark, medium_shop
):
    predictions = (
        models.learn_spam_labels(spark, medium_shop).toPandas().set_index("review_text")
    )
    texts = pd.read_parquet(f"{medium_shop}/item_reviews.parquet").review_text.dropna()
    assert (
        predictions.review_count.to_dict()
        == texts[texts.str.strip(" ") != ""].value_counts().to_dict()
    )

    is_spam = predictions.spam_label == "spam"
    assert predictions.spam_score.between(0, 1).all()
    assert is_spam.equals(predictions.spam_score >= 0.5)
    assert 0.05 <= is_spam.mean() <= 0.3
    assert (
        is_spam[predictions.index.str.contains("buy now|click here", case=False)].mean()
        >= 0.9
    )

    labels = pd.read_parquet(f"{medium_shop}/moderated_reviews.parquet").dropna(
        subset="is_spam"
    )
    spam_vote_share = (
        labels[labels.review_text.isin(predictions.index)]
        .groupby("review_text")
        .is_spam.mean()
    )
    majority_labels = spam_vote_share[spam_vote_share != 0.5] > 0.5
    assert (is_spam[majority_labels.index] == majority_labels).mean() >= 0.9


def predict_with_saved_model(spark, work_dir, training_examples, texts):
    model_path = str(work_dir / "model")
    output_path = str(work_dir / "labelled")
    rows = [
        (label_id, None, text, is_spam)
        for label_id, (text, is_spam) in enumerate(training_examples)
    ]
    jobs.train_spam_model(
        spark, add_parquet_file(work_dir / "verdicts", rows, SPAM_LABELS), model_path
    )
    reviews = [review("a", text, seconds) for seconds, text in enumerate(texts)]
    jobs.apply_spam_model(
        spark,
        add_parquet_file(work_dir / "reviews", reviews, REVIEWS),
        model_path,
        output_path,
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            spark.read.parquet(output_path).select(
                "arrived_at", "spam_score", "spam_label"
            )
        )
    ]


def test_spam_model_ignores_case_and_surrounding_spaces_and_labels_blank_text_as_ham(
    spark, tmp_path
):
    training_examples = [
        ("win cash", True),
        ("win coins", True),
        ("good lamp", False),
        (None, False),
        ("good lamp", None),
    ]
    spam_pred, uppercase_pred, ham_pred, *blank_preds = predict_with_saved_model(
        spark,
        tmp_path,
        training_examples,
        ["win a prize", "  WIN A PRIZE ", "a good lamp", None, "  "],
    )
    assert spam_pred == uppercase_pred
    assert (spam_pred[1], ham_pred[1]) == ("spam", "ham")
    assert blank_preds == [(0.0, "ham")] * 2


@pytest.mark.parametrize(
    ("verdict", "expected"),
    [(True, (1.0, "spam")), (False, (0.0, "ham")), (None, (0.0, "ham"))],
)
def test_spam_score_falls_back_to_prior_when_a_class_is_missing(
    spark, tmp_path, verdict, expected
):
    assert predict_with_saved_model(
        spark, tmp_path, [("text", verdict)], ["anything"]
    ) == [expected]


def test_cross_validation_assigns_duplicates_to_same_fold_and_reports_fold_metrics(
    spark, medium_shop, tmp_path
):
    labels_path = Shop(spark, medium_shop).location("moderated_reviews")
    predictions = jobs.assess_spam_model(spark, labels_path, str(tmp_path)).toPandas()
    labels = pd.read_parquet(labels_path).dropna(subset="is_spam")
    assert sorted(predictions.label_id) == sorted(labels.label_id)

    normalized_texts = predictions.label_id.map(
        labels.set_index("label_id").review_text.fillna("").str.strip(" ").str.lower()
    )
    assert (predictions.fold.groupby(normalized_texts).nunique() == 1).all()
    assert predictions.fold.value_counts(normalize=True).between(0.1, 0.3).all()

    true_positives = predictions.is_spam & predictions.predicted_spam
    assert true_positives.sum() / predictions.predicted_spam.sum() >= 0.9
    assert true_positives.sum() / predictions.is_spam.sum() >= 0.85
    report = spark.read.json(str(tmp_path)).toPandas().set_index("fold").sort_index()
    recall = (
        true_positives.groupby(predictions.fold).sum()
        / predictions.is_spam.groupby(predictions.fold).sum()
    )
    assert report.spam_recall.tolist() == pytest.approx(recall.tolist())


def test_cross_validation_accuracy_is_near_chance_on_random_labels(spark):
    rng = random.Random(1)
    labels_by_text = {
        "".join(rng.choices("abcdefgh", k=12)): rng.random() < 0.5 for _ in range(300)
    }
    rows = [
        (label_id, None, text, is_spam)
        for label_id, (text, is_spam) in enumerate([*labels_by_text.items()] * 3)
    ]
    predictions = spam_model.cross_validate(
        make_df(spark, rows, SPAM_LABELS)
    ).toPandas()
    assert (predictions.is_spam == predictions.predicted_spam).mean() < 0.62


def test_bot_model_ranks_blocked_ips_higher_on_held_out_and_new_data(
    spark, medium_shop, small_shop, tmp_path
):
    train_shop = Shop(spark, medium_shop)
    test_shop = Shop(spark, small_shop)
    input_paths = train_shop.location("item_views"), train_shop.location("blocked_ips")
    held_out_scores = jobs.train_bot_model(
        spark, *input_paths, str(tmp_path)
    ).toPandas()
    views = pd.read_parquet(train_shop.location("item_views"))
    assert (
        held_out_scores.set_index("ip").view_count.to_dict()
        == views.ip.value_counts().to_dict()
    )
    assert held_out_scores.bot_score.between(0, 1).all()
    assert (
        compute_roc_auc(held_out_scores.bot_score, held_out_scores.is_blocked) >= 0.75
    )

    test_scores = jobs.apply_bot_model(
        spark, test_shop.location("item_views"), str(tmp_path)
    ).toPandas()
    is_blocked = test_scores.ip.isin(
        pd.read_parquet(test_shop.location("blocked_ips")).ip
    )
    assert compute_roc_auc(test_scores.bot_score, is_blocked) >= 0.7


@pytest.mark.parametrize(("blocked", "score"), [([], 0.0), ([("a",)], 1.0)])
def test_bot_score_equals_label_for_single_class_data(spark, blocked, score):
    views_df = make_df(spark, [(None, None, None, "a", at(0))], VIEWS)
    features_df = bot_model.build_labelled_features(
        views_df, make_df(spark, blocked, IPS)
    )
    assert collect_sorted_rows(bot_model.score_held_out(features_df)) == [
        ("a", 1, bool(blocked), score)
    ]


def test_held_out_bot_score_has_no_label_leakage(spark):
    views = [view(f"ip {i}", second) for i in range(30) for second in range(i + 1)]
    features_df = bot_model.build_labelled_features(
        make_df(spark, views, VIEWS), make_df(spark, [("ip 29",)], IPS)
    )
    assert ("ip 29", 30, True, 0.0) in collect_sorted_rows(
        bot_model.score_held_out(features_df)
    )


@pytest.mark.parametrize("shop", ["small_shop", "medium_shop"])
def test_clustering_has_low_within_cluster_variance_and_writes_report(
    spark, request, shop, tmp_path
):
    views_path = Shop(spark, request.getfixturevalue(shop)).location("item_views")
    assignments = jobs.cluster_ips(spark, views_path, str(tmp_path)).toPandas()
    points = np.log(assignments[list(clusters.FEATURES)])
    centroids = points.groupby(assignments.cluster_id).mean()
    assigned_sq_dist = (
        (points.to_numpy() - centroids.loc[assignments.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert assignments.cluster_id.between(0, 5).all()
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.99
    assert (
        assigned_sq_dist.sum()
        <= 0.25 * ((points - points.mean()) ** 2).to_numpy().sum()
    )

    report = (
        spark.read.json(str(tmp_path)).toPandas().set_index("cluster_id").sort_index()
    )
    assert report.ip_count.to_dict() == assignments.cluster_id.value_counts().to_dict()
    assert report.mean_log_peak_views.tolist() == pytest.approx(
        centroids.peak_views.tolist()
    )


def test_ips_with_identical_features_share_cluster(spark):
    actual_df = clusters.cluster_ips(
        make_df(spark, [view("a"), view("b", 5), view(None)], VIEWS)
    )
    assert collect_sorted_rows(actual_df) == [("a", 1, 1, 1, 0), ("b", 1, 1, 1, 0)]


def test_flags_only_unique_visitor_spikes_above_item_seasonal_baseline(spark):
    rng = random.Random(4)

    def generate_views(item_id, day, hour, count, ip=None):
        start = day * DAY + hour * HOUR
        return [
            view(ip or f"ip {rng.random()}", start + rng.randrange(HOUR), item_id)
            for _ in range(count)
        ]

    views = []
    for day in range(10):
        for hour in range(24):
            for item_id in "12345":
                views += generate_views(
                    item_id, day, hour, rng.randint(2, 8) * (4 if day == 7 else 1)
                )
        views += generate_views("1", day, 20, 80)
    views += (
        generate_views("1", 4, 3, 80)
        + generate_views("2", 5, 20, 60)
        + generate_views("3", 5, 9, 500, ip="one bot")
    )
    views += generate_views("99", 2, 2, 200) + [(None, None, None, "a", at(0))]
    items_df = make_df(spark, [(i, "lamp", None, "7 ") for i in range(1, 6)], ITEMS)
    actual_df = anomalies.traffic_anomalies(
        make_df(spark, views, VIEWS), items_df
    ).select("item_id", "category", "hour_start")
    assert collect_sorted_rows(actual_df) == [
        (1, "7", at(4 * DAY + 3 * HOUR)),
        (2, "7", at(5 * DAY + 20 * HOUR)),
    ]

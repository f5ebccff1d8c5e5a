import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leeway.operators import metrics
from leeway.session import create_small_dataframe
from tests.support import NAN, assert_same_rows

CONFUSION_COUNTS_SCHEMA = (
    "model_version string, tp bigint, fp bigint, fn bigint, tn bigint"
)
SCORE_SCHEMA = "name string, label int, probability double"


def test_classification_metrics_match_known_values(spark):
    counts = [
        ("rare", 74, 3, 24, 56861),
        ("weak", 271, 111, 787, 7874),
        ("all negative", 0, 0, 0, 12),
        ("none", 0, 0, 0, 0),
    ]
    metrics_df = metrics.add_classification_metrics(
        create_small_dataframe(spark, counts, CONFUSION_COUNTS_SCHEMA)
    )
    expected = [
        ("rare", 0.9610, 0.7551, 0.8457, 0.9227),
        ("weak", 0.7094, 0.2561, 0.3764, 0.6612),
        ("all negative", 0.0, 0.0, 0.0, 1.0),
        ("none", 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        metrics_df.select(
            "model_version", "precision", "recall", "positive_f1", "macro_f1"
        ),
        expected,
        5e-5,
    )


def test_binary_metrics_ignore_null_and_non_binary_labels(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1), (0, 1), (-1, 1), (None, 0), (1, None), (0, 2)],
        "label int, predicted_label int",
    )
    assert metrics.compute_binary_metrics(df, []).select(
        "tp", "fp", "fn", "tn"
    ).first() == (1, 1, 0, 0)


def test_classification_report_lists_only_observed_classes(spark):
    report_df = metrics.build_classification_report(
        create_small_dataframe(spark, [("v", 0, 0, 0, 4)], CONFUSION_COUNTS_SCHEMA), []
    )
    perfect_scores = [
        (name, 1.0, 1.0, 1.0, 4) for name in ("0", "macro avg", "weighted avg")
    ]
    assert_same_rows(report_df, [*perfect_scores, ("accuracy", None, None, 1.0, 4)])


def test_ranking_metrics_match_known_values(spark):
    rows = [
        ("mixed", *pair)
        for pair in [
            (0, 0.1),
            (0, 0.4),
            (1, 0.35),
            (1, 0.8),
            (1, NAN),
            (-1, 0.9),
            (0, None),
        ]
    ]
    rows += [
        ("tied", 0, 0.0),
        ("tied", 1, -0.0),
        ("no positives", 0, 0.3),
        (None, 1, 0.3),
    ]
    expected = [
        ("mixed", 2, 2, 4, 0.75, 5 / 6),
        ("tied", 1, 1, 1, 0.5, 0.5),
        ("no positives", 0, 1, 1, None, None),
        (None, 1, 0, 1, None, 1.0),
    ]
    assert_same_rows(
        metrics.compute_ranking_metrics(
            create_small_dataframe(spark, rows, SCORE_SCHEMA), ["name"]
        ),
        expected,
    )


def test_ranking_metrics_match_pairwise_reference(spark, as_if_large):
    rng = random.Random(5)
    rows = [
        ("a", int(rng.random() < score), round(score, 2))
        for score in (rng.random() ** 3 for _ in range(600))
    ]
    positives, negatives = (
        [score for _, label, score in rows if label == target_label]
        for target_label in (1, 0)
    )
    expected_auc = (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )
    precisions = [
        sum(q >= p for q in positives) / sum(q >= p for q in positives + negatives)
        for p in positives
    ]
    metrics_df = metrics.compute_ranking_metrics(
        create_small_dataframe(spark, rows, SCORE_SCHEMA), ["name"]
    )
    assert_same_rows(
        metrics_df.select("roc_auc", "average_precision"),
        [(expected_auc, sum(precisions) / len(positives))],
    )


def test_batch_model_version_comes_from_earliest_event(spark):
    event_times = [
        "unknown",
        None,
        "2025-01-01T08:00:00Z",
        "2025-01-01T09:30:00+02:00",
        "2025-01-01T01:00:00",
    ] * 2
    rows = [
        (1, f"event {i}", event_time, f"v{i}", None, 0)
        for i, event_time in enumerate(event_times)
    ]
    schema = "batch_id int, event_id string, event_time string, model_version string, true_label int, predicted_label int"
    metrics_df = metrics.compute_batch_performance(
        create_small_dataframe(spark, rows, schema), ["batch_id"]
    )
    assert_same_rows(metrics_df, [(1, 10, "v3", 0, None, None, None)])


def test_champion_tie_is_broken_by_preference_order(spark):
    metrics_df = metrics.add_classification_metrics(
        create_small_dataframe(
            spark,
            [("c", 5, 1, 1, 9), ("b", 5, 0, 2, 9), ("a", 1, 9, 5, 1)],
            CONFUSION_COUNTS_SCHEMA,
        )
    )
    flagged_df = metrics.flag_champion(metrics_df, col("model_version")).select(
        "model_version", "is_champion"
    )
    assert_same_rows(flagged_df, [("a", False), ("b", True), ("c", False)])


def test_candidate_within_f1_tolerance_is_promoted(spark):
    counts = [
        ("old", 80, 20, 20, 0),
        ("slightly worse", 76, 24, 24, 0),
        ("worse", 74, 26, 26, 0),
    ]
    comparison_df = metrics.compare_models(
        metrics.add_classification_metrics(
            create_small_dataframe(spark, counts, CONFUSION_COUNTS_SCHEMA)
        ),
        "old",
    )
    expected = [
        ("slightly worse", 0.8, 0.76, -0.04, "SUCCESS", "PROMOTED_TO_PRODUCTION"),
        ("worse", 0.8, 0.74, -0.06, "REJECTED", "REJECTED"),
    ]
    assert_same_rows(metrics.decide_promotions(comparison_df), expected)
    assert comparison_df.filter("model_version = 'worse'").agg(
        F.sum("gain_pct")
    ).first()[0] == pytest.approx(-7.5)

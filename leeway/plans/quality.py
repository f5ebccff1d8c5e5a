"""Queries that evaluate the predictions logged during model serving."""

from pyspark.sql import DataFrame, SparkSession

from leeway.functions.columns import version_or_unknown
from leeway.operators import metrics
from leeway.operators.reshape import tagged_union
from leeway.plans.inputs import BY_BATCH
from leeway.sources.tables import load
from leeway.spec import BANK, CARD

_BY_MODEL = ["dataset", "model_version"]


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and accuracy for each served model version."""
    model_metrics = metrics.compute_binary_metrics(
        _load_all_predictions(spark, data_dir), _BY_MODEL, "true_label"
    )
    return model_metrics.filter("judged_count > 0").drop("judged_count")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-class classification report for each served card model version."""
    counts = metrics.compute_binary_metrics(
        _load_predictions(spark, data_dir, "card_lake"), ["model_version"], "true_label"
    )
    return metrics.build_classification_report(counts, ["model_version"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each served model version."""
    return _compute_model_ranking_metrics(spark, data_dir).select(
        *_BY_MODEL, "positives", "negatives", "roc_auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the step-wise area under the precision-recall curve for each served model version."""
    return _compute_model_ranking_metrics(spark, data_dir).select(
        *_BY_MODEL, "positives", "thresholds", "average_precision"
    )


def batch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch F1 and accuracy for the served card model."""
    return metrics.compute_batch_performance(
        load(spark, data_dir, "card_lake"), BY_BATCH
    )


def _load_predictions(spark: SparkSession, data_dir: str, lake: str) -> DataFrame:
    version = version_or_unknown().alias("model_version")
    return load(spark, data_dir, lake).select(
        version, "true_label", "predicted_label", "predicted_probability"
    )


def _load_all_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    lakes = {CARD.dataset: "card_lake", BANK.dataset: "bank_lake"}
    return tagged_union(
        {
            dataset: _load_predictions(spark, data_dir, lake)
            for dataset, lake in lakes.items()
        },
        "dataset",
    )


def _compute_model_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_ranking_metrics(
        _load_all_predictions(spark, data_dir),
        _BY_MODEL,
        "true_label",
        "predicted_probability",
    )

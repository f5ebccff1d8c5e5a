"""Initial training of a dataset's model: split, fit, evaluate, save, verify and register."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_position, col, lit

from leeway.errors import MissingInputError, ModelError
from leeway.functions.times import utc_now
from leeway.jobs.baseline import store_mixed_profile
from leeway.jobs.release import (
    holdout_metrics,
    next_version,
    release,
    save_artifact,
    score_holdout,
)
from leeway.models.trained import (
    MAX_TREE_DEPTH,
    NUM_TREES,
    TrainedModel,
    fit_boosted,
    fit_forest,
)
from leeway.operators.labelled import (
    class_balance,
    binary_label_expr,
    select_valid_training_rows,
)
from leeway.operators.metrics import build_classification_report, flag_champion
from leeway.operators.sampling import train_test_split
from leeway.session import run_concurrently
from leeway.sources import storage
from leeway.sources.deployment import Deployment
from leeway.sources.training import read_training_table
from leeway.spec import BANK, CARD, FeatureSpec


def train_numeric_model(
    spark: SparkSession,
    source: str,
    deployment: Deployment,
    spec: FeatureSpec = CARD,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Fit a class-balanced random forest and a boosted model, and release the one with the higher holdout F1.

    Returns both models' metrics. Ties go to the random forest.
    """
    source_df = read_training_table(spark, source, spec)
    train_df, test_df = train_test_split(
        select_valid_training_rows(source_df, spec), "label", spec.key
    )
    fit_tasks = [
        partial(fit_forest, train_df, spec, MAX_TREE_DEPTH, trees=trees),
        partial(fit_boosted, train_df, spec, trees=trees),
    ]
    return _release_best_model(
        run_concurrently(spark, fit_tasks), source_df, train_df, test_df, deployment
    )


def train_mixed_model(
    spark: SparkSession,
    source: str,
    deployment: Deployment,
    spec: FeatureSpec = BANK,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Profile the training split, fit encoders and an unweighted random forest on it, and release them as one model."""
    source_df = read_training_table(spark, source, spec)
    train_df, test_df = train_test_split(
        select_valid_training_rows(source_df, spec), "label", spec.key
    )
    forest, _ = run_concurrently(
        spark,
        [
            partial(
                fit_forest,
                train_df,
                spec,
                depth=12,
                balanced=False,
                min_split_rows=5,
                trees=trees,
            ),
            partial(store_mixed_profile, train_df, spec, deployment),
        ],
    )
    return _release_best_model(
        [forest],
        source_df,
        train_df,
        test_df,
        deployment,
        version_suffix="_bank" if spec is BANK else "",
    )


def _release_best_model(
    candidates: list[TrainedModel],
    source_df: DataFrame,
    train_df: DataFrame,
    test_df: DataFrame,
    deployment: Deployment,
    version_suffix: str = "",
) -> DataFrame:
    spark = source_df.sparkSession
    spec = candidates[0].spec
    report_path = deployment.report(f"training-{spec.dataset}")
    models = {model.model_type: model for model in candidates}
    scored_df = score_holdout(test_df, models, spec.key)
    ranked_df = flag_champion(
        holdout_metrics(scored_df),
        array_position(lit(list(models)), col("model_version")),
    )
    column_renames = {
        "model_version": "model_type",
        "judged_count": "test_rows",
        "positives": "test_positives",
    }
    summary_df = ranked_df.withColumnsRenamed(column_renames).withColumn(
        "train_rows", lit(train_df.count()).cast("bigint")
    )
    metrics_df = storage.replace_table(summary_df, f"{report_path}/metrics")
    champion = metrics_df.filter("is_champion").first()
    if champion is None:
        raise MissingInputError(f"too few usable {spec.dataset} rows to hold any out")
    artifact_path, *_ = run_concurrently(
        spark,
        [
            partial(save_artifact, models[champion.model_type], deployment),
            partial(
                storage.replace_table,
                class_balance(source_df, binary_label_expr(spec)),
                f"{report_path}/class_balance",
            ),
            partial(
                storage.replace_table,
                build_classification_report(metrics_df, ["model_type"]),
                f"{report_path}/classes",
            ),
        ],
    )
    _verify_saved_model(
        artifact_path,
        spec,
        test_df,
        scored_df.filter(col("model_version") == champion.model_type),
    )
    release(
        spark,
        deployment,
        spec,
        _build_registry_entry(
            champion,
            next_version(spark, deployment, spec) + version_suffix,
            artifact_path,
        ),
    )
    return metrics_df


def _verify_saved_model(
    artifact_path: str, spec: FeatureSpec, test_df: DataFrame, scored_df: DataFrame
) -> None:
    """Check before release that the saved model reproduces every holdout score, since serving uses the saved copy."""
    rescored_df = TrainedModel.load(test_df.sparkSession, spec, artifact_path).score(
        test_df, "reloaded"
    )
    if (
        mismatch_count := rescored_df.join(scored_df, spec.key)
        .filter("NOT reloaded <=> probability")
        .count()
    ):
        raise ModelError(
            f"the model saved at {artifact_path} scores {mismatch_count} held-out rows differently"
        )


def _build_registry_entry(metrics: Row, version: str, artifact_path: str) -> dict:
    passthrough_fields = [
        "model_type",
        "positive_f1",
        "macro_f1",
        "precision",
        "recall",
        "roc_auc",
        "accuracy",
    ]
    return {name: metrics[name] for name in passthrough_fields} | {
        "model_version": version,
        "trained_at": utc_now(),
        "pr_auc": metrics.average_precision,
        "train_samples": metrics.train_rows,
        "test_samples": metrics.test_rows,
        "model_file": artifact_path,
    }

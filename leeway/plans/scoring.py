"""Queries that apply stored models to tables for scoring, SHAP explanations and model comparison."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leeway.jobs import publish, reports
from leeway.models.onnx import score_onnx
from leeway.operators import attribution
from leeway.operators.histograms import compute_numeric_psi
from leeway.operators.labelled import (
    select_valid_labelled_events,
    select_valid_training_rows,
)
from leeway.operators.metrics import flag_champion
from leeway.operators.scoring import evaluate_model_groups, evaluate_models, score
from leeway.operators.stress import apply_scenarios
from leeway.plans.inputs import (
    BANK_VERSION,
    BASELINE_VERSION,
    BY_BATCH,
    RETRAINED_VERSION,
    load_card_baseline,
    catalog,
)
from leeway.scenarios import CARD_EVALUATION_SHIFT, build_card_feature_shifts
from leeway.session import new_scratch_path, create_small_dataframe
from leeway.sources.catalog import ModelCatalog
from leeway.sources.deployment import Deployment
from leeway.sources.tables import load, table_path
from leeway.sources.telemetry import Telemetry
from leeway.spec import BANK, CARD, DEFAULT_POLICY, FeatureSpec


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all transactions with the active card model. Return no rows if no model has been promoted."""
    model_catalog = catalog(spark, data_dir)
    if not (promotions := model_catalog.promotions()):
        return create_small_dataframe(
            spark,
            [],
            "txn_id bigint, model_version string, probability double, predicted_label int",
        )
    version = promotions[-1].version
    scored = score(
        load(spark, data_dir, "card_transactions", spread=True),
        model_catalog.load(version),
    )
    return scored.select(
        CARD.key, lit(version).alias("model_version"), "probability", "predicted_label"
    )


def score_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score complete transactions with the baseline model, publish them, and return the scores and events."""
    traffic = publish.build_unshifted_traffic(
        load(spark, data_dir, "card_transactions", spread=True), CARD
    )
    return _publish(traffic, catalog(spark, data_dir), BASELINE_VERSION).drop(
        "scenario"
    )


def publish_card_rehearsal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each complete transaction under three simulated scenarios: no drift, mild drift and severe drift."""
    stddevs = load_card_baseline(spark, data_dir).deviations
    traffic = publish.simulate_card_traffic(
        load(spark, data_dir, "card_transactions", spread=True), stddevs
    )
    return _publish(traffic, catalog(spark, data_dir), BASELINE_VERSION)


def publish_bank_rehearsal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate natural drift by publishing bank contacts with one job cohort per phase."""
    traffic = publish.simulate_bank_traffic(
        load(spark, data_dir, "bank_contacts", spread=True), "natural"
    )
    return _publish(traffic, catalog(spark, data_dir, BANK), BANK_VERSION)


def score_onnx_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score card events with the retrained ONNX model, which takes a single input tensor."""
    return _score_from_file(spark, data_dir, "card_lake", CARD, RETRAINED_VERSION)


def score_onnx_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bank events with the bank ONNX model, which takes one input per feature."""
    return _score_from_file(spark, data_dir, "bank_lake", BANK, BANK_VERSION)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature SHAP values for the baseline model's fraud probability on each complete transaction."""
    transactions = load(spark, data_dir, "card_transactions", spread=True)
    return attribution.compute_shap_values(
        transactions, catalog(spark, data_dir).load(BASELINE_VERSION), [CARD.key]
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank card features by SHAP importance for the baseline and retrained models."""
    models = catalog(spark, data_dir).load_many([BASELINE_VERSION, RETRAINED_VERSION])
    return attribution.compute_shap_importance(
        load(spark, data_dir, "card_transactions", spread=True), models
    )


def bank_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the bank model's features by SHAP importance, aggregating each categorical feature's one-hot columns."""
    models = catalog(spark, data_dir, BANK).load_many([BANK_VERSION])
    return attribution.compute_shap_importance(
        load(spark, data_dir, "bank_contacts", spread=True), models
    )


def shap_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP importance drift from the baseline per batch and monitored feature, using all complete events."""
    baseline = load_card_baseline(spark, data_dir)
    model = catalog(spark, data_dir).load(BASELINE_VERSION)
    events = load(spark, data_dir, "card_lake", spread=True)
    return attribution.compute_shap_drift(
        events, model, baseline.importance, baseline.monitored, BY_BATCH
    )


def shap_drift_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``shap_drift`` from a sample of at most 50 events per batch."""
    baseline = load_card_baseline(spark, data_dir)
    model = catalog(spark, data_dir).load(BASELINE_VERSION)
    sampled_drift = attribution.compute_sampled_shap_drift(
        load(spark, data_dir, "card_lake"),
        model,
        baseline.importance,
        baseline.monitored,
        BY_BATCH,
        "event_id",
    )
    row_count = col("explained_rows").cast("int")
    return sampled_drift.withColumn("explained_rows", row_count).withColumnRenamed(
        "explained_rows", "sampled_rows"
    )


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all stored card models on the same labelled transactions and flag the one with the highest F1."""
    labelled_rows = select_valid_training_rows(
        load(spark, data_dir, "card_transactions", spread=True), CARD
    )
    ranked = flag_champion(
        evaluate_model_groups(labelled_rows, catalog(spark, data_dir).load_in_groups()),
        col("model_version"),
    )
    f1 = col("positive_f1").alias("f1")
    return ranked.select(
        "model_version",
        "tp",
        "fp",
        "fn",
        "tn",
        "precision",
        "recall",
        f1,
        "is_champion",
    )


def promotion_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored candidate on shifted transactions to decide whether it can replace the baseline model."""
    source_path = table_path(data_dir, "card_transactions")
    deployment = Deployment.scratch(spark, "gate")
    return reports.gate_candidates(
        spark, source_path, catalog(spark, data_dir), BASELINE_VERSION, deployment
    )


def verify_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the retrained model's improvement over the baseline model on shifted transactions."""
    return reports.verify_recovery(
        spark,
        table_path(data_dir, "card_transactions"),
        catalog(spark, data_dir),
        BASELINE_VERSION,
        RETRAINED_VERSION,
        table_path(data_dir, "card_lake"),
        Telemetry.of_fleet(spark, data_dir),
        Deployment.scratch(spark, "recovery"),
    )


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every stored card model on each historical batch."""
    events = select_valid_labelled_events(
        load(spark, data_dir, "card_lake", spread=True), CARD
    )
    metrics = evaluate_model_groups(
        events, catalog(spark, data_dir).load_in_groups(), BY_BATCH
    )
    return metrics.filter(col("judged_count") >= DEFAULT_POLICY.min_values).selectExpr(
        "batch_id",
        "model_version",
        "judged_count",
        "tp + fp AS flagged",
        "positive_f1",
        "accuracy",
    )


def stress_test_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI per monitored feature and the baseline model's F1 for each predefined drift scenario."""
    baseline = load_card_baseline(spark, data_dir)
    shifts = {
        "clean": {},
        **build_card_feature_shifts(baseline.deviations),
        "evaluation": CARD_EVALUATION_SHIFT,
    }
    labelled_rows = select_valid_training_rows(
        load(spark, data_dir, "card_transactions", spread=True), CARD
    )
    scenario_rows = apply_scenarios(labelled_rows, shifts, CARD.key)
    metrics = evaluate_models(
        scenario_rows,
        catalog(spark, data_dir).load_many([BASELINE_VERSION]),
        ["scenario"],
    )
    return (
        create_small_dataframe(
            spark,
            product(shifts, baseline.monitored),
            "scenario string, feature string",
        )
        .join(
            compute_numeric_psi(scenario_rows, baseline.bins, ["scenario"]),
            ["scenario", "feature"],
            "left",
        )
        .join(metrics, "scenario", "left")
        .select(
            "scenario",
            "feature",
            col("judged_count").alias("eval_rows"),
            "psi",
            "positive_f1",
        )
        .fillna(0)
    )


def _publish(traffic: DataFrame, models: ModelCatalog, version: str) -> DataFrame:
    return publish.score_and_publish(
        traffic, models, version, new_scratch_path(traffic.sparkSession, "topic")
    )


def _score_from_file(
    spark: SparkSession, data_dir: str, lake: str, spec: FeatureSpec, version: str
) -> DataFrame:
    model_file = catalog(spark, data_dir, spec).onnx_file(version)
    keys = ["event_id", "batch_id"]
    scored = score_onnx(load(spark, data_dir, lake, spread=True), model_file, spec)
    # Deduplicate after scoring so that only four columns are shuffled.
    return scored.select(*keys, "probability", "predicted_label").dropDuplicates(keys)

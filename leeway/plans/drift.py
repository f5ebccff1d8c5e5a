"""Queries that measure drift between stored events and a baseline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leeway.functions.columns import version_or_unknown
from leeway.functions.times import to_period_index
from leeway.functions.verdicts import psi_band
from leeway.jobs.reports import compare_bank_scenarios
from leeway.jobs.review import detect_table_drift, evaluate_drift_detection
from leeway.operators import histograms, numeric_drift, profiling, reshape
from leeway.operators.categorical_drift import (
    compute_categorical_drift,
    flag_new_categories,
)
from leeway.operators.labelled import assign_cohort
from leeway.plans.inputs import (
    BY_BATCH,
    load_bank_shares,
    load_card_baseline,
    round_p_value,
)
from leeway.scenarios import JOB_COHORTS
from leeway.sources.deployment import Deployment
from leeway.sources.tables import load, require_path, table_path
from leeway.spec import BANK, CARD, DEFAULT_POLICY, KEY_CARD_FEATURES, FeatureSpec
from leeway.streaming.monitor import Watch

# Example of a user-defined feature spec, for a table that has no classifier in this package.
ORDER_LINES = FeatureSpec(
    dataset="order_lines",
    types=dict.fromkeys(["quantity", "price", "discount", "tax"], "double")
    | dict.fromkeys(["flag", "status", "supplier"], "string"),
    columns={
        "l_quantity": "quantity",
        "l_extendedprice": "price",
        "l_discount": "discount",
        "l_tax": "tax",
        "l_returnflag": "flag",
        "l_linestatus": "status",
        "l_suppkey": "supplier",
    },
)


def feature_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot bank events to long format, with one row per feature value."""
    return reshape.unpivot_features(
        load(spark, data_dir, "bank_lake"), BANK, ["event_id", "batch_id"]
    )


def volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each card batch and feature has enough data for drift detection."""
    return reshape.check_min_volume(
        load(spark, data_dir, "card_lake"), CARD.features, BY_BATCH
    )


def batch_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram per card batch and monitored feature using the stored baseline bins."""
    return histograms.compute_histogram(
        load(spark, data_dir, "card_lake"),
        load_card_baseline(spark, data_dir).bins,
        BY_BATCH,
    )


def numeric_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI per card batch and monitored feature against the stored baseline bins."""
    return histograms.compute_numeric_psi(
        load(spark, data_dir, "card_lake"),
        load_card_baseline(spark, data_dir).bins,
        BY_BATCH,
    )


def ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a KS test per card batch and monitored feature against the stored reference sample."""
    baseline = load_card_baseline(spark, data_dir)
    ks_df = numeric_drift.ks_test(
        load(spark, data_dir, "card_lake"),
        baseline.samples,
        baseline.monitored,
        BY_BATCH,
    )
    return ks_df.select(
        "batch_id", "feature", "value_count", "ks_stat", round_p_value("ks_pvalue")
    )


def ks_full_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact KS test on all events for each model version against the full training table."""
    events_df = load(spark, data_dir, "card_lake").withColumn(
        "model_version", version_or_unknown()
    )
    training_df = load(spark, data_dir, "card_transactions")
    ks_df = numeric_drift.ks_test(
        events_df, training_df, KEY_CARD_FEATURES, ["model_version"]
    )
    return ks_df.withColumn("ks_pvalue", round_p_value("ks_pvalue"))


def ks_distance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the KS distance, to within 0.01, per card batch and feature against the full training table."""
    events_df = load(spark, data_dir, "card_lake")
    training_df = load(spark, data_dir, "card_transactions")
    distances_df = numeric_drift.approximate_ks_distance(
        events_df, training_df, CARD.features, BY_BATCH
    )
    return _filter_by_min_values(distances_df).filter("baseline_count > 0")


def numeric_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PSI, KS test results, drift flag and status per stored card batch and monitored feature."""
    baseline = load_card_baseline(spark, data_dir)
    report_df = numeric_drift.numeric_drift(
        load(spark, data_dir, "card_lake"), baseline.bins, baseline.samples, BY_BATCH
    )
    return report_df.withColumn("ks_pvalue", round_p_value("ks_pvalue"))


def bank_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift per bank batch and numeric feature against the full training table."""
    training_df = load(spark, data_dir, "bank_contacts")
    bins = profiling.fit_bins(training_df, BANK.numeric)
    report_df = numeric_drift.numeric_drift(
        load(spark, data_dir, "bank_lake"), bins, training_df, BY_BATCH
    )
    return report_df.select(
        "batch_id",
        "feature",
        "value_count",
        "psi",
        "ks_stat",
        round_p_value("ks_pvalue"),
        "is_drift",
    )


def all_feature_drift_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI and its colour band per card batch and feature, including unmonitored features."""
    bins = profiling.fit_bins(load(spark, data_dir, "card_transactions"), CARD.features)
    psi_df = histograms.compute_numeric_psi(
        load(spark, data_dir, "card_lake"), bins, BY_BATCH
    )
    return _filter_by_min_values(psi_df).withColumn("band", psi_band("psi"))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category counts and proportions per bank batch, flagging categories not seen in the baseline."""
    frequencies_df = profiling.category_frequencies(
        load(spark, data_dir, "bank_lake"), BANK.categorical, BY_BATCH
    )
    return flag_new_categories(
        frequencies_df.drop("sample_size"), load_bank_shares(spark, data_dir), BY_BATCH
    )


def categorical_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed PSI per bank batch and categorical feature."""
    return _compute_bank_batch_drift(spark, data_dir).select(
        "batch_id", "feature", "sample_size", "category_count", "psi"
    )


def chi_square_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square goodness-of-fit test per bank batch against the baseline proportions, with effect size."""
    drift_df = _compute_bank_batch_drift(spark, data_dir)
    return drift_df.select(
        "batch_id",
        "feature",
        "sample_size",
        "chi2",
        "dof",
        round_p_value("p_value"),
        "cramers_v",
    )


def categorical_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift per bank batch and categorical feature, and whether any feature in the batch drifted."""
    return _compute_bank_batch_drift(spark, data_dir).select(
        "batch_id", "feature", "sample_size", *_drift_result_columns(), "any_drift"
    )


def cohort_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect categorical drift in the mild and severe job cohorts, using the normal cohort as the baseline."""
    contacts_df = assign_cohort(
        load(spark, data_dir, "bank_contacts"), "job", JOB_COHORTS
    )
    baseline_df = contacts_df.filter("cohort = 'normal'")
    baseline_shares_df = profiling.category_frequencies(baseline_df, BANK.categorical)
    report_df = compute_categorical_drift(
        contacts_df.filter("cohort != 'normal'"),
        baseline_shares_df,
        BANK.categorical,
        ["cohort"],
    )
    result_df = report_df.withColumn(
        "baseline_size", lit(baseline_df.count()).cast("bigint")
    ).filter("baseline_size > 0")
    return result_df.select(
        "cohort", "feature", "sample_size", "baseline_size", *_drift_result_columns()
    )


def compare_drift_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categorical drift across clean data, a synthetic perturbation and a natural subpopulation."""
    report_df = compare_bank_scenarios(
        spark,
        table_path(data_dir, "bank_contacts"),
        table_path(data_dir, "profile_files"),
    )
    return report_df.select(
        "scenario", "feature", "sample_size", *_drift_result_columns()
    )


def monitor_own_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly drift and alerts for order lines shipped from 1997 on, using earlier lines as the baseline."""
    require_path(spark, path := table_path(data_dir, "lineitem"))
    week_index = to_period_index("l_shipdate", date(1997, 1, 1), days=7)
    drift_df = detect_table_drift(
        spark.read.parquet(path),
        ORDER_LINES,
        week_index,
        Deployment.scratch(spark, "review"),
    )
    return drift_df.withColumn("p_value", round_p_value("p_value"))


def detection_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both monitors against labelled drift episodes: detections, detection delay and false positives."""
    card_config = Watch(CARD, load_card_baseline(spark, data_dir))
    bank_config = Watch(BANK, category_shares=load_bank_shares(spark, data_dir))
    return evaluate_drift_detection(
        load(spark, data_dir, "inference_messages", spread=True),
        [card_config, bank_config],
    )


def _compute_bank_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    events_df = load(spark, data_dir, "bank_lake")
    return compute_categorical_drift(
        events_df, load_bank_shares(spark, data_dir), BANK.categorical, BY_BATCH
    )


def _drift_result_columns() -> list:
    return ["psi", "chi2", round_p_value("p_value"), "cramers_v", "is_drift"]


def _filter_by_min_values(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.filter(col("value_count") >= DEFAULT_POLICY.min_values)

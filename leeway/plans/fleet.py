"""Queries over the logs and model registries of a fleet of monitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leeway.jobs import ingest, reports
from leeway.operators import registry, telemetry
from leeway.plans.inputs import load_card_baseline
from leeway.sources.audit_logs import audit_lines, parse_audit
from leeway.sources.deployment import Deployment
from leeway.sources.tables import load, table_path
from leeway.sources.telemetry import Telemetry
from leeway.spec import KEY_CARD_FEATURES


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics per monitor and write the tables for the six dashboard panels."""
    profiles_path = table_path(data_dir, "profile_files")
    deployment = Deployment.scratch(spark, "dashboard")
    return reports.refresh_dashboard(
        spark, Telemetry.of_fleet(spark, data_dir), profiles_path, deployment
    )


def drift_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model quality metrics and mean PSI for each logged batch."""
    logs = Telemetry.of_fleet(spark, data_dir)
    return reports.report_drift_against_accuracy(
        spark, logs, Deployment.scratch(spark, "report")
    )


def fleet_recovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report F1 degradation under drift and F1 recovery for each monitor and model serving period."""
    return reports.report_fleet_recovery(
        Telemetry.of_fleet(spark, data_dir), Deployment.scratch(spark, "report")
    )


def drift_quality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between F1 and mean PSI for each monitor."""
    return telemetry.correlate_drift_and_quality(
        load(spark, data_dir, "accuracy_log"), load(spark, data_dir, "psi_log")
    )


def drift_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count batches by drift status for each monitor and feature."""
    return telemetry.drift_status_counts(load(spark, data_dir, "psi_log"))


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive alerts from the logged drift flags, one for every third consecutive drifting batch."""
    return telemetry.derive_alerts_from_log(load(spark, data_dir, "psi_log"))


def retrain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a retrain request from the first alert for each monitor and model version."""
    return reports.request_retrains(
        Telemetry.of_fleet(spark, data_dir), Deployment.scratch(spark, "requests")
    )


def psi_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature-by-batch PSI heatmap for each monitor."""
    return telemetry.psi_heatmap(load(spark, data_dir, "psi_log"))


def psi_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's PSI time series, with one column per key card feature."""
    return telemetry.psi_timeseries(load(spark, data_dir, "psi_log"), KEY_CARD_FEATURES)


def latest_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p-values for each monitor's latest batch."""
    return telemetry.latest_pvalues(load(spark, data_dir, "psi_log"))


def f1_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's F1 time series, used to track degradation and recovery."""
    return telemetry.f1_timeline(load(spark, data_dir, "accuracy_log"))


def shap_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline SHAP feature importance with each monitor's latest live importance."""
    baseline = load_card_baseline(spark, data_dir)
    shap_log = load(spark, data_dir, "shap_log")
    monitors = load(spark, data_dir, "accuracy_log")
    return telemetry.shap_comparison(
        shap_log, monitors, baseline.importance, baseline.monitored
    )


def top_shap_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features in each monitor's latest batch by SHAP drift."""
    return telemetry.top_shap_drift(load(spark, data_dir, "shap_log"))


def recent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's last ten alerts and last three retrain outcomes."""
    return telemetry.recent_audit(
        parse_audit(audit_lines(load(spark, data_dir, "text_lines")))
    )


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count batches, evaluated events, alerts and retrains per monitor."""
    return telemetry.run_totals(
        load(spark, data_dir, "accuracy_log"),
        audit_lines(load(spark, data_dir, "text_lines")),
    )


def import_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the three registry entry schemas into one typed table with sequence numbers."""
    entries = load(spark, data_dir, "registry_entries")
    return ingest.import_registry(entries, Deployment.scratch(spark, "registry")).drop(
        "origin"
    )


def register_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge logged promotions into each monitor's registry and return the result."""
    deployment = Deployment.scratch(spark, "registry")
    ingest.import_registry(load(spark, data_dir, "registry_entries"), deployment)
    merged = ingest.register_promotions(
        parse_audit(audit_lines(load(spark, data_dir, "text_lines"))), deployment
    )
    return merged.select(
        *["monitor_id", "seq", "dataset", "model_version", "status"],
        registry.primary_f1_expr().alias("f1"),
        col("origin").isNotNull().alias("is_new"),
    )


def current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registered model for each monitor and dataset."""
    return registry.get_latest_models(
        registry.parse_entries(load(spark, data_dir, "registry_entries"))
    )


def registry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every registered model with its status, quality metrics and training reason."""
    entries = load(spark, data_dir, "registry_entries")
    return registry.registry_report(
        registry.add_sequence_numbers(registry.parse_entries(entries), like=entries)
    )

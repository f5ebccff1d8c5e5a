"""Queries over the logs of multiple monitors, used for dashboard panels and report tables.

Metric logs are append-only. Replaying a batch appends duplicate records, and the one with the highest ``line_id`` is
the latest. Logs can be heavily skewed towards one monitor, so records are pre-aggregated before grouping by monitor
alone.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    desc_nulls_last,
    explode,
    lit,
    max_by,
    row_number,
    stddev_pop,
    struct,
    trim,
    try_divide,
    when,
)

from leeway.functions.columns import collection_literal, zero_if_negligible, number
from leeway.functions.verdicts import drift_status, psi_band
from leeway.operators.alerts import sustained_alerts
from leeway.operators.joins import salted_join
from leeway.operators.ordering import add_row_numbers, assign_ranges_by_sort_key
from leeway.operators.registry import get_latest_models
from leeway.operators.reshape import union_all
from leeway.spec import CARD, DEFAULT_POLICY, DriftPolicy

BATCH_KEYS = ["monitor_id", "batch_id"]
SERIES_KEYS = ["monitor_id", "feature"]

# Maximum number of recent audit records to show per monitor, by kind.
RECENT_RECORD_LIMITS = {"alert": 10, "retrain": 3}


def get_latest_records(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest full record per key, preserving nulls. ``times_logged`` counts each key's records."""
    latest_exprs = [
        max_by(name, "line_id").alias(name)
        for name in log_df.columns
        if name not in (*keys, "times_logged")
    ]
    times_logged = (
        F.sum("times_logged") if "times_logged" in log_df.columns else count("*")
    )
    return log_df.groupBy(*keys).agg(*latest_exprs, times_logged.alias("times_logged"))


def newest_batch(log_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the latest record per feature in each monitor's latest batch.

    Aggregating first limits each window partition to one row per feature.
    """
    return (
        log_df.groupBy(*SERIES_KEYS)
        .agg(F.max(struct("batch_id", "line_id", *value_cols)).alias("line"))
        .withColumn(
            "newest", F.max("line.batch_id").over(Window.partitionBy("monitor_id"))
        )
        .filter("line.batch_id = newest")
        .select(*SERIES_KEYS, "line.batch_id", *[f"line.{name}" for name in value_cols])
    )


def derive_alerts_from_log(
    psi_log: DataFrame, policy: DriftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Derive sustained drift alerts from the PSI log, ignoring truncated records with a null ``is_drift``."""
    drift_df = get_latest_records(
        psi_log.filter("is_drift IS NOT NULL"), [*SERIES_KEYS, "batch_id"]
    )
    alerts_df = sustained_alerts(drift_df, SERIES_KEYS, policy, like=psi_log)
    return alerts_df.select(
        *SERIES_KEYS, "batch_id", "run_length", "psi", "ks_pvalue", "window_end"
    )


def add_serving_version(alerts_df: DataFrame, accuracy_log: DataFrame) -> DataFrame:
    """Add the ``model_version`` recorded in the accuracy log for each alert's batch."""
    return alerts_df.join(
        get_latest_records(accuracy_log, BATCH_KEYS).select(
            *BATCH_KEYS, "model_version"
        ),
        BATCH_KEYS,
        "left",
    )


def drift_status_counts(
    psi_log: DataFrame, policy: DriftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count stable, moderate, critical and unreadable batches per monitor and feature."""
    is_unreadable = number("psi").isNull() | number("ks_pvalue").isNull()
    status_expr = when(is_unreadable, "UNREADABLE").otherwise(
        drift_status("psi", "ks_pvalue", policy)
    )
    statuses = {
        "stable": "STABLE",
        "moderate": "MODERATE",
        "critical": "CRITICAL DRIFT",
        "unreadable": "UNREADABLE",
    }
    return (
        get_latest_records(psi_log, [*SERIES_KEYS, "batch_id"])
        .groupBy(*SERIES_KEYS)
        .agg(
            *[
                count_if(status_expr == status).alias(f"{name}_count")
                for name, status in statuses.items()
            ]
        )
    )


def psi_heatmap(psi_log: DataFrame, policy: DriftPolicy = DEFAULT_POLICY) -> DataFrame:
    """Build a dense feature-by-batch grid per monitor, with ``mean_psi`` (0 if missing) and its colour ``band``."""
    psi_df = psi_log.dropna(subset=["psi"]).select(*SERIES_KEYS, "batch_id", "psi")
    grid_df = salted_join(
        psi_df.select(BATCH_KEYS).distinct(),
        psi_df.select(SERIES_KEYS).distinct(),
        ["monitor_id"],
        ["batch_id"],
    )
    return (
        union_all([psi_df, grid_df])
        .groupBy(*SERIES_KEYS, "batch_id")
        .agg(coalesce(avg("psi"), lit(0.0)).alias("mean_psi"))
        .withColumn("band", psi_band("mean_psi", policy))
    )


def psi_timeseries(psi_log: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pivot mean PSI to one row per monitor and batch and one column per feature, filling missing values with 0."""
    mean_psi_exprs = [
        coalesce(avg(when(col("feature") == feature, col("psi"))), lit(0.0)).alias(
            feature
        )
        for feature in features
    ]
    return psi_log.dropna(subset=["psi"]).groupBy(*BATCH_KEYS).agg(*mean_psi_exprs)


def latest_pvalues(
    psi_log: DataFrame, policy: DriftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the KS p-value and a significance flag per feature in each monitor's latest batch."""
    latest_df = newest_batch(
        psi_log.withColumn("ks_pvalue", number("ks_pvalue")), ["ks_pvalue"]
    )
    return latest_df.withColumn("is_significant", col("ks_pvalue") < policy.alpha)


def f1_timeline(accuracy_log: DataFrame) -> DataFrame:
    """Build each monitor's F1 time series, with one point per accuracy record, numbered in batch order."""
    order_cols = ["batch_id", "line_id"]
    value_cols = ["model_version", "positive_f1", "macro_f1"]
    f1_df = accuracy_log.withColumnRenamed("fraud_f1", "positive_f1").select(
        "monitor_id", *order_cols, *value_cols
    )
    numbered_df = add_row_numbers(
        assign_ranges_by_sort_key(f1_df, ["monitor_id", *order_cols]),
        ["monitor_id"],
        order_cols,
        "point_no",
    )
    return numbered_df.select("monitor_id", "point_no", "batch_id", *value_cols)


def shap_comparison(
    shap_log: DataFrame,
    monitors: DataFrame,
    importance: Mapping[str, float],
    monitored: Sequence[str],
) -> DataFrame:
    """Compare baseline SHAP importance with the latest live values.

    Monitors with no SHAP records get one row per monitored feature, with ``live_shap`` set to 0.
    """
    missing_shap_df = (
        monitors.select("monitor_id")
        .distinct()
        .join(shap_log.select("monitor_id").distinct(), "monitor_id", "left_anti")
        .withColumn(
            "feature", explode(collection_literal(list(monitored), "array<string>"))
        )
    )
    baseline_shap = collection_literal(dict(importance), "map<string, double>")[
        col("feature")
    ]
    return union_all([newest_batch(shap_log, ["batch_shap"]), missing_shap_df]).select(
        *SERIES_KEYS,
        "batch_id",
        coalesce(baseline_shap, lit(0.0)).alias("baseline_shap"),
        coalesce(number("batch_shap"), lit(0.0)).alias("live_shap"),
    )


def top_shap_drift(shap_log: DataFrame) -> DataFrame:
    """Rank the features in each monitor's latest batch by descending attribution drift, adding ``drift_rank``."""
    metric_cols = ["baseline_shap", "batch_shap", "drift_ratio"]
    rank_window = Window.partitionBy("monitor_id").orderBy(
        desc_nulls_last("drift_ratio"), "feature"
    )
    latest_df = newest_batch(shap_log, metric_cols).withColumns(
        {name: number(name) for name in metric_cols}
    )
    return latest_df.withColumn("drift_rank", row_number().over(rank_window))


def recent_audit(
    audit: DataFrame, counts: Mapping[str, int] = RECENT_RECORD_LIMITS
) -> DataFrame:
    """Return the most recent valid audit records per monitor and kind. ``recency`` is 1 for the last one appended."""
    recency_window = Window.partitionBy("monitor_id", "kind").orderBy(desc("line_id"))
    ranked_df = audit.filter("is_valid").select(
        "monitor_id",
        "kind",
        row_number().over(recency_window).alias("recency"),
        "line_id",
        "logged_at",
        coalesce("feature", "status").alias("subject"),
        coalesce("psi_score", "f1_delta").alias("figure"),
        "action",
    )
    # Filter on a constant limit first: unlike the per-kind limit, Spark can apply it before the shuffle.
    top_n_df = ranked_df.filter(col("recency") <= max(counts.values()))
    return top_n_df.filter(
        col("recency")
        <= collection_literal(dict(counts), "map<string, int>")[col("kind")]
    )


def count_audit_records(audit: DataFrame) -> DataFrame:
    """Return ``alert_count`` and ``retrain_count`` for each monitor that has audit records."""
    return audit.groupBy("monitor_id").agg(
        count_if(col("kind") == "alert").alias("alert_count"),
        count_if(col("kind") == "retrain").alias("retrain_count"),
    )


def run_totals(accuracy_log: DataFrame, audit_lines: DataFrame) -> DataFrame:
    """Count distinct batches, evaluated events, and non-blank alert and retrain log lines per monitor."""
    traffic_df = accuracy_log.groupBy("monitor_id").agg(
        count_distinct("batch_id").alias("batch_count"),
        F.sum("record_count").alias("event_count"),
    )
    audit_df = audit_lines.withColumn(
        "kind", when(trim("line_text") != "", col("kind"))
    )
    return traffic_df.join(count_audit_records(audit_df), "monitor_id", "full").fillna(
        0
    )


def join_quality_and_drift(accuracy_log: DataFrame, psi_log: DataFrame) -> DataFrame:
    """Join each batch's latest accuracy record to its ``mean_psi``, which is null if no PSI was logged."""
    quality_df = get_latest_records(accuracy_log, BATCH_KEYS).select(
        *BATCH_KEYS,
        "record_count",
        col("fraud_f1").alias("positive_f1"),
        "macro_f1",
        "accuracy",
    )
    return quality_df.join(
        psi_log.groupBy(*BATCH_KEYS).agg(avg(number("psi")).alias("mean_psi")),
        BATCH_KEYS,
        "left",
    )


def correlate_drift_and_quality(
    accuracy_log: DataFrame, psi_log: DataFrame, min_pairs: int = 3
) -> DataFrame:
    """Compute the Pearson correlation between batch F1 and mean PSI for each monitor.

    The correlation is null if either metric is constant or fewer than ``min_pairs`` batches have both.
    """
    has_both_metrics = number("positive_f1").isNotNull() & col("mean_psi").isNotNull()
    f1 = when(has_both_metrics, col("positive_f1"))
    psi = when(has_both_metrics, col("mean_psi"))
    has_variance = (zero_if_negligible(F.max(f1) - F.min(f1)) > 0) & (
        zero_if_negligible(F.max(psi) - F.min(psi)) > 0
    )
    pearson = try_divide(covar_pop(f1, psi), stddev_pop(f1) * stddev_pop(psi))
    return (
        join_quality_and_drift(accuracy_log, psi_log)
        .groupBy("monitor_id")
        .agg(
            count(f1).alias("pair_count"),
            when(
                (count(f1) >= min_pairs) & has_variance, zero_if_negligible(pearson)
            ).alias("correlation"),
        )
    )


def headlines(
    psi_log: DataFrame,
    accuracy_log: DataFrame,
    audit: DataFrame,
    entries: DataFrame,
    dataset: str = CARD.dataset,
) -> DataFrame:
    """Return one row of summary metrics per monitor that has metric logs or registry entries.

    Missing metrics stay null, and missing counts default to 0.
    """
    model_struct = when(col("dataset") == dataset, struct("model_version", "f1"))
    models_df = (
        get_latest_models(entries)
        .groupBy("monitor_id")
        .agg(F.max(model_struct).alias("model"))
    )
    drift_df = (
        newest_batch(psi_log, ["psi", "is_drift"])
        .groupBy("monitor_id")
        .agg(
            F.max("batch_id").alias("newest_batch"),
            F.max(number("psi")).alias("max_psi"),
            count_if("is_drift").alias("drifting_features"),
        )
    )
    quality_df = accuracy_log.groupBy("monitor_id").agg(
        max_by("fraud_f1", struct("batch_id", "line_id")).alias("live_f1")
    )
    listed_monitors_df = union_all([models_df, drift_df, quality_df]).withColumn(
        "is_listed", lit(True)
    )
    metrics_df = union_all(
        [listed_monitors_df, count_audit_records(audit.filter("is_valid"))]
    )
    return (
        metrics_df.groupBy("monitor_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in metrics_df.columns
                if name != "monitor_id"
            ]
        )
        .filter("is_listed")
        .selectExpr(
            "monitor_id",
            "model.model_version AS active_version",
            "model.f1 AS registry_f1",
            "newest_batch",
            "max_psi",
            "coalesce(drifting_features, 0) AS drifting_features",
            "live_f1",
            "coalesce(alert_count, 0) AS alerts",
            "coalesce(retrain_count, 0) AS retrains",
        )
    )

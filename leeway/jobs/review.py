"""Offline drift analysis: test a table against its own history, and backtest monitors against labelled drift."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, current_timestamp, lit

from leeway.functions.columns import collection_literal
from leeway.operators.alerts import is_alert, with_run_lengths
from leeway.operators.categorical_drift import compute_categorical_drift
from leeway.operators.episodes import compute_detection_by_episode
from leeway.operators.numeric_drift import numeric_drift
from leeway.operators.profiling import (
    collect_bins,
    category_frequencies,
    compute_equal_frequency_bins,
)
from leeway.operators.reshape import conform_to_schema, tagged_union, union_all
from leeway.session import run_concurrently, materialize, create_small_dataframe
from leeway.sources import metric_logs, storage
from leeway.sources.audit_logs import ALERT_LOG, to_alert_records, append_records
from leeway.sources.deployment import Deployment
from leeway.sources.events import parse_events
from leeway.sources.measurements import MEASUREMENTS
from leeway.sources.tables import resolve_spec_columns
from leeway.spec import DEFAULT_POLICY, DriftPolicy, FeatureSpec
from leeway.streaming.monitor import Watch

_DRIFT_RESULT_SCHEMA = f"{MEASUREMENTS}, value_count bigint, baseline_count bigint"


def detect_table_drift(
    df: DataFrame,
    spec: FeatureSpec,
    period: Column,
    deployment: Deployment,
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Test each ``period`` >= 0 against all rows before period 0, and write the baseline, drift logs and alerts.

    Drops rows with a null period. Returns one result per period (as ``batch_id``) and feature with enough values.
    """
    columns = resolve_spec_columns(
        df, spec, spec.features, f"the table of {spec.dataset}"
    )
    typed_columns = [
        column.cast(dtype).alias(name)
        for column, (name, dtype) in zip(columns, spec.types.items())
    ]
    features_df = df.select(period.cast("bigint").alias("batch_id"), *typed_columns)
    test_args = (
        features_df.filter("batch_id < 0"),
        features_df.filter("batch_id >= 0"),
        deployment.table(f"baseline-{spec.dataset}"),
    )
    drift_tests = (_run_numeric_tests, spec.numeric), (
        _run_categorical_tests,
        spec.categorical,
    )
    result_dfs = run_concurrently(
        df.sparkSession,
        [
            partial(test_fn, *test_args, names, policy)
            for test_fn, names in drift_tests
            if names
        ],
    )
    metadata_columns = {
        "line_id": col("batch_id") * len(spec.features)
        + array_position(lit(spec.features), col("feature")),
        "monitor_id": lit(deployment.monitor_id),
        "window_end": current_timestamp(),
    }
    drift_df = union_all(
        conform_to_schema(result_df.withColumns(metadata_columns), _DRIFT_RESULT_SCHEMA)
        for result_df in result_dfs
    )
    drift_df = drift_df.filter(col("value_count") >= policy.min_values).filter(
        "baseline_count > 0"
    )
    report_path = deployment.report(f"review-{spec.dataset}")
    report_df = storage.replace_table(_with_alerts(drift_df, policy), report_path)

    log_segment = f"{spec.dataset}-review"
    p_value = coalesce("ks_pvalue", "p_value")
    for log, statistic in (metric_logs.PSI, "ks_stat"), (
        metric_logs.CATEGORICAL,
        "chi2",
    ):
        log.write(
            report_df.filter(f"{statistic} IS NOT NULL"),
            f"{deployment.log(log.name)}/{log_segment}",
        )
    alerts_df = to_alert_records(
        report_df.filter("alert").withColumn("ks_pvalue", p_value)
    )
    append_records(alerts_df, deployment.log(ALERT_LOG), log_segment)
    return report_df.select(
        *["batch_id", "feature", "value_count", "baseline_count", "psi"],
        *[
            coalesce("ks_stat", "chi2").alias("statistic"),
            p_value.alias("p_value"),
            "is_drift",
            "alert",
        ],
    )


def evaluate_drift_detection(
    messages_df: DataFrame, monitor_configs: Sequence[Watch]
) -> DataFrame:
    """Backtest the given monitor configurations against each drift episode labelled in the messages."""
    specs = [config.spec for config in monitor_configs]
    events_df = materialize(
        parse_events(messages_df, specs, tags=["phase"]).drop("payload")
    )
    results_by_dataset = {}
    for config in monitor_configs:
        measurements_df = config.measure(
            events_df.filter(col("dataset") == config.spec.dataset)
        )
        drift_df = measurements_df.select("batch_id", "feature", "is_drift").dropna()
        results_by_dataset[config.spec.dataset] = _with_alerts(drift_df, config.policy)
    return compute_detection_by_episode(
        events_df, tagged_union(results_by_dataset, "dataset")
    )


def _run_numeric_tests(
    past: DataFrame, rows: DataFrame, folder: str, names: list[str], policy: DriftPolicy
) -> DataFrame:
    baseline_df = storage.replace_table(past.select(names), f"{folder}/numbers")
    bin_rows = storage.replace_table(
        compute_equal_frequency_bins(baseline_df, names), f"{folder}/bins"
    ).collect()
    if not bin_rows:
        return create_small_dataframe(rows.sparkSession, [], _DRIFT_RESULT_SCHEMA)
    baseline_counts = {
        name: sum(row.bin_count for row in bin_rows if row.feature == name)
        for name in names
    }
    drift_df = numeric_drift(
        rows, collect_bins(bin_rows, names), baseline_df, ["batch_id"], policy
    )
    return drift_df.withColumn(
        "baseline_count",
        collection_literal(baseline_counts, "map<string, bigint>")[col("feature")],
    )


def _run_categorical_tests(
    past: DataFrame, rows: DataFrame, folder: str, names: list[str], policy: DriftPolicy
) -> DataFrame:
    baseline_shares_df = storage.replace_table(
        category_frequencies(past, names), f"{folder}/shares"
    )
    sample_size = col("sample_size")
    baseline_size = lit(baseline_shares_df.agg(F.max("sample_size")).first()[0])
    drift_df = compute_categorical_drift(
        rows, baseline_shares_df, names, ["batch_id"], policy
    )
    return drift_df.withColumns(
        {
            "record_count": sample_size,
            "value_count": sample_size,
            "baseline_count": baseline_size,
        }
    )


def _with_alerts(drift_df: DataFrame, policy: DriftPolicy) -> DataFrame:
    run_lengths_df = with_run_lengths(
        materialize(drift_df.drop("run_length")), ["feature"]
    )
    return run_lengths_df.withColumn("alert", is_alert(policy))

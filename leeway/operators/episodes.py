"""Metrics over runs of consecutive batches (gaps and islands): model deployments and drift phase episodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from leeway.functions.columns import zero_if_negligible, number
from leeway.operators.metrics import (
    CONFUSION_CELLS,
    confusion_count_exprs,
    if_judged,
    add_classification_metrics,
)
from leeway.operators.ordering import (
    CARRY_IN_COL,
    RANGE_ID_COL,
    add_running_totals,
    assign_ranges_by_value,
    add_carry_in_rows,
)
from leeway.operators.telemetry import BATCH_KEYS, get_latest_records
from leeway.scenarios import PHASES
from leeway.session import materialize


def add_run_numbers(
    batches_df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add each batch's ``position`` in its group and ``stretch_no``, which increments when ``value_col`` changes."""
    ranged_df = assign_ranges_by_value(materialize(batches_df), "batch_id")
    last_values_df = ranged_df.groupBy(*by, RANGE_ID_COL).agg(
        max_by(value_col, "batch_id").alias(value_col)
    )
    carry_in_df = last_values_df.withColumn(
        value_col, lag(value_col).over(Window.partitionBy(*by).orderBy(RANGE_ID_COL))
    )
    combined_df, running_window = add_carry_in_rows(
        ranged_df, carry_in_df, by, ["batch_id"]
    )
    has_changed = ~col(value_col).eqNullSafe(
        first(value_col).over(running_window.rowsBetween(-1, -1))
    )
    increments_df = combined_df.withColumns(
        {"_change": has_changed.cast("int"), "_one": lit(1)}
    ).filter(~col(CARRY_IN_COL))
    totals_df = add_running_totals(increments_df, by, ["batch_id"], ["_change", "_one"])
    return totals_df.selectExpr(
        *batches_df.columns, "int(_change_upto) AS stretch_no", "_one_upto AS position"
    )


def compute_recovery_by_deployment(
    accuracy_log_df: DataFrame, psi_log_df: DataFrame
) -> DataFrame:
    """Summarise F1 for each deployment, a run of consecutive batches served by one model version.

    ``collapse`` is the drop in F1 under drift. ``recovery`` is the gain in F1 under drift over the previous deployment.
    """
    drift_df = (
        get_latest_records(psi_log_df, [*BATCH_KEYS, "feature"])
        .groupBy(*BATCH_KEYS)
        .agg(bool_or("is_drift").alias("is_drift"))
    )
    accuracy_df = get_latest_records(accuracy_log_df, BATCH_KEYS).filter(
        "model_version IS NOT NULL"
    )
    batches_df = accuracy_df.select(
        *BATCH_KEYS, "model_version", number("fraud_f1").alias("f1")
    ).join(drift_df, BATCH_KEYS, "left")
    worst_batch = F.min(when(col("f1").isNotNull(), struct("f1", "batch_id")))
    deployments_df = materialize(
        add_run_numbers(batches_df, ["monitor_id"], "model_version")
        .groupBy("monitor_id", col("stretch_no").alias("stint_no"), "model_version")
        .agg(
            F.min("batch_id").alias("first_batch"),
            count("*").alias("batch_count"),
            count_if("is_drift").alias("drifting_batches"),
            avg(when(~col("is_drift"), col("f1"))).alias("calm_f1"),
            avg(when(col("is_drift"), col("f1"))).alias("drifted_f1"),
            worst_batch["f1"].alias("lowest_f1"),
            worst_batch["batch_id"].alias("lowest_batch"),
        )
    )
    previous_df = deployments_df.selectExpr(
        "monitor_id", "stint_no + 1 AS stint_no", "drifted_f1 AS previous_f1"
    )
    return deployments_df.join(previous_df, ["monitor_id", "stint_no"], "left").select(
        *deployments_df.columns,
        zero_if_negligible(col("calm_f1") - col("drifted_f1")).alias("collapse"),
        zero_if_negligible(col("drifted_f1") - col("previous_f1")).alias("recovery"),
    )


def compute_detection_by_episode(
    events_df: DataFrame, drift_df: DataFrame
) -> DataFrame:
    """Compute the detection outcome and delay for each episode, a run of a dataset's batches with the same ``phase``.

    A batch takes its events' most frequent phase. ``drift_df`` has ``is_drift`` and ``alert`` per batch and feature.
    """
    batch_keys = ["dataset", "batch_id"]
    sum_exprs = [F.sum(name).alias(name) for name in ("event_count", *CONFUSION_CELLS)]
    batch_phases_df = (
        events_df.groupBy(*batch_keys, coalesce("phase", lit("unknown")).alias("phase"))
        .agg(
            count("*").alias("event_count"),
            *confusion_count_exprs("true_label", "predicted_label"),
        )
        .groupBy(*batch_keys)
        .agg(
            min_by("phase", struct(-col("event_count"), "phase")).alias("phase"),
            *sum_exprs,
        )
    )
    detections_df = drift_df.groupBy(*batch_keys).agg(
        bool_or("is_drift").alias("is_drift"), count_if("alert").alias("alerts")
    )
    episodes_df = (
        add_run_numbers(
            batch_phases_df.join(detections_df, batch_keys, "left"),
            ["dataset"],
            "phase",
        )
        .groupBy("dataset", col("stretch_no").alias("episode_no"), "phase")
        .agg(
            F.min("batch_id").alias("first_batch"),
            count("*").alias("batch_count"),
            count_if("is_drift").alias("drifting_batches"),
            coalesce(F.sum("alerts"), lit(0)).alias("alerts"),
            expr("min(if(is_drift, position, NULL)) - min(position) AS drift_delay"),
            expr("min(if(alerts > 0, position, NULL)) - min(position) AS alert_delay"),
            *sum_exprs,
        )
    )
    has_alerts = col("alerts") > 0
    outcome = when(
        col("phase") == PHASES["normal"],
        when(has_alerts, "false_alarm").otherwise("quiet"),
    )
    outcome = outcome.when(
        col("phase").isin(*PHASES.values()),
        when(has_alerts, "caught").otherwise("missed"),
    )
    return add_classification_metrics(episodes_df).select(
        *[
            "dataset",
            "episode_no",
            "phase",
            "first_batch",
            "batch_count",
            "event_count",
            "drifting_batches",
            "alerts",
        ],
        *[
            "drift_delay",
            "alert_delay",
            if_judged("positive_f1"),
            outcome.alias("outcome"),
        ],
    )

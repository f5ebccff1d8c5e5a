"""Reporting jobs: the dashboard, drift versus accuracy, recovery after retraining, and scenario comparisons."""

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from leeway.errors import MissingInputError
from leeway.functions.times import utc_now
from leeway.jobs.retrain import log_decisions
from leeway.models.classifier import Classifier
from leeway.operators import telemetry as panels
from leeway.operators.alerts import retrain_requests
from leeway.operators.categorical_drift import compute_drift_from_counts
from leeway.operators.episodes import compute_recovery_by_deployment
from leeway.operators.labelled import select_valid_training_rows
from leeway.operators.metrics import compare_models, decide_promotions
from leeway.operators.registry import add_sequence_numbers, registry_report
from leeway.operators.reshape import unpivot_categorical, feature_name_expr
from leeway.operators.scoring import evaluate_model_groups
from leeway.operators.stress import apply_shift
from leeway.scenarios import (
    CARD_EVALUATION_SHIFT,
    NON_EARNING_JOBS,
    SYNTHETIC_HOUSING_SHARE,
)
from leeway.session import run_concurrently
from leeway.sources import storage
from leeway.sources.catalog import ModelCatalog
from leeway.sources.deployment import Deployment
from leeway.sources.lake import read_lake
from leeway.sources.profiles import (
    IMPORTANCE_PROFILE,
    read_category_shares,
    read_documents,
)
from leeway.sources.tables import repartition_for_parallelism
from leeway.sources.telemetry import Telemetry
from leeway.sources.training import read_training_table
from leeway.spec import BANK, CARD, FeatureSpec

logger = logging.getLogger(__name__)


def refresh_dashboard(
    spark: SparkSession,
    telemetry: Telemetry,
    profiles_path: str,
    deployment: Deployment,
    spec: FeatureSpec = CARD,
) -> DataFrame:
    """Overwrite the six panel tables and the headline metrics for one dataset's model, and return the headlines.

    All features are shown for datasets that are not monitored by feature importance.
    """
    monitored_features = spec.features
    importance = {}
    audit_df = telemetry.audit
    if not spec.categorical and (
        spec.dataset == CARD.dataset or storage.exists(spark, profiles_path)
    ):
        (baseline,) = read_documents(spark, profiles_path, [IMPORTANCE_PROFILE])
        monitored_features = baseline["top_5_features"]
        importance = baseline["features"]
    table_builders = {
        "headlines": partial(
            panels.headlines,
            telemetry.psi,
            telemetry.accuracy,
            audit_df,
            telemetry.entries,
            spec.dataset,
        ),
        "psi_heatmap": partial(panels.psi_heatmap, telemetry.psi),
        "psi_timeseries": partial(
            panels.psi_timeseries, telemetry.psi, monitored_features
        ),
        "latest_pvalues": partial(panels.latest_pvalues, telemetry.psi),
        "f1_timeline": partial(panels.f1_timeline, telemetry.accuracy),
        "shap_comparison": partial(
            panels.shap_comparison,
            telemetry.shap,
            telemetry.accuracy,
            importance,
            monitored_features,
        ),
        "recent_audit": partial(panels.recent_audit, audit_df),
    }
    return _write_report_tables(spark, table_builders, deployment.report("dashboard"))[
        "headlines"
    ]


def report_drift_against_accuracy(
    spark: SparkSession, telemetry: Telemetry, deployment: Deployment
) -> DataFrame:
    """Report model quality and mean PSI (0 if missing) per batch, plus monitor totals and the latest SHAP drift."""
    telemetry.require("psi log", "accuracy log")
    table_builders = {
        "batches": lambda: panels.join_quality_and_drift(
            telemetry.accuracy, telemetry.psi
        ).fillna({"mean_psi": 0.0}),
        "totals": partial(panels.run_totals, telemetry.accuracy, telemetry.audit_lines),
        "attribution_drift": partial(panels.top_shap_drift, telemetry.shap),
    }
    return _write_report_tables(
        spark, table_builders, deployment.report("drift_accuracy")
    )["batches"]


def report_fleet_recovery(telemetry: Telemetry, deployment: Deployment) -> DataFrame:
    """Report each served model's F1 drop under drift and how much its successor recovered."""
    telemetry.require("psi log", "accuracy log")
    recovery_df = compute_recovery_by_deployment(telemetry.accuracy, telemetry.psi)
    return storage.replace_table(recovery_df, deployment.report("fleet_recovery"))


def request_retrains(telemetry: Telemetry, deployment: Deployment) -> DataFrame:
    """Append a retrain request for each monitor and model version with a logged alert and no existing request."""
    alerts_df = panels.add_serving_version(
        panels.derive_alerts_from_log(telemetry.psi), telemetry.accuracy
    )
    return storage.append_new(
        retrain_requests(alerts_df),
        deployment.requests,
        ["monitor_id", "model_version"],
    )


def verify_recovery(
    spark: SparkSession,
    source: str,
    catalog: ModelCatalog,
    old_version: str,
    new_version: str,
    lake_path: str,
    telemetry: Telemetry,
    deployment: Deployment,
) -> DataFrame:
    """Compare the new and old models on shifted data, and report the state of the lake, registry and retrains."""
    models = catalog.load_many([old_version, new_version])
    for name in {"registry", "audit log"}.intersection(telemetry.missing):
        logger.warning(
            "There is no %s, so its part of the recovery report is empty.", name
        )
    retrains_df = telemetry.audit.filter("kind = 'retrain' AND is_valid")
    table_builders = {
        "comparison": lambda: _compare_under_drift(
            source, catalog, [models], old_version
        ).drop("model_version"),
        "lake": lambda: read_lake(spark, lake_path, catalog.spec).agg(
            count_distinct("batch_id").alias("batch_count")
        ),
        "versions": lambda: registry_report(add_sequence_numbers(telemetry.entries)),
        "retrain_counts": lambda: panels.count_audit_records(retrains_df).drop(
            "alert_count"
        ),
        "last_retrains": partial(panels.recent_audit, retrains_df),
    }
    return _write_report_tables(spark, table_builders, deployment.report("recovery"))[
        "comparison"
    ]


def gate_candidates(
    spark: SparkSession,
    source: str,
    catalog: ModelCatalog,
    incumbent: str,
    deployment: Deployment,
) -> DataFrame:
    """Evaluate every other model in the catalog for promotion over the incumbent, and log the decisions."""
    if incumbent not in catalog.versions():
        raise MissingInputError(f"no model {incumbent} in {catalog.path}")
    decisions_df = decide_promotions(
        _compare_under_drift(source, catalog, catalog.load_in_groups(), incumbent)
    )
    saved_df = storage.replace_table(
        decisions_df, deployment.report("promotion_decisions")
    )
    artifact_path = concat(lit(f"{catalog.path}#"), "model_version")
    log_decisions(
        saved_df.withColumn("model_artifact", artifact_path), deployment, utc_now()
    )
    return saved_df


def compare_bank_scenarios(
    spark: SparkSession, source: str, profiles_path: str
) -> DataFrame:
    """Compute the bank table's categorical drift: unchanged, with two features overwritten, and for one subpopulation.

    Drift depends only on category counts, so all three scenarios are derived from a single aggregation of the table.
    """
    baseline_shares_df = read_category_shares(spark, profiles_path)
    housing_share = SYNTHETIC_HOUSING_SHARE
    bank_df = read_training_table(spark, source, BANK).withColumn(
        "is_natural", col("job").isin(NON_EARNING_JOBS)
    )
    synthetic_category_sql = "CASE feature WHEN 'contact' THEN 'telephone' WHEN 'housing' THEN 'no' ELSE category END"
    scenarios_sql = f"stack(3, 'clean', category, n, 'natural', category, natural_n, 'synthetic', {synthetic_category_sql}, n)"
    loan_count_sql = f"if(scenario = 'synthetic' AND feature = 'housing', n * {housing_share.numerator} div {housing_share.denominator}, 0)"
    counts_df = (
        unpivot_categorical(bank_df, BANK.categorical, ["is_natural"])
        .groupBy(feature_name_expr(BANK.categorical), "category")
        .agg(count("*").alias("n"), count_if("is_natural").alias("natural_n"))
        .selectExpr("feature", f"{scenarios_sql} AS (scenario, category, n)")
        .groupBy("scenario", "feature", "category")
        .agg(F.sum("n").alias("n"))
        .withColumn("loans", expr(loan_count_sql))
        .selectExpr(
            "scenario",
            "feature",
            "stack(2, category, n - loans, 'yes', loans) AS (category, category_count)",
        )
    )
    return compute_drift_from_counts(
        counts_df.filter("category_count > 0"), baseline_shares_df, ["scenario"]
    )


def _compare_under_drift(
    source: str,
    catalog: ModelCatalog,
    model_groups: Iterable[Mapping[str, Classifier]],
    old_version: str,
) -> DataFrame:
    spec = catalog.spec
    valid_df = select_valid_training_rows(
        repartition_for_parallelism(
            read_training_table(catalog.spark, source, spec), source
        ),
        spec,
    )
    return compare_models(
        evaluate_model_groups(
            apply_shift(valid_df, CARD_EVALUATION_SHIFT, spec.key), model_groups
        ),
        old_version,
    )


def _write_report_tables(
    spark: SparkSession,
    table_builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build and write a report's tables concurrently, overwriting their previous versions."""

    def write_table(name: str) -> DataFrame:
        return storage.replace_table(table_builders[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            table_builders,
            run_concurrently(
                spark, [partial(write_table, name) for name in table_builders]
            ),
        )
    )

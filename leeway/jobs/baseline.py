"""Jobs that build and store the baseline profiles used for drift detection."""

from pyspark.sql import DataFrame, SparkSession

from leeway.functions.columns import number
from leeway.functions.times import utc_now
from leeway.operators.attribution import compute_shap_importance
from leeway.operators.profiling import (
    fit_bins,
    build_mixed_profile,
    compute_numeric_summary,
)
from leeway.operators.sampling import sample_rows
from leeway.session import run_concurrently, create_small_dataframe
from leeway.sources import profiles, storage
from leeway.sources.catalog import ModelCatalog
from leeway.sources.deployment import Deployment
from leeway.sources.tables import repartition_for_parallelism
from leeway.sources.training import read_training_table
from leeway.spec import BANK, FeatureSpec

BIN_COUNT = 10
SAMPLE_ROWS = 1000
STORED_DECIMALS = 6

_SUMMARY_COLUMNS = ["min_val", "max_val", "mean", "std"]
_BIN_SCHEMA = (
    "feature string, bin_no int, importance_rank int, mean_abs_shap double, lower_edge double, upper_edge double, "
    "proportion double, min_val double, max_val double, mean double, std double"
)


def build_numeric_baseline(
    spark: SparkSession,
    source: str,
    catalog: ModelCatalog,
    version: str,
    deployment: Deployment,
) -> DataFrame:
    """Select a model's top features by SHAP importance, and store their bins and samples along with all importances.

    Returns one row per selected feature and bin.
    """
    df = read_training_table(spark, source, catalog.spec)
    importances = compute_shap_importance(
        repartition_for_parallelism(df, source), catalog.load_many([version])
    ).collect()
    ranked = sorted(importances, key=lambda row: row.importance_rank)
    monitored_features = [row.feature for row in ranked if row.is_monitored]
    bins_by_feature, summary_rows, samples = run_concurrently(
        spark,
        [
            lambda: fit_bins(df, monitored_features, BIN_COUNT),
            lambda: compute_numeric_summary(df, monitored_features).collect(),
            lambda: _sample_feature_values(df, monitored_features, catalog.spec.key),
        ],
    )
    summaries = {
        row.feature: {name: row[name] for name in _SUMMARY_COLUMNS}
        for row in summary_rows
    }
    feature_profiles = {
        feature: _round_stats(
            {
                "bin_edges": bins.edges,
                "expected_proportions": bins.proportions,
                **summaries[feature],
            }
        )
        for feature, bins in bins_by_feature.items()
    }
    documents = {
        profiles.BINNED_PROFILE: {
            "created_at": utc_now().isoformat(),
            "num_bins": BIN_COUNT,
            "features": feature_profiles,
        },
        profiles.SAMPLES_PROFILE: samples,
        profiles.IMPORTANCE_PROFILE: {
            "top_5_features": monitored_features,
            "features": _round_stats(
                {row.feature: row.mean_abs_shap for row in ranked}
            ),
        },
    }
    for name, document in documents.items():
        profiles.write_profile(spark, deployment.profiles, name, document)

    bin_rows = [
        (
            row.feature,
            bin_no,
            row.importance_rank,
            row.mean_abs_shap,
            *bin_stats,
            *summaries[row.feature].values(),
        )
        for row in ranked
        if (bins := bins_by_feature.get(row.feature))
        for bin_no, bin_stats in enumerate(
            zip(bins.edges, bins.edges[1:], bins.proportions), start=1
        )
    ]
    return create_small_dataframe(spark, bin_rows, _BIN_SCHEMA)


def build_mixed_baseline(
    spark: SparkSession, source: str, deployment: Deployment, spec: FeatureSpec = BANK
) -> DataFrame:
    """Profile a full table of categorical and numeric features, overwriting the stored profile."""
    return store_mixed_profile(
        read_training_table(spark, source, spec), spec, deployment
    )


def store_mixed_profile(
    rows: DataFrame, spec: FeatureSpec, deployment: Deployment
) -> DataFrame:
    """Profile ``rows``, write the statistics as both a table and a JSON document, and return the table."""
    stats_df = storage.replace_table(
        build_mixed_profile(rows, spec), deployment.table(f"profile-{spec.dataset}")
    )
    profiles.write_mixed_profile(stats_df, spec, deployment.profiles)
    return stats_df


def _sample_feature_values(
    df: DataFrame, features: list[str], key_col: str
) -> dict[str, list[float]]:
    sample = sorted(
        sample_rows(df, SAMPLE_ROWS, key_col)
        .select("pick_no", *map(number, features))
        .collect()
    )
    return {
        feature: [row[index] for row in sample if row[index] is not None]
        for index, feature in enumerate(features, start=1)
    }


def _round_stats(stats: dict) -> dict:
    return {
        name: (
            [round(item, STORED_DECIMALS) for item in value]
            if isinstance(value, list)
            else round(value, STORED_DECIMALS)
        )
        for name, value in stats.items()
    }

"""SHAP values, feature importance and importance drift for tree models."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
)

from leeway.functions.columns import ZERO_TOLERANCE, is_complete
from leeway.models.classifier import Classifier, feature_columns, slot_feature
from leeway.models.shapley import Explainer
from leeway.models.trees import build_input_matrix
from leeway.operators.joins import null_safe_join
from leeway.operators.reshape import feature_name_expr, lookup_by_feature
from leeway.operators.sampling import sample_per_group
from leeway.spec import DEFAULT_POLICY, SEED, DriftPolicy

NUM_MONITORED_FEATURES = 5

# Fallback importance for features missing from the baseline, and a smoothing term that keeps the drift ratio finite.
DEFAULT_IMPORTANCE = 1e-4
RATIO_SMOOTHING = 1e-6


def shap_values_expr(model: Classifier, features: Sequence[str]) -> Column:
    """Return an array column of exact SHAP values for ``features``, null for rows with missing values.

    The values of a categorical feature's one-hot indicators are summed into a single value.
    """
    trees, num_features = model.trees, len(features)
    slot_features = map(slot_feature, trees.slots)
    slot_to_output = {
        slot: features.index(feature)
        for slot, feature in enumerate(slot_features)
        if feature in features
    }

    def shapley_values(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        explainer = Explainer(trees, slot_to_output, num_features)
        for batch in batches:
            inputs, null_mask = build_input_matrix(
                batch if isinstance(batch, tuple) else (batch,)
            )
            values = explainer.explain(inputs)
            values[np.abs(values) < ZERO_TOLERANCE] = 0.0
            offsets = np.arange(0, values.size + 1, num_features, dtype=np.int32)
            yield pa.ListArray.from_arrays(
                offsets, values.T.ravel(), mask=pa.array(null_mask)
            )

    return arrow_udf(shapley_values, "array<double>")(*feature_columns(trees))


def compute_shap_values(
    df: DataFrame, model: Classifier, keep_cols: Sequence[str]
) -> DataFrame:
    """Compute ``shap`` per complete row and ``feature``. A row's values plus ``base_value`` sum to the model output."""
    features = model.spec.features
    return (
        df.filter(is_complete(model.spec.numeric))
        .select(
            *keep_cols,
            posexplode(shap_values_expr(model, features)).alias("feature_no", "shap"),
        )
        .select(
            *keep_cols,
            feature_name_expr(features),
            "shap",
            lit(model.trees.base_value).alias("base_value"),
        )
    )


def compute_shap_importance(
    df: DataFrame,
    models: Mapping[str, Classifier],
    num_monitored: int = NUM_MONITORED_FEATURES,
) -> DataFrame:
    """Rank each model's features by mean absolute SHAP value over all complete rows, in a single scan.

    Columns: ``model_version``, ``feature``, ``explained_rows``, ``mean_abs_shap``, ``importance_rank`` and
    ``is_monitored``. All models must use the same features.
    """
    features = next(iter(models.values())).spec.features
    shap_structs = [
        struct(
            lit(version).alias("model_version"),
            shap_values_expr(model, features).alias("shap"),
        )
        for version, model in models.items()
    ]
    # Add a placeholder row with null SHAP values per model, so every feature is returned even for empty input.
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(models))).alias("model_version")
    )
    shap_df = df.select(inline(array(*shap_structs))).unionByName(
        placeholders_df, allowMissingColumns=True
    )
    rank_window = Window.partitionBy("model_version").orderBy(
        desc("mean_abs_shap"), "feature"
    )
    return (
        _compute_mean_abs_shap(shap_df, features, ["model_version"])
        .select(
            "model_version",
            feature_name_expr(features),
            "explained_rows",
            "mean_abs_shap",
        )
        .withColumn("importance_rank", row_number().over(rank_window))
        .withColumn("is_monitored", col("importance_rank") <= num_monitored)
    )


def compute_shap_drift(
    df: DataFrame,
    model: Classifier,
    importance: Mapping[str, float],
    features: Sequence[str],
    by: Sequence[str],
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare each group's feature importance to the baseline, using all complete rows.

    Groups with fewer than ``policy.min_values`` rows are skipped.

    Columns: ``feature``, ``explained_rows``, ``baseline_shap``, ``batch_shap`` and ``drift_ratio``.
    """
    means_df = _compute_mean_abs_shap(
        df.select(*by, shap_values_expr(model, features).alias("shap")), features, by
    )
    return _compare_to_baseline(
        means_df.filter(col("record_count") >= policy.min_values),
        importance,
        features,
        by,
    )


def compute_sampled_shap_drift(
    df: DataFrame,
    model: Classifier,
    importance: Mapping[str, float],
    features: Sequence[str],
    by: Sequence[str],
    key: str,
    sample_size: int = 50,
    policy: DriftPolicy = DEFAULT_POLICY,
    seed: int = SEED,
) -> DataFrame:
    """Approximate ``compute_shap_drift`` from ``sample_size`` complete rows per group to bound the SHAP cost."""
    complete_df = df.select(*by, key, *model.spec.features).filter(
        is_complete(model.spec.numeric)
    )
    shap_df = sample_per_group(complete_df, sample_size, key, by, seed).select(
        *by, shap_values_expr(model, features).alias("shap")
    )
    eligible_groups_df = (
        df.groupBy(*by).count().filter(col("count") >= policy.min_values)
    )
    means_df = _compute_mean_abs_shap(
        null_safe_join(eligible_groups_df, shap_df, by, "left"), features, by
    )
    return _compare_to_baseline(means_df, importance, features, by)


def _compute_mean_abs_shap(
    shap_df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    means_sql = ", ".join(
        f"coalesce(avg(abs(shap[{feature_no}])), 0)"
        for feature_no in range(len(features))
    )
    return (
        shap_df.groupBy(*by)
        .agg(
            count("*").alias("record_count"),
            count("shap").alias("explained_rows"),
            expr(f"array({means_sql})").alias("means"),
        )
        .select(
            *by,
            "record_count",
            "explained_rows",
            posexplode("means").alias("feature_no", "mean_abs_shap"),
        )
    )


def _compare_to_baseline(
    means_df: DataFrame,
    importance: Mapping[str, float],
    features: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    baseline = lookup_by_feature(
        [importance.get(feature, DEFAULT_IMPORTANCE) for feature in features], "double"
    )
    return means_df.select(
        *by,
        feature_name_expr(features),
        "explained_rows",
        baseline.alias("baseline_shap"),
        col("mean_abs_shap").alias("batch_shap"),
        (F.abs(col("mean_abs_shap") - baseline) / (baseline + RATIO_SMOOTHING)).alias(
            "drift_ratio"
        ),
    )

"""Baseline profiling: summary statistics, deciles, equal-frequency bins and category frequencies."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    stddev_pop,
    stddev_samp,
)

from leeway.operators.histograms import Bins, bin_counts_expr, count_below_thresholds
from leeway.operators.joins import salted_join
from leeway.operators.quantiles import exact_quantiles
from leeway.operators.reshape import (
    unpivot_categorical,
    feature_name_expr,
    unpivot_numeric,
    lookup_by_feature,
    union_all,
)
from leeway.operators.sketches import SKETCH_SIZE, compute_approx_quantiles
from leeway.spec import FeatureSpec

# Bin edges are rounded to six decimal places, and a duplicate edge is moved EDGE_STEP above the previous one.
EDGE_DECIMALS = 6
EDGE_STEP = 1e-5


def compute_numeric_summary(
    df: DataFrame, features: Sequence[str], sample_std: bool = False
) -> DataFrame:
    """Compute each feature's counts, min, max, mean and standard deviation. Missing values are excluded per feature."""
    stddev_func = stddev_samp if sample_std else stddev_pop
    # One uncounted placeholder row per feature keeps every feature in the result even when the input is empty.
    placeholders_df = df.sparkSession.range(len(features), numPartitions=1).selectExpr(
        "int(id) AS feature_no"
    )
    return (
        union_all(
            [
                unpivot_numeric(df, features).withColumn("is_row", lit(True)),
                placeholders_df,
            ]
        )
        .groupBy("feature_no")
        .agg(
            feature_name_expr(features),
            count("value").alias("value_count"),
            (count("is_row") - count("value")).alias("missing_count"),
            F.min("value").alias("min_val"),
            F.max("value").alias("max_val"),
            avg("value").alias("mean"),
            stddev_func("value").alias("std"),
        )
        .drop("feature_no")
    )


def compute_deciles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact deciles 0 to 10 for each non-empty feature, rounded to six decimal places."""
    return exact_quantiles(df, features).select(
        "feature",
        col("quantile_no").alias("decile"),
        "value_count",
        F.round("quantile", EDGE_DECIMALS).alias("decile_value"),
    )


def compute_approx_deciles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate deciles 1 to 9 within a rank error of 0.001, with the exact count of values below each."""
    approx_quantiles = compute_approx_quantiles(
        df, features, [decile / 10 for decile in range(1, 10)], 2 * SKETCH_SIZE
    )
    thresholds = {
        feature: quantiles.points or [0.0] * 9
        for feature, quantiles in approx_quantiles.items()
    }
    return (
        count_below_thresholds(df, thresholds)
        .filter(col("value_count") > 0)
        .select("*", posexplode("below").alias("point_no", "count_below"))
        .select(
            feature_name_expr(features),
            (col("point_no") + 1).alias("decile"),
            "value_count",
            get(
                lookup_by_feature(thresholds.values(), "array<double>"), "point_no"
            ).alias("decile_value"),
            "count_below",
        )
    )


def make_edges_increasing(quantiles: Sequence[float]) -> list[float]:
    """Adjust tied quantiles so that they form strictly increasing bin edges."""

    def adjust_edge(previous: float, edge: float) -> float:
        return edge if edge > previous else round(previous + EDGE_STEP, EDGE_DECIMALS)

    return list(accumulate(quantiles, adjust_edge))


def compute_equal_frequency_bins(
    df: DataFrame, features: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Return one row per bin of each non-empty feature, with its edges, ``bin_count`` and ``proportion``.

    Ties make bin sizes unequal, so proportions are computed from the rounded edges rather than assumed to be uniform.
    """
    quantiles = {feature: [0.0] * (num_bins + 1) for feature in features}
    quantiles_df = exact_quantiles(df, features, num_bins).withColumn(
        "quantile", F.round("quantile", EDGE_DECIMALS)
    )
    for row in quantiles_df.collect():
        quantiles[row.feature][row.quantile_no] = row.quantile
    edges = {
        feature: make_edges_increasing(values) for feature, values in quantiles.items()
    }
    feature_edges = lookup_by_feature(edges.values(), "array<double>")
    return (
        count_below_thresholds(
            df, {feature: values[1:-1] for feature, values in edges.items()}
        )
        .filter(col("value_count") > 0)
        .select("*", posexplode(bin_counts_expr()).alias("bin", "bin_count"))
        .select(
            feature_name_expr(features),
            (col("bin") + 1).alias("bin_no"),
            get(feature_edges, "bin").alias("lower_edge"),
            get(feature_edges, col("bin") + 1).alias("upper_edge"),
            "bin_count",
            (col("bin_count") / col("value_count")).alias("proportion"),
        )
    )


def fit_bins(
    df: DataFrame, features: Sequence[str], num_bins: int = 10
) -> dict[str, Bins]:
    """Fit equal-frequency bins to use as the baseline for the drift operators."""
    return collect_bins(
        compute_equal_frequency_bins(df, features, num_bins).collect(), features
    )


def collect_bins(bin_rows: Sequence[Row], features: Sequence[str]) -> dict[str, Bins]:
    """Group the rows from ``compute_equal_frequency_bins`` into one ``Bins`` per feature."""
    rows_by_feature = {
        feature: sorted(row for row in bin_rows if row.feature == feature)
        for feature in features
    }
    return {
        feature: Bins(
            [bins[0].lower_edge, *(row.upper_edge for row in bins)],
            [row.proportion for row in bins],
        )
        for feature, bins in rows_by_feature.items()
        if bins
    }


def count_categories(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``category_count`` for each ``feature`` and ``category`` observed in a group."""
    counts_df = (
        unpivot_categorical(df, features, group_cols)
        .groupBy(*group_cols, "feature_no", "category")
        .count()
    )
    return counts_df.select(
        *group_cols,
        feature_name_expr(features),
        "category",
        col("count").alias("category_count")
    )


def compute_sample_sizes(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``sample_size`` per group and feature. Spark reuses the shuffle of ``counts_df``, avoiding a rescan."""
    return counts_df.groupBy(*group_cols, "feature").agg(
        F.sum("category_count").alias("sample_size")
    )


def add_sample_sizes(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return salted_join(
        counts_df,
        compute_sample_sizes(counts_df, group_cols),
        [*group_cols, "feature"],
        spread_by=["category"],
    )


def category_frequencies(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``category_count``, ``sample_size`` and ``share`` for each category observed in a group."""
    counts_df = add_sample_sizes(count_categories(df, features, group_cols), group_cols)
    return counts_df.withColumn("share", col("category_count") / col("sample_size"))


def build_mixed_profile(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Build a baseline profile of numeric and categorical features, with one row per statistic.

    Columns: ``feature``, ``statistic``, ``item`` (a category, a decile, or empty) and ``number``.
    """
    frequencies_df = category_frequencies(df, spec.categorical).selectExpr(
        "feature", "'share' AS statistic", "category AS item", "share AS number"
    )
    summary_df = compute_numeric_summary(df, spec.numeric, sample_std=True).selectExpr(
        "feature",
        "stack(4, 'mean', mean, 'std', std, 'min', min_val, 'max', max_val) AS (statistic, number)",
        "'' AS item",
    )
    inner_deciles_df = (
        df.sparkSession.range(1, 10, numPartitions=1)
        .select(explode(lit(spec.numeric)).alias("feature"), col("id").alias("decile"))
        .join(compute_deciles(df, spec.numeric), ["feature", "decile"], "left")
        .selectExpr(
            "feature",
            "'quantiles' AS statistic",
            "string(decile) AS item",
            "decile_value AS number",
        )
    )
    total_df = df.selectExpr(
        "'' AS feature",
        "'total_baseline_samples' AS statistic",
        "'' AS item",
        "double(count(*)) AS number",
    )
    return union_all([frequencies_df, summary_df, inner_deciles_df, total_df])

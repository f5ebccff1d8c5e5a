"""Categorical drift metrics: smoothed PSI, the chi-square goodness-of-fit test, and Cramér's V.

The baseline has columns ``feature``, ``category`` and ``share``. It is kept as a DataFrame because free-text
features can have unbounded cardinality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from leeway.functions.columns import zero_if_negligible
from leeway.functions.pvalues import chi_square_pvalue
from leeway.functions.verdicts import is_drift, psi_term
from leeway.operators.joins import lookup_join, salted_join
from leeway.operators.profiling import (
    count_categories,
    compute_sample_sizes,
    add_sample_sizes,
)
from leeway.operators.reshape import tagged_union, union_all
from leeway.spec import DEFAULT_POLICY, DriftPolicy

# Smoothing term added to both PSI proportions, and the minimum observed or expected count in the chi-square test.
SHARE_SMOOTHING = 1e-4
COUNT_FLOOR = 1e-3


def flag_new_categories(
    frequencies_df: DataFrame, baseline_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add an ``is_new`` flag to category frequencies, true for categories that are not in the baseline."""
    known_df = baseline_df.select("feature", "category", lit(False).alias("is_new"))
    flagged_df = salted_join(
        frequencies_df,
        known_df,
        ["feature", "category"],
        spread_by=[*by, "category"],
        how="left",
    )
    return flagged_df.fillna({"is_new": True})


def compute_categorical_drift(
    df: DataFrame,
    baseline_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute drift statistics and flags per group and feature, over the union of observed and baseline categories.

    Columns: ``feature``, ``sample_size``, ``category_count`` (size of the union), ``psi``, ``chi2``, ``dof``,
    ``p_value``, ``cramers_v``, ``is_drift`` and the group-level ``any_drift``. A single row with an unseen category
    adds about 1,000 to ``chi2``. The PSI condition in ``is_drift`` prevents this from causing a false positive.
    """
    return compute_drift_from_counts(
        count_categories(df, features, by), baseline_df, by, policy
    )


def compute_drift_from_counts(
    counts_df: DataFrame,
    baseline_df: DataFrame,
    by: Sequence[str],
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute categorical drift from a positive ``category_count`` per group, ``feature`` and ``category``.

    See ``compute_categorical_drift`` for the output columns.
    """
    sums_df = _sum_category_terms(counts_df, baseline_df, by)
    # Chi-square with expected counts rescaled to the observed total, rearranged to need only a single pass.
    chi2 = expr(
        "if(category_count > 1, (misfit - excess * excess / expected) / (1 + excess / expected), 0)"
    )
    cramers_v = expr(
        "if(known > 1, least(1, sqrt(chi2 / sample_size / (known - 1))), 0)"
    )
    return (
        sums_df.withColumns(
            {
                "chi2": zero_if_negligible(greatest(chi2, lit(0.0))),
                "dof": expr("int(category_count - 1)"),
            }
        )
        .select(
            *by,
            "feature",
            "sample_size",
            "category_count",
            zero_if_negligible(col("psi")).alias("psi"),
            "chi2",
            "dof",
            chi_square_pvalue("chi2", "dof").alias("p_value"),
            cramers_v.alias("cramers_v"),
        )
        .withColumn("is_drift", is_drift("psi", "p_value", policy))
        .withColumn("any_drift", bool_or("is_drift").over(Window.partitionBy(*by)))
    )


def compare_scenarios(
    scenarios: Mapping[str, DataFrame],
    baseline_df: DataFrame,
    features: Sequence[str],
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute categorical drift for several named DataFrames in a single query plan."""
    combined_df = tagged_union(
        {name: df.select(*features) for name, df in scenarios.items()}, "scenario"
    )
    return compute_categorical_drift(
        combined_df, baseline_df, features, ["scenario"], policy
    )


def _sum_category_terms(
    counts_df: DataFrame, baseline_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum the PSI and chi-square terms per group and feature, over the union of observed and baseline categories.

    Categories missing from a group are never materialised. Their contribution is computed by treating every baseline
    category as missing, then subtracting the terms for the categories present in the group.
    """
    sample_size, count, share, num_categories = map(
        col, ["sample_size", "category_count", "share", "categories"]
    )
    observed_df = add_sample_sizes(counts_df, by).withColumn("sign", lit(-1))
    totals_df = compute_sample_sizes(counts_df, by).withColumn("sign", lit(1))
    join_keys = ["feature", "category", "sign"]
    terms_df = lookup_join(
        union_all([observed_df, totals_df]),
        _compute_missing_category_terms(baseline_df),
        join_keys,
        [*by, "feature"],
        "left",
    )

    baseline_share = coalesce(share, lit(0.0))
    observed = greatest(count, lit(COUNT_FLOOR))
    expected = greatest(baseline_share * sample_size, lit(COUNT_FLOOR))
    floor_total = COUNT_FLOOR * num_categories
    is_above_floor = sample_size >= col("least_size")
    missing_expected = when(is_above_floor, share * sample_size).otherwise(floor_total)
    missing_chi2 = when(
        is_above_floor,
        COUNT_FLOOR**2 * col("inverse_share") / sample_size
        - 2 * floor_total
        + missing_expected,
    )

    def sum_terms(observed_term: Column, missing_term: Column) -> Column:
        # Skip the difference when no categories are missing, as it would only contain rounding error.
        missing_sum = when(
            F.sum(col("sign") * num_categories) > 0, F.sum(col("sign") * missing_term)
        )
        return F.sum(when(count.isNotNull(), observed_term)) + coalesce(
            missing_sum, lit(0)
        )

    return terms_df.groupBy(*by, "feature", "sample_size").agg(
        sum_terms(lit(1), num_categories).alias("category_count"),
        F.sum(when(count.isNull(), num_categories)).alias("known"),
        sum_terms(
            psi_term(
                count / sample_size + SHARE_SMOOTHING, baseline_share + SHARE_SMOOTHING
            ),
            col("psi"),
        ).alias("psi"),
        sum_terms(expected, missing_expected).alias("expected"),
        sum_terms(observed - expected, floor_total - missing_expected).alias("excess"),
        sum_terms((observed - expected) ** 2 / expected, missing_chi2).alias("misfit"),
    )


def _compute_missing_category_terms(baseline_df: DataFrame) -> DataFrame:
    """Compute the terms for missing baseline categories, per category (``sign`` -1) and in total (``sign`` 1).

    Totals are grouped by ``least_size``, the minimum sample size at which the expected count reaches the floor. Shares
    of 0.1% or more collapse into one row, and a baseline of n rows yields at most about sqrt(n / 250) rows per feature.
    """
    share = col("share")
    terms = {
        "categories": lit(1),
        "share": share,
        "inverse_share": try_divide(lit(1.0), share),
        "psi": psi_term(lit(SHARE_SMOOTHING), share + SHARE_SMOOTHING),
    }
    shares_df = (
        baseline_df.filter(share.isNotNull())
        .groupBy("feature", "category")
        .agg(F.max(share).alias("share"))
    )
    per_category_df = shares_df.withColumns(
        terms | {"least_size": ceil(try_divide(lit(COUNT_FLOOR), share))}
    )
    totals_df = per_category_df.groupBy("feature", "least_size").agg(
        *[F.sum(name).alias(name) for name in terms]
    )
    return union_all(
        [
            per_category_df.withColumn("sign", lit(-1)),
            totals_df.withColumn("sign", lit(1)),
        ]
    )

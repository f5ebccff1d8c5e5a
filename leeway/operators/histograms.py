"""Histograms over baseline bins and the population stability index (PSI) for numeric features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    when,
    zip_with,
)

from leeway.functions.verdicts import psi_term
from leeway.operators.reshape import (
    feature_name_expr,
    unpivot_numeric,
    lookup_by_feature,
)

# Lower bound on bin proportions, so an empty bin adds a large but finite amount to the PSI.
SHARE_FLOOR = 1e-6


@dataclass(frozen=True)
class Bins:
    """A feature's baseline histogram. Bins include their lower edge, and the outer bins are unbounded."""

    edges: Sequence[float]
    proportions: Sequence[float]

    @property
    def inner_edges(self) -> list[float]:
        return list(self.edges[1:-1])


def count_below(
    thresholds: Sequence[Sequence[float]], weight_col: str | None = None
) -> Column:
    """Return an aggregate expression that counts long-format values below each of their feature's thresholds."""
    # Summing 0/1 indicators avoids branch mispredictions, which makes it much faster than count_if here.
    indicators = [
        (col("value") < lookup_by_feature(edges, "double")).cast("bigint")
        for edges in zip(*thresholds, strict=True)
    ]
    counts = [
        F.sum(indicator * col(weight_col) if weight_col else indicator)
        for indicator in indicators
    ]
    return array(*counts).cast("array<bigint>")


def count_below_thresholds(
    df: DataFrame, thresholds: Mapping[str, Sequence[float]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``value_count`` and the ``below`` array per group and ``feature_no``.

    Scans the input once and shuffles only the counts.
    """
    return (
        unpivot_numeric(df, thresholds, by)
        .groupBy(*by, "feature_no")
        .agg(
            F.count("value").alias("value_count"),
            count_below(list(thresholds.values())).alias("below"),
        )
    )


def bin_counts_expr() -> Column:
    """Return an array column of bin counts, including empty bins, derived from ``below`` and ``value_count``."""
    return expr(
        "zip_with(below || array(value_count), array(0L) || below, (upto, before) -> upto - before)"
    )


def psi_expr(bins: Mapping[str, Bins]) -> Column:
    """Return the PSI for a row of ``count_below_thresholds`` output, or 0 if it has no values."""
    expected = [
        [max(share, SHARE_FLOOR) for share in baseline.proportions]
        for baseline in bins.values()
    ]
    terms = zip_with(
        bin_counts_expr(),
        lookup_by_feature(expected, "array<double>"),
        lambda count, share: psi_term(
            greatest(count / col("value_count"), lit(SHARE_FLOOR)), share
        ),
    )
    total = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return when(col("value_count") > 0, total).otherwise(0.0)


def compute_histogram(
    df: DataFrame, bins: Mapping[str, Bins], by: Sequence[str]
) -> DataFrame:
    """Return the count and the observed and baseline proportions per bin, for each group and feature with values."""
    expected = lookup_by_feature(
        [list(baseline.proportions) for baseline in bins.values()], "array<double>"
    )
    return (
        count_below_thresholds(df, _get_inner_edges(bins), by)
        .filter(col("value_count") > 0)
        .select("*", posexplode(bin_counts_expr()).alias("bin", "bin_count"))
        .select(
            *by,
            feature_name_expr(bins),
            (col("bin") + 1).alias("bin_no"),
            "bin_count",
            (col("bin_count") / col("value_count")).alias("proportion"),
            get(expected, "bin").alias("expected_proportion"),
        )
    )


def compute_numeric_psi(
    df: DataFrame, bins: Mapping[str, Bins], by: Sequence[str]
) -> DataFrame:
    """Compute ``value_count`` and ``psi`` for each group and profiled feature."""
    counts_df = count_below_thresholds(df, _get_inner_edges(bins), by)
    return counts_df.select(
        *by, feature_name_expr(bins), "value_count", psi_expr(bins).alias("psi")
    )


def _get_inner_edges(bins: Mapping[str, Bins]) -> dict[str, list[float]]:
    return {feature: baseline.inner_edges for feature, baseline in bins.items()}

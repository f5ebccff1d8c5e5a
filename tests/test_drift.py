"""Test profiles and drift statistics against known values and reference implementations."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from leeway.functions.verdicts import drift_status, psi_band
from leeway.operators.categorical_drift import compute_categorical_drift
from leeway.operators.histograms import Bins, compute_histogram, compute_numeric_psi
from leeway.operators.profiling import (
    fit_bins,
    compute_numeric_summary,
    make_edges_increasing,
)
from leeway.operators.reshape import check_min_volume
from leeway.plans import baselines, drift
from leeway.session import create_small_dataframe
from leeway.sources.tables import load
from tests.support import NAN, assert_same_rows, get_physical_plan

DECILE_BINS = {"x": Bins([float(edge) for edge in range(11)], [0.1] * 10)}
CATEGORY_SHARE_SCHEMA = "feature string, category string, share double"


def distance(sample_a, sample_b) -> float:
    sample_a, sample_b = (
        np.sort(pd.Series(values, dtype=float).dropna())
        for values in (sample_a, sample_b)
    )
    if not len(sample_a) or not len(sample_b):
        return 0.0
    pooled = np.concatenate([sample_a, sample_b])
    ecdfs = [
        values.searchsorted(pooled, "right") / len(values)
        for values in (sample_a, sample_b)
    ]
    return float(np.abs(ecdfs[0] - ecdfs[1]).max())


def make_grouped_df(spark, groups: dict):
    return create_small_dataframe(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "name string, x double",
    )


@pytest.fixture(scope="module")
def odd_groups() -> dict:
    rng = random.Random(3)
    return {
        "smooth": [rng.gauss(5.5, 2) for _ in range(400)],
        "tied": [float(rng.randrange(11)) for _ in range(300)] + [None, NAN],
        "stuck": [4.0] * 30,
        "zeros": [0.0, -0.0] * 8,
        "far": [-1e300] * 6 + [1e300] * 5,
        "empty": [None, NAN],
        None: [1.0, 9.5],
    }


@pytest.fixture(scope="module")
def sample() -> list[float]:
    rng = random.Random(4)
    return [round(rng.gauss(5, 2), rng.choice([0, 0, 3])) for _ in range(700)] + [-0.0]


def test_numeric_psi_matches_known_values(spark):
    counts = {
        "even": [10] * 10,
        "tilted": [5] * 5 + [15] * 5,
        "one empty": [0, 20] + [10] * 8,
        "one bin": [0] * 9 + [7],
    }
    groups = {
        name: [
            bin_index + 0.5 for bin_index, size in enumerate(sizes) for _ in range(size)
        ]
        for name, sizes in counts.items()
    }
    psi_df = compute_numeric_psi(
        make_grouped_df(spark, groups | {"no values": [None, NAN]}),
        DECILE_BINS,
        ["name"],
    )
    expected = {
        "even": 0.0,
        "tilted": 0.274653,
        "one empty": 1.220596,
        "one bin": 12.433856,
        "no values": 0.0,
    }
    assert_same_rows(psi_df.select("name", "psi"), expected.items(), tolerance=1e-6)


def test_bins_are_left_inclusive_and_outer_bins_are_unbounded(spark):
    histogram_df = compute_histogram(
        make_grouped_df(spark, {"a": [-99.0, 0.999, 1.0, 9.0, 10.0, 99.0, NAN, None]}),
        DECILE_BINS,
        [],
    )
    assert [row.bin_count for row in histogram_df.orderBy("bin_no").collect()] == [
        2,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        3,
    ]


def test_tied_edges_are_incremented_from_previous_adjusted_edge():
    assert make_edges_increasing([0.0, 0.0, 0.0, 2.0]) == [0.0, 0.00001, 0.00002, 2.0]
    assert make_edges_increasing([1.0, 1.0, 1.000005, 1.00003]) == [
        1.0,
        1.00001,
        1.00002,
        1.00003,
    ]


def test_approximate_ks_distance_is_within_error_bound(spark, small):
    lake_pdf, train_pdf = (
        load(spark, small, name).toArrow().to_pandas()
        for name in ("card_lake", "card_transactions")
    )
    batches = dict(list(lake_pdf.groupby("batch_id")))
    estimates = drift.ks_distance_approx(spark, small).collect()
    assert (
        len(estimates)
        == (lake_pdf.groupby("batch_id")[list(train_pdf.columns[1:-1])].count() >= 10)
        .sum()
        .sum()
    )
    for row in estimates:
        values = batches[row.batch_id][row.feature].dropna()
        baseline = train_pdf[row.feature].dropna()
        assert (row.value_count, row.baseline_count) == (len(values), len(baseline))
        assert row.ks_estimate == pytest.approx(distance(values, baseline), abs=0.01)


def test_approximate_deciles_are_within_their_rank_error(spark, medium):
    lake_pdf = load(spark, medium, "card_lake").toArrow().to_pandas()
    estimates = baselines.feature_deciles_approx(spark, medium).collect()
    assert len(estimates) == 29 * 9
    for row in estimates:
        values = lake_pdf[row.feature].dropna()
        assert (row.value_count, row.count_below) == (
            len(values),
            (values < row.decile_value).sum(),
        )
        assert row.count_below <= (row.decile / 10 + 0.001) * len(values) + 1
        assert (values <= row.decile_value).sum() >= (row.decile / 10 - 0.001) * len(
            values
        ) - 1


@pytest.mark.parametrize(
    "shares, counts, expected",
    [
        (
            {"a": 0.5, "b": 0.3, "c": 0.2},
            {"a": 40, "b": 40, "c": 20},
            (0.051069, 5.333333, 0.069483, 0.163299, False),
        ),
        ({"a": 0.5, "b": 0.5}, {"a": 90, "b": 10}, (0.878534, 64.0, 0.0, 0.8, True)),
        ({"a": 0.5, "b": 0.5}, {"a": 100}, (4.605220, 99.997, 0.0, 0.999985, True)),
        (
            {"a": 0.5, "b": 0.5},
            {"a": 50, "b": 49, None: 1},
            (0.046353, 998.03098, 0.0, 1.0, False),
        ),
        (
            {"a": 0.5, "b": 0.5},
            {"a": 45, "b": 45, "A": 10},
            (0.701409, 99982.00081, 0.0, 1.0, True),
        ),
        ({"a": 1.0}, {"a": 12}, (0.0, 0.0, 1.0, 0.0, False)),
    ],
)
def test_categorical_drift_matches_known_values(
    spark, shares, counts, expected, as_if_large
):
    df = create_small_dataframe(
        spark,
        [(name,) for name, size in counts.items() for _ in range(size)],
        "kind string",
    )
    baseline_df = create_small_dataframe(
        spark, [("kind", *share) for share in shares.items()], CATEGORY_SHARE_SCHEMA
    )
    report_df = compute_categorical_drift(df, baseline_df, ["kind"], [])
    assert_same_rows(
        report_df.select("psi", "chi2", "p_value", "cramers_v", "is_drift"),
        [expected],
        tolerance=1e-6,
    )


def test_drift_on_sparse_high_cardinality_categories_matches_reference(
    spark, as_if_large
):
    rng = random.Random(5)
    weights = 1 / np.arange(1, 3001) ** 2
    shares = {
        f"c{rank}": float(share) for rank, share in enumerate(weights / weights.sum())
    } | {"never": 0.0}
    batches = {
        size: rng.choices(list(shares)[:-1], weights, k=size) for size in (1, 30, 5000)
    }
    batches[0] = ["new", "never", "c2999", "c0", "c0"]

    def compute_reference(values: list[str]) -> tuple:
        categories = sorted({*shares, *values})
        counts = (
            pd.Series(values)
            .value_counts()
            .reindex(categories, fill_value=0)
            .to_numpy()
        )
        baseline_shares = np.array([shares.get(name, 0.0) for name in categories])
        actual_shares = counts / len(values) + 1e-4
        expected_shares = baseline_shares + 1e-4
        observed = np.maximum(counts, 1e-3)
        expected = np.maximum(baseline_shares * len(values), 1e-3)
        expected *= observed.sum() / expected.sum()
        psi = (actual_shares - expected_shares) * np.log(
            actual_shares / expected_shares
        )
        chi2 = (observed - expected) ** 2 / expected
        return len(categories), float(psi.sum()), float(chi2.sum())

    df = create_small_dataframe(
        spark,
        [(key, name) for key, names in batches.items() for name in names],
        "key int, kind string",
    )
    baseline_df = create_small_dataframe(
        spark, [("kind", *share) for share in shares.items()], CATEGORY_SHARE_SCHEMA
    )
    report_df = compute_categorical_drift(df, baseline_df, ["kind"], ["key"]).select(
        "key", "category_count", "psi", "chi2"
    )
    assert_same_rows(
        report_df, [(key, *compute_reference(names)) for key, names in batches.items()]
    )


def test_feature_without_baseline_treats_all_categories_as_unseen(spark):
    df = create_small_dataframe(spark, [("a",), ("b",)], "kind string")
    report_df = compute_categorical_drift(
        df, create_small_dataframe(spark, [], CATEGORY_SHARE_SCHEMA), ["kind"], []
    )
    assert_same_rows(
        report_df.select("category_count", "psi", "chi2", "cramers_v"),
        [(2, 8.517393, 0.0, 0.0)],
        1e-6,
    )


def test_drift_status_and_psi_band_at_thresholds(spark):
    cases = [
        (0.25, 0.049, "CRITICAL DRIFT", "red"),
        (0.25, 0.05, "MODERATE", "red"),
        (0.10, 0.0, "MODERATE", "yellow"),
        (0.099, 0.0, "STABLE", "green"),
    ]
    df = create_small_dataframe(
        spark, [case[:2] for case in cases], "psi double, p double"
    )
    assert_same_rows(df.select("*", drift_status("psi", "p"), psi_band("psi")), cases)


def test_min_volume_check_passes_with_exactly_ten_values(spark):
    df = make_grouped_df(
        spark,
        {"pass": [1.0] * 10, "few_values": [1.0] * 9 + [NAN], "small_batch": [1.0] * 9},
    )
    assert all(
        row.name == row.outcome
        for row in check_min_volume(df, ["x"], ["name"]).collect()
    )


def test_summary_keeps_features_without_values(spark):
    df = create_small_dataframe(
        spark, [(2.0, None), (NAN, None)], "one double, none int"
    )
    expected = [
        ("one", 1, 1, 2.0, 2.0, 2.0, None),
        ("none", 0, 2, None, None, None, None),
    ]
    assert_same_rows(compute_numeric_summary(df, df.columns, sample_std=True), expected)
    assert compute_numeric_summary(df.where(lit(False)), df.columns).count() == 2


def test_psi_prunes_columns_and_shuffles_only_counts(spark, tiny):
    plan = get_physical_plan(drift.numeric_psi(spark, tiny))
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert (
        "ReadSchema: struct<batch_id:bigint,v4:double,v10:double,v11:double,v12:double,v14:double>"
        in plan
    )
    assert (
        get_physical_plan(drift.numeric_drift_report(spark, tiny)).count("FileScan")
        == 1
    )

import math
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leeway.functions.pvalues import chi_square_tail, ks_tail


def compute_exact_ks_pvalue(n: int, m: int, scaled_distance: int) -> Fraction:
    """Compute the exact KS p-value from an integer count of lattice paths that stay below the distance (D * n * m)."""
    paths = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            paths[j] = (
                paths[j] + (paths[j - 1] if j else 0)
                if abs(i * m - j * n) < scaled_distance
                else 0
            )
    return 1 - Fraction(paths[m], math.comb(n + m, n))


@pytest.mark.parametrize(
    "n, m, distance, expected",
    [
        (10, 10, 0.5, 0.167821),
        (10, 10, 1.0, 0.000011),
        (1000, 10, 0.42, 0.042895),
        (1000, 100, 0.14, 0.052215),
    ],
)
def test_exact_ks_matches_known_values(n, m, distance, expected):
    assert (
        round(ks_tail(distance, n, m), 6)
        == expected
        == round(ks_tail(distance, m, n), 6)
    )


@pytest.mark.parametrize("n, m", [(1, 1), (1, 6), (3, 5), (4, 4), (5, 7)])
def test_exact_ks_matches_enumeration(n, m):
    scaled_distances = []
    for positions in combinations(range(n + m), n):
        cumulative_counts = [
            sum(position < step for position in positions) for step in range(n + m + 1)
        ]
        scaled_distances.append(
            max(abs(i * m - (step - i) * n) for step, i in enumerate(cumulative_counts))
        )
    for threshold in range(1, n * m + 1):
        assert ks_tail(threshold / (n * m), n, m) == pytest.approx(
            sum(d >= threshold for d in scaled_distances) / len(scaled_distances)
        )


@settings(deadline=None, database=None)
@given(st.integers(1, 60), st.integers(1, 90), st.floats(0.001, 1))
def test_exact_ks_matches_path_counting(n, m, distance):
    scaled_distance = max(1, round(distance * n * m))
    assert ks_tail(scaled_distance / (n * m), n, m) == pytest.approx(
        float(compute_exact_ks_pvalue(n, m, scaled_distance)), rel=1e-9, abs=0
    )


@pytest.mark.parametrize("distance", [0.02, 0.06, 0.25])
def test_exact_ks_stays_precise_when_path_counts_overflow_double(distance):
    n, m = 900, 1300
    expected = float(compute_exact_ks_pvalue(n, m, round(distance * n * m)))
    assert ks_tail(distance, n, m) == pytest.approx(expected, rel=1e-8, abs=0)


def test_asymptotic_ks_is_consistent_with_exact_values():
    assert ks_tail(0.02, 10_000, 10_001) == pytest.approx(
        ks_tail(0.02, 10_000, 10_000), abs=1e-4
    )
    assert (
        ks_tail(1e-9, 10**11, 10**11) == ks_tail(0.0, 5, 5) == ks_tail(0.3, 0, 5) == 1.0
    )
    assert ks_tail(0.5, 10**11, 10**11) == 0.0


@pytest.mark.parametrize(
    "statistic, dof, expected",
    [
        (3.841459, 1, 0.05),
        (5.991465, 2, 0.05),
        (11.344867, 3, 0.01),
        (19.675138, 11, 0.05),
        (124.342113, 100, 0.05),
    ],
)
def test_chi_square_at_tabulated_critical_values(statistic, dof, expected):
    assert chi_square_tail(statistic, dof) == pytest.approx(expected, rel=1e-5)


def test_chi_square_edge_cases():
    assert chi_square_tail(64, 1) == pytest.approx(1.244e-15, rel=1e-3, abs=0)
    assert chi_square_tail(0, 3) == chi_square_tail(7, 0) == 1.0
    assert chi_square_tail(1e9, 4) == 0.0
    assert chi_square_tail(1_000_001, 1_000_001) == pytest.approx(0.5, abs=1e-3)

"""P-value functions with no Spark built-in. They run once per statistical test, on pre-aggregated rows."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

EXACT_KS_LIMIT = 10_000


def ks_pvalue(distance: str, first_size: str, second_size: str) -> Column:
    """Return the two-sided p-value for a two-sample Kolmogorov-Smirnov distance."""
    return _make_pvalue_udf(ks_tail)(distance, first_size, second_size)


def chi_square_pvalue(statistic: str, dof: str) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    return _make_pvalue_udf(chi_square_tail)(statistic, dof)


def ks_tail(distance: float, n: int, m: int) -> float:
    """Compute the KS p-value: exact if neither sample size exceeds ``EXACT_KS_LIMIT``, asymptotic otherwise."""
    if not (distance and n and m):
        return 1.0
    if max(n, m) <= EXACT_KS_LIMIT:
        return _exact_ks_pvalue(min(n, m), max(n, m), round(distance * n * m))
    z_squared = distance**2 * n * m / (n + m)
    if z_squared < 0.01:
        return 1.0
    k = np.arange(1, 101)
    return float(
        np.clip(2 * np.sum((-1.0) ** (k - 1) * np.exp(-2 * k * k * z_squared)), 0, 1)
    )


def chi_square_tail(statistic: float, dof: int) -> float:
    """Compute the chi-square p-value from the finite incomplete gamma series for integer and half-integer orders."""
    if dof <= 0 or statistic <= 0:
        return 1.0
    x, first_order = statistic / 2, dof % 2 / 2
    orders = first_order + np.arange(dof // 2)
    log_gammas = math.lgamma(first_order + 1) + np.cumsum(np.log(np.maximum(orders, 1)))
    series = np.exp(orders * math.log(x) - x - log_gammas).sum()
    return min(1.0, float(series) + (math.erfc(math.sqrt(x)) if dof % 2 else 0.0))


def _exact_ks_pvalue(n: int, m: int, threshold: int) -> float:
    """Return the fraction of lattice paths from (0, 0) to (n, m) that reach ``|i * m - j * n| >= threshold``.

    See Hodges (1958). Paths are summed where they first exit the band, which preserves precision for small p-values.
    """
    row_indices = np.arange(n + 1)
    lower = np.maximum((row_indices * m - threshold) // n + 1, 0)
    upper = np.minimum((row_indices * m + threshold - 1) // n, m)
    if (lower[1:] > upper[:-1]).any():
        return 1.0

    path_counts = np.zeros(m + 1)
    path_counts[0] = 1.0
    upper_counts = np.empty(n + 1)
    log_scale = np.zeros(n + 1)
    for i, (start, end) in enumerate(zip(lower.tolist(), upper.tolist())):
        band_counts = path_counts[start : end + 1]
        np.add.accumulate(band_counts, out=band_counts)
        if path_counts[end] > 1e290:
            band_counts *= 1e-90
            log_scale[i:] += math.log(1e90)
        upper_counts[i] = path_counts[end]

    # A column that has left the band retains its path count from the last row that included it.
    lower_exit_cols = np.arange(lower[-1])
    lower_exit_rows = np.searchsorted(lower, lower_exit_cols, side="right")
    upper_exit_rows = row_indices[upper < m]
    rows_left = n - np.concatenate([lower_exit_rows, upper_exit_rows])
    columns_left = m - np.concatenate([lower_exit_cols, upper[upper_exit_rows] + 1])
    with np.errstate(divide="ignore"):
        log_prefix_counts = np.log(
            np.concatenate(
                [path_counts[lower_exit_cols], upper_counts[upper_exit_rows]]
            )
        )
    log_prefix_counts += log_scale[
        np.concatenate([lower_exit_rows - 1, upper_exit_rows])
    ]

    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + m + 1)))])
    log_suffix_counts = (
        log_factorial[rows_left + columns_left]
        - log_factorial[rows_left]
        - log_factorial[columns_left]
    )
    log_total_paths = log_factorial[n + m] - log_factorial[n] - log_factorial[m]
    return min(
        1.0,
        float(np.exp(log_prefix_counts + log_suffix_counts - log_total_paths).sum()),
    )


def _make_pvalue_udf(tail_fn: Callable[..., float]) -> Callable[..., Column]:
    def p_value(*arrays: pa.Array) -> pa.Array:
        rows = list(zip(*(array.to_pylist() for array in arrays)))
        p_values = {row: tail_fn(*row) for row in set(rows)}
        return pa.array([p_values[row] for row in rows], pa.float64())

    return arrow_udf(p_value, "double")

"""Column expressions that classify drift from PSI and p-values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, log, when

from leeway.spec import DEFAULT_POLICY, DriftPolicy


def psi_term(actual: Column, expected: Column) -> Column:
    """Return the population stability index term for one bin or category. Both proportions must be positive."""
    return (actual - expected) * log(actual / expected)


def is_drift(
    psi_col: str, p_value_col: str, policy: DriftPolicy = DEFAULT_POLICY
) -> Column:
    """Return true if the shift is both large (PSI) and statistically significant (p-value)."""
    return (col(psi_col) >= policy.critical_psi) & (col(p_value_col) < policy.alpha)


def drift_status(
    psi_col: str, p_value_col: str, policy: DriftPolicy = DEFAULT_POLICY
) -> Column:
    """Classify drift as critical, moderate or stable. A high PSI without a significant p-value is only moderate."""
    return (
        when(is_drift(psi_col, p_value_col, policy), "CRITICAL DRIFT")
        .when(col(psi_col) >= policy.moderate_psi, "MODERATE")
        .otherwise("STABLE")
    )


def psi_band(psi_col: str, policy: DriftPolicy = DEFAULT_POLICY) -> Column:
    """Return a red, yellow or green severity band based on PSI alone."""
    return (
        when(col(psi_col) >= policy.critical_psi, "red")
        .when(col(psi_col) >= policy.moderate_psi, "yellow")
        .otherwise("green")
    )

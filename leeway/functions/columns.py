"""Column helpers for missing values, ratios, labels and literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, try_divide, when

from leeway.spec import NULL_CATEGORY, UNKNOWN_VERSION

# Absolute values below this threshold are treated as floating-point rounding error.
ZERO_TOLERANCE = 1e-12


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map that Catalyst constant-folds into a single literal, regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def as_double(name: str) -> Column:
    return F.expr(f"double({quoted(name)})")


def number(name: str) -> Column:
    """Cast the column to double and replace NaN with null, because Spark sorts NaN above every number."""
    return F.expr(f"nanvl(double({quoted(name)}), NULL)")


def category(name: str) -> Column:
    """Cast the column to string without normalizing it, treating null as a separate category."""
    return F.expr(f"coalesce(string({quoted(name)}), '{NULL_CATEGORY}')")


def is_complete(numeric: Sequence[str], categorical: Sequence[str] = ()) -> Column:
    """Return true for rows where none of the columns is null or NaN.

    Unlike ``dropna``, this uses one predicate per column. A single predicate over many aliased columns makes the
    planner try every combination of their original names and aliases.
    """
    exprs = [f"nanvl(double({quoted(name)}), NULL)" for name in numeric] + [
        quoted(name) for name in categorical
    ]
    return F.expr(" AND ".join(f"{expr} IS NOT NULL" for expr in exprs) or "true")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def zero_if_negligible(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with 0."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def predicted_label(probability_col: str = "probability") -> Column:
    """Return class 1 if the probability is above 0.5 and class 0 otherwise, preserving nulls."""
    return (col(probability_col) > 0.5).cast("int")


def version_or_unknown() -> Column:
    """Return ``model_version`` as a grouping key, replacing null with ``UNKNOWN_VERSION``."""
    return coalesce("model_version", lit(UNKNOWN_VERSION))

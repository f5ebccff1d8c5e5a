"""Helpers shared by the tests."""

import json
import math
import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from leeway.sources.schemas import TABLES
from leeway.sources.tables import table_path

NAN = float("nan")


@dataclass(frozen=True)
class StubModel:
    """Serving model stub that scores with a SQL expression, making promotion gate decisions deterministic."""

    probability: str

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        return df.selectExpr("*", f"{self.probability} AS {output_col}")


def read_json_lines(log_dir: str) -> list[dict]:
    return [
        json.loads(line)
        for part in sorted(Path(log_dir).rglob("part-*"))
        for line in part.read_text().splitlines()
    ]


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_dir: str):
    """Return an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLES:
        path = table_path(data_dir, name)
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(data: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return sorted((tuple(map(_normalise_value, row)) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with doubles within tolerance. NaN equals NaN, not null."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalise_value(value):
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else round(value, 7)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    return a == b

"""Compare every query that can be expressed in SQL with its reference statement, row by row."""

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from leeway.cli import QUERIES
from leeway.plans import (
    baselines_sql,
    datasets_sql,
    drift_sql,
    fleet_sql,
    ingestion_sql,
    quality_sql,
    scoring_sql,
    streams_sql,
)
from tests.rough_tables import write_fuzzed_copy
from tests.support import (
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
    get_physical_plan,
)

SQL_MODULES = [
    ingestion_sql,
    datasets_sql,
    baselines_sql,
    drift_sql,
    scoring_sql,
    quality_sql,
    fleet_sql,
    streams_sql,
]
SQL_STATEMENTS = {
    name.lower(): statement
    for module in SQL_MODULES
    for name, statement in vars(module).items()
    if isinstance(statement, str) and not name.startswith("_")
}


@pytest.fixture(scope="module")
def folder(tiny, tmp_path_factory) -> str:
    """Return the data directory: unmodified tables for TEST_SCALE if set, else a fuzzed copy of the smallest tables."""
    scale = os.environ.get("TEST_SCALE")
    return (
        get_data_dir(scale)
        if scale
        else write_fuzzed_copy(tiny, tmp_path_factory.mktemp("rough"))
    )


@pytest.fixture(scope="module")
def duck(folder):
    return connect_duckdb(folder)


@pytest.fixture(scope="module")
def results(spark, folder, request) -> dict[str, Future]:
    """Run the selected queries concurrently, since scheduling overhead dominates on small tables."""

    def run_query(name: str) -> tuple:
        result_df = QUERIES[name](spark, folder)
        return result_df.columns, result_df.collect(), get_physical_plan(result_df)

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, duck, name):
    (columns, rows, plan), expected = results[name].result(), duck.execute(
        SQL_STATEMENTS[name]
    )
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )

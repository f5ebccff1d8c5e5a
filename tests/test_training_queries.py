"""Tests for queries that train full-size models, evaluated on holdout data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from leeway.operators.labelled import (
    ClassSizes,
    select_valid_labelled_events,
    select_valid_training_rows,
)
from leeway.operators.metrics import compute_binary_metrics, compute_ranking_metrics
from leeway.operators.scoring import score
from leeway.plans import streams
from leeway.plans.inputs import catalog
from leeway.session import materialize
from leeway.sources.events import parse_events
from leeway.sources.tables import load
from leeway.spec import CARD
from tests.support import assert_same_rows

QUERIES = [
    streams.closed_loop_run,
]


@pytest.fixture(scope="module")
def result_of(spark, small):
    """Run all queries concurrently, since scheduling overhead dominates training time on small datasets."""
    with ThreadPoolExecutor(len(QUERIES)) as pool:
        futures = {
            query: pool.submit(lambda query: materialize(query(spark, small)), query)
            for query in QUERIES
        }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def cards(spark, small):
    return select_valid_training_rows(load(spark, small, "card_transactions"), CARD)


def assert_consistent_holdout(row, class_sizes: ClassSizes):
    assert (
        row.train_rows + row.test_rows == class_sizes.rows
        and row.test_positives == round(class_sizes.positives / 5)
    )
    assert row.test_rows - row.test_positives == round(class_sizes.negatives / 5)
    predicted_positives = row.tp + row.fp
    expected = (
        row.tp / predicted_positives,
        row.tp / row.test_positives,
        2 * row.tp / (predicted_positives + row.test_positives),
    )
    assert (row.precision, row.recall, row.f1) == pytest.approx(expected)


def test_closed_loop_reports_baseline_model_f1_before_retraining(
    spark, small, result_of
):
    served_df = result_of(streams.closed_loop_run)
    (retrain_request,) = served_df.filter("retrain_requested").collect()
    scored_df = score(
        parse_events(load(spark, small, "inference_messages"), [CARD]),
        catalog(spark, small).load("v1"),
    )
    expected_df = compute_binary_metrics(
        scored_df, ["batch_id"], "true_label"
    ).selectExpr("batch_id", "'v1'", "positive_f1")
    is_before_retrain = col("batch_id") <= retrain_request.batch_id
    assert_same_rows(
        served_df.filter(is_before_retrain).select(
            "batch_id", "model_version", "positive_f1"
        ),
        expected_df.filter(is_before_retrain),
    )

import random

import pytest
from leeway.operators.telemetry import correlate_drift_and_quality, psi_heatmap
from leeway.session import create_small_dataframe
from tests.support import NAN, assert_same_rows

VERDICT_SCHEMA = "feature string, batch_id bigint, is_drift boolean"


def test_heatmap_fills_gaps_within_a_monitor_only(spark, as_if_large):
    rows = [
        (1, "a", 1, 0.2),
        (1, "a", 1, 0.4),
        (1, "b", 2, 0.1),
        (1, "c", 3, NAN),
        (2, "z", 9, 0.0),
    ]
    heatmap_df = psi_heatmap(
        create_small_dataframe(
            spark, rows, "monitor_id int, feature string, batch_id int, psi double"
        )
    )
    filled_rows = [(1, "a", 2, 0.0, "green"), (1, "b", 1, 0.0, "green")]
    assert_same_rows(
        heatmap_df,
        [
            (1, "a", 1, 0.3, "red"),
            (1, "b", 2, 0.1, "yellow"),
            (2, "z", 9, 0.0, "green"),
            *filled_rows,
        ],
    )


def test_correlation_requires_three_pairs_and_nonzero_variance(spark):
    pairs_by_monitor = {
        1: [(0.9, 0.1), (0.5, 0.5), (0.1, 0.9), (NAN, 0.3)],
        2: [(0.9, 0.1), (0.5, 0.1), (0.1, 0.1)],
        3: [(0.9, 0.1), (0.2, 0.5)],
    }
    rows = [
        (monitor, batch, batch, f1, psi)
        for monitor, pairs in pairs_by_monitor.items()
        for batch, (f1, psi) in enumerate(pairs)
    ]
    log_df = create_small_dataframe(
        spark,
        rows,
        "monitor_id int, batch_id int, line_id int, fraud_f1 double, psi double",
    )
    accuracy_df = log_df.selectExpr(
        "*", "10 AS record_count", "1D AS macro_f1", "1D AS accuracy"
    )
    assert_same_rows(
        correlate_drift_and_quality(accuracy_df, log_df),
        [(1, 3, -1.0), (2, 3, None), (3, 2, None)],
    )

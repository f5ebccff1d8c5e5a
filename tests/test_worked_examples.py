"""Check queries against hand-computed results on small synthetic tables."""

import json
import math
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leeway.cli import QUERIES
from leeway.sources.schemas import TABLES
from leeway.sources.tables import table_path
from leeway.spec import BANK, CARD, KEY_CARD_FEATURES
from tests.support import NAN, assert_same_rows, get_physical_plan

NOON = datetime(2025, 3, 18, 12, tzinfo=timezone.utc)
ZERO_FEATURES = dict.fromkeys(CARD.features, 0.0)


def table(names: str, *rows: tuple, **constants) -> list[dict]:
    return [constants | dict(zip(names.split(), row, strict=True)) for row in rows]


def make_decision_stump(threshold: float) -> list[tuple]:
    """Build the nodes of a decision stump that predicts positive when v14 exceeds the threshold."""
    return [
        (0, 0, "v14", threshold, 1, 2, 2.0, 0.5),
        *[(0, 1 + side, *[None] * 4, 1.0, side) for side in (0, 1)],
    ]


def psi(actual: list[float], expected: list[float], epsilon: float = 0.0) -> float:
    return sum(
        (a - e) * math.log((a + epsilon) / (e + epsilon))
        for a, e in zip(actual, expected, strict=True)
    )


DECILE_PROFILE = {
    "bin_edges": list(range(11)),
    "expected_proportions": [0.1] * 10,
    "std": 2.5,
}
PROFILES = {
    "card_profile": {"features": dict.fromkeys(KEY_CARD_FEATURES, DECILE_PROFILE)},
    "card_samples": dict.fromkeys(
        KEY_CARD_FEATURES, [value / 10 for value in range(100)]
    ),
    "shap_baseline": {
        "top_5_features": KEY_CARD_FEATURES,
        "features": {"v14": 0.4, "v4": 0.2},
    },
    "bank_profile": {
        "categorical_profiles": dict.fromkeys(BANK.categorical, {"__null__": 1.0})
        | {"housing": {"yes": 0.5, "no": 0.5}}
    },
}
# One entry per batch of ten card events: (declared phase, whether v14 is shifted from the baseline).
TRAFFIC = [
    ("NORMAL", 0),
    ("SEVERE DRIFT", 0),
    *[("SEVERE DRIFT", 1)] * 3,
    ("MILD DRIFT", 1),
    (None, 1),
    ("NORMAL", 1),
]


def make_message(batch_index: int, event_index: int) -> tuple:
    phase, is_shifted = TRAFFIC[batch_index]
    event = {
        "event_id": "e",
        "dataset": CARD.dataset,
        "phase": phase if event_index else "NORMAL",
    }
    event |= {
        "features": {"v14": event_index + 0.5 + 50 * is_shifted},
        "true_label": 1,
        "predicted_label": 1 - is_shifted,
    }
    return (
        10 * batch_index + event_index,
        datetime.fromtimestamp(20 * batch_index, timezone.utc),
        json.dumps(event),
    )


INPUT_TABLES = {
    "psi_log": table(
        "line_id batch_id feature psi ks_pvalue is_drift",
        *[
            (1, 1, "v14", 0.9, 0.01, True),
            (2, 2, "v14", 0.25, 0.01, True),
            (3, 3, "v14", 0.25, 0.05, False),
        ],
        *[
            (4, 3, "v4", NAN, NAN, None),
            (5, 3, "age", 0.35, 0.01, True),
            (6, 1, "v14", 0.05, 0.5, False),
        ],
        monitor_id=1,
    ),
    "accuracy_log": table(
        "line_id monitor_id batch_id record_count model_version fraud_f1",
        *[
            (1, 1, 1, 10, "v1", 0.1),
            (2, 1, 2, 20, "v1", 0.3),
            (3, 1, 3, 30, "v2", 0.7),
            (4, 1, 1, 40, "v1", 0.9),
        ],
        (5, 2, 7, 50, None, None),
    ),
    "shap_log": table(
        "line_id batch_id feature batch_shap drift_ratio",
        *[
            (1, 2, "v14", 0.1, 0.1),
            (2, 2, "v14", 0.3, 0.5),
            (3, 2, "age", NAN, NAN),
            (4, 2, "v4", 0.1, 0.5),
        ],
        (5, 1, "v12", 0.9, 9.0),
        monitor_id=1,
    ),
    "text_lines": table(
        "line_id file_name line_text",
        (
            1,
            "drift_alerts.log",
            '{"feature": "v14", "psi_score": 0.5, "timestamp": "2025-03-18T12:00:00Z"}',
        ),
        *[(2, "drift_alerts.log", '{"feature": "v'), (3, "drift_alerts.log", "  ")],
        *[
            (
                line_id,
                "retrain_events.log",
                '{"status": "REJECTED", "f1_recovery_delta": "x"}',
            )
            for line_id in range(4, 8)
        ],
        monitor_id=3,
    ),
    "registry_entries": table(
        "entry_id entry_json",
        (10, '{"version": "v1", "status": "active", "f1": 0.5, "precision": 0.6}'),
        (20, '{"dataset": "bank_marketing", "f1": 0.7, "trigger_reason": ""}'),
        (30, json.dumps({"version": "v2", "trigger_reason": "é" * 40})),
        monitor_id=1,
    ),
    "card_transactions": table(
        "txn_id v14 is_fraud",
        *[(10 * n, n + 0.5, int(n >= 8)) for n in range(10)],
        (200, None, None),
        **ZERO_FEATURES,
    ),
    "card_lake": table(
        "batch_id v14 true_label",
        *[(1, n + 0.5, int(n >= 8)) for n in range(10)],
        *[(2, 99.0, n - 1 if n < 2 else 0) for n in range(10)],
        **ZERO_FEATURES,
    ),
    "bank_lake": table(
        "event_id age housing",
        ("a", 30, "yes"),
        ("b", None, "Yes"),
        ("c", 40, "yes"),
        ("d", 50, None),
        batch_id=1,
    ),
    "bank_contacts": table(
        "job housing",
        *[("admin.", "yes"), ("admin.", "no")] * 3,
        *[("student", "no")] * 4,
        ("pilot", "yes"),
    ),
    "stored_models": table(
        "model_version nodes",
        ("v1", make_decision_stump(8.0)),
        ("v2", make_decision_stump(5.0)),
        dataset=CARD.dataset,
    ),
    "profile_files": table(
        "profile_name json_text",
        *[(name, json.dumps(profile)) for name, profile in PROFILES.items()],
    ),
    "inference_messages": table(
        "message_id received_at payload",
        *[
            make_message(batch_index, n)
            for batch_index in range(len(TRAFFIC))
            for n in range(10)
        ],
    ),
}

# Query name -> (filter condition, columns to compare, expected rows).
EXPECTED_RESULTS = {
    "drift_status_counts": (
        "true",
        "*",
        [(1, "v14", 1, 1, 1, 0), (1, "v4", 0, 0, 0, 1), (1, "age", 0, 0, 1, 0)],
    ),
    "psi_timeseries": (
        "true",
        "batch_id v14 v4",
        [(1, 0.475, 0.0), (2, 0.25, 0.0), (3, 0.25, 0.0)],
    ),
    "latest_pvalues": (
        "true",
        "*",
        [
            (1, "v14", 3, 0.05, False),
            (1, "v4", 3, None, None),
            (1, "age", 3, 0.01, True),
        ],
    ),
    "f1_timeline": (
        "monitor_id = 1",
        "point_no batch_id positive_f1",
        [(1, 1, 0.1), (2, 1, 0.9), (3, 2, 0.3), (4, 3, 0.7)],
    ),
    "shap_comparison": (
        "monitor_id = 1 OR feature = 'v4'",
        "*",
        [
            (1, "v14", 2, 0.4, 0.3),
            (1, "v4", 2, 0.2, 0.1),
            (1, "age", 2, 0.0, 0.0),
            (2, "v4", None, 0.2, 0.0),
        ],
    ),
    "top_shap_drift": (
        "true",
        "drift_rank feature drift_ratio",
        [(1, "v14", 0.5), (2, "v4", 0.5), (3, "age", None)],
    ),
    "recent_audit": (
        "true",
        "recency line_id logged_at subject figure",
        [
            (1, 1, NOON, "v14", 0.5),
            *[(recency, 8 - recency, None, "REJECTED", None) for recency in (1, 2, 3)],
        ],
    ),
    "run_totals": ("true", "*", [(1, 3, 100, 0, 0), (2, 1, 50, 0, 0), (3, 0, 0, 2, 4)]),
    "current_model": (
        "true",
        "*",
        [
            (1, CARD.dataset, 30, "V2", None, None, 2),
            (1, BANK.dataset, 20, None, None, 0.7, 1),
        ],
    ),
    "registry_report": (
        "true",
        "*",
        [
            (1, 1, "v1", "active", 0.5, 0.6, "Baseline training"),
            (1, 2, "unknown", "unknown", 0.7, 0.0, ""),
            (1, 3, "v2", "unknown", 0.0, 0.0, "é" * 30),
        ],
    ),
    "drift_accuracy_report": (
        "true",
        "batch_id record_count positive_f1 mean_psi",
        [
            (1, 40, 0.9, 0.475),
            (2, 20, 0.3, 0.25),
            (3, 30, 0.7, 0.3),
            (7, 50, None, 0.0),
        ],
    ),
    "fleet_recovery_report": (
        "true",
        "*",
        [
            (1, 1, "v1", 1, 2, 1, 0.9, 0.3, 0.3, 2, 0.6, None),
            (1, 2, "v2", 3, 1, 1, None, 0.7, 0.7, 3, None, 0.4),
        ],
    ),
    "ordered_holdout": ("true", "*", [(80, 9, 1, 0.0), (90, 10, 1, 0.0)]),
    "class_weights": (
        "txn_id >= 70",
        "*",
        [(70, 0, 0.625, 1.0), (80, 1, 2.5, 4.0), (90, 1, 2.5, 4.0)],
    ),
    "feature_values_long": (
        "event_id IN ('b', 'd') AND feature IN ('age', 'balance', 'housing')",
        "event_id feature number category",
        [
            ("b", "housing", None, "Yes"),
            ("d", "age", 50.0, None),
            ("d", "housing", None, "__null__"),
        ],
    ),
    "category_frequencies": (
        "feature = 'housing'",
        "category category_count share is_new",
        [("yes", 2, 0.5, False), ("Yes", 1, 0.25, True), ("__null__", 1, 0.25, True)],
    ),
    "cohort_drift": (
        "feature = 'housing'",
        "*",
        [
            (
                "severe",
                "housing",
                4,
                6,
                psi([0, 1], [0.5, 0.5], 1e-4),
                3.999**2 / 4.001,
                0.045581,
                0.99962505,
                True,
            )
        ],
    ),
    "compare_drift_scenarios": (
        "feature = 'housing'",
        "scenario sample_size psi chi2",
        [
            ("clean", 11, psi([4 / 11, 7 / 11], [0.5, 0.5], 1e-4), 3**2 / 11),
            ("synthetic", 11, psi([9 / 11, 2 / 11], [0.5, 0.5], 1e-4), 7**2 / 11),
            ("natural", 4, psi([0, 1], [0.5, 0.5], 1e-4), 3.999**2 / 4.001),
        ],
    ),
    "model_backtest": (
        "true",
        "*",
        [(1, "v1", 10, 2, 1.0, 1.0), (1, "v2", 10, 5, 4 / 7, 0.7)],
    ),
    "stress_test_model": (
        "feature = 'v14'",
        "scenario eval_rows psi positive_f1",
        [
            ("clean", 10, 0.0, 1.0),
            ("mild", 10, psi([1e-6] * 2 + [0.3], [0.1] * 3), 4 / 6),
            ("evaluation", 10, psi([1e-6] * 3 + [0.4], [0.1] * 4), 4 / 6),
            ("severe", 10, psi([1e-6] * 7 + [0.8], [0.1] * 8), 0.0),
        ],
    ),
    "all_feature_drift_scan": (
        "feature = 'v14'",
        "batch_id psi band",
        [(1, 0.0, "green"), (2, psi([1e-6] * 9 + [1], [0.1] * 10), "red")],
    ),
    "detection_scorecard": (
        "true",
        "*",
        [
            (CARD.dataset, 1, "NORMAL", 0, 1, 10, 0, 0, None, None, 1.0, "quiet"),
            (CARD.dataset, 2, "SEVERE DRIFT", 2, 4, 40, 3, 1, 1, 3, 0.4, "caught"),
            (CARD.dataset, 3, "MILD DRIFT", 10, 1, 10, 1, 0, 0, None, 0.0, "missed"),
            (CARD.dataset, 4, "unknown", 12, 1, 10, 1, 0, 0, None, 0.0, None),
            (CARD.dataset, 5, "NORMAL", 14, 1, 10, 1, 1, 0, 0, 0.0, "false_alarm"),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("worked"))
    for name, rows in INPUT_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, folder, name):
    condition, columns, expected = EXPECTED_RESULTS[name]
    assert_same_rows(
        QUERIES[name](spark, folder).where(condition).select(columns.split()),
        expected,
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    "name", ["compare_drift_scenarios", "categorical_drift_report"]
)
def test_categorical_drift_scans_source_table_once(spark, tiny, name):
    result_df = QUERIES[name](spark, tiny)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert (
        sum(
            "FileScan" in line and "poutcome" in line
            for line in final_plan.splitlines()
        )
        == 1
    )

"""Test the batch jobs and the outputs they write to a deployment. Forests are kept small so the tests run quickly."""

import json
from pathlib import Path

import pytest

from leeway.errors import MissingInputError
from leeway.jobs import reports
from leeway.jobs.baseline import build_numeric_baseline
from leeway.jobs.publish import score_and_publish, build_unshifted_traffic
from leeway.jobs.train import train_mixed_model, train_numeric_model
from leeway.operators.histograms import compute_numeric_psi
from leeway.operators.labelled import (
    select_valid_labelled_events,
    select_valid_training_rows,
)
from leeway.operators.scoring import score
from leeway.plans import datasets, scoring
from leeway.plans.inputs import load_card_baseline, catalog
from leeway.sources import profiles
from leeway.sources.audit_logs import RETRAIN_LOG
from leeway.sources.catalog import ModelCatalog
from leeway.sources.events import parse_events
from leeway.sources.registry import read_registry
from leeway.sources.tables import load, table_path
from leeway.sources.telemetry import Telemetry
from leeway.spec import BANK, CARD
from tests.support import assert_same_rows, read_json_lines, collect_sorted_rows

NUM_TREES = 8
RETRAIN_FIELDS = [
    "timestamp",
    "status",
    "baseline_v1_f1",
    "retrained_v2_f1",
    "f1_recovery_delta",
    "model_artifact",
    "action",
]


def test_card_training_registers_champion_model(spark, small, deployment):
    source = table_path(small, "card_transactions")
    metrics = {
        row.model_type: row
        for row in train_numeric_model(
            spark, source, deployment, trees=NUM_TREES
        ).collect()
    }
    best = metrics[
        (
            "forest"
            if metrics["forest"].positive_f1 >= metrics["boosted"].positive_f1
            else "boosted"
        )
    ]
    assert [row for row in metrics.values() if row.is_champion] == [
        best
    ] and best.roc_auc > 0.8
    assert (
        best.train_rows + best.test_rows
        == select_valid_training_rows(spark.read.parquet(source), CARD).count()
    )
    (entry,) = read_registry(spark, deployment.registry).collect()
    assert (entry.model_version, entry.status, entry.model_type) == (
        "v1",
        "active",
        best.model_type,
    )
    assert (entry.positive_f1, entry.features, entry.test_samples) == (
        round(best.positive_f1, 4),
        CARD.features,
        best.test_rows,
    )
    assert (
        ModelCatalog(spark, deployment.catalog, CARD).load("v1").model_type
        == best.model_type
    )
    assert (
        spark.read.parquet(deployment.report("training-creditcard/classes")).count()
        == 10
    )
    assert (
        spark.read.parquet(deployment.report("training-creditcard/class_balance"))
        .first()
        .positives
        > 0
    )


def test_bank_training_profiles_train_split_and_preserves_registry_history(
    spark, small, deployment
):
    for _ in range(2):
        metrics = train_mixed_model(
            spark, table_path(small, "bank_contacts"), deployment, trees=NUM_TREES
        ).first()
    assert metrics.roc_auc > 0.75
    (profile,) = profiles.read_documents(
        spark, deployment.profiles, [profiles.MIXED_PROFILE]
    )
    assert profile["total_baseline_samples"] == metrics.train_rows
    registry_df = read_registry(spark, deployment.registry).select(
        "seq", "dataset", "model_version", "status"
    )
    assert collect_sorted_rows(registry_df) == [
        (1, BANK.dataset, "v1_bank", "superseded"),
        (2, BANK.dataset, "v2_bank", "active"),
    ]


def test_training_raises_on_missing_table_or_column(spark, tiny, tmp_path, deployment):
    with pytest.raises(MissingInputError, match="no table"):
        train_numeric_model(spark, str(tmp_path / "narrow"), deployment)
    load(spark, tiny, "card_transactions").drop("v7").write.parquet(
        str(tmp_path / "narrow")
    )
    with pytest.raises(MissingInputError, match="v7"):
        train_numeric_model(spark, str(tmp_path / "narrow"), deployment)


def test_baseline_round_trips_and_is_deterministic(spark, small, deployment):
    source = table_path(small, "card_transactions")
    baselines = []
    for _ in range(2):
        bins_df = build_numeric_baseline(
            spark, source, catalog(spark, small), "v1", deployment
        )
        baselines.append(profiles.read_numeric_baseline(spark, deployment.profiles))
    baseline = baselines[0]
    top_feature_bins = bins_df.filter("importance_rank = 1").orderBy("bin_no").collect()
    assert (
        baselines[1] == baseline
        and len(baseline.importance) == 29
        and baseline.monitored[0] == top_feature_bins[0].feature
    )
    assert baseline.bins[top_feature_bins[0].feature].edges[1:] == [
        row.upper_edge for row in top_feature_bins
    ]
    assert all(
        980 <= len(baseline.samples[feature]) <= 1000 for feature in baseline.monitored
    )


def test_published_events_round_trip(spark, small, tmp_path):
    source = table_path(small, "card_transactions")
    channel = str(tmp_path / "topic")
    model_catalog = catalog(spark, small)
    traffic = build_unshifted_traffic(spark.read.parquet(source), CARD)
    with pytest.raises(MissingInputError):
        score_and_publish(traffic, model_catalog, "v9", channel)
    assert not Path(channel).exists()
    published_df = score_and_publish(traffic, model_catalog, "v1", channel)
    assert {len(json.loads(row.payload)) for row in published_df.collect()} == {10}
    events_df = parse_events(spark.read.parquet(channel), [CARD])
    expected_df = score(spark.read.parquet(source), model_catalog.load("v1")).filter(
        "probability IS NOT NULL"
    )
    assert_same_rows(
        events_df.select(
            "event_id",
            *CARD.features,
            "true_label",
            "predicted_label",
            "predicted_probability"
        ),
        expected_df.selectExpr(
            "string(txn_id)",
            *CARD.features,
            "is_fraud",
            "predicted_label",
            "round(probability, 4)"
        ),
        tolerance=0,
    )


def test_card_simulation_psi_increases_with_each_phase(spark, small):
    published_df = scoring.publish_card_rehearsal(spark, small).selectExpr(
        "scenario", "now() AS received_at", "payload"
    )
    events_df = parse_events(published_df, [CARD])
    complete_df = load(spark, small, "card_transactions").dropna(subset=CARD.features)
    assert (
        events_df.select("event_id").distinct().count()
        == published_df.count()
        == 3 * complete_df.count()
    )
    psi_df = compute_numeric_psi(
        events_df, load_card_baseline(spark, small).bins, ["scenario"]
    ).filter("feature = 'v14'")
    psi = dict(psi_df.select("scenario", "psi").collect())
    assert psi["normal"] < 0.1 < psi["mild"] < psi["severe"]


def test_natural_bank_drift_simulation_publishes_each_cohort_as_a_phase(spark, tiny):
    published_df = scoring.publish_bank_rehearsal(spark, tiny)
    scored_df = score(
        load(spark, tiny, "bank_contacts"), catalog(spark, tiny, BANK).load("v1_bank")
    )
    expected_df = datasets.assign_cohorts(spark, tiny).join(
        scored_df.filter("probability IS NOT NULL"), BANK.key
    )
    assert_same_rows(
        published_df.select(BANK.key, "scenario", "probability"),
        expected_df[BANK.key, "cohort", "probability"],
    )
    phases = {
        (row.scenario, json.loads(row.payload)["phase"])
        for row in published_df.collect()
    }
    assert phases == {
        ("normal", "NORMAL"),
        ("mild", "MILD DRIFT"),
        ("severe", "SEVERE DRIFT"),
    }


def test_onnx_only_models_support_publishing_and_batched_gating(
    spark, tiny, deployment, monkeypatch
):
    load(spark, tiny, "stored_models").drop("nodes").write.parquet(deployment.catalog)
    source = table_path(tiny, "card_transactions")
    onnx_catalog = ModelCatalog(spark, deployment.catalog, CARD)
    expected = reports.gate_candidates(
        spark, source, catalog(spark, tiny), "v1", deployment
    ).collect()
    monkeypatch.setattr("leeway.sources.catalog.MAX_LOADED_MODELS", 3)
    assert_same_rows(
        reports.gate_candidates(spark, source, onnx_catalog, "v1", deployment), expected
    )
    traffic = build_unshifted_traffic(spark.read.parquet(source), CARD)
    published_dfs = [
        score_and_publish(traffic, model_catalog, "v1", deployment.table("topic"))
        for model_catalog in (onnx_catalog, catalog(spark, tiny))
    ]
    assert_same_rows(*(df.drop("payload") for df in published_dfs), tolerance=1e-5)


def test_dashboard_refresh_overwrites_all_tables(spark, tiny, deployment):
    profiles_path = table_path(tiny, "profile_files")
    for source, has_rows in ((tiny, True), (deployment.table("no logs"), False)):
        reports.refresh_dashboard(
            spark, Telemetry.of_fleet(spark, source), profiles_path, deployment
        )
        tables = list(Path(deployment.report("dashboard")).iterdir())
        assert len(tables) == 7 and all(
            spark.read.parquet(str(table)).isEmpty() != has_rows for table in tables
        )


def test_reports_raise_or_warn_on_missing_inputs(spark, tiny, deployment, caplog):
    empty_telemetry = Telemetry.of_fleet(spark, deployment.table("no logs"))
    with pytest.raises(MissingInputError, match="no psi log and no accuracy log"):
        reports.report_drift_against_accuracy(spark, empty_telemetry, deployment)
    source = table_path(tiny, "card_transactions")
    lake_path = table_path(tiny, "card_lake")
    assert (
        reports.verify_recovery(
            spark,
            source,
            catalog(spark, tiny),
            "v1",
            "v2",
            lake_path,
            empty_telemetry,
            deployment,
        ).count()
        == 4
    )
    assert "no registry" in caplog.text and "no audit log" in caplog.text
    batch_count = spark.read.parquet(lake_path).select("batch_id").distinct().count()
    assert (
        spark.read.parquet(deployment.report("recovery/lake")).first().batch_count
        == batch_count
    )


def test_gate_decisions_are_appended_to_the_retrain_log(spark, tiny, deployment):
    for _ in range(2):
        reports.gate_candidates(
            spark,
            table_path(tiny, "card_transactions"),
            catalog(spark, tiny),
            "v1",
            deployment,
        )
    assert [
        list(record) for record in read_json_lines(deployment.log(RETRAIN_LOG))
    ] == [RETRAIN_FIELDS] * 6


def test_request_retrains_is_idempotent(spark, tiny, deployment):
    initial_requests = reports.request_retrains(
        Telemetry.of_fleet(spark, tiny), deployment
    ).collect()
    assert initial_requests
    assert_same_rows(
        reports.request_retrains(Telemetry.of_fleet(spark, tiny), deployment),
        initial_requests,
    )

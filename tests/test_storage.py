"""Round-trip and idempotency tests for the storage layer."""

import json
import re
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from leeway.errors import LeewayError, MissingInputError
from leeway.jobs import ingest
from leeway.jobs.baseline import store_mixed_profile
from leeway.plans import ingestion
from leeway.session import materialize, ensure_checkpoint_dir, create_small_dataframe
from leeway.sources import metric_logs, profiles, schemas, storage
from leeway.sources.audit_logs import JSON_LINES_OPTIONS, audit_lines, parse_audit
from leeway.sources.registry import read_registry
from leeway.sources.tables import load, repartition_for_parallelism
from leeway.sources.telemetry import Telemetry
from leeway.spec import FeatureSpec
from tests.support import NAN, assert_same_rows, get_physical_plan

TOY_SPEC = FeatureSpec(
    "toy", {"x": "double", "kind": "string", "mood": "string"}, key="id", label="label"
)
EVENT_TIMESTAMP = datetime(2025, 3, 18, 12, 0, 0, 123456, tzinfo=timezone.utc)


def make_events_df(spark, *keys):
    rows = [
        (event_id, batch_id, None, 1.0, "a", None, 0, 0.5, 0, "v1")
        for batch_id, event_id in keys
    ]
    return create_small_dataframe(spark, rows, schemas.lake_schema(TOY_SPEC))


def test_compaction_leaves_one_file_per_closed_period_in_both_lakes(spark, tiny):
    periods = ingestion.compact_lake(spark, tiny).collect()
    total_rows = sum(
        load(spark, tiny, name).count() for name in ("card_lake", "bank_lake")
    )
    assert sum(row.row_count for row in periods) == total_rows
    assert sum(not row.is_closed for row in periods) == 2
    assert all(
        row.files_after == (1 if row.is_closed else row.files_before) for row in periods
    )
    assert all(row.files_before >= row.batch_count for row in periods)


def test_merge_rewrites_only_affected_partitions(spark, deployment):
    def merge_lines(*lines: tuple):
        rows = [
            (line_id, 1, EVENT_TIMESTAMP, batch_id, 10, "v1", 0.5, 0.5, 0.5)
            for line_id, batch_id in lines
        ]
        return metric_logs.ACCURACY.merge(
            create_small_dataframe(spark, rows, schemas.ACCURACY_LOG),
            deployment.table("log"),
        )

    before_df = merge_lines((1, 5), (2, 9000))
    after_df = merge_lines((3, 9000))
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "part=0" in unchanged_file
    assert_same_rows(
        after_df.select("batch_id", "line_id", "times_logged"),
        [(5, 1, 1), (9000, 3, 2)],
    )


def test_merge_preserves_edge_case_values(spark, deployment):
    versions = [
        None,
        "",
        " padded ",
        'a "quoted", comma',
        "two\nlines",
        "return\rfeed\r\n",
        "back\\slash\\",
        "#",
        "null",
        "版",
    ]
    rows = [
        (n, 1, EVENT_TIMESTAMP, n, 10, version, NAN, None, 0.1 + 0.2)
        for n, version in enumerate(versions)
    ]
    merged_df = metric_logs.ACCURACY.merge(
        create_small_dataframe(spark, rows, schemas.ACCURACY_LOG),
        deployment.table("log"),
    )
    assert_same_rows(merged_df.drop("times_logged"), rows, tolerance=0)


def test_incremental_merges_match_full_merge(spark, tiny, deployment):
    log = metric_logs.PSI
    lines_df = load(spark, tiny, "psi_log")
    assert (
        log.read_merged(spark, deployment.table("pieces")).isEmpty()
        and log.read(spark, deployment.log("psi")).isEmpty()
    )
    for predicate in ("line_id % 2 = 1", "line_id > 100", "true"):
        merged_df = log.merge(lines_df.filter(predicate), deployment.table("pieces"))
    assert_same_rows(merged_df, log.merge(lines_df, deployment.table("whole")))
    assert (
        merged_df.agg(F.sum("times_logged")).first()[0]
        == lines_df.count()
        > merged_df.count()
    )


def test_failed_write_preserves_current_generation(spark, deployment):
    path = deployment.table("merged")
    first_generation = storage.write_generation(
        spark, path, spark.range(3).write.parquet
    )

    def write_and_fail(output_dir: str):
        spark.range(9).write.parquet(output_dir)
        raise OSError("disk full")

    with pytest.raises(OSError):
        storage.write_generation(spark, path, write_and_fail)
    assert storage.get_current_generation(spark, path).endswith(first_generation)
    storage.write_generation(spark, path, spark.range(5).write.parquet)
    assert spark.read.parquet(storage.get_current_generation(spark, path)).count() == 5


def test_replace_table_overwrites_only_previous_output(spark, deployment):
    path = deployment.report("totals")
    for row_count in (3, 5):
        assert storage.replace_table(spark.range(row_count), path).count() == row_count
    Path(path, "notes.txt").write_text("kept")
    with pytest.raises(LeewayError, match="not replaced"):
        storage.replace_table(spark.range(1), path)
    assert Path(path, "notes.txt").exists()


def test_audit_import_round_trips_and_is_idempotent(spark, small, deployment):
    for _ in range(2):
        records_df = ingest.import_audit_logs(
            Telemetry.of_fleet(spark, small), deployment
        )
    stored_df = (
        spark.read.schema(records_df.schema)
        .options(**JSON_LINES_OPTIONS)
        .json(deployment.table("audit"))
    )
    assert_same_rows(stored_df, records_df.filter("is_valid"), tolerance=0)
    assert ingest.import_audit_logs(
        Telemetry.of_fleet(spark, deployment.table("nothing")), deployment
    ).isEmpty()


def test_message_quarantine_is_idempotent(spark, tiny, deployment):
    messages_df = load(spark, tiny, "inference_messages")
    first_run_rows = ingest.quarantine_messages(messages_df, deployment).collect()
    assert_same_rows(
        ingest.quarantine_messages(messages_df, deployment), first_run_rows
    )


def test_promotions_supersede_only_active_card_models_and_are_idempotent(
    spark, deployment, as_if_large
):
    entries = [
        {"version": "v1", "status": "active", "f1": 0.5},
        {"dataset": "bank_marketing", "status": "active"},
        {"status": "Active"},
    ]
    registry_df = create_small_dataframe(
        spark,
        [(10 * n, 1, json.dumps(entry)) for n, entry in enumerate(entries)],
        schemas.TABLES["registry_entries"],
    )
    outcomes = [
        (1, "SUCCESS", 0.6),
        (1, "REJECTED", 0.1),
        (1, "SUCCESS", 0.7),
        (1, "SUCCESS", 0.6),
        (2, "SUCCESS", 0.6),
    ]
    lines = [
        (
            n,
            monitor_id,
            "retrain_events.log",
            json.dumps({"status": status, "retrained_v2_f1": f1}),
        )
        for n, (monitor_id, status, f1) in enumerate(outcomes)
    ]
    audit_df = parse_audit(
        audit_lines(create_small_dataframe(spark, lines, schemas.TABLES["text_lines"]))
    )
    ingest.import_registry(registry_df, deployment)
    for batch_df in (audit_df.filter("line_id = 0"), audit_df, audit_df):
        ingest.register_promotions(batch_df, deployment)
    assert_same_rows(
        read_registry(spark, deployment.registry).select(
            "monitor_id", "seq", "model_version", "status", "positive_f1"
        ),
        [
            (1, 1, "v1", "superseded", 0.5),
            (1, 2, None, "active", None),
            (1, 3, None, "Active", None),
            (1, 4, "v3", "superseded", 0.6),
            (1, 5, "v4", "active", 0.7),
            (2, 1, "v1", "active", 0.6),
        ],
    )


def test_mixed_profile_is_single_document_regardless_of_task_count(
    spark, deployment, as_if_large
):
    categories = ["admin.", 'say "hi"', "", None, "看護師", "two\nlines", "}, {"] + [
        f"kind {n}" for n in range(300)
    ]
    for rows in (
        [(1.0, "old", "old")],
        [(float(n), category, "calm") for n, category in enumerate(categories)],
        [],
    ):
        stats_df = store_mixed_profile(
            create_small_dataframe(spark, rows, "x double, kind string, mood string"),
            TOY_SPEC,
            deployment,
        )
        flattened_df = profiles.flatten_profiles(
            profiles.read_profile_table(
                spark, deployment.profiles, [profiles.MIXED_PROFILE]
            )
        )
        assert_same_rows(
            flattened_df.drop("profile_name"),
            stats_df.filter("number IS NOT NULL"),
            tolerance=0,
        )
        assert profiles.read_documents(
            spark, deployment.profiles, [profiles.MIXED_PROFILE]
        )[0]["total_baseline_samples"] == len(rows)


def test_error_lists_missing_profiles(spark, deployment):
    with pytest.raises(MissingInputError, match="no profiles"):
        profiles.read_numeric_baseline(spark, deployment.profiles)
    profiles.write_profile(spark, deployment.profiles, profiles.SAMPLES_PROFILE, {})
    with pytest.raises(
        MissingInputError, match="card_profile, shap_baseline, bank_profile"
    ):
        ingest.import_profiles(spark, deployment.profiles, deployment)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        ensure_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)


def test_scan_is_repartitioned_only_below_default_parallelism(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in (1, 2 * num_cores):
        path = str(tmp_path / str(num_files))
        spark.range(400_000, numPartitions=num_files).select(
            xxhash64("id").alias("noise")
        ).write.parquet(path)
        assert (
            "Exchange"
            in get_physical_plan(
                repartition_for_parallelism(spark.read.parquet(path), path)
            )
        ) == (num_files < num_cores)

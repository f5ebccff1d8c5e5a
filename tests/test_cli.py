"""End-to-end CLI tests that run commands in sequence against one deployment directory, as an operator would."""

from pathlib import Path

import pytest

from leeway.cli import QUERIES, main
from leeway.sources.audit_logs import ALERT_LOG, RETRAIN_LOG
from leeway.sources.tables import load, table_path
from leeway.spec import BANK, CARD
from tests.support import read_json_lines


@pytest.fixture
def run(spark, deployment):
    def run_command(name: str, *options: str) -> None:
        assert main([name, "--deployment", deployment.root, *options]) == 0

    return run_command


def test_pipeline_from_csv_ingestion_to_retraining_and_reports(
    spark, small, tmp_path, deployment, run
):
    csv_path = str(tmp_path / "delivery")
    topic = table_path(small, "inference_messages")
    load(spark, small, "card_transactions").drop(CARD.key).write.csv(
        csv_path, header=True
    )
    source_args = ["--source", deployment.table("training-creditcard")]
    run("ingest", "--files", csv_path)
    run("train", *source_args, "--trees", "4")
    run("baseline", *source_args)
    run("retrain", *source_args, "--if-requested")
    assert read_json_lines(deployment.log(RETRAIN_LOG)) == []

    run("monitor", "--channel", topic, "--drain")
    for _ in range(2):
        run(
            "retrain", *source_args, "--if-requested", "--version", "v1", "--trees", "4"
        )
    run("dashboard")
    run("drift-report")
    run(
        "verify-recovery",
        *source_args,
        "--models",
        table_path(small, "stored_models"),
        "--old",
        "v1",
    )
    (summary,) = spark.read.parquet(deployment.report("dashboard/headlines")).collect()
    assert (
        summary.alerts == len(read_json_lines(deployment.log(ALERT_LOG))) > 0
        and summary.retrains == 1
    )
    assert summary.newest_batch and summary.active_version in ("V1", "V2")


def test_detects_simulated_severe_bank_drift(spark, tiny, tmp_path, deployment, run):
    csv_path = str(tmp_path / "contacts.csv")
    channel_args = ["--channel", str(tmp_path / "topic")]
    load(spark, tiny, "bank_contacts").drop(BANK.key).write.csv(
        csv_path, header=True, sep=";", escape='"'
    )
    dataset_args = ["--dataset", BANK.dataset]
    model_args = ["--models", table_path(tiny, "stored_models")]
    run("baseline", *dataset_args, "--source", csv_path)
    run("compare-scenarios", "--source", csv_path)
    run(
        "publish",
        *dataset_args,
        *model_args,
        *channel_args,
        "--source",
        csv_path,
        "--scenario",
        "severe",
    )
    run("monitor", *dataset_args, *channel_args, "--drain")
    run("score", *dataset_args, *model_args, *channel_args, "--drain")
    run("track-quality", *channel_args, "--drain")
    (measurements_path,) = Path(
        deployment.table("measurements-bank_marketing")
    ).iterdir()
    drifted_features = {
        row.feature
        for row in spark.read.parquet(str(measurements_path))
        .filter("is_drift")
        .collect()
    }
    assert "contact" in drifted_features and "loan" not in drifted_features


def test_queries_are_listed_and_run_by_name(spark, tiny, tmp_path, capsys):
    assert main(["list"]) == 0 and len(capsys.readouterr().out.splitlines()) == len(
        QUERIES
    )
    assert (
        main(
            [
                "query",
                "class_balance",
                "--data",
                tiny,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_missing_input_prints_one_line_error_and_exits_nonzero(
    spark, tiny, deployment, capsys
):
    assert (
        main(
            [
                "monitor",
                "--deployment",
                deployment.root,
                "--channel",
                table_path(tiny, "inference_messages"),
            ]
        )
        == 1
    )
    assert (
        capsys.readouterr().err
        == f"leeway monitor: no profiles at {deployment.profiles}\n"
    )

"""Test tables and events with user-defined column names."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit

from leeway.cli import main
from leeway.errors import DescriptionError, MissingInputError
from leeway.jobs.review import detect_table_drift
from leeway.plans import drift
from leeway.plans.inputs import catalog
from leeway.session import create_small_dataframe
from leeway.sources.audit_logs import ALERT_LOG
from leeway.sources.tables import load, table_path
from leeway.spec import CARD, build_feature_spec
from tests.support import NAN, assert_same_rows, read_json_lines

CARD_COLUMN_MAPPING = {name.capitalize(): name for name in CARD.features} | {
    "Time": "elapsed_s",
    "Class": CARD.label,
}
PARCELS_CONFIG = {
    "dataset": "parcels",
    "types": {"weight": "double", "depot": "string"},
    "columns": {"kg.net": "weight", "Depot No": "depot"},
}


def test_dataset_spec_must_be_complete_and_unambiguous(spark, deployment):
    assert build_feature_spec(
        {"dataset": CARD.dataset, "columns": CARD_COLUMN_MAPPING}
    ) == replace(CARD, columns=CARD_COLUMN_MAPPING)
    with pytest.raises(DescriptionError, match="mapped to weight"):
        build_feature_spec(PARCELS_CONFIG | {"columns": {"a": "weight", "b": "weight"}})
    with pytest.raises(DescriptionError, match="needs features"):
        build_feature_spec({"dataset": "parcels"})
    with pytest.raises(MissingInputError, match="kg.net, Depot No"):
        detect_table_drift(
            spark.range(1), build_feature_spec(PARCELS_CONFIG), col("id"), deployment
        )


def test_custom_table_drift_from_historical_baseline_appears_on_dashboard(
    spark, tmp_path, deployment
):
    rows = [(day, float(n), n % 2) for day in (-1, 0) for n in range(10)] + [
        (None, 1.0, 1),
        (0, NAN, 0),
        (0, None, 1),
    ]
    rows += [
        (day, 50.0, n % 2) for day in (1, 2, 3, 9) for n in range(9 if day == 2 else 10)
    ]
    parcels_df = create_small_dataframe(
        spark, rows, "day int, `kg.net` double, `Depot No` int"
    )
    parcels_df.withColumn("day", expr("date_add(date'2025-01-01', day)")).write.parquet(
        str(tmp_path / "parcels")
    )
    (tmp_path / "parcels.json").write_text(json.dumps(PARCELS_CONFIG))
    deployment_args = ["--deployment", deployment.root]
    spec_args = ["--describe", str(tmp_path / "parcels.json")]
    period_args = ["--date-column", "day", "--since", "2025-01-01", "--days", "1"]
    assert (
        main(
            [
                "review",
                *deployment_args,
                *spec_args,
                "--table",
                str(tmp_path / "parcels"),
                *period_args,
            ]
        )
        == 0
    )

    report_df = spark.read.parquet(deployment.report("review-parcels"))
    weight_drift_df = report_df.filter("feature = 'weight'").select(
        "batch_id", "value_count", "ks_stat", "alert"
    )
    assert_same_rows(
        weight_drift_df,
        [
            (0, 10, 0.0, False),
            (1, 10, 1.0, False),
            (3, 10, 1.0, False),
            (9, 10, 1.0, True),
        ],
    )
    depot_drift_df = report_df.filter("feature = 'depot'").select(
        "batch_id", "value_count", "baseline_count", "chi2"
    )
    assert_same_rows(
        depot_drift_df,
        [(0, 12, 10, 0.0), (1, 10, 10, 0.0), (3, 10, 10, 0.0), (9, 10, 10, 0.0)],
    )
    assert [
        alert["feature"]
        for alert in read_json_lines(f"{deployment.log(ALERT_LOG)}/parcels-review")
    ] == ["weight"]
    assert main(["dashboard", *deployment_args, "--dataset", "parcels"]) == 0
    (summary,) = spark.read.parquet(deployment.report("dashboard/headlines")).collect()
    assert (summary.newest_batch, summary.drifting_features, summary.alerts) == (
        9,
        1,
        1,
    )


def test_lineitem_drift_is_evaluated_for_each_week_after_baseline(spark, tiny):
    lineitem_df = spark.read.parquet(table_path(tiny, "lineitem")).selectExpr(
        "datediff(l_shipdate, '1997-01-01') AS day"
    )
    weekly_counts_df = (
        lineitem_df.filter("day >= 0")
        .groupBy(expr("day div 7"))
        .count()
        .filter("count >= 10")
    )
    expected_df = weekly_counts_df.select(
        "*", lit(lineitem_df.filter("day < 0").count()), lit(7)
    )
    actual_df = (
        drift.monitor_own_table(spark, tiny)
        .groupBy("batch_id", "value_count", "baseline_count")
        .count()
    )
    assert_same_rows(actual_df, expected_df)

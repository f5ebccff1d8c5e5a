"""Streaming results must match an uninterrupted run across micro-batch splits, restarts and crash recovery."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from leeway.errors import LeewayError
from leeway.functions.times import to_batch_id
from leeway.operators.profiling import fit_bins
from leeway.operators.reshape import union_all
from leeway.plans import streams
from leeway.plans.inputs import load_bank_shares, load_card_baseline, catalog
from leeway.session import create_small_dataframe
from leeway.sources import metric_logs, schemas
from leeway.sources.audit_logs import ALERT_LOG
from leeway.sources.catalog import ModelCatalog
from leeway.sources.channels import read_messages, read_parquet_stream
from leeway.sources.deployment import Deployment
from leeway.sources.events import parse_events
from leeway.sources.tables import load, table_path
from leeway.spec import BANK, CARD
from leeway.streaming.alerts import read_alerts, start_alerting
from leeway.streaming.closed_loop import ClosedLoopMonitor
from leeway.streaming.landing import start_ingestion
from leeway.streaming.monitor import DriftMonitor, Watch
from leeway.streaming.quality import (
    compute_quality_by_event_time,
    read_quality,
    start_quality_tracking,
)
from leeway.streaming.replay import replay_in_order
from leeway.streaming.scoring import StreamScorer
from tests.support import (
    NAN,
    StubModel,
    assert_same_rows,
    read_json_lines,
    collect_sorted_rows,
)

ALERT_FIELDS = [
    "alert_type",
    "feature",
    "psi_score",
    "ks_pvalue",
    "batch_id",
    "timestamp",
    "action",
    "monitor_id",
]

# Split the topic into three message ranges, with boundaries that fall mid-batch.
SPLIT_PREDICATES = [
    "message_id <= 1130",
    "message_id > 1130 AND message_id <= 1717",
    "message_id > 1717",
]


@pytest.fixture
def topic(tmp_path) -> str:
    return str(tmp_path / "topic")


@pytest.fixture(scope="module")
def messages(spark, small):
    return load(spark, small, "inference_messages")


@pytest.fixture(scope="module")
def card_watch(spark, small) -> Watch:
    return Watch(
        CARD,
        load_card_baseline(spark, small),
        explained_model=catalog(spark, small).load("v1"),
    )


@pytest.fixture(scope="module")
def uninterrupted(spark, messages, card_watch, tmp_path_factory) -> DriftMonitor:
    monitor = DriftMonitor(
        spark,
        Deployment(str(tmp_path_factory.mktemp("whole"))),
        card_watch,
        open_batches=0,
    )
    monitor.process(messages, epoch=0)
    return monitor


def append_to_topic(df, topic: str):
    df.write.mode("append").parquet(topic)


def delete_last_commit(checkpoint_dir: str):
    """Simulate a crash after the sink write but before Spark commits the micro-batch to the checkpoint."""
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    for file in last_commit.parent.iterdir():
        if file.name.lstrip(".").partition(".")[0] == last_commit.name:
            file.unlink()


def make_batch_messages(spark, batch_id: int, values, payload: str | None = None):
    """Build a batch of synthetic card messages, one per v14 value, optionally overriding their payload."""
    events = [
        {
            "event_id": "e",
            "dataset": CARD.dataset,
            "model_version": "v1",
            "features": {"v14": v},
        }
        for v in values
    ]
    received_at = datetime.fromtimestamp(10 * batch_id, timezone.utc)
    return create_small_dataframe(
        spark,
        [(0, received_at, payload or json.dumps(event)) for event in events],
        schemas.MESSAGES,
    )


def select_metrics(df):
    return df.drop("line_id", "window_end")


def read_logged_alerts(deployment: Deployment) -> list[tuple]:
    return collect_sorted_rows(
        (alert["batch_id"], alert["feature"])
        for alert in read_json_lines(deployment.log(ALERT_LOG))
    )


def test_late_messages_update_closed_batches(
    spark, messages, card_watch, uninterrupted, deployment
):
    is_late = expr("message_id % 7 = 0 AND message_id > 1500")
    monitor = DriftMonitor(spark, deployment, card_watch, open_batches=0)
    for epoch, micro_batch_df in enumerate(
        [messages.filter(~is_late), messages.filter("false"), messages.filter(is_late)]
    ):
        monitor.process(micro_batch_df, epoch)
    assert_same_rows(
        select_metrics(monitor.verdicts()), select_metrics(uninterrupted.verdicts())
    )
    alerts = read_logged_alerts(deployment)
    assert len(set(alerts)) == len(alerts) and set(alerts) >= set(
        read_logged_alerts(uninterrupted.deployment)
    )


def test_future_dated_messages_do_not_close_batches(spark, card_watch, deployment):
    baseline_values = card_watch.numeric.samples["v14"]
    future_batch_id = 10**9
    monitor = DriftMonitor(spark, deployment, Watch(CARD, card_watch.numeric))
    future_dfs = [
        make_batch_messages(spark, 9000, [0] * 20, "junk"),
        make_batch_messages(spark, 9000, [0]),
    ]
    future_dfs.append(make_batch_messages(spark, future_batch_id, [0] * 20))
    monitor.process(
        union_all(
            [
                *[
                    make_batch_messages(spark, batch_id, [99] * 10)
                    for batch_id in (1, 2, 3)
                ],
                *future_dfs,
            ]
        ),
        0,
    )
    monitor.process(
        union_all(
            make_batch_messages(spark, batch_id, baseline_values)
            for batch_id in (1, 2, 3)
        ),
        1,
    )
    monitor.finish()
    monitor.process(make_batch_messages(spark, 4, [99] * 10), 2)
    monitor.process(make_batch_messages(spark, 4, baseline_values), 3)
    monitor.finish()
    psi_df = metric_logs.PSI.read(spark, deployment.log("psi")).select(
        "batch_id", "record_count", "is_drift"
    )
    assert_same_rows(
        psi_df,
        [(batch_id, len(baseline_values) + 10, False) for batch_id in (1, 2, 3, 4)],
    )
    assert (
        read_logged_alerts(deployment) == [] and not Path(deployment.requests).exists()
    )


def test_lake_rejects_second_stream_writer(spark, small, uninterrupted):
    stream_df = read_messages(spark, table_path(small, "inference_messages"))
    with pytest.raises(LeewayError, match="written by the stream monitor-creditcard"):
        start_ingestion(stream_df, uninterrupted.deployment, [CARD, BANK])


def test_chunked_bank_backfill_matches_single_trigger(spark, small, deployment):
    config = Watch(BANK, category_shares=load_bank_shares(spark, small))
    trigger_count = 0
    for stream_df in replay_in_order(
        spark,
        table_path(small, "inference_messages"),
        schemas.MESSAGES,
        to_batch_id("received_at"),
        1200,
    ):
        monitor = DriftMonitor(spark, deployment, config, open_batches=0)
        trigger_count = trigger_count + 1
        monitor.start(stream_df).awaitTermination()
    expected_df = streams.monitor_bank_stream(spark, small)
    assert trigger_count == 3 and read_logged_alerts(deployment) == collect_sorted_rows(
        expected_df.filter("alert").select("batch_id", "feature")
    )
    assert_same_rows(
        metric_logs.CATEGORICAL.read(spark, deployment.log("categorical")).select(
            "batch_id", "feature", "psi", "chi2", "p_value"
        ),
        expected_df.selectExpr(
            "batch_id", "feature", "round(psi, 4)", "round(chi2, 2)", "p_value"
        ),
    )


def test_lake_write_failure_fails_streaming_query(spark, tiny, deployment):
    Path(deployment.root).mkdir()
    Path(deployment.root, "lake").write_text("a file where the folder should be")
    with pytest.raises(StreamingQueryException):
        start_ingestion(
            read_messages(spark, table_path(tiny, "inference_messages")),
            deployment,
            [CARD],
        ).awaitTermination()


def test_late_and_retried_events_update_their_windows(
    spark, messages, topic, deployment
):
    for predicate in ("message_id % 2 = 0", "message_id % 2 = 1 OR message_id < 500"):
        append_to_topic(messages.filter(predicate), topic)
        start_quality_tracking(
            read_messages(spark, topic), deployment, [CARD, BANK]
        ).awaitTermination()
        delete_last_commit(deployment.state("quality/checkpoint"))
    assert_same_rows(
        read_quality(spark, deployment),
        compute_quality_by_event_time(messages, [CARD, BANK]),
    )


def test_running_scorer_hot_reloads_promoted_model(
    spark, small, messages, topic, deployment
):
    models_df = load(spark, small, "stored_models")
    promoted_at = (
        models_df.filter("model_version = 'v2'")
        .first()
        .promoted_at.astimezone(timezone.utc)
    )
    append_to_topic(models_df.filter("model_version = 'v1'"), deployment.catalog)
    append_to_topic(messages.filter(col("received_at") < promoted_at), topic)
    scorer = StreamScorer(
        spark, deployment, ModelCatalog(spark, deployment.catalog, CARD)
    )
    query = scorer.start(read_messages(spark, topic), live=True)
    try:
        query.processAllAvailable()
        append_to_topic(models_df.filter("model_version != 'v1'"), deployment.catalog)
        append_to_topic(messages.filter(col("received_at") >= promoted_at), topic)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = streams.score_stream_hot_reload(spark, small).collect()
    assert_same_rows(scorer.scored(), expected)

    delete_last_commit(deployment.state("scoring-creditcard"))
    backdated_message = (
        -1,
        promoted_at - timedelta(days=900),
        '{"event_id": "early", "dataset": "creditcard"}',
    )
    append_to_topic(
        create_small_dataframe(spark, [backdated_message], schemas.MESSAGES), topic
    )
    scorer.start(read_messages(spark, topic)).awaitTermination()
    assert_same_rows(scorer.scored(), [*expected, (-1, "early", None, None, None)])


def test_onnx_serving_matches_card_forests_and_scores_bank_events(spark, tiny):
    served_df = streams.serve_onnx_stream(spark, tiny)
    expected_df = streams.score_stream_hot_reload(spark, tiny)
    assert_same_rows(
        served_df.filter(col("dataset") == CARD.dataset).drop("dataset"),
        expected_df,
        tolerance=1e-5,
    )
    complete_events_df = parse_events(
        load(spark, tiny, "inference_messages"), [BANK]
    ).dropna(subset=BANK.numeric)
    assert (
        served_df.filter(
            "model_version = 'v1_bank' AND probability IS NOT NULL"
        ).count()
        == complete_events_df.count()
        > 0
    )


def test_scorer_reloads_onnx_model_and_keeps_it_when_next_is_corrupt(
    spark, tiny, deployment
):
    def promote_model(version: str, batch_id: int, onnx_bytes: bytes) -> None:
        row = (
            version,
            CARD.dataset,
            datetime.fromtimestamp(10 * batch_id, timezone.utc),
            None,
            onnx_bytes,
            None,
        )
        append_to_topic(
            create_small_dataframe(spark, [row], schemas.STORED_MODELS),
            deployment.catalog,
        )

    scorer, onnx_bytes = (
        StreamScorer(spark, deployment, ModelCatalog(spark, deployment.catalog, CARD)),
        b"",
    )
    for batch_id, version in enumerate(["v1", "v2", "broken"]):
        onnx_bytes = (
            onnx_bytes[:200]
            if version == "broken"
            else catalog(spark, tiny).onnx_file(version)
        )
        promote_model(version, batch_id, onnx_bytes)
        scorer.process(make_batch_messages(spark, batch_id, [0]), batch_id, "scoring")
    assert collect_sorted_rows(scorer.scored().select("model_version")) == [
        ("v1",),
        ("v2",),
        ("v2",),
    ]
    assert scorer.in_force == "v2" and "cannot load" in scorer.rejected["broken"]


def test_run_length_state_persists_across_restarts(spark, small, deployment):
    for stream_df in replay_in_order(
        spark, table_path(small, "psi_log"), schemas.PSI_LOG, col("line_id"), 800
    ):
        start_alerting(stream_df, deployment).awaitTermination()
        delete_last_commit(deployment.state("alerting/checkpoint"))
    expected_df = streams.sustained_alerts_stream(spark, small)
    assert_same_rows(
        read_alerts(spark, deployment).select(expected_df.columns), expected_df
    )
    assert read_logged_alerts(deployment) == collect_sorted_rows(
        expected_df.select("batch_id", "feature")
    )


def test_alerting_ignores_replayed_and_late_drift_results(
    spark, messages, topic, deployment
):
    window_end = messages.first().received_at.astimezone(timezone.utc)
    micro_batches = [
        [(5, True, 0.3), (6, True, 0.3), (6, False, 0.0)],
        [(2, False, 0.0), (7, None, 0.0), (9, True, NAN), (9, True, 0.3)],
    ]
    micro_batches += [[(10, True, 0.3), (11, True, 0.3), (40, True, None)]]
    for epoch, drift_results in enumerate(micro_batches):
        rows = [
            (10 * epoch + n, 1, window_end, batch_id, 50, "x", psi, 0.5, 0.0, is_drift)
            for n, (batch_id, is_drift, psi) in enumerate(drift_results)
        ]
        append_to_topic(
            create_small_dataframe(spark, rows[::-1], schemas.PSI_LOG), topic
        )
        start_alerting(
            read_parquet_stream(spark, topic, schemas.PSI_LOG), deployment
        ).awaitTermination()
    alerts_df = read_alerts(spark, deployment).select(
        "batch_id", "run_length", "psi", "window_end"
    )
    assert_same_rows(alerts_df, [(9, 3, NAN, window_end), (40, 6, None, window_end)])


def test_monitoring_continues_during_background_retraining(
    spark, card_watch, deployment
):
    retrain_unblocked = Event()
    retrain_result = SimpleNamespace(is_promoted=True, version="v2")
    retrainer = SimpleNamespace(
        spark=spark, deployment=deployment, model_of=lambda _: StubModel("1D")
    )
    retrainer.run = lambda *_: retrain_unblocked.wait(300) and retrain_result
    monitor = ClosedLoopMonitor(
        retrainer,
        Watch(CARD, card_watch.numeric),
        "v1",
        StubModel("0D"),
        0,
        in_background=True,
    )
    for epoch, batch_ids in enumerate([(1, 2, 3, 4), (5, 6)]):
        monitor.process(
            union_all(
                make_batch_messages(spark, batch_id, [99] * 10)
                for batch_id in batch_ids
            ),
            epoch,
        )
    assert (
        read_logged_alerts(deployment) == [(3, "v14"), (6, "v14")]
        and monitor.served().count() == 3
    )
    retrain_unblocked.set()
    monitor.finish()
    expected = [
        (batch_id, "v1" if batch_id <= 3 else "v2", int(batch_id % 3 == 0))
        for batch_id in range(1, 7)
    ]
    assert_same_rows(
        monitor.served().select("batch_id", "model_version", "alerts"), expected
    )

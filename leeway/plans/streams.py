"""Queries that run a streaming job to completion over a stored table and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from leeway.functions.columns import is_complete
from leeway.functions.times import to_batch_id
from leeway.jobs.retrain import Retrainer
from leeway.operators.reshape import tagged_union
from leeway.plans.inputs import (
    BASELINE_VERSION,
    load_bank_shares,
    load_card_baseline,
    catalog,
    round_p_value,
)
from leeway.sources import schemas
from leeway.sources.catalog import ModelCatalog
from leeway.sources.deployment import Deployment
from leeway.sources.lake import read_lake
from leeway.sources.tables import load, table_path
from leeway.spec import BANK, CARD, FeatureSpec
from leeway.streaming.alerts import read_alerts, start_alerting
from leeway.streaming.closed_loop import ClosedLoopMonitor
from leeway.streaming.landing import start_ingestion
from leeway.streaming.monitor import DriftMonitor, Watch
from leeway.streaming.quality import read_quality, start_quality_tracking
from leeway.streaming.replay import replay, replay_in_order
from leeway.streaming.scoring import StreamScorer, start_scoring


def monitor_card_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drift metrics, alerts, model quality and SHAP attribution for each batch of card events."""
    model = catalog(spark, data_dir).load(BASELINE_VERSION)
    config = Watch(
        CARD, numeric=load_card_baseline(spark, data_dir), explained_model=model
    )
    monitor = _backfill(
        DriftMonitor(
            spark, Deployment.scratch(spark, "monitor"), config, open_batches=0
        ),
        data_dir,
    )
    return monitor.verdicts().select(
        *["batch_id", "feature", "record_count", "psi", "ks_stat"],
        round_p_value("ks_pvalue"),
        *["is_drift", "alert", "positive_f1", "batch_shap"],
    )


def monitor_bank_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorical drift metrics and alerts for each batch of bank events."""
    config = Watch(BANK, category_shares=load_bank_shares(spark, data_dir))
    monitor = _backfill(
        DriftMonitor(
            spark, Deployment.scratch(spark, "monitor"), config, open_batches=0
        ),
        data_dir,
    )
    sample_size = col("record_count").alias("sample_size")
    return monitor.verdicts().select(
        "batch_id",
        "feature",
        sample_size,
        "psi",
        "chi2",
        round_p_value("p_value"),
        "cramers_v",
        "is_drift",
        "alert",
    )


def closed_loop_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch alerts, the single retrain request, and the F1 of the baseline or retrained model."""
    training_df = load(spark, data_dir, "card_transactions")
    model_catalog = catalog(spark, data_dir)
    retrainer = Retrainer.for_catalog(
        training_df, Deployment.scratch(spark, "loop"), model_catalog
    )
    config = Watch(CARD, numeric=load_card_baseline(spark, data_dir))
    model = model_catalog.load(BASELINE_VERSION)
    monitor = _backfill(
        ClosedLoopMonitor(retrainer, config, BASELINE_VERSION, model, open_batches=0),
        data_dir,
    )
    version_label = when(
        col("model_version") == BASELINE_VERSION, BASELINE_VERSION
    ).otherwise("candidate")
    return monitor.served().withColumn("model_version", version_label)


def score_stream_hot_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card event with the model that was active when it arrived."""
    scorer = StreamScorer(
        spark, Deployment.scratch(spark, "scoring"), catalog(spark, data_dir)
    )
    scorer.start(_replay_messages(spark, data_dir)).awaitTermination()
    return scorer.scored()


def serve_onnx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score card and bank events in one stream, each with the ONNX model that was active for its dataset."""
    deployment = Deployment.scratch(spark, "serving")
    catalog_path = table_path(data_dir, "stored_models")
    catalogs = [
        ModelCatalog(spark, catalog_path, spec, onnx_only=True) for spec in (CARD, BANK)
    ]
    scorers = [
        StreamScorer(spark, deployment, model_catalog) for model_catalog in catalogs
    ]
    start_scoring(scorers, _replay_messages(spark, data_dir)).awaitTermination()
    scored = tagged_union(
        {scorer.dataset: scorer.scored() for scorer in scorers}, "dataset"
    )
    return scored.select(
        "message_id",
        "event_id",
        "dataset",
        "model_version",
        "probability",
        "predicted_label",
    )


def stream_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full stream into the card and bank lakes and return per-batch totals."""
    deployment = Deployment.scratch(spark, "landing")
    start_ingestion(
        _replay_messages(spark, data_dir), deployment, [CARD, BANK]
    ).awaitTermination()

    def summarize(spec: FeatureSpec, amount_col: str) -> DataFrame:
        lake_df = read_lake(spark, deployment.lake(spec), spec)
        return lake_df.groupBy("batch_id").agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_events"),
            count_if(is_complete(spec.numeric, spec.categorical)).alias(
                "complete_rows"
            ),
            count_if(col("true_label") == 1).alias("positives"),
            coalesce(F.sum(amount_col), lit(0.0)).alias("money_sum"),
        )

    return tagged_union(
        {
            CARD.dataset: summarize(CARD, "amount"),
            BANK.dataset: summarize(BANK, "balance"),
        },
        "dataset",
    )


def event_time_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model quality per dataset and 10-second event-time window.

    Retries are deduplicated, and late events are counted in their event-time window.
    """
    deployment = Deployment.scratch(spark, "quality")
    start_quality_tracking(
        _replay_messages(spark, data_dir), deployment, [CARD, BANK]
    ).awaitTermination()
    return read_quality(spark, deployment)


def sustained_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the PSI log and return the alerts that a live consumer would have raised."""
    deployment = Deployment.scratch(spark, "alerting")
    log_path = table_path(data_dir, "psi_log")
    for drift_results in replay_in_order(
        spark, log_path, schemas.PSI_LOG, col("line_id")
    ):
        start_alerting(drift_results, deployment).awaitTermination()
    return read_alerts(spark, deployment).select(
        "monitor_id", "feature", "batch_id", "line_id", "run_length", "psi"
    )


def _replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, table_path(data_dir, "inference_messages"), schemas.MESSAGES)


def _backfill(monitor: DriftMonitor, data_dir: str) -> DriftMonitor:
    """Replay stored messages through the monitor. Chunks end on batch boundaries, so no batch needs to stay open."""
    messages_path = table_path(data_dir, "inference_messages")
    for messages in replay_in_order(
        monitor.spark, messages_path, schemas.MESSAGES, to_batch_id("received_at")
    ):
        monitor.start(messages).awaitTermination()
    return monitor

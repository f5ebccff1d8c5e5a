"""Streaming model quality metrics by event time."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    floor,
    sha2,
    timestamp_seconds,
    unhex,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from leeway.functions.times import BATCH_SECONDS, to_batch_id, parse_iso_timestamp
from leeway.operators.metrics import (
    CONFUSION_CELLS,
    confusion_count_exprs,
    if_judged,
    add_classification_metrics,
)
from leeway.session import persisted
from leeway.sources import storage
from leeway.sources.deployment import Deployment
from leeway.sources.events import parse_events
from leeway.spec import FeatureSpec
from leeway.streaming.triggers import start_stream

_KEY_COLUMNS = ["dataset", "window_start"]
_COUNT_COLUMNS = ["event_count", *CONFUSION_CELLS]
_WINDOW_COUNTS_SCHEMA = f"dataset string, window_start timestamp, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, hour bigint"


def compute_quality_by_event_time(
    messages: DataFrame, specs: Sequence[FeatureSpec]
) -> DataFrame:
    """Compute counts and quality metrics per dataset and 10-second event-time window, deduplicating retries."""
    return _compute_quality_metrics(
        _count_by_window(_parse_windowed_events(messages, specs).distinct())
    )


def start_quality_tracking(
    messages: DataFrame,
    deployment: Deployment,
    specs: Sequence[FeatureSpec],
    live: bool = False,
) -> StreamingQuery:
    """Incrementally maintain one stored row per window of ``compute_quality_by_event_time``.

    There is no watermark because late events must not be dropped, so the state grows by one digest per message.
    Deduplication uses an aggregation, which unlike ``dropDuplicates`` combines bursts of retries before the shuffle.
    """
    events = _parse_windowed_events(messages, specs)
    is_new = (F.min("trigger") == F.max("trigger")).alias("is_new")
    deduped = (
        events.withColumn("trigger", current_timestamp())
        .groupBy(*events.columns)
        .agg(is_new)
    )
    checkpoint = deployment.state("quality/checkpoint")
    return start_stream(
        deduped.filter("is_new"),
        partial(_upsert_window_counts, deployment),
        checkpoint,
        live,
        mode="update",
    )


def read_quality(spark: SparkSession, deployment: Deployment) -> DataFrame:
    return _compute_quality_metrics(
        storage.read_or_empty(spark, deployment.table("quality"), _WINDOW_COUNTS_SCHEMA)
    )


def _parse_windowed_events(
    messages: DataFrame, specs: Sequence[FeatureSpec]
) -> DataFrame:
    events = parse_events(messages, specs, with_features=False).select(
        unhex(sha2("payload", 256)).alias("digest"),
        "dataset",
        timestamp_seconds(
            to_batch_id(parse_iso_timestamp("event_time")) * BATCH_SECONDS
        ).alias("window_start"),
        "true_label",
        "predicted_label",
    )
    return events.filter("window_start IS NOT NULL")


def _count_by_window(events: DataFrame) -> DataFrame:
    confusion_counts = confusion_count_exprs("true_label", "predicted_label")
    return events.groupBy(*_KEY_COLUMNS).agg(
        count("*").alias("event_count"), *confusion_counts
    )


def _compute_quality_metrics(counts: DataFrame) -> DataFrame:
    metric_cols = map(if_judged, ["positive_f1", "accuracy"])
    return add_classification_metrics(counts).select(
        *_KEY_COLUMNS, "event_count", "judged_count", *metric_cols
    )


def _upsert_window_counts(
    deployment: Deployment, new_events: DataFrame, epoch: int
) -> None:
    """Merge new events into the window counts and overwrite the affected hour partitions.

    The merged partitions are staged first. A retried epoch rewrites them from staging, so nothing is double-counted.
    """
    spark = new_events.sparkSession
    table_path = deployment.table("quality")
    staging_path = deployment.state("quality/staged")
    epoch_marker = deployment.state("quality/staged-epoch")
    new_counts = _count_by_window(new_events).withColumn(
        "hour", floor(unix_seconds("window_start") / 3600)
    )
    with persisted(new_counts):
        # Spark commits a partition's state only after the sink has fully consumed that partition.
        min_hour, max_hour = new_counts.agg(F.min("hour"), F.max("hour")).first()
        if not storage.exists(spark, epoch_marker) or storage.read_document(
            spark, epoch_marker
        ) != str(epoch):
            existing = storage.read_or_empty(
                spark, table_path, _WINDOW_COUNTS_SCHEMA
            ).filter(col("hour").between(min_hour, max_hour))
            combined = new_counts.unionByName(
                existing.join(new_counts, "hour", "left_semi")
            ).repartition("hour")
            merged = combined.groupBy(*_KEY_COLUMNS, "hour").agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
            )
            storage.replace_table(merged, staging_path)
            storage.write_document(spark, epoch_marker, str(epoch))
    staged = storage.read_or_empty(spark, staging_path, _WINDOW_COUNTS_SCHEMA)
    staged.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("hour").parquet(table_path)

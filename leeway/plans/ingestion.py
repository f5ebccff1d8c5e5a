"""Queries that ingest raw files, messages and logs into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
)

from leeway.functions.columns import number
from leeway.functions.times import parse_iso_timestamp
from leeway.jobs import ingest
from leeway.operators.labelled import binary_label_expr
from leeway.operators.reshape import tagged_union, union_all
from leeway.session import run_concurrently, materialize
from leeway.sources import lake as lakes
from leeway.sources import metric_logs
from leeway.sources.csv_files import BANK_CSV, CARD_CSV, CsvLayout
from leeway.sources.deployment import Deployment
from leeway.sources.events import parse_events
from leeway.sources.lake import read_lake, replace_batches
from leeway.sources.tables import load, table_path
from leeway.sources.telemetry import Telemetry
from leeway.spec import BANK, CARD, FeatureSpec


def ingest_card_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the card CSV files and return each data row's typed values or quarantine reason."""
    valid_rows, quarantined_rows = _ingest(spark, data_dir, CARD_CSV)
    return union_all([valid_rows, quarantined_rows]).select(
        "line_id", "monitor_id", "problem", *CARD_CSV.types
    )


def ingest_bank_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bank CSV files and return each data row's typed values and label, or its quarantine reason."""
    valid_rows, quarantined_rows = _ingest(spark, data_dir, BANK_CSV)
    labelled_rows = valid_rows.withColumn("label", binary_label_expr(BANK))
    return union_all([labelled_rows, quarantined_rows]).select(
        "line_id", "monitor_id", "problem", *BANK.features, "label"
    )


def parse_card_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse card events from the raw messages into flat, typed columns."""
    return parse_events(
        load(spark, data_dir, "inference_messages", spread=True), [CARD]
    ).select(
        "message_id",
        "event_id",
        parse_iso_timestamp("event_time").alias("event_time"),
        *CARD.features,
        *["predicted_label", "predicted_probability", "true_label", "model_version"],
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that are neither card nor bank events, with the rejection reason."""
    messages = load(spark, data_dir, "inference_messages", spread=True)
    return ingest.quarantine_messages(messages, Deployment.scratch(spark, "quarantine"))


def lake_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write card events by batch, rewrite batches that need deduplication, and return per-batch totals."""
    events = load(spark, data_dir, "card_lake")
    lake_path = Deployment.scratch(spark, "lake").lake(CARD)
    replace_batches(events, lake_path, CARD)
    stats_before = ingest.deduplicate_batches(events, lake_path, CARD)
    stats_after = (
        read_lake(spark, lake_path, CARD)
        .groupBy("batch_id")
        .agg(
            count("*").alias("rows_after"),
            count_if(col("true_label") == 1).alias("positives"),
            coalesce(F.sum(number("amount")), lit(0.0)).alias("amount_sum"),
        )
    )
    return stats_before.join(stats_after, "batch_id")


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both lakes by batch, compact them, and return per-minute totals with file counts before and after."""
    tables = [(CARD, "card_lake", "amount"), (BANK, "bank_lake", "balance")]
    jobs = {
        spec.dataset: partial(_compact, load(spark, data_dir, name), spec, amount_col)
        for spec, name, amount_col in tables
    }
    return tagged_union(
        dict(zip(jobs, run_concurrently(spark, jobs.values()))), "dataset"
    )


def metric_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the three metric logs so replayed records replace earlier ones, and return the result."""
    merged = ingest.merge_metric_logs(
        Telemetry.of_fleet(spark, data_dir), Deployment.scratch(spark, "logs")
    )
    summaries = {
        log.name: merged[log.name].select(
            "monitor_id",
            "batch_id",
            "feature" if "feature" in log.keys else lit("*").alias("feature"),
            "line_id",
            "window_end",
            "times_logged",
            col(log.headline).alias("headline"),
        )
        for log in (metric_logs.PSI, metric_logs.ACCURACY, metric_logs.SHAP)
    }
    return tagged_union(summaries, "log_name")


def import_audit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the alert and retrain logs into one typed table."""
    return ingest.import_audit_logs(
        Telemetry.of_fleet(spark, data_dir), Deployment.scratch(spark, "audit")
    )


def import_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored profiles into one row per numeric value."""
    return ingest.import_profiles(
        spark,
        table_path(data_dir, "profile_files"),
        Deployment.scratch(spark, "profiles"),
    )


def _compact(events: DataFrame, spec: FeatureSpec, money: str) -> DataFrame:
    spark = events.sparkSession
    path = Deployment.scratch(spark, "lake").lake(spec)
    period = floor(col("batch_id") / lakes.PERIOD_BATCHES)
    replace_batches(events, path, spec)
    uncompacted_by_period = lakes.read_with_files(spark, path, spec).groupBy(
        period.alias("period_no")
    )
    stats_before = materialize(
        uncompacted_by_period.agg(count_distinct("file").alias("files_before"))
    )
    lakes.compact_lake(spark, path, spec)
    stats_after = (
        lakes.read_with_files(spark, path, spec)
        .groupBy(period.alias("period_no"))
        .agg(
            bool_and("is_compacted").alias("is_closed"),
            count_distinct("batch_id").alias("batch_count"),
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_events"),
            count_if(col("true_label") == 1).alias("positives"),
            coalesce(F.sum(number(money)), lit(0.0)).alias("money_sum"),
            count_distinct("file").alias("files_after"),
        )
    )
    return stats_after.join(stats_before, "period_no").select(
        *stats_after.columns[:-1], "files_before", "files_after"
    )


def _ingest(
    spark: SparkSession, data_dir: str, layout: CsvLayout
) -> tuple[DataFrame, DataFrame]:
    lines = load(spark, data_dir, "text_lines", spread=True).filter(
        col("file_name") == layout.file_name
    )
    return ingest.ingest_csv(
        lines, layout, "monitor_id", Deployment.scratch(spark, "ingest")
    )

"""Jobs that ingest raw data, logs, profiles and registries into typed tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from leeway.errors import MissingInputError
from leeway.operators.joins import salted_join
from leeway.operators.registry import (
    extract_promotions,
    add_sequence_numbers,
    parse_entries,
)
from leeway.session import run_concurrently, materialize, persisted
from leeway.sources import profiles, storage
from leeway.sources.audit_logs import JSON_LINES_OPTIONS
from leeway.sources.csv_files import CsvLayout, parse_csv_lines
from leeway.sources.deployment import Deployment
from leeway.sources.events import get_rejected_messages
from leeway.sources.lake import replace_batches
from leeway.sources.metric_logs import ACCURACY, PSI, SHAP
from leeway.sources.registry import register, write_registry
from leeway.sources.telemetry import Telemetry
from leeway.spec import CARD, SPECS, FeatureSpec


def ingest_csv(
    lines_df: DataFrame, layout: CsvLayout, file_key: str, deployment: Deployment
) -> tuple[DataFrame, DataFrame]:
    """Write valid CSV rows to the training table and quarantine invalid lines with their raw text and error reason."""
    if lines_df.isEmpty():
        raise MissingInputError(f"no {layout.file_name} was delivered")
    spec = layout.spec
    parsed_df = parse_csv_lines(
        lines_df.select("line_id", file_key, "line_text"), layout, file_key
    )
    parsed_df = parsed_df.withColumn(
        "line_text", when(col("problem").isNotNull(), col("line_text"))
    )
    valid_df = (
        parsed_df.filter("problem IS NULL")
        .drop("problem", "line_text")
        .withColumn(spec.key, col("line_id"))
    )
    invalid_df = parsed_df.filter("problem IS NOT NULL").select(
        "line_id", file_key, "problem", "line_text"
    )
    with persisted(parsed_df):
        return (
            storage.replace_table(
                valid_df, deployment.table(f"training-{spec.dataset}")
            ),
            storage.replace_table(
                invalid_df, deployment.table(f"quarantine-{spec.dataset}")
            ),
        )


def quarantine_messages(messages_df: DataFrame, deployment: Deployment) -> DataFrame:
    """Append messages that are not valid events of a known dataset to the quarantine table, and return the table."""
    rejected_df = get_rejected_messages(messages_df, list(SPECS.values()))
    return storage.append_new(
        rejected_df, deployment.table("quarantine-messages"), ["message_id"]
    )


def deduplicate_batches(
    events_df: DataFrame, lake_path: str, spec: FeatureSpec
) -> DataFrame:
    """Deduplicate each batch of ``events_df`` that contains duplicate events and overwrite it in the lake.

    Returns each batch's ``rows_before`` count and whether it was ``replaced``.
    """
    batches_df = materialize(
        events_df.groupBy("batch_id", "event_id")
        .count()
        .groupBy("batch_id")
        .agg(
            F.sum("count").alias("rows_before"), (F.max("count") > 1).alias("replaced")
        )
    )
    affected_df = salted_join(
        events_df,
        batches_df.filter("replaced").select("batch_id"),
        ["batch_id"],
        spread_by=["event_id"],
    )
    replace_batches(affected_df.distinct(), lake_path, spec)
    return batches_df


def merge_metric_logs(
    telemetry: Telemetry, deployment: Deployment
) -> Mapping[str, DataFrame]:
    """Merge the append-only metric logs to one row per key, and return the stored results by log name."""
    sources = [
        (PSI, telemetry.psi),
        (ACCURACY, telemetry.accuracy),
        (SHAP, telemetry.shap),
    ]
    merge_tasks = {
        log.name: partial(log.merge, df, deployment.table(f"merged-{log.name}-log"))
        for log, df in sources
    }
    return dict(
        zip(
            merge_tasks,
            run_concurrently(telemetry.psi.sparkSession, merge_tasks.values()),
        )
    )


def import_audit_logs(telemetry: Telemetry, deployment: Deployment) -> DataFrame:
    """Append new valid records to the audit table as JSON Lines. Return all records, including malformed ones."""
    records_df = telemetry.audit.drop("line_text")
    key_cols = ["monitor_id", "kind", "line_id"]
    storage.append_new(
        records_df.filter("is_valid"),
        deployment.table("audit"),
        key_cols,
        "json",
        JSON_LINES_OPTIONS,
    )
    return records_df


def import_profiles(
    spark: SparkSession, source: str, deployment: Deployment
) -> DataFrame:
    """Flatten the numeric values of all four profiles into one table, write it, and return the stored table."""
    profiles_df = profiles.read_profile_table(spark, source, profiles.PROFILE_NAMES)
    found_names = [name for (name,) in profiles_df.select("profile_name").collect()]
    profiles.require_profiles(found_names, profiles.PROFILE_NAMES, source)
    return storage.replace_table(
        profiles.flatten_profiles(profiles_df), deployment.table("profiles")
    )


def import_registry(entries_df: DataFrame, deployment: Deployment) -> DataFrame:
    """Parse a table of JSON entries and write it as the deployment's model registry."""
    return write_registry(
        add_sequence_numbers(parse_entries(entries_df), like=entries_df),
        deployment.registry,
    )


def register_promotions(audit_df: DataFrame, deployment: Deployment) -> DataFrame:
    """Add successful retrains from the audit records to the model registry, without creating duplicates."""
    return register(extract_promotions(audit_df), deployment.registry, CARD.dataset)

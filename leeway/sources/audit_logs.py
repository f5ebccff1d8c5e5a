"""JSON Lines audit logs, with one record per alert or retrain outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from leeway.functions.csv_cells import is_blank
from leeway.functions.json_fields import with_json_fields
from leeway.functions.times import ISO_OPTIONS, parse_iso_timestamp
from leeway.sources import storage

ALERT_LOG = "drift_alerts.log"
RETRAIN_LOG = "retrain_events.log"

JSON_LINES_OPTIONS = {**ISO_OPTIONS, "ignoreNullFields": "false"}

# Fields specific to each record kind, as (audit table column, JSON key in the log, data type).
_FIELDS_BY_KIND = {
    "alert": [
        ("alert_type", "alert_type", "string"),
        ("feature", "feature", "string"),
        ("psi_score", "psi_score", "double"),
        ("ks_pvalue", "ks_pvalue", "double"),
        ("batch_id", "batch_id", "bigint"),
    ],
    "retrain": [
        ("status", "status", "string"),
        ("model_artifact", "model_artifact", "string"),
        ("old_f1", "baseline_v1_f1", "double"),
        ("new_f1", "retrained_v2_f1", "double"),
        ("f1_delta", "f1_recovery_delta", "double"),
    ],
}


def audit_lines(text_lines: DataFrame) -> DataFrame:
    """Select the lines of the two audit logs and tag each with its ``kind``: 'alert' or 'retrain'."""
    logs = text_lines.filter(col("file_name").isin(ALERT_LOG, RETRAIN_LOG))
    kind = when(col("file_name") == ALERT_LOG, "alert").otherwise("retrain")
    return logs.select("line_id", "monitor_id", kind.alias("kind"), "line_text")


def parse_audit(lines: DataFrame) -> DataFrame:
    """Parse non-blank audit lines into typed records. Malformed lines have ``is_valid`` false and null values."""
    fields = [
        (kind, *field)
        for kind, kind_fields in _FIELDS_BY_KIND.items()
        for field in kind_fields
    ]
    field_types = {
        "timestamp": "string",
        "action": "string",
        **{json_key: data_type for *_, json_key, data_type in fields},
    }
    return with_json_fields(
        lines.filter(~is_blank("line_text")), "line_text", field_types
    ).select(
        "line_id",
        "monitor_id",
        "kind",
        col("is_object").alias("is_valid"),
        parse_iso_timestamp("timestamp").alias("logged_at"),
        "action",
        *[
            when(col("kind") == kind, col(json_key)).alias(name)
            for kind, name, json_key, _ in fields
        ],
        "line_text",
    )


def to_alert_records(alerts: DataFrame) -> DataFrame:
    """Map alerts to the alert log schema. For categorical features, ``ks_pvalue`` holds the chi-square p-value."""
    return alerts.select(
        lit("SUSTAINED_DUAL_DRIFT_CONFIRMED").alias("alert_type"),
        "feature",
        F.round("psi", 4).alias("psi_score"),
        "ks_pvalue",
        "batch_id",
        col("window_end").alias("timestamp"),
        lit("TRIGGER_RETRAIN_PIPELINE").alias("action"),
        "monitor_id",
    )


def to_retrain_records(decisions: DataFrame) -> DataFrame:
    """Map promotion decisions, which must include ``decided_at`` and ``model_artifact``, to the retrain log schema."""
    return decisions.select(
        col("decided_at").alias("timestamp"),
        "status",
        F.round("old_f1", 4).alias("baseline_v1_f1"),
        F.round("new_f1", 4).alias("retrained_v2_f1"),
        F.round("f1_delta", 4).alias("f1_recovery_delta"),
        "model_artifact",
        "action",
    )


def append_records(records: DataFrame, log: str, instalment: str) -> None:
    """Append records to a log under the ``instalment`` subdirectory. Repeating the write is idempotent."""
    output_dir = f"{log}/{instalment}"
    storage.safe_overwrite_writer(records, output_dir).options(
        **JSON_LINES_OPTIONS
    ).json(output_dir)

"""The model registry, which stores each monitor's version history in one typed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    max_by,
    sha2,
    struct,
    substring,
    upper,
    when,
)

from leeway.functions.json_fields import variant_text, with_json_fields
from leeway.functions.times import parse_iso_timestamp
from leeway.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    assign_ranges_by_sort_key,
    assign_ranges_by_value,
)
from leeway.operators.reshape import union_all
from leeway.spec import BANK, CARD, UNKNOWN_VERSION

# Union of the fields in the three JSON entry schemas: initial card model, retrained card model and bank model.
_ENTRY_FIELDS = {
    **dict.fromkeys(
        ["dataset", "version", "model_type", "status", "timestamp", "trained_at"],
        "string",
    ),
    **dict.fromkeys(
        ["f1", "precision", "recall", "roc_auc", "pr_auc", "accuracy"], "double"
    ),
    **dict.fromkeys(["train_samples", "test_samples"], "bigint"),
    **dict.fromkeys(["model_file", "trigger_reason"], "string"),
    "features": "variant",
}

DEFAULT_REASON = "Baseline training"
REASON_WIDTH = 30


def parse_entries(entries_df: DataFrame) -> DataFrame:
    """Parse JSON entries into typed columns. ``f1`` is macro F1 for bank models and positive-class F1 otherwise."""
    is_bank = col("dataset").eqNullSafe(BANK.dataset)
    return with_json_fields(entries_df, "entry_json", _ENTRY_FIELDS).select(
        "entry_id",
        "monitor_id",
        coalesce("dataset", lit(CARD.dataset)).alias("dataset"),
        col("version").alias("model_version"),
        "model_type",
        "status",
        coalesce(
            parse_iso_timestamp("timestamp"), parse_iso_timestamp("trained_at")
        ).alias("trained_at"),
        when(~is_bank, col("f1")).alias("positive_f1"),
        when(is_bank, col("f1")).alias("macro_f1"),
        *[
            "precision",
            "recall",
            "roc_auc",
            "pr_auc",
            "accuracy",
            "train_samples",
            "test_samples",
        ],
        _feature_names_expr().alias("features"),
        "model_file",
        "trigger_reason",
    )


def add_sequence_numbers(
    entries_df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``seq``, each parsed entry's sequence number in its monitor's history."""
    numbered_df = add_row_numbers(
        assign_ranges_by_value(entries_df, "entry_id", like),
        ["monitor_id"],
        ["entry_id"],
        "seq",
    )
    leading_cols = ["entry_id", "monitor_id", "seq"]
    other_cols = [name for name in entries_df.columns if name not in leading_cols]
    return numbered_df.withColumn("seq", col("seq").cast("int")).select(
        *leading_cols, *other_cols
    )


def primary_f1_expr() -> Column:
    """Return the dataset's primary F1 metric: macro F1 for bank models, positive-class F1 otherwise."""
    return when(col("dataset") == BANK.dataset, col("macro_f1")).otherwise(
        col("positive_f1")
    )


def register_models(
    registry_df: DataFrame, models_df: DataFrame, dataset: str
) -> DataFrame:
    """Append new models for one dataset. Each monitor's last new model supersedes its active ones for that dataset.

    ``models_df`` has any subset of the registry's columns, plus ``arrival`` as the sort key and ``origin`` as the
    identifier. Origins already registered for a monitor are skipped, so the merge is idempotent. A model without a
    version is assigned one from its position among the dataset's entries.
    """
    registered_df = registry_df.select("monitor_id", "origin").filter(
        "origin IS NOT NULL"
    )
    new_models_df = models_df.join(
        registered_df, ["monitor_id", "origin"], "left_anti"
    ).withColumns({"dataset": lit(dataset), "status": lit("active"), "added": lit(1)})
    history_df = union_all(
        [
            registry_df.withColumns({"arrival": col("seq"), "added": lit(0)}),
            new_models_df,
        ]
    ).withColumns({"entries": lit(1), "peers": (col("dataset") == dataset).cast("int")})
    order = ["added", "arrival"]
    running_totals_df = add_running_totals(
        assign_ranges_by_sort_key(history_df, ["monitor_id", *order]),
        ["monitor_id"],
        order,
        ["entries", "peers", "added"],
    )
    return running_totals_df.withColumns(
        {
            "seq": col("entries_upto").cast("int"),
            "model_version": expr(
                "coalesce(model_version, if(added = 1, 'v' || peers_upto, NULL))"
            ),
            "status": expr(
                "if(peers = 1 AND status = 'active' AND added_upto < added_total, 'superseded', status)"
            ),
        }
    ).select(registry_df.columns)


def extract_promotions(audit_df: DataFrame) -> DataFrame:
    """Extract successful retrains from audit records as models to register, deduplicating log lines per monitor."""
    return (
        audit_df.filter("kind = 'retrain' AND status = 'SUCCESS'")
        .groupBy(
            "monitor_id",
            sha2("line_text", 256).alias("origin"),
            col("new_f1").alias("positive_f1"),
            col("logged_at").alias("trained_at"),
            col("model_artifact").alias("model_file"),
        )
        .agg(F.min("line_id").alias("arrival"))
    )


def get_latest_models(entries_df: DataFrame) -> DataFrame:
    """Return the latest entry, regardless of status, and the ``entry_count`` for each monitor and dataset."""
    entry = struct(
        "entry_id",
        upper("model_version").alias("model_version"),
        "status",
        primary_f1_expr().alias("f1"),
    )
    return (
        entries_df.groupBy("monitor_id", "dataset")
        .agg(max_by(entry, "entry_id").alias("newest"), count("*").alias("entry_count"))
        .select("monitor_id", "dataset", "newest.*", "entry_count")
    )


def registry_report(registry_df: DataFrame) -> DataFrame:
    """Build a human-readable report with one row per numbered entry, filling nulls with defaults."""
    return registry_df.select(
        "monitor_id",
        "seq",
        coalesce("model_version", lit(UNKNOWN_VERSION)).alias("model_version"),
        coalesce("status", lit("unknown")).alias("status"),
        coalesce(primary_f1_expr(), lit(0.0)).alias("f1"),
        coalesce("precision", lit(0.0)).alias("precision"),
        substring(
            coalesce("trigger_reason", lit(DEFAULT_REASON)), 1, REASON_WIDTH
        ).alias("reason"),
    )


def _feature_names_expr() -> Column:
    """Extract feature names from a flat array, or by concatenating an object's categorical and numerical arrays."""
    flat, categorical, numerical = (
        expr(
            f"transform(try_variant_get(features, '{path}', 'array<variant>'), item -> {variant_text('item')})"
        )
        for path in ("$", "$.categorical", "$.numerical")
    )
    return coalesce(flat, concat(categorical, numerical), categorical, numerical)

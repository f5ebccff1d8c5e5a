"""Inference events: the JSON messages that the serving layer publishes, one per prediction."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    struct,
    to_json,
    trim,
    when,
)

from leeway.functions.json_fields import with_json_fields
from leeway.functions.times import ISO_OPTIONS, to_batch_id
from leeway.spec import FeatureSpec

# Non-feature event fields used for monitoring.
ENVELOPE_FIELDS = {
    "event_id": "string",
    "dataset": "string",
    "timestamp": "string",
    "predicted_label": "int",
    "predicted_probability": "double",
    "true_label": "int",
    "model_version": "string",
}


def parse_events(
    messages: DataFrame,
    specs: Sequence[FeatureSpec],
    with_features: bool = True,
    tags: Sequence[str] = (),
) -> DataFrame:
    """Parse messages for the given datasets into flat, typed events with a ``batch_id``.

    The event timestamp is kept as a string in ``event_time``. ``batch_id`` is derived from the broker arrival time.
    ``tags`` lists additional string fields to extract.
    """
    feature_types = {
        name: dtype for spec in specs for name, dtype in spec.types.items()
    }
    json_keys = {
        name: spec.source_name(name) for spec in specs for name in spec.features
    }
    fields = (
        ENVELOPE_FIELDS
        | dict.fromkeys(tags, "string")
        | ({"features": feature_types} if with_features else {})
    )
    # Prefilter to avoid needless parsing: a matching payload contains a literal dataset name or a JSON escape.
    may_match = reduce(
        or_,
        [
            col("payload").contains(text)
            for text in (*(spec.dataset for spec in specs), "\\")
        ],
    )
    return (
        with_json_fields(messages.filter(may_match), "payload", fields, json_keys)
        .filter(
            col("event_id").isNotNull()
            & col("dataset").isin([spec.dataset for spec in specs])
        )
        .withColumn("batch_id", to_batch_id("received_at"))
        .withColumnRenamed("timestamp", "event_time")
        .drop("is_object")
    )


def get_rejected_messages(
    messages: DataFrame, specs: Sequence[FeatureSpec]
) -> DataFrame:
    """Return the messages that ``parse_events`` drops, each with the first applicable rejection ``reason``."""
    reason = (
        when(coalesce(trim("payload"), lit("")) == "", "empty")
        .when(~col("is_object"), "not_json_object")
        .when(col("event_id").isNull(), "no_event_id")
        .when(col("dataset").isin([spec.dataset for spec in specs]), None)
        .otherwise("unknown_dataset")
    )
    return (
        with_json_fields(
            messages, "payload", {"event_id": "string", "dataset": "string"}
        )
        .select(
            "message_id",
            to_batch_id("received_at").alias("batch_id"),
            reason.alias("reason"),
            "payload",
        )
        .filter("reason IS NOT NULL")
    )


def event_payload_expr(
    spec: FeatureSpec, model_version: str, tags: Mapping[str, Column]
) -> Column:
    """Serialize a scored row with ``event_id`` and ``label`` to single-line JSON. ``tags`` add provenance fields."""
    event = struct(
        "event_id",
        lit(spec.dataset).alias("dataset"),
        *[value.alias(name) for name, value in tags.items()],
        current_timestamp().alias("timestamp"),
        struct(
            *[col(name).alias(spec.source_name(name)) for name in spec.features]
        ).alias("features"),
        "predicted_label",
        F.round("probability", 4).alias("predicted_probability"),
        col("label").alias("true_label"),
        lit(model_version).alias("model_version"),
    )
    return to_json(event, {**ISO_OPTIONS, "ignoreNullFields": "false"})

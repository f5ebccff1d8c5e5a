"""Score rows and publish them as inference events, either unchanged or with simulated drift.

*Traffic* is a DataFrame of labelled rows with ``event_id``, ``scenario`` and ``drift_mode`` columns.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, xxhash64

from leeway import scenarios
from leeway.functions.columns import collection_literal, is_complete
from leeway.operators.labelled import assign_cohort, binary_label_expr
from leeway.operators.sampling import ordered_holdout
from leeway.operators.scoring import score
from leeway.operators.stress import Shift, apply_scenarios
from leeway.scenarios import PHASES
from leeway.session import materialize
from leeway.sources.catalog import ModelCatalog
from leeway.sources.channels import publish_messages
from leeway.sources.events import event_payload_expr
from leeway.spec import BANK, CARD, FeatureSpec


def build_unshifted_traffic(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Build one 'normal' event per row, using the row's key as the event ID."""
    return _build_natural_traffic(df.withColumn("scenario", lit("normal")), spec)


def replay_pool(df: DataFrame) -> DataFrame:
    """Select card rows for a short replay: all frauds and the first normal transactions after the training split."""
    train_fraction = scenarios.CARD_TRAINING_SHARE
    num_negatives = scenarios.CARD_REPLAY_NEGATIVES
    return ordered_holdout(df, CARD.key, CARD.label, train_fraction, num_negatives)


def simulate_card_traffic(
    df: DataFrame, stddevs: Mapping[str, float], phases: Iterable[str] = PHASES
) -> DataFrame:
    """Replicate the card rows for each phase and apply that phase's drift scenario."""
    return _build_synthetic_traffic(
        df, CARD, scenarios.build_card_scenarios(stddevs), phases
    )


def simulate_bank_traffic(
    df: DataFrame, drift_mode: str, phases: Iterable[str] = PHASES
) -> DataFrame:
    """Simulate bank drift: 'natural' uses each phase's job cohort unchanged; 'synthetic' shifts the normal cohort."""
    cohorts_df = assign_cohort(df, "job", scenarios.JOB_COHORTS)
    if drift_mode == "natural":
        return _build_natural_traffic(
            cohorts_df.filter(col("cohort").isin(*phases)).withColumnRenamed(
                "cohort", "scenario"
            ),
            BANK,
        )
    return _build_synthetic_traffic(
        cohorts_df.filter("cohort = 'normal'"), BANK, scenarios.BANK_SCENARIOS, phases
    )


def score_and_publish(
    traffic_df: DataFrame, catalog: ModelCatalog, version: str, channel: str
) -> DataFrame:
    """Score the traffic and publish one message per scored row to the channel (a topic or a directory).

    The model is loaded before publishing and rows with a missing numeric feature are dropped, so no default score is
    ever published. Returns the key, ``scenario``, ``probability``, ``predicted_label`` and ``payload`` of each message.
    """
    spec, model = catalog.spec, catalog.load(version)
    label = binary_label_expr(spec) if spec.positive_text else col(spec.label)
    scored_df = score(
        traffic_df.filter(is_complete(spec.numeric)).withColumn("label", label), model
    )
    tags = {
        "drift_mode": col("drift_mode"),
        "phase": collection_literal(PHASES, "map<string, string>")[col("scenario")],
    }
    payload = event_payload_expr(spec, version, tags).alias("payload")
    messages_df = materialize(
        scored_df.select(
            spec.key, "scenario", "probability", "predicted_label", payload
        )
    )
    publish_messages(
        messages_df.withColumn("message_id", xxhash64("scenario", spec.key)), channel
    )
    return messages_df


def _build_natural_traffic(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return df.withColumns(
        {"event_id": col(spec.key).cast("string"), "drift_mode": lit("natural")}
    )


def _build_synthetic_traffic(
    df: DataFrame, spec: FeatureSpec, shifts: Mapping[str, Shift], phases: Iterable[str]
) -> DataFrame:
    shifted_df = apply_scenarios(
        df, {phase: shifts.get(phase, {}) for phase in phases}, spec.key
    )
    return shifted_df.withColumns(
        {
            "event_id": concat_ws("-", spec.key, "scenario"),
            "drift_mode": lit("synthetic"),
        }
    )

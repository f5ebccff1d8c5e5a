"""Score a stream with the model version that was active when each message arrived."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from leeway.errors import ModelError
from leeway.models.classifier import Classifier
from leeway.operators.reshape import conform_to_schema, union_all
from leeway.operators.scoring import score
from leeway.session import run_concurrently, persisted
from leeway.sources import storage
from leeway.sources.catalog import ModelCatalog, Promotion
from leeway.sources.deployment import Deployment
from leeway.sources.events import parse_events
from leeway.streaming.triggers import format_epoch_dir, start_stream

SCORED_SCHEMA = "message_id bigint, event_id string, model_version string, probability double, predicted_label int"

logger = logging.getLogger(__name__)


class StreamScorer:
    """Scores events, polling the catalog on every micro-batch so that promotions take effect without a restart.

    A model that fails to load is logged and recorded in ``rejected``; the previous one stays active (``in_force``).
    """

    def __init__(
        self, spark: SparkSession, deployment: Deployment, catalog: ModelCatalog
    ):
        self.spark = spark
        self.deployment = deployment
        self.catalog = catalog
        self.dataset = catalog.spec.dataset
        self.in_force: str | None = None
        self.rejected: dict[str, str] = {}
        self._table = deployment.table(f"scored-{self.dataset}")
        self._models: dict[str, Classifier] = {}

    def start(self, messages: DataFrame, live: bool = False) -> StreamingQuery:
        return start_scoring([self], messages, live)

    def scored(self) -> DataFrame:
        """Return all processed events. Model version and predictions are null for events before any promotion."""
        return storage.read_incremental_table(self.spark, self._table, SCORED_SCHEMA)

    def process(self, messages: DataFrame, epoch: int, stream: str) -> None:
        """Score this dataset's events in one micro-batch."""
        spec = self.catalog.spec
        storage.claim_ownership(self.spark, self._table, stream)
        arrival = unix_micros("received_at").alias("arrival")
        events = parse_events(messages, [spec]).select(
            "message_id", "event_id", arrival, *spec.features
        )
        with persisted(events):
            earliest, latest = events.agg(F.min("arrival"), F.max("arrival")).first()
            if earliest is not None:
                storage.replace_table(
                    self._score(events, earliest, latest + 1),
                    f"{self._table}/{format_epoch_dir(epoch)}",
                )

    def _score(self, events: DataFrame, start: int, stop: int) -> DataFrame:
        version_changes = [(start, None), *self._serving(start, stop)]
        segments = []
        for (valid_from, version), (valid_to, _) in zip(
            version_changes, [*version_changes[1:], (stop, None)]
        ):
            if period := range(max(valid_from, start), valid_to):
                segment = events.filter(col("arrival").between(period[0], period[-1]))
                if version is not None:
                    segment = score(segment, self._models[version]).withColumn(
                        "model_version", lit(version)
                    )
                segments.append(segment)
        return conform_to_schema(union_all(segments), SCORED_SCHEMA)

    def _serving(self, start: int, stop: int) -> list[Promotion]:
        """Return the promotions active at any time in ``[start, stop)``, loading their models."""
        active_promotions = []
        for promotion in reversed(self.catalog.promotions()):
            if promotion.since < stop and self._load(promotion.version):
                active_promotions.insert(0, promotion)
                if promotion.since <= start:
                    break
        self._models = {
            version: self._models[version] for _, version in active_promotions
        }
        if active_promotions and active_promotions[-1].version != self.in_force:
            self.in_force = active_promotions[-1].version
            logger.info("Model %s is in force for %s.", self.in_force, self.dataset)
        return active_promotions

    def _load(self, version: str) -> bool:
        if version not in self._models and version not in self.rejected:
            try:
                self._models[version] = self.catalog.load(version)
            except ModelError as error:
                self.rejected[version] = str(error)
                logger.error(
                    "Model %s cannot serve %s, so the earlier one stays: %s",
                    version,
                    self.dataset,
                    error,
                )
        return version in self._models


def start_scoring(
    scorers: Sequence[StreamScorer], messages: DataFrame, live: bool = False
) -> StreamingQuery:
    """Run one deployment's scorers in a single streaming query."""
    stream = "-".join(["scoring", *[scorer.dataset for scorer in scorers]])

    def score_micro_batch(batch_df: DataFrame, epoch: int) -> None:
        with persisted(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                [
                    partial(scorer.process, batch_df, epoch, stream)
                    for scorer in scorers
                ],
            )

    return start_stream(
        messages, score_micro_batch, scorers[0].deployment.state(stream), live
    )

"""Closed-loop monitoring on one stream: score, detect drift, alert, retrain, validate and serve the selected model."""

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from leeway.jobs.retrain import Outcome, Retrainer
from leeway.models.classifier import Classifier
from leeway.operators.metrics import confusion_count_exprs, add_classification_metrics
from leeway.operators.reshape import conform_to_schema, union_all
from leeway.operators.scoring import score
from leeway.sources import storage
from leeway.sources.lake import read_lake
from leeway.streaming.monitor import MAX_OPEN_BATCHES, DriftMonitor, Watch

_SERVED_BATCH_SCHEMA = (
    "batch_id bigint, record_count bigint, scored_count bigint, alerts int, retrain_requested boolean, "
    "model_version string, positive_f1 double, instalment string"
)


class ClosedLoopMonitor(DriftMonitor):
    """A monitor that retrains on its first alert. The current model scores up to and including that batch.

    The retrain request and its outcome are both persisted, so a restart recovers the active model without retraining.
    With ``in_background``, ingestion and alerting continue during training, and scoring of the batches after the
    request is deferred until the promotion decision is known.
    """

    def __init__(
        self,
        retrainer: Retrainer,
        config: Watch,
        version: str,
        model: Classifier,
        open_batches: int = MAX_OPEN_BATCHES,
        in_background: bool = False,
    ):
        super().__init__(retrainer.spark, retrainer.deployment, config, open_batches)
        self.retrainer = retrainer
        self.version = version
        self.model = model
        self._served = self.deployment.table("served")
        self._request_batch: int | None = None
        self._in_background = in_background
        self._retrain: Future | None = None
        self._outcome: Outcome | None = None

    def served(self) -> DataFrame:
        """Return the latest row for each batch, with its record counts, alert count, model version and F1 score."""
        stored = storage.read_incremental_table(
            self.spark, self._served, _SERVED_BATCH_SCHEMA
        )
        latest = stored.groupBy("batch_id").agg(
            max_by(struct("*"), "instalment").alias("batch")
        )
        return latest.select("batch.*").drop("instalment")

    def respond(
        self, events: DataFrame, alerts: DataFrame, has_alerts: bool, increment_dir: str
    ) -> None:
        if self._retrain is None:
            super().respond(
                events,
                alerts.withColumn("model_version", lit(self.version)),
                has_alerts,
                increment_dir,
            )
            self._retrain_if_requested()
        self._take_outcome(wait=not self._in_background)
        self._record_service(events, alerts, increment_dir)

    def finish(self) -> None:
        """Wait for any pending retrain, then evaluate the batches that are still open."""
        if self._retrain is None:
            self._retrain_if_requested()
        self._in_background = False
        self._take_outcome(wait=True)
        super().finish()

    def _take_outcome(self, wait: bool) -> None:
        if self._outcome or not self._retrain or not (wait or self._retrain.done()):
            return
        self._outcome = self._retrain.result()
        last_served = self.served().agg(F.max("batch_id")).first()[0]
        last_closed = self._progress.last_judged
        if (
            last_served is not None
            and last_closed is not None
            and (pending := range(last_served + 1, last_closed + 1))
        ):
            events = read_lake(
                self.spark,
                self.deployment.lake(self.watch.spec),
                self.watch.spec,
                pending,
            )
            increment_dir = f"{self._instalment(self._progress.step - 1)}-deferred"
            self._record_service(events, self.verdicts().filter("alert"), increment_dir)

    def _record_service(
        self, events: DataFrame, alerts: DataFrame, increment_dir: str
    ) -> None:
        counts = (
            self._score(events)
            .groupBy("batch_id", "model_version")
            .agg(
                count("*").alias("record_count"),
                count("probability").alias("scored_count"),
                *confusion_count_exprs("true_label", "predicted_label"),
            )
        )
        metrics = (
            add_classification_metrics(counts)
            .join(
                alerts.groupBy("batch_id").agg(count("*").alias("alerts")),
                "batch_id",
                "left",
            )
            .fillna({"alerts": 0})
            .withColumn(
                "retrain_requested", col("batch_id").eqNullSafe(self._request_batch)
            )
            .withColumn("instalment", lit(increment_dir))
        )
        storage.replace_table(
            conform_to_schema(metrics, _SERVED_BATCH_SCHEMA),
            f"{self._served}/{increment_dir}",
        )

    def _retrain_if_requested(self) -> None:
        requests = storage.read_or_empty(
            self.spark,
            self.deployment.requests,
            "model_version string, batch_id bigint",
        )
        if request := requests.filter(col("model_version") == self.version).first():
            lake = read_lake(
                self.spark, self.deployment.lake(self.watch.spec), self.watch.spec
            )
            self._request_batch = request.batch_id
            history = lake.filter(col("batch_id") <= request.batch_id)
            pool = ThreadPoolExecutor(1)
            self._retrain = pool.submit(
                self.retrainer.run,
                f"request-{self.version}",
                history,
                self.version,
                self.model,
            )
            pool.shutdown(wait=False)

    def _score(self, events: DataFrame) -> DataFrame:
        if self._retrain and not self._outcome:
            events = events.filter(col("batch_id") <= self._request_batch)
        periods = [(self.version, self.model, events)]
        if self._outcome and self._outcome.is_promoted:
            is_after_request = col("batch_id") > self._request_batch
            periods = [
                (self.version, self.model, events.filter(~is_after_request)),
                (
                    self._outcome.version,
                    self.retrainer.model_of(self._outcome),
                    events.filter(is_after_request),
                ),
            ]
        return union_all(
            score(df, model).withColumn("model_version", lit(version))
            for version, model, df in periods
        )

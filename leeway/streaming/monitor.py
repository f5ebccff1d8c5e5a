"""Streaming drift monitor."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    current_timestamp,
    desc,
    lit,
    max_by,
    posexplode,
)
from pyspark.sql.streaming import StreamingQuery

from leeway.functions.columns import collection_literal
from leeway.functions.times import to_batch_id
from leeway.models.classifier import Classifier
from leeway.operators.alerts import is_alert, retrain_requests, run_length
from leeway.operators.attribution import compute_sampled_shap_drift, compute_shap_drift
from leeway.operators.categorical_drift import compute_categorical_drift
from leeway.operators.metrics import compute_batch_performance
from leeway.operators.numeric_drift import numeric_drift
from leeway.operators.reshape import conform_to_schema, union_all
from leeway.session import run_concurrently, persisted
from leeway.sources import metric_logs, storage
from leeway.sources.audit_logs import ALERT_LOG, to_alert_records, append_records
from leeway.sources.deployment import Deployment
from leeway.sources.events import parse_events
from leeway.sources.lake import read_lake
from leeway.sources.measurements import MEASUREMENTS, read_verdicts
from leeway.sources.profiles import NumericBaseline
from leeway.spec import DEFAULT_POLICY, DriftPolicy, FeatureSpec
from leeway.streaming.landing import land
from leeway.streaming.triggers import start_stream

# The latest batch is still receiving events, and topic partitions may lag behind it by up to 30 seconds.
MAX_OPEN_BATCHES = 4


@dataclass(frozen=True)
class Watch:
    """Baselines and settings for a drift monitor. Each baseline or model provided enables its metrics.

    SHAP values are computed for every complete event, unless ``explained_rows`` sets a per-batch sample size.
    """

    spec: FeatureSpec
    numeric: NumericBaseline | None = None
    category_shares: DataFrame | None = None
    explained_model: Classifier | None = None
    policy: DriftPolicy = DEFAULT_POLICY
    explained_rows: int | None = None

    @property
    def features(self) -> list[str]:
        categorical = [] if self.category_shares is None else self.spec.categorical
        return [*(self.numeric.monitored if self.numeric else []), *categorical]

    def measure(self, events: DataFrame) -> DataFrame:
        """Compute one row of metrics per batch and monitored feature, skipping batches that are too small.

        ``is_drift`` is null if the feature has too few values in the batch.
        """
        group_cols = ["batch_id"]
        join_keys = ["batch_id", "feature"]
        results = []
        if self.numeric:
            results.append(
                numeric_drift(
                    events,
                    self.numeric.bins,
                    self.numeric.samples,
                    group_cols,
                    self.policy,
                )
            )
        if self.category_shares is not None:
            results.append(
                compute_categorical_drift(
                    events,
                    self.category_shares,
                    self.spec.categorical,
                    group_cols,
                    self.policy,
                )
            )
        measured = (
            compute_batch_performance(events, group_cols, self.policy)
            .select(
                "*",
                posexplode(collection_literal(self.features, "array<string>")).alias(
                    "feature_no", "feature"
                ),
            )
            .join(union_all(results).drop("record_count"), join_keys, "left")
        )
        if not (self.explained_model and self.numeric):
            return measured
        shap_args = (
            events,
            self.explained_model,
            self.numeric.importance,
            self.numeric.monitored,
            group_cols,
        )
        if self.explained_rows:
            attribution = compute_sampled_shap_drift(
                *shap_args, "event_id", self.explained_rows, self.policy
            )
        else:
            attribution = compute_shap_drift(*shap_args, self.policy)
        return measured.join(attribution, join_keys, "left")


@dataclass(frozen=True)
class MonitorState:
    """Monitor state carried between micro-batches. Persisting it commits a micro-batch's outputs.

    ``newest_events`` holds the batch IDs of the most recent events, in descending order.
    """

    epoch: int = -1
    step: int = 0
    next_line_id: int = 1
    newest_events: Sequence[int] = ()
    first_unjudged: int | None = None
    last_judged: int | None = None
    run_lengths: Mapping[str, int] = field(default_factory=dict)


class DriftMonitor:
    """Ingests events, evaluates each batch for drift, and writes metric logs, alerts and retrain requests.

    A batch is an arrival-time window, not a Spark micro-batch, so verdicts do not depend on micro-batch boundaries.
    It is evaluated from the lake once ``open_batches`` newer batches have started. If a message arrives later than
    that, its batch and all later ones are re-evaluated: new log lines are appended, and no alert is logged twice.

    Only accepted events advance the watermark. A batch counts as started once at least ``policy.min_values`` events
    fall in that batch or later, excluding future-dated events, so an outlier timestamp cannot close a batch early.
    """

    def __init__(
        self,
        spark: SparkSession,
        deployment: Deployment,
        config: Watch,
        open_batches: int = MAX_OPEN_BATCHES,
    ):
        self.spark = spark
        self.deployment = deployment
        self.watch = config
        self.open_batches = open_batches
        self._stream = f"monitor-{config.spec.dataset}"
        self._state = deployment.state(self._stream)
        self._table = deployment.measurements(config.spec)
        storage.require_no_other_owner(
            spark, deployment.lake(config.spec), self._stream
        )
        has_state = storage.exists(spark, self._progress_file)
        self._progress = MonitorState(
            **(
                json.loads(storage.read_document(spark, self._progress_file))
                if has_state
                else {}
            )
        )

    def start(self, messages: DataFrame, live: bool = False) -> StreamingQuery:
        return start_stream(messages, self.process, f"{self._state}/checkpoint", live)

    def process(self, messages: DataFrame, epoch: int) -> None:
        """Process one micro-batch, skipping epochs that are already committed."""
        if epoch <= self._progress.epoch:
            return
        events = parse_events(messages, [self.watch.spec]).drop("payload")
        with persisted(events):
            land(events, self._stream, epoch, self.deployment, self.watch.spec)
            state = self._after_landing(events, epoch)
        self._advance(state, self.open_batches)

    def finish(self) -> None:
        """Evaluate the batches that are still open. Call at the end of a stream; not needed for a temporary stop."""
        self._advance(self._progress, open_batches=0)

    def verdicts(self) -> DataFrame:
        """Return the latest unrounded measurements for every batch and feature with enough values."""
        return read_verdicts(self.spark, self.deployment, self.watch.spec)

    def respond(
        self, events: DataFrame, alerts: DataFrame, has_alerts: bool, increment_dir: str
    ) -> None:
        """Handle newly evaluated batches by requesting one retrain per alerting model version."""
        if has_alerts:
            storage.append_new(
                retrain_requests(alerts),
                self.deployment.requests,
                ["monitor_id", "model_version"],
            )

    @property
    def _progress_file(self) -> str:
        return f"{self._state}/progress.json"

    def _instalment(self, step: int) -> str:
        return f"{self.watch.spec.dataset}-{step:010d}"

    def _after_landing(self, events: DataFrame, epoch: int) -> MonitorState:
        previous = self._progress
        min_events = self.watch.policy.min_values
        non_future = events.select("batch_id").filter(
            col("batch_id") <= to_batch_id(current_timestamp())
        )
        (first_batch,), latest = run_concurrently(
            self.spark,
            [
                events.agg(F.min("batch_id")).first,
                partial(non_future.orderBy(desc("batch_id")).take, min_events),
            ],
        )
        return replace(
            previous,
            epoch=epoch,
            first_unjudged=min(
                {first_batch, previous.first_unjudged} - {None}, default=None
            ),
            newest_events=sorted(
                [*previous.newest_events, *(row.batch_id for row in latest)],
                reverse=True,
            )[:min_events],
        )

    def _advance(self, state: MonitorState, open_batches: int) -> None:
        """Evaluate pending batches and commit the state.

        Batches up to the watermark are closed permanently. With ``open_batches=0``, any batches past the watermark
        have too few events for a verdict.
        """
        latest_batch_ids = state.newest_events
        watermark = (
            latest_batch_ids[-1] - open_batches
            if len(latest_batch_ids) >= self.watch.policy.min_values
            else None
        )
        last_closed = max({watermark, state.last_judged} - {None}, default=None)
        last_batch = (
            latest_batch_ids[0]
            if latest_batch_ids and open_batches == 0
            else last_closed
        )
        if last_batch is not None and (
            pending := range(state.first_unjudged, last_batch + 1)
        ):
            first_open = pending.start if last_closed is None else last_closed + 1
            state = replace(
                self._judge(pending, state),
                last_judged=last_closed,
                first_unjudged=first_open,
            )
        storage.write_document(
            self.spark, self._progress_file, json.dumps(asdict(state))
        )
        self._progress = state

    def _judge(self, batch_ids: range, state: MonitorState) -> MonitorState:
        runs = state.run_lengths
        if (
            is_reevaluation := state.last_judged is not None
            and batch_ids.start <= state.last_judged
        ):
            runs, _ = _get_run_lengths_and_alert_flag(
                self.verdicts().filter(col("batch_id") < batch_ids.start)
            )
        increment_dir = self._instalment(state.step)
        events = read_lake(
            self.spark,
            self.deployment.lake(self.watch.spec),
            self.watch.spec,
            batch_ids,
        )
        lines = self._as_lines(
            self._with_alerts(self.watch.measure(events), runs),
            batch_ids.start,
            state.next_line_id,
        )
        measured = storage.replace_table(lines, f"{self._table}/{increment_dir}")
        alerts = measured.filter("alert")

        (new_runs, has_alerts), *_ = run_concurrently(
            self.spark,
            [
                partial(_get_run_lengths_and_alert_flag, measured),
                *[
                    partial(
                        log.write,
                        metrics,
                        f"{self.deployment.log(log.name)}/{increment_dir}",
                    )
                    for log, metrics in self._logged_figures(measured)
                ],
            ],
        )
        if has_alerts:
            self._log_alerts(alerts, increment_dir, is_reevaluation)
        self.respond(events, alerts, has_alerts, increment_dir)
        return replace(
            state,
            step=state.step + 1,
            next_line_id=state.next_line_id + len(batch_ids) * len(self.watch.features),
            run_lengths={**runs, **new_runs},
        )

    def _with_alerts(self, measured: DataFrame, runs: Mapping[str, int]) -> DataFrame:
        """Add the ``run_length`` and ``alert`` columns.

        Each window partition holds one row per 10-second batch being evaluated, regardless of event volume.
        """
        window = (
            Window.partitionBy("feature")
            .orderBy("batch_id")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        initial_length = coalesce(
            collection_literal(dict(runs), "map<string, bigint>")[col("feature")],
            lit(0),
        )
        drift_flag = col("is_drift").eqNullSafe(True).cast("bigint")
        with_runs = measured.withColumn(
            "run_length",
            run_length(drift_flag, ~col("is_drift"), window, initial_length),
        )
        return with_runs.withColumn("alert", is_alert(self.watch.policy))

    def _as_lines(
        self, measured: DataFrame, first_batch: int, first_line_id: int
    ) -> DataFrame:
        offset = (col("batch_id") - first_batch) * len(self.watch.features) + col(
            "feature_no"
        )
        metadata_cols = {
            "line_id": first_line_id + offset,
            "monitor_id": lit(self.deployment.monitor_id),
            "window_end": current_timestamp(),
        }
        return conform_to_schema(
            measured.withColumns(metadata_cols), MEASUREMENTS
        ).sortWithinPartitions("line_id")

    def _logged_figures(
        self, measured: DataFrame
    ) -> list[tuple[metric_logs.MetricLog, DataFrame]]:
        batch_metrics = measured.filter(col("feature") == self.watch.features[0])
        logs = [
            (
                metric_logs.ACCURACY,
                batch_metrics.withColumnRenamed("positive_f1", "fraud_f1"),
            )
        ]
        if self.watch.numeric:
            logs.append((metric_logs.PSI, measured.filter("ks_stat IS NOT NULL")))
        if self.watch.category_shares is not None:
            logs.append((metric_logs.CATEGORICAL, measured.filter("chi2 IS NOT NULL")))
        if self.watch.explained_model:
            logs.append((metric_logs.SHAP, measured.filter("batch_shap IS NOT NULL")))
        return logs

    def _log_alerts(
        self, alerts: DataFrame, increment_dir: str, is_reevaluation: bool
    ) -> None:
        log_path = self.deployment.log(ALERT_LOG)
        if is_reevaluation and storage.exists(self.spark, log_path):
            existing = storage.read_incremental_table(
                self.spark, log_path, "feature string, batch_id bigint", "json"
            )
            existing = existing.filter(
                ~col("_metadata.file_path").contains(f"/{increment_dir}/")
            )
            alerts = alerts.join(existing, existing.columns, "left_anti")
        alerts_with_pvalue = alerts.withColumn(
            "ks_pvalue", coalesce("ks_pvalue", "p_value")
        )
        append_records(to_alert_records(alerts_with_pvalue), log_path, increment_dir)


def _get_run_lengths_and_alert_flag(measured: DataFrame) -> tuple[dict[str, int], bool]:
    """Return the latest run length of each monitored feature, and whether any feature raised an alert."""
    rows = (
        measured.groupBy("feature")
        .agg(max_by("run_length", "batch_id"), bool_or("alert"))
        .collect()
    )
    return {feature: length for feature, length, _ in rows}, any(
        has_alert for *_, has_alert in rows
    )

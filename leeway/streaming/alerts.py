"""Sustained-drift alerts from a stream of drift verdicts.

Run lengths are stored in a table rather than in Spark's keyed state, which would send all of a micro-batch's rows
for one series to a single task.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leeway.operators.alerts import continue_runs, is_alert, latest_runs
from leeway.operators.reshape import conform_to_schema
from leeway.operators.telemetry import SERIES_KEYS
from leeway.session import run_concurrently, persisted
from leeway.sources import storage
from leeway.sources.audit_logs import ALERT_LOG, to_alert_records, append_records
from leeway.sources.deployment import Deployment
from leeway.spec import DEFAULT_POLICY, DriftPolicy
from leeway.streaming.triggers import format_epoch_dir, start_stream

_RUN_LENGTH_SCHEMA = (
    "monitor_id bigint, feature string, batch_id bigint, run_length bigint"
)
_ALERT_SCHEMA = f"{_RUN_LENGTH_SCHEMA}, line_id bigint, psi double, ks_pvalue double, window_end timestamp"


def start_alerting(
    verdicts: DataFrame,
    deployment: Deployment,
    policy: DriftPolicy = DEFAULT_POLICY,
    live: bool = False,
) -> StreamingQuery:
    """Write each alert from a stream of PSI log lines exactly once to both the alert table and the alert log.

    Each monitor's lines must arrive in ``line_id`` order. Replayed and late batches are ignored, so an alert is
    never retracted.
    """
    sink = partial(_write_alerts, verdicts.sparkSession, deployment, policy)
    return start_stream(
        verdicts.filter("is_drift IS NOT NULL"),
        sink,
        deployment.state("alerting/checkpoint"),
        live,
    )


def read_alerts(spark: SparkSession, deployment: Deployment) -> DataFrame:
    return storage.read_incremental_table(
        spark, deployment.table("alerts"), _ALERT_SCHEMA
    )


def _write_alerts(
    spark: SparkSession,
    deployment: Deployment,
    policy: DriftPolicy,
    lines: DataFrame,
    epoch: int,
):
    # Spark retries at most the latest epoch, so alternating between two tables always preserves the previous state.
    previous_path, current_path = (
        deployment.state(f"alerting/runs-{epoch_id % 2}")
        for epoch_id in (epoch - 1, epoch)
    )
    with persisted(lines):
        runs = continue_runs(
            lines,
            storage.read_or_empty(spark, previous_path, _RUN_LENGTH_SCHEMA),
            SERIES_KEYS,
        )
        runs = storage.replace_table(runs, deployment.state("alerting/counted"))
    alerts = conform_to_schema(runs.filter(is_alert(policy)), _ALERT_SCHEMA)
    epoch_dir = format_epoch_dir(epoch)
    run_concurrently(
        spark,
        [
            partial(
                storage.replace_table, latest_runs(runs, SERIES_KEYS), current_path
            ),
            partial(
                storage.replace_table,
                alerts,
                f"{deployment.table('alerts')}/{epoch_dir}",
            ),
            partial(
                append_records,
                to_alert_records(alerts),
                deployment.log(ALERT_LOG),
                epoch_dir,
            ),
        ],
    )

"""Ingestion of the event stream into each dataset's data lake."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leeway.session import run_concurrently, persisted
from leeway.sources import storage
from leeway.sources.deployment import Deployment
from leeway.sources.events import parse_events
from leeway.sources.lake import add_delivery
from leeway.spec import FeatureSpec
from leeway.streaming.triggers import start_stream

_STREAM_NAME = "landing"


def land(
    events: DataFrame,
    stream: str,
    epoch: int,
    deployment: Deployment,
    spec: FeatureSpec,
) -> None:
    """Write one micro-batch of a dataset's events to its lake, registering ``stream`` as the only allowed writer."""
    storage.claim_ownership(events.sparkSession, deployment.lake(spec), stream)
    add_delivery(events, deployment.lake(spec), spec, epoch)


def start_ingestion(
    messages: DataFrame,
    deployment: Deployment,
    specs: Sequence[FeatureSpec],
    live: bool = False,
) -> StreamingQuery:
    """Ingest every event exactly once. A failed write fails the micro-batch, which is retried on restart."""
    for spec in specs:
        storage.require_no_other_owner(
            messages.sparkSession, deployment.lake(spec), _STREAM_NAME
        )

    def ingest_micro_batch(batch_df: DataFrame, epoch: int) -> None:
        with persisted(batch_df):
            tasks = [
                partial(
                    land,
                    parse_events(batch_df, [spec]),
                    _STREAM_NAME,
                    epoch,
                    deployment,
                    spec,
                )
                for spec in specs
            ]
            run_concurrently(batch_df.sparkSession, tasks)

    return start_stream(
        messages, ingest_micro_batch, deployment.state(_STREAM_NAME), live
    )

"""Helpers for configuring and starting streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leeway.functions.times import BATCH_SECONDS
from leeway.session import core_count

_STREAM_DEFAULTS = {
    # RocksDB keeps state off-heap, so it can grow beyond available memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Catching up on a backlog writes many small batches in one trigger, and their cost is per file, not per byte.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def start_stream(
    df: DataFrame,
    sink: Callable[[DataFrame, int], object],
    checkpoint: str,
    live: bool,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers once per batch interval if ``live``, or else processes available data and stops.

    After a failure Spark replays the same rows with the same epoch ID, so the sink must be idempotent.
    """
    spark = df.sparkSession
    trigger = (
        {"processingTime": f"{BATCH_SECONDS} seconds"}
        if live
        else {"availableNow": True}
    )
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).trigger(**trigger)
    with _temporary_conf_defaults(
        spark,
        _STREAM_DEFAULTS | {"spark.sql.shuffle.partitions": str(core_count(spark))},
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def format_epoch_dir(epoch: int) -> str:
    """Return an epoch's output directory name, zero-padded so that names sort in epoch order."""
    return f"epoch-{epoch:010d}"


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a streaming query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Replay a stored table as a stream for backfills."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from leeway.operators.ordering import RANGE_ID_COL, assign_ranges_by_value
from leeway.session import core_count, new_scratch_path
from leeway.sources import storage
from leeway.sources.channels import read_parquet_stream
from leeway.sources.tables import read_table, repartition_for_parallelism

# Target input size per core for one micro-batch.
_BYTES_PER_CORE = 256 << 20
_ROWS_PER_CORE = 2_000_000


def replay(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the table's files in size-limited micro-batches, for sinks that do not depend on input order."""
    max_bytes = str(_BYTES_PER_CORE * core_count(spark))
    return repartition_for_parallelism(
        read_parquet_stream(spark, path, schema, maxBytesPerTrigger=max_bytes), path
    )


def replay_in_order(
    spark: SparkSession,
    path: str,
    schema: str,
    sort_key: Column,
    rows_per_slice: int | None = None,
) -> Iterator[DataFrame]:
    """Yield the stream each time another slice becomes available, in ascending ``sort_key`` order.

    The caller must process each slice before requesting the next. Rows with equal sort keys are in the same slice. A
    table larger than one slice is first staged in the shared scratch directory, partitioned by slice.
    """
    table = read_table(spark, path, schema)
    num_slices = math.ceil(
        table.count() / (rows_per_slice or _ROWS_PER_CORE * core_count(spark))
    )
    if num_slices <= 1:
        yield repartition_for_parallelism(
            read_parquet_stream(spark, path, schema), path
        )
        return
    scratch_dir = new_scratch_path(spark, "replay")
    sliced = assign_ranges_by_value(
        table.withColumn("_position", sort_key), "_position", ranges=num_slices
    )
    staged = (
        sliced.drop("_position")
        .withColumnRenamed(RANGE_ID_COL, "slice")
        .hint("rebalance", "slice")
    )
    staged.write.partitionBy("slice").parquet(f"{scratch_dir}/staged")
    for slice_id in sorted(
        int(name.rpartition("=")[2])
        for name in storage.glob_paths(spark, f"{scratch_dir}/staged/slice=*")
    ):
        storage.move(
            spark,
            f"{scratch_dir}/staged/slice={slice_id}",
            f"{scratch_dir}/inbox/slice-{slice_id}",
        )
        yield read_parquet_stream(
            spark, f"{scratch_dir}/inbox", schema, recursiveFileLookup="true"
        )

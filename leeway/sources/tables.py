"""Read and validate Parquet tables stored as ``<name>.parquet`` in a data directory."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leeway.errors import MissingInputError
from leeway.functions.columns import quoted
from leeway.session import core_count
from leeway.sources import schemas, storage
from leeway.spec import FeatureSpec

# Spark's minimum input split size, and the minimum input that justifies a task when per-row work is expensive.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 384 << 10


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Load a known table with its declared schema. Set ``spread`` to allow repartitioning for expensive per-row work."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name], spread)


def read_table(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    require_path(spark, path)
    df = spark.read.schema(schema).parquet(path)
    return repartition_for_parallelism(df, path) if spread else df


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition if the scan would leave most cores idle. Tables with many files or row groups are unchanged."""
    spark = df.sparkSession
    cores = core_count(spark)
    file_sizes = storage.get_file_sizes_bounded(spark, path, cores)
    scan_tasks = 0
    for file, size in file_sizes.items():
        splits = math.ceil(size / _MIN_SPLIT_BYTES)
        needs_row_group_count = splits > 1 and file.endswith(".parquet")
        scan_tasks += (
            min(splits, storage.count_row_groups(spark, file))
            if needs_row_group_count
            else splits
        )
    target_partitions = min(cores, sum(file_sizes.values()) // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(target_partitions)
        if 0 < 2 * scan_tasks <= target_partitions
        else df
    )


def require_path(spark: SparkSession, path: str, description: str = "table") -> None:
    if not storage.exists(spark, path):
        raise MissingInputError(f"no {description} at {path}")


def require_columns(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Select the required columns, or raise ``MissingInputError`` listing those that are missing."""
    if missing := [name for name in columns if name not in df.columns]:
        raise MissingInputError(f"{source} lacks the columns {', '.join(missing)}")
    return df.select(*columns)


def resolve_spec_columns(
    df: DataFrame, spec: FeatureSpec, names: Sequence[str], source: str
) -> list[Column]:
    """Return the columns aliased to their spec names. ``df`` may use source names or, after ingestion, spec names."""
    input_cols = [
        source_col if (source_col := spec.source_name(name)) in df.columns else name
        for name in names
    ]
    if missing := [
        spec.source_name(name)
        for name, col in zip(names, input_cols)
        if col not in df.columns
    ]:
        raise MissingInputError(f"{source} lacks the columns {', '.join(missing)}")
    return [
        F.col(quoted(col)) if col == name else F.col(quoted(col)).alias(name)
        for name, col in zip(names, input_cols)
    ]

"""Shared helpers for corpus operators: pass-through columns, row keys, partitioning and materialization."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, NullType, VariantType

from leeway.errors import MissingInputError
from leeway.session import core_count, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_BLOCK_BYTES = 128 << 10
_ROW_OVERHEAD_BYTES = 64


class ShieldedTable:
    """A table whose pass-through columns are temporarily renamed to avoid collisions with an operator's columns."""

    def __init__(self, table: DataFrame, *required_cols: str):
        self._names = table.columns
        if missing_cols := [name for name in required_cols if name not in self._names]:
            raise MissingInputError(
                f"the input lacks the columns {', '.join(missing_cols)}"
            )
        required_by_idx = {self._names.index(name): name for name in required_cols}
        self.rows = table.toDF(
            *[
                required_by_idx.get(idx, f"_extra{idx}")
                for idx in range(len(self._names))
            ]
        )

    def key(self) -> Column:
        """Return a non-null key of ``doc_id`` and a full-row hash, which distinguishes rows that share an id."""
        hash_cols = [
            (
                col(field.name)
                if isinstance(field.dataType, AtomicType | NullType)
                and not isinstance(field.dataType, VariantType)
                else col(field.name).cast("string")
            )
            for field in self.rows.schema
        ]
        return struct(
            "doc_id",
            xxhash64(*hash_cols, *[column.isNull() for column in hash_cols]).alias(
                "content"
            ),
        )

    def attach(self, results: DataFrame) -> DataFrame:
        """Join each result to its input row on ``key``, shuffling the input rows only once."""
        # Cast up front: an implicit cast in the join, even just for nullability, would trigger a second shuffle.
        join_key = self.key().cast(results.schema["key"].dataType)
        return (
            self.rows.withColumn("key", join_key)
            .dropDuplicates(["key"])
            .join(results, "key")
        )

    def restore(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Restore the original column names and append ``output_cols``, replacing input columns of the same name."""
        renames = [
            (internal, name)
            for internal, name in zip(self.rows.columns, self._names)
            if name.lower() not in output_cols
        ]
        return df.select(
            *[col(internal).alias(name) for internal, name in renames], *output_cols
        )


def select_columns(table: DataFrame, *required_cols: str) -> DataFrame:
    """Select only the required columns, avoiding name conflicts with any other columns."""
    return ShieldedTable(table, *required_cols).rows.select(*required_cols)


def staged(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the in-memory size of the texts in bytes, including a fixed per-row overhead."""
    return (
        docs.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def block_count(spark: SparkSession, total_bytes: int, block_bytes: int) -> int:
    """Return the number of blocks needed to limit each to about ``block_bytes``, or more to avoid idle cores."""
    parallelism = max(
        core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(
        1,
        math.ceil(total_bytes / block_bytes),
        min(parallelism, total_bytes // _MIN_BLOCK_BYTES),
    )


def assign_blocks(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Assign documents to blocks by content hash, so the assignment is deterministic across task retries.

    The hash includes the id, so duplicate texts are distributed evenly instead of causing skew.
    """
    docs = docs.withColumns(
        {"doc_id": col("doc_id").cast("long"), "text": col("text").cast("string")}
    )
    return docs.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(num_blocks)))

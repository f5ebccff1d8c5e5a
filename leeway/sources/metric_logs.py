"""Metric logs: CSV files with a header and one record per batch, or per batch and feature."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit
from pyspark.sql.types import StructType

from leeway.functions.times import ISO_OPTIONS
from leeway.operators.telemetry import BATCH_KEYS, get_latest_records
from leeway.session import collect_bounded, run_concurrently
from leeway.sources import schemas, storage

BATCHES_PER_PARTITION = 8640

# Together, these options round-trip strings exactly: whitespace, quotes, line breaks, and empty versus null.
_CSV_OPTIONS = {**ISO_OPTIONS, "header": "true", "escape": '"', "lineSep": "\n"}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable (one task per file), so cap the records per file.
_CSV_WRITE_OPTIONS["maxRecordsPerFile"] = "1000000"
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "nullValue": "\0",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class MetricLog:
    """A metric log definition: schema, key columns, primary metric and decimal places per column."""

    name: str
    schema: str
    keys: Sequence[str]
    headline: str
    places: Mapping[str, int]

    def lines(self, metrics: DataFrame) -> DataFrame:
        """Round the metrics and select the columns in this log's schema."""
        rounded_df = metrics.withColumns(
            {name: F.round(name, scale) for name, scale in self.places.items()}
        )
        return rounded_df.select(StructType.fromDDL(self.schema).names)

    def write(self, metrics: DataFrame, output_dir: str) -> None:
        """Write one increment to its own directory, overwriting any previous write of that increment."""
        storage.safe_overwrite_writer(self.lines(metrics), output_dir).options(
            **_CSV_WRITE_OPTIONS
        ).csv(output_dir)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all increments under ``path``. A missing log is treated as empty."""
        return storage.read_incremental_table(
            spark, path, self.schema, "csv", **_CSV_READ_OPTIONS
        )

    def read_merged(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the output of ``merge``: one record per key, with ``times_logged``. A missing log is treated as empty."""
        return self._read_parts(
            spark,
            storage.get_partition_paths(
                spark, storage.get_current_generation(spark, path)
            ),
        )

    def merge(self, updates: DataFrame, path: str) -> DataFrame:
        """Upsert records into the log, so that a replayed batch replaces its earlier records.

        Each partition holds one day of batches, and only affected partitions are rewritten. All merged line IDs
        are tracked per partition, so increments may repeat, overlap or arrive out of order.
        """
        spark = updates.sparkSession
        partition_col = floor(
            coalesce("batch_id", lit(0)) / BATCHES_PER_PARTITION
        ).alias("part")
        affected_partitions = {
            row.part
            for row in collect_bounded(
                updates.select(partition_col).distinct(),
                storage.MAX_PARTITIONS,
                "log parts",
            )
        }
        current_paths = storage.get_partition_paths(
            spark, storage.get_current_generation(spark, path)
        )
        affected_paths = {
            partition: directory
            for partition, directory in current_paths.items()
            if partition in affected_partitions
        }
        seen_id_dirs = [
            f"{directory}/seen/part={partition}"
            for partition, directory in affected_paths.items()
        ]
        seen_ids_df = _read_folders(
            spark, seen_id_dirs, "line_id bigint, batch_id bigint", "parquet"
        )
        new_df = updates.join(seen_ids_df.select("line_id"), "line_id", "left_anti")
        existing_df = self._read_parts(spark, affected_paths)
        merged_df = get_latest_records(
            existing_df.unionByName(new_df.withColumn("times_logged", lit(1))),
            self.keys,
        )
        record_writer = (
            merged_df.select(*existing_df.columns, partition_col)
            .write.partitionBy("part")
            .options(**_CSV_WRITE_OPTIONS)
        )
        id_writer = (
            seen_ids_df.union(new_df.select(seen_ids_df.columns))
            .select("*", partition_col)
            .write.partitionBy("part")
        )

        def write_partitions(output_dir: str) -> None:
            writes = [
                lambda: record_writer.csv(f"{output_dir}/lines"),
                lambda: id_writer.parquet(f"{output_dir}/seen"),
            ]
            run_concurrently(spark, writes)

        storage.overwrite_partitions(spark, path, affected_partitions, write_partitions)
        return self.read_merged(spark, path)

    def _read_parts(
        self, spark: SparkSession, partition_paths: Mapping[int, str]
    ) -> DataFrame:
        paths = [
            f"{directory}/lines/part={partition}"
            for partition, directory in partition_paths.items()
        ]
        return _read_folders(
            spark,
            paths,
            f"{self.schema}, times_logged bigint",
            "csv",
            **_CSV_READ_OPTIONS,
        )


def _read_folders(
    spark: SparkSession, paths: list[str], schema: str, file_format: str, **options: str
) -> DataFrame:
    if not paths:
        return storage.read_or_empty(spark, None, schema)
    return spark.read.load(
        paths, file_format, schema, recursiveFileLookup="true", **options
    )


_BATCH_FEATURE_KEYS = [*BATCH_KEYS, "feature"]

PSI = MetricLog(
    "psi",
    schemas.PSI_LOG,
    _BATCH_FEATURE_KEYS,
    "psi",
    {"psi": 5, "ks_stat": 5, "ks_pvalue": 6},
)
CATEGORICAL = MetricLog(
    "categorical",
    schemas.CATEGORICAL_LOG,
    _BATCH_FEATURE_KEYS,
    "psi",
    {"psi": 4, "chi2": 2, "p_value": 6, "cramers_v": 4},
)
ACCURACY = MetricLog(
    "accuracy",
    schemas.ACCURACY_LOG,
    BATCH_KEYS,
    "fraud_f1",
    {"fraud_f1": 4, "macro_f1": 4, "accuracy": 4},
)
SHAP = MetricLog(
    "shap",
    schemas.SHAP_LOG,
    _BATCH_FEATURE_KEYS,
    "drift_ratio",
    {"baseline_shap": 6, "batch_shap": 6, "drift_ratio": 4},
)

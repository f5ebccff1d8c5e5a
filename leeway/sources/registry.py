"""Read and write the model registry."""

from pyspark.sql import DataFrame, SparkSession

from leeway.operators.registry import register_models
from leeway.operators.reshape import conform_to_schema
from leeway.sources import schemas, storage


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the current registry. A missing registry is treated as empty."""
    return storage.read_or_empty(
        spark, storage.get_current_generation(spark, path), schemas.REGISTRY
    )


def write_registry(entries: DataFrame, path: str) -> DataFrame:
    """Commit sequence-numbered entries as a new generation and read it back. Earlier generations are retained."""
    spark = entries.sparkSession
    storage.write_generation(
        spark, path, conform_to_schema(entries, schemas.REGISTRY).write.parquet
    )
    return read_registry(spark, path)


def register(models: DataFrame, path: str, dataset: str) -> DataFrame:
    """Merge new models into the stored registry. See ``register_models`` for the merge rules."""
    return write_registry(
        register_models(read_registry(models.sparkSession, path), models, dataset), path
    )

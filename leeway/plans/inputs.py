"""Helpers for loading stored models and profiles from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leeway.sources.catalog import ModelCatalog
from leeway.sources.profiles import (
    NumericBaseline,
    read_category_shares,
    read_numeric_baseline,
)
from leeway.sources.tables import table_path
from leeway.spec import CARD, FeatureSpec

BASELINE_VERSION = "v1"
RETRAINED_VERSION = "v2"
BANK_VERSION = "v1_bank"

BY_BATCH = ["batch_id"]


def catalog(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = CARD
) -> ModelCatalog:
    return ModelCatalog(spark, table_path(data_dir, "stored_models"), spec)


def load_card_baseline(spark: SparkSession, data_dir: str) -> NumericBaseline:
    return read_numeric_baseline(spark, table_path(data_dir, "profile_files"))


def load_bank_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_category_shares(spark, table_path(data_dir, "profile_files"))


def round_p_value(p_value_col: str) -> Column:
    """Round a p-value column for reporting. Drift decisions use the unrounded value."""
    return F.round(p_value_col, 6).alias(p_value_col)

"""Queries that profile the training tables and build baselines from them."""

from pyspark.sql import DataFrame, SparkSession

from leeway.jobs.baseline import build_mixed_baseline, build_numeric_baseline
from leeway.operators import profiling
from leeway.operators.reshape import tagged_union
from leeway.plans.inputs import BASELINE_VERSION, catalog
from leeway.sources.deployment import Deployment
from leeway.sources.tables import load, table_path
from leeway.spec import BANK, CARD


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric feature in both training tables.

    Card features use the population standard deviation; bank features use the sample standard deviation.
    """
    summaries = {
        CARD.dataset: profiling.compute_numeric_summary(
            load(spark, data_dir, "card_transactions"), CARD.numeric
        ),
        BANK.dataset: profiling.compute_numeric_summary(
            load(spark, data_dir, "bank_contacts"), BANK.numeric, sample_std=True
        ),
    }
    return tagged_union(summaries, "dataset")


def feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact deciles for every card feature."""
    return profiling.compute_deciles(
        load(spark, data_dir, "card_transactions"), CARD.features
    )


def feature_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles for every card feature over the full lake, with exact counts below each decile."""
    return profiling.compute_approx_deciles(
        load(spark, data_dir, "card_lake"), CARD.features
    )


def bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten equal-frequency bins per numeric bank feature, with strictly increasing edges despite many ties."""
    return profiling.compute_equal_frequency_bins(
        load(spark, data_dir, "bank_contacts"), BANK.numeric
    )


def build_card_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card baseline and return the bins for the baseline model's five most important features."""
    source_path = table_path(data_dir, "card_transactions")
    deployment = Deployment.scratch(spark, "baseline")
    return build_numeric_baseline(
        spark, source_path, catalog(spark, data_dir), BASELINE_VERSION, deployment
    )


def build_bank_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bank baseline: category proportions, numeric summary statistics and deciles."""
    return build_mixed_baseline(
        spark,
        table_path(data_dir, "bank_contacts"),
        Deployment.scratch(spark, "baseline"),
    )

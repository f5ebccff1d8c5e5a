"""Queries that prepare training and test data: splits, samples, weights, cohorts, shifts and encodings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from leeway import scenarios
from leeway.functions.columns import number
from leeway.jobs.baseline import SAMPLE_ROWS
from leeway.jobs.publish import replay_pool
from leeway.operators import labelled, sampling
from leeway.operators.encoding import Encoding
from leeway.operators.reshape import tagged_union
from leeway.operators.stress import apply_scenarios, apply_shift
from leeway.plans.inputs import BY_BATCH, load_card_baseline
from leeway.sources.tables import load
from leeway.spec import BANK, CARD, KEY_CARD_FEATURES


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled transactions into train and test sets, preserving the class ratio in both."""
    split_df = sampling.stratified_split(
        load(spark, data_dir, "card_transactions"), CARD.label, CARD.key
    )
    return split_df.select(
        CARD.key, CARD.label, "class_rows", "class_test_rows", "split"
    )


def sample_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each class to build the feature ranking sample and the downsampled base set for retraining."""
    transactions_df = load(spark, data_dir, "card_transactions")
    presets = {
        "attribution": sampling.ATTRIBUTION_QUOTA,
        "retraining": sampling.RETRAINING_QUOTA,
    }
    samples = {
        name: sampling.sample_per_class(transactions_df, CARD.label, CARD.key, quota)
        for name, quota in presets.items()
    }
    return tagged_union(samples, "preset").select(
        "preset", CARD.label, "pick_no", CARD.key, "amount"
    )


def reference_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a uniform sample of transactions to use as the reference in distribution tests."""
    sample_df = sampling.sample_rows(
        load(spark, data_dir, "card_transactions"), SAMPLE_ROWS, CARD.key
    )
    feature_exprs = [number(feature).alias(feature) for feature in KEY_CARD_FEATURES]
    return sample_df.select(
        col("pick_no").cast("int"), "source_rows", CARD.key, *feature_exprs
    )


def sample_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 50 events per batch, excluding events with missing features."""
    complete_df = load(spark, data_dir, "card_lake").dropna(subset=CARD.features)
    sampled_keys_df = sampling.sample_keys_per_group(
        complete_df, 50, "event_id", BY_BATCH
    )
    return sampled_keys_df.select("batch_id", "pick_no", "eligible_rows", "event_id")


def ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the replay pool from the rows after the training range: all fraud and the first normal transactions."""
    pool_df = replay_pool(load(spark, data_dir, "card_transactions"))
    return pool_df.select(
        CARD.key, "row_no", CARD.label, number("amount").alias("amount")
    )


def augment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retraining corpus from valid transactions and valid lake events.

    The lake events are oversampled when they contain few positives.
    """
    baseline_df = labelled.select_valid_training_rows(
        load(spark, data_dir, "card_transactions"), CARD
    )
    events_df = labelled.select_valid_labelled_events(
        load(spark, data_dir, "card_lake"), CARD
    )
    return labelled.augment_corpus(
        baseline_df, events_df, CARD, labelled.compute_oversampling_factor(events_df)
    )


def shift_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two copies of every transaction, one with mild drift and one with severe drift."""
    shifts = scenarios.build_card_scenarios(
        load_card_baseline(spark, data_dir).deviations
    )
    output_cols = [*KEY_CARD_FEATURES, "amount", CARD.label]
    transactions_df = load(spark, data_dir, "card_transactions").select(
        CARD.key, *output_cols
    )
    return apply_scenarios(transactions_df, shifts, CARD.key).select(
        CARD.key, "scenario", *output_cols
    )


def shift_bank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two copies of every bank contact, one with mild drift and one with severe drift."""
    shifted_df = apply_scenarios(
        load(spark, data_dir, "bank_contacts"), scenarios.BANK_SCENARIOS, BANK.key
    )
    return shifted_df.select(
        BANK.key, "scenario", "age", "duration", "balance", "housing", "contact"
    )


def drifted_eval_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drifted test set for model comparison from all held-out fraud and a sample of held-out normal rows."""
    sample_df = sampling.sample_test_set(
        load(spark, data_dir, "card_transactions"), CARD.label, CARD.key
    )
    shifted_df = apply_shift(sample_df, scenarios.CARD_EVALUATION_SHIFT, CARD.key)
    return shifted_df.select(CARD.label, "pick_no", CARD.key, *CARD.features)


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the job cohort and its size to each bank contact, dropping contacts with no cohort."""
    contacts_df = labelled.assign_cohort(
        load(spark, data_dir, "bank_contacts"), "job", scenarios.JOB_COHORTS
    )
    cohort_sizes_df = contacts_df.groupBy("cohort").agg(count("*").alias("cohort_rows"))
    joined_df = contacts_df.join(broadcast(cohort_sizes_df), "cohort")
    return joined_df.select(
        BANK.key,
        "cohort",
        "job",
        labelled.binary_label_expr(BANK).alias("label"),
        "cohort_rows",
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and unlabelled rows in both training tables."""
    balances = {
        spec.dataset: labelled.class_balance(
            load(spark, data_dir, table), labelled.binary_label_expr(spec)
        )
        for spec, table in [(CARD, "card_transactions"), (BANK, "bank_contacts")]
    }
    return tagged_union(balances, "dataset")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight labelled transactions under two schemes, each giving the fraud and normal classes equal total weight."""
    labelled_df = load(spark, data_dir, "card_transactions").filter(
        col(CARD.label).isin(0, 1)
    )
    class_sizes = labelled.ClassSizes.of(labelled_df, CARD.label)
    return labelled_df.select(
        CARD.key,
        CARD.label,
        class_sizes.balanced_weight(CARD.label).alias("balanced_weight"),
        class_sizes.positive_weight(CARD.label).alias("positive_weight"),
    )


def encode_bank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and one-hot encode bank events using an encoding fitted on the training table."""
    encoding = Encoding.fit(load(spark, data_dir, "bank_contacts"), BANK)
    return encoding.apply(load(spark, data_dir, "bank_lake"), ["event_id", "batch_id"])

"""Training data preparation: labels, class balance, class weights, cohorts and the retraining corpus."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    lower,
    sequence,
    try_divide,
    when,
)

from leeway.functions.columns import collection_literal, is_complete
from leeway.operators.reshape import tagged_union
from leeway.spec import FeatureSpec

# Data lake rows are oversampled to contribute roughly this many positives to the corpus.
TARGET_LAKE_POSITIVES = 100


def binary_label_expr(spec: FeatureSpec) -> Column:
    """Return the label as 0, 1 or null. Text labels are 1 if they match ``positive_text`` when lowercased, else 0."""
    label = col(spec.label)
    if spec.positive_text is None:
        return when(label.isin(0, 1), label.cast("int"))
    return lower(label).eqNullSafe(spec.positive_text).cast("int")


def select_valid_training_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Select the key, features and ``label`` of labelled training rows with no missing numeric values."""
    labelled_df = df.select(
        spec.key, *spec.features, binary_label_expr(spec).alias("label")
    )
    return labelled_df.filter(is_complete([*spec.numeric, "label"]))


def select_valid_labelled_events(events_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Select the IDs, features and ``label`` of events with a ground-truth label and no missing numeric values."""
    labelled_df = events_df.filter(col("true_label").isin(0, 1)).dropna(
        subset=spec.numeric
    )
    return labelled_df.select(
        "event_id", "batch_id", *spec.features, col("true_label").alias("label")
    )


def class_balance(df: DataFrame, label: Column) -> DataFrame:
    """Return one row with ``positives``, ``negatives``, ``unlabelled`` and ``positive_pct`` (of labelled rows)."""
    counts_df = df.agg(
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
        count_if(label.isNull()).alias("unlabelled"),
    )
    return counts_df.withColumn(
        "positive_pct", expr("try_divide(100D * positives, positives + negatives)")
    )


class ClassSizes(NamedTuple):
    """Positive and negative class counts, with sample weights that balance the classes."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str = "label") -> "ClassSizes":
        return cls(
            *class_balance(df, col(label_col)).select("positives", "negatives").first()
        )

    @property
    def rows(self) -> int:
        return self.positives + self.negatives

    def balanced_weight(self, label_col: str = "label") -> Column:
        """Return sample weights that give each class a total weight of half the row count."""
        return try_divide(
            lit(self.rows / 2),
            when(col(label_col) == 1, self.positives).otherwise(self.negatives),
        )

    def positive_weight(self, label_col: str = "label") -> Column:
        """Return a sample weight of 1 for negatives and the negative-to-positive ratio for positives."""
        return when(
            col(label_col) == 1, self.negatives / max(1, self.positives)
        ).otherwise(1.0)


def assign_cohort(
    df: DataFrame, column: str, cohorts: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``cohort`` by exactly matching ``column`` against each cohort's values. Unmatched rows are dropped."""
    value_to_cohort = {
        value: cohort for cohort, values in cohorts.items() for value in values
    }
    matched_df = df.filter(col(column).isin(*value_to_cohort))
    return matched_df.withColumn(
        "cohort",
        collection_literal(value_to_cohort, "map<string, string>")[col(column)],
    )


def compute_oversampling_factor(
    events_df: DataFrame, target_positives: int = TARGET_LAKE_POSITIVES
) -> int:
    """Return how many times to replicate each valid lake row so that a few recent positives can affect the model."""
    # The factor is 1 once there are ``target_positives`` positives, so stop counting there to avoid a full scan.
    num_positives = len(
        events_df.filter(col("label") == 1).select("label").take(target_positives)
    )
    return target_positives // max(1, num_positives)


def augment_corpus(
    baseline_df: DataFrame,
    events_df: DataFrame,
    spec: FeatureSpec,
    oversampling_factor: int,
) -> DataFrame:
    """Union valid baseline rows with oversampled valid events, adding ``origin``, ``source_id`` and ``copy_no``."""

    def replicate_rows(df: DataFrame, key: str, num_copies: int) -> DataFrame:
        copy_no = (
            explode(sequence(lit(1), lit(num_copies))) if num_copies > 1 else lit(1)
        )
        source_id = col(key).cast("string").alias("source_id")
        return df.select(source_id, copy_no.alias("copy_no"), *spec.features, "label")

    dfs_by_origin = {
        "baseline": replicate_rows(baseline_df, spec.key, 1),
        "lake": replicate_rows(events_df, "event_id", oversampling_factor),
    }
    return tagged_union(dfs_by_origin, "origin")

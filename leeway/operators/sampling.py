"""Exact-size samples and splits. Results are deterministic for a given input and seed, regardless of partitioning."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    element_at,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    when,
)

from leeway.functions.draws import Draw
from leeway.operators.joins import null_safe_join, lookup_join
from leeway.operators.ordering import Ranking
from leeway.spec import SEED

TEST_SHARE = Fraction(1, 5)


@dataclass(frozen=True)
class ClassQuota:
    """Maximum sample sizes per class and in total. Positives are allocated first."""

    positives: float = math.inf
    negatives: float = math.inf
    total: float = math.inf

    def sizes(self, positives: int, negatives: int) -> dict[int, int]:
        sampled_positives = min(positives, self.positives, self.total)
        return {
            1: sampled_positives,
            0: min(negatives, self.negatives, self.total - sampled_positives),
        }


# Default quotas for feature attribution, downsampling the retraining data, and model comparison.
ATTRIBUTION_QUOTA = ClassQuota(positives=50, total=1000)
RETRAINING_QUOTA = ClassQuota(negatives=50_000)
EVALUATION_QUOTA = ClassQuota(negatives=1000)


def stratified_split(
    df: DataFrame,
    label_col: str,
    key_col: str,
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Return the rows labeled 0 or 1 with ``split`` ('train' or 'test'), ``class_rows`` and ``class_test_rows``.

    Exactly ``test_fraction`` of each class, rounded to the nearest row, goes to the test set, without a full shuffle.
    """
    ranking, test_sizes = _plan_test_split(df, label_col, key_col, test_fraction, seed)
    is_positive = col(label_col) == 1
    return ranking.flag_first(test_sizes, "split").withColumns(
        {
            "class_rows": when(is_positive, ranking.size(1))
            .otherwise(ranking.size(0))
            .cast("bigint"),
            "class_test_rows": when(is_positive, test_sizes[1])
            .otherwise(test_sizes[0])
            .cast("bigint"),
            "split": when(col("split"), "test").otherwise("train"),
        }
    )


def train_test_split(
    df: DataFrame, label_col: str, key_col: str, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets from ``stratified_split`` as separate DataFrames."""
    split_df = stratified_split(df, label_col, key_col, seed=seed)
    return split_df.filter("split = 'train'").select(df.columns), split_df.filter(
        "split = 'test'"
    ).select(df.columns)


def sample_test_set(
    df: DataFrame,
    label_col: str,
    key_col: str,
    quota: ClassQuota = EVALUATION_QUOTA,
    seed: int = SEED,
) -> DataFrame:
    """Sample each class from the test set that ``stratified_split`` produces for the same seed, adding ``pick_no``."""
    ranking, test_sizes = _plan_test_split(df, label_col, key_col, TEST_SHARE, seed)
    return ranking.first(quota.sizes(test_sizes[1], test_sizes[0]), "pick_no")


def sample_per_class(
    df: DataFrame, label_col: str, key_col: str, quota: ClassQuota, seed: int = SEED
) -> DataFrame:
    """Sample each class uniformly, adding ``pick_no`` as the row number within the class."""
    ranking = Ranking.shuffled(
        df.filter(col(label_col).isin(0, 1)),
        Draw([key_col], seed, "class sample"),
        label_col,
    )
    return ranking.first(quota.sizes(ranking.size(1), ranking.size(0)), "pick_no")


def sample_rows(
    df: DataFrame, sample_size: int, key_col: str, seed: int = SEED
) -> DataFrame:
    """Sample rows uniformly, adding ``pick_no`` and the input row count as ``source_rows``."""
    ranking = Ranking.shuffled(df, Draw([key_col], seed, "sample"))
    return ranking.first({0: sample_size}, "pick_no").withColumn(
        "source_rows", lit(ranking.size()).cast("bigint")
    )


def sample_keys_per_group(
    df: DataFrame,
    sample_size: int,
    key_col: str,
    group_cols: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group and return their ``key_col``, ``pick_no`` and ``eligible_rows``.

    Rows with the same key are treated as duplicates. Each is eligible separately, so a key can be sampled as often as
    it occurs. Spark applies the rank limit before the shuffle, so each task sends at most ``sample_size`` rows per
    group.
    """
    key_counts_df = df.groupBy(*group_cols, key_col).agg(count("*").alias("copies"))
    sampled_keys_df = (
        key_counts_df.select(
            *group_cols,
            key_col,
            explode(
                _smallest_exponential_draws([*group_cols, key_col], sample_size, seed)
            ).alias("lot"),
        )
        .select(
            *group_cols,
            row_number()
            .over(Window.partitionBy(*group_cols).orderBy("lot", key_col))
            .alias("pick_no"),
            key_col,
        )
        .filter(col("pick_no") <= sample_size)
    )
    return null_safe_join(
        sampled_keys_df,
        key_counts_df.groupBy(*group_cols).agg(F.sum("copies").alias("eligible_rows")),
        group_cols,
    )


def sample_per_group(
    df: DataFrame,
    sample_size: int,
    key_col: str,
    group_cols: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Return the full rows selected by ``sample_keys_per_group``. Only keys and sampled rows are shuffled."""
    join_keys = [*group_cols, key_col]
    sampled_keys_df = sample_keys_per_group(df, sample_size, key_col, group_cols, seed)
    lookup_df = sampled_keys_df.groupBy(*join_keys).agg(
        collect_list("pick_no").alias("picks")
    )
    matched_df = lookup_join(
        df, lookup_df, join_keys, spread_by=join_keys
    ).dropDuplicates(join_keys)
    return matched_df.select(*df.columns, explode("picks").alias("pick_no"))


def split_by_key_order(
    df: DataFrame, key_col: str, fraction: Fraction = 1 - TEST_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Split rows in key order into the first ``fraction`` (rounded down) and the rest, without a full shuffle."""
    ranking = Ranking.by_key(df, key_col)
    flagged_df = ranking.flag_first(
        {0: math.floor(ranking.size() * fraction)}, "is_earlier"
    )
    return flagged_df.filter("is_earlier").drop("is_earlier"), flagged_df.filter(
        "NOT is_earlier"
    ).drop("is_earlier")


def ordered_holdout(
    df: DataFrame, key_col: str, label_col: str, skip_fraction: Fraction, negatives: int
) -> DataFrame:
    """Build a holdout set, with ``row_no``, from the rows after the first ``skip_fraction`` in key order.

    Keeps all remaining positives and the first ``negatives`` remaining negatives.
    """
    ranking = Ranking.by_key(df, key_col)
    remaining_df = ranking.between(
        {0: (math.floor(ranking.size() * skip_fraction) + 1, ranking.size())}, "row_no"
    )
    return remaining_df.filter(col(label_col) == 1).unionByName(
        remaining_df.filter(col(label_col) == 0).orderBy("row_no").limit(negatives)
    )


def _smallest_exponential_draws(
    key_cols: Sequence[str], sample_size: int, seed: int
) -> Column:
    """Return the ``sample_size`` smallest of a key's ``copies`` exponential draws. Larger draws cannot be selected.

    The spacings between the order statistics of n exponential draws are also exponential, with rates n, n - 1, and
    so on. The smallest draws can therefore be generated directly, regardless of the number of duplicates.
    """

    def draw_spacing(index: Column) -> Column:
        return -log(Draw([*key_cols, index], seed, "group sample").uniform()) / (
            col("copies") - index
        )

    first_draw = array(draw_spacing(lit(0)))
    remaining_indices = sequence(
        lit(1), least("copies", lit(sample_size)).cast("int") - 1
    )
    draws = aggregate(
        remaining_indices,
        first_draw,
        lambda acc, index: array_append(acc, element_at(acc, -1) + draw_spacing(index)),
    )
    return when(least("copies", lit(sample_size)) > 1, draws).otherwise(first_draw)


def _plan_test_split(
    df: DataFrame, label_col: str, key_col: str, test_fraction: Fraction, seed: int
) -> tuple[Ranking, dict[int, int]]:
    ranking = Ranking.shuffled(
        df.filter(col(label_col).isin(0, 1)), Draw([key_col], seed, "split"), label_col
    )
    return ranking, {
        label: math.floor(ranking.size(label) * test_fraction + Fraction(1, 2))
        for label in (0, 1)
    }

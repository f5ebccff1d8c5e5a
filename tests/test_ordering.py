"""Test range-partitioned ranks, running totals, quantiles and joins against their single-task equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from leeway.errors import SizeLimitError
from leeway.functions.draws import Draw
from leeway.operators.joins import lookup_join, salted_join
from leeway.operators.ordering import (
    RANGE_ID_COL,
    Ranking,
    add_row_numbers,
    add_running_totals,
    assign_ranges_by_sort_key,
    assign_ranges_by_value,
)
from leeway.session import create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with half the rows on one hot key, some null keys and widely spaced ID clusters."""
    rng = random.Random(1)
    ids = [
        cluster * 10**15 + offset
        for cluster in (-3, 0, 7)
        for offset in rng.sample(range(5000), 300)
    ]
    rows = [
        (rng.choice(["hot"] * 4 + ["a", "b", "", None]), key, rng.randrange(9))
        for key in ids
    ]
    return create_small_dataframe(
        spark, rows, "name string, id bigint, amount int"
    ).repartition(5)


@pytest.mark.parametrize(
    "split",
    [
        lambda df: assign_ranges_by_value(df, "id"),
        lambda df: assign_ranges_by_sort_key(df, ["name", "id"]),
    ],
)
def test_running_totals_match_window_functions(skewed, split, as_if_large):
    ranged_df = split(skewed)
    assert (
        ranged_df.groupBy("name", RANGE_ID_COL).count().agg(F.max("count")).first()[0]
        < 150
    )
    ordered_window = Window.partitionBy("name").orderBy("id")
    expected_df = skewed.select(
        "id",
        F.sum("amount").over(ordered_window),
        F.sum("amount").over(Window.partitionBy("name")),
    )
    totals_df = add_running_totals(ranged_df, ["name"], ["id"], ["amount"])
    assert_same_rows(totals_df.select("id", "amount_upto", "amount_total"), expected_df)
    numbered_df = add_row_numbers(ranged_df, ["name"], ["id"], "place")
    assert_same_rows(
        numbered_df.select("id", "place"),
        skewed.select("id", row_number().over(ordered_window)),
    )


def test_signed_zeros_are_assigned_to_same_range(spark):
    df = create_small_dataframe(
        spark, [(value,) for value in (-1.0, -0.0, 0.0, 1.0)], "value double"
    )
    assert (
        assign_ranges_by_value(df, "value")
        .filter("value = 0")
        .select(RANGE_ID_COL)
        .distinct()
        .count()
        == 1
    )


@pytest.mark.parametrize(
    "first, last", [(1, 1), (1, 900), (301, 455), (900, 2000), (5, 4), (1, 0)]
)
def test_ranking_returns_requested_rank_range(skewed, first, last):
    ids = sorted(row.id for row in skewed.collect())
    actual_df = (
        Ranking.by_key(skewed, "id")
        .between({0: (first, last)}, "place")
        .select("place", "id")
    )
    assert_same_rows(actual_df, list(enumerate(ids, start=1))[first - 1 : last])


@pytest.mark.parametrize("quota", [0, 1, 450, 900, 901])
def test_flag_first_avoids_shuffle(spark, quota):
    flagged_df = Ranking.by_key(spark.range(0, 1800, 2), "id").flag_first(
        {0: quota}, "is_first"
    )
    assert_same_rows(flagged_df, [(key, key < 2 * quota) for key in range(0, 1800, 2)])
    assert "Exchange" not in get_physical_plan(flagged_df)


def test_ranking_rejects_too_many_strata(spark):
    with pytest.raises(SizeLimitError):
        Ranking.shuffled(
            spark.range(100_000).selectExpr("id", "int(id) AS stratum"),
            Draw(["id"]),
            "stratum",
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_and_lookup_joins_match_null_safe_join(spark, skewed, how, as_if_large):
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), (None, 2), ("absent", 3)], "name string, code int"
    )
    expected_df = skewed.join(
        lookup_df, skewed.name.eqNullSafe(lookup_df.name), how
    ).select("id", "code")
    broadcast_join_df = lookup_join(skewed, lookup_df, ["name"], ["id"], how)
    shuffle_join_df = lookup_join(
        skewed, lookup_df, ["name"], ["id"], how, broadcast_bytes=10
    )
    for joined_df in (
        salted_join(skewed, lookup_df, ["name"], ["id"], how),
        broadcast_join_df,
        shuffle_join_df,
    ):
        assert_same_rows(joined_df.select("id", "code"), expected_df)
    assert "Broadcast" in get_physical_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_physical_plan(shuffle_join_df)


def test_sort_size_scales_with_requested_ranks_not_table_size(spark):
    df, draw = spark.range(3_000_000), Draw(["id"])
    ranking = Ranking.shuffled(df, draw)
    for first, last in (1, 1000), (600_000, 600_000):
        _, ranges = ranking._narrowed({0: (first, last)})
        assert sum(key_range.size for key_range in ranges) < 8000
    sample_df = ranking.first({0: 1000}, "place").orderBy("place").select("id")
    assert sample_df.collect() == df.orderBy(draw.uniform()).take(1000)
    assert (
        ranking.flag_first({0: 600_000}, "is_first").filter("is_first").count()
        == 600_000
    )
    assert_same_rows(
        Ranking.by_key(df, "id").between({0: (777_777, 777_777)}, "place"),
        [(777_776, 777_777)],
    )

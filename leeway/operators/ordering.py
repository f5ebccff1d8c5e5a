"""Exact ranks and running totals without sorting an entire group in one task.

A window partitioned by group processes each group in one task, and a skewed group may hold a third of the table.
To avoid this, the sort order is first split into ranges of similar size. Windows are then partitioned by group
*and range*, and totals from preceding ranges are carried in from a summary with one row per range.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from leeway.functions.draws import Draw
from leeway.operators.sketches import MAX_SKETCH_SIZE, compute_approx_quantiles
from leeway.session import (
    collect_bounded,
    core_count,
    materialize,
    create_small_dataframe,
)

RANGE_ID_COL = "_range"
CARRY_IN_COL = "_carried"

MAX_STRATA = 16

# Up to this many rows, sorting is faster than another scan to refine the ranges.
SMALL_ROW_THRESHOLD = 20_000


def get_num_ranges(spark: SparkSession) -> int:
    """Return the range count, using several ranges per shuffle task to keep hash partitioning balanced."""
    return 4 * max(
        core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def assign_ranges_by_value(
    df: DataFrame, column: str, like: DataFrame | None = None, ranges: int | None = None
) -> DataFrame:
    """Add a ``RANGE_ID_COL`` that increases with a numeric column. Equal values share a range.

    Boundaries are quantiles of the column. Pass ``like`` to compute them from a DataFrame that is cheaper to scan.
    They affect only load balancing, never the results.
    """
    ranges = ranges or get_num_ranges(df.sparkSession)
    probabilities = [i / ranges for i in range(1, ranges)]
    sketch_size = min(16 * ranges, MAX_SKETCH_SIZE)
    boundaries = compute_approx_quantiles(
        df if like is None else like, [column], probabilities, sketch_size
    )[column].points
    splits = sorted({float("-inf"), 0.0, *boundaries, float("inf")})
    bucketizer = Bucketizer(splits=splits, inputCol="_sort_value", outputCol="_bucket")
    bucketed_df = bucketizer.transform(df.withColumn("_sort_value", col(column) + 0.0))
    return bucketed_df.select(
        *df.columns, coalesce(col("_bucket").cast("int"), lit(0)).alias(RANGE_ID_COL)
    )


def assign_ranges_by_sort_key(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``RANGE_ID_COL`` that increases with an arbitrary sort key.

    The result is materialized so that Spark's sampled partition boundaries stay fixed.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(RANGE_ID_COL, spark_partition_id())
    )


def add_carry_in_rows(
    df: DataFrame,
    carry_in_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
) -> tuple[DataFrame, WindowSpec]:
    """Prepend a carry-in row to each range. Return the combined DataFrame and a cumulative per-range window."""
    combined_df = df.withColumn(CARRY_IN_COL, lit(False)).unionByName(
        carry_in_df.withColumn(CARRY_IN_COL, lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(*group_cols, RANGE_ID_COL).orderBy(
        desc(CARRY_IN_COL), *order
    )
    return combined_df, window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum, ``<column>_upto``, and a group total, ``<column>_total``, for each value column.

    Sums are grouped by ``group_cols``. ``df`` must already have a ``RANGE_ID_COL`` that increases with ``order``.
    """
    range_window = Window.partitionBy(*group_cols).orderBy(RANGE_ID_COL)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_in_df = (
        df.groupBy(*group_cols, RANGE_ID_COL)
        .agg(*[F.sum(column).alias(column) for column in value_cols])
        .select(
            *group_cols,
            RANGE_ID_COL,
            *[
                F.sum(column).over(full_window).alias(f"{column}_total")
                for column in value_cols
            ],
            *[
                F.sum(column).over(preceding_window).alias(column)
                for column in value_cols
            ],
        )
    )
    combined_df, running_window = add_carry_in_rows(df, carry_in_df, group_cols, order)
    running_sums = {
        f"{column}_upto": F.sum(column).over(running_window) for column in value_cols
    }
    totals = {
        f"{column}_total": F.first(f"{column}_total").over(running_window)
        for column in value_cols
    }
    return (
        combined_df.withColumns(running_sums | totals)
        .filter(~col(CARRY_IN_COL))
        .drop(CARRY_IN_COL)
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group. ``df`` must already have a ``RANGE_ID_COL`` that increases with ``order``."""
    numbered_df = add_running_totals(
        df.withColumn("_one", lit(1)), group_cols, order, ["_one"]
    )
    return numbered_df.withColumnRenamed("_one_upto", output_col).drop(
        "_one", "_one_total", RANGE_ID_COL
    )


class _RangeStats(NamedTuple):
    """Statistics for one range of a stratum.

    Range ``number`` has ``size`` rows with sort values in ``low``..``high``. ``before`` is the stratum's row count
    in preceding ranges.
    """

    stratum: int
    number: int
    size: int
    low: float
    high: float
    before: int


class Ranking:
    """A total ordering of a DataFrame within each of a few strata, such as the two label classes.

    Range sizes are computed up front, so a rank lookup sorts only the ranges containing the requested ranks. If those
    ranges are few and large, and the leading sort column is numeric, they are subdivided and recounted. Sort cost then
    scales with the number of requested ranks rather than the table size. Unstratified data uses the single stratum 0.
    """

    def __init__(
        self, ranged_df: DataFrame, order: Sequence[str], stratum_col: str | None = None
    ):
        self._order = list(order)
        self._rows = ranged_df.withColumn(
            "_stratum", col(stratum_col) if stratum_col else lit(0)
        )
        is_numeric = isinstance(ranged_df.schema[order[0]].dataType, NumericType)
        self._value = (col(order[0]) if is_numeric else lit(0)).cast("double")
        self._ranges = self._count(self._rows)

    @classmethod
    def shuffled(
        cls, df: DataFrame, draw: Draw, stratum_col: str | None = None
    ) -> "Ranking":
        """Rank rows in uniformly random order. ``draw.key`` must be unique."""
        ranged_df = df.withColumn("_lot", draw.uniform()).withColumn(
            RANGE_ID_COL, (col("_lot") * get_num_ranges(df.sparkSession)).cast("int")
        )
        return cls(ranged_df, ["_lot", *draw.key], stratum_col)

    @classmethod
    def by_key(cls, df: DataFrame, key_col: str) -> "Ranking":
        """Rank rows by a unique numeric key."""
        return cls(assign_ranges_by_value(df, key_col), [key_col])

    @classmethod
    def sorted_by(cls, df: DataFrame, order: Sequence[str]) -> "Ranking":
        """Rank rows by any columns that together form a unique key."""
        return cls(assign_ranges_by_sort_key(df, order), order)

    def size(self, stratum: int = 0) -> int:
        return sum(stats.size for stats in self._ranges if stats.stratum == stratum)

    def between(
        self, rank_bounds: Mapping[int, tuple[int, int]], output_col: str
    ) -> DataFrame:
        """Return the rows within each stratum's inclusive rank bounds, with their 1-based rank in ``output_col``."""
        return self._between(rank_bounds, output_col).drop(
            "_stratum", "_lot", RANGE_ID_COL
        )

    def first(self, quotas: Mapping[int, int], output_col: str) -> DataFrame:
        """Return the first rows of each stratum up to its quota, with their rank in ``output_col``."""
        return self.between(
            {stratum: (1, quota) for stratum, quota in quotas.items()}, output_col
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Return all rows with their rank in ``output_col``."""
        return self.first(
            {
                stratum: self.size(stratum)
                for stratum in {stats[0] for stats in self._ranges}
            },
            output_col,
        )

    def flag_first(self, quotas: Mapping[int, int], output_col: str) -> DataFrame:
        """Return all rows, with ``output_col`` true for the first rows of each stratum up to its quota.

        Only the cutoff row of each quota is collected. Rows are flagged by comparison with it, which avoids a shuffle.
        """
        cutoff_ranks = {
            stratum: (min(quota, self.size(stratum)),) * 2
            for stratum, quota in quotas.items()
        }
        cutoffs_df = self._between(cutoff_ranks, "_position").select(
            "_stratum", *self._order
        )
        data_types = [field.dataType for field in cutoffs_df.schema][1:]
        conditions = [
            col("_stratum").eqNullSafe(stratum)
            & (
                struct(*self._order)
                <= struct(
                    *[
                        lit(value).cast(dtype)
                        for value, dtype in zip(cutoff, data_types)
                    ]
                )
            )
            for stratum, *cutoff in cutoffs_df.collect()
        ]
        return self._rows.withColumn(
            output_col, reduce(or_, conditions, lit(False))
        ).drop("_stratum", "_lot", RANGE_ID_COL)

    def _between(
        self, rank_bounds: Mapping[int, tuple[int, int]], output_col: str
    ) -> DataFrame:
        df, matching_ranges = self._narrowed(rank_bounds)
        lookup_rows = [
            (stats.stratum, stats.number, stats.before, *rank_bounds[stats.stratum])
            for stats in matching_ranges
        ]
        schema = f"_stratum int, {RANGE_ID_COL} int, _before bigint, _first bigint, _last bigint"
        window = Window.partitionBy("_stratum", RANGE_ID_COL).orderBy(*self._order)
        return (
            df.join(
                broadcast(create_small_dataframe(df.sparkSession, lookup_rows, schema)),
                ["_stratum", RANGE_ID_COL],
            )
            .withColumn(output_col, col("_before") + row_number().over(window))
            .filter(col(output_col).between(col("_first"), col("_last")))
            .drop("_before", "_first", "_last")
        )

    def _count(self, df: DataFrame) -> list[_RangeStats]:
        bounds = [
            coalesce(agg_func(self._value), lit(0.0)) for agg_func in (F.min, F.max)
        ]
        stats_df = (
            df.filter(col("_stratum").isNotNull())
            .groupBy("_stratum", RANGE_ID_COL)
            .agg(count("*"), *bounds)
        )
        ranges, offsets = [], Counter()
        for stratum, range_id, size, *bounds in sorted(
            collect_bounded(
                stats_df,
                MAX_STRATA * get_num_ranges(df.sparkSession),
                "ranges over all strata",
            )
        ):
            ranges.append(
                _RangeStats(stratum, range_id, size, *bounds, offsets[stratum])
            )
            offsets[stratum] += size
        return ranges

    def _narrowed(
        self, rank_bounds: Mapping[int, tuple[int, int]]
    ) -> tuple[DataFrame, list[_RangeStats]]:
        """Refine ranges around the requested ranks. Return the rebucketed rows and the ranges containing the ranks."""
        df, ranges, num_ranges, value_bounds = (
            self._rows,
            self._ranges,
            get_num_ranges(self._rows.sparkSession),
            {},
        )
        while True:
            matching_ranges = []
            refined_bounds = dict(value_bounds)
            for stratum, (first, last) in rank_bounds.items():
                overlapping = [
                    stats
                    for stats in ranges
                    if stats.stratum == stratum
                    and first - stats.size <= stats.before < last
                ]
                matching_ranges += overlapping
                if (
                    4 * len(overlapping) < num_ranges
                    and sum(stats.size for stats in overlapping) > SMALL_ROW_THRESHOLD
                    and overlapping[0].low < overlapping[-1].high
                ):
                    refined_bounds[stratum] = overlapping[0].low, overlapping[-1].high
            if refined_bounds == value_bounds:
                return df, matching_ranges
            value_bounds = refined_bounds
            range_id = col(RANGE_ID_COL)
            for stratum, (low, high) in value_bounds.items():
                scaled = least(
                    greatest((self._value - low) / (high - low) * num_ranges, lit(-1)),
                    lit(num_ranges + 1),
                )
                range_id = when(
                    col("_stratum") == stratum, floor(scaled).cast("int")
                ).otherwise(range_id)
            df = self._rows.withColumn(RANGE_ID_COL, range_id)
            ranges = self._count(df)

"""Approximate quantiles in one pass, with fixed memory per column."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    posexplode,
    spark_partition_id,
)

from leeway.functions.columns import quoted

# A KLL sketch of this size has a rank error of about 0.00036 at 99% confidence.
SKETCH_SIZE = 8192
MAX_SKETCH_SIZE = 65_535

_MERGE_GROUPS = 1024


@dataclass(frozen=True)
class Quantiles:
    """Approximate quantiles of a column.

    ``count`` is the exact number of non-null, non-NaN values. ``points`` holds one observed value per requested
    probability, and is empty if ``count`` is 0.
    """

    count: int = 0
    points: Sequence[float] = ()


def compute_approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    sketch_size: int = SKETCH_SIZE,
) -> dict[str, Quantiles]:
    """Compute approximate quantiles for each column using KLL sketches, ignoring nulls and NaNs.

    Sketches are merged in two stages so that no single task has to merge a sketch from every input partition.
    """
    sketches_sql = ", ".join(
        f"kll_sketch_agg_double(double({quoted(name)}), {sketch_size})"
        for name in columns
    )
    ranks_sql = ", ".join(f"{float(probability)!r}D" for probability in probabilities)
    quantiles_df = (
        df.select(*columns)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(expr(f"array({sketches_sql})").alias("sketches"))
        .select(posexplode("sketches").alias("column_no", "sketch"))
        .groupBy("column_no")
        .agg(kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
        .withColumn("size", kll_sketch_get_n_double("sketch"))
        .filter("size > 0")
        .selectExpr(
            "column_no",
            "size",
            f"kll_sketch_get_quantile_double(sketch, array({ranks_sql}))",
        )
    )
    # Adding 0.0 normalises -0.0 to 0.0.
    quantiles_by_col = {
        columns[index]: Quantiles(count, [point + 0.0 for point in points])
        for index, count, points in quantiles_df.collect()
    }
    return {name: quantiles_by_col.get(name, Quantiles()) for name in columns}

"""The long layout, one row per feature value, in which one aggregation covers every feature and group.

Inside an operator a feature is its position, ``feature_no``; the name is attached after aggregation.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from leeway.functions.columns import category, collection_literal, number, quoted
from leeway.session import create_small_dataframe
from leeway.spec import DEFAULT_POLICY, DriftPolicy, FeatureSpec


def lookup_by_feature(values: Iterable, data_type: str) -> Column:
    """The item of ``values`` that belongs to the row's ``feature_no``."""
    return get(collection_literal(list(values), f"array<{data_type}>"), "feature_no")


def feature_name_expr(features: Iterable[str]) -> Column:
    return lookup_by_feature(features, "string").alias("feature")


def unpivot_numeric(
    rows: DataFrame, features: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """``feature_no`` and ``value`` for every row and feature. Missing values stay, as null, so no group vanishes."""
    values = array(*map(number, features)).cast("array<double>")
    return rows.select(*keep, posexplode(values).alias("feature_no", "value"))


def unpivot_categorical(
    rows: DataFrame, features: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """``feature_no`` and ``category`` for every row and feature."""
    return rows.select(
        *keep,
        posexplode(array(*map(category, features))).alias("feature_no", "category"),
    )


def unpivot_features(
    rows: DataFrame, spec: FeatureSpec, keep: Sequence[str]
) -> DataFrame:
    """One row per feature value: a ``number`` or a ``category``. A missing number drops that value, not the row."""
    numbers = [number(name) for name in spec.numeric]
    categories = [lit(None)] * len(numbers) + [
        category(name) for name in spec.categorical
    ]
    values = arrays_zip(
        collection_literal(spec.numeric + spec.categorical, "array<string>").alias(
            "feature"
        ),
        array(*numbers).cast("array<double>").alias("number"),
        array(*categories).cast("array<string>").alias("category"),
    )
    return rows.select(*keep, inline(values)).filter(
        "number IS NOT NULL OR category IS NOT NULL"
    )


def bucketize_values(values: DataFrame, points: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cell``, the place of each value among its feature's rising ``points``.

    Cell ``2k`` is the gap below point ``k`` and cell ``2k + 1`` the point itself; a missing value is in cell -1.
    The binary search is unrolled into projections, so it runs inside generated code.
    """
    table = create_small_dataframe(
        values.sparkSession, enumerate(points), "feature_no int, _points array<double>"
    )
    located = values.join(broadcast(table), "feature_no").withColumn("_passed", lit(0))
    for bit in reversed(range(max(map(len, points), default=0).bit_length())):
        step = 1 << bit
        passed = f"_passed | if(get(_points, _passed | {step - 1}) < value, {step}, 0)"
        located = located.withColumn("_passed", expr(passed))
    cell = (
        "if(value IS NULL, -1, 2 * _passed + if(get(_points, _passed) = value, 1, 0))"
    )
    return located.select(*values.columns, expr(cell).alias("cell"))


def check_min_volume(
    rows: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """For each group and feature, whether there is enough data for drift statistics, or why not."""
    counts = expr(
        "array("
        + ", ".join(f"count(nanvl(double({quoted(name)}), NULL))" for name in features)
        + ")"
    )
    outcome = (
        when(col("record_count") < policy.min_values, "small_batch")
        .when(col("value_count") < policy.min_values, "few_values")
        .otherwise("pass")
    )
    return (
        rows.groupBy(*by)
        .agg(count("*").alias("record_count"), counts.alias("counts"))
        .select(
            *by, "record_count", posexplode("counts").alias("feature_no", "value_count")
        )
        .select(
            *by,
            feature_name_expr(features),
            "record_count",
            "value_count",
            outcome.alias("outcome"),
        )
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name; a column that a table lacks is null there."""
    return reduce(
        lambda stacked, table: stacked.unionByName(table, allowMissingColumns=True),
        tables,
    )


def tagged_union(tables: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Stack tables with each one's name in the leading column ``tag``."""
    return union_all(
        table.select(lit(name).alias(tag), "*") for name, table in tables.items()
    )


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Exactly the schema's columns, in its order and with its types; those that the rows lack are null."""
    present = set(rows.columns)
    return rows.selectExpr(
        *[
            f"cast({quoted(field.name) if field.name in present else 'NULL'} AS {field.dataType.simpleString()}) "
            f"AS {quoted(field.name)}"
            for field in StructType.fromDDL(schema)
        ]
    )

"""Strict parsing of JSON objects stored in a string column.

``from_json`` alone is too permissive: it ignores trailing content after the first value, and it coerces numbers and
objects to strings for a string field. This module rejects both cases.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    when,
    xxhash64,
)

from leeway.functions.columns import quoted

Fields = Mapping[str, "str | Fields"]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def variant_text(variant_expr: str) -> str:
    """Return a SQL expression that extracts a string from a variant, or null for any other type."""
    return f"if(schema_of_variant({variant_expr}) = 'STRING', string({variant_expr}), NULL)"


def is_json_object(json_col: str) -> Column:
    """Check whether the column contains exactly one JSON object, allowing unquoted NaN. The result is never null.

    The input is wrapped in an array, followed by a sentinel element containing the input's hash. Malformed input or
    trailing content stops the parser from finding the sentinel in second position, and the input cannot forge its own
    hash. The schema omits the input's fields, because the parser would recover from errors inside a declared field.
    """
    checksum = xxhash64(json_col)
    wrapped = concat(
        lit("["),
        col(json_col),
        lit(',{"__seal__":'),
        checksum.cast("string"),
        lit("}]"),
    )
    parsed = from_json(
        wrapped, "array<struct<__seal__: bigint>>", _STRICT_JSON_OPTIONS
    )["__seal__"]
    return parsed.eqNullSafe(array(lit(None), checksum)) & coalesce(
        col(json_col).rlike(r"\A\s*\{"), lit(False)
    )


def with_json_fields(
    df: DataFrame,
    json_col: str,
    fields: Fields,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``is_object`` and one column per declared field, flattening nested objects.

    ``is_object`` is true if the input is exactly one JSON object. Missing, mistyped or non-finite fields become null
    without affecting other fields. ``aliases`` maps field names to their JSON keys where the two differ.
    """
    parsed = when(
        col("is_object"),
        from_json(json_col, _parse_type(fields, aliases or {}), _STRICT_JSON_OPTIONS),
    )
    # Wrap each parse in a generator so the optimizer does not inline it into later filters and projections.
    checked_df = df.withColumn("is_object", explode(array(is_json_object(json_col))))
    flat_df = _flatten_struct(
        checked_df.withColumn("_object", explode(array(parsed))), "_object", fields
    )
    return flat_df.selectExpr(
        *map(quoted, df.columns), "is_object", *_typed_columns(fields)
    )


def _parse_type(data_type: "str | Fields", aliases: Mapping[str, str]) -> str:
    if isinstance(data_type, Mapping):
        members = [
            f"{quoted(aliases.get(name, name))}: {_parse_type(child, aliases)}"
            for name, child in data_type.items()
        ]
        return f"struct<{', '.join(members)}>"
    return "variant" if data_type == "string" else data_type


def _flatten_struct(df: DataFrame, struct_col: str, fields: Fields) -> DataFrame:
    """Flatten a struct with ``inline``; extracting fields one by one generates a method too large for the JIT."""
    df = df.select("*", inline(array(quoted(struct_col))).alias(*fields)).drop(
        struct_col
    )
    for name, data_type in fields.items():
        if isinstance(data_type, Mapping):
            df = _flatten_struct(df, name, data_type)
    return df


def _typed_columns(fields: Fields) -> Iterator[str]:
    for name, data_type in fields.items():
        field = quoted(name)
        if isinstance(data_type, Mapping):
            yield from _typed_columns(data_type)
        elif data_type == "string":
            yield f"{variant_text(field)} AS {field}"
        elif data_type == "double":
            yield f"if(abs({field}) < double('inf'), {field}, NULL) AS {field}"
        else:
            yield field

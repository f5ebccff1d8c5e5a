"""Parsing and validation of CSV lines whose column order is only known at runtime."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

# Valid cell formats for each numeric type. A plain cast would also accept "NaN", "1d" and hexadecimal.
_NUMBER_PATTERNS = {
    "double": r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z",
    "int": r"\A *[+-]?\d++ *\z",
}


def is_blank(line_col: str) -> Column:
    return trim(line_col) == ""


def split_cells(line_col: str, separator: str) -> Column:
    """Split a line into unquoted cells, with empty cells as null. Return null if a quote is unterminated.

    A quote only opens a quoted value at the start of a cell. Text after the closing quote stays part of the cell.
    """
    delimiter = re.escape(separator)
    cell_pattern = (
        rf'\G("(?:[^"]++|"")*+"[^{delimiter}]*+|(?!")[^{delimiter}]*+){delimiter}'
    )
    terminated_line = concat(col(line_col), lit(separator))
    unquoted_cells = transform(
        regexp_extract_all(terminated_line, lit(cell_pattern)), _unquote
    )
    cells = when(~col(line_col).contains('"'), split(line_col, delimiter)).when(
        regexp_replace(terminated_line, cell_pattern, "") == "", unquoted_cells
    )
    return transform(cells, lambda text: when(text != "", text))


def cast_cell(cell: Column, data_type: str) -> Column:
    """Cast the cell to a finite ``double`` or a 32-bit ``int``, returning null for invalid values."""
    value = cell.try_cast(data_type)
    return when(
        cell.rlike(_NUMBER_PATTERNS[data_type])
        & (F.abs(value.cast("double")) < float("inf")),
        value,
    )


def _unquote(cell: Column) -> Column:
    content, suffix = (
        regexp_extract(cell, r'(?s)"((?:[^"]++|"")*+)"(.*)', group) for group in (1, 2)
    )
    return when(
        cell.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
    ).otherwise(cell)

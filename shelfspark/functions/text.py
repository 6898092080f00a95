"""String expressions.

The library's database does not distinguish empty strings from null, and its extracts contain both.
Tables are loaded unmodified to preserve predicate pushdown; reports apply ``all_non_empty`` or
``null_if_empty`` where the difference matters.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName, all_of, as_column


def all_non_empty(*columns: ColumnOrName) -> Column:
    """Build a filter for rows where none of the columns is null or empty."""
    return all_of(as_column(column) != "" for column in columns)


def null_if_empty(column: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(column)
    return F.when(text != "", text)


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Apply ``null_if_empty`` to every string column."""
    return df.withColumns(
        {name: null_if_empty(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def contains_any(column: ColumnOrName, *substrings: str) -> Column:
    """Return true where the column contains any of the substrings, ignoring case."""
    return as_column(column).rlike("(?iu)" + "|".join(re.escape(s) for s in substrings))


def concat_non_empty(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate the non-null, non-empty parts. Return an empty string if there are none."""
    return F.concat_ws(separator, F.array_remove(F.array(*parts), ""))


def wrap_text(column: ColumnOrName, width: int, indent: str) -> Column:
    """Wrap lines to ``width``, at a space if possible, and indent the continuation lines."""
    limit = width - len(indent)
    line_pattern = (
        rf"(?md)(?:^|\G)(?=.{{{limit + 1}}})(?:(.{{0,{limit - 1}}}\S) |(.{{{limit}}}))"
    )
    return F.regexp_replace(column, line_pattern, f"$1$2\n{indent}")


def normalize_identifier(column: ColumnOrName) -> Column:
    """Normalize an ISBN or UPC to ASCII digits and uppercase X, removing all other characters."""
    return F.translate(F.regexp_replace(column, "[^0-9xX]+", ""), "x", "X")

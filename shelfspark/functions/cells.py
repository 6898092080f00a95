"""Parse and format spreadsheet-style CSV records: comma-delimited, with quotes escaped by doubling.

A quote only opens a quoted cell at the start of the cell, so ``12" disc`` is plain text.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName, as_column
from shelfspark.functions.text import null_if_empty

UNCLOSED_QUOTED_CELL = r'"(?:[^"]++|"")*+'
QUOTED_CELL = rf'{UNCLOSED_QUOTED_CELL}"'
VALID_CELL = rf'(?:{QUOTED_CELL}|(?!")[^,]*+)'

_NEXT_CELL = rf",({QUOTED_CELL}(?=,|\z)|[^,]*)"


def join_cells(cells: Iterable[ColumnOrName]) -> Column:
    """Join cells into a CSV record, quoting only where needed. Nulls become empty cells."""
    return F.concat_ws(
        ",", *(_quote_cell(as_column(cell).cast("string")) for cell in cells)
    )


def join_array(cells: ColumnOrName) -> Column:
    """Like ``join_cells``, but for an array of strings."""
    return F.array_join(F.transform(cells, _quote_cell), ",")


def split_cells(record: ColumnOrName) -> Column:
    """Split a CSV record into an array of unquoted cells.

    Empty cells become null; other values are preserved. A cell that starts with a malformed quote
    ends at the next comma.
    """

    def parse_cell(cell: Column) -> Column:
        unquoted = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = cell.startswith('"') & cell.rlike(rf"\A{QUOTED_CELL}\z")
        return null_if_empty(F.when(is_quoted, unquoted).otherwise(cell))

    text = as_column(record)
    cells = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_NEXT_CELL), 1)
    return F.transform(
        F.when(text.contains('"'), cells).otherwise(F.split(text, ",")), parse_cell
    )


def has_malformed_quote(record: ColumnOrName) -> Column:
    """Return true if a cell starts with a quote that is not closed at the end of the cell."""
    text = as_column(record)
    return text.contains('"') & ~text.rlike(rf"\A(?:{VALID_CELL},)*+{VALID_CELL}\z")


def _quote_cell(cell: Column) -> Column:
    escaped = F.replace(F.coalesce(cell, F.lit("")), F.lit('"'), F.lit('""'))
    return F.regexp_replace(escaped, r'(?s)\A[^",\r\n]*+.+', '"$0"')

"""Three-way merge of a user's sheet edits with changes saved concurrently by others.

Rows are keyed by their first cell (``name``) and their occurrence number within that name
(``turn``). Either side can therefore insert, delete or reorder rows, and the other side's changes
still apply to the intended rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import first_match, all_not_null
from shelfspark.operators.ordering import with_row_number, with_running_total
from shelfspark.sinks.workspace import materialize

_MERGE_SIDES = ("base", "edited", "latest")
_ROW_KEY = ["name", "turn"]
_MAX_REPORTED_ROWS = 10
# Replaces a formula's own row number while rows are reordered. Never occurs in sheet data.
_SELF_ROW_PLACEHOLDER = "\0"


class EditConflictError(ValueError):
    """Raised when edits conflict with concurrent changes. ``rows`` holds all conflicting rows."""

    def __init__(self, rows: DataFrame):
        row_numbers = ", ".join(
            str(row.row_no) for row in rows.orderBy("row_no").take(_MAX_REPORTED_ROWS)
        )
        super().__init__(
            f"the sheet has changed under these edits, first in rows {row_numbers}"
        )
        self.rows = rows


def three_way_merge_rows(
    base: DataFrame,
    edited: DataFrame,
    latest: DataFrame,
    key: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Return each ``key`` with its three versions, merged ``cells`` and conflict flag ``clashes``.

    A row changed, added or deleted by only one side takes that side's version, with null cells for
    a deletion. Otherwise the row is merged cell by cell, and conflicts if both sides changed a cell
    to different values. It also conflicts if its first cell changed, because rows may have moved
    and values must not be merged into the wrong row.
    """
    grids = zip(_MERGE_SIDES, (base, edited, latest), strict=True)
    base, edited, latest = (
        grid.select(*key, F.col("cells").alias(side)) for side, grid in grids
    )
    row_versions = [F.col(side) for side in _MERGE_SIDES]
    base_name, edited_name, latest_name = (F.get(row, 0) for row in row_versions)
    is_same_row = (
        all_not_null(*row_versions)
        & base_name.eqNullSafe(edited_name)
        & base_name.eqNullSafe(latest_name)
    )

    cell_versions = F.arrays_zip(*_MERGE_SIDES)
    merged_cells = F.transform(
        cell_versions, lambda cell: _merge_value(cell.base, cell.edited, cell.latest)
    )
    has_cell_conflict = F.exists(
        cell_versions, lambda cell: _is_conflict(cell.base, cell.edited, cell.latest)
    )
    return (
        base.join(edited, list(key), "full")
        .join(latest, list(key), "full")
        .withColumn(
            "cells",
            first_match(
                [(_is_conflict(*row_versions), merged_cells)],
                _merge_value(*row_versions),
            ),
        )
        .withColumn(
            "clashes", _is_conflict(*row_versions) & (~is_same_row | has_cell_conflict)
        )
    )


def build_merged_grid(
    base: DataFrame, edited: DataFrame, latest: DataFrame, first_row: int
) -> DataFrame:
    """Merge both sides' changes into one grid. Raises ``EditConflictError`` on any conflict.

    Header rows, above ``first_row``, are matched by position. Rows keep the order of ``latest``
    unless the edits reordered them. A formula's references to its own row are updated to the new
    row number.
    """
    keyed_rows = _with_row_keys([base, edited, latest], first_row)
    row_no_by_side = {
        side: F.when(F.col("side") == side, F.col("row_no")) for side in _MERGE_SIDES
    }
    positions = keyed_rows.groupBy(_ROW_KEY).agg(
        *(
            F.max(row_no).alias(f"{side}_row")
            for side, row_no in row_no_by_side.items()
        ),
        (F.min("group_rows") != F.max("group_rows")).alias("turn_is_unsure"),
    )
    sides = (keyed_rows.where(F.col("side") == side) for side in _MERGE_SIDES)
    merged_rows = materialize(
        three_way_merge_rows(*sides, key=_ROW_KEY).join(positions, _ROW_KEY)
    )
    _raise_on_conflicts(merged_rows)

    order_by = (
        ("edited_row", "latest_row")
        if _is_reordered(merged_rows)
        else ("latest_row", "edited_row")
    )
    ordered_rows = _merge_row_order(merged_rows.where(all_not_null("cells")), *order_by)
    row_no = F.col("row_no").cast("string")
    cells = F.transform(
        "cells",
        lambda cell: _replace_in_formula(cell, F.lit(_SELF_ROW_PLACEHOLDER), row_no),
    )
    return ordered_rows.select("row_no", cells.alias("cells"))


def _with_row_keys(grids: Sequence[DataFrame], first_row: int) -> DataFrame:
    """Union the grids and add ``side``, the row key (``name``, ``turn``) and ``group_rows``.

    A formula's references to its own row number are replaced with a placeholder.
    """
    sides = (
        grid.withColumn("side", F.lit(side))
        for side, grid in zip(_MERGE_SIDES, grids, strict=True)
    )
    is_header = F.col("row_no") < first_row
    first_cell = F.get("cells", 0)
    header_key = F.when(is_header, F.col("row_no").cast("string"))
    self_row_pattern = F.format_string("(?<=[A-Za-z$])%d(?![0-9(])", "row_no")
    rows = reduce(DataFrame.unionByName, sides).withColumns(
        {
            "name": header_key.otherwise(F.concat_ws("", F.lit(":"), first_cell)),
            "cells": F.transform(
                "cells",
                lambda cell: _replace_in_formula(
                    cell, self_row_pattern, F.lit(_SELF_ROW_PLACEHOLDER)
                ),
            ),
        }
    )
    return materialize(with_row_number(rows, ["side", "name"], ["row_no"], "turn"))


def _raise_on_conflicts(rows: DataFrame) -> None:
    """Raise ``EditConflictError`` for merge conflicts and ambiguous row matches.

    A match is ambiguous if both sides changed a row differently and the number of rows with its
    name changed, or if both deleted a row and one added another, which could be a rename.
    """
    base, edited, latest = map(F.col, _MERGE_SIDES)
    has_new_rows = not rows.where(
        base.isNull() & (edited.isNull() | latest.isNull())
    ).isEmpty()
    may_be_renamed = edited.isNull() & latest.isNull() & F.lit(has_new_rows)
    may_be_shifted = F.col("turn_is_unsure") & _is_conflict(base, edited, latest)
    conflicts = rows.where(F.col("clashes") | may_be_renamed | may_be_shifted)
    if not conflicts.isEmpty():
        row_no = F.coalesce("edited_row", "base_row").alias("row_no")
        raise EditConflictError(conflicts.select(row_no, *_MERGE_SIDES))


def _is_reordered(rows: DataFrame) -> bool:
    """Return whether the edits changed the relative order of the retained base rows."""
    retained_rows = rows.where(all_not_null("base_row", "edited_row"))
    positions = retained_rows.select(
        "base_row", F.posexplode(F.array("base_row", "edited_row"))
    )
    ranks = with_row_number(positions, ["pos"], ["col"], "rank")
    return (
        not ranks.groupBy("base_row", "rank")
        .count()
        .where(F.col("count") == 1)
        .isEmpty()
    )


def _merge_row_order(
    rows: DataFrame, primary_col: str, secondary_col: str
) -> DataFrame:
    """Number rows in ``primary_col`` order.

    A row with a null ``primary_col`` is placed after its predecessor in ``secondary_col`` order.
    """
    is_shared = F.col(primary_col).isNotNull().cast("int")
    runs = with_running_total(
        rows.where(all_not_null(secondary_col)),
        [],
        [secondary_col],
        is_shared,
        "run",
        "runs",
    )
    run_starts = runs.where(all_not_null(primary_col)).select(
        "run", F.col(primary_col).alias("after")
    )
    inserted_rows = runs.where(F.isnull(primary_col)).join(run_starts, "run", "left")
    all_rows = rows.where(all_not_null(primary_col)).unionByName(
        inserted_rows, allowMissingColumns=True
    )
    order_by = [
        F.coalesce(primary_col, "after", F.lit(0)),
        F.isnull(primary_col),
        secondary_col,
    ]
    return with_row_number(all_rows, [], order_by, "row_no")


def _replace_in_formula(cell: Column, pattern: Column, replacement: Column) -> Column:
    is_formula = F.ltrim(cell).startswith("=")
    return F.when(is_formula, F.regexp_replace(cell, pattern, replacement)).otherwise(
        cell
    )


def _merge_value(base: Column, edited: Column, latest: Column) -> Column:
    return F.when(edited.eqNullSafe(base), latest).otherwise(edited)


def _is_conflict(base: Column, edited: Column, latest: Column) -> Column:
    return ~(
        edited.eqNullSafe(base) | latest.eqNullSafe(base) | edited.eqNullSafe(latest)
    )

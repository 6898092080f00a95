"""The ledger as a staff-maintained spreadsheet with two header rows and nine columns.

Anyone who opens the sheet can trigger a refresh, so writes use optimistic concurrency control
instead of locks. Each refresh commits against the version it read and retries on conflict.
Staff edits are saved the same way, merged with any changes committed since the sheet was opened.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.amounts import format_accounting
from shelfspark.functions.cells import join_array
from shelfspark.operators.ordering import with_row_number
from shelfspark.reports.vendors.edits import build_merged_grid
from shelfspark.reports.vendors.ledger import format_date_stamp, apply_totals
from shelfspark.sinks.versions import Snapshot, VersionedFolder
from shelfspark.sinks.workspace import create_dir_atomically, list_dir, materialize
from shelfspark.sources.literals import create_literal_df
from shelfspark.sources.sheets import (
    LEDGER_AMOUNT_COLUMNS,
    LEDGER_CELL_COLUMNS,
    LEDGER_FIRST_ROW,
    balance_formula,
    ledger_cell,
    ledger_rows,
    read_sheet,
)

# Header cells for a new sheet: row 1 (up to the date stamp) and row 2.
TITLE_ROW = ("Vendor ledger", "", "", "Updated")
HEADER_ROW = (
    "Vendor",
    "Name",
    *(f"Amount {number}" for number in range(1, 5)),
    "Spent",
    "Balance",
    "Encumbered",
)
REFRESHED_CELLS = ("spent", "balance", "encumbered")


@dataclass(frozen=True)
class SheetStyle:
    """Options for writing amounts as currency (``$1,250.00``) and balances as formulas."""

    currency: bool = False
    formulas: bool = False

    def cell(self, name: str) -> Column:
        """Format a ledger column as cell text for the sheet row given by ``row_no``."""
        if self.formulas and name == "balance":
            return balance_formula()
        if self.currency and name in LEDGER_AMOUNT_COLUMNS:
            return format_accounting(name)
        return F.col(name).cast("string")


@dataclass(frozen=True)
class SheetVersion:
    """A loaded version of the sheet: its ``grid`` of raw cell text, date stamp and style."""

    snapshot: Snapshot
    grid: DataFrame
    stamp: str | None
    style: SheetStyle

    def ledger(self) -> DataFrame:
        """Return the parsed ledger rows, with the date stamp as ``updated_on``."""
        return ledger_rows(self.grid).withColumn(
            "updated_on", F.lit(self.stamp).cast("string")
        )


@dataclass(frozen=True)
class Revision:
    """The sheet versions before and after a refresh or edit, both as read from storage."""

    before: SheetVersion
    after: SheetVersion

    def changes(self) -> DataFrame:
        """Return one row per changed ``sheet_row`` and ``field``, with that row's balance cell.

        The comparison treats null and 0 as different and ignores formatting. Added and removed
        rows have nulls on the missing side. Rows that only moved are excluded.
        """
        vendor = F.coalesce("vendor", "old.vendor").alias("vendor")

        def build_change_struct(name: str) -> Column:
            values = F.col("old")[name].alias("old_value"), F.col(name).alias(
                "new_value"
            )
            return F.struct(F.lit(name).alias("field"), vendor, *values)

        def with_join_keys(version: SheetVersion) -> DataFrame:
            ledger_df = version.ledger().withColumn(
                "name", F.coalesce("vendor", F.lit(""))
            )
            return with_row_number(ledger_df, ["name"], ["row_no"], "turn")

        join_keys = ["name", "turn"]
        row_no = F.coalesce("row_no", "old.row_no")
        old_df = with_join_keys(self.before).select(
            *join_keys, F.struct("row_no", *LEDGER_CELL_COLUMNS).alias("old")
        )
        formulas = self.after.grid.select(
            "row_no", ledger_cell("balance").alias("formula")
        )
        joined_df = (
            with_join_keys(self.after)
            .join(old_df, join_keys, "full")
            .join(formulas, "row_no", "left")
        )
        fields = F.inline(F.array(*map(build_change_struct, LEDGER_AMOUNT_COLUMNS)))
        unpivoted_df = joined_df.select(row_no.alias("sheet_row"), fields, "formula")
        return unpivoted_df.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


class LedgerSheet:
    """Versioned storage for the sheet. An interrupted write leaves the previous version current."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, for use as the base of a ``write``."""
        return self._versions.snapshot()

    def open(self, version: int | None = None) -> SheetVersion | None:
        """Load the given version, or by default the latest (None if there are no versions yet)."""
        snapshot = (
            self.snapshot() if version is None else self._versions.snapshot_at(version)
        )
        return self._load(snapshot) if snapshot.folders else None

    def write(self, grid: DataFrame, base_snapshot: Snapshot) -> Snapshot | None:
        """Commit ``grid`` as the version after ``base_snapshot``; return None on a write conflict."""
        records = grid.orderBy("row_no").select(join_array("cells"))
        folder = self._versions.publish_after(
            base_snapshot, records.write.format("text")
        )
        return Snapshot([folder], base_snapshot.number + 1) if folder else None

    def refresh(
        self, base_version: SheetVersion, totals: DataFrame, run_date: date
    ) -> Revision:
        """Merge vendor ``totals`` into the sheet, retrying against the latest version on conflict.

        Only the date stamp and ``REFRESHED_CELLS`` are rewritten, using the sheet's existing style.
        Headers and all other cells are preserved as entered.
        """
        while True:
            if committed := self.write(
                _apply_totals_to_grid(base_version, totals, run_date),
                base_version.snapshot,
            ):
                return Revision(base_version, self._load(committed))
            base_version = self.open()

    def save_edits(
        self, base_version: SheetVersion, edited_grid: DataFrame
    ) -> Revision:
        """Three-way merge staff edits made against ``base_version`` into the latest sheet.

        The save is atomic. It fails on a malformed amount, or with ``EditConflictError`` if
        another writer has changed the same cell.
        """
        edited_grid = checked(materialize(edited_grid))
        while True:
            latest = self.open()
            merged_grid = build_merged_grid(
                base_version.grid, edited_grid, latest.grid, LEDGER_FIRST_ROW
            )
            if committed := self.write(merged_grid, latest.snapshot):
                return Revision(latest, self._load(committed))

    def publish_changes(self) -> None:
        """Write any missing ``changes/<version>`` for versions whose predecessor still exists.

        Each change log depends on just two versions, so any run can backfill after a failed one.
        """
        folder = f"{self._versions.path}/changes"
        versions = self._versions.numbers()
        published = set(list_dir(self._spark, folder))
        for version in sorted(versions):
            if version - 1 in versions and str(version) not in published:
                changes = Revision(self.open(version - 1), self.open(version)).changes()
                create_dir_atomically(
                    self._spark, f"{folder}/{version}", changes.write.parquet
                )

    def _load(self, snapshot: Snapshot) -> SheetVersion:
        grid = materialize(read_sheet(self._spark, snapshot.folders[-1]))
        balance = ledger_cell("balance")
        is_data_row = F.col("row_no") >= LEDGER_FIRST_ROW
        amounts = (
            ledger_cell(name) for name in LEDGER_AMOUNT_COLUMNS if name != "balance"
        )
        stamp, has_currency, has_formulas = grid.agg(
            F.max(F.when(F.col("row_no") == 1, F.get("cells", len(TITLE_ROW)))),
            F.bool_or(is_data_row & F.concat_ws("", *amounts).rlike("[$(]")),
            F.bool_or(is_data_row & F.trim(balance).startswith("=")),
        ).first()
        return SheetVersion(
            snapshot, grid, stamp, SheetStyle(bool(has_currency), bool(has_formulas))
        )


def checked(grid: DataFrame) -> DataFrame:
    """Validate ``grid`` eagerly and return it, so later runs never start from a malformed sheet."""
    ledger_rows(grid).write.format("noop").mode("append").save()
    return grid


def ledger_to_grid(
    ledger: DataFrame, stamp: str | None = None, style: SheetStyle = SheetStyle()
) -> DataFrame:
    """Build a new grid with the date stamp in row 1 and the ledger rows, in order, from row 3."""
    header_cells = [(*TITLE_ROW, stamp or ""), HEADER_ROW]
    header_rows = [
        {"row_no": row_no, "cells": list(cells)}
        for row_no, cells in enumerate(header_cells, 1)
    ]
    data_rows = with_row_number(ledger, [], ["row_no"], "number")
    data_rows = data_rows.withColumn("row_no", F.col("number") + len(header_cells))
    cells = F.array(*map(style.cell, LEDGER_CELL_COLUMNS))
    return create_literal_df(ledger.sparkSession, header_rows).union(
        data_rows.select("row_no", cells)
    )


def _apply_totals_to_grid(
    sheet: SheetVersion, totals: DataFrame, run_date: date
) -> DataFrame:
    refreshed_df = apply_totals(ledger_rows(sheet.grid), totals, run_date).select(
        "row_no", *REFRESHED_CELLS
    )
    data_cells = (
        sheet.style.cell(n) if n in REFRESHED_CELLS else ledger_cell(n)
        for n in LEDGER_CELL_COLUMNS
    )
    before_stamp = (F.get("cells", index) for index in range(len(TITLE_ROW)))
    after_stamp = F.slice("cells", len(TITLE_ROW) + 2, F.size("cells"))
    title_cells = F.concat(
        F.array(*before_stamp, F.lit(format_date_stamp(run_date))), after_stamp
    )
    cells = (
        F.when(F.col("row_no") >= LEDGER_FIRST_ROW, F.array(*data_cells))
        .when(F.col("row_no") == 1, title_cells)
        .otherwise(F.col("cells"))
    )
    return sheet.grid.join(refreshed_df, "row_no", "left").select(
        "row_no", cells.alias("cells")
    )

"""Tests for merging staff edits to the shared ledger sheet with concurrent refreshes."""

from itertools import product
from pathlib import Path

import pytest

from shelfspark.reports.vendors import jobs
from shelfspark.reports.vendors.edits import (
    EditConflictError,
    three_way_merge_rows,
    build_merged_grid,
)
from shelfspark.reports.vendors.sheet import LedgerSheet
from shelfspark.sources.sheets import read_sheet
from tests.support import create_df, collect_sorted, written_text

SHEET = "Budget\nVendor\nBT,Big T,$100.00,,,,$1.00,$99.00,\n"
ORDERS = [
    {"vendorcode": "BT2", "fund": "2018B", "status": "R", "cost": 6, "copycount": 3}
]
CONFLICT = "clash"


@pytest.fixture
def export(tmp_path):
    def write_csv(text: str) -> str:
        path = tmp_path / f"copy{len(list(tmp_path.glob('*.csv')))}.csv"
        path.write_text(text)
        return str(path)

    return write_csv


def plain_merge(base, edited, latest):
    changes = [version for version in (edited, latest) if version != base]
    if len(changes) < 2 or edited == latest:
        return changes[0] if changes else base
    rows = (base, edited, latest)
    if (
        not all(isinstance(row, list) for row in rows)
        or len({row[0] for row in rows}) > 1
    ):
        return CONFLICT
    cells = list(map(plain_merge, *rows))
    return CONFLICT if CONFLICT in cells else cells


def test_three_way_merge_matches_reference_for_all_row_combinations(spark):
    rows = [None, *map(list, product(["BT", None], [None, "1", "2"], ["x", "y"]))]
    cases = list(product(rows, repeat=3))
    versions = (enumerate(version) for version in zip(*cases, strict=True))
    merged_df = three_way_merge_rows(
        *(
            create_df(spark, version, "row_no int, cells array<string>")
            for version in versions
        )
    )
    actual = [
        CONFLICT if row.clashes else row.cells
        for row in merged_df.orderBy("row_no").collect()
    ]
    assert actual == [plain_merge(*case) for case in cases]


def test_edits_merge_with_changes_from_interrupted_refresh(
    spark, extract, export, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LedgerSheet, "publish_changes", lambda sheet: 1 / 0)
        data_dir = extract(order_lines=ORDERS)
        jobs.refresh_ledger_sheet(spark, data_dir, out_dir, ledger_sheet=export(SHEET))
    edited_path = export(
        SHEET.replace("$100.00,", "$100.00,(40.00)") + "V,New,5,,,,,,\n"
    )
    jobs.refresh_ledger_sheet(
        spark, extract(), out_dir, ledger_sheet=edited_path, edited_from=1
    )

    assert written_text(max(Path(out_dir).glob("version=*"))).splitlines()[2:] == [
        "BT,Big T,$100.00,(40.00),,,$18.00,$42.00,$0.00",
        "V,New,5,,,,,$5.00,",
    ]
    change_dfs = (
        spark.read.parquet(f"{out_dir}/changes/{version}") for version in (2, 3, 4)
    )
    assert [
        collect_sorted(df, "vendor", "field", "new_value") for df in change_dfs
    ] == [
        [("BT", "balance", 82), ("BT", "encumbered", 0), ("BT", "spent", 18)],
        [("BT", "amount_2", -40), ("V", "amount_1", 5)],
        [("BT", "balance", 42), ("V", "balance", 5)],
    ]


def test_conflicting_or_malformed_edits_are_not_saved(spark, export, out_dir):
    sheet = LedgerSheet(spark, out_dir)
    sheet.write(read_sheet(spark, export(SHEET)), sheet.snapshot())
    base_version = sheet.open()

    def set_budget(amount: str) -> None:
        sheet.save_edits(
            base_version, read_sheet(spark, export(SHEET.replace("$100.00", amount)))
        )

    set_budget("200")
    with pytest.raises(EditConflictError, match="rows 3"):
        set_budget("300")
    with pytest.raises(Exception, match="row 3 of the ledger sheet is malformed"):
        set_budget("plenty")
    with pytest.raises(ValueError, match="no full version 3"):
        sheet.open(3)


def merge_texts(spark, *versions: str) -> str:
    """Merge sheet versions encoded as space-separated CSV rows, each with one header row."""
    numbered_rows = (
        enumerate((row.split(",") for row in version.split()), 1)
        for version in versions
    )
    grid_dfs = (
        create_df(spark, rows, "row_no long, cells array<string>")
        for rows in numbered_rows
    )
    merged_rows = collect_sorted(build_merged_grid(*grid_dfs, first_row=2))
    assert [row_no for row_no, _ in merged_rows] == list(range(1, len(merged_rows) + 1))
    return " ".join(",".join(cells) for _, cells in merged_rows)


@pytest.mark.parametrize(
    ("edited", "latest", "merged"),
    [
        (
            "H N,0 M,0 A,1,1 C,5,3",
            "h A,1,9 B,2,2 O,0 C,3,9",
            "H N,0 M,0 A,1,9 O,0 C,5,9",
        ),
        ("h C,3,3 B,2,2 A,1,1", "h A,1,9 B,2,2 O,0 C,3,3", "h C,3,3 B,2,2 O,0 A,1,9"),
        ("h A,5,1 N,0 B,2,2 C,3,3", "h C,3,3 B,2,2 A,1,1", "h C,3,3 B,2,2 A,5,1 N,0"),
        ("h N,0 A,1,1 C,3,3", "h N,0 A,1,9 C,3,3", "h N,0 A,1,9 C,3,3"),
    ],
    ids=["both insert", "the edits sort", "the other side sorts", "saved before"],
)
def test_merge_applies_changes_to_moved_rows(spark, edited, latest, merged):
    assert merge_texts(spark, "h A,1,1 B,2,2 C,3,3", edited, latest) == merged


@pytest.mark.parametrize(
    "sides",
    [
        ("h A,1 B,2", "h B,2", "h A,9 B,2"),
        ("h A,1", "h X,1", "h Y,1"),
        ("h A,1,1", "h A,7,1 A,1,1", "h A,1,9"),
    ],
    ids=["removed and changed", "renamed twice", "namesake inserted"],
)
def test_unmatched_or_ambiguous_row_raises_conflict(spark, sides):
    with pytest.raises(EditConflictError, match="rows 2$"):
        merge_texts(spark, *sides)


def test_merge_updates_same_row_formula_references(spark):
    versions = "h A2,=C2-$D$2+E20+2", "h N A2,=C3-$D$3+E20+2", "h O A2,=C3-$D$3+E20+2"
    assert merge_texts(spark, *versions) == "h N O A2,=C4-$D$4+E20+2"


def test_change_log_for_insert_contains_only_new_row(spark, export, out_dir):
    sheet = LedgerSheet(spark, out_dir)
    sheet.write(read_sheet(spark, export(SHEET)), sheet.snapshot())
    edited_df = read_sheet(spark, export(SHEET.replace("BT,", "A,New,5,,,,,,\nBT,")))
    changes_df = sheet.save_edits(sheet.open(), edited_df).changes()
    assert collect_sorted(
        changes_df, "sheet_row", "vendor", "old_value", "new_value"
    ) == [(3, "A", None, 5)]

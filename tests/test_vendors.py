"""Tests for vendor totals and the ledger refresh."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfspark.defaults import RUN_TIME
from shelfspark.reports.vendors import jobs, ledger
from shelfspark.reports.vendors.sheet import LedgerSheet, ledger_to_grid
from shelfspark.reports.vendors.spending import VendorRules
from shelfspark.sources.extract import Extract
from tests.support import collect_sorted, written_text

ORDER_LINES = [
    {
        "vendorcode": "BT1",
        "fund": "2018A",
        "status": "O",
        "price": 10,
        "cost": 1,
        "copycount": 2,
    },
    {
        "vendorcode": "BT2",
        "fund": "2018B",
        "status": "R",
        "price": 9,
        "cost": 6,
        "copycount": 3,
    },
    {
        "vendorcode": "MID2",
        "fund": "2018A",
        "status": "R",
        "cost": None,
        "copycount": 3,
    },
    {"vendorcode": "V", "fund": "2017A", "status": "R", "cost": 5, "copycount": 1},
]
YEARS = ("2018", "2017")
LEDGER_ROWS = [{"row_no": 3, "vendor": "BT"}, {"row_no": 9, "vendor": "V"}]


def test_spending_groups_by_vendor_family_and_excludes_inactive_vendors(spark, extract):
    data_dir = extract(order_lines=ORDER_LINES)
    assert collect_sorted(jobs.vendor_spending(spark, data_dir)) == [("BT", 20, 18)]
    rules = VendorRules(families=(("V", "LOCAL"),))
    prior_year_df = jobs.vendor_spending(
        spark, data_dir, fund_prefix="2017", rules=rules
    )
    assert collect_sorted(prior_year_df) == [("LOCAL", 0, 5)]


def test_refresh_updates_only_matching_rows_and_is_idempotent(spark, extract, tmp_path):
    sheet_path = tmp_path / "ledger.csv"
    sheet_path.write_text(
        "Budget\nVendor\nBT,Big T,100,50,,0,1,1,1\nMID,Middle,10,,,,4,99,\n"
    )
    data_dir = extract(
        order_lines=[*ORDER_LINES, {**ORDER_LINES[0], "vendorcode": "GAL"}]
    )
    refreshed_df = jobs.refresh_ledger(spark, data_dir, ledger_sheet=str(sheet_path))

    assert collect_sorted(
        refreshed_df, "row_no", "spent", "balance", "encumbered", "updated_on"
    ) == [
        (3, 18, 132, 20, "01-07-2019"),
        (4, 4, 6, None, "01-07-2019"),
    ]
    rerun_df = ledger.apply_totals(
        refreshed_df, jobs.vendor_spending(spark, data_dir), RUN_TIME
    )
    assert collect_sorted(rerun_df, *refreshed_df.columns) == collect_sorted(
        refreshed_df
    )


def test_inactive_vendor_keeps_previous_totals_and_sheet_round_trips(
    spark, extract, out_dir
):
    rows = [
        {
            "row_no": 3,
            "vendor": "BT",
            "vendor_name": ' "Big",\nT',
            "amount_1": 100,
            "spent": 1,
        },
        {"row_no": 4},
    ]
    jobs.refresh_ledger(
        spark, extract(vendor_ledger=rows, order_lines=ORDER_LINES), out_dir
    )
    no_orders_dir = extract(vendor_ledger=[{**rows[0], "amount_1": 200}, rows[1]])
    refreshed_df = jobs.refresh_ledger(spark, no_orders_dir, out_dir)

    assert collect_sorted(refreshed_df, "spent", "balance", "encumbered") == [
        (18, 182, 20),
        (None, 0, None),
    ]
    assert collect_sorted(
        LedgerSheet(spark, f"{out_dir}/sheet").open().ledger()
    ) == collect_sorted(refreshed_df)
    assert (
        written_text(f"{out_dir}/sheet").splitlines()[0].split(",")[4] == "01-07-2019"
    )


def test_sheet_refresh_preserves_headers_formats_and_formulas(
    spark, extract, tmp_path, out_dir
):
    (tmp_path / "ledger.csv").write_text(
        'Budget,,,As of,never,by Pat\nCode,"Full\nname"\n'
        'BT,Big T,"$1,250.00",(40.00),7,,$1.00,=(C3+D3+E3+F3)-G3,$20.00\n'
        "V,Idle,,,,,$0.00,=SUM(C4:F4),\n"
    )
    data_dir = extract(order_lines=ORDER_LINES)
    sheet_path = str(tmp_path / "ledger.csv")
    jobs.refresh_ledger_sheet(spark, data_dir, out_dir, ledger_sheet=sheet_path)

    assert written_text(max(Path(out_dir).glob("version=*"))) == (
        'Budget,,,As of,01-07-2019,by Pat\nCode,"Full\nname"\n'
        'BT,Big T,"$1,250.00",(40.00),7,,$18.00,=(C3+D3+E3+F3)-G3,$20.00\n'
        "V,Idle,,,,,$0.00,=(C4+D4+E4+F4)-G4,\n"
    )
    changes_df = spark.read.parquet(f"{out_dir}/changes/2")
    assert collect_sorted(
        changes_df, "sheet_row", "field", "old_value", "new_value"
    ) == [
        (3, "balance", 1216, 1199),
        (3, "spent", 1, 18),
        (4, "balance", None, 0),
    ]


def test_refresh_retries_from_latest_snapshot_on_write_conflict(
    spark, extract, out_dir
):
    data_dir = extract(vendor_ledger=LEDGER_ROWS, order_lines=ORDER_LINES)
    sheet = LedgerSheet(spark, out_dir)
    sheet.write(
        ledger_to_grid(Extract(spark, data_dir).vendor_ledger), sheet.snapshot()
    )
    base_version = sheet.open()
    current_year_df, prior_year_df = (
        jobs.vendor_spending(spark, data_dir, fund_prefix=year) for year in YEARS
    )

    with pytest.raises(Exception, match="power cut"):
        failing_col = F.when(F.col("row_no") > 3, F.raise_error("power cut")).otherwise(
            F.col("cells")
        )
        sheet.write(
            base_version.grid.withColumn("cells", failing_col), base_version.snapshot
        )
    first_refresh = sheet.refresh(base_version, current_year_df, RUN_TIME)
    retried_refresh = sheet.refresh(base_version, prior_year_df, RUN_TIME)

    assert retried_refresh.before.snapshot == first_refresh.after.snapshot
    assert set(collect_sorted(retried_refresh.changes(), "vendor")) == {("V",)}
    assert collect_sorted(sheet.open().ledger(), "vendor", "spent") == [
        ("BT", 18),
        ("V", 5),
    ]
    assert len(list(Path(out_dir).iterdir())) == 3 and not list(
        Path(out_dir).rglob("_draft*")
    )


@pytest.mark.parametrize("job", [jobs.refresh_ledger, jobs.refresh_ledger_sheet])
def test_concurrent_refreshes_have_no_lost_updates(spark, extract, out_dir, job):
    data_dir = extract(vendor_ledger=LEDGER_ROWS, order_lines=ORDER_LINES)
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda year: job(spark, data_dir, out_dir, fund_prefix=year), YEARS
            )
        )
    sheet = LedgerSheet(
        spark, f"{out_dir}/sheet" if job is jobs.refresh_ledger else out_dir
    )
    assert collect_sorted(sheet.open().ledger(), "vendor", "spent") == [
        ("BT", 18),
        ("V", 5),
    ]

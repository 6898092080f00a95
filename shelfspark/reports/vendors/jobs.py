"""Jobs that report on acquisitions spending."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.defaults import FUND_YEAR, RUN_TIME
from shelfspark.functions.amounts import MONEY
from shelfspark.functions.conditions import all_not_null
from shelfspark.functions.dates import month_start
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.reports.holds.supply import holds_per_title
from shelfspark.reports.vendors import ledger, spending, value
from shelfspark.reports.vendors.sheet import LedgerSheet, ledger_to_grid, checked
from shelfspark.reports.vendors.spending import VendorRules
from shelfspark.sinks.workspace import materialize, new_temp_path
from shelfspark.sources.extract import Extract, requires_tables
from shelfspark.sources.sheets import read_ledger_sheet, read_sheet


@requires_tables("order_lines", "code_lists")
def vendor_spending(
    spark: SparkSession,
    data_dir: str,
    *,
    fund_prefix: str = FUND_YEAR,
    rules: VendorRules = VendorRules(),
) -> DataFrame:
    """Sum the encumbered and spent amounts per vendor family for one fund year."""
    return _family_totals(Extract(spark, data_dir), fund_prefix, rules)


@requires_tables("code_lists", "order_lines")
def vendor_code_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    fund_prefix: str = FUND_YEAR,
    rules: VendorRules = VendorRules(),
) -> DataFrame:
    """Return totals per vendor code before grouping by family, including codes with no activity."""
    tables = Extract(spark, data_dir)
    order_lines = spending.filter_by_fund_prefix(tables.order_lines, fund_prefix)
    return spending.code_totals(order_lines, tables.code_lists, rules)


@requires_tables("order_lines")
def fund_spending_rollup(
    spark: SparkSession, data_dir: str, *, rules: VendorRules = VendorRules()
) -> DataFrame:
    """Roll up outstanding copies and amounts by fund, by fund year and overall."""
    return spending.fund_rollup(Extract(spark, data_dir).order_lines, rules)


@requires_tables("order_lines")
def order_line_amounts(
    spark: SparkSession, data_dir: str, *, rules: VendorRules = VendorRules()
) -> DataFrame:
    """Return each order line's encumbered, spent and outstanding values, for auditing the totals."""
    order_lines = spending.with_amounts(Extract(spark, data_dir).order_lines, rules)
    amounts = (F.col(name).cast(MONEY) for name in ("encumbered", "spent"))
    return order_lines.select(
        "bid", "vendorcode", "fund", "status", *amounts, "outstanding"
    )


@requires_tables("order_lines", "holds")
def late_orders_by_vendor(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RUN_TIME,
    days: int = 90,
    rules: VendorRules = VendorRules(),
    hold_rules: HoldRules = HoldRules(),
) -> DataFrame:
    """Report each vendor's orders open for more than ``days``, and the holds waiting on them."""
    tables = Extract(spark, data_dir)
    hold_counts = holds_per_title(tables.holds, hold_rules)
    return spending.late_orders(
        tables.order_lines, hold_counts, as_of - timedelta(days=days), rules
    )


@requires_tables("vendor_ledger", "order_lines", "code_lists")
def refresh_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ledger_sheet: str | None = None,
    as_of: datetime = RUN_TIME,
    fund_prefix: str = FUND_YEAR,
    rules: VendorRules = VendorRules(),
) -> DataFrame:
    """Merge current vendor totals into the ledger and store it as a new, dated version.

    Vendors with no activity keep their amounts from the previous refresh. Concurrent refreshes
    are supported. ``ledger_sheet`` is the path of a spreadsheet export to use instead of the
    ledger table. The result is also exported in that format to ``<out_dir>/sheet``.
    """
    tables = Extract(spark, data_dir)
    source_ledger = (
        read_ledger_sheet(spark, ledger_sheet) if ledger_sheet else tables.vendor_ledger
    )
    ledger_path = out_dir or new_temp_path(spark, "vendor_ledger")
    refreshed_ledger = ledger.refresh_and_store(
        source_ledger, _family_totals(tables, fund_prefix, rules), as_of, ledger_path
    )
    if out_dir:
        _export_latest_ledger(spark, out_dir)
    return refreshed_ledger


@requires_tables("vendor_ledger", "order_lines", "code_lists")
def refresh_ledger_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ledger_sheet: str | None = None,
    edited_from: int | None = None,
    as_of: datetime = RUN_TIME,
    fund_prefix: str = FUND_YEAR,
    rules: VendorRules = VendorRules(),
) -> DataFrame:
    """Refresh the ledger stored as a shared sheet in ``out_dir``, and return it as read back.

    Each run starts from the latest sheet, even with concurrent runs, and preserves its currency
    formats and formulas. The first run initializes the sheet from the ``ledger_sheet`` export,
    falling back to the ledger table. If ``edited_from`` is set, the export is a staff-edited copy
    of that version, and its edits are merged before the refresh. The amounts changed by each
    version are written to ``<out_dir>/changes``.
    """
    if edited_from is not None and not ledger_sheet:
        raise ValueError("edited_from needs the edited copy as ledger_sheet")
    tables = Extract(spark, data_dir)
    sheet = LedgerSheet(spark, out_dir or new_temp_path(spark, "ledger_sheet"))
    if edited_from is not None:
        sheet.save_edits(sheet.open(edited_from), read_sheet(spark, ledger_sheet))
    elif not (snapshot := sheet.snapshot()).folders:
        grid = (
            read_sheet(spark, ledger_sheet)
            if ledger_sheet
            else ledger_to_grid(tables.vendor_ledger)
        )
        sheet.write(checked(grid), snapshot)
    totals = materialize(_family_totals(tables, fund_prefix, rules))
    revision = sheet.refresh(sheet.open(), totals, as_of)
    if out_dir:
        sheet.publish_changes()
    return revision.after.ledger()


@requires_tables("order_lines", "titles", "copies", "txlog")
def fund_cost_per_checkout(
    spark: SparkSession,
    data_dir: str,
    *,
    fund_prefix: str = FUND_YEAR,
    new_from: date | None = None,
    rules: HoldRules = HoldRules(),
) -> DataFrame:
    """Report each fund's cost per checkout and its spending on titles with no checkouts.

    Copies count as new from ``new_from``, which defaults to the start of the ``fund_prefix`` year.
    """
    tables = Extract(spark, data_dir)
    order_lines = spending.filter_by_fund_prefix(tables.order_lines, fund_prefix)
    new_from = new_from or date(int(fund_prefix[:4]), 1, 1)
    return value.cost_per_checkout(order_lines, tables, new_from, rules)


@requires_tables("vendor_ledger", "order_lines", "code_lists")
def ledger_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    fund_prefix: str = FUND_YEAR,
    rules: VendorRules = VendorRules(),
) -> DataFrame:
    """Report issues a refresh ignores: missing, duplicate or inactive vendors, and overspending."""
    tables = Extract(spark, data_dir)
    return ledger.reconcile_budgets(
        tables.vendor_ledger, _family_totals(tables, fund_prefix, rules)
    )


@requires_tables("order_lines", "code_lists", "vendor_ledger")
def vendor_monthly_spending(
    spark: SparkSession,
    data_dir: str,
    *,
    fund_prefix: str = FUND_YEAR,
    rules: VendorRules = VendorRules(),
) -> DataFrame:
    """Compare each vendor family's monthly spending with its ledger budget."""
    tables = Extract(spark, data_dir)
    order_lines = spending.with_amounts(
        spending.filter_by_fund_prefix(tables.order_lines, fund_prefix), rules
    )
    paid_lines = order_lines.where(all_not_null("spent", "statusdate")).withColumn(
        "month", month_start("statusdate")
    )
    monthly_totals = spending.family_totals(
        paid_lines, tables.code_lists, rules, per=["month"]
    )
    return ledger.spending_against_budget(monthly_totals, tables.vendor_ledger)


def _export_latest_ledger(spark: SparkSession, ledger_path: str) -> None:
    """Export the stored ledger as a sheet.

    Retries on write conflicts so that the latest sheet reflects the latest refresh.
    """
    sheet = LedgerSheet(spark, f"{ledger_path}/sheet")
    while True:
        snapshot = sheet.snapshot()
        latest_ledger = ledger.get_ledger_table(spark, ledger_path).read()
        (last_updated,) = latest_ledger.agg(F.max("updated_on")).first()
        if sheet.write(ledger_to_grid(latest_ledger, last_updated), snapshot):
            return


def _family_totals(tables: Extract, fund_prefix: str, rules: VendorRules) -> DataFrame:
    order_lines = spending.filter_by_fund_prefix(tables.order_lines, fund_prefix)
    return spending.family_totals(order_lines, tables.code_lists, rules)

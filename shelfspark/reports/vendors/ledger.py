"""The budget ledger: one manually maintained row per vendor family, with its budget and balance."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions.amounts import MONEY, sum_amounts, coalesce_zero
from shelfspark.functions.conditions import first_match
from shelfspark.functions.text import all_non_empty
from shelfspark.sinks.tables import StoredTable
from shelfspark.sources.schemas import SCHEMAS
from shelfspark.sources.sheets import BUDGET_AMOUNT_COLUMNS


def format_date_stamp(run_date: date) -> str:
    """Format a date as the ledger's ``MM-DD-YYYY`` date stamp."""
    return f"{run_date:%m-%d-%Y}"


def apply_totals(ledger: DataFrame, totals: DataFrame, run_date: date) -> DataFrame:
    """Update ledger rows from ``totals``, joined on vendor, and recompute every balance.

    No rows are added or removed. Unmatched rows keep their existing amounts, and matched rows
    are flagged with ``from_orders``. Encumbered amounts do not reduce the balance.
    """
    current_totals = totals.select(
        "vendor", F.struct("spent", "encumbered").alias("current")
    )
    return (
        ledger.join(current_totals, "vendor", "left")
        .withColumn("spent", F.coalesce("current.spent", "spent"))
        .withColumn("encumbered", F.coalesce("current.encumbered", "encumbered"))
        .withColumn("balance", (_total_budget() - coalesce_zero("spent")).cast(MONEY))
        .select(
            *SCHEMAS["vendor_ledger"].names,
            F.lit(format_date_stamp(run_date)).alias("updated_on"),
            F.col("current").isNotNull().alias("from_orders"),
        )
    )


def get_ledger_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table in ``folder`` that stores the refreshed ledger."""
    schema = (
        f"{SCHEMAS['vendor_ledger'].toDDL()}, updated_on string, from_orders boolean"
    )
    return StoredTable(spark, folder, schema, order_by=["row_no"])


def refresh_and_store(
    ledger: DataFrame, totals: DataFrame, run_date: date, folder: str
) -> DataFrame:
    """Write the refreshed ledger as a new version in ``folder`` and return the stored rows.

    A vendor missing from ``totals`` keeps the totals stored by an earlier refresh, including a
    concurrent refresh that committed first.
    """

    def merge_with_stored(stored: DataFrame | None) -> DataFrame:
        if stored is None:
            return apply_totals(ledger, totals, run_date)
        previous_totals = stored.where("from_orders").select(totals.columns).distinct()
        carried_forward = previous_totals.join(totals, "vendor", "left_anti")
        return apply_totals(ledger, totals.unionByName(carried_forward), run_date)

    return (
        get_ledger_table(ledger.sparkSession, folder)
        .revise(merge_with_stored)
        .drop("from_orders")
    )


def budgets_per_vendor(ledger: DataFrame) -> DataFrame:
    """Return the ``ledger_rows`` count and total ``budget`` for each non-empty ``vendor``."""
    return (
        ledger.where(all_non_empty("vendor"))
        .groupBy("vendor")
        .agg(
            F.count("*").alias("ledger_rows"),
            sum_amounts(_total_budget()).alias("budget"),
        )
    )


def reconcile_budgets(ledger: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare each vendor's budget with its orders and report the first matching ``finding``."""
    row_count = F.col("ledger_rows")
    committed = F.col("committed")
    finding = first_match(
        [
            (row_count == 0, "not_in_ledger"),
            (row_count > 1, "listed_twice"),
            (committed.isNull(), "no_orders"),
            (committed > F.col("budget"), "over_budget"),
        ],
        "ok",
    )
    return (
        budgets_per_vendor(ledger)
        .join(totals, "vendor", "full")
        .fillna(0, "ledger_rows")
        .withColumn("committed", (F.col("encumbered") + F.col("spent")).cast(MONEY))
        .select("vendor", row_count, "budget", committed, finding.alias("finding"))
    )


def spending_against_budget(monthly_totals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute cumulative spending and remaining budget per ``vendor`` and ``month``."""
    running_total = F.sum("spent").over(Window.partitionBy("vendor").orderBy("month"))
    return (
        monthly_totals.withColumn("spent_to_date", running_total.cast(MONEY))
        .join(budgets_per_vendor(ledger), "vendor", "left")
        .withColumn("remaining", (F.col("budget") - F.col("spent_to_date")).cast(MONEY))
        .select("vendor", "month", "spent", "spent_to_date", "remaining")
    )


def _total_budget() -> Column:
    return sum(coalesce_zero(name) for name in BUDGET_AMOUNT_COLUMNS)

"""Cost-per-checkout metrics for the library's purchases."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.amounts import sum_amounts, coalesce_zero
from shelfspark.functions.conditions import all_not_null
from shelfspark.functions.dates import within
from shelfspark.reports.circulation.events import CHECKOUT, is_transaction_type
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.sources.extract import Extract


def cost_per_checkout(
    order_lines: DataFrame, tables: Extract, created_since: date, rules: HoldRules
) -> DataFrame:
    """Compare the cost of received lines with loans of their titles' new copies, by fund and format.

    No join key links a copy to its order line, so a title's loans are allocated to its lines in
    proportion to copy count. Lines and loans are both aggregated per title before the join.
    """
    is_received = F.col("status").isin(*rules.received_statuses)
    is_paid = is_received & all_not_null("cost") & (F.col("copycount") > 0)
    purchases = (
        order_lines.where(is_paid)
        .groupBy("bid", "fund")
        .agg(
            F.sum("copycount").alias("copies"),
            F.sum(F.col("cost") * F.col("copycount")).alias("spent"),
        )
        .join(tables.titles.select("bid", "format"), "bid")
        .join(_loans_of_new_copies(tables, created_since), "bid", "left")
        .withColumn(
            "share", F.col("copies") / F.sum("copies").over(Window.partitionBy("bid"))
        )
    )
    spent = sum_amounts("spent")
    checkouts = F.sum(coalesce_zero("loans") * F.col("share"))
    return purchases.groupBy("fund", "format").agg(
        F.count("*").alias("titles"),
        F.sum("copies").alias("copies"),
        spent.alias("spent"),
        checkouts.alias("checkouts"),
        F.try_divide(spent, checkouts).alias("cost_per_checkout"),
        sum_amounts(F.when(F.isnull("loans"), F.col("spent"))).alias("unused_spent"),
    )


def _loans_of_new_copies(tables: Extract, created_since: date) -> DataFrame:
    checkouts = tables.txlog.where(
        is_transaction_type(CHECKOUT) & all_not_null("systemtimestamp")
    )
    loans_per_copy = checkouts.groupBy("item").agg(
        F.count_distinct("systemtimestamp").alias("loans")
    )
    new_copies = tables.copies.where(within("creationdate", start=created_since))
    return (
        new_copies.join(loans_per_copy, "item")
        .groupBy("bid")
        .agg(F.sum("loans").alias("loans"))
    )

"""Loan history and most borrowed titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import first_match
from shelfspark.functions.dates import days_between
from shelfspark.functions.text import null_if_empty
from shelfspark.operators.joins import attach
from shelfspark.operators.ordering import top_n_per_group
from shelfspark.operators.timeline import with_next_event
from shelfspark.reports.circulation.events import (
    CHECKOUT,
    is_transaction_type,
    filter_movements,
)
from shelfspark.reports.collection.catalogue import filter_catalogue_titles


def checkouts_with_next_movement(txlog: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each copy's deduplicated checkouts, with the following movement as ``next``.

    ``next.lent`` is true for another checkout and false for a scan. On a timestamp tie, a scan
    takes precedence over a checkout.
    """
    movements = filter_movements(txlog).withColumn(
        "lent", is_transaction_type(CHECKOUT)
    )
    return with_next_event(
        movements, "item", "systemtimestamp", ["lent"], **aggregates
    ).where("lent")


def loan_history(txlog: DataFrame) -> DataFrame:
    """Return one row per loan, from checkout to the copy's next movement.

    The ``outcome`` is ``returned`` if that movement is a scan, ``no_checkin`` if it is another
    checkout, and ``open`` if there is none.
    """
    is_returned = ~F.col("next.lent")
    outcome = first_match(
        [(is_returned, "returned"), (~is_returned, "no_checkin")], "open"
    )
    return (
        checkouts_with_next_movement(txlog, patronid=F.min(null_if_empty("patronid")))
        .select(
            "item",
            F.col("systemtimestamp").alias("out_at"),
            "patronid",
            outcome.alias("outcome"),
            F.when(is_returned, F.col("next.systemtimestamp")).alias("back_at"),
        )
        .withColumn("days_out", days_between("out_at", "back_at"))
    )


def top_titles(
    checkouts: DataFrame, copies: DataFrame, titles: DataFrame, top_n: int
) -> DataFrame:
    """Return each branch's ``top_n`` most borrowed catalogue titles, with local copy counts."""
    loans = checkouts.select(
        F.col("envbranch").alias("branch"), "item", "systemtimestamp"
    )
    checkouts_per_copy = loans.distinct().groupBy("branch", "item").count()
    checkouts_per_title = (
        attach(checkouts_per_copy, copies.select("item", "bid"), "item")
        .groupBy("branch", "bid")
        .agg(F.sum("count").alias("checkouts"))
        .join(filter_catalogue_titles(titles).select("bid", "title"), "bid")
    )
    local_copy_counts = copies.groupBy("branch", "bid").agg(
        F.count("*").alias("local_copies")
    )
    return (
        top_n_per_group(
            checkouts_per_title, ["branch"], [F.desc("checkouts"), "bid"], top_n
        )
        .join(local_copy_counts, ["branch", "bid"], "left")
        .fillna(0, "local_copies")
        .select("branch", "place", "bid", "title", "checkouts", "local_copies")
    )

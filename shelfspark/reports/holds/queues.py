"""Hold queue reports: queue positions, pull lists, wait times and most-held titles."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import all_not_null
from shelfspark.functions.dates import days_between, within
from shelfspark.functions.text import all_non_empty
from shelfspark.operators.frequent import find_frequent_values
from shelfspark.operators.joins import attach
from shelfspark.operators.ordering import with_row_number
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.reports.holds.shortages import titles_with_format
from shelfspark.reports.holds.supply import (
    filter_active_holds,
    holdable_per_title,
    is_on_shelf,
)
from shelfspark.sinks.workspace import materialize
from shelfspark.sources.extract import Extract

# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
PULL_LIST_COLUMNS = (
    "branch",
    "location",
    "cn",
    "item",
    "bid",
    "patronid",
    "placed_at",
    "pickup_branch",
)


def rank_waiting_patrons(holds: DataFrame, rules: HoldRules) -> DataFrame:
    """Return each waiting patron's queue position (``place``) and ``pickup_branch`` per title.

    Holds are deduplicated by title and patron, keeping the earliest. Null dates sort last.
    """
    earliest_hold = F.min(
        F.struct(F.isnull("transdate"), "transdate", F.isnull("renew"), "renew")
    )
    waiting_patrons = (
        filter_active_holds(holds, rules)
        .where(all_non_empty("patronid"))
        .groupBy("bid", "patronid")
        .agg(
            F.min("transdate").alias("placed_at"),
            earliest_hold["renew"].alias("pickup_branch"),
        )
    )
    order_by = [F.asc_nulls_last("placed_at"), "patronid"]
    return with_row_number(waiting_patrons, ["bid"], order_by, "place").drop(
        "group_rows"
    )


def queue_positions(holds: DataFrame, copies: DataFrame, rules: HoldRules) -> DataFrame:
    """Return queue positions with holdable ``items`` and the expected loan cycle (``turn``)."""
    return (
        attach(
            rank_waiting_patrons(holds, rules),
            holdable_per_title(copies, rules),
            "bid",
            "left",
        )
        .withColumn("turn", F.ceil(F.col("place") / F.col("items")))
        .fillna(0, "items")
        .select("bid", "patronid", "placed_at", "place", "items", "turn")
    )


def build_pull_list(holds: DataFrame, copies: DataFrame, rules: HoldRules) -> DataFrame:
    """Assign each title's on-shelf copies to the patrons at the front of its queue, one each.

    Among those patrons, copies are matched on pickup branch first to avoid a transfer. The
    remaining copies are sorted by barcode and assigned in queue order.
    """
    on_shelf = copies.where(is_on_shelf(rules) & all_not_null("bid"))
    on_shelf = on_shelf.select("bid", "branch", "location", "cn", "item")
    queue = attach(
        rank_waiting_patrons(holds, rules), on_shelf.groupBy("bid").count(), "bid"
    )
    fillable_holds = materialize(queue.where(F.col("place") <= F.col("count")))

    def match_by_rank(
        copies_df: DataFrame, holds_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        ranked_copies = with_row_number(
            copies_df.where(all_not_null(*join_keys)), join_keys, ["item"], "turn"
        )
        ranked_holds = with_row_number(
            holds_df.where(all_not_null(*join_keys)), join_keys, ["place"], "turn"
        )
        return ranked_copies.join(ranked_holds, [*join_keys, "turn"]).select(
            *PULL_LIST_COLUMNS
        )

    holds_with_branch = fillable_holds.withColumn("branch", F.col("pickup_branch"))
    branch_matches = materialize(
        match_by_rank(on_shelf, holds_with_branch, ["bid", "branch"])
    )
    unmatched_copies = on_shelf.join(branch_matches.select("item"), "item", "left_anti")
    unmatched_holds = fillable_holds.join(
        branch_matches.select("bid", "patronid"), ["bid", "patronid"], "left_anti"
    )
    return branch_matches.unionByName(
        match_by_rank(unmatched_copies, unmatched_holds, ["bid"])
    )


def wait_percentiles(tables: Extract, as_of: datetime, rules: HoldRules) -> DataFrame:
    """Return the active hold count and approximate percentiles of days waited, by format."""
    active_holds = filter_active_holds(tables.holds, rules).where(
        within("transdate", end=as_of)
    )
    wait_days = days_between("transdate", as_of)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        wait_days, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        attach(
            active_holds, titles_with_format(tables.titles, tables.code_lists), "bid"
        )
        .fillna("unknown", "format")
        .groupBy("format")
        .agg(
            F.count("*").alias("holds"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def most_held_titles(holds: DataFrame, one_in: int, rules: HoldRules) -> DataFrame:
    """Return titles with at least ``1 / one_in`` of all active holds, with approximate counts."""
    frequent_titles = find_frequent_values(
        filter_active_holds(holds, rules), "bid", one_in
    )
    return frequent_titles.toDF("bid", "holds", "total_holds")

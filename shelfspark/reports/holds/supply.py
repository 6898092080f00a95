"""Demand and supply per title.

Holds, copies and order lines are each pre-aggregated to one row per title, so popular titles do
not skew the joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName, all_not_null
from shelfspark.functions.text import all_non_empty
from shelfspark.operators.joins import attach
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.sources.extract import Extract


def filter_active_holds(holds: DataFrame, rules: HoldRules) -> DataFrame:
    """Return the title-level holds that are waiting for a copy."""
    return holds.where((F.col("transcode") == rules.active_hold) & all_not_null("bid"))


def is_holdable(rules: HoldRules) -> Column:
    """True for a copy that can fill a hold."""
    status = F.col("status")
    owning_branch = F.col("owningbranch")
    in_process = (status == rules.in_process_status) & (
        owning_branch != rules.head_office
    )
    return (
        ~F.col("media").isin(*rules.unholdable_media)
        & ~owning_branch.isin(*rules.outposts)
        & (status.isin(*rules.holdable_statuses) | in_process)
    )


def is_on_shelf(rules: HoldRules) -> Column:
    """True for a holdable copy that is currently on the shelf."""
    return is_holdable(rules) & F.col("status").isin(*rules.shelf_statuses)


def is_received_placeholder(rules: HoldRules) -> Column:
    """True for the placeholder copy of a received order."""
    is_placeholder = F.col("item").startswith(rules.placeholder_prefix)
    return is_placeholder & F.col("status").isin(*rules.received_statuses)


def is_live_order(rules: HoldRules) -> Column:
    """True for an order line whose outstanding copies are still expected."""
    has_open_fund = all_non_empty("fund") & ~F.col("fund").isin(*rules.closed_funds)
    return F.col("status").isin(*rules.order_statuses) & has_open_fund


def is_received(rules: HoldRules) -> Column:
    """True for an order line that was delivered to a branch other than an outpost."""
    return (
        F.col("status").isin(*rules.received_statuses)
        & all_non_empty("destination")
        & ~F.col("destination").isin(*rules.outpost_destinations)
    )


def outstanding_copies() -> Column:
    """Return an order line's undelivered quantity, which is negative if it was over-delivered."""
    return F.col("copycount").cast("long") - F.col("unitsreceivedcount")


def holds_per_copy(copy_count: ColumnOrName) -> Column:
    """Return ``holds`` divided by ``copy_count``, clamping the denominator to at least 1."""
    return F.col("holds") / F.greatest(copy_count, F.lit(1))


def exceeds_hold_ratio(copy_count: ColumnOrName, rules: HoldRules) -> Column:
    """True where ``holds_per_copy`` exceeds ``rules.max_ratio``."""
    return F.col("holds") > rules.max_ratio * F.greatest(copy_count, F.lit(1))


def holds_per_title(holds: DataFrame, rules: HoldRules) -> DataFrame:
    """Count active ``holds`` per ``bid``."""
    return (
        filter_active_holds(holds, rules)
        .groupBy("bid")
        .agg(F.count("*").alias("holds"))
    )


def holdable_per_title(copies: DataFrame, rules: HoldRules) -> DataFrame:
    """Count holdable copies per ``bid`` as ``items``."""
    return (
        copies.where(is_holdable(rules)).groupBy("bid").agg(F.count("*").alias("items"))
    )


def on_order_per_title(order_lines: DataFrame, rules: HoldRules) -> DataFrame:
    """Sum outstanding copies per ``bid`` as ``on_order``."""
    open_lines = order_lines.where(is_live_order(rules))
    return open_lines.groupBy("bid").agg(F.sum(outstanding_copies()).alias("on_order"))


def reserved_titles(tables: Extract, rules: HoldRules) -> DataFrame:
    """Return ``bid``, ``holds`` and ``items`` for each catalogued title with an active hold."""
    return (
        holds_per_title(tables.holds, rules)
        .join(tables.titles, "bid", "left_semi")
        .join(holdable_per_title(tables.copies, rules), "bid", "left")
        .fillna(0, "items")
    )


def demand_and_supply(tables: Extract, rules: HoldRules) -> DataFrame:
    """Return ``reserved_titles`` with copies ``on_order`` and a hold ``ratio`` including them."""
    return (
        reserved_titles(tables, rules)
        .join(on_order_per_title(tables.order_lines, rules), "bid", "left")
        .fillna(0, "on_order")
        .withColumn("ratio", holds_per_copy(F.col("items") + F.col("on_order")))
    )


def unlinked_deliveries(
    order_lines: DataFrame, copies: DataFrame, rules: HoldRules
) -> DataFrame:
    """Return order lines received after their title's ``newest_copy`` was created.

    No foreign key links a delivery to its copies, so received but uncatalogued copies are
    inferred from these dates.
    """
    latest_copy_dates = copies.groupBy("bid").agg(
        F.max("creationdate").alias("newest_copy")
    )
    received_lines = attach(
        order_lines.where(is_received(rules)), latest_copy_dates, "bid"
    )
    return received_lines.where(F.col("statusdate") > F.col("newest_copy"))


def placeholder_titles(
    order_lines: DataFrame, copies: DataFrame, rules: HoldRules
) -> DataFrame:
    """Return titles whose only copy is a received placeholder, with units received as ``pending``."""
    is_placeholder_only = (F.count("*") == 1) & F.bool_or(
        is_received_placeholder(rules)
    )
    titles = copies.groupBy("bid").agg(is_placeholder_only.alias("lone")).where("lone")
    return (
        order_lines.where(is_received(rules))
        .groupBy("bid")
        .agg(F.sum("unitsreceivedcount").alias("pending"))
        .join(titles, "bid", "left_semi")
    )

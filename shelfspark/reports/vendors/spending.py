"""Encumbered and spent amounts for order lines.

Open lines are encumbered at list price; all other lines count as spent at actual cost. Lines
are aggregated by vendor code before any join, so a high-volume vendor cannot cause join skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.amounts import MONEY, sum_amounts, coalesce_zero
from shelfspark.functions.conditions import first_match
from shelfspark.functions.dates import within
from shelfspark.functions.text import all_non_empty, null_if_empty
from shelfspark.operators.joins import attach, join_code_lookup
from shelfspark.reports.holds.supply import outstanding_copies
from shelfspark.sources.literals import create_literal_df

ROLLUP_LABEL = "*"


@dataclass(frozen=True)
class VendorRules:
    """Rules for identifying open order lines and grouping vendor codes into families."""

    open_statuses: tuple[str, ...] = ("O", "N")

    # (code prefix, vendor family) pairs. Matching is case-sensitive and uses the first match.
    families: tuple[tuple[str, str], ...] = (
        ("BT", "BT"),
        ("MID", "MID"),
        ("THP", "GAL"),
    )


def vendor_family(rules: VendorRules) -> Column:
    """Map ``vendorcode`` to its vendor family, falling back to the code itself."""
    code = F.col("vendorcode")
    return first_match(
        ((code.startswith(prefix), family) for prefix, family in rules.families), code
    )


def fund_year() -> Column:
    """Extract the leading four-digit year from ``fund``, or null if there is none."""
    return null_if_empty(F.regexp_extract("fund", "^[0-9]{4}", 0))


def filter_by_fund_prefix(order_lines: DataFrame, fund_prefix: str) -> DataFrame:
    """Return the order lines whose fund starts with ``fund_prefix``, usually a year."""
    return order_lines.where(F.col("fund").startswith(fund_prefix))


def with_amounts(order_lines: DataFrame, rules: VendorRules) -> DataFrame:
    """Add each line's ``encumbered`` or ``spent`` amount and its ``outstanding`` copy count."""
    is_open = F.col("status").isin(*rules.open_statuses)
    copy_count = F.col("copycount")
    return order_lines.withColumns(
        {
            "encumbered": F.when(is_open, F.col("price") * copy_count),
            "spent": F.when(
                ~is_open & all_non_empty("status"), F.col("cost") * copy_count
            ),
            "outstanding": F.when(is_open, outstanding_copies()),
        }
    )


def has_amount() -> Column:
    """Return true where ``encumbered`` or ``spent`` is non-null, even if it is zero."""
    return F.col("encumbered").isNotNull() | F.col("spent").isNotNull()


def amount_aggregates() -> list[Column]:
    """Return aggregate expressions that sum ``encumbered`` and ``spent``, defaulting to 0."""
    return [sum_amounts(name).alias(name) for name in ("encumbered", "spent")]


def code_totals(
    order_lines: DataFrame, code_lists: DataFrame, rules: VendorRules
) -> DataFrame:
    """Return the family, line count and totals (null if none) for each listed vendor code."""
    vendor_codes = code_lists.where(F.col("kind") == "vendor").select(
        F.col("code").alias("vendorcode")
    )
    return vendor_codes.join(
        _aggregate_by_vendor_code(order_lines, rules), "vendorcode", "left"
    ).select(
        "vendorcode",
        vendor_family(rules).alias("vendor"),
        coalesce_zero("line_count").alias("line_count"),
        F.col("encumbered").cast(MONEY),
        F.col("spent").cast(MONEY),
    )


def family_totals(
    order_lines: DataFrame,
    code_lists: DataFrame,
    rules: VendorRules,
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``vendor`` family and ``per``, excluding codes that are unlisted or lack amounts."""
    active_totals = _aggregate_by_vendor_code(order_lines, rules, per).where(
        has_amount()
    )
    return (
        join_code_lookup(active_totals, code_lists, "vendor", "vendorcode")
        .groupBy(vendor_family(rules).alias("vendor"), *per)
        .agg(*amount_aggregates())
    )


def fund_rollup(order_lines: DataFrame, rules: VendorRules) -> DataFrame:
    """Roll up totals across all vendors by fund (``level`` 0), fund year (1) and overall (2)."""
    lines = with_amounts(order_lines, rules).withColumns(
        {
            "fund_year": F.coalesce(fund_year(), F.lit("other")),
            "fund": F.coalesce(null_if_empty("fund"), F.lit("none")),
            "lines": F.lit(1),
        }
    )
    # A zero-count placeholder row with no fund ensures a grand total even when there are no orders.
    placeholder_df = create_literal_df(order_lines.sparkSession, [{"lines": 0}])
    return (
        lines.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("fund_year", "fund")
        .agg(
            (F.grouping("fund_year") + F.grouping("fund")).cast("int").alias("level"),
            F.sum("lines").alias("line_count"),
            coalesce_zero(F.sum("outstanding")).alias("outstanding"),
            *amount_aggregates(),
        )
        .where((F.col("line_count") > 0) | (F.col("level") == 2))
        .fillna(ROLLUP_LABEL)
        .select(
            "level",
            "fund_year",
            "fund",
            "line_count",
            "outstanding",
            "encumbered",
            "spent",
        )
    )


def late_orders(
    order_lines: DataFrame,
    holds_per_title: DataFrame,
    placed_before: datetime,
    rules: VendorRules,
) -> DataFrame:
    """Summarize late open lines with outstanding copies, and their titles' holds, by vendor family."""
    per_title = (
        with_amounts(order_lines, rules)
        .where((F.col("outstanding") > 0) & within("statusdate", end=placed_before))
        .groupBy(null_if_empty(vendor_family(rules)).alias("vendor"), "bid")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("outstanding").alias("outstanding"),
            F.sum("encumbered").alias("encumbered"),
            F.min("statusdate").alias("oldest"),
        )
    )
    return (
        attach(per_title, holds_per_title, "bid", "left")
        .groupBy("vendor")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("outstanding").alias("outstanding"),
            sum_amounts("encumbered").alias("encumbered"),
            F.min("oldest").alias("oldest"),
            F.sum(coalesce_zero("holds")).alias("holds"),
        )
    )


def _aggregate_by_vendor_code(
    order_lines: DataFrame, rules: VendorRules, per: Sequence[str] = ()
) -> DataFrame:
    return (
        with_amounts(order_lines, rules)
        .groupBy("vendorcode", *per)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("encumbered").alias("encumbered"),
            F.sum("spent").alias("spent"),
        )
    )

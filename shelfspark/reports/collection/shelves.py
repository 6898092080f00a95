"""Summaries of the collection by branch and shelving area."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.amounts import sum_amounts, coalesce_zero
from shelfspark.functions.conditions import first_match, all_not_null
from shelfspark.functions.text import contains_any
from shelfspark.operators.joins import attach
from shelfspark.reports.collection import weeding
from shelfspark.reports.collection.catalogue import (
    filter_catalogue_titles,
    publication_year,
)
from shelfspark.reports.collection.weeding import Limits, Rule
from shelfspark.reports.holds import supply
from shelfspark.reports.holds.rules import HoldRules

AREA_KEY = ("branch", "location")
QUARTERS = 4
# Demand thresholds in checkouts per copy per quarter: high is inclusive, low is exclusive.
HIGH_TURNOVER, LOW_TURNOVER = 1.0, 0.6
# Area-to-branch turnover ratios above which an area is understocked and below which overstocked.
UNDERSTOCKED = Fraction("1.25")
OVERSTOCKED = Fraction("0.75")
# Status name keywords that mark a copy as in use or as having a problem.
IN_USE_KEYWORDS = ("checked out", "hold")
PROBLEM_KEYWORDS = ("missing", "lost", "search", "claims", "billed", "found")


def flag_category() -> Column:
    """Derive a collection-check row's colour category from its ``flag`` and ``status`` name."""
    flag = F.col("flag")
    return first_match(
        [
            (flag == Rule.OLD_AND_OUT.value, flag),
            (contains_any("status", *IN_USE_KEYWORDS), "out_or_on_hold"),
            (flag.isNotNull(), flag),
            (contains_any("status", *PROBLEM_KEYWORDS), "problem"),
        ],
        "none",
    )


def category_totals(report: DataFrame) -> DataFrame:
    """Aggregate copy count and total price by branch and colour category."""
    return report.groupBy("branch", flag_category().alias("category")).agg(
        F.count("*").alias("copies"), sum_amounts("price").alias("total_price")
    )


def area_turnover(copies: DataFrame) -> DataFrame:
    """Compute each area's quarterly ``turnover`` and its ``stock_level`` relative to its branch."""
    branch_window = Window.partitionBy("branch")
    circs = F.col("circs")
    copy_count = F.col("copies")

    def compare_turnover_ratio(threshold: Fraction) -> Column:
        """Return a value with the sign of the area-to-branch turnover ratio minus ``threshold``.

        Cross-multiplying decimals keeps the comparison exact.
        """
        numerator = circs.cast("decimal(18,0)") * F.sum(copy_count).over(branch_window)
        denominator = copy_count.cast("decimal(18,0)") * F.sum(circs).over(
            branch_window
        )
        return numerator * threshold.denominator - denominator * threshold.numerator

    stock_level = first_match(
        [
            (compare_turnover_ratio(UNDERSTOCKED) > 0, "understocked"),
            (compare_turnover_ratio(OVERSTOCKED) < 0, "overstocked"),
        ],
        "balanced",
    )
    return (
        copies.where(all_not_null(*AREA_KEY))
        .groupBy(*AREA_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.sum(coalesce_zero("circhistory")).alias("circs"),
        )
        .withColumns(
            {"turnover": circs / (QUARTERS * copy_count), "stock_level": stock_level}
        )
    )


def demand_bands(areas: DataFrame) -> DataFrame:
    """Classify computed or imported ``turnover`` and ``stock_level`` as high or low demand."""

    def classify_demand(is_high: Column, is_low: Column) -> Column:
        return first_match([(is_high, "high"), (is_low, "low")])

    turnover = F.col("turnover")
    stock_level = F.col("stock_level")
    return areas.withColumns(
        {
            "turnover_band": classify_demand(
                turnover >= HIGH_TURNOVER, turnover < LOW_TURNOVER
            ),
            "stock_band": classify_demand(
                stock_level == "understocked", stock_level == "overstocked"
            ),
        }
    )


def age_profile(copies: DataFrame, titles: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each area's median publication year, mean years owned and mean months idle.

    The median is exact. Spark keeps one counter per distinct year, regardless of the area's size.
    """

    def mean_non_negative(age: Column) -> Column:
        return F.avg(F.when(age >= 0, age))

    title_years = filter_catalogue_titles(titles).select(
        "bid", publication_year().alias("year")
    )
    return (
        attach(copies.where(all_not_null(*AREA_KEY)), title_years, "bid")
        .groupBy(*AREA_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.isnull("year")).alias("undated"),
            F.median("year").alias("median_year"),
            mean_non_negative(weeding.years_since("creationdate", as_of)).alias(
                "mean_years_owned"
            ),
            mean_non_negative(weeding.months_since("statusdate", as_of)).alias(
                "mean_months_idle"
            ),
        )
    )


def weeding_conflicts(
    copies: DataFrame,
    holds: DataFrame,
    limits: Limits,
    as_of: datetime,
    rules: HoldRules,
) -> DataFrame:
    """Find idle holdable copies whose title has holds or no active holdable copy."""
    is_idle = F.coalesce(weeding.passes(Rule.INACTIVE, limits, as_of), F.lit(False))
    holdable_copies = copies.where(supply.is_holdable(rules))
    conflict = first_match(
        [(F.col("holds") > 0, "has_holds"), (F.col("remaining") == 0, "last_copies")]
    )
    titles_at_risk = (
        holdable_copies.groupBy("bid")
        .agg(
            F.count_if(~is_idle).alias("remaining"),
            F.bool_or(is_idle).alias("has_idle"),
        )
        .where("has_idle")
        .join(supply.holds_per_title(holds, rules), "bid", "left")
        .fillna(0, "holds")
        .withColumn("conflict", conflict)
        .where(all_not_null("conflict"))
    )
    return attach(holdable_copies.where(is_idle), titles_at_risk, "bid").select(
        "item", "bid", "branch", "holds", "remaining", "conflict"
    )

"""Purchase suggestions and copy allocation to shorten hold queues."""

from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.amounts import MONEY
from shelfspark.functions.conditions import all_not_null
from shelfspark.operators.ordering import with_running_total
from shelfspark.reports.holds import supply
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.reports.holds.shortages import format_threshold, titles_with_format
from shelfspark.sources.extract import Extract

LEVELS_PER_PASS = 256


def purchase_suggestions(tables: Extract, rules: HoldRules) -> DataFrame:
    """Return the copies ``to_buy`` for each title to meet its format's hold ratio, and their cost.

    The cost uses the title's latest list price and is null if there is none.
    """
    latest_prices = (
        tables.order_lines.where(all_not_null("statusdate") & (F.col("price") > 0))
        .groupBy("bid")
        .agg(F.max(F.struct("statusdate", "price"))["price"].alias("unit_price"))
    )
    return (
        supply.demand_and_supply(tables, rules)
        .join(titles_with_format(tables.titles, tables.code_lists), "bid")
        .select(
            "bid",
            "holds",
            (F.col("items") + F.greatest("on_order", F.lit(0))).alias("supply"),
            F.coalesce(format_threshold(rules), F.lit(rules.max_ratio)).alias("target"),
        )
        .withColumn(
            "to_buy", F.ceil(F.col("holds") / F.col("target")) - F.col("supply")
        )
        .where(F.col("to_buy") > 0)
        .join(latest_prices, "bid", "left")
        .withColumn("cost", (F.col("to_buy") * F.col("unit_price")).cast(MONEY))
    )


def allocate_copies(demand: DataFrame, budget: int, rules: HoldRules) -> DataFrame:
    """Allocate ``budget`` new copies across the titles in ``demand`` (``bid, holds, items``).

    This is equivalent to greedily assigning one copy at a time to the title with the most holds
    per copy, breaking ties by lowest ``bid``, while any title exceeds ``rules.max_ratio``.

    The greedy process raises all titles to a common level of copies per hold (water-filling), so
    this searches for the highest level that the budget fully covers. Levels are spaced closely
    enough that the next one requires at most one more greedy step per title. The remaining budget
    goes to those steps, highest ratio first. ``demand`` is scanned several times, so it should be
    materialized.
    """
    undersupplied = demand.where(supply.exceeds_hold_ratio("items", rules))
    max_level = undersupplied.agg(F.max("holds")).first()[0] or 1
    scale = max_level * rules.max_ratio
    level, spent = _highest_affordable_level(undersupplied, budget, max_level, scale)

    next_level = min(level + 1, max_level)
    base_allocation = undersupplied.withColumn(
        "added", _copies_needed_for_level(F.lit(level), scale)
    ).withColumn(
        "step", _copies_needed_for_level(F.lit(next_level), scale) - F.col("added")
    )
    # 25 decimal places are enough to distinguish any two ratios of counts below a trillion.
    total_copies = F.greatest(F.col("items") + F.col("added"), F.lit(1))
    exact_ratio = F.col("holds").cast("decimal(25,12)") / total_copies.cast(
        "decimal(12,0)"
    )
    candidates = with_running_total(
        base_allocation.where(F.col("step") > 0).withColumn("ratio", exact_ratio),
        keys=[],
        order=[F.desc("ratio"), "bid"],
        value=F.col("step"),
        running="asked_so_far",
        total="asked",
    )
    remaining_budget = budget - spent - (F.col("asked_so_far") - F.col("step"))
    extra_copies = F.greatest(F.least("step", remaining_budget), F.lit(0))
    columns = ["bid", "holds", "items", "added"]
    return (
        candidates.withColumn("added", F.col("added") + extra_copies)
        .select(columns)
        .unionByName(base_allocation.where(F.col("step") == 0).select(columns))
        .where(F.col("added") > 0)
        .withColumn("ratio_after", F.col("holds") / (F.col("items") + F.col("added")))
    )


def _copies_needed_for_level(level: Column, scale: int) -> Column:
    """Return the number of new copies needed to reach ``level / scale`` copies per hold.

    A title with no copies is treated as having one, so it gets none until it needs at least two.
    """
    required_copies = F.call_function(
        "div", F.col("holds").cast("decimal(18,0)") * level + (scale - 1), F.lit(scale)
    )
    return F.when(
        required_copies > F.greatest("items", F.lit(1)),
        required_copies - F.col("items"),
    ).otherwise(0)


def _highest_affordable_level(
    undersupplied: DataFrame, budget: int, max_level: int, scale: int
) -> tuple[int, int]:
    """Return the highest affordable level up to ``max_level`` and its cost, using k-ary search."""
    title_counts = undersupplied.groupBy("holds", "items").agg(
        F.count("*").alias("titles")
    )
    low, high, spent = 0, max_level, 0
    while low < high:
        stride = -(-(high - low) // LEVELS_PER_PASS)
        level_costs = sorted(
            title_counts.withColumn(
                "level", F.explode(F.sequence(F.lit(low), F.lit(high), F.lit(stride)))
            )
            .groupBy("level")
            .agg(
                F.sum(
                    _copies_needed_for_level(F.col("level"), scale) * F.col("titles")
                ).alias("cost")
            )
            .collect()
        )
        if not level_costs:
            break
        low, spent = level_costs[
            bisect_right(level_costs, budget, key=lambda row: row.cost) - 1
        ]
        high = min(high, low + stride - 1)
    return low, spent

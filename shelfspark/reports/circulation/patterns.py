"""Weekly patterns in the hourly borrower counts.

Counts are first aggregated by hour of the week (168 buckets) or by week, so all later steps
operate on fixed-size groups regardless of the size of the log.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.amounts import coalesce_zero
from shelfspark.functions.conditions import first_match
from shelfspark.operators.ordering import top_n_per_group

WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")
HOURS_PER_DAY = 24
HOURS_PER_WEEK = HOURS_PER_DAY * len(WEEKDAYS)


def filter_by_branch(counts: DataFrame, branch: int | str | None) -> DataFrame:
    """Filter hourly counts to one branch. A blank branch selects all branches."""
    is_blank = branch is None or not str(branch).strip()
    return counts if is_blank else counts.where(F.col("branch") == int(branch))


def build_heat_map(
    counts: DataFrame, per: Sequence[str] = (), midpoint: float | None = None
) -> DataFrame:
    """Return all 168 hour-of-week cells with their total and an ``intensity`` from 0 to 1.

    One heat map is built per group of the ``per`` columns. Intensity is min-max scaled. With
    ``midpoint``, that percentile of the cells (0 to 1) maps to 0.5 and each side is scaled
    linearly, which gives the high or low end more of the colour range.
    """
    total = F.col("transactions")
    low = F.col("low")
    high = F.col("high")
    mid = F.col("mid")
    scale_columns = {"low": F.array_min("week"), "high": F.array_max("week")}
    if midpoint is None:
        scaled = (total - low) / (high - low)
    else:
        scale_columns["mid"] = _percentile_of_week(midpoint)
        lower_half = 0.5 * (total - low) / (mid - low)
        scaled = F.when(total <= mid, lower_half).otherwise(
            0.5 + 0.5 * (total - mid) / (high - mid)
        )
    return (
        _hour_of_week_totals(counts, per)
        .withColumns(scale_columns)
        .select("*", F.posexplode("week").alias("hour_of_week", "transactions"))
        .select(
            *per,
            (F.col("hour_of_week") % HOURS_PER_DAY).alias("circhour"),
            (F.col("hour_of_week") / HOURS_PER_DAY + 1).cast("int").alias("circday"),
            total,
            first_match([(total == low, 0.0), (total == high, 1.0)], scaled).alias(
                "intensity"
            ),
        )
    )


def hour_weekday_grid(counts: DataFrame) -> DataFrame:
    """Pivot the hour-of-week totals into 24 hour rows and seven weekday columns."""
    weekday_columns = (
        F.col("week")[F.col("circhour") + index * HOURS_PER_DAY].alias(name)
        for index, name in enumerate(WEEKDAYS)
    )
    hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
    return (
        _hour_of_week_totals(counts, [])
        .withColumn("circhour", hours)
        .select("circhour", *weekday_columns)
    )


def peak_hours(counts: DataFrame, top_n: int) -> DataFrame:
    """Return each branch's busiest hours of the week, with traffic share and maximum count."""
    branch_total = F.sum("transactions").over(Window.partitionBy("branch"))
    hourly_totals = (
        counts.groupBy("branch", "circday", "circhour")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.max("transactions").alias("busiest"),
        )
        .where(F.col("transactions") > 0)
        .withColumn("share", F.col("transactions") / branch_total)
    )
    peaks = top_n_per_group(
        hourly_totals,
        ["branch"],
        [F.desc("transactions"), "circday", "circhour"],
        top_n,
    )
    return peaks.select(
        "branch", "place", "circday", "circhour", "transactions", "share", "busiest"
    )


def weekly_change(counts: DataFrame, first_day: date, num_weeks: int) -> DataFrame:
    """Return each branch's weekly traffic, week-over-week change and four-week moving average."""
    week_index = F.floor(F.date_diff("circdate", F.lit(first_day)) / 7).cast("int")
    branch_window = Window.partitionBy("branch").orderBy("week")
    total = F.col("transactions")
    return (
        slot_totals(
            counts.where(week_index.between(0, num_weeks - 1)),
            ["branch"],
            week_index,
            num_weeks,
            "totals",
        )
        .select("branch", F.posexplode("totals").alias("week", "transactions"))
        .select(
            "branch",
            F.date_add(F.lit(first_day), 7 * F.col("week")).alias("week_start"),
            total,
            (total - F.lag(total).over(branch_window)).alias("change"),
            F.avg(total).over(branch_window.rowsBetween(-3, 0)).alias("mean_4_weeks"),
        )
    )


def slot_totals(
    counts: DataFrame,
    per: Sequence[str],
    slot: Column,
    num_slots: int,
    output_column: str,
) -> DataFrame:
    """Sum each group's traffic into a zero-filled array indexed by slot ``0 .. num_slots - 1``."""
    totals = counts.groupBy(*per, slot.alias("slot")).agg(
        F.sum("transactions").alias("total")
    )
    totals_by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "total")))
    dense_totals = F.transform(
        F.sequence(F.lit(0), F.lit(num_slots - 1)),
        lambda index: coalesce_zero(F.col("by_slot")[index]),
    )
    return (
        totals.groupBy(*per)
        .agg(totals_by_slot.alias("by_slot"))
        .select(*per, dense_totals.alias(output_column))
    )


def _hour_of_week_totals(counts: DataFrame, per: Sequence[str]) -> DataFrame:
    hour_of_week = (F.col("circday") - 1) * HOURS_PER_DAY + F.col("circhour")
    return slot_totals(counts, per, hour_of_week, HOURS_PER_WEEK, "week")


def _percentile_of_week(fraction: float) -> Column:
    if not 0 < fraction < 1:
        raise ValueError("the midpoint must lie strictly between 0 and 1")
    rank, weight = divmod(fraction * (HOURS_PER_WEEK - 1), 1)
    sorted_totals = F.sort_array("week")
    lower = sorted_totals[int(rank)]
    upper = sorted_totals[int(rank) + 1]
    return lower + weight * (upper - lower)

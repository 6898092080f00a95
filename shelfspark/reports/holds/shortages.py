"""High-holds reports: titles with too many holds per copy."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.amounts import coalesce_zero
from shelfspark.functions.conditions import first_match
from shelfspark.functions.text import nullify_empty_strings
from shelfspark.operators.joins import attach, join_code_lookup
from shelfspark.reports.holds import supply
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.sinks.tables import StoredTable
from shelfspark.sources.extract import Extract

LIST_COLUMNS = (
    "bid",
    "author",
    "title",
    "isbn",
    "format",
    "holds",
    "items",
    "on_order",
)
SNAPSHOT_SCHEMA = (
    "bid long, author string, title string, isbn string, format string, "
    "holds long, items long, on_order long, ratio double"
)


def titles_with_format(titles: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return title metadata with the ``format`` code resolved to its name, or null if unknown."""
    enriched_titles = join_code_lookup(
        titles, code_lists, "format", "format", "left", format_name="name"
    )
    return nullify_empty_strings(
        enriched_titles.select(
            "bid", "author", "title", "isbn", F.col("format_name").alias("format")
        )
    )


def format_threshold(rules: HoldRules) -> Column:
    """Return the holds-per-copy threshold for ``format``, or null if no pattern matches."""
    return first_match(
        (F.col("format").rlike(f"(?iu){pattern}"), threshold)
        for pattern, threshold in rules.format_thresholds
    )


def high_holds(tables: Extract, rules: HoldRules) -> DataFrame:
    """Return titles whose hold ratio exceeds ``rules.max_ratio`` and meets their format threshold.

    The ``max_ratio`` check counts both copies on order and pending (uncatalogued) copies. The
    reported ``ratio`` counts pending copies only when nothing is on order. A title appears once
    per pending delivery. Titles with a null format skip the format threshold check.
    """
    items = F.col("items")
    ordered = F.col("ordered")
    pending = F.col("pending")
    total_copies = items + F.col("on_order")
    return (
        _join_pending_deliveries(_aggregate_title_demand(tables, rules), tables, rules)
        .fillna(0, ["items", "ordered", "pending"])
        .where(supply.exceeds_hold_ratio(items + ordered + pending, rules))
        .withColumn("on_order", _ordered_or_pending())
        .withColumn(
            "ratio",
            F.col("holds") / F.when(total_copies != 0, total_copies).otherwise(1),
        )
        .where(F.col("format").isNull() | (F.col("ratio") >= format_threshold(rules)))
        .select(*LIST_COLUMNS, "ratio")
    )


def high_holds_by_placeholder(tables: Extract, rules: HoldRules) -> DataFrame:
    """Return one row per title whose hold ratio exceeds ``rules.max_ratio``, regardless of format.

    Received copies count as pending only while the title's sole copy is the placeholder of a
    received order. Quantities with no contributing rows stay null.
    """
    is_placeholder_only = (F.col("all_copies") == 1) & (F.col("placeholders") == 1)
    total_copies = (
        coalesce_zero("items") + coalesce_zero("ordered") + coalesce_zero("pending")
    )
    return (
        _aggregate_title_demand(tables, rules)
        .withColumn("pending", F.when(is_placeholder_only, F.col("units_received")))
        .where(supply.exceeds_hold_ratio(total_copies, rules))
        .withColumn("on_order", _ordered_or_pending())
        .select(*LIST_COLUMNS)
    )


def snapshot(spark: SparkSession, base_dir: str, run_date: date) -> StoredTable:
    """Return the snapshot table for ``run_date``. Each run for that date adds a new version."""
    path = f"{base_dir}/run_date={run_date:%Y-%m-%d}"
    return StoredTable(
        spark, path, SNAPSHOT_SCHEMA, order_by=["format", "ratio", "bid"]
    )


def compare_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Classify each title in either snapshot as ``entered``, ``left``, ``rose`` or ``same``."""

    def aggregate_by_title(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("bid").agg(
            F.max("holds").alias(f"{prefix}_holds"),
            F.max("ratio").alias(f"{prefix}_ratio"),
        )

    old_holds = F.col("old_holds")
    new_holds = F.col("new_holds")
    change = first_match(
        [
            (old_holds.isNull(), "entered"),
            (new_holds.isNull(), "left"),
            (new_holds > old_holds, "rose"),
        ],
        "same",
    )
    joined = aggregate_by_title(old_df, "old").join(
        aggregate_by_title(new_df, "new"), "bid", "full"
    )
    return joined.select(
        "bid", old_holds, new_holds, "old_ratio", "new_ratio", change.alias("change")
    )


def _titles_above_hold_limit(tables: Extract, rules: HoldRules) -> DataFrame:
    return supply.holds_per_title(tables.holds, rules).where(
        F.col("holds") > rules.max_ratio
    )


def _aggregate_title_demand(tables: Extract, rules: HoldRules) -> DataFrame:
    """Return one row per title with enough holds to qualify, scanning each table once."""
    copy_stats = tables.copies.groupBy("bid").agg(
        F.sum(F.when(supply.is_holdable(rules), 1)).alias("items"),
        F.max("creationdate").alias("newest_copy"),
        F.count("*").alias("all_copies"),
        F.count_if(supply.is_received_placeholder(rules)).alias("placeholders"),
    )
    is_received = supply.is_received(rules)
    order_stats = tables.order_lines.groupBy("bid").agg(
        F.sum(F.when(supply.is_live_order(rules), supply.outstanding_copies())).alias(
            "ordered"
        ),
        F.sum(F.when(is_received, F.col("unitsreceivedcount"))).alias("units_received"),
        F.max(F.when(is_received, F.col("statusdate"))).alias("last_received"),
    )
    return (
        _titles_above_hold_limit(tables, rules)
        .join(titles_with_format(tables.titles, tables.code_lists), "bid")
        .join(copy_stats, "bid", "left")
        .join(order_stats, "bid", "left")
    )


def _join_pending_deliveries(
    demand: DataFrame, tables: Extract, rules: HoldRules
) -> DataFrame:
    """Expand each title to one row per uncatalogued delivery, with its quantity as ``pending``.

    Order lines may be skewed towards one title, and Spark cannot split skewed partitions on the
    right side of a left join. This uses an inner join instead, adding a null sentinel row for each
    title in ``demand`` that is kept only when no real order line matches.
    """
    deliveries = (
        tables.order_lines.where(
            supply.is_received(rules) & F.col("statusdate").isNotNull()
        )
        .select("bid", "statusdate", F.col("copycount").alias("pending"))
        .unionByName(
            _titles_above_hold_limit(tables, rules).select("bid"),
            allowMissingColumns=True,
        )
    )
    match_condition = F.when(
        F.col("last_received") > F.col("newest_copy"),
        F.col("statusdate") > F.col("newest_copy"),
    ).otherwise(F.col("statusdate").isNull())
    return attach(deliveries, demand, "bid").where(match_condition)


def _ordered_or_pending() -> Column:
    return F.when(F.col("ordered") != 0, F.col("ordered")).otherwise(F.col("pending"))

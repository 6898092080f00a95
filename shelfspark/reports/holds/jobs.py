"""Jobs that report on holds and the copies available to fill them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.defaults import RUN_TIME
from shelfspark.functions.dates import days_between, within
from shelfspark.reports.holds import alternatives, purchasing, queues, shortages, supply
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.reports.notices.rules import NoticeRules
from shelfspark.reports.staff.lists import export_high_holds
from shelfspark.sinks.workspace import materialize, new_temp_path
from shelfspark.sources.extract import Extract, requires_tables


@requires_tables("titles", "holds", "copies", "order_lines", "code_lists")
def high_holds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    rules: HoldRules = HoldRules(),
) -> DataFrame:
    """List titles with too many holds per copy for their format, and write a dated snapshot.

    If ``out_dir`` is set, also export a spreadsheet-friendly copy for staff to ``<out_dir>/text``.
    """
    report = shortages.high_holds(Extract(spark, data_dir), rules)
    snapshot_dir = out_dir or new_temp_path(spark, "high_holds")
    snapshot_df = shortages.snapshot(spark, snapshot_dir, as_of).replace(report)
    if out_dir:
        export_high_holds(snapshot_df, f"{out_dir}/text", as_of)
    return snapshot_df


@requires_tables("titles", "holds", "copies", "order_lines", "code_lists")
def high_holds_placeholder(
    spark: SparkSession, data_dir: str, *, rules: HoldRules = HoldRules()
) -> DataFrame:
    """List titles above the general hold ratio, using placeholders to find uncatalogued copies."""
    return shortages.high_holds_by_placeholder(Extract(spark, data_dir), rules)


@requires_tables("titles", "holds", "copies", "order_lines", "code_lists")
def high_holds_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    days_back: int = 14,
    rules: HoldRules = HoldRules(),
) -> DataFrame:
    """Write high-holds snapshots for two dates and return the changes between them.

    Each snapshot includes holds placed before its date and holds with a null date.
    """
    tables = Extract(spark, data_dir)
    snapshot_dir = out_dir or new_temp_path(spark, "high_holds_changes")

    def write_snapshot(run_time: datetime) -> DataFrame:
        placed_holds = tables.holds.where(
            within("transdate", end=run_time) | F.isnull("transdate")
        )
        report = shortages.high_holds(tables.with_tables(holds=placed_holds), rules)
        return shortages.snapshot(spark, snapshot_dir, run_time).replace(report)

    baseline_time = as_of - timedelta(days=days_back)
    return shortages.compare_snapshots(
        write_snapshot(baseline_time), write_snapshot(as_of)
    )


@requires_tables("titles", "holds", "copies", "order_lines")
def title_supply(
    spark: SparkSession, data_dir: str, *, rules: HoldRules = HoldRules()
) -> DataFrame:
    """Count holds, holdable copies and copies on order for each reserved title."""
    return supply.demand_and_supply(Extract(spark, data_dir), rules)


@requires_tables("copies")
def holdable_items(
    spark: SparkSession, data_dir: str, *, rules: HoldRules = HoldRules()
) -> DataFrame:
    """List the individual copies that count as supply, for auditing per-title totals."""
    copies = Extract(spark, data_dir).copies.where(supply.is_holdable(rules))
    return copies.select("item", "bid", "status", "media", "branch", "owningbranch")


@requires_tables("order_lines")
def open_orders(
    spark: SparkSession, data_dir: str, *, rules: HoldRules = HoldRules()
) -> DataFrame:
    """List the order lines that count as supply, with their outstanding quantities."""
    open_lines = Extract(spark, data_dir).order_lines.where(supply.is_live_order(rules))
    outstanding = supply.outstanding_copies().alias("outstanding")
    return open_lines.select(
        "bid", "vendorcode", "fund", "status", "statusdate", outstanding
    )


@requires_tables("order_lines", "copies")
def placeholder_only(
    spark: SparkSession, data_dir: str, *, rules: HoldRules = HoldRules()
) -> DataFrame:
    """Find delivered titles that cannot be borrowed because their only copy is a placeholder."""
    tables = Extract(spark, data_dir)
    return supply.placeholder_titles(tables.order_lines, tables.copies, rules)


@requires_tables("order_lines", "copies")
def received_not_linked(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RUN_TIME,
    rules: HoldRules = HoldRules(),
) -> DataFrame:
    """List uncatalogued deliveries and the number of days each has been waiting."""
    tables = Extract(spark, data_dir)
    return supply.unlinked_deliveries(tables.order_lines, tables.copies, rules).select(
        "bid",
        "vendorcode",
        "destination",
        "copycount",
        "statusdate",
        "newest_copy",
        days_between("statusdate", as_of).alias("days_waiting"),
    )


@requires_tables("holds", "copies")
def hold_queue_positions(
    spark: SparkSession, data_dir: str, *, rules: HoldRules = HoldRules()
) -> DataFrame:
    """Return each waiting patron's queue position and the loan cycle that will fill their hold."""
    tables = Extract(spark, data_dir)
    return queues.queue_positions(tables.holds, tables.copies, rules)


@requires_tables("holds", "copies")
def hold_pull_list(
    spark: SparkSession, data_dir: str, *, rules: HoldRules = HoldRules()
) -> DataFrame:
    """List the copies to pull from the shelves, each with its patron and pickup branch."""
    tables = Extract(spark, data_dir)
    return queues.build_pull_list(tables.holds, tables.copies, rules)


@requires_tables("holds", "txlog", "copies", "titles", "patrons")
def hold_alternatives(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 5,
    rules: HoldRules = HoldRules(),
    patron_rules: NoticeRules = NoticeRules(),
) -> DataFrame:
    """Recommend available alternatives to each reserved title, based on co-borrowing."""
    return alternatives.recommend_alternatives(
        Extract(spark, data_dir), places, rules, patron_rules
    )


@requires_tables("holds", "titles", "code_lists")
def approx_hold_wait_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RUN_TIME,
    rules: HoldRules = HoldRules(),
) -> DataFrame:
    """Estimate the p50, p90 and p99 wait in days of active holds, by format."""
    return queues.wait_percentiles(Extract(spark, data_dir), as_of, rules)


@requires_tables("holds")
def approx_most_held_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    one_in: int = 1_000,
    rules: HoldRules = HoldRules(),
) -> DataFrame:
    """Find titles with at least ``1 / one_in`` of all active holds, using approximate counts."""
    return queues.most_held_titles(Extract(spark, data_dir).holds, one_in, rules)


@requires_tables("titles", "holds", "copies", "order_lines", "code_lists")
def purchase_suggestions(
    spark: SparkSession, data_dir: str, *, rules: HoldRules = HoldRules()
) -> DataFrame:
    """Calculate how many more copies each reserved title needs, and what they would cost."""
    return purchasing.purchase_suggestions(Extract(spark, data_dir), rules)


@requires_tables("holds", "copies", "titles")
def allocate_new_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    holds_per_new_copy: int = 20,
    rules: HoldRules = HoldRules(),
) -> DataFrame:
    """Allocate one new copy per ``holds_per_new_copy`` holds, highest hold ratio first."""
    demand = materialize(supply.reserved_titles(Extract(spark, data_dir), rules))
    total_holds = demand.agg(F.sum("holds")).first()[0] or 0
    return purchasing.allocate_copies(demand, total_holds // holds_per_new_copy, rules)

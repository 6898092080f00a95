"""Jobs that report on copies in transit between branches."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfspark.defaults import RUN_TIME
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.reports.staff.lists import export_route_lists
from shelfspark.reports.transit import stuck, trips
from shelfspark.reports.transit.rules import TransitRules
from shelfspark.sinks.tables import publish_table
from shelfspark.sinks.workspace import new_temp_path
from shelfspark.sources.extract import Extract, requires_tables


@requires_tables("copies", "txlog", "holds", "titles", "code_lists")
def long_in_transit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    rules: TransitRules = TransitRules(),
) -> DataFrame:
    """Publish each branch's search list of stuck copies, sorted in shelf order.

    Each run overwrites all lists at once, so a branch with no stuck copies keeps no stale list.
    Spreadsheet exports for staff are written to ``<out_dir>/text``.
    """
    cases = stuck.find_stuck_cases(Extract(spark, data_dir), as_of, rules)
    published_lists = publish_table(
        stuck.build_search_lists(cases, rules),
        out_dir or new_temp_path(spark, "long_in_transit"),
        partition_by=["route"],
        order_by=["locname", "cn", "item"],
    )
    if out_dir:
        export_route_lists(published_lists, f"{out_dir}/text", rules)
    return published_lists


@requires_tables("copies", "txlog", "holds", "titles", "code_lists")
def transit_backlog_by_lane(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RUN_TIME,
    rules: TransitRules = TransitRules(),
) -> DataFrame:
    """Aggregate stuck copies, waiting patrons and value at risk by origin and destination."""
    return stuck.backlog_by_lane(
        stuck.find_stuck_cases(Extract(spark, data_dir), as_of, rules)
    )


@requires_tables("copies", "holds")
def holds_blocked_by_transit(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RUN_TIME,
    rules: TransitRules = TransitRules(),
    hold_rules: HoldRules = HoldRules(),
) -> DataFrame:
    """Find titles with holds whose supply is overstated because copies are stuck in transit."""
    tables = Extract(spark, data_dir)
    return stuck.find_overstated_supply(
        tables.copies, tables.holds, as_of, rules, hold_rules
    )


@requires_tables("txlog")
def transit_trip_times(
    spark: SparkSession, data_dir: str, *, rules: TransitRules = TransitRules()
) -> DataFrame:
    """Report the duration of completed trips per lane, and how many exceeded the transit limit."""
    return trips.trip_times(Extract(spark, data_dir).txlog, rules)


@requires_tables("txlog", "copies")
def stock_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    branches: Sequence[int] = range(1, 15),
    cycles: int = 20,
) -> DataFrame:
    """Project stock per shelving location and branch if copies stayed where they are returned."""
    tables = Extract(spark, data_dir)
    return trips.project_stock_drift(tables.txlog, tables.copies, branches, cycles)

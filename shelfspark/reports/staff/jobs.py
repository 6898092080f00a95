"""Jobs that publish reports for branch staff."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.defaults import RUN_TIME
from shelfspark.reports.holds import shortages
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.reports.staff import lists
from shelfspark.reports.transit import stuck
from shelfspark.reports.transit.rules import TransitRules
from shelfspark.sinks.workspace import materialize, new_temp_path
from shelfspark.sources.extract import Extract, requires_tables
from shelfspark.sources.sheets import read_sheet


@requires_tables("copies", "txlog", "holds", "titles", "order_lines", "code_lists")
def publish_staff_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    transit_rules: TransitRules = TransitRules(),
    hold_rules: HoldRules = HoldRules(),
) -> DataFrame:
    """Publish each route's stuck copies and the high holds as sorted text files with headers.

    Returns every record as read back from the files, which is what staff will see.
    """
    tables = Extract(spark, data_dir)
    output_path = out_dir or new_temp_path(spark, "staff_lists")
    search_lists = stuck.build_search_lists(
        stuck.find_stuck_cases(tables, as_of, transit_rules), transit_rules
    )
    high_holds = shortages.high_holds(tables, hold_rules)
    route_rows, high_hold_rows = (
        read_sheet(spark, export_path, per=[lists.LIST_NAME])
        for export_path in (
            lists.export_route_lists(
                materialize(search_lists), f"{output_path}/routes", transit_rules
            ),
            lists.export_high_holds(
                materialize(high_holds), f"{output_path}/high_holds", as_of
            ),
        )
    )
    cell_columns = (
        F.get("cells", i).alias(f"cell_{i + 1}") for i in range(lists.CELLS_PER_ROW)
    )
    return route_rows.union(high_hold_rows).select(
        lists.LIST_NAME, "row_no", *cell_columns
    )

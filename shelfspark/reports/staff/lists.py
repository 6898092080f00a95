"""Export the transit and high-holds reports as sorted text files with headers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.reports.transit.rules import TransitRules
from shelfspark.sinks.exports import export_csv, export_lists
from shelfspark.sources.literals import create_literal_df

LIST_NAME = "list_name"
HIGH_HOLDS = "high_holds"
CELLS_PER_ROW = 9


def export_route_lists(
    search_lists: DataFrame, output_path: str, rules: TransitRules
) -> str:
    """Overwrite every route's list, sorted in shelf order, and return the path written.

    Rows with an unknown route appear on no branch's list. Their counts per route are written to
    ``<output_path>/unrouted``.
    """
    staffed_branches = {branch for _, branch in rules.desk_branches} - set(
        rules.unstaffed_branches
    )
    routes = [*sorted(staffed_branches), rules.shared_route]
    columns_by_header = {
        "Item": "item",
        "Title": "title",
        "Call Number": "cn",
        "Location": "locname",
        "Transit Date": F.date_format(F.to_date("transit_date"), "MM/dd/yyyy"),
        "Transit From": "transit_from",
        "Transit To": "transit_to",
        "Owning": "owning",
        "On Hold?": "patronid",
    }
    is_routed = F.coalesce(F.col("route").isin(routes), F.lit(False))
    export_csv(
        search_lists.where(~is_routed).groupBy("route").count(),
        f"{output_path}/unrouted",
    )
    rows = search_lists.where(is_routed).withColumnRenamed("route", LIST_NAME)
    list_names = create_literal_df(
        rows.sparkSession, [{LIST_NAME: route} for route in routes]
    )
    return export_lists(
        rows, list_names, columns_by_header, ["locname", "cn"], output_path
    )


def export_high_holds(report: DataFrame, output_path: str, run_date: date) -> str:
    """Add a numbered export, sorted by format and ratio, to the ``run_date`` partition.

    Returns the path written.
    """
    columns_by_header = {
        "BID": "bid",
        "Author": "author",
        "Title": "title",
        "ISBN": "isbn",
        "Format": "format",
        "Holds": "holds",
        "Items": "items",
        "On Order": "on_order",
        "Ratio": F.round("ratio").cast("long"),
    }
    rows = report.withColumn(LIST_NAME, F.lit(HIGH_HOLDS))
    list_names = create_literal_df(rows.sparkSession, [{LIST_NAME: HIGH_HOLDS}])
    partition_path = f"{output_path}/run_date={run_date:%Y-%m-%d}"
    return export_lists(
        rows, list_names, columns_by_header, ["format", "ratio"], partition_path
    )

"""Jobs that match identifiers against the catalogue.

``list_file`` is the path of a single-column text file to read instead of the ``isbn_probes`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.joins import attach
from shelfspark.reports.holds import supply
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.reports.identifiers import duplicates, lookup
from shelfspark.sinks.exports import export_csv
from shelfspark.sinks.workspace import materialize, new_temp_path
from shelfspark.sources.extract import Extract, requires_tables
from shelfspark.sources.sheets import read_identifier_list


@requires_tables("isbn_probes", "title_tags", "titles")
def check_isbns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    list_file: str | None = None,
) -> DataFrame:
    """Label each input identifier with its matching catalogue title.

    Identifiers and labels are also exported to CSV in input order, so they can be pasted back
    into the source list.
    """
    tables = Extract(spark, data_dir)
    matches = lookup.find_first_matches(
        _entries(spark, tables, list_file), _get_identifier_tags(tables)
    )
    label = F.coalesce(F.concat(F.lit("BID "), "bid"), F.lit(""))
    labelled_df = materialize(matches.withColumn("label", label))
    export_df = labelled_df.orderBy("row_no").select("isbn", "label")
    export_csv(export_df, out_dir or new_temp_path(spark, "check_isbns"), header=False)
    return labelled_df


@requires_tables("isbn_probes", "title_tags", "titles")
def isbn_match_counts(
    spark: SparkSession, data_dir: str, *, list_file: str | None = None
) -> DataFrame:
    """Count matching titles per entry to identify ambiguous, truncated and duplicate entries."""
    tables = Extract(spark, data_dir)
    return lookup.count_matches(
        _entries(spark, tables, list_file), _get_identifier_tags(tables)
    )


@requires_tables("isbn_probes", "title_tags", "titles")
def isbn_other_form_matches(
    spark: SparkSession, data_dir: str, *, list_file: str | None = None
) -> DataFrame:
    """Find mistyped ISBNs and ISBN-10/ISBN-13 equivalents that the literal lookup misses."""
    tables = Extract(spark, data_dir)
    return lookup.match_alternate_isbns(
        _entries(spark, tables, list_file), _get_identifier_tags(tables)
    )


@requires_tables(
    "isbn_probes", "title_tags", "titles", "copies", "holds", "order_lines"
)
def isbn_list_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    list_file: str | None = None,
    rules: HoldRules = HoldRules(),
) -> DataFrame:
    """Return holds, holdable copies and copies on order for each title matching a purchase list."""
    tables = Extract(spark, data_dir)
    matches = lookup.find_first_matches(
        _entries(spark, tables, list_file), _get_identifier_tags(tables)
    )
    holdings = (
        tables.titles.select("bid")
        .join(supply.holds_per_title(tables.holds, rules), "bid", "left")
        .join(supply.holdable_per_title(tables.copies, rules), "bid", "left")
        .join(supply.on_order_per_title(tables.order_lines, rules), "bid", "left")
        .fillna(0, ["holds", "items", "on_order"])
    )
    return attach(matches, holdings, "bid").select(
        *matches.columns, "holds", "items", "on_order"
    )


@requires_tables("title_tags", "titles")
def title_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each title's normalized identifiers, so vendors can flag what the library owns."""
    return duplicates.title_identifiers(_get_identifier_tags(Extract(spark, data_dir)))


@requires_tables("title_tags", "titles", "holds")
def duplicate_title_groups(
    spark: SparkSession, data_dir: str, *, rules: HoldRules = HoldRules()
) -> DataFrame:
    """Group duplicate records by shared identifiers, since duplicates split a title's holds."""
    tables = Extract(spark, data_dir)
    return duplicates.find_duplicate_groups(
        _get_identifier_tags(tables), supply.holds_per_title(tables.holds, rules)
    )


def _entries(spark: SparkSession, tables: Extract, list_file: str | None) -> DataFrame:
    raw_entries = (
        read_identifier_list(spark, list_file) if list_file else tables.isbn_probes
    )
    return lookup.clean_entries(raw_entries)


def _get_identifier_tags(tables: Extract) -> DataFrame:
    return lookup.identifier_tags(tables.title_tags, tables.titles)

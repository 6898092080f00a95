"""Enrich copies with title details, code names and last checkout time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.cells import join_cells
from shelfspark.functions.text import nullify_empty_strings, all_non_empty
from shelfspark.operators.joins import join_code_lookup
from shelfspark.operators.salting import SaltedJoin
from shelfspark.reports.circulation.events import CHECKOUT, is_transaction_type
from shelfspark.sinks.tables import KeyedTable
from shelfspark.sources.extract import Extract

MIN_PUBLICATION_YEAR = 1000


def filter_catalogue_titles(titles: DataFrame) -> DataFrame:
    """Filter titles to standard bibliographic records that the library owns."""
    return titles.where((F.col("bibtype") == 0) & (F.col("acqtype") == 0))


def parse_publishing_year() -> Column:
    """Parse ``publishingdate`` as an integer, or return null unless it is exactly four digits."""
    raw_date = F.col("publishingdate")
    return F.when(raw_date.rlike(r"^[0-9]{4}\z"), raw_date.try_cast("int"))


def publication_year() -> Column:
    """Return the parsed publication year, or null for invalid years such as ``0000``."""
    return F.when(
        parse_publishing_year() >= MIN_PUBLICATION_YEAR, parse_publishing_year()
    )


def year_start(year: Column) -> Column:
    """Return 1 January of the given year."""
    return F.make_date(year, F.lit(1), F.lit(1))


def extract_checkouts(txlog: DataFrame) -> DataFrame:
    """Return the ``item`` and timestamp (as ``last_circ``) of each checkout in the log."""
    checkouts = txlog.where(is_transaction_type(CHECKOUT) & all_non_empty("item"))
    return checkouts.select("item", F.col("systemtimestamp").alias("last_circ"))


def last_checkout_table(spark: SparkSession, stream_dir: str) -> KeyedTable:
    """Return the table of latest checkouts per copy, maintained by the stream in ``stream_dir``."""
    schema = "item string, last_circ timestamp_ntz, branch int"
    return KeyedTable(spark, f"{stream_dir}/last_checkouts", schema, key=["item"])


def with_last_circ(copies: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Add ``last_circ``: the copy's latest checkout time, falling back to its status date."""
    latest_checkouts = checkouts.groupBy("item").agg(
        F.max("last_circ").alias("last_circ")
    )
    joined = copies.join(latest_checkouts, "item", "left")
    return joined.withColumn("last_circ", F.coalesce("last_circ", "statusdate"))


def build_copy_details(tables: Extract, checkouts: DataFrame) -> DataFrame:
    """Return copies of catalogue titles, enriched with ``last_circ``, title columns and code names.

    Copies whose status, branch, location or media code is missing from the code lists are dropped.
    """
    code_lists = tables.code_lists
    title_join = SaltedJoin.between(tables.copies, tables.titles, "bid")
    details = with_last_circ(tables.copies, checkouts)
    details = title_join.attach(details, filter_catalogue_titles(tables.titles))
    details = join_code_lookup(
        details, code_lists, "status", "status", status_name="name"
    )
    details = join_code_lookup(
        details, code_lists, "branch", "branch", branch_name="abbrev"
    )
    details = join_code_lookup(
        details, code_lists, "location", "location", location_name="name"
    )
    return join_code_lookup(details, code_lists, "media", "media", media_name="abbrev")


def format_report(details: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the staff report columns from the output of ``build_copy_details``.

    Codes are replaced with their names, and a missing ISBN falls back to the UPC.
    """
    return nullify_empty_strings(details).select(
        "bid",
        "item",
        "author",
        "title",
        "publishingdate",
        "cn",
        F.col("status_name").alias("status"),
        "price",
        F.col("branch_name").alias("branch"),
        F.col("location_name").alias("location"),
        F.col("media_name").alias("media"),
        "circhistory",
        "cumulativehistory",
        "last_circ",
        F.coalesce("isbn", "upc").alias("isbn"),
        "creationdate",
        "editdate",
        "statusdate",
        "inhousecirc",
        *extra_columns,
    )


def with_report_columns(details: DataFrame) -> DataFrame:
    """Add each copy's ``format_report`` row as a struct (``shown``) and as text (``record``)."""
    report = format_report(details.withColumn("_copy", F.struct("*")), "_copy")
    report_columns = report.drop("_copy").columns
    report_struct = F.struct(*report_columns).alias("shown")
    record = join_cells(report_columns).alias("record")
    return report.select("_copy.*", report_struct, record)

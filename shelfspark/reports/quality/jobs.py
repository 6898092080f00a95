"""Jobs that audit the input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.reports.quality import arrivals, links, statuses
from shelfspark.sinks.tables import publish_table
from shelfspark.sinks.workspace import materialize, new_temp_path
from shelfspark.sources.extract import Extract, requires_tables


@requires_tables(
    "copies",
    "titles",
    "txlog",
    "holds",
    "order_lines",
    "notices",
    "patrons",
    "title_tags",
    "code_lists",
)
def orphan_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the orphan rows that reports drop because of a missing title, copy, patron or code.

    Also publishes the unmatched key values with their row counts so they can be repaired.
    """
    findings = materialize(links.check_referential_integrity(Extract(spark, data_dir)))
    publish_table(
        links.missing_values(findings),
        out_dir or new_temp_path(spark, "missing_values"),
    )
    return links.summary(findings)


@requires_tables("copies", "txlog")
def copy_status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the copies whose status contradicts their latest checkout or scan."""
    tables = Extract(spark, data_dir)
    return statuses.find_status_mismatches(tables.copies, tables.txlog)


@requires_tables("txlog")
def log_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log ingestion delays per branch, to help choose the streaming grace period."""
    return arrivals.delay_profile(Extract(spark, data_dir).txlog)

"""Jobs that prepare, print and follow up on patron letters."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.defaults import RUN_TIME
from shelfspark.functions.text import nullify_empty_strings, all_non_empty
from shelfspark.operators.joins import attach
from shelfspark.operators.ordering import sort_balanced
from shelfspark.reports.notices import follow_up, letters, pending, wording
from shelfspark.reports.notices.letters import LETTER_KEY, LINE_ORDER
from shelfspark.reports.notices.rules import NoticeRules, Stationery
from shelfspark.sinks.exports import export_text
from shelfspark.sinks.tables import rebalance_by, publish_table
from shelfspark.sinks.workspace import materialize, new_temp_path
from shelfspark.sources.extract import Extract, requires_tables


@requires_tables("notices", "patrons", "copies", "titles", "code_lists")
def pending_notices(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RUN_TIME,
    rules: NoticeRules = NoticeRules(),
) -> DataFrame:
    """Return the unprinted notices since the last working day, ordered by type and patron."""
    tables = Extract(spark, data_dir)
    recent = pending.filter_since_last_working_day(
        pending.filter_unprinted(tables.notices, rules), as_of
    )
    enriched = pending.with_details(recent, tables, rules).select(
        *pending.PENDING_COLUMNS
    )
    return sort_balanced(
        enriched, F.asc_nulls_last("noticetype"), "patronid", "noticedate", "item"
    )


@requires_tables("notices", "patrons", "copies", "titles", "code_lists")
def notice_letters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    rules: NoticeRules = NoticeRules(),
    stationery: Stationery = Stationery(),
) -> DataFrame:
    """Write the day's print batch, with a page break after each letter, and return the letters."""
    blocks = _render_todays_blocks(Extract(spark, data_dir), as_of, rules, stationery)
    output_path = out_dir or new_temp_path(spark, "notice_letters")
    export_text(
        letters.build_print_batch(blocks), f"{output_path}/run_date={as_of:%Y-%m-%d}"
    )
    return letters.assemble_letters(blocks)


@requires_tables("notices", "patrons", "copies", "titles", "code_lists")
def notice_print_document(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    page_width: int = 90,
    page_lines: int = 58,
    rules: NoticeRules = NoticeRules(),
    stationery: Stationery = Stationery(),
) -> DataFrame:
    """Write the day's letters as one paginated document and return its pages.

    The document is a directory of text part files, to be read in filename order.
    """
    blocks = _render_todays_blocks(Extract(spark, data_dir), as_of, rules, stationery)
    pages = materialize(letters.pages(blocks, page_width, page_lines))
    output_path = out_dir or new_temp_path(spark, "notice_document")
    export_text(
        letters.build_print_document(pages), f"{output_path}/run_date={as_of:%Y-%m-%d}"
    )
    return pages


@requires_tables("notices", "patrons")
def notice_backlog_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: NoticeRules = NoticeRules(),
) -> DataFrame:
    """Backfill the batch for each working day missed in an outage. A rerun overwrites the output."""
    tables = Extract(spark, data_dir)
    return publish_table(
        rebalance_by(
            pending.backlog_batches(tables.notices, tables.patrons, rules), "run_date"
        ),
        out_dir or new_temp_path(spark, "notice_backlog"),
        partition_by=["run_date"],
    )


@requires_tables("notices")
def letter_boundaries(
    spark: SparkSession, data_dir: str, *, rules: NoticeRules = NoticeRules()
) -> DataFrame:
    """Build a flat mail-merge feed of unsent letters with line numbers and first/last-line flags."""
    unsent = pending.filter_unsent_letter_notices(
        Extract(spark, data_dir).notices, rules
    )
    lines = unsent.where(all_non_empty("patronid")).select(*LETTER_KEY, *LINE_ORDER)
    return letters.with_line_numbers(lines).select(
        *LETTER_KEY, "line_no", *LINE_ORDER, "opens", "closes"
    )


@requires_tables("notices", "patrons", "code_lists")
def address_blocks(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: NoticeRules = NoticeRules(),
    stationery: Stationery = Stationery(),
) -> DataFrame:
    """Render sender, contact, recipient and salutation per patron and branch with unsent notices."""
    tables = Extract(spark, data_dir)
    unsent = pending.filter_unsent_letter_notices(tables.notices, rules).where(
        all_non_empty("patronid")
    )
    patron_branches = attach(
        unsent.select("patronid", "noticebranch").distinct(), tables.patrons, "patronid"
    )
    return nullify_empty_strings(
        pending.with_sender(patron_branches, tables.code_lists)
    ).select(
        "patronid",
        "noticebranch",
        wording.sender(stationery).alias("sender"),
        wording.contact(stationery).alias("contact"),
        wording.recipient().alias("recipient"),
        wording.salutation().alias("salutation"),
    )


@requires_tables("notices", "copies", "titles", "code_lists")
def notice_item_lines(
    spark: SparkSession, data_dir: str, *, rules: NoticeRules = NoticeRules()
) -> DataFrame:
    """Render each unsent notice's title, call number, date and cost as they appear in the letter."""
    tables = Extract(spark, data_dir)
    unsent = pending.with_title(
        pending.filter_unsent_letter_notices(tables.notices, rules), tables
    )
    enriched = nullify_empty_strings(
        pending.with_sender(unsent, tables.code_lists, "left")
    )
    item_columns = (
        column.alias(name) for name, column in wording.item_fields().items()
    )
    return enriched.select(*LETTER_KEY, "item", *item_columns)


@requires_tables("notices", "patrons", "copies", "titles", "code_lists")
def unmailable_notices(
    spark: SparkSession, data_dir: str, *, rules: NoticeRules = NoticeRules()
) -> DataFrame:
    """List unsent notices that the letter run would drop or that are undeliverable, with the reason."""
    return pending.find_unmailable_notices(Extract(spark, data_dir), rules)


@requires_tables("notices", "txlog")
def stale_notices(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RUN_TIME,
    rules: NoticeRules = NoticeRules(),
) -> DataFrame:
    """Find the overdue notices and bills to suppress because the copy has been returned."""
    tables = Extract(spark, data_dir)
    return follow_up.find_obsolete_notices(tables.notices, tables.txlog, as_of, rules)


@requires_tables("notices", "patrons")
def collection_agency_accounts(
    spark: SparkSession, data_dir: str, *, rules: NoticeRules = NoticeRules()
) -> DataFrame:
    """Find the patrons whose bills reach the referral threshold, with the referral date."""
    tables = Extract(spark, data_dir)
    return follow_up.accounts_to_refer(tables.notices, tables.patrons, rules)


@requires_tables("notices")
def notice_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure by month and delivery type how often an overdue notice is followed by a bill."""
    return follow_up.compute_escalation_rates(Extract(spark, data_dir).notices)


def _render_todays_blocks(
    tables: Extract, as_of: datetime, rules: NoticeRules, stationery: Stationery
) -> DataFrame:
    unsent = pending.filter_unsent_letter_notices(tables.notices, rules)
    recent = pending.filter_since_last_working_day(unsent, as_of)
    notices = materialize(pending.with_details(recent, tables, rules))
    return materialize(letters.render_blocks(notices, stationery.under(rules)))

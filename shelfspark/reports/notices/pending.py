"""Select the notices to print and enrich them with the data their letters need."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.amounts import cents_to_dollars, sum_amounts
from shelfspark.functions.conditions import first_match, all_not_null
from shelfspark.functions.dates import next_business_day, within
from shelfspark.functions.text import (
    nullify_empty_strings,
    all_non_empty,
    null_if_empty,
)
from shelfspark.operators.joins import attach, join_code_lookup
from shelfspark.reports.notices.rules import LETTER_TYPES, NoticeRules
from shelfspark.sources.extract import Extract

POSTAL_COLUMNS = ("street1", "city1", "zip1")
NOTICE_CODE_KINDS = {
    "media": "media",
    "location": "location",
    "holdingbranch": "branch",
    "noticebranch": "branch",
}
ADDRESS_FIELDS = ("name", "address1", "city", "zipcode")
HOLDING_FIELDS = {f"holding_{field}": field for field in ADDRESS_FIELDS}
SENDER_FIELDS = {f"sender_{field}": field for field in (*ADDRESS_FIELDS, "phone")}
PENDING_COLUMNS = (
    "item",
    "patronid",
    "firstname",
    "middlename",
    "lastname",
    "suffixname",
    "street1",
    "city1",
    "state1",
    "zip1",
    "transdate",
    "dueornotneededafterdate",
    "lastactiondate",
    "returndate",
    *HOLDING_FIELDS,
    "medname",
    "locname",
    "amountdebited",
    "noticetype",
    "noticeformat",
    "noticedeliverytype",
    "title",
    "author",
    "callnumber",
    "noticedate",
    *SENDER_FIELDS,
)


def filter_unprinted(notices: DataFrame, rules: NoticeRules) -> DataFrame:
    """Return the unprocessed print notices of any type."""
    is_print_delivery = F.col("noticedeliverytype") == rules.print_delivery
    return notices.where(is_print_delivery & (F.col("processed") == rules.unprocessed))


def filter_unsent_letter_notices(notices: DataFrame, rules: NoticeRules) -> DataFrame:
    """Return the unprinted notices whose type is in ``LETTER_TYPES``."""
    return filter_unprinted(notices, rules).where(
        F.col("noticetype").isin(*LETTER_TYPES)
    )


def filter_since_last_working_day(notices: DataFrame, as_of: datetime) -> DataFrame:
    """Return the notices since the previous run, looking back three days on Mondays, otherwise one."""
    is_monday = as_of.weekday() == 0
    return notices.where(
        within("noticedate", start=as_of - timedelta(days=3 if is_monday else 1))
    )


def filter_letter_recipients(patrons: DataFrame, rules: NoticeRules) -> DataFrame:
    """Return the patrons whose borrower type is eligible for letters."""
    is_exempt = F.col("bty").isin(*rules.exempt_borrower_types)
    return patrons.where(all_non_empty("patronid") & all_not_null("bty") & ~is_exempt)


def with_title(notices: DataFrame, tables: Extract) -> DataFrame:
    """Add ``title``, ``author`` and ``callnumber``, dropping notices with no matching copy or title."""
    copies = tables.copies.where(all_non_empty("item")).select("item", "bid")
    titles = tables.titles.select("bid", "title", "author", "callnumber")
    return attach(attach(notices, copies, "item"), titles, "bid")


def with_sender(
    notices: DataFrame, code_lists: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``sender_`` columns of the notice branch."""
    return join_code_lookup(
        notices, code_lists, "branch", "noticebranch", how, **SENDER_FIELDS
    )


def with_details(notices: DataFrame, tables: Extract, rules: NoticeRules) -> DataFrame:
    """Join patron, title, media, location and both branches, dropping notices missing any of them."""
    enriched = attach(
        with_title(notices, tables),
        filter_letter_recipients(tables.patrons, rules),
        "patronid",
    )
    enriched = join_code_lookup(
        enriched, tables.code_lists, "media", "media", medname="name"
    )
    enriched = join_code_lookup(
        enriched, tables.code_lists, "location", "location", locname="name"
    )
    enriched = join_code_lookup(
        enriched, tables.code_lists, "branch", "holdingbranch", **HOLDING_FIELDS
    )
    return nullify_empty_strings(with_sender(enriched, tables.code_lists))


def find_unmailable_notices(tables: Extract, rules: NoticeRules) -> DataFrame:
    """Return unsent letter notices that cannot be mailed, with the first failed check as ``reason``.

    Exempt borrower types are excluded, since they are not meant to receive letters.
    """

    def with_match_flag(df: DataFrame, flag: str, *columns: str) -> DataFrame:
        return df.select(*columns, F.lit(True).alias(flag))

    patrons = tables.patrons.where(all_non_empty("patronid"))
    copies = tables.copies.where(all_non_empty("item"))
    notices = filter_unsent_letter_notices(tables.notices, rules)
    notices = attach(
        notices,
        with_match_flag(patrons, "patron", "patronid", "bty", *POSTAL_COLUMNS),
        "patronid",
        "left",
    )
    notices = attach(
        notices, with_match_flag(copies, "copy", "item", "bid"), "item", "left"
    )
    notices = attach(
        notices, with_match_flag(tables.titles, "title", "bid"), "bid", "left"
    )
    for column, kind in NOTICE_CODE_KINDS.items():
        lookup_fields = {f"{column}_code": "code"}
        notices = join_code_lookup(
            notices, tables.code_lists, kind, column, "left", **lookup_fields
        )

    reason = first_match(
        [
            *(
                (F.isnull(flag), f"unknown {flag}")
                for flag in ("patron", "copy", "title")
            ),
            *(
                (F.isnull(f"{column}_code"), f"unknown {column}")
                for column in NOTICE_CODE_KINDS
            ),
            (F.isnull("bty"), "no borrower type"),
            *(
                (F.isnull(null_if_empty(column)), f"no {column}")
                for column in POSTAL_COLUMNS
            ),
        ]
    )
    return (
        notices.where(
            F.isnull("bty") | ~F.col("bty").isin(*rules.exempt_borrower_types)
        )
        .select("noticetype", "patronid", "item", "noticedate", reason.alias("reason"))
        .where(all_not_null("reason"))
    )


def backlog_batches(
    notices: DataFrame, patrons: DataFrame, rules: NoticeRules
) -> DataFrame:
    """Return the item count and amount of each unsent letter, by its scheduled ``run_date``."""
    letters = (
        filter_unsent_letter_notices(notices, rules)
        .where(all_not_null("noticedate"))
        .groupBy(
            next_business_day("noticedate").alias("run_date"), "noticetype", "patronid"
        )
        .agg(
            F.count("*").alias("item_count"),
            sum_amounts(cents_to_dollars("amountdebited")).alias("amount"),
        )
    )
    recipient_ids = filter_letter_recipients(patrons, rules).select("patronid")
    return attach(letters, recipient_ids, "patronid", "left_semi").select(
        letters.columns
    )

"""Follow-up reports on overdue notices and bills: obsolete notices, referrals and escalation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.amounts import MONEY, cents_to_dollars
from shelfspark.functions.conditions import all_not_null
from shelfspark.functions.dates import days_between, month_start, within
from shelfspark.functions.text import all_non_empty, null_if_empty
from shelfspark.operators.joins import attach
from shelfspark.operators.timeline import asof_join_forward
from shelfspark.reports.circulation.events import SCAN_TYPES, is_transaction_type
from shelfspark.reports.notices.pending import (
    filter_letter_recipients,
    filter_unprinted,
)
from shelfspark.reports.notices.rules import BILL, OVERDUE, NoticeRules
from shelfspark.sinks.workspace import materialize

LOAN_KEY = ["item", "patronid", "transdate"]


def find_obsolete_notices(
    notices: DataFrame, txlog: DataFrame, as_of: datetime, rules: NoticeRules
) -> DataFrame:
    """Return unsent overdue notices and bills whose copy has been scanned since the loan began."""
    unsent = materialize(
        filter_unprinted(notices, rules)
        .where(F.col("noticetype").isin(OVERDUE, BILL))
        .where(all_non_empty("item", "patronid") & all_not_null("transdate"))
        .groupBy("item", "patronid", "noticetype", "transdate")
        .agg(F.count("*").alias("notice_rows"))
    )
    scans = txlog.where(
        is_transaction_type(*SCAN_TYPES) & within("systemtimestamp", end=as_of)
    ).select("item", F.col("systemtimestamp").alias("returned_at"))
    return (
        asof_join_forward(unsent, scans, ["item"], "transdate", "returned_at")
        .where(all_not_null("returned_at"))
        .select(
            "item", "patronid", "noticetype", "transdate", "returned_at", "notice_rows"
        )
    )


def accounts_to_refer(
    notices: DataFrame, patrons: DataFrame, rules: NoticeRules
) -> DataFrame:
    """Return patrons whose bills reach the referral threshold, using their latest bill per copy."""
    latest_bills = (
        notices.where((F.col("noticetype") == BILL) & all_non_empty("item"))
        .where(all_not_null("noticedate", "amountdebited"))
        .groupBy("patronid", "item")
        .agg(F.max(F.struct("noticedate", "amountdebited")).alias("latest"))
    )
    accounts = latest_bills.groupBy("patronid").agg(
        F.count("*").alias("billed_items"),
        F.sum("latest.amountdebited").alias("cents"),
        F.max("latest.noticedate").alias("last_billed"),
    )
    return (
        accounts.where(F.col("cents") >= rules.referral_cents)
        .join(filter_letter_recipients(patrons, rules), "patronid", "left_semi")
        .select(
            "patronid",
            "billed_items",
            cents_to_dollars("cents").cast(MONEY).alias("balance"),
            F.date_add(F.to_date("last_billed"), rules.referral_days).alias("refer_on"),
        )
    )


def compute_escalation_rates(notices: DataFrame) -> DataFrame:
    """Compute the share of loans later billed, by month and delivery type of the first overdue notice."""
    valid_notices = notices.where(
        all_non_empty("item", "patronid") & all_not_null("transdate", "noticedate")
    )
    delivery = F.coalesce(null_if_empty("noticedeliverytype"), F.lit("unknown")).alias(
        "delivery"
    )
    first_overdue_notices = (
        valid_notices.where(F.col("noticetype") == OVERDUE)
        .groupBy(*LOAN_KEY)
        .agg(F.min(F.struct("noticedate", delivery)).alias("warning"))
    )
    first_bills = (
        attach(
            valid_notices.where(F.col("noticetype") == BILL),
            first_overdue_notices,
            LOAN_KEY,
        )
        .where(F.col("noticedate") > F.col("warning.noticedate"))
        .groupBy(*LOAN_KEY)
        .agg(F.min("noticedate").alias("billed_at"))
    )
    return (
        first_overdue_notices.join(first_bills, LOAN_KEY, "left")
        .groupBy(month_start("warning.noticedate").alias("month"), "warning.delivery")
        .agg(
            F.count("*").alias("loans"),
            F.count("billed_at").alias("billed"),
            (F.count("billed_at") / F.count("*")).alias("billed_share"),
            F.avg(days_between("warning.noticedate", "billed_at")).alias("mean_days"),
        )
    )

"""Predict each new loan's probability of needing an overdue notice."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.amounts import coalesce_zero
from shelfspark.functions.dates import within
from shelfspark.functions.text import all_non_empty
from shelfspark.models.logistic import fit_logistic_regression
from shelfspark.operators.joins import attach
from shelfspark.reports.circulation.events import (
    CHECKOUT,
    filter_by_period,
    is_transaction_type,
)
from shelfspark.reports.notices.rules import BILL, OVERDUE, REMINDER
from shelfspark.sinks.workspace import materialize
from shelfspark.sources.extract import Extract, requires_tables

LOAN_KEY = ["item", "patronid", "out_at"]
FEATURES = ("patron_odds", "type_odds", "media_odds")
# Smoothing strength: a group's observed rate outweighs the prior beyond this many loans.
PATRON_PRIOR_LOANS = 10
GROUP_PRIOR_LOANS = 200
UNKNOWN_CODE = -1


@requires_tables("txlog", "notices", "patrons", "copies")
def predict_overdue_loans(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2018, 9, 1),
    until: date = date(2018, 11, 1),
    days_to_notice: int = 28,
) -> DataFrame:
    """Score the loans from ``cutoff`` up to ``until``, so that reminders can be targeted.

    The model combines the historical overdue rates of the patron, the borrower type and the media
    type. It trains only on notices sent before the cutoff, and on loans that were at least
    ``days_to_notice`` days old by then, since newer loans could not have had a notice yet.
    """
    loans_df = materialize(_loans(Extract(spark, data_dir), until))
    was_late = F.when(within("noticed_at", end=cutoff), 1).otherwise(0)
    history_df = (
        loans_df.where(within("out_at", end=cutoff - timedelta(days=days_to_notice)))
        .groupBy("patronid", "bty", "media", was_late.alias("was_late"))
        .agg(F.count("*").alias("loans"), F.sum(was_late).alias("late"))
    )
    code_counts_df = materialize(_record(history_df, "bty", "media"))
    counts_by_key = {
        "patronid": _record(history_df, "patronid"),
        "bty": _record(code_counts_df, "bty"),
        "media": _record(code_counts_df, "media"),
    }
    total_loans, total_late = _record(code_counts_df).fillna(0).first()
    overall_rate = (total_late + 1) / (total_loans + 2)

    train_df = _with_log_odds_features(
        history_df, counts_by_key, overall_rate, own_outcome="was_late"
    )
    score = fit_logistic_regression(train_df, FEATURES, "was_late", weight="loans")
    scoring_df = _with_log_odds_features(
        loans_df.where(within("out_at", start=cutoff)), counts_by_key, overall_rate
    )
    return scoring_df.select(*LOAN_KEY, "overdue", score.alias("score"))


def _loans(tables: Extract, until: date) -> DataFrame:
    """Return deduplicated loans with borrower type, media type and first notice time, if any."""
    loans_df = (
        filter_by_period(tables.txlog, end=until)
        .where(is_transaction_type(CHECKOUT) & all_non_empty("item", "patronid"))
        .select("item", "patronid", F.col("systemtimestamp").alias("out_at"))
        .distinct()
    )
    first_notices_df = (
        tables.notices.where(F.col("noticetype").isin(REMINDER, OVERDUE, BILL))
        .groupBy("item", "patronid", F.col("transdate").alias("out_at"))
        .agg(F.min("noticedate").alias("noticed_at"), F.lit(True).alias("overdue"))
    )
    loans_df = loans_df.join(first_notices_df, LOAN_KEY, "left")
    loans_df = attach(
        loans_df, tables.patrons.select("patronid", "bty"), "patronid", "left"
    )
    loans_df = attach(loans_df, tables.copies.select("item", "media"), "item", "left")
    return loans_df.fillna(
        {"overdue": False, "bty": UNKNOWN_CODE, "media": UNKNOWN_CODE}
    )


def _record(loans_df: DataFrame, *keys: str) -> DataFrame:
    return loans_df.groupBy(*keys).agg(
        F.sum("loans").alias("loans"), F.sum("late").alias("late")
    )


def _with_log_odds_features(
    loans_df: DataFrame,
    counts_by_key: dict[str, DataFrame],
    overall_rate: float,
    own_outcome: str | None = None,
) -> DataFrame:
    """Add the ``FEATURES``: the log odds of the smoothed overdue rates of a loan's groups.

    For loans already counted in ``counts_by_key``, pass their label column as ``own_outcome``.
    Each loan is then excluded from its own rates (leave-one-out) to prevent target leakage.
    """
    own_loans, own_late = (1, F.col(own_outcome)) if own_outcome else (0, 0)
    for key, counts_df in counts_by_key.items():
        loans_df = attach(
            loans_df, counts_df.toDF(key, f"{key}_loans", f"{key}_late"), key, "left"
        )

    def smoothed_rate(key: str, prior: Column | float, prior_loans: int) -> Column:
        smoothed_late = coalesce_zero(f"{key}_late") - own_late + prior * prior_loans
        return smoothed_late / (coalesce_zero(f"{key}_loans") - own_loans + prior_loans)

    type_rate = smoothed_rate("bty", overall_rate, GROUP_PRIOR_LOANS)
    rates = {
        "patron_odds": smoothed_rate("patronid", type_rate, PATRON_PRIOR_LOANS),
        "type_odds": type_rate,
        "media_odds": smoothed_rate("media", overall_rate, GROUP_PRIOR_LOANS),
    }
    return loans_df.withColumns(
        {name: F.log(rate / (1 - rate)) for name, rate in rates.items()}
    )

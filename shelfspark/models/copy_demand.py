"""Predict each copy's probability of being borrowed in the next period."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import days_between, to_timestamp_ntz, within
from shelfspark.models.logistic import fit_logistic_regression
from shelfspark.operators.joins import attach
from shelfspark.reports.circulation.events import (
    CHECKOUT,
    filter_by_period,
    is_transaction_type,
)
from shelfspark.sinks.workspace import materialize
from shelfspark.sources.extract import Extract, requires_tables

FEATURES = ("log_rate", "log_recent", "unused", "idleness", "log_age", "log_title_use")


@requires_tables("copies", "titles", "txlog")
def predict_copy_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2018, 10, 1),
    days: int = 92,
) -> DataFrame:
    """Score each copy owned at ``cutoff`` with its probability of a loan within ``days``.

    The lowest scores identify withdrawal candidates better than a fixed idle threshold does. The
    model trains on a snapshot from ``days`` earlier, whose labels are known at the cutoff. A
    copy's status and counters reflect its current state, so they are excluded to avoid leakage.
    """
    tables = Extract(spark, data_dir)
    horizon = timedelta(days=days)
    cutoffs = {"earlier": cutoff - horizon, "current": cutoff}
    usage_df = (
        filter_by_period(
            tables.txlog.where(is_transaction_type(CHECKOUT)), end=cutoff + horizon
        )
        .select("item", "systemtimestamp")
        .distinct()
        .groupBy("item")
        .agg(
            F.min("systemtimestamp").alias("first_loan"),
            *(
                _aggregate_usage(as_of, horizon).alias(name)
                for name, as_of in cutoffs.items()
            ),
        )
    )
    static_attributes_df = tables.copies.select("item", "bid", "creationdate")
    copies_df = materialize(static_attributes_df.join(usage_df, "item", "left"))
    (log_start,) = copies_df.agg(
        F.least(F.min("first_loan"), to_timestamp_ntz(cutoff))
    ).first()
    train_df, scoring_df = (
        _build_examples(copies_df.select("*", f"{name}.*"), as_of, horizon, log_start)
        for name, as_of in cutoffs.items()
    )
    score = fit_logistic_regression(train_df, FEATURES, "borrowed")
    return scoring_df.select("item", "borrowed", score.alias("score"))


def _aggregate_usage(cutoff: date, horizon: timedelta) -> Column:
    """Aggregate a copy's loan history as of ``cutoff`` and its label for the next ``horizon``."""
    loan_time = F.col("systemtimestamp")
    is_before_cutoff = within(loan_time, end=cutoff)
    return F.struct(
        F.count_if(is_before_cutoff).alias("loans"),
        F.count_if(within(loan_time, cutoff - horizon, cutoff)).alias("recent"),
        F.max(F.when(is_before_cutoff, loan_time)).alias("last_loan"),
        F.bool_or(within(loan_time, cutoff, cutoff + horizon)).alias("borrowed"),
    )


def _build_examples(
    copies_df: DataFrame, cutoff: date, horizon: timedelta, log_start: date
) -> DataFrame:
    """Return the copies owned at ``cutoff`` with the ``FEATURES`` columns added."""
    no_loan_defaults = {"loans": 0, "recent": 0, "borrowed": False}
    copies_df = copies_df.where(within("creationdate", end=cutoff)).fillna(
        no_loan_defaults
    )
    title_usage_df = copies_df.groupBy("bid").agg(
        (F.sum("recent") / F.count("*")).alias("title_use")
    )

    periods_observed = days_between(
        F.greatest("creationdate", to_timestamp_ntz(log_start)), cutoff
    )
    periods_observed = F.greatest(periods_observed, F.lit(0)) / horizon.days
    periods_idle = (
        days_between(F.greatest("last_loan", "creationdate"), cutoff) / horizon.days
    )
    return attach(copies_df, title_usage_df, "bid", "left").withColumns(
        {
            "log_rate": F.log((F.col("loans") + 0.5) / (periods_observed + 0.5)),
            "log_recent": F.log1p("recent"),
            "unused": (F.col("loans") == 0).cast("double"),
            "idleness": F.least(periods_idle, F.lit(2)),
            "log_age": F.log1p(days_between("creationdate", cutoff) / horizon.days),
            "log_title_use": F.log1p(F.coalesce("title_use", "recent")),
        }
    )

"""Transaction types, predicates and filters for the circulation log."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import all_not_null
from shelfspark.functions.dates import start_of_day, to_timestamp_ntz, within
from shelfspark.functions.days import DaySet
from shelfspark.functions.text import all_non_empty
from shelfspark.sources.schemas import LOG_DATE_COLUMN

# Transaction types. Scans: DC (checked in), DN (scanned while not on loan), DS (sent to a branch).
CHECKOUT = "CH"
DISPATCH = "DS"
SCAN_TYPES = ("DC", "DN", DISPATCH)


@dataclass(frozen=True)
class TrafficRules:
    """Rules for which circulation desks count towards branch traffic."""

    # Outposts, head office, the web desk and system-generated transactions.
    unstaffed_branches: tuple[int, ...] = (2, 11, 13, 14, 42)


def is_transaction_type(*types: str) -> Column:
    """True for log rows with any of the given transaction types."""
    return F.col("transactiontype").isin(*types)


def is_desk_checkout(rules: TrafficRules) -> Column:
    """True for a timestamped checkout at a staffed branch."""
    is_staffed = ~F.col("envbranch").isin(*rules.unstaffed_branches)
    return (
        is_transaction_type(CHECKOUT)
        & all_not_null("systemtimestamp", "envbranch")
        & is_staffed
    )


def is_movement() -> Column:
    """True for a timestamped checkout or scan of a copy, meaning it was physically handled."""
    return (
        is_transaction_type(CHECKOUT, *SCAN_TYPES)
        & all_non_empty("item")
        & all_not_null("systemtimestamp")
    )


def filter_by_period(
    txlog_df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the log rows from ``start`` (inclusive) to ``end`` (exclusive).

    Spark does not skip Parquet row groups on ``TIMESTAMP_NTZ`` predicates, so this reduces I/O only
    if the log is partitioned by day. For other layouts, see ``Extract.log_files_of``.
    """
    filtered_df = txlog_df.where(within("systemtimestamp", start, end))
    if LOG_DATE_COLUMN not in txlog_df.columns:
        return filtered_df
    return filtered_df.where(
        within(to_timestamp_ntz(LOG_DATE_COLUMN), start and start_of_day(start), end)
    )


def filter_by_days(txlog_df: DataFrame, days: DaySet) -> DataFrame:
    """Return the log rows for ``days``, with partition pruning if the log is partitioned by day."""
    filtered_df = txlog_df.where(days.covers("systemtimestamp"))
    return (
        filtered_df.where(days.covers(to_timestamp_ntz(LOG_DATE_COLUMN)))
        if LOG_DATE_COLUMN in txlog_df.columns
        else filtered_df
    )


def desk_checkouts(txlog_df: DataFrame, rules: TrafficRules) -> DataFrame:
    """Return the checkouts that count as branch traffic."""
    return txlog_df.where(is_desk_checkout(rules))


def filter_movements(txlog_df: DataFrame) -> DataFrame:
    """Return the checkouts and scans that record a copy's location."""
    return txlog_df.where(is_movement())

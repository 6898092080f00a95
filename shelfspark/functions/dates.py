"""Date and time expressions.

All timestamps are local wall-clock times (``timestamp_ntz``). Nothing here depends on the session
time zone, so daylight saving transitions never shift a timestamp or change a duration.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName, all_of, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365

TimestampLike = Column | str | date


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the given day."""
    return datetime.combine(day, time())


def to_timestamp_ntz(value: TimestampLike) -> Column:
    """Convert a date, a datetime or a column of either to a ``timestamp_ntz`` column."""
    column = F.lit(value.isoformat()) if isinstance(value, date) else as_column(value)
    return column.cast("timestamp_ntz")


def within(
    column: ColumnOrName, start: date | None = None, end: date | None = None
) -> Column:
    """Build the predicate ``start <= column < end``. A ``None`` bound leaves that side open."""
    conditions = []
    if start is not None:
        conditions.append(as_column(column) >= to_timestamp_ntz(start))
    if end is not None:
        conditions.append(as_column(column) < to_timestamp_ntz(end))
    return all_of(conditions)


def seconds_between(start: TimestampLike, end: TimestampLike) -> Column:
    """Return elapsed seconds as an exact decimal, negative if ``end`` is before ``start``."""
    return (to_timestamp_ntz(end) - to_timestamp_ntz(start)).cast("decimal(18,6)")


def days_between(start: TimestampLike, end: TimestampLike) -> Column:
    """Return elapsed time in fractional days."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def epoch_micros(timestamp: TimestampLike) -> Column:
    """Return wall-clock microseconds since 1970-01-01."""
    return (seconds_between(date(1970, 1, 1), timestamp) * 1_000_000).cast("long")


def month_start(timestamp: TimestampLike) -> Column:
    """Return the first day of the month."""
    return F.trunc(to_timestamp_ntz(timestamp).cast("date"), "month")


def next_business_day(column: ColumnOrName) -> Column:
    """Return the first weekday (Monday to Friday) strictly after the given date."""
    day = F.to_date(column)
    friday = 4
    return F.when(F.weekday(day) >= friday, F.next_day(day, "Mon")).otherwise(
        F.date_add(day, 1)
    )


def format_long_date(column: ColumnOrName) -> Column:
    """Format a date like ``January 4, 2019``."""
    return F.date_format(F.to_date(column), "MMMM d, yyyy")


def format_long_date_with_weekday(column: ColumnOrName) -> Column:
    """Format a date like ``Friday, January 4, 2019``."""
    return F.date_format(F.to_date(column), "EEEE, MMMM d, yyyy")

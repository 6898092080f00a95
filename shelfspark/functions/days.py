"""Sets of calendar days, stored as date ranges to keep filter predicates compact."""

from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column

from shelfspark.functions.conditions import ColumnOrName, any_of
from shelfspark.functions.dates import within

DAY = timedelta(days=1)


@dataclass(frozen=True)
class DaySet:
    """A set of days whose sorted ``bounds`` alternate between inclusive starts and exclusive ends.

    ``date.min`` and ``date.max`` mark open-ended ranges. ``|``, ``&`` and ``-`` work as on sets.
    """

    bounds: tuple[date, ...] = ()

    @classmethod
    def between(cls, start: date | None = None, end: date | None = None) -> "DaySet":
        """Build the set of full days in ``[start, end)``. Either bound may be omitted."""
        start_date = _as_date(start or date.min)
        end_date = _as_date(end or date.max)
        if isinstance(start, datetime) and start.time() > time():
            start_date += DAY
        return cls((start_date, end_date) if start_date < end_date else ())

    @classmethod
    def of(cls, days: Iterable[date]) -> "DaySet":
        """Build a set from the given days, which may be unsorted or contain duplicates."""
        days = set(days)
        return cls(tuple(sorted(days ^ {day + DAY for day in days})))

    @property
    def spans(self) -> list[tuple[date, date]]:
        """The ranges of consecutive days as ``(start, end)`` pairs, with ``end`` exclusive."""
        return list(zip(self.bounds[::2], self.bounds[1::2], strict=True))

    def hull(self) -> "DaySet":
        """Return the smallest contiguous range that contains every day in the set."""
        return DaySet(self.bounds[:1] + self.bounds[-1:])

    def covers(self, column: ColumnOrName) -> Column:
        """Build a filter for wall-clock timestamps on these days that allows predicate pushdown."""
        return any_of(
            within(
                column,
                start if start > date.min else None,
                end if end < date.max else None,
            )
            for start, end in self.spans
        )

    def __contains__(self, day: date) -> bool:
        return bisect_right(self.bounds, day) % 2 == 1

    def __bool__(self) -> bool:
        return bool(self.bounds)

    def __or__(self, other: "DaySet") -> "DaySet":
        return self._where(other, lambda day: day in self or day in other)

    def __and__(self, other: "DaySet") -> "DaySet":
        return self._where(other, lambda day: day in self and day in other)

    def __sub__(self, other: "DaySet") -> "DaySet":
        return self._where(other, lambda day: day in self and day not in other)

    def __str__(self) -> str:
        return ", ".join(_format_date_range(*span) for span in self.spans) or "no days"

    def _where(self, other: "DaySet", predicate: Callable[[date], bool]) -> "DaySet":
        bounds = []
        for day in sorted({*self.bounds, *other.bounds}):
            if predicate(day) != (len(bounds) % 2 == 1):
                bounds.append(day)
        return DaySet(tuple(bounds))


def _as_date(value: date) -> date:
    return value.date() if isinstance(value, datetime) else value


def _format_date_range(start: date, end: date) -> str:
    if end == date.max:
        return "all days" if start == date.min else f"{start} and later"
    if start == date.min:
        return f"{end - DAY} and earlier"
    return f"{start} to {end - DAY}" if end - start > DAY else str(start)

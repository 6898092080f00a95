"""The collection-check form: staff-supplied criteria for filtering and flagging copies."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.conditions import all_of
from shelfspark.functions.dates import within
from shelfspark.reports.collection import weeding
from shelfspark.reports.collection.weeding import Limits, Rule

CHOICE_TYPES = {"status": str, "branch": int, "location": int, "media": int}
DATE_FIELDS = ("creationdate", "statusdate", "editdate")
MAX_LIMITS = {
    "published_years": 50,
    "idle_months": 120,
    "owned_years": 50,
    "checkouts": 300,
    "checkouts_per_year": 50,
}


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive). Both bounds are optional."""

    start: date | None = None
    end: date | None = None


@dataclass(frozen=True)
class CheckForm:
    """Criteria for a collection check. Filters are combined with AND, and empty ones are ignored.

    Code and rule fields accept one value or an iterable; None and empty strings are dropped. By
    default all rules are enabled as flags and none as filters. Limits cannot exceed ``MAX_LIMITS``.
    """

    creationdate: DateRange = DateRange()
    statusdate: DateRange = DateRange()
    editdate: DateRange = DateRange()
    status: tuple[str, ...] = ()
    branch: tuple[int, ...] = ()
    location: tuple[int, ...] = ()
    media: tuple[int, ...] = ()
    filters: tuple[Rule, ...] = ()
    flags: tuple[Rule, ...] = tuple(Rule)
    limits: Limits = Limits()

    def __post_init__(self):
        for name, expected_type in CHOICE_TYPES.items():
            codes = _normalize_choices(getattr(self, name))
            if invalid_codes := [
                code for code in codes if type(code) is not expected_type
            ]:
                raise ValueError(
                    f"{name} takes codes of type {expected_type.__name__}, not {invalid_codes[0]!r}"
                )
            object.__setattr__(self, name, codes)
        for name in ("filters", "flags"):
            object.__setattr__(
                self, name, tuple(map(Rule, _normalize_choices(getattr(self, name))))
            )
        for name, max_limit in MAX_LIMITS.items():
            if (limit := getattr(self.limits, name)) not in range(1, max_limit + 1):
                raise ValueError(
                    f"{name} must be a whole number from 1 to {max_limit}, not {limit}"
                )

    def selects(self, as_of: datetime) -> Column:
        """Build the form's filter on raw copy columns, allowing predicate pushdown to the scan."""
        date_ranges = {name: getattr(self, name) for name in DATE_FIELDS}
        choices = {name: getattr(self, name) for name in CHOICE_TYPES}
        return all_of(
            [
                *(
                    within(name, date_range.start, date_range.end)
                    for name, date_range in date_ranges.items()
                ),
                *(F.col(name).isin(*codes) for name, codes in choices.items() if codes),
                *(weeding.passes(rule, self.limits, as_of) for rule in self.filters),
            ]
        )

    def flag(self, as_of: datetime) -> Column:
        """Build the weeding flag expression from this form's rules and limits."""
        return weeding.flag(self.flags, self.limits, as_of)


def _normalize_choices(choices: object) -> tuple:
    is_collection = isinstance(choices, Iterable) and not isinstance(choices, str)
    return tuple(
        value
        for value in (choices if is_collection else [choices])
        if value not in (None, "")
    )

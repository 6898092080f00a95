"""The five weeding rules, each usable as a filter and as a flag.

Filters compare exact timestamps and treat limits as inclusive. Flags truncate a copy's timestamps
to midnight and require limits to be strictly exceeded. Ages use 365-day years.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from enum import Enum
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.amounts import coalesce_zero
from shelfspark.functions.conditions import first_match
from shelfspark.functions.dates import (
    DAYS_PER_MONTH,
    DAYS_PER_YEAR,
    SECONDS_PER_DAY,
    days_between,
    seconds_between,
    to_timestamp_ntz,
)
from shelfspark.functions.text import contains_any
from shelfspark.reports.collection.catalogue import (
    year_start,
    publication_year,
    parse_publishing_year,
)

# Status codes for copies that are on loan or on hold for a patron.
IN_USE_STATUSES = ("C", "CT", "H", "IH")
# Age that flags assume for a title whose publication year cannot be parsed.
DEFAULT_AGE_YEARS = 10

_YEAR = DAYS_PER_YEAR * SECONDS_PER_DAY
_MONTH = DAYS_PER_MONTH * SECONDS_PER_DAY
_MAX_INT = 2**31 - 1


class Rule(str, Enum):
    """The weeding rules, in order of flag precedence."""

    HEAVY_USE = "heavy_use"
    CONSTANT_USE = "constant_use"
    OLD_AND_OUT = "old_and_out"
    OLD_BUT_ACTIVE = "old_but_active"
    INACTIVE = "inactive"


LIMIT_NAMES = {
    Rule.HEAVY_USE: "checkouts",
    Rule.CONSTANT_USE: "checkouts_per_year",
    Rule.OLD_AND_OUT: "published_years",
    Rule.OLD_BUT_ACTIVE: "owned_years",
    Rule.INACTIVE: "idle_months",
}


@dataclass(frozen=True)
class Limits:
    """Thresholds for the weeding rules, given as positive numbers or column expressions."""

    published_years: int | Column = 10
    idle_months: int | Column = 36
    owned_years: int | Column = 10
    checkouts: int | Column = 100
    checkouts_per_year: int | Column = 15

    def __post_init__(self):
        for name, limit in vars(self).items():
            if not isinstance(limit, Column) and not limit > 0:
                raise ValueError(f"{name} must be positive, not {limit}")


class InlineMeasures:
    """Computes per-copy measures inline, as part of each rule's expression."""

    def of_copy(self, expr: Column) -> Column:
        """Return ``expr``, which must depend only on the copy's columns, unchanged."""
        return expr

    def beyond(self, amount: Column, unit: Column, limit: int | Column) -> Column:
        """Return ``amount`` minus ``limit`` units: positive above the limit and zero at it."""
        return amount - unit * limit


class PrecomputedMeasures(InlineMeasures):
    """Collects per-copy measures in ``columns``, to materialize once and compare with many limits.

    Limits must be integers, so one exact comparison with the nearest integer is enough to resolve
    all of them. The stored value is that integer if equal, or 0.5 above or below it otherwise.
    """

    def __init__(self):
        self.columns: list[Column] = []

    def of_copy(self, expr: Column) -> Column:
        """Register ``expr`` for precomputation and return a reference to its column."""
        name = f"_measure{len(self.columns)}"
        self.columns.append(expr.alias(name))
        return F.col(name)

    def beyond(self, amount: Column, unit: Column, limit: int | Column) -> Column:
        """Return the precomputed number of units minus ``limit``."""
        rounded_units = F.rint(amount.cast("double") / unit.cast("double"))
        nearest_int = F.greatest(
            F.least(rounded_units, F.lit(_MAX_INT)), F.lit(0)
        ).cast("int")
        return (
            self.of_copy(
                nearest_int + F.signum(super().beyond(amount, unit, nearest_int)) / 2
            )
            - limit
        )


def years_since(column: str, as_of: datetime) -> Column:
    """Return the age of a date or timestamp in fractional years."""
    return days_between(column, as_of) / DAYS_PER_YEAR


def months_since(column: str, as_of: datetime) -> Column:
    """Return the age of a date or timestamp in fractional 30-day months."""
    return days_between(column, as_of) / DAYS_PER_MONTH


def passes(
    rule: Rule,
    limits: Limits,
    as_of: datetime,
    measures: InlineMeasures = InlineMeasures(),
) -> Column:
    """Build a rule's filter on copies. ``OLD_AND_OUT`` also requires ``publishingdate``."""
    circs = F.col("cumulativehistory")
    age_over_limit = partial(_age_over_limit, measures, as_of)
    match rule:
        case Rule.HEAVY_USE:
            return measures.of_copy(circs) >= limits.checkouts
        case Rule.CONSTANT_USE:
            return (
                _usage_over_limit(measures, as_of, circs, "creationdate", limits) >= 0
            )
        case Rule.OLD_AND_OUT:
            published_at = to_timestamp_ntz(year_start(publication_year()))
            in_use = measures.of_copy(F.col("status").isin(*IN_USE_STATUSES))
            return in_use & (
                age_over_limit(published_at, limits.published_years, _YEAR) >= 0
            )
        case Rule.OLD_BUT_ACTIVE:
            return age_over_limit("creationdate", limits.owned_years, _YEAR) >= 0
        case Rule.INACTIVE:
            return age_over_limit("statusdate", limits.idle_months, _MONTH) >= 0
    raise ValueError(f"unknown weeding rule: {rule!r}")


def flag(
    rules: Collection[Rule] | Mapping[Rule, Column],
    limits: Limits,
    as_of: datetime,
    measures: InlineMeasures = InlineMeasures(),
) -> Column:
    """Return the name of the first enabled rule that a copy matches, or null.

    ``rules`` lists the enabled rules, or maps each rule to a boolean column that enables it.
    Inactive copies with no recorded usage are flagged ``never_borrowed``. The input must have a
    ``last_circ`` column; ``OLD_AND_OUT`` also requires ``publishingdate`` and ``status_name``.
    """
    circs = coalesce_zero("cumulativehistory")
    age_over_limit = partial(_age_over_limit, measures, as_of)
    last_circ = to_timestamp_ntz(F.to_date("last_circ"))
    created_at = to_timestamp_ntz(F.to_date("creationdate"))
    published_at = to_timestamp_ntz(
        year_start(
            F.coalesce(parse_publishing_year(), F.lit(as_of.year - DEFAULT_AGE_YEARS))
        )
    )
    last_activity = F.coalesce(last_circ, created_at)
    is_idle = age_over_limit(last_activity, limits.idle_months, _YEAR // 12) > 0
    is_outdated = age_over_limit(published_at, limits.published_years, _YEAR) > 0
    is_long_owned = age_over_limit(created_at, limits.owned_years, _YEAR) > 0
    is_checked_out = measures.of_copy(contains_any("status_name", "checked out"))
    has_last_circ = measures.of_copy(last_circ.isNotNull())
    checkouts = measures.of_copy(circs)
    is_unused = ~has_last_circ & (checkouts < 1)

    conditions = {
        Rule.HEAVY_USE: checkouts > limits.checkouts,
        Rule.CONSTANT_USE: _usage_over_limit(measures, as_of, circs, created_at, limits)
        > 0,
        Rule.OLD_AND_OUT: is_checked_out & is_outdated,
        Rule.OLD_BUT_ACTIVE: has_last_circ & ~is_idle & is_long_owned,
        Rule.INACTIVE: is_idle,
    }
    labels = {rule: F.lit(rule.value) for rule in Rule}
    labels[Rule.INACTIVE] = F.when(is_unused, "never_borrowed").otherwise(
        Rule.INACTIVE.value
    )
    enabled = rules if isinstance(rules, Mapping) else dict.fromkeys(rules, True)
    cases = (
        (conditions[rule] & enabled[rule], labels[rule])
        for rule in Rule
        if rule in enabled
    )
    return first_match(cases).cast("string")


def _age_over_limit(
    measures: InlineMeasures,
    as_of: datetime,
    moment: Column | str,
    limit: int | Column,
    unit: int,
) -> Column:
    """Compare an age with ``limit * unit`` seconds: positive if older, zero if equal."""
    return measures.beyond(
        seconds_between(moment, as_of), F.lit(unit).cast("decimal(8,0)"), limit
    )


def _usage_over_limit(
    measures: InlineMeasures,
    as_of: datetime,
    circs: Column,
    created_at: Column | str,
    limits: Limits,
) -> Column:
    """Compare the annual checkout rate with its limit: positive if higher, zero if equal.

    The result is null unless the copy's age is positive.
    """
    age_seconds = seconds_between(created_at, as_of)
    scaled_circs = circs.cast("decimal(10,0)") * _YEAR
    return measures.beyond(
        scaled_circs, F.when(age_seconds > 0, age_seconds), limits.checkouts_per_year
    )

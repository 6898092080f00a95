"""Helpers for building filter predicates and ordered CASE WHEN rules."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, as a balanced tree so that long lists don't nest too deeply."""
    conditions = list(conditions) or [F.lit(False)]
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:]) if mid else conditions[0]


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default``."""
    expr = None
    for condition, value in rules:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)

"""Exact arithmetic on amounts and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfspark.functions.conditions import ColumnOrName, as_column

MONEY = DecimalType(18, 2)

_GROUPED = r"\A-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"
_GROUPED_FORMAT = "MI9,999,999,999,999,999.999999"


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def sum_amounts(column: ColumnOrName) -> Column:
    """Aggregate amounts into an exact decimal sum, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(column)).cast(MONEY)


def cents_to_dollars(cents: ColumnOrName) -> Column:
    """Convert cents to decimal dollars, with enough precision for any 64-bit amount."""
    return (as_column(cents).cast("decimal(20,0)") / 100).cast("decimal(20,2)")


def format_dollars(cents: ColumnOrName) -> Column:
    """Format cents as a dollar string for letters, e.g. ``$1250.00``."""
    return F.concat(F.lit("$"), cents_to_dollars(cents).cast("string"))


def format_accounting(amount: ColumnOrName) -> Column:
    """Format an amount in accounting notation: ``$1,250.00``, or ``(40.00)`` if negative."""
    formatted = F.format_number(F.abs(amount), 2)
    negative = F.concat(F.lit("("), formatted, F.lit(")"))
    return F.when(as_column(amount) < 0, negative).otherwise(
        F.concat(F.lit("$"), formatted)
    )


def parse_amount(column: ColumnOrName) -> Column:
    """Parse an amount like ``1250``, ``$1,250.00``, ``-$40`` or ``(40.00)``; null if invalid.

    A single dash means 0, as in accounting notation. Commas are only accepted as thousands
    separators, so an ambiguous value like ``1,25`` returns null.
    """
    stripped = F.regexp_replace(column, r"\A\h*([-(]?)\h*\$?\h*(.*?)\h*\z", "$1$2")
    signed = F.regexp_replace(stripped, r"\A\((.+)\)\z", "-$1")
    grouped = F.try_to_number(signed, F.lit(_GROUPED_FORMAT))
    fallback = F.when(signed == "-", 0).when(signed.rlike(_GROUPED), grouped)
    return F.coalesce(signed.try_cast(MONEY), fallback.try_cast(MONEY))

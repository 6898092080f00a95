"""ISBN check digit validation and conversion between ISBN-10 and ISBN-13 (ISO 2108).

All functions expect normalized strings containing only digits and uppercase X.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

BOOKLAND = "978"


def has_isbn_format(isbn: Column) -> Column:
    """Return true if the string matches the ISBN-10 or ISBN-13 format."""
    return _is_isbn10(isbn) | _is_isbn13(isbn)


def has_valid_check_digit(isbn: Column) -> Column:
    """Return whether the check digit is correct, or null if the string is not in ISBN format."""
    expected = F.when(_is_isbn10(isbn), _isbn10_check_digit(isbn)).when(
        _is_isbn13(isbn), _isbn13_check_digit(isbn)
    )
    return isbn.endswith(expected)


def other_form(isbn: Column) -> Column:
    """Convert ISBN-10 to ISBN-13 and vice versa. Return null if there is no equivalent."""
    isbn13_body = F.concat(F.lit(BOOKLAND), isbn.substr(1, 9))
    isbn10_body = isbn.substr(4, 9)
    return F.when(
        _is_isbn10(isbn), F.concat(isbn13_body, _isbn13_check_digit(isbn13_body))
    ).when(
        _is_isbn13(isbn) & isbn.startswith(BOOKLAND),
        F.concat(isbn10_body, _isbn10_check_digit(isbn10_body)),
    )


def _is_isbn10(isbn: Column) -> Column:
    return isbn.rlike("^[0-9]{9}[0-9X]$")


def _is_isbn13(isbn: Column) -> Column:
    return isbn.rlike("^97[89][0-9]{10}$")


def _isbn10_check_digit(digits: Column) -> Column:
    remainder = _weighted_sum(digits, range(1, 10)) % 11
    return F.substring(F.lit("0123456789X"), remainder + 1, 1)


def _isbn13_check_digit(digits: Column) -> Column:
    return F.pmod(-_weighted_sum(digits, [1, 3] * 6), F.lit(10)).cast("string")


def _weighted_sum(digits: Column, weights: Iterable[int]) -> Column:
    return sum(
        (F.ascii(digits.substr(position, 1)) - ord("0")) * weight
        for position, weight in enumerate(weights, start=1)
    )

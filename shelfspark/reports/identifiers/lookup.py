"""Look up a user-supplied list of identifiers in the catalogue.

A title matches when one of its identifier tags starts with the normalized entry, because tags
often carry a qualifier such as ``PBK``. Entry length is not validated, so a truncated entry
matches every tag that has it as a prefix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import isbn
from shelfspark.functions.text import all_non_empty, normalize_identifier
from shelfspark.operators.joins import attach
from shelfspark.operators.membership import BloomKeyFilter
from shelfspark.operators.prefixes import explode_prefixes

# The MARC fields for ISBNs, other standard numbers and publisher numbers.
IDENTIFIER_TAGS = ("020", "024", "028")


def identifier_tags(title_tags: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the non-empty identifier tags of catalogued titles."""
    tags = title_tags.where(
        F.col("tagnumber").isin(*IDENTIFIER_TAGS) & all_non_empty("worddata")
    )
    return attach(tags, titles.select("bid"), "bid", "left_semi")


def clean_entries(raw_entries: DataFrame) -> DataFrame:
    """Return each entry's ``row_no`` and normalized ``isbn``, which is empty if nothing remains."""
    normalized = normalize_identifier(F.coalesce("raw_isbn", F.lit("")))
    return raw_entries.select("row_no", normalized.alias("isbn"))


def find_first_matches(entries: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each entry with its lowest matching ``bid``, or null if there is no match."""
    min_bids = (
        _candidate_prefixes(entries, tags)
        .groupBy("isbn")
        .agg(F.min("bid").alias("bid"))
    )
    return attach(entries, min_bids, "isbn", "left").select("row_no", "isbn", "bid")


def count_matches(entries: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each entry with its match count, ``bid`` range and the row it duplicates, if any."""
    match_stats = (
        _candidate_prefixes(entries, tags)
        .distinct()
        .groupBy("isbn")
        .agg(
            F.count("*").alias("matches"),
            F.min("bid").alias("first_bid"),
            F.max("bid").alias("last_bid"),
        )
    )
    identifier_stats = (
        entries.where(all_non_empty("isbn"))
        .groupBy("isbn")
        .agg(F.min("row_no").alias("first_row"))
        .join(match_stats, "isbn", "left")
    )
    duplicate_of = F.when(F.col("first_row") < F.col("row_no"), F.col("first_row"))
    return (
        attach(entries, identifier_stats, "isbn", "left")
        .fillna(0, "matches")
        .select(
            "row_no",
            "isbn",
            "matches",
            "first_bid",
            "last_bid",
            duplicate_of.alias("repeats_row"),
        )
    )


def match_alternate_isbns(entries: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ISBN-formatted entries with the lowest ``bid`` matching their ISBN-10/13 equivalent.

    An entry with an invalid check digit is probably mistyped, and is not converted.
    """
    isbn_col = F.col("isbn")
    validated = (
        entries.where(isbn.has_isbn_format(isbn_col))
        .withColumn("check_digit_ok", isbn.has_valid_check_digit(isbn_col))
        .withColumn(
            "other_form", F.when(F.col("check_digit_ok"), isbn.other_form(isbn_col))
        )
    )
    prefixes = F.array(*(F.substring("worddata", 1, length) for length in (10, 13)))
    min_bids = (
        tags.withColumn("other_form", F.explode(prefixes))
        .groupBy("other_form")
        .agg(F.min("bid").alias("bid"))
    )
    return attach(validated, min_bids, "other_form", "left").select(
        *validated.columns, "bid"
    )


def _candidate_prefixes(entries: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``bid`` with each tag prefix that could match an entry, as ``isbn``.

    A Bloom filter built from the entries drops nearly all other prefixes before the shuffle.
    """
    leading_number = F.regexp_extract("worddata", "^[0-9X]+", 0).alias("number")
    prefixes = explode_prefixes(
        tags.select("bid", leading_number), "number", entries, "isbn"
    )
    return BloomKeyFilter(entries, "isbn").keep(prefixes, "isbn")

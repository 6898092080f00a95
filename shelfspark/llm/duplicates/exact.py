"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by a hash of their prefix, and only the remaining duplicate
candidates are hashed in full. The first two stages shuffle only counts, and a text skips all later
stages once it is known to be unique.

Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty. The
row with the largest ``doc_id`` in each group is kept, and null IDs rank lowest. Empty input gives
an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName
from shelfspark.llm.documents import ascii_lower, coalesce_empty, row_struct
from shelfspark.operators.joins import attach
from shelfspark.operators.membership import BloomKeyFilter
from shelfspark.operators.ordering import top_n_per_group
from shelfspark.sinks.workspace import materialize

PREFIX_CHARS = 64


def text_digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 of the normalised text as lowercase hex."""
    return F.sha2(ascii_lower(coalesce_empty(text)), 256)


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, with_sha256: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each input row.

    ``with_sha256`` adds ``text_sha256`` to every row, which requires hashing the texts already
    known to be unique. Other columns are ignored. Identical rows each count towards ``group_size``
    and get the same result.
    """
    flagged = flag_duplicate_candidates(docs.select("doc_id", "text"), prefix_chars)
    extra_columns = {}
    if with_sha256:
        extra_columns["text_sha256"] = F.coalesce("digest", text_digest("text"))
    digests = materialize(flagged.withColumns(extra_columns).drop("text", "prefix"))
    candidates = digests.where("suspect")
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_docs = digests.where(~F.col("suspect")).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    result = attach(candidates, groups, "digest").unionByName(unique_docs)
    return result.select("doc_id", "keep_id", "group_size", is_kept, *extra_columns)


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep exactly one row per text, even among identical rows, with all columns unchanged.

    Each task keeps only its top-ranked row per text before the shuffle, so a duplicate group of
    any size shuffles at most one row per task.
    """
    flagged = flag_duplicate_candidates(
        docs.select("text", row_struct()), prefix_chars
    ).drop("text")
    deduplicated = top_n_per_group(
        flagged.where("suspect"), ["digest"], [F.desc("row.doc_id")], 1
    )
    return (
        flagged.where(~F.col("suspect"))
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def flag_duplicate_candidates(
    df: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Flag rows that share both length and prefix hash with another row as ``suspect``.

    Adds a ``prefix`` hash for rows that share a length and a full ``digest`` for flagged rows. Each
    stage's duplicate keys are applied to the scan through a Bloom filter. False positives only cost
    an extra hash and end up in a group of one.
    """

    def build_duplicate_key_filter(candidates: DataFrame, *keys: str) -> BloomKeyFilter:
        duplicate_keys = candidates.groupBy(*keys).count().where(F.col("count") > 1)
        return BloomKeyFilter(materialize(duplicate_keys), *keys)

    text = coalesce_empty("text")
    df = df.withColumn("length", F.octet_length(text))
    df = build_duplicate_key_filter(df, "length").mark(df, "same_length", "length")

    prefix_hash = F.xxhash64(ascii_lower(F.substring(text, 1, prefix_chars)))
    df = df.withColumn("prefix", F.when(F.col("same_length"), prefix_hash))
    prefix_filter = build_duplicate_key_filter(
        df.where("same_length"), "length", "prefix"
    )
    df = prefix_filter.mark(df, "suspect", "length", "prefix")

    df = df.withColumn("suspect", F.col("same_length") & F.col("suspect"))
    digest = F.when(F.col("suspect"), text_digest("text"))
    return df.withColumn("digest", digest).drop("length", "same_length")

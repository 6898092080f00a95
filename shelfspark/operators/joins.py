"""Lookup joins from a large table to a table with one row per key."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfspark.functions.text import all_non_empty, null_if_empty
from shelfspark.sinks.workspace import file_size

MAX_BROADCAST_FILES = 32
MAX_BROADCAST_BYTES = 4 * 2**20

KEY_HASH = "_key_hash"
_CANONICAL_INT_PATTERN = r"^(0|-?[1-9][0-9]*)\z"


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``KEY_HASH``, for use as the leading key wherever Spark sorts only to group equal keys.

    Spark sorts fastest when the first eight bytes differ, but barcodes share a common prefix.
    """
    return rows.withColumn(KEY_HASH, F.xxhash64(*keys))


def attach(
    rows: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with few rows per key.

    Adaptive query execution splits a hot key across tasks, but only when both sides come
    directly from a shuffle and nothing downstream relies on the join's partitioning. An
    aggregate or a second join on the same key silently prevents that. Adding the key's hash
    to the join keys gives the join its own shuffle, so it can always be split. Spark still
    broadcasts ``lookup_df`` if it is small enough. Key types must match on both sides.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left_df = with_key_hash(rows, keys)
    right_df = with_key_hash(lookup_df, keys)
    return left_df.join(right_df, [KEY_HASH, *keys], how).drop(KEY_HASH)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is backed by input files within the broadcast count and size limits."""
    files = df.inputFiles()
    sizes = (file_size(df.sparkSession, unquote(url)) for url in files)
    return 0 < len(files) <= MAX_BROADCAST_FILES and sum(sizes) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``is_broadcastable(df)``; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df) else df


def join_code_lookup(
    rows: DataFrame,
    code_lists: DataFrame,
    kind: str,
    column: str,
    how: str = "inner",
    **fields: str,
) -> DataFrame:
    """Join ``column`` to the codes of one ``kind``, adding a column per ``new_column="field"``.

    An inner join drops rows whose code is not listed, so without ``fields`` it acts as a filter.
    A number matches only its canonical decimal string: branch 3 matches ``3``, not ``03``.
    """
    code = F.col("code")
    code_type = rows.schema[column].dataType
    is_valid_code = (
        all_non_empty(code)
        if isinstance(code_type, StringType)
        else code.rlike(_CANONICAL_INT_PATTERN)
    )
    codes_df = broadcast_if_small(code_lists).where(
        (F.col("kind") == kind) & is_valid_code
    )
    lookup_cols = [null_if_empty(field).alias(name) for name, field in fields.items()]
    return rows.join(
        codes_df.select(code.try_cast(code_type).alias(column), *lookup_cols),
        column,
        how,
    )

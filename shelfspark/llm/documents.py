"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName


def coalesce_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII strings use the much faster built-in ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def row_key(*columns: str) -> Column:
    """Hash the columns into a 64-bit key that distinguishes rows even with null or duplicate IDs."""
    return F.xxhash64(
        *(expr for name in columns for expr in (F.isnull(name), F.col(name)))
    )

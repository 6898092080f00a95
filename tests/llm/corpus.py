"""Small synthetic test corpora and pure-Python reference implementations of shared logic."""

import random
import re
import string
import uuid
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Word",
    "  Ünïcode İ ǅ ſ K not a space 😀 漢字 é  ",
    "nul\x00inside\x1cand\x85more",
    "x" * 5000,
    "\n\nblank\n\n\nlines\r\n",
    " ".join(f"w{n * n % 9973}" + "\n" * (n % 40 == 0) for n in range(60_000)),
]
# Column names the operators use internally, included in test inputs to expose name collisions.
COLLIDING_COLUMN_NAMES = (
    "row key node size score label block group count rank digest suspect place shard host kept "
    "copies ids coded tie _key_hash _filter_word _origin a.b"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWER)


def words(text: str | None) -> list[str]:
    """Split the lowercased text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a long-tailed word distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding columns with colliding names."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs = create_df(spark, padded_rows, "doc_id long, text string, source string")
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows for the edge-case texts, followed by null IDs, a duplicate row and a duplicate ID."""
    id_edge_cases = [
        (None, "no id"),
        (None, "no id either"),
        *[(-5, "twice")] * 2,
        (-5, "the same id"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *id_edge_cases]


def create_hadoop_only_dir(spark: SparkSession, backing_dir: Path) -> str:
    """Mount ``backing_dir`` in ViewFS and return a new directory URI that only Hadoop can resolve."""
    mount_table = f"test{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./store"
    spark._jsc.hadoopConfiguration().set(link_key, backing_dir.as_uri())
    return f"viewfs://{mount_table}/store/out"

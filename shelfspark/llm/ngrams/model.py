"""Distributed training of an n-gram language model, with exact counts and no pruning.

The model uses interpolated absolute discounting (Ney, Essen and Kneser, 1994) on top of a unigram
with additive smoothing. Texts are split on ASCII whitespace, A to Z are lowercased, and an end
token is appended. Tasks count the n-grams in each block of text and shuffle the counts by shard,
and each shard is written to shared storage as a trie. The model grows with the corpus, so it is
never collected or broadcast. Only the hot contexts are, at 18 bytes each. Each accounts for at
least a fixed fraction of a shard, so there are at most a few dozen per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.arrays import to_binary_array, from_binary_array, index_in
from shelfspark.llm.documents import coalesce_empty
from shelfspark.llm.ngrams import trie
from shelfspark.llm.ngrams.grams import FAN_OUT, Ngrams, ShardRouter
from shelfspark.llm.shard_files import SHARD_COLUMNS, write_arrays, write_listing
from shelfspark.llm.tasks import map_chunks, map_groups
from shelfspark.sinks.workspace import qualify_path, session_settings

BLOCK_BYTES = 4 * 2**20
SHARD_BYTES = 6 * 2**20
# Delete shuffle files as soon as a step's output is written, without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A context is hot if it occurs once per this many bytes of a shard (about 10% of the shard's tokens).
_HOT_BYTES_PER_USE = 64
_HOT_USES_IN_SAMPLE = 400
_HOT_ARRAY_DTYPES = {
    "hot": "<u8",
    "hot_counts": "<i8",
    "hot_probabilities": "u1",
    "hot_backoffs": "u1",
}


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the ``folder`` containing its shards, plus cross-shard statistics."""

    folder: str
    order: int
    shard_bytes: int
    tokens: int
    vocabulary: int
    router: ShardRouter
    hot_counts: np.ndarray
    hot_probabilities: np.ndarray
    hot_backoffs: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = 3,
        discount: float = 0.9,
        shard_bytes: int = SHARD_BYTES,
        fan_out: int = FAN_OUT,
    ) -> "NgramModel":
        """Train on the full ``text`` of every row and write the model to a new folder.

        Creates roughly one shard per ``shard_bytes`` of text. Null text is treated as empty and
        contributes only an end token. Duplicate rows are each counted, and other columns are
        ignored. Empty input produces a model with an empty vocabulary.
        """
        if min(order, fan_out) < 2 or not 0 < discount < 1:
            raise ValueError(
                "order and fan_out must be at least 2, the discount between 0 and 1"
            )
        spark = docs.sparkSession
        texts = docs.select("text")
        total_bytes = total_text_bytes(texts)
        shard_count = max(
            math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
        )
        router = ShardRouter(
            shard_count,
            _find_hot_contexts(texts, order, total_bytes / shard_count),
            fan_out,
        )
        hot_counts = _count_hot_contexts(texts, order, router.hot)
        with session_settings(spark, SHUFFLE_CLEANUP_CONF):
            tries_path = qualify_path(spark, f"{folder}/tries")
            shard_metadata = _build_shards(
                texts, tries_path, order, discount, router, hot_counts
            )
            shards = write_listing(shard_metadata, f"{folder}/shards")

        num_tokens, vocab_size = shards.agg(
            F.sum("tokens"), F.sum("vocabulary")
        ).first()
        summary = {
            "order": order,
            "shard_bytes": shard_bytes,
            "tokens": num_tokens or 0,
            "vocabulary": round(vocab_size or 0),
            "shard_count": shard_count,
            "fan_out": fan_out,
            "hot": router.hot.tobytes(),
            "hot_counts": hot_counts.tobytes(),
        }
        for name in ("hot_probabilities", "hot_backoffs"):
            partial_sums = shards.select(F.inline(F.arrays_zip("hot_places", name)))
            summary[name] = trie.quantise(
                _sum_by_index(partial_sums, len(router.hot))
            ).tobytes()
        spark.createDataFrame(pa.Table.from_pylist([summary])).write.parquet(
            f"{folder}/summary"
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a model that ``fit`` wrote to ``folder``."""
        summary = spark.read.parquet(f"{folder}/summary").first().asDict()
        for name, dtype in _HOT_ARRAY_DTYPES.items():
            summary[name] = np.frombuffer(summary[name], dtype)
        router = ShardRouter(*map(summary.pop, ("shard_count", "hot", "fan_out")))
        return cls(qualify_path(spark, folder), router=router, **summary)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, with an allowance for each text's start and end tokens."""
    return docs.agg(F.sum(F.octet_length(coalesce_empty("text")) + 12)).first()[0] or 0


def _find_hot_contexts(
    texts: DataFrame, order: int, bytes_per_shard: float
) -> np.ndarray:
    """Detect hot contexts from a sample sized so that each occurs a few hundred times.

    The result only affects shard balance, never counts or scores.
    """

    def count_contexts(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            for keys in Ngrams.of(block["text"], order)[0].context_keys():
                unique_keys, counts = np.unique(keys.view(np.int64), return_counts=True)
                yield pa.record_batch({"key": unique_keys, "uses": counts})

    hot_threshold = max(bytes_per_shard / _HOT_BYTES_PER_USE, 1)
    fraction = min(_HOT_USES_IN_SAMPLE / hot_threshold, 1.0)
    partial_counts = map_chunks(
        texts.sample(fraction, seed=0),
        count_contexts,
        "key long, uses long",
        BLOCK_BYTES,
    )
    sample_counts = partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))
    hot_contexts = sample_counts.where(F.col("uses") >= hot_threshold * fraction)
    return np.sort(
        hot_contexts.select("key").toArrow()["key"].to_numpy().view(np.uint64)
    )


def _count_hot_contexts(
    texts: DataFrame, order: int, hot_keys: np.ndarray
) -> np.ndarray:
    """Compute each hot context's exact count, since no single shard sees all its occurrences."""

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(hot_keys), np.int64)
        for block in blocks:
            for keys in Ngrams.of(block["text"], order)[0].context_keys():
                counts += np.bincount(
                    index_in(hot_keys, keys) + 1, minlength=len(hot_keys) + 1
                )[1:]
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = map_chunks(
        texts, count_partition, "place long, uses long", BLOCK_BYTES
    )
    return _sum_by_index(partial_counts, len(hot_keys)).astype(np.int64)


def _sum_by_index(entries: DataFrame, length: int) -> np.ndarray:
    indices, sums = (
        entries.toDF("place", "value").groupBy("place").sum("value").toArrow().columns
    )
    return np.bincount(indices.to_numpy(), sums.to_numpy(), length)


def _build_shards(
    texts: DataFrame,
    folder: str,
    order: int,
    discount: float,
    router: ShardRouter,
    hot_counts: np.ndarray,
) -> DataFrame:
    """Count n-grams, shuffle the counts to their shards and write one trie per shard.

    Each span is salted with one ``lane`` per shard, so a relay receives about one shard of data.
    """
    count_dtype = np.uint64 if len(router.spans) > 1 else np.uint32

    def build_messages(
        ngrams: Ngrams, counts: np.ndarray | None, span: int, sender_id: int
    ) -> pa.RecordBatch:
        ngrams, inverse, shards, offsets = router.route(ngrams, span)
        sums = np.bincount(inverse, counts).astype(count_dtype)
        salts = np.full_like(shards, sender_id % span)
        columns = {
            **ngrams.to_columns(offsets),
            "counts": to_binary_array(sums, offsets),
        }
        return pa.record_batch({"shard": shards, "lane": salts, **columns})

    def decode_messages(messages: pa.Table) -> tuple[Ngrams, np.ndarray]:
        counts, _ = from_binary_array(messages["counts"], count_dtype)
        return Ngrams.from_columns(messages, order), counts

    def count_ngrams(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sender_id, block in enumerate(blocks, TaskContext.get().partitionId()):
            yield build_messages(
                Ngrams.of(block["text"], order)[0], None, router.spans[0], sender_id
            )

    def relay_messages(span: int, messages: pa.Table) -> pa.Table:
        return pa.table(
            build_messages(
                *decode_messages(messages), span, messages["lane"][0].as_py()
            )
        )

    def write_shard(messages: pa.Table) -> pa.Table:
        trie_shard = trie.build_trie(
            *decode_messages(messages), router.hot, hot_counts, discount
        )
        hot_indices = np.flatnonzero(trie_shard.hot_backoffs)
        return pa.table(
            {
                "shard": messages["shard"][:1],
                **write_arrays(folder, ".trie", trie_shard.arrays),
                "tokens": [trie_shard.tokens],
                "vocabulary": [trie_shard.vocabulary],
                "hot_places": [hot_indices],
                "hot_probabilities": [trie_shard.hot_probabilities[hot_indices]],
                "hot_backoffs": [trie_shard.hot_backoffs[hot_indices]],
            }
        )

    message_schema = "shard int, lane int, first binary, rest binary, counts binary"
    shard_schema = (
        f"shard int, {SHARD_COLUMNS}, tokens long, vocabulary double, "
        "hot_places array<long>, hot_probabilities array<double>, hot_backoffs array<double>"
    )
    messages = map_chunks(texts, count_ngrams, message_schema, BLOCK_BYTES)
    for span in router.spans[1:]:
        messages = map_groups(
            messages, ["shard", "lane"], partial(relay_messages, span), message_schema
        )
    return map_groups(messages, ["shard"], write_shard, shard_schema)

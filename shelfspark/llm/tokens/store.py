"""Sharded storage for a tokenized corpus, with one compressed wavelet matrix file per shard.

Each file holds the matrix's bit planes and rank directories, plus document ids and offsets.
``<folder>/files`` lists the files. They are stored under ``<folder>/shards`` if that path is
mounted, and inline in the listing otherwise. ``<folder>/manifest`` records each file's ``start``
and ``n_tokens``. It is written last as the commit marker, so a partial store is never visible.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.arrays import to_binary_array, lengths_to_offsets
from shelfspark.llm.shard_files import (
    SHARD_COLUMNS,
    is_mounted,
    read_arrays,
    write_arrays,
    write_listing,
)
from shelfspark.llm.tasks import map_chunks, map_groups, ship_library
from shelfspark.llm.tokens.library_encoder import encoder_for
from shelfspark.llm.tokens.wavelet import WaveletMatrix
from shelfspark.operators.frequent import get_shuffle_partitions
from shelfspark.operators.joins import attach, broadcast_if_small
from shelfspark.operators.ordering import with_running_total, sort_balanced
from shelfspark.sinks.workspace import exists, qualify_path

SHARD_TOKENS = 2**20


@dataclass(frozen=True)
class Shard:
    """A loaded shard: its wavelet matrix, global token offset, and document ids and offsets."""

    matrix: WaveletMatrix
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray

    @classmethod
    def open(cls, folder: str, entries: pa.Table | pa.RecordBatch) -> "Shard":
        """Load the shard described by the first row of ``entries``, which must have ``start``."""
        arrays = read_arrays(folder, entries)
        start = entries["start"][0].as_py()
        doc_ids = pa.array(arrays["doc_ids"], mask=arrays["null_ids"].view(bool))
        return cls(WaveletMatrix.from_arrays(arrays), start, doc_ids, arrays["offsets"])

    def documents_at(self, positions: np.ndarray) -> pa.Array:
        """Return the ``doc_id`` at each shard-local position."""
        return self.doc_ids.take(
            np.searchsorted(self.offsets, positions, side="right") - 1
        )


@dataclass(frozen=True)
class TokenStore:
    """A token store rooted at ``folder``. Queries run on the shards in parallel."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        eos_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize each ``text``, append ``eos_id``, and write the ids in ``doc_id`` order.

        Documents are range-partitioned, and a task flushes a shard once it reaches ``shard_tokens``
        tokens. Documents never span shards. Null or empty text is stored as just ``eos_id``. Null
        ``doc_id`` values sort last, duplicate rows are kept, ties are broken by a hash of the text,
        and other columns are ignored. Empty input produces an empty store. Raises
        ``FileExistsError`` if the folder already contains a store.
        """
        store = cls(docs.sparkSession, folder)
        if exists(store.spark, f"{folder}/manifest"):
            raise FileExistsError(f"{folder} already holds a token store")
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        shard_folder = store._shard_folder

        def write_shards(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            encoder = encoder_for(definition)
            encoded = (
                (chunk["doc_id"], *encoder.encode(chunk["text"])) for chunk in chunks
            )
            for shard_index, arrays in enumerate(
                _iter_shards(encoded, eos_id, shard_tokens)
            ):
                file_entry = write_arrays(
                    shard_folder, ".wavelet", arrays, compression="zstd"
                )
                sort_key = partition_id << 32 | shard_index
                n_tokens = arrays["offsets"][-1:]
                yield pa.record_batch(
                    {"place": [sort_key], **file_entry, "n_tokens": n_tokens}
                )

        df = docs.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
        )
        sorted_df = sort_balanced(df, F.asc_nulls_last("doc_id"), "tie").drop("tie")
        files_df = map_chunks(
            sorted_df, write_shards, f"place long, {SHARD_COLUMNS}, n_tokens long"
        )
        # Each write attempt gets its own listing, so an aborted attempt cannot block a retry.
        listing_id = uuid.uuid4().hex
        sizes_df = write_listing(files_df, f"{folder}/files/{listing_id}").drop(
            "content"
        )
        offsets_df = with_running_total(
            sizes_df, [], ["place"], F.col("n_tokens"), "end", "all"
        )
        start = (F.col("end") - F.col("n_tokens")).alias("start")
        manifest_df = offsets_df.select(
            "file", start, "n_tokens", F.lit(listing_id).alias("listing")
        )
        manifest_df.write.parquet(f"{folder}/manifest")
        return store

    def manifest(self) -> DataFrame:
        """Return one row per shard: ``file``, ``start``, ``n_tokens`` and its ``listing`` id."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""

        def decode_shard(shard: Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": to_binary_array(shard.matrix.decode(), shard.offsets),
            }

        return self._map_shards(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus ``count`` of each ``token``, using rank queries without decoding."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard) -> dict:
            token_counts = np.fromiter(map(shard.matrix.count, unique_tokens), np.int64)
            return {"token": unique_tokens, "count": token_counts}

        shard_counts_df = self._map_shards(count_tokens, "token long, count long")
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Find each ``position`` and ``doc_id`` of a token by select queries, without decoding."""

        def find_occurrences(shard: Shard) -> dict:
            positions = shard.matrix.occurrences(token)
            return {
                "position": shard.start + positions,
                "doc_id": shard.documents_at(positions),
            }

        return self._map_shards(find_occurrences, "position long, doc_id long")

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``token`` at each distinct, in-range ``position``."""
        folder = self._shard_folder

        def lookup_tokens(group: pa.Table) -> pa.Table:
            shard = Shard.open(folder, group.filter(group["position"].is_null()))
            requested = group.select(["position"]).drop_null()
            local_positions = requested["position"].to_numpy() - shard.start
            tokens = shard.matrix.access(local_positions).astype(np.int64)
            columns = [
                requested["position"],
                shard.documents_at(local_positions),
                tokens,
            ]
            return pa.table(columns, names=["position", "doc_id", "token"])

        position = F.col("position")
        last_position = F.col("start") + F.col("n_tokens") - 1
        buckets = F.sequence(
            _position_bucket(F.col("start")), _position_bucket(last_position)
        )
        shard_buckets_df = self.manifest().withColumn("stride", F.explode(buckets))
        requested_df = positions_df.select(position.cast("long")).distinct()
        joined_df = attach(
            requested_df.withColumn("stride", _position_bucket(position)),
            shard_buckets_df,
            "stride",
        )
        in_range_df = joined_df.where(
            position.between(F.col("start"), last_position)
        ).select("file", "position")
        shards_df = self._shards().join(
            in_range_df.select("file").distinct(), "file", "left_semi"
        )
        union_df = in_range_df.unionByName(shards_df, allowMissingColumns=True)
        return map_groups(
            union_df, ["file"], lookup_tokens, "position long, doc_id long, token long"
        )

    @property
    def _shard_folder(self) -> str:
        return qualify_path(self.spark, f"{self.folder}/shards")

    def _shards(self) -> DataFrame:
        """Return the manifest with each shard's ``content``, distributed across partitions."""
        manifest_df = self.manifest()
        if is_mounted(self._shard_folder) or not (entry := manifest_df.first()):
            repartitioned_df = manifest_df.repartition(
                get_shuffle_partitions(self.spark)
            )
            return repartitioned_df.withColumn("content", F.lit(None).cast("binary"))
        listing_df = self.spark.read.parquet(f"{self.folder}/files/{entry.listing}")
        return listing_df.select("file", "content").join(
            broadcast_if_small(manifest_df), "file"
        )

    def _map_shards(self, func: Callable[[Shard], dict], schema: str) -> DataFrame:
        folder = self._shard_folder

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield pa.record_batch(func(Shard.open(folder, batch[row_index:])))

        ship_library(self.spark)
        return self._shards().mapInArrow(apply, schema)


def _position_bucket(position: Column) -> Column:
    """Return the bucket used as the equi-join key between positions and shards."""
    return F.floor(position / SHARD_TOKENS)


def _iter_shards(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    eos_id: int,
    shard_tokens: int,
) -> Iterator[dict[str, np.ndarray]]:
    """Buffer chunks of encoded documents and yield the arrays for each shard."""
    buffer, n_tokens = [], 0
    for doc_ids, ids, offsets in encoded:
        doc_id_values = doc_ids.fill_null(0).to_numpy().copy()
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False).view(np.uint8)
        buffer.append(
            (
                doc_id_values,
                null_mask,
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
            )
        )
        n_tokens += len(ids) + len(doc_ids)
        if n_tokens >= shard_tokens:
            yield _build_shard_arrays(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield _build_shard_arrays(buffer)


def _build_shard_arrays(chunks: list[tuple[np.ndarray, ...]]) -> dict[str, np.ndarray]:
    doc_ids, null_mask, ids, lengths = map(np.concatenate, zip(*chunks, strict=True))
    doc_arrays = {
        "doc_ids": doc_ids,
        "null_ids": null_mask,
        "offsets": lengths_to_offsets(lengths),
    }
    return doc_arrays | WaveletMatrix.of(ids).to_arrays()

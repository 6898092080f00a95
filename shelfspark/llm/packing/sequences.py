"""Hierarchical multi-length packing of a corpus into training sequences.

Each task tokenizes its own partition and packs it in blocks of about a million tokens, so the first
pass shuffles neither text nor token ids. A block leaves at most one partially filled sequence.
Those are hashed into buckets of bounded size and repacked.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from shelfspark.llm.packing.tiers import pack_windows
from shelfspark.llm.tasks import map_chunks, map_groups
from shelfspark.llm.tokens.byte_level import fastest_encoder
from shelfspark.sinks.workspace import materialize

TIERS = (256, 512, 1024)
BLOCK_TOKENS = 2**20

_ID_DTYPE = np.dtype("<u4")
_SCHEMA = (
    "context long, n_tokens long, cost long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and pack the ids into materialized sequences.

    A sequence has a unique ``sequence_id``, its tier as ``context``, its ``n_tokens`` and ``ids``
    (little-endian uint32), the attention ``cost`` of its pieces, and the ``pieces`` themselves.
    Every sequence fills its context exactly, except at most one of the shortest tier per bucket.

    Null or empty text produces only the end id, and long texts are split into as many pieces as
    needed. Rows with null or duplicate ids and duplicate rows are all packed. Ties in length are
    broken by input order. Other columns are ignored, and empty input produces no sequences.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("give at least one tier, and only positive sizes")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (_encode(chunk, tokenizer_json, end_id) for chunk in chunks)
        for block in _blocks(encoded, block_tokens):
            yield from _pack_block(block, tiers).to_batches()

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    packed = _store(map_chunks(texts, pack_partition, _SCHEMA), parity=0)
    is_full = F.col("n_tokens") == F.col("context")
    underfilled = packed.where(~is_full)

    num_buckets = max(1, ceil(underfilled.count() * min(tiers) / block_tokens))
    leftover_pieces = explode_pieces(underfilled).withColumn(
        "lot", F.pmod(F.xxhash64("sequence_id"), num_buckets)
    )
    repacked = map_groups(
        leftover_pieces, ["lot"], lambda bucket: _pack_leftovers(bucket, tiers), _SCHEMA
    )
    return packed.where(is_full).union(_store(repacked, parity=1))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id``, ``offset`` in the sequence and ``ids``.

    ``start`` and ``length`` locate the piece within the ``doc_tokens`` ids of document ``doc_id``.
    """
    piece_ids = F.substring(
        "ids",
        _ID_DTYPE.itemsize * F.col("offset") + 1,
        _ID_DTYPE.itemsize * F.col("length"),
    )
    return sequences.select(F.inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", piece_ids
    )


def _store(sequences: DataFrame, parity: int) -> DataFrame:
    """Assign even or odd sequence ids, and materialize the result to keep them stable."""
    sequence_id = 2 * F.monotonically_increasing_id() + parity
    return materialize(sequences.select(sequence_id.alias("sequence_id"), "*"))


def _encode(chunk: pa.RecordBatch, tokenizer_json: str, end_id: int) -> pa.RecordBatch:
    """Tokenize each document into a single piece terminated by ``end_id``."""
    ids, offsets = fastest_encoder(tokenizer_json).encode(chunk["text"])
    terminated_ids = np.insert(ids, offsets[1:], end_id).astype(_ID_DTYPE)
    lengths = np.diff(offsets) + 1
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "start": np.zeros_like(lengths),
            "doc_tokens": lengths,
            "ids": to_binary_array(terminated_ids, lengths_to_offsets(lengths)),
        }
    )


def _blocks(chunks: Iterable[pa.RecordBatch], block_tokens: int) -> Iterator[pa.Table]:
    pending, num_tokens = [], 0
    for chunk in chunks:
        pending.append(chunk)
        num_tokens += chunk["doc_tokens"].to_numpy().sum()
        if num_tokens >= block_tokens:
            yield pa.Table.from_batches(pending)
            pending, num_tokens = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _pack_leftovers(bucket: pa.Table, tiers: Sequence[int]) -> pa.Table:
    """Repack leftover pieces, sorting first so that the result is independent of shuffle order."""
    return _pack_block(
        bucket.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]), tiers
    )


def _pack_block(block: pa.Table, tiers: Sequence[int]) -> pa.Table:
    ids, id_offsets = from_binary_array(block["ids"], _ID_DTYPE)
    windows = list(pack_windows(np.diff(id_offsets).tolist(), tiers))
    starts, lengths = np.array(
        [piece for window in windows for piece in window.pieces]
    ).T
    piece_offsets = lengths_to_offsets([len(window.pieces) for window in windows])

    source_rows = np.searchsorted(id_offsets, starts, side="right") - 1
    packed_offsets = lengths_to_offsets(lengths)
    window_offsets = packed_offsets[piece_offsets]
    pieces = {
        "doc_id": block["doc_id"].combine_chunks().take(source_rows),
        "start": block["start"].to_numpy()[source_rows]
        + starts
        - id_offsets[source_rows],
        "length": lengths,
        "doc_tokens": block["doc_tokens"].to_numpy()[source_rows],
        "offset": packed_offsets[:-1] - window_offsets[parent_indices(piece_offsets)],
    }
    return pa.table(
        {
            "context": [window.size for window in windows],
            "n_tokens": np.diff(window_offsets),
            "cost": list_sums(lengths**2, piece_offsets, np.int64),
            "ids": to_binary_array(ids[concat_ranges(starts, lengths)], window_offsets),
            "pieces": to_list_array(
                pa.record_batch(pieces).to_struct_array(), piece_offsets
            ),
        }
    )

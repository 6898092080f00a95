"""Conversion of packed sequences to model inputs, and shuffling of training steps."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.arrays import (
    to_list_array,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from shelfspark.llm.tasks import chunk_slices, ship_library
from shelfspark.operators.ordering import with_row_number

# The target id that standard cross-entropy losses ignore.
IGNORE_INDEX = -100
CHUNK_TOKENS = 2**19

_SCHEMA = (
    "sequence_id long, boundaries array<int>, "
    "input_ids array<int>, position_ids array<int>, target_ids array<int>"
)


def build_model_inputs(
    sequences: DataFrame, pad_id: int, chunk_tokens: int = CHUNK_TOKENS
) -> DataFrame:
    """Build ``input_ids``, ``position_ids`` and ``target_ids``, padded to each context length.

    Pieces in a sequence are isolated from each other: positions restart at 0 in each piece, and
    ``boundaries`` holds the offsets that attention must not cross. The target is the next token id,
    or ``IGNORE_INDEX`` for padding and for each piece's last token. No shuffle is required.
    Duplicate sequences are preserved, other columns are ignored, and empty input produces no rows.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_slices(batch["context"], chunk_tokens):
                yield _chunk_to_inputs(batch[chunk_slice], pad_id)

    ship_library(sequences.sparkSession)
    boundaries = F.array_append("pieces.offset", F.col("n_tokens")).cast("array<int>")
    columns = (
        "sequence_id",
        "context",
        "ids",
        "pieces.length",
        boundaries.alias("boundaries"),
    )
    return sequences.select(*columns).mapInArrow(unpack_batches, _SCHEMA)


def shuffle_steps(steps: DataFrame, seed: int) -> DataFrame:
    """Add ``turn`` to ``balance_steps`` output: a step's 0-based position in a shuffle of all tiers.

    Steps are kept intact, so they stay balanced, but cost and context length no longer drift during
    a run. The order is deterministic for a given seed; use a different seed for each epoch.
    """
    join_keys = ["context", "step"]
    hashed_steps = (
        steps.select(join_keys)
        .distinct()
        .withColumn("draw", F.xxhash64(F.lit(seed), *join_keys))
    )
    ranked = with_row_number(hashed_steps, [], ["draw", *join_keys], "number")
    step_order = ranked.select(*join_keys, (F.col("number") - 1).alias("turn"))
    return steps.join(step_order.hint("merge"), join_keys).select(
        *steps.columns, "turn"
    )


def _chunk_to_inputs(chunk: pa.RecordBatch, pad_id: int) -> pa.RecordBatch:
    ids, id_offsets = from_binary_array(chunk["ids"], np.dtype("<i4"))
    lengths, _ = from_list_array(chunk["length"])
    targets = np.roll(ids, -1)
    targets[np.cumsum(lengths) - 1] = IGNORE_INDEX
    row_offsets = lengths_to_offsets(chunk["context"].to_numpy())
    token_indices = concat_ranges(row_offsets[:-1], np.diff(id_offsets))

    def pad(values: np.ndarray, pad_value: int) -> pa.Array:
        padded = np.full(row_offsets[-1], pad_value, np.int32)
        padded[token_indices] = values
        return to_list_array(padded, row_offsets)

    return pa.record_batch(
        {
            "sequence_id": chunk["sequence_id"],
            "boundaries": chunk["boundaries"],
            "input_ids": pad(ids, pad_id),
            "position_ids": pad(concat_ranges(np.zeros_like(lengths), lengths), 0),
            "target_ids": pad(targets, IGNORE_INDEX),
        }
    )

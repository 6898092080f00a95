"""Build per-block term postings in a single pass over the texts.

A document with several terms that share a prefix must count once for that prefix, so it is
attributed to the first of those terms in byte order and recorded in that term's ``opens``. Each
document belongs to one block, so summing over a prefix's terms across all blocks gives its exact
document frequency.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfspark.llm.arrays import (
    to_binary_array,
    to_list_array,
    changes,
    dense_ranks,
    from_binary_array,
    lengths_to_offsets,
    parent_indices,
)
from shelfspark.llm.tasks import map_chunks
from shelfspark.llm.words import Spans, between

BLOCK_BYTES = 16 * 2**20

_SCHEMA = "lang string, term binary, opens array<int>, uses map<string, long>"


def prefix_bytes(level: int) -> int:
    """Return the prefix length for a level. Shorter terms are complete at that level."""
    return 4 << level


def build_term_postings(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per ``lang`` and ``term`` for each block of about ``block_bytes`` of text.

    ``opens[level]`` counts the documents in which the term sorts first among those sharing its
    prefix, for every level up to the one where it is complete. ``uses`` maps each source to the
    term's occurrence count. A term is an ASCII-lowercased run of ASCII letters and non-ASCII
    characters. ``lang`` and ``source`` must not be null.
    """

    def process_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_block_postings, blocks)

    return map_chunks(
        docs.select("lang", "source", "text"), process_blocks, _SCHEMA, block_bytes
    )


def _build_block_postings(block: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, doc_indices, term_ids, occurrences = _document_terms(block["text"])
    langs = block["lang"].dictionary_encode()
    sources = block["source"].dictionary_encode()
    row_langs, row_terms, rows = _distinct_pairs(
        langs.indices.to_numpy()[doc_indices], term_ids
    )
    entry_rows, entry_sources, entry_indices = _distinct_pairs(
        rows, sources.indices.to_numpy()[doc_indices]
    )
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(row_langs),
            "term": vocabulary.take(row_terms),
            "opens": _count_prefix_documents(vocabulary, row_terms, doc_indices, rows),
            "uses": pa.MapArray.from_arrays(
                pa.array(lengths_to_offsets(np.bincount(entry_rows)), pa.int32()),
                sources.dictionary.take(entry_sources),
                np.bincount(entry_indices, occurrences).astype(np.int64),
            ),
        }
    )


def _document_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and sorted (document, term, count) triples as parallel arrays."""
    data, offsets = from_binary_array(pc.ascii_lower(texts))
    is_term_byte = between(data, "a", "z") | (data >= 0x80)
    spans = Spans.runs(data, offsets, is_term_byte)
    tokens = to_binary_array(
        data[is_term_byte], lengths_to_offsets(spans.ends - spans.starts)
    ).dictionary_encode()

    order = pc.sort_indices(tokens.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    pairs = parent_indices(spans.offsets) << 32
    pairs |= ranks[tokens.indices.to_numpy()]
    pairs.sort()
    run_starts = np.flatnonzero(changes(pairs))
    distinct = pairs[run_starts]
    occurrences = np.diff(run_starts, append=len(pairs))
    return (
        tokens.dictionary.take(order),
        distinct >> 32,
        distinct & 0xFFFFFFFF,
        occurrences,
    )


def _distinct_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return both components of the sorted distinct pairs, and each input pair's index among them."""
    radix = int(minor.max(initial=0)) + 1
    distinct, inverse = dense_ranks(major.astype(np.int64) * radix + minor)
    return *np.divmod(distinct.astype(np.int64), radix), inverse


def _count_prefix_documents(
    vocabulary: pa.Array,
    row_terms: np.ndarray,
    doc_indices: np.ndarray,
    rows: np.ndarray,
) -> pa.ListArray:
    """Compute ``opens`` for each posting row. ``rows`` must be ordered by document, then term."""
    lengths = pc.binary_length(vocabulary).to_numpy()[row_terms]
    level_counts = (
        np.searchsorted([prefix_bytes(level) for level in range(32)], lengths, "right")
        + 1
    )
    offsets = lengths_to_offsets(level_counts)
    doc_counts = np.zeros(offsets[-1], np.int32)
    for level in range(level_counts.max(initial=0)):
        prefixes = pc.binary_slice(
            vocabulary, 0, prefix_bytes(level)
        ).dictionary_encode()
        is_first = changes(doc_indices) | changes(
            prefixes.indices.to_numpy()[row_terms][rows]
        )
        active_rows = np.flatnonzero(level_counts > level)
        doc_counts[offsets[active_rows] + level] = np.bincount(
            rows, is_first, len(level_counts)
        )[active_rows]
        has_next_level = (level_counts > level + 1)[rows]
        doc_indices = doc_indices[has_next_level]
        rows = rows[has_next_level]
    return to_list_array(doc_counts, offsets)

"""Homomorphic fingerprints of a document's multiset of paragraphs.

Based on Bellare and Micciancio, "A new paradigm for collision-free hashing" (1997). Each paragraph
(a non-empty line) is hashed to a vector of 256 lanes, and a fingerprint is the sum of these vectors
modulo 2**32. It is independent of paragraph order, and paragraphs can be inserted or deleted
without reading the rest of the document.

The first 16 lanes of a paragraph's vector are a uniform hash used for equality checks. The other
240 are a count sketch of its phrases: its word trigrams, or all its words if it has fewer than
three. Similarity is estimated from the sketch, so paragraphs are weighted by length and an edited
paragraph still contributes its unchanged phrases. The hash is meant to distinguish documents, not
to resist deliberate collision attacks.

The column functions operate row by row, without a shuffle. A null text is treated as empty, and a
null fingerprint as the fingerprint of the empty text, which is all zeros.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName
from shelfspark.llm.arrays import (
    to_binary_array,
    from_binary_array,
    list_sums,
    parent_indices,
    window_hashes,
)
from shelfspark.llm.documents import coalesce_empty
from shelfspark.llm.neighbours import with_next_text
from shelfspark.llm.tasks import map_chunks, map_texts, ship_library
from shelfspark.llm.words import Spans, is_space

IDENTITY_LANES = 16
SKETCH_ROWS, SKETCH_WIDTH = 4, 60
LANES = IDENTITY_LANES + SKETCH_ROWS * SKETCH_WIDTH
PHRASE_WORDS = 3


def fingerprint(text: ColumnOrName) -> Column:
    """Return the 1,024-byte fingerprint of a full text."""
    return map_texts(
        lambda texts: _lanes_to_binary(_compute_fingerprints(texts)), text, "binary"
    )


def add_paragraphs(current: ColumnOrName, paragraphs: ColumnOrName) -> Column:
    """Return the fingerprint after adding the lines of ``paragraphs`` to the document."""
    return _combine(
        lambda a, b: _lanes_to_binary(a + b), current, fingerprint(paragraphs), "binary"
    )


def delete(current: ColumnOrName, paragraphs: ColumnOrName) -> Column:
    """Return the fingerprint after removing the lines of ``paragraphs`` from the document."""
    return _combine(
        lambda a, b: _lanes_to_binary(a - b), current, fingerprint(paragraphs), "binary"
    )


def estimate_similarity(one: ColumnOrName, other: ColumnOrName) -> Column:
    """Estimate the cosine similarity of two documents' phrase counts from their fingerprints.

    The result ranges from 0 to 1, with a standard error of about 0.065. Equal fingerprints score 1,
    and an empty document scores 0 against any non-empty one.
    """
    return _combine(_cosine_similarities, one, other, "double")


def compare_versions(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compare each document with its edited version, using the next document as a baseline.

    ``edit_fn`` builds the edited text from a document's text and that of the next ``doc_id``. Each
    row gets ``n_chars``, ``edited_sha256``, the hex-encoded ``fingerprint`` and
    ``edited_fingerprint``, and its similarity to the edited text (``near_edited``) and to the next
    text (``near_next``).

    Each text is hashed once, in full. Null ids sort last, ties are broken by text, duplicate rows
    are compared individually, and other columns are ignored. Empty input produces empty output.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        originals = np.zeros((1, LANES), np.uint32)
        for batch in batches:
            previous_row = originals[-1:]
            originals = _compute_fingerprints(batch["text"])
            edited = _compute_fingerprints(batch["edited"])
            successors = np.vstack([previous_row, originals[:-1]])
            result_columns = {
                "fingerprint": _lanes_to_hex(originals),
                "edited_fingerprint": _lanes_to_hex(edited),
                "near_edited": _cosine_similarities(originals, edited),
                "near_next": _cosine_similarities(originals, successors),
            }
            rows = pa.record_batch(
                {name: batch[name] for name in passthrough_columns} | result_columns
            )
            yield rows.filter(pc.invert(batch["lent"]))

    passthrough_columns = ["doc_id", "n_chars", "edited_sha256"]
    versions = (
        with_next_text(docs)
        .withColumn(
            "edited", coalesce_empty(edit_fn(F.col("text"), F.col("next_text")))
        )
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited_sha256", F.sha2("edited", 256))
        .drop("next_text")
    )
    result_ddl = "fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_chunks(
        versions,
        compare_batches,
        f"{versions[passthrough_columns].schema.toDDL()}, {result_ddl}",
    )


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    data, offsets = from_binary_array(texts)
    paragraphs = Spans.runs(data, offsets, data != ord("\n"))
    words = Spans.runs(data, offsets, ~is_space(data))
    return np.hstack(
        [_identity_lanes(paragraphs), _count_sketch(*_hash_phrases(words, paragraphs))]
    )


def _identity_lanes(paragraphs: Spans) -> np.ndarray:
    content = paragraphs.data.tobytes()
    digests = bytearray()
    for start, end in zip(paragraphs.starts, paragraphs.ends, strict=True):
        digests += hashlib.shake_128(content[start:end]).digest(4 * IDENTITY_LANES)
    paragraph_lanes = np.frombuffer(digests, "<u4").reshape(-1, IDENTITY_LANES)
    return list_sums(paragraph_lanes, paragraphs.offsets, np.uint32)


def _hash_phrases(words: Spans, paragraphs: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened phrase hashes and per-text offsets. Phrases never span paragraphs."""
    word_offsets = np.append(
        np.searchsorted(words.starts, paragraphs.starts), len(words.starts)
    )
    phrase_hashes, offsets = window_hashes(words.hashes(), word_offsets, PHRASE_WORDS)
    return phrase_hashes, offsets[paragraphs.offsets]


def _count_sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a count sketch per list of hashes. Each row uses 16 hash bits for the lane and sign."""
    sketch = np.zeros((len(offsets) - 1, SKETCH_ROWS, SKETCH_WIDTH), np.int32)
    bin_offsets = parent_indices(offsets) * 2 * SKETCH_WIDTH
    for row in range(SKETCH_ROWS):
        bins = (hashes >> 16 * row).astype(np.uint16) % (2 * SKETCH_WIDTH)
        counts = np.bincount(
            bin_offsets + bins, minlength=len(sketch) * 2 * SKETCH_WIDTH
        )
        sketch[:, row] = (counts[1::2] - counts[::2]).reshape(-1, SKETCH_WIDTH)
    return sketch.reshape(-1, SKETCH_ROWS * SKETCH_WIDTH).view(np.uint32)


def _cosine_similarities(one: np.ndarray, other: np.ndarray) -> pa.Array:
    a, b = (lanes.view(np.int32)[:, IDENTITY_LANES:] for lanes in (one, other))

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", left, right, dtype=np.float64)

    cosines = dot(a, b) / np.maximum(np.sqrt(dot(a, a) * dot(b, b)), 1)
    return pa.array(np.where((one == other).all(axis=1), 1.0, cosines.clip(0, 1)))


def _combine(
    combine_fn, one: ColumnOrName, other: ColumnOrName, result_type: str
) -> Column:
    def apply(left: pa.Array, right: pa.Array) -> pa.Array:
        return combine_fn(_decode_lanes(left), _decode_lanes(right))

    ship_library(SparkSession.active())
    return F.arrow_udf(apply, result_type)(one, other)


def _decode_lanes(fingerprints: pa.Array) -> np.ndarray:
    values, _ = from_binary_array(fingerprints.fill_null(bytes(4 * LANES)), "<u4")
    return values.reshape(len(fingerprints), LANES)


def _lanes_to_binary(lanes: np.ndarray) -> pa.Array:
    return to_binary_array(lanes.astype("<u4", copy=False), np.arange(len(lanes) + 1))


def _lanes_to_hex(lanes: np.ndarray) -> pa.Array:
    digits = np.frombuffer(
        lanes.astype("<u4", copy=False).tobytes().hex().encode(), np.uint8
    )
    return to_binary_array(digits, np.arange(len(lanes) + 1) * 8 * LANES).view(
        pa.string()
    )

"""Tests for homomorphic fingerprints."""

import hashlib
import math
import struct
from functools import reduce
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfspark.llm.arrays import extend_hash, from_binary_array
from shelfspark.llm.fingerprints import (
    compare_versions,
    delete,
    fingerprint,
    add_paragraphs,
    estimate_similarity,
)
from shelfspark.llm.neighbours import with_next_text
from shelfspark.llm.words import Spans, is_space
from shelfspark.sinks.workspace import session_settings
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import (
    assert_same_rows,
    create_df,
    sort_rows,
    largest_task_share,
    collect_sorted,
)


def reference_shingle_hashes(line: str) -> list[int]:
    """Hash each three-word shingle, zero-padding lines that have only one or two words."""
    data, offsets = from_binary_array(pa.array([line]))
    word_hashes = list(
        Spans.runs(data, offsets, ~is_space(data)).hashes().reshape(-1, 1)
    )
    word_hashes += [0] * (3 - len(word_hashes)) if word_hashes else []
    return [
        int(reduce(extend_hash, word_hashes[i : i + 3])[0])
        for i in range(len(word_hashes) - 2)
    ]


def plain_fingerprint(text: str | None) -> bytes:
    lanes = [0] * 256
    for line in filter(None, (text or "").split("\n")):
        line_hash = struct.unpack("<16I", hashlib.shake_128(line.encode()).digest(64))
        for lane, value in enumerate(line_hash):
            lanes[lane] += value
        for shingle_hash, row in product(reference_shingle_hashes(line), range(4)):
            lane, sign = divmod((shingle_hash >> 16 * row) % 2**16 % 120, 2)
            lanes[16 + 60 * row + lane] += 1 if sign else -1
    return struct.pack("<256I", *(lane % 2**32 for lane in lanes))


def test_fingerprints_match_reference_on_edge_cases(spark):
    result_df = documents(spark, make_edge_case_rows()).select(
        "doc_id", fingerprint("text")
    )
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, plain_fingerprint(text)) for doc_id, text in make_edge_case_rows()
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_fingerprint_ignores_paragraph_order_but_not_multiplicity(spark):
    pairs = [
        ("a\nb\nc", "c\n\na\nb\n", True),
        ("a\nb", "a\na\nb", False),
        ("a b", "b a", False),
        ("a\n" * 2**16, "", False),
        (None, "", True),
    ]
    pairs_df = create_df(spark, pairs, "one string, other string, same boolean")
    results = pairs_df.select(
        fingerprint("one") == fingerprint("other"), "same"
    ).collect()
    assert all(actual == expected for actual, expected in results)


def test_adds_and_deletes_paragraphs_incrementally(spark):
    stored_df = spark.range(1).select(fingerprint(F.lit("a\nb\nb")).alias("old"))
    updated = delete(add_paragraphs("old", F.lit("c\nd")), F.lit("b\nd"))
    built_from_null = add_paragraphs(F.lit(None).cast("binary"), F.lit("c\nb\na"))
    assert collect_sorted(stored_df.select(updated, built_from_null)) == [
        (plain_fingerprint("a\nb\nc"),) * 2
    ]


def test_similarity_approximates_paragraph_overlap(spark):
    def make_lines(start: int) -> str:
        return "\n".join(f"line {n}" for n in range(start, start + 100))

    pairs = [
        (make_lines(0), make_lines(shift), 1 - shift / 100)
        for shift in (0, 10, 50, 100)
    ]
    pairs += [(None, "", 1.0), ("", "a", 0.0)]
    pairs_df = create_df(spark, pairs, "one string, other string, share double")
    results = pairs_df.select(
        estimate_similarity(fingerprint("one"), fingerprint("other")), "share"
    ).collect()
    for actual, expected in results:
        assert 0 <= actual <= 1 and actual == pytest.approx(
            expected, abs=0.15 * (expected < 1)
        )


def test_similarity_reflects_edits_within_paragraphs_and_weights_by_length(spark):
    def make_paragraph(start: int) -> str:
        return " ".join(f"w{n}" for n in range(start, start + 400))

    pairs = [
        (make_paragraph(0), make_paragraph(shift), 1 - shift / 400)
        for shift in (1, 100, 200, 400)
    ]
    pairs.append(
        (f"{make_paragraph(0)}\na\nb\nc", f"{make_paragraph(0)}\nx\ny\nz", 0.99)
    )
    pairs.append(
        (f"{make_paragraph(0)}\na\nb\nc", f"{make_paragraph(400)}\na\nb\nc", 0.01)
    )
    pairs_df = create_df(spark, pairs, "one string, other string, share double")
    results = pairs_df.select(
        estimate_similarity(fingerprint("one"), fingerprint("other")), "share"
    ).collect()
    assert all(
        actual == pytest.approx(expected, abs=0.15) for actual, expected in results
    )


@pytest.mark.parametrize("text", ["", "\n\n", " \n\t"])
def test_fingerprint_handles_batch_with_no_words(spark, text):
    assert collect_sorted(spark.range(1).select(fingerprint(F.lit(text)))) == [
        (plain_fingerprint(text),)
    ]


def reference_similarity(left: bytes, right: bytes) -> float:
    a, b = (struct.unpack("<256i", lanes)[16:] for lanes in (left, right))
    cosine = sum(x * y for x, y in zip(a, b, strict=True)) / max(
        math.hypot(*a) * math.hypot(*b), 1
    )
    return 1.0 if left == right else max(0.0, min(cosine, 1.0))


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(7, "alone")], []], ids=["odd", "one", "none"]
)
def test_compares_each_document_with_edited_version_and_next_document(spark, rows):
    sorted_rows = sort_rows((doc_id, text or "") for doc_id, text in rows)
    expected = []
    for (doc_id, text), (_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1], strict=True
    ):
        edited = f"{text[:50]}\n{next_text[:9]}"
        original_fp, edited_fp, next_fp = map(
            plain_fingerprint, (text, edited, next_text)
        )
        digest = hashlib.sha256(edited.encode()).hexdigest()
        similarities = reference_similarity(
            original_fp, edited_fp
        ), reference_similarity(original_fp, next_fp)
        expected.append(
            (
                doc_id,
                len(text),
                digest,
                original_fp.hex(),
                edited_fp.hex(),
                *similarities,
            )
        )

    def edit(text, next_text):
        return F.concat_ws("\n", F.substring(text, 1, 50), F.substring(next_text, 1, 9))

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_same_rows(
            compare_versions(documents(spark, rows), edit).collect(), expected
        )


def test_pairs_adjacent_documents_in_size_bounded_partitions(spark):
    rows = [(n * n - 1000, f"{n:036d}") for n in range(500)]
    paired_df = with_next_text(documents(spark, rows), slice_bytes=2000).where(
        "NOT lent"
    )
    expected = [(*row, rows[(n + 1) % 500][1]) for n, row in enumerate(rows)]
    assert (
        collect_sorted(paired_df.drop("lent")) == expected
        and largest_task_share(paired_df) == 20 / 500
    )

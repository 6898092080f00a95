"""Tests for the Merkle manifest against a pure Python reference tree built level by level."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import manifest
from shelfspark.llm.manifest import (
    FIELDS,
    audit_copy,
    audit_rows,
    compute_root_from_proof,
    leaf_digest,
    build_merkle_manifest,
)
from shelfspark.sinks.workspace import materialize, session_settings
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, make_edge_case_rows
from tests.support import (
    NO_OPTIMIZATIONS_CONF,
    create_df,
    sort_rows,
    largest_task_share,
    collect_sorted,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
INTERNAL_COLUMN_NAMES = "leaf leaves tree root subroot proof position width number children other_leaf".split()


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            positions[leaf_index], offset = divmod(positions[leaf_index], fan_out)
            group = groups[positions[leaf_index]]
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes = [digest(*group) for group in groups]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fan_out: int = 8) -> list[tuple]:
    """Return each row with its leaf hash, subroot, root and inclusion proof."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, plain_leaf(row))
    ):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = [
        reference_merkle_tree(list(map(plain_leaf, rows_by_lang[lang])), fan_out)
        for lang in langs
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (row, plain_leaf(row), subroot, root, proof + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(
            langs, trees, subroot_proofs, strict=True
        )
        for row, proof in zip(rows_by_lang[lang], proofs, strict=True)
    ]


def plain_fold(node: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def make_synthetic_rows(counts_by_lang: dict[str | None, int]) -> list[tuple]:
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        (7 * n % 1009 - 9, f"s{n % 3}", lang, n, f"Text {n}")
        for n, lang in enumerate(langs)
    ]


ROW_COUNTS_BY_LANG = {
    None: 9,
    "": 1,
    "en": 130,
    "de": 64,
    "Z": 65,
    "é": 8,
    "😀": 2,
    "￠": 1,
    "/": 7,
}
EDGE_CASE_ROWS = [
    (doc_id, None, "odd", None, text) for doc_id, text in make_edge_case_rows()
]


@pytest.mark.parametrize(
    ("rows", "fan_out"),
    [
        (make_synthetic_rows(ROW_COUNTS_BY_LANG) + EDGE_CASE_ROWS, 8),
        (make_synthetic_rows(ROW_COUNTS_BY_LANG), 3),
        (make_synthetic_rows({"en": 1}), 8),
        (make_synthetic_rows({None: 9}), 8),
    ],
    ids=["odd", "deep", "one row", "one language"],
)
def test_proofs_match_reference(spark, rows, fan_out):
    extra_columns = (
        F.lit("extra").alias(name)
        for name in (*COLLIDING_COLUMN_NAMES, *INTERNAL_COLUMN_NAMES)
    )
    manifest_df = build_merkle_manifest(
        create_df(spark, rows, SCHEMA).select("*", *extra_columns), fan_out=fan_out
    )
    expected = ((row[0], *rest) for row, *rest in reference_manifest(rows, fan_out))
    assert collect_sorted(manifest_df) == sort_rows(expected)


def test_only_changed_rows_fail_the_audit(spark):
    rows = make_synthetic_rows({"en": 20, "de": 1}) + EDGE_CASE_ROWS
    docs_df = create_df(spark, rows, SCHEMA).withColumn(
        "seen", F.replace("text", F.lit("1"), F.lit("2"))
    )
    audit_df = audit_rows(docs_df.fillna("", "seen"), {"text": "seen"})

    expected = []
    for row, _, _, _, proof in reference_manifest(rows):
        observed_text = (row[4] or "").replace("1", "2")
        computed_root = plain_fold(plain_leaf((*row[:4], observed_text)), proof)
        expected.append(
            (
                row[0],
                digest(*map("".join, proof)),
                computed_root,
                observed_text == row[4],
            )
        )
    assert collect_sorted(
        audit_df, "doc_id", "proof_sha256", "folded_root", "verified"
    ) == sort_rows(expected)


def test_stored_proof_verifies_row_independently(spark):
    docs_df = create_df(spark, make_synthetic_rows({"en": 12}), SCHEMA)
    manifest_df = materialize(build_merkle_manifest(docs_df))
    is_verified = compute_root_from_proof(leaf_digest(*FIELDS), "proof") == F.col(
        "root"
    )
    assert docs_df.join(manifest_df, "doc_id").where(is_verified).count() == 12


def test_audit_copy_detects_tampering_against_trusted_root(spark):
    rows = [(n, "web", "en", 4, "Text") for n in range(1, 6)] + EDGE_CASE_ROWS
    manifest_df = materialize(build_merkle_manifest(create_df(spark, rows, SCHEMA)))
    root = reference_manifest(rows)[0][3]

    # Simulate tampering. The leaf hash of document 4 is rewritten to match its modified text.
    altered_row, forged_row, added_row = (
        (n, "web", "en", 4, "text") for n in (1, 4, 6)
    )
    copy_rows = [
        altered_row,
        rows[2],
        rows[2],
        forged_row,
        rows[4],
        added_row,
        *EDGE_CASE_ROWS,
    ]
    copy_rows.remove((-5, None, "odd", None, "twice"))
    extra_columns = (
        F.lit("extra").alias(name)
        for name in (*COLLIDING_COLUMN_NAMES, *INTERNAL_COLUMN_NAMES, "surplus")
    )
    copy_df = create_df(spark, copy_rows, SCHEMA).select("*", *extra_columns)
    tampered_manifest_df = manifest_df.replace(
        plain_leaf(rows[3]), plain_leaf(forged_row), "leaf"
    )

    expected = {row[0]: ("intact", 0, 0) for row in rows} | {
        1: ("altered", 1, 1),
        2: ("missing", 1, 0),
        3: ("added", 0, 1),
        4: ("forged", 0, 1),
        6: ("added", 0, 1),
        -5: ("missing", 1, 0),
    }
    audit_df = audit_copy(copy_df, tampered_manifest_df, root)
    assert collect_sorted(audit_df) == sort_rows(
        (doc_id, *rest) for doc_id, rest in expected.items()
    )
    assert audit_copy(copy_df.limit(0), manifest_df.limit(0), root).collect() == []


def test_pointer_jumping_takes_logarithmic_rounds_without_skew(spark, monkeypatch):
    max_task_shares = []

    def record_skew_and_materialize(df):
        if "target" in df.columns:
            max_task_shares.append(largest_task_share(df.select("node")))
        return materialize(df)

    monkeypatch.setattr(manifest, "materialize", record_skew_and_materialize)
    docs_df = spark.range(8_000).selectExpr("id AS doc_id", "'en' AS lang")
    with session_settings(spark, NO_OPTIMIZATIONS_CONF):
        manifest_df = build_merkle_manifest(docs_df, ["doc_id"], fan_out=4)
        assert collect_sorted(manifest_df.groupBy(F.size("proof")).count()) == [
            (7, 8_000)
        ]
    assert len(max_task_shares) == 3 and max(max_task_shares) < 0.15


def test_empty_input_returns_no_rows(spark):
    assert audit_rows(create_df(spark, [], SCHEMA), {}).collect() == []

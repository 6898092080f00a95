"""A Merkle manifest of a dataset: one root digest and an inclusion proof for every row.

Each language has a tree over its rows, ordered by id, and a top-level tree combines those subroots.
Each level hashes groups of consecutive nodes. All digests are SHA-256 in lower-case hex and are
concatenated as hex strings.

Proofs are built by pointer jumping. Each node starts with a pointer to its parent and a proof
segment holding its siblings. A self-join replaces each pointer with its target's pointer and
appends the target's segment, which doubles the distance covered. A tree of height ``h`` therefore
needs ``log2(h)`` self-joins. Nothing points to a leaf, so the leaves, which outnumber all other
nodes, are joined only once, at the end.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName, all_of, as_column, first_match
from shelfspark.operators.frequent import get_shuffle_partitions
from shelfspark.operators.ordering import with_row_number
from shelfspark.operators.salting import PARTS_PER_PARTITION
from shelfspark.sinks.workspace import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8

# Nodes near the root are hot join keys, so they are salted with one replica per this many pointers.
_POINTERS_PER_COPY = 8


def leaf_digest(*fields: ColumnOrName) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    strings = (as_column(field).cast("string") for field in fields)
    length_prefixed = (
        F.concat(F.octet_length(value), F.lit(":"), value) for value in strings
    )
    return _digest(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root from a leaf and its proof, without reading any other row."""
    return F.aggregate(
        proof, as_column(leaf), lambda acc, step: _digest(step.before, acc, step.after)
    )


def proof_digest(proof: ColumnOrName) -> Column:
    """Hash all sibling digests in a proof, from the leaf upwards and from left to right."""
    return _digest(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step.before, step.after)), ""
        )
    )


def build_merkle_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    fan_out: int = FAN_OUT,
    **extra_columns: Column,
) -> DataFrame:
    """Return ``doc_id``, ``leaf``, any extra columns, ``subroot``, ``root`` and ``proof`` per row.

    A proof lists, level by level, the siblings ``before`` and ``after`` the path to the root. The
    last group of a level is hashed even if it has only one node, but a single-node level is the
    tree's root. ``extra_columns`` are named expressions over ``docs``, evaluated in the same single
    scan of the texts.

    Null and empty values hash differently in every field, and texts of any length are hashed in
    full. A null ``lang`` gets its own tree, which sorts first; the others follow in UTF-8 byte
    order. Null ids sort last, ties are broken by leaf digest, and each duplicate row gets its own
    leaf. Other columns are ignored, and empty input produces an empty manifest.
    """
    if fan_out < 2:
        raise ValueError("a run needs room for at least two nodes")
    extras = (value.alias(name) for name, value in extra_columns.items())
    row = F.struct("doc_id", leaf_digest(*fields).alias("leaf"), *extras)
    tree_key = F.coalesce(F.concat(F.lit("+"), "lang"), F.lit(""))
    leaves = materialize(docs.select(tree_key.alias("tree"), row.alias("row")))
    leaves = leaves.withColumns(
        {"digest": F.col("row.leaf"), "leaves": F.lit(1).cast("long")}
    )
    levels = _build_tree_levels(
        leaves, [F.asc_nulls_last("row.doc_id"), "digest"], "row", 0, fan_out
    )

    subroots = levels[-1].withColumns({"lang": F.col("tree"), "tree": F.lit("")})
    top_levels = _build_tree_levels(
        subroots.drop("children"), ["lang"], "node", len(levels), fan_out
    )
    (root,) = top_levels[-1].agg(F.max("digest")).first()

    pointers = [
        _parent_pointers(level, F.lit(None).cast("string"))
        for level in (*levels[1:], *top_levels[1:])
    ]
    pointers.append(_parent_pointers(top_levels[0], F.col("child.digest")))
    paths = _jump_to_root(
        reduce(DataFrame.union, pointers), top_levels[-1], len(pointers), fan_out
    )

    leaf_parents = levels[0].select("node", "children", "is_hashed")
    return (
        leaf_parents.join(
            paths.select("node", "subroot", "segment").hint("merge"), "node"
        )
        .select("*", F.posexplode("children").alias("place", "child"))
        .select(
            "child.row.*",
            "subroot",
            F.lit(root).cast("string").alias("root"),
            F.concat(_proof_segment(), "segment").alias("proof"),
        )
    )


def audit_rows(
    docs: DataFrame,
    overrides: Mapping[str, ColumnOrName],
    fields: Sequence[str] = FIELDS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Verify an alternative version of every row against the manifest of ``docs``.

    ``overrides`` maps each field that may differ to the column with its alternative value. Returns
    the manifest plus ``proof_sha256``, ``folded_root`` (the root recomputed from the alternative
    version) and ``verified`` (whether that matches the manifest's root).
    """
    is_unchanged = all_of(
        F.col(name).eqNullSafe(as_column(value)) for name, value in overrides.items()
    )
    other_leaf = F.when(
        ~is_unchanged, leaf_digest(*(overrides.get(name, name) for name in fields))
    )
    return (
        build_merkle_manifest(docs, fields, fan_out, other_leaf=other_leaf)
        .withColumn("proof_sha256", proof_digest("proof"))
        .withColumn(
            "folded_root",
            compute_root_from_proof(F.coalesce("other_leaf", "leaf"), "proof"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
        .drop("other_leaf")
    )


def audit_copy(
    copy: DataFrame,
    manifest: DataFrame,
    trusted_root: str,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Verify a delivered dataset and its stored manifest against ``trusted_root``.

    Each ``doc_id`` in either input gets counts of ``missing`` and ``added`` rows and a ``status``:
    ``missing``, ``added``, ``altered`` (both), ``intact`` (neither), or ``forged`` if any of its
    proofs fails verification. Proofs only cover individual rows. To detect a row that was removed
    or duplicated together with its proof, run ``build_merkle_manifest`` on the copy and compare
    the roots.

    Duplicate rows must occur equally often in both inputs, and null ids are grouped as one id. Rows
    are hashed in full during the scan, and equal digests are pre-aggregated before the shuffle.
    Other columns are ignored, and two empty inputs produce empty output.
    """
    is_proof_valid = compute_root_from_proof("leaf", "proof").eqNullSafe(trusted_root)
    expected = manifest.select(
        "doc_id", "leaf", -is_proof_valid.cast("int"), ~is_proof_valid
    )
    actual = copy.select("doc_id", leaf_digest(*fields), F.lit(1), F.lit(False))
    entries = expected.union(actual).toDF("doc_id", "leaf", "surplus", "is_forged")

    is_forged = F.bool_or("is_forged").alias("is_forged")
    surplus = F.col("surplus")
    leaf_diffs = entries.groupBy("doc_id", "leaf").agg(
        F.sum(surplus).alias("surplus"), is_forged
    )
    doc_diffs = leaf_diffs.groupBy("doc_id").agg(
        F.sum(F.greatest(-surplus, F.lit(0))).alias("missing"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("added"),
        is_forged,
    )
    has_missing = F.col("missing") > 0
    has_added = F.col("added") > 0
    cases = [
        (F.col("is_forged"), "forged"),
        (has_missing & has_added, "altered"),
        (has_missing, "missing"),
    ]
    status = first_match([*cases, (has_added, "added")], "intact")
    return doc_diffs.select("doc_id", status.alias("status"), "missing", "added")


def _digest(*parts: ColumnOrName) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _build_tree_levels(
    nodes: DataFrame,
    order: Sequence[ColumnOrName],
    label: str,
    height: int,
    fan_out: int,
) -> list[DataFrame]:
    """Build one or more levels above ``nodes``, until every ``tree`` is reduced to a single node.

    Shorter trees are padded by repeating their root without rehashing, so all have the same height.
    ``label`` is the column that identifies each input node in its parent's ``children``.
    """
    numbered = with_row_number(nodes, ["tree"], order, "number")
    nodes = numbered.withColumns(
        {"position": F.col("number") - 1, "width": F.col("group_rows")}
    )
    levels = [materialize(_build_parent_level(nodes, label, height, fan_out))]
    (max_width,) = levels[0].agg(F.max("width")).first()
    while fan_out ** (len(levels) - 1) < (max_width or 0):
        levels.append(
            materialize(
                _build_parent_level(levels[-1], "node", height + len(levels), fan_out)
            )
        )
    return levels


def _build_parent_level(
    nodes: DataFrame, label: str, height: int, fan_out: int
) -> DataFrame:
    """Build a parent ``node`` per group of siblings. ``width`` is the level's node count per tree."""
    siblings = F.collect_list(F.struct("position", "digest", "leaves", label))
    children = F.array_sort(
        siblings, lambda a, b: (a.position - b.position).cast("int")
    )
    digests = F.array_join("children.digest", "")
    is_hashed = F.col("width") > 1
    return (
        nodes.groupBy(
            F.expr(f"position DIV {fan_out}").alias("position"), "tree", "width"
        )
        .agg(children.alias("children"), F.sum("leaves").alias("leaves"))
        .select(
            F.concat_ws("/", "position", F.lit(height), "tree").alias("node"),
            "tree",
            "position",
            F.expr(f"(width + {fan_out - 1}) DIV {fan_out}").alias("width"),
            F.when(is_hashed, _digest(digests)).otherwise(digests).alias("digest"),
            is_hashed.alias("is_hashed"),
            "leaves",
            "children",
        )
    )


def _proof_segment() -> Column:
    """Return the proof segment for the child at ``place``: one step, or none under a padding node."""
    digests = F.col("children.digest")
    child_index = F.col("place")
    before = F.array_join(F.slice(digests, 1, child_index), "").alias("before")
    after = F.array_join(F.slice(digests, child_index + 2, F.size(digests)), "").alias(
        "after"
    )
    return F.array_repeat(F.struct(before, after), F.col("is_hashed").cast("int"))


def _parent_pointers(level: DataFrame, subroot: Column) -> DataFrame:
    """Explode a level into its children, each with a ``target`` pointer to its parent."""
    return level.select("*", F.posexplode("children").alias("place", "child")).select(
        "child.node",
        "child.leaves",
        F.col("node").alias("target"),
        F.col("leaves").alias("target_leaves"),
        _proof_segment().alias("segment"),
        subroot.alias("subroot"),
    )


def _jump_to_root(
    pointers: DataFrame, root: DataFrame, distance: int, fan_out: int
) -> DataFrame:
    """Apply pointer jumping until every pointer covers ``distance``. The root points to itself."""
    max_salts = PARTS_PER_PARTITION * get_shuffle_partitions(pointers.sparkSession)

    def salt_count(leaf_count_col: str) -> Column:
        return F.least(
            F.ceil(F.col(leaf_count_col) / (fan_out * _POINTERS_PER_COPY)),
            F.lit(max_salts),
        )

    pointers = pointers.union(
        root.select("node", "leaves", "node", "leaves", F.array(), F.lit(None))
    )
    for _ in range((distance - 1).bit_length()):
        sources = pointers.withColumn(
            "copy", F.pmod(F.xxhash64("node"), salt_count("target_leaves"))
        )
        targets = pointers.select(
            F.col("node").alias("target"),
            F.explode(F.sequence(F.lit(0), salt_count("leaves") - 1)).alias("copy"),
            F.struct("target", "target_leaves", "segment", "subroot").alias("onward"),
        )
        pointers = materialize(
            sources.join(targets.hint("merge"), ["target", "copy"]).select(
                "node",
                "leaves",
                "onward.target",
                "onward.target_leaves",
                F.concat("segment", "onward.segment").alias("segment"),
                F.coalesce("subroot", "onward.subroot").alias("subroot"),
            )
        )
    return pointers

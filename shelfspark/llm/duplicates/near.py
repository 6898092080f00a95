"""Near-duplicate detection by min-max hashing, with every match verified on the full shingle sets.

No step enumerates a bucket's candidate pairs, and no task holds more than two blocks of sets:

1. Documents with identical shingle sets collapse into one *node*. Node signatures are split into
   LSH bands, and nodes that share a band fall into the same *bucket*.
2. Each node is assigned a *leader*, the node with the most collisions in any of its buckets. A
   leader's followers are partitioned into blocks, the leader is replicated to each block, and exact
   similarity is computed per block. This resolves a group of any size whose members are similar to
   their leader.
3. A bucket is unresolved if it spans multiple blocks and its nodes are not yet all linked. An exact
   upper bound on the overlap prunes the nodes that cannot gain a link. Candidates with the same
   leader are compared once, however many bands they share; only the rest are compared per bucket.
4. The connected components of the resulting graph are the duplicate clusters.

Sets and shingles are identified by 64-bit hashes. A null or blank text has no shingles and matches
nothing. Null ids sort last, and columns other than ``doc_id`` and ``text`` are ignored.
Empty input produces empty output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.amounts import coalesce_zero
from shelfspark.functions.conditions import all_of, all_not_null
from shelfspark.llm.arrays import to_list_array, from_list_array, list_sums
from shelfspark.llm.documents import row_key, row_struct
from shelfspark.llm.duplicates.min_max import SimilarityConfig
from shelfspark.llm.tasks import map_groups, map_texts
from shelfspark.operators.components import connected_components
from shelfspark.operators.joins import attach
from shelfspark.operators.membership import BloomKeyFilter
from shelfspark.operators.ordering import top_n_per_group
from shelfspark.sinks.workspace import materialize

BLOCK_SETS = 128
# A set adds one unit of load to its block per this many shingles, with a minimum of one.
_SHINGLES_PER_SET = 4096
# Step 3 replicates each set once per other block in its group. Beyond this many blocks, they
# therefore grow in size instead of number, up to ``_LARGE_BLOCK_SIZE * block_sets`` sets of
# ``_SMALL_SET_SIZE`` shingles.
_SMALL_BLOCK_COUNT = 8
_LARGE_BLOCK_SIZE = 16
_SMALL_SET_SIZE = 512


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that
    document. Exact duplicate rows all get the same result.
    """
    return _cluster_documents(docs, rule, block_sets).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Keep exactly one row per cluster, with all columns unchanged. Exact duplicates collapse too.

    Only dropped rows, exact duplicates and a few Bloom filter false positives are shuffled. All
    other rows stay in the task that reads them.
    """
    key_counts = (
        _cluster_documents(docs, rule, block_sets).groupBy("key", "kept").count()
    )
    affected = materialize(key_counts.where(~F.col("kept") | (F.col("count") > 1)))
    rows = BloomKeyFilter(affected, "key").mark(
        docs.select(_row_key(), row_struct()), "is_affected", "key"
    )
    deduplicated = top_n_per_group(
        rows.where("is_affected"), ["key"], ["row.doc_id"], 1
    )
    retained = deduplicated.join(
        affected.where("NOT kept").hint("merge"), "key", "left_anti"
    )
    return rows.where("NOT is_affected").select("row.*").union(retained.select("row.*"))


def _row_key() -> Column:
    return row_key("doc_id", "text").alias("key")


def _cluster_documents(
    docs: DataFrame, rule: SimilarityConfig, block_sets: int
) -> DataFrame:
    texts = docs.select(_row_key(), "doc_id", "text")
    signature_type = "struct<node: long, size: long, buckets: array<long>>"
    signature = map_texts(
        partial(_compute_signatures, rule), "text", signature_type
    ).alias("signature")
    signatures = materialize(
        texts.select("*", signature).select("key", "doc_id", "signature.*")
    )

    members = materialize(_find_colliding_buckets(signatures))
    shingle_sets = materialize(_attach_shingles(texts, members, rule))
    labels = materialize(_link_to_leaders(shingle_sets, rule, block_sets))
    unresolved = materialize(_filter_unresolved_buckets(members, labels))
    candidates = materialize(_prune_candidates(unresolved, shingle_sets, rule.percent))
    components = _merge_labels(
        labels, _link_remaining_candidates(candidates, shingle_sets, rule, block_sets)
    )

    node_component = F.when(F.col("size") > 0, F.coalesce("component", "label", "node"))
    component = F.coalesce(node_component, "key").alias("component")
    rows = attach(signatures, components, "node", "left").select(
        "key", "doc_id", "size", component
    )
    rows = materialize(rows)
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first")
    return attach(rows, rows.groupBy("component").agg(first_doc), "component").select(
        "key",
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first.key")).alias("kept"),
    )


def _compute_signatures(rule: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets = rule.shingle_sets(texts)
    buckets = rule.buckets(rule.signatures(shingles, offsets)).view(np.int64)
    columns = {
        "node": list_sums(shingles, offsets, np.uint64).view(np.int64),
        "size": np.diff(offsets),
        "buckets": to_list_array(
            buckets.reshape(-1), np.arange(len(texts) + 1) * rule.bands
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_colliding_buckets(signatures: DataFrame) -> DataFrame:
    """Return the nodes of each multi-node ``bucket``, with one document ``key`` per node."""
    entries = (
        signatures.where(F.col("size") > 0)
        .select("key", "node", "size", F.explode("buckets").alias("bucket"))
        .where(all_not_null("bucket"))
    )
    counts = entries.groupBy("bucket").agg(
        F.count("*").alias("count"), _has_multiple_values("node")
    )
    colliding = materialize(
        counts.where((F.col("count") > 1) & F.col("varies")).drop("varies")
    )
    prefiltered = BloomKeyFilter(colliding, "bucket").keep(entries, "bucket")
    nodes = prefiltered.groupBy("bucket", "node", "size").agg(F.min("key").alias("key"))
    return attach(nodes, colliding, "bucket")


def _choose_leaders(members: DataFrame) -> DataFrame:
    """Assign each node a ``leader``: the node with the most collisions in any of its buckets.

    That node is the closest to the original from which the near-duplicates derive.
    """
    scored = members.withColumn(
        "collisions", F.sum("count").over(Window.partitionBy("node"))
    )
    bucket_leaders = scored.groupBy("bucket").agg(
        F.max(F.struct("collisions", "node")).alias("best")
    )
    followers = attach(members, bucket_leaders, "bucket").groupBy("key")
    assignments = followers.agg(F.max(F.struct("best", "node", "size")).alias("own"))
    return assignments.select(
        "key", "own.node", "own.size", F.col("own.best.node").alias("leader")
    )


def _attach_shingles(
    texts: DataFrame, members: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return each member's ``leader`` and ``shingles``. Texts are rescanned but not shuffled."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingles, offsets = rule.shingle_sets(batch)
        return to_list_array(shingles.view(np.int64), offsets)

    prefiltered = BloomKeyFilter(members, "key").keep(texts, "key")
    shingles = map_texts(compute_shingles, "text", "array<long>").alias("shingles")
    deduplicated = top_n_per_group(
        prefiltered.select("key", "doc_id", shingles), ["key"], ["doc_id"], 1
    )
    return deduplicated.join(_choose_leaders(members), "key").select(
        "node", "size", "leader", "shingles"
    )


def _link_to_leaders(
    shingle_sets: DataFrame, rule: SimilarityConfig, block_sets: int
) -> DataFrame:
    """Return each follower's ``block`` and ``label``, which is its leader if they are connected."""
    groups = shingle_sets.groupBy("leader").agg(
        _block_count(F.sum(_load()), block_sets).alias("blocks")
    )
    followers = attach(shingle_sets, groups, "leader").withColumn(
        "part", F.pmod("node", "blocks")
    )
    leaders = shingle_sets.withColumn("leader", F.col("node")).join(groups, "leader")
    leader_replicas = leaders.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block_rows = followers.withColumn("guest", F.lit(False)).unionByName(
        leader_replicas.withColumn("guest", F.lit(True))
    )
    return _link_blocks(
        block_rows.withColumn("block", F.xxhash64("leader", "part")), rule
    )


def _filter_unresolved_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled members of buckets that may still contain an unchecked match."""
    labelled = attach(members, labels, "node")
    buckets = labelled.groupBy("bucket").agg(
        _has_multiple_values("label", "block"), F.min("size").alias("smallest")
    )
    unresolved = attach(labelled, buckets.where("varies"), "bucket")
    return unresolved.select("bucket", "node", "label", "size", "smallest")


def _prune_candidates(
    unresolved: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold even with their bucket's smallest set.

    A shingle unique to one of these nodes cannot contribute to any intersection. This rules out
    heavily edited copies and documents that only share a passage.
    """
    unresolved_sets = shingle_sets.join(unresolved.select("node"), "node", "left_semi")
    unique_counts = (
        unresolved_sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("owner"), _has_multiple_values("node"))
        .where(~F.col("varies"))
        .groupBy(F.col("owner").alias("node"))
        .agg(F.count("*").alias("private"))
    )
    nodes = unresolved_sets.select("node", "leader").join(unique_counts, "node", "left")
    size = F.col("size")
    max_overlap = F.col("size") - coalesce_zero("private")
    min_union = F.greatest(size, size + F.col("smallest") - max_overlap)
    return unresolved.join(nodes, "node").where(
        100 * max_overlap >= threshold_percent * min_union
    )


def _link_remaining_candidates(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    rule: SimilarityConfig,
    block_sets: int,
) -> DataFrame:
    """Find all remaining links within each bucket.

    Nodes are compared in groups, and no comparison is needed within a single ``part`` of a group:
    a leader's followers are split into parts by label, and a bucket's nodes by leader. A group's
    largest part is its core. Each non-core block is paired once with every other block. The shingle
    sets are joined last.
    """
    by_leader = candidates.select(
        F.xxhash64("leader"), "label", "node", "label", "size"
    ).distinct()
    by_bucket = candidates.select("bucket", "leader", "node", "label", "size")
    members = by_bucket.union(by_leader).toDF("group", "part", "node", "label", "size")

    def count_blocks(load: Column, fine_load: Column) -> Column:
        capped_count = F.least(
            _block_count(2 * load, block_sets), F.lit(_SMALL_BLOCK_COUNT)
        )
        return F.greatest(
            capped_count, _block_count(fine_load, _LARGE_BLOCK_SIZE * block_sets)
        )

    fine_load = F.ceil(F.col("size") / _SMALL_SET_SIZE)
    parts = members.groupBy("group", "part").agg(
        F.sum(_load()).alias("load"), F.sum(fine_load).alias("fine")
    )
    largest = F.max(F.struct("load", "fine", "part"))
    groups = parts.groupBy("group").agg(
        largest.part.alias("core"),
        count_blocks(F.sum("load") - largest.load, F.sum("fine") - largest.fine).alias(
            "loose_blocks"
        ),
        count_blocks(largest.load, largest.fine).alias("core_blocks"),
    )
    in_core = F.col("part") == F.col("core")
    n_non_core = F.col("loose_blocks")
    n_core = F.col("core_blocks")
    block_index = F.when(in_core, n_non_core + F.pmod("node", n_core)).otherwise(
        F.pmod("node", n_non_core)
    )
    partners = F.sequence(
        F.lit(0), F.when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1
    )
    block_rows = (
        attach(members, groups.where(n_non_core > 0), "group")
        .join(shingle_sets.select("node", "shingles"), "node")
        .withColumn("partner", F.explode(F.array_remove(partners, block_index)))
        .withColumn(
            "block", F.xxhash64("group", F.sort_array(F.array(block_index, "partner")))
        )
    )
    return _link_blocks(
        block_rows.withColumns({"node": F.col("label"), "guest": F.lit(False)}), rule
    )


def _merge_labels(labels: DataFrame, remaining_links: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each node whose label is linked to other labels."""
    label_links = labels.join(
        labels.select(F.col("label").alias("node")).distinct(), "node"
    )
    edges = label_links.unionByName(remaining_links).select(
        "node", F.col("label").alias("other")
    )
    return attach(
        labels, connected_components(edges).toDF("label", "component"), "label", "left"
    )


def _link_blocks(block_rows: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Label each ``node`` with the first node in its ``block`` that it is connected to.

    A replicated leader (``guest``) sorts first and is excluded from the output.
    """

    def label_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("guest", "descending"), ("node", "ascending")])
        labels = block["node"].take(rule.link(*from_list_array(block["shingles"])))
        labelled = block.select(["node", "block"]).append_column("label", labels)
        return labelled.slice(np.count_nonzero(block["guest"]))

    projected = block_rows.select("block", "guest", "node", "shingles")
    return map_groups(
        projected, ["block"], label_block, "node long, block long, label long"
    )


def _load() -> Column:
    return F.greatest(F.floor(F.col("size") / _SHINGLES_PER_SET), F.lit(1))


def _block_count(load: Column, block_sets: int) -> Column:
    return F.ceil(load / block_sets)


def _has_multiple_values(*columns: str) -> Column:
    """Return an aggregate that is true if every column has more than one distinct value."""
    return all_of(F.min(column) != F.max(column) for column in columns).alias("varies")

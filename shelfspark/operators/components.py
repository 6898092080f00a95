"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import attach
from shelfspark.sinks.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label the nodes of the undirected edges ``(node, other)``; return ``(node, component)``.

    In each iteration every node merges towards its lowest-ranked neighbour. The first iteration
    ranks nodes by id, which immediately collapses stars centred on a low id. Later ones rank them
    by a reseeded hash, which removes a constant fraction of the nodes for any topology. Even a
    long chain therefore takes a logarithmic number of iterations, each on fewer edges.

    A component's label is one of its nodes, not necessarily the lowest. Nodes that have only
    self-loops are omitted.
    """
    merge_history = []
    remaining_df = materialize(_symmetrize_edges(edges_df))
    while not remaining_df.isEmpty():
        merge_targets_df = materialize(
            _find_merge_targets(remaining_df, seed=len(merge_history))
        )
        merge_history.append(merge_targets_df)
        remaining_df = materialize(_contract_edges(remaining_df, merge_targets_df))

    labels_df = remaining_df.select("node", F.col("other").alias("component"))
    for merge_targets_df in reversed(merge_history):
        labels_df = attach(
            merge_targets_df,
            labels_df.withColumnRenamed("node", "into"),
            "into",
            "left",
        )
        labels_df = labels_df.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    forward_edge = F.struct("node", "other")
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    non_loop_edges_df = edges_df.where(F.col("node") != F.col("other"))
    return non_loop_edges_df.select(
        F.inline(F.array(forward_edge, reverse_edge))
    ).distinct()


def _find_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge target ``into``, following the lowest rank for two hops."""

    def rank_key(node_col: str) -> Column:
        rank = F.xxhash64(node_col, F.lit(seed)) if seed else F.col(node_col)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("id"))

    lowest_ranked = F.min(F.least(rank_key("node"), rank_key("other")))
    next_hop_df = edges_df.groupBy("node").agg(lowest_ranked["id"].alias("via"))
    return attach(next_hop_df, next_hop_df.toDF("via", "into"), "via").select(
        "node", "into"
    )


def _contract_edges(edges_df: DataFrame, merge_targets_df: DataFrame) -> DataFrame:
    edges_df = edges_df.where(F.col("node") < F.col("other"))
    for endpoint in ("node", "other"):
        edges_df = attach(
            edges_df, merge_targets_df.withColumnRenamed("node", endpoint), endpoint
        )
        edges_df = edges_df.withColumn(endpoint, F.col("into")).drop("into")
    return _symmetrize_edges(edges_df)

"""Compute pairwise divergence between a language's sources without a row per pair and term.

The source-by-term matrix is partitioned into tiles of bounded size: two panels of sources by one
slice of terms. Each tile is summed as a dense matrix within a task, and Spark aggregates across
slices. Terms absent from all of a tile's sources have identical weights, so only their count is
needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tasks import map_groups

PANEL_SOURCES = 64
SLICE_TERMS = 1024

_TILE_KEYS = ("slice", "lang", "first_panel", "second_panel")
_SUMS_SCHEMA = "lang string, source string, item string, value long"


def compute_pairwise_divergences(
    term_weights: DataFrame,
    default_weights: DataFrame,
    panel_sources: int = PANEL_SOURCES,
    slice_terms: int = SLICE_TERMS,
) -> DataFrame:
    """Return the total divergence (``value``) per ``lang``, ``source`` and other source (``item``).

    ``term_weights`` holds the weight ``p`` of each ``term`` in the sources that contain it.
    ``default_weights`` has one row per source, with the ``p`` for terms absent from that source.
    Both include the per-language counts ``sources`` and ``terms``.
    """
    num_slices = F.greatest(F.ceil(F.col("terms") / slice_terms), F.lit(1))
    term_rows = term_weights.withColumn("slice", F.pmod(F.xxhash64("term"), num_slices))
    source_rows = default_weights.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )

    num_panels = F.ceil(F.col("sources") / panel_sources)
    tiles = (
        term_rows.drop("terms")
        .unionByName(source_rows, allowMissingColumns=True)
        .where(F.col("sources") > 1)
        .withColumn("panel", F.pmod(F.xxhash64("source"), num_panels))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_panels - 1)))
        .withColumn("first_panel", F.least("panel", "partner"))
        .withColumn("second_panel", F.greatest("panel", "partner"))
        .select(*_TILE_KEYS, "panel", "source", "term", "p", "terms")
    )
    partial_sums = map_groups(tiles, _TILE_KEYS, _sum_tile_divergences, _SUMS_SCHEMA)
    return partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


def _sum_tile_divergences(tile: pa.Table) -> pa.Table:
    source_rows = tile.filter(pc.is_null(tile["term"]))
    term_rows = tile.filter(pc.is_valid(tile["term"]))
    (metadata,) = source_rows[:1].to_pylist()
    sources = source_rows["source"].combine_chunks()
    panels = source_rows["panel"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()

    # The last column represents an absent term. The first slice counts the whole vocabulary as
    # absent, and every slice subtracts its own terms from that count.
    weights = np.repeat(
        source_rows["p"].to_numpy()[:, None], len(terms.dictionary) + 1, axis=1
    )
    source_indices = pc.index_in(term_rows["source"], sources).to_numpy()
    weights[source_indices, terms.indices.to_numpy()] = term_rows["p"].to_numpy()
    multiplicities = np.ones(weights.shape[1], np.int64)
    multiplicities[-1] = metadata["terms"] * (metadata["slice"] == 0) - len(
        terms.dictionary
    )

    pair_mask = (
        np.add.outer(panels, panels)
        == metadata["first_panel"] + metadata["second_panel"]
    )
    np.fill_diagonal(pair_mask, False)
    sums = np.zeros(pair_mask.shape, np.int64)
    for i, row_mask in enumerate(np.triu(pair_mask)):
        p, q = weights[i], weights[row_mask]
        sums[i, row_mask] = sums[row_mask, i] = (
            (p - q) ** 2 // (p + q)
        ) @ multiplicities
    rows, columns = np.nonzero(pair_mask)
    return pa.table(
        {
            "lang": source_rows["lang"].take(rows),
            "source": sources.take(rows),
            "item": sources.take(columns),
            "value": sums[rows, columns],
        }
    )

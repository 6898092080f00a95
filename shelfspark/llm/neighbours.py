"""Pair each document with the next one, without a global window over the corpus.

The ids are range-partitioned into slices with equal amounts of text. Each slice's first document is
replicated to the end of the previous slice, wrapping around from the first slice to the last.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.documents import coalesce_empty
from shelfspark.operators.frequent import get_shuffle_partitions
from shelfspark.operators.ordering import with_running_total
from shelfspark.sinks.workspace import materialize

SLICE_BYTES = 64 * 2**20

_MAX_SORT_KEY = 2**63 - 1
# Per-row overhead in bytes, excluding the text.
_ROW_BYTES = 64


def with_next_text(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Return each ``doc_id`` and ``text`` with its ``next_text``, wrapping from last to first.

    Partitions are sorted in descending order, so each row directly follows its next document. The
    boundary rows replicated for this are flagged ``lent``. Null ids rank last, ties are broken by
    text, and a null text is treated as empty.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_SORT_KEY)).alias(
        "place"
    )
    rows = docs.select("doc_id", sort_key, coalesce_empty("text").alias("text"))
    slice_starts = _compute_slice_bounds(rows, slice_bytes)

    bounds = F.from_json(F.lit(json.dumps(slice_starts)), "array<long>")
    slice_id = F.col("home")
    primary = F.struct(slice_id.alias("slice"), F.lit(False).alias("lent"))
    replica = F.struct(
        F.pmod(slice_id - 1, len(slice_starts)).alias("slice"),
        F.lit(True).alias("lent"),
    )
    slices = F.when(
        bounds[slice_id] == F.col("place"), F.array(primary, replica)
    ).otherwise(F.array(primary))
    desc_order = [F.desc(name) for name in ("lent", "place", "text")]
    return (
        rows.withColumn(
            "home", _binary_search_floor(bounds, len(slice_starts), F.col("place"))
        )
        .select(*rows.columns, F.inline(slices))
        .repartitionById(len(slice_starts), "slice")
        .withColumn(
            "next_text",
            F.lag("text").over(Window.partitionBy("slice").orderBy(desc_order)),
        )
        .sortWithinPartitions("slice", *desc_order)
        .select("doc_id", "text", "next_text", "lent")
    )


def _compute_slice_bounds(rows: DataFrame, slice_bytes: int) -> list[int]:
    """Collect each slice's lower bound: only one value per task, as in any range partitioning."""
    sizes = materialize(
        rows.select("place", (F.octet_length("text") + _ROW_BYTES).alias("size"))
    )
    running_totals = with_running_total(
        sizes, [], ["place"], F.col("size"), "so_far", "total"
    )
    target_bytes = F.least(
        F.col("total") / get_shuffle_partitions(rows.sparkSession), F.lit(slice_bytes)
    )
    slices = running_totals.groupBy(
        F.floor((F.col("so_far") - F.col("size")) / target_bytes)
    )
    return sorted({start for _, start in slices.min("place").collect()}) or [0]


def _binary_search_floor(sorted_array: Column, length: int, value: Column) -> Column:
    """Return the index of the last element less than or equal to ``value``, by binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index)

    steps = F.lit([1 << power for power in reversed(range(length.bit_length()))])
    return F.aggregate(steps, F.lit(0), advance)

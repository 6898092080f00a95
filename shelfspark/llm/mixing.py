"""Resample sources to target mixture weights by entropy balancing.

Based on Hainmueller, "Entropy balancing for causal effects" (2012). Every document gets a sampling
rate, its expected number of copies in the mix. The rates stay as close to 1 as possible in relative
entropy, subject to each source's word count matching its target and no rate exceeding
``max_copies``. The solution is ``rate = min(max_copies, exp(tilt * size))``, with one ``tilt`` per
source, found by Newton's method on the convex dual. A downsampled source therefore drops its long
documents first, and an upsampled one repeats them first. The rates are then rounded to integer
copy counts.

The solver runs on a histogram of document sizes, so even a source with a third of the corpus has
only one row per distinct size. Sources are also kept in a DataFrame, so their number is unbounded.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.documents import row_key, row_struct
from shelfspark.llm.tasks import map_groups, map_texts
from shelfspark.llm.words import count_words
from shelfspark.operators.joins import attach, broadcast_if_small
from shelfspark.operators.ordering import (
    with_row_number,
    with_running_total,
    top_n_per_group,
)
from shelfspark.sinks.workspace import materialize

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source``."""

MAX_COPIES = 3
MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-5
MAX_BROADCAST_CLASSES = 2**20


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign weights by cycling ``pattern`` over the sources, sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [], [F.asc_nulls_last("source")], "place")
        weights = F.lit([float(weight) for weight in pattern])
        pattern_index = ((F.col("place") - 1) % len(pattern)).cast("int")
        return numbered.select(*sources.columns, weights[pattern_index].alias("weight"))

    return add_weights


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources get ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([*map(float, weights.values())])
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], F.lit(default_weight))
        )

    return add_weights


def plan_mix(
    docs: DataFrame, weight_fn: WeightFunction, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Return one row per input row, with its number of ``copies`` in the mix.

    The columns are ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, the
    words ``taken``, ``source``, ``rate`` and ``copies``. The corpus's total word count is allocated
    to the sources by weight. Each target is capped at ``max_copies`` times its source's size, and
    the excess is redistributed among the other sources.

    Null is treated as a regular source. A null or blank text has size 0 and is included once,
    unless its source has zero weight. Documents of equal size are ranked by hash, so results are
    deterministic, and duplicate rows are counted individually. Other columns are ignored, and empty
    input produces empty output.
    """
    copies = _round_robin_share(F.col("copies"), F.col("repeats"), F.col("repeat"))
    return (
        _copies_by_row(docs, weight_fn, max_copies)
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .withColumn("copies", copies)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "rate",
            "copies",
        )
    )


def mix_sources(
    docs: DataFrame, weight_fn: WeightFunction, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` specifies.

    Documents with the same source and size all get the same number of copies, plus one if their key
    is at or below a cutoff. Broadcasting the cutoffs therefore avoids shuffling the texts. With more
    than ``MAX_BROADCAST_CLASSES`` cutoffs, this falls back to a shuffle join.
    """
    key = F.col("key")
    copies = F.col("copies")
    repeats = F.col("repeats")
    min_copies = F.call_function("div", F.col("quota"), F.col("members"))
    plan = _copies_by_row(docs, weight_fn, max_copies).withColumn("fewest", min_copies)
    cutoffs = materialize(
        plan.groupBy(F.xxhash64("group", "size").alias("class"), "fewest").agg(
            F.max(F.when(copies > min_copies * repeats, key)).alias("cut"),
            F.max(F.when(copies % repeats > 0, copies)).alias("at_cut"),
        )
    )
    n_classes, n_split_keys = cutoffs.agg(F.count("*"), F.count("at_cut")).first()
    class_key = F.xxhash64(row_key("source"), _size()).alias("class")
    cutoff_lookup = (
        F.broadcast(cutoffs) if n_classes <= MAX_BROADCAST_CLASSES else cutoffs
    )
    rows = docs.select(_row_key(), class_key, row_struct()).join(
        cutoff_lookup, "class", "left"
    )

    # A cutoff can split a set of duplicate rows. In that case, one of them emits all their copies.
    is_split_key = F.col("at_cut").isNotNull() & (key == F.col("cut"))
    copy_count = F.col("fewest") + F.when(key <= F.col("cut"), 1).otherwise(0)
    with_counts = rows.select(
        "row", F.when(is_split_key, 0).otherwise(copy_count).alias("times")
    )
    if n_split_keys:
        keyed = docs.select(_row_key().alias("cut"), row_struct())
        duplicates = keyed.join(
            broadcast_if_small(cutoffs).where("at_cut IS NOT NULL"), "cut"
        )
        with_counts = with_counts.union(
            top_n_per_group(duplicates, ["cut"], ["class"], 1).select("row", "at_cut")
        )
    explode_copies = F.explode(F.array_repeat(F.lit(True), F.col("times").cast("int")))
    return with_counts.select("row", explode_copies).select("row.*")


def _copies_by_row(
    docs: DataFrame, weight_fn: WeightFunction, max_copies: int
) -> DataFrame:
    """Return each distinct row's ``key``, input count (``repeats``) and total output ``copies``."""
    if max_copies < 1:
        raise ValueError("max_copies must be at least 1")
    source_key = row_key("source").alias("group")
    doc_sizes = docs.select(
        _row_key(), "doc_id", source_key, "source", _size().alias("size")
    )
    rows = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("repeats"))
    )
    classes = materialize(
        rows.groupBy("group", "source", "size").agg(F.sum("repeats").alias("members"))
    )
    sources = classes.groupBy("group", "source").agg(
        F.sum(F.col("size") * F.col("members")).alias("source_size")
    )
    targets = _with_target_sizes(materialize(weight_fn(sources)), max_copies)
    tilts = _solve_tilts(classes, targets, max_copies)
    rates = _join_sources(classes, tilts).withColumn("rate", _sampling_rate(max_copies))
    quotas = map_groups(
        rates, ["group"], _assign_quotas, f"{rates.schema.toDDL()}, quota long"
    )

    ranked = with_running_total(
        rows, ["group", "size"], ["key"], F.col("repeats"), "rank", "members"
    )
    quota = F.col("quota")
    members = F.col("members")
    rank = F.col("rank")
    copies = _round_robin_cumulative(quota, members, rank) - _round_robin_cumulative(
        quota, members, rank - F.col("repeats")
    )
    class_quotas = quotas.select(
        "group", "size", "source_size", "target", "rate", "quota"
    )
    return attach(ranked, class_quotas, ["group", "size"]).withColumn("copies", copies)


def _row_key() -> Column:
    return row_key("doc_id", "source", "text").alias("key")


def _size() -> Column:
    """Count the words in ``text``. Avoids ``regexp_count``, which allocates a string per word."""
    return map_texts(count_words, "text", "long")


def _round_robin_cumulative(total: Column, n_members: Column, rank: Column) -> Column:
    """Return how much of ``total`` the first ``rank`` members get under round-robin allocation."""
    return F.call_function("div", total, n_members) * rank + F.least(
        total % n_members, rank
    )


def _round_robin_share(total: Column, n_members: Column, rank: Column) -> Column:
    return _round_robin_cumulative(total, n_members, rank) - _round_robin_cumulative(
        total, n_members, rank - 1
    )


def _with_target_sizes(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining words.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= size * max_copies)
        remaining_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, size * (1 - max_copies)).otherwise(size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, size * max_copies)
            )
        words_per_weight = remaining_words / uncapped_weight


def _solve_tilts(classes: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``tilt``. Each Newton step is one aggregation over the size classes.

    The dual's gradient is the expected word count minus the target, and its curvature is the sum of
    ``rate * size**2`` over uncapped documents. Steps are taken on the log odds of the expected word
    count within its range, which is nearly linear for heavy-tailed sizes. A step that leaves the
    bracketing interval falls back to bisection.
    """
    tilt = F.col("tilt")
    low = F.col("low")
    high = F.col("high")
    size = F.col("size")
    target = F.col("target")
    expected = F.col("expected")
    max_words = F.col("source_size") * max_copies
    rate = _sampling_rate(max_copies)
    class_words = F.col("members") * size * rate

    def log_odds(word_count: Column) -> Column:
        return F.log(F.try_divide(word_count, max_words - word_count))

    slope = F.try_divide(
        F.col("curvature") * max_words, expected * (max_words - expected)
    )
    newton_tilt = tilt + F.try_divide(log_odds(target) - log_odds(expected), slope)
    next_tilt = F.when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    has_converged = F.abs(expected - target) <= F.greatest(
        TOLERANCE * target, F.lit(0.25)
    )

    # These bounds bracket the solution: even a one-word document is sampled at no more than the
    # required rate at the lower bound, and at no less than it at the upper bound.
    lower_bound = F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0))
    state = sources.select("group", "weight", "source_size", "target").withColumns(
        {"tilt": F.lit(0.0), "low": lower_bound, "high": F.lit(math.log(max_copies))}
    )
    for _ in range(MAX_NEWTON_STEPS):
        evaluated = materialize(
            _join_sources(classes, state)
            .groupBy(state.columns)
            .agg(
                F.sum(class_words).alias("expected"),
                F.sum(F.when(rate < max_copies, class_words * size)).alias("curvature"),
            )
        )
        if evaluated.where(~has_converged).isEmpty():
            return evaluated.select("group", "weight", "source_size", "target", "tilt")
        state = (
            evaluated.withColumn("low", F.when(expected < target, tilt).otherwise(low))
            .withColumn("high", F.when(expected > target, tilt).otherwise(high))
            .withColumn("tilt", F.when(has_converged, tilt).otherwise(next_tilt))
            .select(state.columns)
        )
    raise ArithmeticError(f"the mix did not settle in {MAX_NEWTON_STEPS} Newton steps")


def _join_sources(classes: DataFrame, sources: DataFrame) -> DataFrame:
    return attach(classes, broadcast_if_small(sources), "group")


def _sampling_rate(max_copies: int) -> Column:
    """Return the exponentially tilted sampling rate.

    Zero-weight and saturated sources get exact rates, because their tilt is unbounded.
    """
    max_rate = F.lit(float(max_copies))
    is_saturated = (F.col("size") > 0) & (
        F.col("target") >= F.col("source_size") * max_rate
    )
    tilted_rate = F.least(F.exp(F.col("tilt") * F.col("size")), max_rate)
    return (
        F.when(F.col("weight") == 0, 0.0)
        .when(is_saturated, max_rate)
        .otherwise(tilted_rate)
    )


def _assign_quotas(classes: pa.Table) -> pa.Table:
    """Assign each size class of one source a ``quota`` of copies, rounding every rate up or down.

    Classes are processed from longest to shortest, and the rounding error in words is carried to
    the next class, so the source misses its target by about the length of a short document.
    """
    classes = classes.sort_by([("size", "descending")])
    sizes, doc_counts, rates = (
        classes[name].to_numpy() for name in ("size", "members", "rate")
    )
    min_quotas = np.floor(rates) * doc_counts
    max_quotas = np.ceil(rates) * doc_counts
    quotas = min_quotas.astype(np.int64)
    rounding_error = 0.0
    for i in np.flatnonzero(sizes):
        exact_quota = rates[i] * doc_counts[i] + rounding_error / sizes[i]
        quotas[i] = min(max(round(exact_quota), min_quotas[i]), max_quotas[i])
        rounding_error = (exact_quota - quotas[i]) * sizes[i]
    return classes.append_column("quota", pa.array(quotas))

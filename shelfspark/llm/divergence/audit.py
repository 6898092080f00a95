"""Audit how the sources of each language diverge and which terms are overrepresented in each.

Each frequent term gets a smoothed integer weight per source and per language. Two weights are
compared by their triangular discrimination, ``(p - q)**2 / (p + q)`` rounded down. All arithmetic
is exact, so results do not depend on partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.divergence.iceberg import find_frequent_terms, count_terms_by_source
from shelfspark.llm.divergence.pairs import compute_pairwise_divergences
from shelfspark.llm.divergence.postings import BLOCK_BYTES, build_term_postings
from shelfspark.llm.documents import coalesce_empty
from shelfspark.operators.joins import broadcast_if_small
from shelfspark.operators.ordering import top_n_per_group
from shelfspark.operators.salting import SaltedJoin
from shelfspark.sinks.workspace import materialize

# Fixed-point scale for weights. Its square still fits in 64 bits.
SCALE = 10**9

_GROUP_KEYS = ["lang", "source"]


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    smoothing: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return a report with ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the terms in at least ``min_documents`` of its documents. Rows whose
    ``part`` is ``pair`` hold a source's divergence from each other source of its language, summed
    over the vocabulary. Rows whose ``part`` is ``term`` hold its ``top_terms`` most overrepresented
    terms relative to the language. Rows are ranked by descending value, with ties broken by the
    item's UTF-8 bytes.

    A null ``text``, ``lang`` or ``source`` is treated as empty. Other columns, including ``doc_id``,
    are ignored, so duplicate rows count as separate documents. Texts and terms may be of any
    length. A source without terms still gets ``pair`` rows, whose values are 0 if the language has
    no frequent terms. Empty input gives an empty result.
    """
    texts = docs.select(
        *(coalesce_empty(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    postings = materialize(build_term_postings(texts, block_bytes))
    terms = find_frequent_terms(postings, min_documents)
    counts = materialize(count_terms_by_source(postings, terms))
    group_totals = materialize(_group_totals(texts, counts, terms))

    term_weights = _join_group_totals(counts, group_totals).withColumn(
        "p", _term_weight("count", "total", smoothing)
    )
    default_weights = group_totals.withColumn(
        "p", _term_weight("0", "total", smoothing)
    )
    order = [F.desc("value"), "item"]
    rank = F.row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(*order))
    ranked_pairs = compute_pairwise_divergences(
        term_weights, default_weights
    ).withColumn("place", rank)
    ranked_terms = top_n_per_group(
        _overrepresented_terms(term_weights, smoothing), _GROUP_KEYS, order, top_terms
    )
    return _to_report_part(ranked_pairs, "pair").union(
        _to_report_part(ranked_terms, "term")
    )


def _group_totals(texts: DataFrame, counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute ``total`` per group, plus ``lang_total``, ``sources`` and ``terms`` per language."""
    zero_counts = texts.select(*_GROUP_KEYS, F.lit(0).alias("count"))
    totals = (
        zero_counts.union(counts.select(zero_counts.columns))
        .groupBy(_GROUP_KEYS)
        .sum("count")
    )
    lang_window = Window.partitionBy("lang")
    return (
        totals.toDF(*_GROUP_KEYS, "total")
        .join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
        .fillna(0, "terms")
        .withColumn("lang_total", F.sum("total").over(lang_window))
        .withColumn("sources", F.count("*").over(lang_window))
    )


def _join_group_totals(counts: DataFrame, group_totals: DataFrame) -> DataFrame:
    join_key = F.concat_ws(":", F.length("lang"), *_GROUP_KEYS)
    keyed_counts = counts.withColumn("group", join_key)
    keyed_totals = group_totals.withColumn("group", join_key).drop(*_GROUP_KEYS)
    joined = SaltedJoin.between(keyed_counts, keyed_totals, "group").attach(
        keyed_counts, broadcast_if_small(keyed_totals)
    )
    return joined.drop("group")


def _term_weight(count: str, total: str, smoothing: int) -> Column:
    """Compute a term's smoothed weight, using decimals to avoid 64-bit overflow on a large corpus."""
    numerator = f"CAST({count} + {smoothing} AS DECIMAL(20, 0)) * {SCALE}"
    return F.expr(f"1 + {numerator} DIV greatest({total} + {smoothing} * terms, 1)")


def _overrepresented_terms(term_weights: DataFrame, smoothing: int) -> DataFrame:
    """Return terms (``item``) weighted higher in a source than in its language, with their divergence."""
    divergence = F.expr("(p - q) * (p - q) DIV (p + q)")
    return (
        term_weights.withColumn(
            "q", _term_weight("lang_count", "lang_total", smoothing)
        )
        .where(F.col("p") > F.col("q"))
        .select(*_GROUP_KEYS, F.col("term").alias("item"), divergence.alias("value"))
    )


def _to_report_part(ranked: DataFrame, part: str) -> DataFrame:
    rank = F.col("place").alias("rank")
    return ranked.select(*_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank)

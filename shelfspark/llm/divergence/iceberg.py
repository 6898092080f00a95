"""Find the frequent terms of each language by iceberg prefix refinement.

A term's document frequency cannot exceed that of any of its prefixes. Four-byte prefixes are
counted first, infrequent ones are pruned, and the rest are doubled in length until only complete
terms remain. This filters out the long tail of rare terms at scan time, and the number of levels
is logarithmic in the term length.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.divergence.postings import prefix_bytes
from shelfspark.operators.membership import BloomKeyFilter
from shelfspark.sinks.workspace import materialize


@dataclass(frozen=True)
class PrefixLevel:
    """Frequent prefixes (``prefix``, ``lang``, ``documents``) at a length of ``width`` bytes."""

    width: int
    survivors: DataFrame

    def complete(self) -> DataFrame:
        """Return the prefixes that are complete terms, as ``term``."""
        complete_terms = self.survivors.where(F.length("prefix") < self.width)
        return complete_terms.withColumnRenamed("prefix", "term")

    def unfinished(self) -> DataFrame:
        """Return the prefixes to extend at the next level."""
        return self.survivors.where(F.length("prefix") == self.width)


def refine_prefixes(postings: DataFrame, min_documents: int) -> list[PrefixLevel]:
    """Return the refinement levels for materialized ``build_term_postings`` output, shortest first.

    A Bloom filter of each level's frequent prefixes prunes the postings for the next level. False
    positives are harmless, since extensions of an infrequent prefix are also infrequent.
    """
    levels, candidates = [], postings
    for level_index in count():
        width = prefix_bytes(level_index)
        prefix = F.substring("term", 1, width)
        prefix_counts = candidates.groupBy(prefix.alias("prefix"), "lang").agg(
            F.sum(F.get("opens", level_index)).alias("documents")
        )
        levels.append(
            PrefixLevel(
                width,
                materialize(prefix_counts.where(F.col("documents") >= min_documents)),
            )
        )
        unfinished = levels[-1].unfinished()
        if unfinished.isEmpty():
            return levels
        remaining_postings = postings.where(F.length("term") >= width)
        candidates = BloomKeyFilter(unfinished, "prefix", "lang").keep(
            remaining_postings, prefix, "lang"
        )


def find_frequent_terms(postings: DataFrame, min_documents: int) -> DataFrame:
    """Return ``term``, ``lang`` and ``documents`` for terms in at least ``min_documents`` documents."""
    return reduce(
        DataFrame.union,
        (level.complete() for level in refine_prefixes(postings, min_documents)),
    )


def count_terms_by_source(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each given term's nonzero ``count`` per ``source``, and its total as ``lang_count``."""
    candidates = BloomKeyFilter(terms, "term", "lang").keep(postings, "term", "lang")
    # A term has one row per block, so there are no hot keys. Both sums reuse the join's shuffle.
    matched = candidates.join(terms.hint("merge"), ["term", "lang"], "left_semi")
    block_counts = matched.select(
        "term", "lang", F.explode("uses").alias("source", "count")
    )
    counts = block_counts.groupBy("term", "lang", "source").agg(
        F.sum("count").alias("count")
    )
    lang_count = F.sum("count").over(Window.partitionBy("term", "lang"))
    return counts.withColumns(
        {"lang_count": lang_count, "term": F.col("term").cast("string")}
    )

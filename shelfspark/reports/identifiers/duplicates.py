"""Detect duplicate catalogue records that describe the same publication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.amounts import coalesce_zero
from shelfspark.functions.text import normalize_identifier
from shelfspark.operators.components import connected_components
from shelfspark.operators.joins import attach
from shelfspark.sinks.workspace import materialize

MIN_IDENTIFIER_LENGTH = 8


def title_identifiers(tags: DataFrame) -> DataFrame:
    """Return distinct ``bid`` and normalized ``identifier`` pairs, minus short or all-zero values."""
    identifier = normalize_identifier(F.substring_index("worddata", " ", 1))
    return (
        tags.select("bid", identifier.alias("identifier"))
        .where(
            (F.length("identifier") >= MIN_IDENTIFIER_LENGTH)
            & F.col("identifier").rlike("[^0]")
        )
        .distinct()
    )


def find_duplicate_groups(tags: DataFrame, hold_counts: DataFrame) -> DataFrame:
    """Return titles transitively connected by shared identifiers, with their group's totals.

    Each title is linked only to the minimum ``bid`` of each identifier. This yields the same
    connected components as linking all pairs, with one edge per tag even for common identifiers.
    """
    identifiers = title_identifiers(tags)
    shared_identifiers = (
        identifiers.groupBy("identifier")
        .agg(F.min("bid").alias("other"), F.count("*").alias("titles"))
        .where(F.col("titles") > 1)
    )
    edges = attach(identifiers, shared_identifiers, "identifier").select(
        F.col("bid").alias("node"), "other"
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "bid")
    )
    group_stats = (
        components.join(hold_counts, "bid", "left")
        .groupBy("component")
        .agg(
            F.min("bid").alias("group_bid"),
            F.count("*").alias("group_size"),
            F.sum(coalesce_zero("holds")).alias("group_holds"),
        )
    )
    return attach(components, group_stats, "component").drop("component")

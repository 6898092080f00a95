"""Trip durations and stock projections based on completed journeys in the circulation log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.amounts import coalesce_zero
from shelfspark.functions.conditions import all_not_null
from shelfspark.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
)
from shelfspark.operators.joins import attach
from shelfspark.operators.medians import exact_median
from shelfspark.operators.timeline import with_next_event
from shelfspark.reports.circulation.events import (
    CHECKOUT,
    DISPATCH,
    is_transaction_type,
    filter_movements,
)
from shelfspark.reports.transit.rules import TransitRules
from shelfspark.sinks.workspace import materialize

LANE_KEY = ["origin", "destination"]


def trip_times(txlog: DataFrame, rules: TransitRules) -> DataFrame:
    """Return trip count, exact median hours and slow trip count per origin and destination.

    A trip runs from a dispatch to the copy's next movement at any branch.
    """
    trips = _build_journeys(
        filter_movements(txlog).where(all_not_null("envbranch")),
        is_transaction_type(DISPATCH),
        ends=F.lit(True),
    )
    histogram = materialize(
        trips.groupBy(*LANE_KEY, "seconds").agg(F.count("*").alias("trips"))
    )
    is_slow = F.col("seconds") > rules.max_days * SECONDS_PER_DAY
    totals = histogram.groupBy(*LANE_KEY).agg(
        F.sum("trips").alias("trips"),
        F.sum(F.when(is_slow, F.col("trips")).otherwise(0)).alias("slow_trips"),
    )
    medians = exact_median(
        histogram, LANE_KEY, "seconds", "trips", bucket_width=SECONDS_PER_HOUR
    )
    median_hours = F.col("median").cast("double") / SECONDS_PER_HOUR
    return totals.join(medians, LANE_KEY).select(
        *LANE_KEY, "trips", median_hours.alias("median_hours"), "slow_trips"
    )


def project_stock_drift(
    txlog: DataFrame, copies: DataFrame, branches: Sequence[int], cycles: int
) -> DataFrame:
    """Return stock per shelving location and branch, now and after ``cycles`` loans without transit.

    Models loans as a Markov chain: each cycle redistributes a branch's stock in proportion to
    where its loans from that location were returned. A branch with no such loans keeps its stock.
    The log is aggregated into one small transition matrix per location, which is stored and
    multiplied within a single row.
    """
    movements = filter_movements(txlog).where(F.col("envbranch").isin(*branches))
    loans = _build_journeys(
        movements, is_transaction_type(CHECKOUT), ends=~is_transaction_type(CHECKOUT)
    )
    copies_with_location = copies.where(all_not_null("location"))
    transition_counts = (
        attach(loans, copies_with_location.select("item", "location"), "item")
        .groupBy("location", *LANE_KEY)
        .count()
        .groupBy("location")
        .agg(_count_map(F.array(*LANE_KEY)).alias("moves"))
    )
    stock = (
        copies_with_location.groupBy(
            "location", F.when(F.col("branch").isin(*branches), F.col("branch"))
        )
        .count()
        .toDF("location", "branch", "count")
        .groupBy("location")
        .agg(_count_map(F.col("branch")).alias("stock"))
    )

    branch_ids = F.lit(list(branches))
    current_stock = F.transform(
        branch_ids, lambda branch: coalesce_zero(F.col("stock")[branch])
    )
    count_matrix = F.transform(
        branch_ids,
        lambda origin: F.transform(
            branch_ids,
            lambda destination: coalesce_zero(
                F.col("moves")[F.array(origin, destination)]
            ),
        ),
    )
    projected_stock = F.aggregate(
        F.array_repeat(F.lit(0), cycles),
        F.col("copies_now").cast("array<double>"),
        lambda acc, _: _multiply_vector_matrix(acc, F.col("shares")),
    )
    return (
        stock.join(transition_counts, "location", "left")
        .withColumns(
            {"branch": branch_ids, "copies_now": current_stock, "moves": count_matrix}
        )
        .withColumn("shares", F.transform("moves", _transition_probabilities))
        .withColumn("copies_after", projected_stock)
        .select(
            "location", F.inline(F.arrays_zip("branch", "copies_now", "copies_after"))
        )
    )


def _build_journeys(movements: DataFrame, starts: Column, ends: Column) -> DataFrame:
    """Pair each distinct start event with an event matching ``ends`` at the copy's next timestamp.

    Returns ``item, origin, destination, seconds``. Ties between end events are broken by the
    lowest branch number.
    """
    movements = movements.withColumns({"starts": starts, "cancels": ~ends})
    return (
        with_next_event(
            movements, "item", "systemtimestamp", ["cancels", "envbranch", "starts"]
        )
        .where(F.col("starts") & ~F.col("next.cancels"))
        .select(
            "item",
            F.col("envbranch").alias("origin"),
            F.col("next.envbranch").alias("destination"),
            seconds_between("systemtimestamp", "next.systemtimestamp").alias("seconds"),
        )
    )


def _count_map(key: Column) -> Column:
    """Aggregate rows into a map from each non-null key to its ``count``."""
    return F.map_from_entries(
        F.collect_list(F.when(key.isNotNull(), F.struct(key, "count")))
    )


def _transition_probabilities(counts: Column, origin: Column) -> Column:
    """Normalize one origin's counts to probabilities, or return its identity row if all are zero."""
    total = F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count)
    return F.transform(
        counts,
        lambda count, destination: F.when(total > 0, count / total).otherwise(
            (destination == origin).cast("double")
        ),
    )


def _multiply_vector_matrix(vector: Column, matrix: Column) -> Column:
    """Multiply a row vector by a square matrix."""
    scaled_rows = F.zip_with(
        vector, matrix, lambda weight, row: F.transform(row, lambda x: x * weight)
    )
    return F.aggregate(
        scaled_rows,
        F.transform(vector, lambda _: F.lit(0.0)),
        lambda acc, row: F.zip_with(acc, row, lambda a, b: a + b),
    )

"""Concurrent loans per title.

Uses a sweep line: each checkout, return and acquisition becomes a +1 or -1 delta on the title's
timeline, and running sums give the state at each timestamp. This avoids a self-join on loans, and
the sums are computed in slices, so popular titles need no special skew handling.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import all_not_null
from shelfspark.functions.dates import (
    SECONDS_PER_DAY,
    seconds_between,
    to_timestamp_ntz,
)
from shelfspark.operators.ordering import RunningSum, with_running_totals
from shelfspark.operators.salting import SaltedJoin
from shelfspark.reports.circulation.events import filter_by_period
from shelfspark.reports.circulation.loans import checkouts_with_next_movement
from shelfspark.sinks.workspace import materialize


def compute_peak_usage(
    txlog: DataFrame, copies: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute usage of each title's ``items`` from ``start`` (inclusive) to ``end`` (exclusive).

    ``peak_out`` is the maximum number of concurrent loans, first reached at ``peak_at``, and the
    remaining copies are ``spare``. ``all_out_days`` is the total time during which every copy owned
    at that point was on loan.

    A loan ends at the copy's next movement, or stays open if there is none. A copy is owned from
    the earlier of its creation and first loan, or throughout if its creation date is null.
    """
    deltas = _compute_occupancy_deltas(
        txlog, copies.where(all_not_null("bid")), start, end
    )
    loan_delta = F.col("lent")
    owned_delta = F.col("bought")
    running_sums = [RunningSum(loan_delta, "out"), RunningSum(owned_delta, "owned")]
    running_totals = with_running_totals(deltas, ["bid"], ["at"], running_sums)

    # Add the time left in the period when all copies go on loan, and subtract the time left when
    # that interval ends. This sums the interval durations without looking ahead to the next row.
    on_loan, owned = F.col("out"), F.col("owned")
    transition = _all_on_loan_flag(on_loan, owned) - _all_on_loan_flag(
        on_loan - loan_delta, owned - owned_delta
    )
    all_out_seconds = F.sum(transition * seconds_between("at", end))
    first_peak_at = F.min_by("at", F.struct(-on_loan, "at"))
    return running_totals.groupBy("bid").agg(
        F.sum(owned_delta).alias("items"),
        F.max(on_loan).alias("peak_out"),
        F.when(F.max(on_loan) > 0, first_peak_at).alias("peak_at"),
        (F.sum(owned_delta) - F.max(on_loan)).alias("spare"),
        (all_out_seconds.cast("double") / SECONDS_PER_DAY).alias("all_out_days"),
    )


def _compute_occupancy_deltas(
    txlog: DataFrame, copies: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the net change in copies ``lent`` and ``bought`` per title and timestamp ``at``.

    Timestamps are clamped to the period, so a loan entirely outside it nets to zero.
    """
    copies = copies.select("item", "bid", "creationdate")
    checkouts = checkouts_with_next_movement(filter_by_period(txlog, end=end)).select(
        "item",
        F.col("systemtimestamp").alias("out_at"),
        F.coalesce("next.systemtimestamp", to_timestamp_ntz(end)).alias("back_at"),
    )
    loans = materialize(
        SaltedJoin.between(txlog, copies, "item").attach(checkouts, copies)
    )

    loans_before_creation = loans.where(F.col("out_at") < F.col("creationdate"))
    owned_copies = copies.join(
        loans_before_creation.groupBy("item").agg(F.min("out_at").alias("out_at")),
        "item",
        "left",
    )

    def build_delta(timestamp: Column, loan_delta: int, owned_delta: int) -> Column:
        clamped = F.least(
            F.greatest(timestamp, to_timestamp_ntz(start)), to_timestamp_ntz(end)
        )
        return F.struct(
            clamped.alias("at"),
            F.lit(loan_delta).alias("lent"),
            F.lit(owned_delta).alias("bought"),
        )

    loan_events = F.array(
        build_delta(F.col("out_at"), 1, 0), build_delta(F.col("back_at"), -1, 0)
    )
    acquisition_events = F.array(
        build_delta(F.coalesce("out_at", "creationdate"), 0, 1)
    )
    return (
        loans.select("bid", F.inline(loan_events))
        .union(owned_copies.select("bid", F.inline(acquisition_events)))
        .groupBy("bid", "at")
        .agg(F.sum("lent").alias("lent"), F.sum("bought").alias("bought"))
    )


def _all_on_loan_flag(on_loan: Column, owned: Column) -> Column:
    return ((on_loan > 0) & (on_loan == owned)).cast("int")

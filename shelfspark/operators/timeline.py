"""Next-event lookups and as-of joins that avoid range joins and single-task sorts of hot keys.

Hot keys are bucketed by minute, so even a burst within one day is spread across tasks. Only each
bucket's boundary events are used to link buckets, so that step is bounded by the time span.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.conditions import all_not_null
from shelfspark.functions.dates import epoch_micros
from shelfspark.operators.frequent import find_hot_keys
from shelfspark.operators.joins import KEY_HASH, attach, with_key_hash

ROWS_PER_TASK = 250_000

_MICROS_PER_MINUTE = 60_000_000
_MINUTES_PER_DAY = 1_440


def with_next_event(
    rows: DataFrame,
    key: str,
    time_col: str,
    fields: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate events on ``(key, time_col, *fields)`` and add the following event as ``next``.

    ``next`` is a struct of ``time_col`` and ``fields`` for the key's first strictly later event, or
    null if there is none. Ties go to the lowest ``fields``. ``aggregates`` are computed over each
    event's duplicate rows. Keys and timestamps must not be null.

    Non-skewed keys need one shuffle and one window, in tasks of about ``ROWS_PER_TASK`` rows. Hot
    keys are deduplicated before the shuffle and then processed in one-minute buckets.
    """
    event = F.struct(time_col, *fields)

    def deduplicate_events(df: DataFrame) -> DataFrame:
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        grouped = df.groupBy(KEY_HASH, key, time_col, *fields)
        return grouped.agg(epoch_micros(time_col).alias("_micros"), *agg_exprs)

    def find_next_event(*bucket_cols: Column) -> Column:
        window = Window.partitionBy(KEY_HASH, key, *bucket_cols).orderBy(
            F.desc("_micros")
        )
        return F.min(event).over(window.rangeBetween(Window.unboundedPreceding, -1))

    def is_first_event(*bucket_cols: Column) -> Column:
        return event == F.min(event).over(
            Window.partitionBy(KEY_HASH, key, *bucket_cols)
        )

    hot_keys = find_hot_keys(rows, key)
    is_hot = F.col(key).isin(hot_keys)
    rows = with_key_hash(rows, [key])
    linked_df = deduplicate_events(_repartition_events(rows.where(~is_hot))).withColumn(
        "next", find_next_event()
    )
    if hot_keys:
        minute = F.col("_minute")
        day = F.col("_day")
        interior_bucket = F.col("_aside")
        # The first and last events of each minute share one window partition per day, which links
        # a minute's last event to the next minute's first. Days are then linked the same way.
        # Interior events stay partitioned by minute to keep the shared partitions small.
        minute_if_interior = F.when(all_not_null("next") & ~F.col("_opens"), minute)
        linked_df = linked_df.unionByName(
            deduplicate_events(rows.where(is_hot))
            .withColumn("_minute", _minute(time_col))
            .withColumn("_day", F.floor(minute / _MINUTES_PER_DAY))
            .withColumns(
                {"next": find_next_event(minute), "_opens": is_first_event(minute)}
            )
            .withColumn("_aside", minute_if_interior)
            .withColumn(
                "next", F.coalesce("next", find_next_event(day, interior_bucket))
            )
            .withColumn(
                "_opens", F.col("_opens") & is_first_event(day, interior_bucket)
            )
            .withColumn("next", F.coalesce("next", find_next_event(minute_if_interior)))
            .drop("_minute", "_day", "_opens", "_aside")
        )
    return linked_df.drop(KEY_HASH, "_micros")


def asof_join_forward(
    rows: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add the key's earliest ``event_time_col`` after each row's ``time_col``, or null if none.

    If ``inclusive`` is true, an event with the same timestamp also matches. Rows with a null key
    or timestamp are dropped.
    """
    matched_df = attach(events_df, rows.select(*keys).distinct(), keys, "left_semi")
    event_times_df = (
        matched_df.select(*keys, event_time_col)
        .distinct()
        .withColumn(time_col, F.col(event_time_col))
    )
    # Filter nulls explicitly, or Spark infers the filter on only one branch and scans events twice.
    timeline_df = (
        rows.unionByName(event_times_df, allowMissingColumns=True)
        .withColumns(
            {
                "_minute": _minute(time_col),
                "_is_event": F.col(event_time_col).isNotNull(),
            }
        )
        .where(all_not_null(*keys, "_minute"))
    )

    later_minutes_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_event_by_minute_df = (
        timeline_df.groupBy(*keys, "_minute")
        .agg(F.min(event_time_col).alias("_first"))
        .select(
            *keys,
            "_minute",
            F.min("_first").over(later_minutes_window).alias("_in_later_minute"),
        )
    )

    tiebreaker = F.desc("_is_event") if inclusive else F.asc("_is_event")
    same_minute_window = (
        Window.partitionBy(*keys, "_minute")
        .orderBy(F.desc(time_col), tiebreaker)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.withColumn(
            "_in_same_minute", F.min(event_time_col).over(same_minute_window)
        )
        .where(~F.col("_is_event"))
        .join(next_event_by_minute_df.hint("merge"), [*keys, "_minute"])
        .select(
            *rows.columns,
            F.coalesce("_in_same_minute", "_in_later_minute").alias(event_time_col),
        )
    )


def _repartition_events(rows: DataFrame) -> DataFrame:
    """Repartition by key hash, choosing the number of partitions from the row count.

    Spark sizes tasks by compressed bytes, which yields too few for highly compressible events.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, ceil(rows.count() / ROWS_PER_TASK)), KEY_HASH
    )


def _minute(time_col: str) -> Column:
    return F.floor(epoch_micros(time_col) / _MICROS_PER_MINUTE)

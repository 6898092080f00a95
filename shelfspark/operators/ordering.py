"""Skew-tolerant sorting, ranking and running totals."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.amounts import coalesce_zero
from shelfspark.functions.conditions import ColumnOrName
from shelfspark.sinks.workspace import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class RunningSum(NamedTuple):
    """A ``value`` to sum, with column names for its running sum and optional group total."""

    value: Column
    running: str
    total: str | None = None


def sort_balanced(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort into evenly sized partitions, even when many rows share a sort key.

    Range partitioning sends all rows with equal sort keys to one task. Using the source partition
    ID as a tiebreaker allows even identical rows to be split across partitions.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.orderBy(*order, "_origin").drop("_origin")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in the column ``place``.

    Spark also applies the window group limit before the shuffle, so each task shuffles at most
    ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def get_latest_rows(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest rows for each key, including ties. Rows with a null time are dropped."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(time_col)))
    non_null_df = df.where(F.col(time_col).isNotNull())
    return (
        non_null_df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: Column,
    running: str,
    total: str,
) -> DataFrame:
    """Add the running sum of ``value`` as ``running`` and its group total as ``total``."""
    return with_running_totals(df, keys, order, [RunningSum(value, running, total)])


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    specs: Sequence[RunningSum],
) -> DataFrame:
    """Add several running sums that share one sort order.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned
    into evenly sized slices, so a skewed group spans many slices. Each slice is summed
    independently and then offset by the sum of the preceding slices. Keys and values must not
    be null. If ``keys`` is empty, all rows form a single group.
    """
    value_cols = {f"_value{i}": spec.value for i, spec in enumerate(specs)}
    # Break ties as in ``sort_balanced``. Range boundaries are sampled, so materialize the result
    # to ensure that both uses below see the same slices.
    sliced_df = materialize(
        df.withColumns({**value_cols, "_origin": F.spark_partition_id()})
        .repartitionByRange(*keys, *order, "_origin")
        .withColumns({"_slice": F.spark_partition_id(), "_all": F.lit(True)})
        .drop("_origin")
    )
    keys = keys or ["_all"]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    local_sums, global_sums = {}, []
    for name, (_, running, total) in zip(value_cols, specs, strict=True):
        local_sums[running] = F.sum(name).over(
            slice_window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        global_sums.append(
            (F.col(running) + coalesce_zero(f"{name}_before")).alias(running)
        )
        if total:
            local_sums[total] = F.sum(name).over(
                slice_window.rowsBetween(*_UNBOUNDED_FRAME)
            )
            global_sums.append(
                (F.col(total) + coalesce_zero(f"{name}_elsewhere")).alias(total)
            )
    # One task per slice (each is one file). Hash partitioning would put several in the same task.
    local_df = sliced_df.repartitionById(
        len(sliced_df.inputFiles()), "_slice"
    ).withColumns(local_sums)
    # Only a slice's first and last groups can span slices, so broadcast at most two rows per slice.
    offsets_df = F.broadcast(_compute_slice_offsets(sliced_df, keys, list(value_cols)))
    return local_df.join(offsets_df, [*keys, "_slice"], "left").select(
        *df.columns, *global_sums
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a consecutive 1-based row number per group, and the group size as ``group_rows``."""
    return with_running_total(df, keys, order, F.lit(1), output_col, "group_rows")


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], value_cols: list[str]
) -> DataFrame:
    """Compute per-slice offsets for groups that span multiple slices.

    ``_before`` columns sum the group's preceding slices; ``_elsewhere`` columns, all its others.
    """
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    windows = {
        "before": group_window,
        "elsewhere": group_window.rowsBetween(*_UNBOUNDED_FRAME),
    }
    offsets = (
        (F.sum(name).over(window) - F.col(name)).alias(f"{name}_{suffix}")
        for name in value_cols
        for suffix, window in windows.items()
    )
    return (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *keys,
            "_slice",
            *offsets,
            F.count("*").over(windows["elsewhere"]).alias("_parts"),
        )
        .where(F.col("_parts") > 1)
    )

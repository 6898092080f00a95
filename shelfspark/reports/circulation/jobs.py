"""Branch circulation reporting jobs.

``history_dir`` is the path to a stored borrower history. Jobs that accept it read processed days
from the history and compute the rest from the log. With ``fill_gaps=False`` they instead raise an
error listing the missing days. A day whose run was missed is never treated as 0.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.defaults import HISTORY_START, RUN_TIME
from shelfspark.functions.dates import start_of_day
from shelfspark.functions.days import DAY, DaySet
from shelfspark.reports.circulation import borrowers, loans, occupancy, patterns
from shelfspark.reports.circulation.events import (
    TrafficRules,
    desk_checkouts,
    filter_by_days,
)
from shelfspark.reports.circulation.history import (
    BorrowerHistory,
    hourly_borrowers,
    is_late_arrival,
)
from shelfspark.reports.circulation.seals import DayCheckpoints
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.reports.holds.supply import is_holdable
from shelfspark.sinks.tables import StoredTable, publish_table
from shelfspark.sinks.workspace import materialize, new_temp_path
from shelfspark.sources.extract import Extract, requires_tables

# Daily run dates around the last New Year, including one rerun.
NEW_YEAR_RUNS = (
    date(2018, 12, 30),
    date(2019, 1, 1),
    date(2019, 1, 3),
    date(2019, 1, 1),
)

_STAGE_MAP_SCHEMA = (
    "stage int, circhour int, circday int, transactions long, intensity double"
)


@requires_tables("txlog")
def circ_trends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = HISTORY_START,
    as_of: datetime = RUN_TIME,
    log_is_whole: bool = False,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Build and store the hourly borrower history from ``start`` up to the run time.

    Closed days and days outside the period are left unchanged. If previously counted checkouts are
    missing from the log, the job fails rather than overwrite counts for possibly archived rows.
    Set ``log_is_whole`` if the rows were retracted or are excluded by stricter ``rules``.
    """
    history = BorrowerHistory(spark, out_dir or new_temp_path(spark, "circ_trends"))
    days = DaySet.between(start, as_of + DAY) - history.closed()
    checkouts = _read_desk_checkouts(spark, data_dir, rules, days, out_dir)
    history.store_period(checkouts, start, as_of, log_is_whole=log_is_whole)
    return history.read(start, as_of).drop("year")


@requires_tables("txlog")
def circ_trends_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_dates: Sequence[date] = NEW_YEAR_RUNS,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Load the day before each run date into the history, and return the full history.

    Each day is written atomically, and reruns are idempotent. The log is read once, regardless of
    the number of run dates.
    """
    days = DaySet.of(run_date - DAY for run_date in run_dates)
    checkouts = _read_desk_checkouts(spark, data_dir, rules, days, out_dir)
    if len(run_dates) > 1:
        checkouts = materialize(checkouts)
    history = BorrowerHistory(
        spark, out_dir or new_temp_path(spark, "circ_trends_daily")
    )
    for run_date in run_dates:
        history.store_period(checkouts, run_date - DAY, run_date)
    return history.read()


@requires_tables("txlog")
def circ_history_late_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    history_dir: str | None = None,
    log_is_whole: bool = False,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Merge late-arriving rows into the history and return the corrections.

    Only processed days are corrected. If no history exists, it is first initialized for all
    completed days from the rows that arrived on time. Counts never decrease unless ``log_is_whole``
    is set: use it to roll back a retracted batch, but never after rows have been archived.
    """
    base_dir = out_dir or new_temp_path(spark, "circ_history_late_merge")
    history = BorrowerHistory(spark, history_dir or f"{base_dir}/history")
    if not history.held():
        checkouts = _read_desk_checkouts(spark, data_dir, rules)
        date_bounds = F.min(F.to_date("systemtimestamp")), F.max(F.to_date("loaded_at"))
        first_day, last_load_date = checkouts.agg(*date_bounds).first()
        if first_day:
            history.store_period(
                checkouts.where(~is_late_arrival()), first_day, last_load_date
            )
    open_days = history.held() - history.closed()
    with _days_to_repair(
        spark, data_dir, rules, open_days, history_dir, log_is_whole
    ) as days:
        checkouts = _read_desk_checkouts(spark, data_dir, rules, days, history_dir)
        return history.merge_late(
            checkouts, days, f"{base_dir}/corrections", log_is_whole
        )


@requires_tables("txlog")
def audit_history(
    spark: SparkSession,
    data_dir: str,
    *,
    history_dir: str | None = None,
    start: date = HISTORY_START,
    as_of: datetime = RUN_TIME,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Report which days need repair and which can no longer be rebuilt from the log.

    Stored counts are not modified. Only watermarks are compared, so no patron IDs are shuffled.
    Without a history, every day is reported as missed.
    """
    history = BorrowerHistory(spark, history_dir or new_temp_path(spark, "empty"))
    today = as_of.date()
    days = DaySet.between(start, today) - history.closed()
    return history.audit(
        _read_desk_checkouts(spark, data_dir, rules, days, history_dir), start, today
    )


@requires_tables("txlog")
def catch_up_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    history_dir: str | None = None,
    start: date = HISTORY_START,
    as_of: datetime = RUN_TIME,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Backfill the history from ``start`` through yesterday, and report each day's prior status.

    Missed days are computed and stale days repaired. Rerunning or interrupting the job never loses
    or duplicates data.
    """
    base_dir = out_dir or new_temp_path(spark, "catch_up_history")
    today = as_of.date()
    history = BorrowerHistory(spark, history_dir or f"{base_dir}/history")
    open_days = DaySet.between(start, today) - history.closed()
    with _days_to_repair(spark, data_dir, rules, open_days, history_dir) as days:
        checkouts = _read_desk_checkouts(spark, data_dir, rules, days, history_dir)
        return history.catch_up(
            checkouts, start, today, f"{base_dir}/record", in_doubt=days
        )


@requires_tables("txlog")
def close_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    history_dir: str | None = None,
    start: date = HISTORY_START,
    as_of: datetime = RUN_TIME,
    open_days: int = 60,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Backfill and finalize all but the last ``open_days`` days.

    The history no longer needs log rows for closed days and ignores any that arrive later; use
    ``log_arrival_delays`` to decide how long to wait. Returns the backfill report.
    """
    base_dir = out_dir or new_temp_path(spark, "close_history")
    end = as_of - open_days * DAY
    history_dir = history_dir or f"{base_dir}/history"
    report = catch_up_history(
        spark,
        data_dir,
        base_dir,
        history_dir=history_dir,
        start=start,
        as_of=end,
        rules=rules,
    )
    BorrowerHistory(spark, history_dir).close(DaySet.between(start, end))
    return report


@requires_tables("txlog")
def daily_heatmap_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = HISTORY_START,
    as_of: datetime = RUN_TIME,
    daily_runs: int = 7,
    first: date | None = None,
    last: date | None = None,
    branch: int | str | None = None,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Run a rebuild, daily loads and a repair on one history, returning a heat map per stage.

    The rebuild and daily loads see only rows loaded by midnight of their run date. The heat maps
    cover ``first`` to ``last`` (all dates by default) and read only the stored history. A stage is
    complete once its heat map is written. A rerun skips completed stages but always repairs again.
    """
    base_dir = out_dir or new_temp_path(spark, "daily_heatmap")
    today = as_of.date()
    rebuild_date = today - daily_runs * DAY
    report_days = DaySet.between(first, last and last + DAY)
    period = DaySet.between(start, today)
    history = BorrowerHistory(spark, f"{base_dir}/history")

    def read_checkouts(days: DaySet) -> DataFrame:
        return _read_desk_checkouts(
            spark, data_dir, rules, days & period, out_dir and f"{base_dir}/history"
        )

    def rebuild() -> None:
        history.store_period(
            read_checkouts(period), start, rebuild_date, loaded_until=rebuild_date
        )

    def run_daily() -> None:
        recent_checkouts = materialize(read_checkouts(DaySet.between(rebuild_date)))
        for day in (rebuild_date + offset * DAY for offset in range(daily_runs)):
            history.store_period(
                recent_checkouts, max(day, start), day + DAY, loaded_until=day + DAY
            )

    def repair() -> None:
        history.merge_late(read_checkouts(period), period, f"{base_dir}/corrections")

    run_key = "_".join(
        str(value).strip() for value in (start, today, daily_runs, first, last, branch)
    )
    stages = ((rebuild, rebuild_date), (run_daily, today), (repair, today))
    heat_maps = []
    for stage_number, (run_stage, stored_until) in enumerate(stages, 1):
        table = StoredTable(
            spark, f"{base_dir}/maps/{run_key}/{stage_number}", _STAGE_MAP_SCHEMA
        )
        if run_stage is repair or not table.versions.current():
            run_stage()
            counts = history.read_days(
                DaySet.between(start, stored_until) & report_days
            )
            heat_map = patterns.build_heat_map(
                patterns.filter_by_branch(counts, branch)
            )
            table.replace(heat_map.withColumn("stage", F.lit(stage_number)))
        heat_maps.append(table.read())
    return reduce(DataFrame.union, heat_maps)


@requires_tables("txlog")
def circ_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    history_dir: str | None = None,
    fill_gaps: bool = True,
    first: date = date(2018, 1, 1),
    last: date = date(2018, 12, 31),
    branch: int | str | None = None,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Build an hour-by-weekday heat map from the history for ``first`` to ``last``, inclusive.

    Without ``history_dir``, the history for the period is built and stored first.
    """
    if history_dir:
        days = DaySet.between(first, last + DAY)
        counts = _counts(spark, data_dir, rules, days, history_dir, fill_gaps)
    else:
        counts = circ_trends(
            spark, data_dir, start=first, as_of=start_of_day(last + DAY), rules=rules
        )
    return patterns.build_heat_map(patterns.filter_by_branch(counts, branch))


@requires_tables("txlog")
def hour_weekday_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    history_dir: str | None = None,
    fill_gaps: bool = True,
    first: date = date(2018, 6, 1),
    last: date = date(2018, 8, 31),
    branch: int | str | None = 3,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Pivot a period's borrower counts by hour and weekday. A blank branch selects all branches."""
    days = DaySet.between(first, last + DAY)
    counts = _counts(spark, data_dir, rules, days, history_dir, fill_gaps)
    return patterns.hour_weekday_grid(patterns.filter_by_branch(counts, branch))


@requires_tables("txlog")
def branch_heat_intensity(
    spark: SparkSession,
    data_dir: str,
    *,
    history_dir: str | None = None,
    fill_gaps: bool = True,
    midpoint: float = 0.75,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Normalize each branch's heat map to [0, 1], with 0.5 at the ``midpoint`` percentile."""
    counts = _counts(spark, data_dir, rules, DaySet.between(), history_dir, fill_gaps)
    return patterns.build_heat_map(counts, per=["branch"], midpoint=midpoint)


@requires_tables("txlog")
def branch_peak_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    history_dir: str | None = None,
    fill_gaps: bool = True,
    places: int = 5,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Rank each branch's busiest hours of the week, for staff planning."""
    counts = _counts(spark, data_dir, rules, DaySet.between(), history_dir, fill_gaps)
    return patterns.peak_hours(counts, places)


@requires_tables("txlog")
def circ_weekly_change(
    spark: SparkSession,
    data_dir: str,
    *,
    history_dir: str | None = None,
    fill_gaps: bool = True,
    first_day: date = HISTORY_START,
    weeks: int = 53,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Report each branch's week-over-week traffic, including weeks with no activity."""
    days = DaySet.between(first_day, first_day + timedelta(weeks=weeks))
    counts = _counts(spark, data_dir, rules, days, history_dir, fill_gaps)
    return patterns.weekly_change(counts, first_day, weeks)


@requires_tables("txlog")
def loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct every loan by pairing its checkout with the movement that ended it."""
    return loans.loan_history(Extract(spark, data_dir).txlog)


@requires_tables("txlog", "copies")
def spare_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    as_of: datetime = RUN_TIME,
    rules: HoldRules = HoldRules(),
) -> DataFrame:
    """Report each title's copies in excess of peak demand, and how long all were on loan.

    Covers holdable copies only, from ``start`` up to the run time.
    """
    tables = Extract(spark, data_dir)
    return occupancy.compute_peak_usage(
        tables.txlog, tables.copies.where(is_holdable(rules)), start, as_of
    )


@requires_tables("txlog", "copies", "titles")
def top_titles_by_branch(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 10,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Rank each branch's most borrowed titles, with the number of local copies."""
    tables = Extract(spark, data_dir)
    checkouts = desk_checkouts(tables.txlog, rules)
    return loans.top_titles(checkouts, tables.copies, tables.titles, places)


@requires_tables("txlog")
def approx_borrowers_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Store a sketch per branch and day, and merge them to estimate monthly and total borrowers."""
    sketches = borrowers.build_daily_sketches(
        _read_desk_checkouts(spark, data_dir, rules)
    )
    stored_sketches = publish_table(
        sketches, out_dir or new_temp_path(spark, "borrower_sketches")
    )
    return borrowers.monthly_rollup(stored_sketches)


@requires_tables("txlog")
def approx_branch_overlap(
    spark: SparkSession, data_dir: str, *, rules: TrafficRules = TrafficRules()
) -> DataFrame:
    """Estimate borrower overlap per branch pair, to see where one can cover for the other."""
    return borrowers.estimate_branch_overlap(
        _read_desk_checkouts(spark, data_dir, rules)
    )


def _read_desk_checkouts(
    spark: SparkSession,
    data_dir: str,
    rules: TrafficRules,
    days: DaySet = DaySet.between(),
    history_dir: str | None = None,
) -> DataFrame:
    """Read desk checkouts for ``days``, pruning log files with the index in ``history_dir``, if set."""
    tables = Extract(spark, data_dir)
    txlog = (
        tables.log_files_of(days, f"{history_dir}/log_index")
        if history_dir
        else tables.txlog
    )
    return filter_by_days(desk_checkouts(txlog, rules), days).drop(
        "item", "envbranch_code"
    )


@contextmanager
def _days_to_repair(
    spark: SparkSession,
    data_dir: str,
    rules: TrafficRules,
    days: DaySet,
    history_dir: str | None,
    log_is_whole: bool = False,
) -> Iterator[DaySet]:
    """Yield the subset of ``days`` a repair must check, and checkpoint it if the block succeeds."""
    log_files = (
        Extract(spark, data_dir).log_files(f"{history_dir}/log_index")
        if history_dir
        else None
    )
    if log_files is None:
        yield days
        return
    history = BorrowerHistory(spark, history_dir)
    config_fingerprint = repr((rules, log_is_whole))
    checkpoints = DayCheckpoints(
        history, f"{history_dir}/seals", log_files, config_fingerprint
    )
    stale_days = checkpoints.broken(days)
    yield stale_days
    checkpoints.renew(stale_days)


def _counts(
    spark: SparkSession,
    data_dir: str,
    rules: TrafficRules,
    days: DaySet,
    history_dir: str | None,
    fill_gaps: bool,
) -> DataFrame:
    """Return the hourly counts for ``days``.

    When reading only from the history, an unbounded range means the first to last processed day.
    """
    if not history_dir:
        return hourly_borrowers(_read_desk_checkouts(spark, data_dir, rules, days))
    history = BorrowerHistory(spark, history_dir)
    processed_days = history.held()
    if not fill_gaps:
        return history.read_days(
            processed_days.hull()
            if processed_days and days == DaySet.between()
            else days
        )
    stored = history.read_days(days & processed_days)
    missing_days = days - processed_days
    if not missing_days:
        return stored
    return stored.union(
        hourly_borrowers(
            _read_desk_checkouts(spark, data_dir, rules, missing_days, history_dir)
        )
    )

"""Tests for borrower history date coverage, backfills, reruns and log file pruning."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfspark.functions.days import DaySet
from shelfspark.reports.circulation import jobs
from shelfspark.reports.circulation.history import BorrowerHistory, MissingDaysError
from shelfspark.sources.extract import Extract
from shelfspark.sources.log_index import LogIndex
from shelfspark.statements import load_statement
from tests.support import (
    assert_matches_sql,
    collect_sorted,
    corrupt_file_in_place,
    write_table,
)
from tests.test_circulation import make_checkout

MARCH_DATES = [date(2018, 3, 1) + timedelta(days=offset) for offset in range(31)]
DATE_SET_STRATEGY = st.sets(st.sampled_from(MARCH_DATES[:12]))
FIRST_WEEK = {"start": MARCH_DATES[0], "as_of": datetime(2018, 3, 8)}


def make_march_checkouts(*times: str, **overrides) -> list[dict]:
    return [make_checkout(f"2018-03-{time}", **overrides) for time in times]


def read_hourly_history(spark, history_dir: str) -> list[tuple]:
    rows = collect_sorted(
        BorrowerHistory(spark, history_dir).read(),
        "circdate",
        "circhour",
        "transactions",
    )
    return [(circ_date.day, *rest) for circ_date, *rest in rows]


def inject_failure(monkeypatch, method_name: str, fail_on_call: int) -> None:
    """Make the nth call to a ``BorrowerHistory`` method raise before the method executes."""
    calls = []
    original = getattr(BorrowerHistory, method_name)

    def failing_wrapper(*args, **kwargs):
        calls.append(method_name)
        if len(calls) == fail_on_call:
            raise OSError("power cut")
        return original(*args, **kwargs)

    monkeypatch.setattr(BorrowerHistory, method_name, failing_wrapper)


@given(DATE_SET_STRATEGY, DATE_SET_STRATEGY)
def test_day_set_operations_match_builtin_sets(a, b):
    left, right = DaySet.of(a), DaySet.of(b)
    assert {day for day in MARCH_DATES if day in left} == a
    assert (left | right, left & right, left - right) == tuple(
        map(DaySet.of, (a | b, a & b, a - b))
    )


def test_day_set_excludes_partial_days_and_formats_ranges():
    assert (
        str(DaySet.between(datetime(2018, 3, 1, 9), datetime(2018, 3, 3, 9)))
        == "2018-03-02"
    )
    assert str(DaySet.between() - DaySet.of([MARCH_DATES[1], MARCH_DATES[4]])) == (
        "2018-03-01 and earlier, 2018-03-03 to 2018-03-04, 2018-03-06 and later"
    )


def test_coverage_includes_empty_days_but_not_missed_or_partial_days(
    spark, extract, out_dir
):
    data_dir = extract(txlog=make_march_checkouts("01 09:00", "03 09:00", "05 09:00"))
    jobs.circ_trends_daily(spark, data_dir, out_dir, run_dates=MARCH_DATES[1:3])
    jobs.circ_trends(
        spark, data_dir, out_dir, start=MARCH_DATES[3], as_of=datetime(2018, 3, 5, 11)
    )

    calendar_df = BorrowerHistory(spark, out_dir).calendar(
        MARCH_DATES[0], MARCH_DATES[5]
    )
    assert [
        row[1:]
        for row in collect_sorted(calendar_df, "circdate", "is_held", "last_loaded_at")
    ] == [
        (True, datetime(2018, 3, 1, 9)),
        (True, None),
        (False, None),
        (True, None),
        (False, datetime(2018, 3, 5, 9)),
    ]


def test_heatmap_fills_gaps_or_reports_missing_days(spark, extract, out_dir):
    data_dir = extract(txlog=make_march_checkouts("01 09:00", "02 09:00", "04 09:00"))
    jobs.circ_trends_daily(spark, data_dir, out_dir, run_dates=[MARCH_DATES[2]])
    options = {"history_dir": out_dir, "first": MARCH_DATES[0], "last": MARCH_DATES[3]}

    cells = jobs.circ_heatmap(spark, data_dir, **options).collect()
    assert sum(cell.transactions for cell in cells) == 3
    with pytest.raises(
        MissingDaysError, match="lacks 2018-03-01, 2018-03-03 to 2018-03-04;"
    ):
        jobs.circ_heatmap(spark, data_dir, fill_gaps=False, **options)
    jobs.circ_trends_daily(spark, data_dir, out_dir, run_dates=[MARCH_DATES[4]])
    with pytest.raises(MissingDaysError, match="lacks 2018-03-03;"):
        jobs.branch_peak_hours(spark, data_dir, history_dir=out_dir, fill_gaps=False)


def test_pattern_jobs_match_sql_with_partial_history(spark, awkward_dir, out_dir):
    summer_period = {"start": date(2018, 6, 15), "as_of": datetime(2018, 9, 1, 2)}
    assert not jobs.circ_trends(spark, awkward_dir, out_dir, **summer_period).isEmpty()
    for job in (
        jobs.circ_heatmap,
        jobs.hour_weekday_grid,
        jobs.branch_heat_intensity,
        jobs.branch_peak_hours,
        jobs.circ_weekly_change,
    ):
        result_df = job(spark, awkward_dir, history_dir=out_dir)
        assert_matches_sql(result_df, awkward_dir, load_statement(job.__name__))


def test_backfill_reports_prior_status_of_each_day(spark, extract, out_dir):
    on_time_rows = make_march_checkouts(
        "01 09:00", "02 09:00", "03 09:00", "05 09:00", "06 09:00"
    )
    late_load = {"loaded_at": "2018-03-09"}
    same_patron_rows = make_march_checkouts("01 09:30", **late_load)
    new_patron_rows = make_march_checkouts("02 09:30", patron="q", **late_load)
    data_dir = extract(
        txlog=on_time_rows
        + same_patron_rows
        + new_patron_rows
        + make_march_checkouts("03 10:00", patron=None, **late_load)
    )
    jobs.circ_trends_daily(
        spark, extract(txlog=on_time_rows), out_dir, run_dates=MARCH_DATES[1:6]
    )

    def run_backfill() -> list[tuple]:
        report_df = jobs.catch_up_history(
            spark, data_dir, history_dir=out_dir, **FIRST_WEEK
        )
        return [row[1:] for row in collect_sorted(report_df)]

    assert run_backfill() == [
        ("current", 1, 1, 1),
        ("outdated", 1, 2, 1),
        ("outdated", 1, 1, 2),
        ("quiet", 0, 0, 0),
        ("current", 1, 1, 1),
        ("missed", None, 1, 1),
        ("missed", None, 0, 0),
    ]
    repaired_rows = read_hourly_history(spark, out_dir)
    assert {status for status, *_ in run_backfill()} == {"current", "quiet"}
    assert read_hourly_history(spark, out_dir) == repaired_rows


@pytest.mark.parametrize("step", ["upsert", "hold"])
def test_interrupted_backfill_completes_on_retry(
    spark, awkward_dir, out_dir, monkeypatch, step
):
    jobs.circ_trends(spark, awkward_dir, out_dir, **FIRST_WEEK)
    inject_failure(monkeypatch, step, 1)
    with pytest.raises(OSError, match="power cut"):
        jobs.catch_up_history(spark, awkward_dir, history_dir=out_dir)
    history = BorrowerHistory(spark, out_dir)
    assert history.held() == DaySet.of(MARCH_DATES[:7])

    jobs.catch_up_history(spark, awkward_dir, history_dir=out_dir)
    full_history_df = history.read_days(
        DaySet.between(date(2018, 1, 1), date(2019, 1, 7))
    )
    assert_matches_sql(full_history_df, awkward_dir, load_statement("circ_trends"))


def test_late_merge_includes_out_of_order_batch(spark, extract, out_dir):
    def run_merge(*txlog: dict) -> list[tuple]:
        corrections_df = jobs.circ_history_late_merge(
            spark, extract(txlog=txlog), out_dir
        )
        return collect_sorted(corrections_df, "old_count", "new_count")

    on_time, out_of_order, latest = (
        make_checkout("2018-03-01 09:00", day, loaded_at=f"2018-03-{day}")
        for day in ("02", "05", "09")
    )
    assert run_merge(on_time, latest) == [(1, 2)]
    assert run_merge(on_time, latest, out_of_order) == [(2, 3)]


def test_replaying_old_run_does_not_revert_repairs(spark, extract, out_dir):
    data_dir = extract(
        txlog=make_march_checkouts("01 09:00")
        + make_march_checkouts("01 09:30", patron="q", loaded_at="2018-03-05")
    )
    history = BorrowerHistory(spark, out_dir)
    txlog_df = Extract(spark, data_dir).txlog
    for loaded_until, expected_patrons in (
        (MARCH_DATES[1], 1),
        (MARCH_DATES[5], 2),
        (MARCH_DATES[1], 2),
    ):
        history.store_period(txlog_df, MARCH_DATES[0], MARCH_DATES[1], loaded_until)
        assert read_hourly_history(spark, out_dir) == [(1, 9, expected_patrons)]


def test_heatmap_refresh_is_resumable_and_idempotent(
    spark, awkward_dir, out_dir, monkeypatch
):
    inject_failure(monkeypatch, "hold", 4)
    with pytest.raises(OSError, match="power cut"):
        jobs.daily_heatmap_refresh(spark, awkward_dir, out_dir)
    for _ in range(2):
        heatmaps_df = jobs.daily_heatmap_refresh(spark, awkward_dir, out_dir)
        assert_matches_sql(
            heatmaps_df, awkward_dir, load_statement("daily_heatmap_refresh")
        )

    jobs.daily_heatmap_refresh(spark, awkward_dir, out_dir, branch=3, daily_runs=1)
    history_df = BorrowerHistory(spark, f"{out_dir}/history").read().drop("year")
    assert_matches_sql(history_df, awkward_dir, load_statement("circ_trends"))


def test_daily_run_prunes_log_files_by_date(spark, tmp_path, out_dir):
    log_dir = tmp_path / "an extract" / "txlog.parquet"
    write_table(
        log_dir / "around.parquet",
        "txlog",
        make_march_checkouts("01 09:00", "09 09:00"),
    )
    write_table(log_dir / "2nd.parquet", "txlog", make_march_checkouts("02 09:00"))
    write_table(log_dir / "empty.parquet", "txlog", [])
    jobs.circ_trends_daily(
        spark, str(log_dir.parent), out_dir, run_dates=[MARCH_DATES[1]]
    )

    for name in ("around", "empty"):
        corrupt_file_in_place(log_dir / f"{name}.parquet")
    write_table(
        log_dir / "new.parquet", "txlog", make_march_checkouts("02 10:00", "03 09:00")
    )
    jobs.circ_trends_daily(
        spark, str(log_dir.parent), out_dir, run_dates=[MARCH_DATES[2], MARCH_DATES[5]]
    )
    assert read_hourly_history(spark, out_dir) == [(1, 9, 1), (2, 9, 1), (2, 10, 1)]


def test_log_index_tracks_replaced_and_deleted_files(spark, tmp_path, out_dir):
    def read_hours_from_matching_files(day: date) -> list[int]:
        txlog_df = LogIndex(spark, str(tmp_path / "log"), out_dir).files_of(
            DaySet.of([day])
        )
        return sorted(row.systemtimestamp.hour for row in txlog_df.collect())

    for name, time in {"a": "01 01:00", "b": "02 02:00", "c": "02 03:00"}.items():
        write_table(
            tmp_path / "log" / f"{name}.parquet", "txlog", make_march_checkouts(time)
        )
    assert (
        read_hours_from_matching_files(MARCH_DATES[1]) == [2, 3]
        and read_hours_from_matching_files(MARCH_DATES[9]) == []
    )
    assert len(list(Path(out_dir).iterdir())) == 1

    write_table(
        tmp_path / "log/a.parquet",
        "txlog",
        make_march_checkouts("02 04:00", "03 05:00"),
    )
    (tmp_path / "log/b.parquet").unlink()
    assert (
        read_hours_from_matching_files(MARCH_DATES[1]) == [3, 4, 5]
        and read_hours_from_matching_files(MARCH_DATES[0]) == []
    )

"""Tests for borrower history when log rows have been archived or retracted."""

from datetime import date

import pytest

from shelfspark.functions.days import DaySet
from shelfspark.reports.circulation import jobs
from shelfspark.reports.circulation.history import (
    BorrowerHistory,
    MissingDaysError,
    TruncatedLogError,
)
from tests.support import at, collect_sorted, corrupt_file_in_place, write_table

PERIOD = {"start": date(2018, 3, 1), "as_of": at("2018-03-04")}


def loans(timestamp: str, patron_ids: str, loaded_at: str | None = None) -> list[dict]:
    base_row = {
        "item": "1",
        "transactiontype": "CH",
        "envbranch": 3,
        "systemtimestamp": timestamp,
    }
    return [
        {**base_row, "patronid": patron_id, "loaded_at": loaded_at or timestamp}
        for patron_id in patron_ids
    ]


ARCHIVED_LOANS = [
    *loans("2018-03-01 10:00", "abc"),
    *loans("2018-03-01 11:00", "ab"),
    *loans("2018-03-01 12:00", "ab"),
]
RETAINED_LOANS = [
    *loans("2018-03-01 10:30", "d", "2018-03-03"),
    *loans("2018-03-02 10:00", "a"),
    *loans("2018-03-03 10:00", "a"),
]
LATE_LOANS = [
    *loans("2018-03-01 12:30", "eee", "2018-03-09"),
    *loans("2018-03-01 13:00", "f", "2018-03-09"),
    *loans("2018-03-02 10:30", "g", "2018-03-09"),
]


@pytest.fixture
def history_dir(spark, extract, out_dir):
    jobs.circ_trends(
        spark, extract(txlog=ARCHIVED_LOANS + RETAINED_LOANS), out_dir, **PERIOD
    )
    return out_dir


def first_day(spark, history_dir: str) -> dict[int, int]:
    hourly_df = BorrowerHistory(spark, history_dir).read(end=date(2018, 3, 2))
    return dict(collect_sorted(hourly_df, "circhour", "transactions"))


@pytest.mark.parametrize(
    ("repair", "options"),
    [(jobs.circ_history_late_merge, {}), (jobs.catch_up_history, PERIOD)],
)
def test_repair_after_archiving_does_not_reduce_counts(
    spark, extract, history_dir, repair, options
):
    repair(
        spark,
        extract(txlog=RETAINED_LOANS + LATE_LOANS),
        history_dir=history_dir,
        **options
    )
    assert first_day(spark, history_dir) == {10: 4, 11: 2, 12: 2, 13: 1}


def test_repair_from_complete_log_removes_retracted_rows(spark, extract, history_dir):
    def run_repair() -> list[tuple]:
        options = {"history_dir": history_dir, "log_is_whole": True}
        corrections_df = jobs.circ_history_late_merge(
            spark, extract(txlog=RETAINED_LOANS), **options
        )
        return collect_sorted(corrections_df, "circhour", "old_count", "new_count")

    assert run_repair() == [(10, 4, 1), (11, 2, None), (12, 2, None)]
    assert first_day(spark, history_dir) == {10: 1}
    assert run_repair() == []


def test_audit_reports_gained_and_lost_rows_without_changing_counts(
    spark, extract, history_dir
):
    options = {**PERIOD, "as_of": at("2018-03-05"), "history_dir": history_dir}
    audit_df = jobs.audit_history(
        spark, extract(txlog=RETAINED_LOANS + LATE_LOANS), **options
    )
    assert collect_sorted(
        audit_df, "circdate", "state", "gained_rows", "lost_rows"
    ) == [
        (date(2018, 3, 1), "trimmed", 2, 5),
        (date(2018, 3, 2), "outdated", 1, 0),
        (date(2018, 3, 3), "current", 0, 0),
        (date(2018, 3, 4), "missed", 0, 0),
    ]
    assert first_day(spark, history_dir) == {10: 4, 11: 2, 12: 2}


def test_rebuild_drops_missing_rows_only_if_log_is_marked_complete(
    spark, extract, history_dir
):
    data_dir = extract(txlog=RETAINED_LOANS)
    with pytest.raises(TruncatedLogError, match="lost checkouts of 2018-03-01;"):
        jobs.circ_trends(spark, data_dir, history_dir, **PERIOD)
    assert first_day(spark, history_dir) == {10: 4, 11: 2, 12: 2}

    jobs.circ_trends(spark, data_dir, history_dir, log_is_whole=True, **PERIOD)
    assert first_day(spark, history_dir) == {10: 1}


def test_closing_day_repairs_it_and_makes_it_immutable(spark, extract, history_dir):
    options = {**PERIOD, "history_dir": history_dir}
    truncated_dir = extract(txlog=RETAINED_LOANS + LATE_LOANS)
    jobs.close_history(
        spark,
        extract(txlog=ARCHIVED_LOANS + RETAINED_LOANS + LATE_LOANS),
        open_days=2,
        **options
    )

    jobs.circ_trends(spark, truncated_dir, history_dir, **PERIOD)
    jobs.circ_trends_daily(
        spark, truncated_dir, history_dir, run_dates=[date(2018, 3, 2)]
    )
    corrections_df = jobs.circ_history_late_merge(
        spark, truncated_dir, history_dir=history_dir, log_is_whole=True
    )
    assert corrections_df.isEmpty()
    assert first_day(spark, history_dir) == {10: 4, 11: 2, 12: 3, 13: 1}
    audit_rows = collect_sorted(jobs.audit_history(spark, truncated_dir, **options))
    assert [row[1:3] for row in audit_rows] == [
        ("closed", 10),
        ("current", 2),
        ("current", 1),
    ]


def test_close_rejects_missing_days(spark, history_dir):
    history = BorrowerHistory(spark, history_dir)
    with pytest.raises(MissingDaysError, match="lacks 2018-03-04;"):
        history.close(DaySet.between(date(2018, 3, 1), date(2018, 3, 5)))
    assert not history.closed()


def test_rebuild_skips_files_with_only_closed_days(spark, tmp_path, out_dir):
    log_dir = tmp_path / "txlog.parquet"
    write_table(log_dir / "kept.parquet", "txlog", RETAINED_LOANS)
    write_table(log_dir / "old.parquet", "txlog", ARCHIVED_LOANS)
    jobs.close_history(spark, str(tmp_path), history_dir=out_dir, open_days=2, **PERIOD)

    corrupt_file_in_place(log_dir / "old.parquet")
    rebuilt_df = jobs.circ_trends(spark, str(tmp_path), out_dir, **PERIOD)
    assert [row[-1] for row in collect_sorted(rebuilt_df)] == [4, 2, 2, 1, 1]

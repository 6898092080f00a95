"""Tests that repairs reprocess only days whose log files or stored hourly counts changed."""

from datetime import date

import pytest

from shelfspark.reports.circulation import jobs
from shelfspark.reports.circulation.events import TrafficRules
from shelfspark.reports.circulation.history import BorrowerHistory
from shelfspark.reports.circulation.seals import DayCheckpoints
from shelfspark.sources.event_store import EventStore
from shelfspark.sources.extract import Extract
from tests.support import (
    at,
    create_df,
    collect_sorted,
    corrupt_file_in_place,
    write_table,
)
from tests.test_history import make_march_checkouts, inject_failure, read_hourly_history

PERIOD = {"start": date(2018, 3, 1), "as_of": at("2018-03-05")}


@pytest.fixture
def log(tmp_path):
    """Write a log with one file per day for three days. The fourth day has no events."""
    log_dir = tmp_path / "an extract" / "txlog.parquet"
    for day in ("01", "02", "03"):
        write_table(
            log_dir / f"{day}.parquet", "txlog", make_march_checkouts(f"{day} 09:00")
        )
    return log_dir


@pytest.fixture
def looked_at(monkeypatch):
    """Record the days that each repair finds without a valid checkpoint."""
    recorded_days = []
    original = DayCheckpoints.broken

    def record_stale_days(checkpoints, days):
        days = original(checkpoints, days)
        recorded_days.append(str(days))
        return days

    monkeypatch.setattr(DayCheckpoints, "broken", record_stale_days)
    return recorded_days


@pytest.fixture
def repair(spark, log, out_dir):
    """Build a checkpointed history and provide a repair function that returns the corrections."""
    jobs.catch_up_history(spark, str(log.parent), history_dir=out_dir, **PERIOD)

    def run_repair(**options) -> list[tuple]:
        corrections_df = jobs.circ_history_late_merge(
            spark, str(log.parent), history_dir=out_dir, **options
        )
        return [
            (circ_date.day, old, new)
            for circ_date, _, _, old, new in collect_sorted(corrections_df)
        ]

    return run_repair


def test_late_batch_repair_reads_only_files_for_affected_days(repair, log, looked_at):
    corrupt_file_in_place(log / "03.parquet")
    write_table(
        log / "late.parquet",
        "txlog",
        make_march_checkouts("02 09:30", "04 09:00", patron="q"),
    )
    assert repair() == [(2, 1, 2), (4, None, 1)]

    for name in ("02", "late"):
        corrupt_file_in_place(log / f"{name}.parquet")
    assert repair() == []
    assert looked_at == ["2018-03-02, 2018-03-04", "no days"]


def test_replaced_and_deleted_files_invalidate_checkpoints(repair, log, looked_at):
    write_table(
        log / "02.parquet", "txlog", make_march_checkouts("02 09:00", "02 10:00")
    )
    (log / "03.parquet").unlink()
    assert repair() == [(2, None, 1)]
    assert repair(log_is_whole=True) == [(3, 1, None)]
    assert looked_at == ["2018-03-02 to 2018-03-03", "2018-03-01 to 2018-03-03"]


def test_external_writes_and_rule_changes_invalidate_checkpoints(
    spark, repair, out_dir, looked_at
):
    schema = "circdate date, circhour int, branch int, transactions long"
    BorrowerHistory(spark, out_dir).upsert(
        create_df(spark, [(date(2018, 3, 1), 9, 3, 7)], schema)
    )
    assert repair() == [(1, 7, 1)]
    assert repair(rules=TrafficRules(unstaffed_branches=(42,))) == []
    assert looked_at == ["2018-03-01", "2018-03-01 to 2018-03-03"]


def test_interrupted_repair_writes_no_checkpoints(repair, log, monkeypatch):
    write_table(
        log / "late.parquet", "txlog", make_march_checkouts("02 09:30", patron="q")
    )
    inject_failure(monkeypatch, "upsert", 1)
    with pytest.raises(OSError, match="power cut"):
        repair()
    assert repair() == [(2, 1, 2)]


def test_backfill_detects_new_event_store_batches(spark, extract, out_dir, looked_at):
    def ingest_and_backfill(rows: list[dict]) -> list[str]:
        batch_df = Extract(spark, extract(txlog=rows)).txlog
        EventStore(spark, f"{out_dir}/event_store").ingest(batch_df)
        report_df = jobs.catch_up_history(
            spark, out_dir, history_dir=f"{out_dir}/history", **PERIOD
        )
        return [status for _, status in collect_sorted(report_df, "circdate", "found")]

    assert (
        ingest_and_backfill(
            make_march_checkouts("01 09:00", "02 09:00", "03 09:00", item="1")
        )
        == ["missed"] * 4
    )
    late_rows = make_march_checkouts("02 09:30", patron="q", item="2")
    assert ingest_and_backfill(late_rows) == ["current", "outdated", "current", "quiet"]
    assert looked_at == ["2018-03-01 to 2018-03-03", "2018-03-02"]
    assert read_hourly_history(spark, f"{out_dir}/history") == [
        (1, 9, 1),
        (2, 9, 2),
        (3, 9, 1),
    ]

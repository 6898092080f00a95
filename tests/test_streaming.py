"""Check that streaming results match batch results regardless of input batching and restarts."""

import itertools
import os
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfspark.defaults import RUN_TIME
from shelfspark.reports.circulation.history import BorrowerHistory
from shelfspark.sinks import tables
from shelfspark.sinks.workspace import session_settings
from shelfspark.sources.extract import Extract
from shelfspark.statements import expand_sql_references, load_statement
from shelfspark.streaming import clock
from shelfspark.streaming.circulation import (
    LastCheckouts,
    LiveBorrowerHistory,
    PatronVisits,
    TransitMonitor,
)
from shelfspark.streaming.clock import (
    GRACE_PERIOD,
    OUT_OF_ORDER,
    OutOfOrderError,
    end_of_stream_timestamp,
    send_heartbeat,
)
from shelfspark.streaming.feeds import (
    STATE_PARTITIONS_CONF,
    ParquetStreamSource,
    run_available,
    get_state_partitions,
)
from shelfspark.streaming.holds import HoldPickups, HoldPressure
from shelfspark.streaming.monitoring import LiveAlerts
from shelfspark.streaming.notices import NoticeLetterStream
from shelfspark.streaming.vendors import LiveVendorTotals
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
    shuffle_meter,
    write_table,
    written_text,
)

UNSTAFFED_BRANCHES = (2, 11, 13, 14, 42, None)


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes a table's files (mtimes 1s apart) and returns its source."""
    mtimes = itertools.count(int(datetime.now().timestamp()))

    def write_batch(table: str, rows: list[dict]) -> ParquetStreamSource:
        mtime = next(mtimes)
        write_table(tmp_path / table / f"{mtime}.parquet", table, rows)
        os.utime(tmp_path / table / f"{mtime}.parquet", (mtime, mtime))
        return ParquetStreamSource(str(tmp_path / table))

    return write_batch


@pytest.fixture(scope="module")
def log(awkward_rows):
    """Return the edge-case txlog in arrival order, including late and future-dated rows."""
    return sorted(awkward_rows["txlog"], key=lambda row: row["loaded_at"])


def split_into_batches(rows: list[dict], num_batches: int) -> list[list[dict]]:
    batch_size = len(rows) // num_batches + 1
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def delete_last_commit(job_dir: str) -> None:
    """Delete each stream's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(job_dir).glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_crash_recovery(job, job_dir: str, sources, *static_inputs) -> None:
    """Run the job once per source, forcing a replay of the first run's last micro-batch."""
    for i, source in enumerate(sources):
        job.run(source, *static_inputs)
        if i == 0:
            delete_last_commit(job_dir)


def count_state_rows(spark, job_dir: str, stream_name: str) -> int:
    # Use a symlink because Spark's state store reader cannot open paths containing spaces.
    link = Path(job_dir).with_name("progress")
    link.symlink_to(Path(job_dir, "progress", stream_name))
    return spark.read.format("statestore").load(str(link)).count()


def filter_by_transaction_type(rows: list[dict], *types: str) -> list[dict]:
    return [
        row
        for row in rows
        if row["transactiontype"] in types and row["systemtimestamp"]
    ]


def on_time(row: dict) -> bool:
    return row["loaded_at"] - row["systemtimestamp"] <= GRACE_PERIOD


def lent_at(
    event_time: str, patron_id: str = "p", loaded_at: str | None = None
) -> dict:
    row = {"transactiontype": "CH", "envbranch": 3, "patronid": patron_id}
    return {
        **row,
        "systemtimestamp": f"2018-03-{event_time}",
        "loaded_at": f"2018-03-{loaded_at or event_time}",
    }


def test_live_history_counts_on_time_rows_and_quarantines_late_rows(
    spark, log, deliver, extract, out_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_VERSIONS", 1)
    job = LiveBorrowerHistory(spark, out_dir)
    run_with_crash_recovery(
        job, out_dir, (deliver("txlog", batch) for batch in split_into_batches(log, 3))
    )

    checkouts = [
        row
        for row in filter_by_transaction_type(log, "CH")
        if row["envbranch"] not in UNSTAFFED_BRANCHES
    ]
    on_time_dir = extract(txlog=list(filter(on_time, checkouts)))
    assert_matches_sql(job.read(), on_time_dir, load_statement("hourly_borrowers"))
    assert_same_rows(
        job.late_rows().collect(), (r.values() for r in checkouts if not on_time(r))
    )
    assert count_state_rows(spark, out_dir, "history") == 0


def test_dropped_rows_remain_quarantined_after_post_commit_crash(
    spark, deliver, out_dir, monkeypatch
):
    def run_then_crash(*args, **writers):
        run_available(*args, **writers)
        raise SystemExit

    job = LiveBorrowerHistory(spark, out_dir)
    job.run(
        deliver(
            "txlog", [lent_at("01 12:00"), lent_at("04 09:10"), lent_at("05 10:00")]
        )
    )
    assert (
        str(BorrowerHistory(spark, f"{out_dir}/history").held())
        == "2018-03-02 to 2018-03-03"
    )

    out_of_order_rows = [
        lent_at("02 09:00", "long ago"),
        lent_at("04 09:59", "just closed"),
    ]
    source = deliver(
        "txlog",
        [*out_of_order_rows, lent_at("04 10:00", "just open"), lent_at("05 10:30")],
    )
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(clock, "run_available", run_then_crash)
        job.run(source)

    restarted_job = LiveBorrowerHistory(spark, out_dir)
    with pytest.raises(OutOfOrderError):
        restarted_job.run(source)
    dropped_df = restarted_job.log.set_aside(OUT_OF_ORDER)
    assert collect_sorted(dropped_df, "patronid") == [("just closed",), ("long ago",)]
    hourly_counts = collect_sorted(
        restarted_job.read(), "circdate", "circhour", "transactions"
    )
    actual = [(circ_date.day, *rest) for circ_date, *rest in hourly_counts]
    assert actual == [(1, 12, 1), (4, 9, 1), (4, 10, 1), (5, 10, 1)]


def test_skewed_patron_key_is_preaggregated_per_task_and_hour(spark, deliver, out_dir):
    skewed_rows = [lent_at(f"01 09:{minute:02d}") for minute in range(60)] * 100
    for _ in range(3):
        source = deliver("txlog", skewed_rows)
    job = LiveBorrowerHistory(spark, out_dir)
    with shuffle_meter(spark) as metrics:
        job.run(source)
    assert 0 < metrics.rows < 50
    assert collect_sorted(job.read(), "circhour", "transactions") == [(9, 1)]


def test_last_checkouts_do_not_depend_on_arrival_order(spark, log, deliver, out_dir):
    job = LastCheckouts(spark, out_dir)
    run_with_crash_recovery(
        job, out_dir, (deliver("txlog", batch) for batch in (log[1::2], log[::2]))
    )

    checkouts = defaultdict(list)
    for row in filter_by_transaction_type(log, "CH"):
        checkouts[row["item"]].append((row["systemtimestamp"], row["envbranch"]))
    expected = (
        (
            item,
            *max(
                checkouts[item],
                key=lambda checkout: (checkout[0], -(checkout[1] or 99)),
            ),
        )
        for item in filter(None, checkouts)
    )
    assert_same_rows(job.read().collect(), expected)


def test_transit_monitor_alerts_once_per_timed_out_dispatch(
    spark, log, deliver, out_dir
):
    job = TransitMonitor(spark, out_dir)
    first_batch, *backlog = split_into_batches(log, 4)
    run_with_crash_recovery(job, out_dir, [deliver("txlog", first_batch)])
    for batch in backlog:
        source = deliver("txlog", batch)
    job.run(ParquetStreamSource(source.path, batch_bytes=1))

    scan_times = defaultdict(set)
    origins = defaultdict(set)
    for row in filter(on_time, filter_by_transaction_type(log, "CH", "DC", "DN", "DS")):
        scan_times[row["item"]].add(row["systemtimestamp"])
        if row["transactiontype"] == "DS" and row["item"]:
            origins[row["item"], row["systemtimestamp"]].add(row["envbranch"])
    timeout = timedelta(hours=120)
    expected = [
        (item, sent_at, min(branches - {None}, default=None), sent_at + timeout)
        for (item, sent_at), branches in origins.items()
        if not any(
            sent_at < scan_time <= sent_at + timeout for scan_time in scan_times[item]
        )
    ]
    assert_same_rows(job.read().collect(), expected)
    assert count_state_rows(spark, out_dir, "alerts") == 0


def test_transit_alert_is_deferred_until_grace_period_ends(spark, deliver, out_dir):
    def make_event(item: str, event_type: str, event_time: str, loaded_at: str) -> dict:
        return {
            "item": item,
            "transactiontype": event_type,
            "systemtimestamp": event_time,
            "loaded_at": loaded_at,
        }

    job = TransitMonitor(spark, out_dir)
    source = deliver(
        "txlog", [make_event(item, "DS", "2018-03-01", "2018-03-01") for item in "ab"]
    )
    send_heartbeat(spark, source, datetime(2018, 3, 7))
    job.run(source)
    assert job.read().isEmpty()

    deliver("txlog", [make_event("a", "DC", "2018-03-06", "2018-03-07")])
    send_heartbeat(spark, source, datetime(2018, 3, 7, 0, 1))
    job.run(source)
    assert [row.item for row in job.read().collect()] == ["b"]

    deliver("txlog", [make_event("c", "DS", "2018-02-01", "2018-02-01")])
    deliver("txlog", [make_event("d", "DS", "2018-03-08", "2018-03-08")])
    low_retention_conf = {"spark.sql.streaming.numRecentProgressUpdates": "1"}
    for _ in range(2):
        with session_settings(spark, low_retention_conf), pytest.raises(
            OutOfOrderError
        ):
            TransitMonitor(spark, out_dir).run(
                ParquetStreamSource(source.path, batch_bytes=1)
            )
    assert [row.item for row in job.log.set_aside(OUT_OF_ORDER).collect()] == ["c"]


def test_cluster_state_partitions_use_config_or_parallelism_with_minimum():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"), conf={}
    )
    for parallelism, expected_partitions in [(2, "32"), (120, "120")]:
        cluster_session.sparkContext.defaultParallelism = parallelism
        assert get_state_partitions(cluster_session) == expected_partitions
    cluster_session.conf[STATE_PARTITIONS_CONF] = "500"
    assert get_state_partitions(cluster_session) == "500"


def test_visits_are_written_once_and_evicted_from_state(
    spark, log, deliver, out_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_VERSIONS", 1)
    job = PatronVisits(spark, out_dir)
    first_batch, second_batch = split_into_batches(log, 2)
    run_with_crash_recovery(job, out_dir, [deliver("txlog", first_batch)])
    assert not job.read().isEmpty()
    source = deliver("txlog", second_batch)
    send_heartbeat(spark, source, end_of_stream_timestamp())
    job.run(source)

    visits = defaultdict(list)
    for row in sorted(
        filter(on_time, filter_by_transaction_type(log, "CH")),
        key=lambda row: row["systemtimestamp"],
    ):
        if row["patronid"] and row["envbranch"] not in UNSTAFFED_BRANCHES:
            patron_visits = visits[row["patronid"], row["envbranch"]]
            event_time = row["systemtimestamp"]
            if not patron_visits or event_time - patron_visits[-1]["end"] > timedelta(
                minutes=30
            ):
                patron_visits.append({"start": event_time, "items": set()})
            patron_visits[-1]["end"] = event_time
            patron_visits[-1]["items"] |= {row["item"]} - {None, ""}
    expected = (
        (*key, visit["start"], visit["end"], len(visit["items"]))
        for key in visits
        for visit in visits[key]
    )
    assert_same_rows(job.read().collect(), expected)
    assert count_state_rows(spark, out_dir, "visits") == 0


def test_pickup_join_does_not_depend_on_arrival_order(
    spark, awkward_rows, log, deliver, out_dir
):
    notices = awkward_rows["notices"]
    job = HoldPickups(spark, out_dir)
    job.run(deliver("notices", notices[::2]), deliver("txlog", log[900:]))
    delete_last_commit(out_dir)
    job.run(deliver("notices", notices[1::2]), deliver("txlog", []))
    job.run(deliver("notices", []), deliver("txlog", log[:900]))

    checkout_times = defaultdict(list)
    for row in filter_by_transaction_type(log, "CH"):
        checkout_times[row["item"], row["patronid"]].append(row["systemtimestamp"])
    pickup_notices = (row for row in notices if row["noticetype"] == "HL")
    ready_holds = {
        (row["item"], row["patronid"], row["noticedate"]) for row in pickup_notices
    }
    expected = []
    for item, patron_id, ready_at in filter(all, ready_holds):
        deadline = ready_at + timedelta(days=7)
        pickup = min(
            (t for t in checkout_times[item, patron_id] if ready_at <= t <= deadline),
            default=None,
        )
        outcome = (
            "collected" if pickup else "expired" if deadline < RUN_TIME else "waiting"
        )
        expected.append((item, patron_id, ready_at, pickup, outcome))
    assert_same_rows(job.read(RUN_TIME).collect(), expected)


def test_late_checkout_reads_only_affected_month_partitions(spark, deliver, out_dir):
    def make_notice(month: str) -> dict:
        return {
            "item": month,
            "patronid": "p",
            "noticetype": "HL",
            "noticedate": f"{month}-14",
        }

    def make_checkout(month: str) -> dict:
        loan = {"transactiontype": "CH", "systemtimestamp": f"{month}-15"}
        return {"item": month, "patronid": "p", **loan}

    first_month, middle_month, last_month = months = ["2018-01", "2018-06", "2018-12"]
    job = HoldPickups(spark, out_dir)
    job.run(
        deliver("notices", list(map(make_notice, months))),
        deliver("txlog", [make_checkout(middle_month)]),
    )
    pruned_files = list(
        Path(out_dir).glob(f"journal/*/month={middle_month}-01/*.parquet")
    )
    assert pruned_files
    for file in pruned_files:
        # Intentionally corrupt this partition so that any run that reads it fails.
        file.write_text("not Parquet")
    job.run(
        deliver("notices", []),
        deliver("txlog", [make_checkout(first_month), make_checkout(last_month)]),
    )
    outcomes = job.read(RUN_TIME).select("item", "outcome").collect()
    assert_same_rows(outcomes, ((month, "collected") for month in months))


def test_hold_pressure_counts_every_hold_once(
    spark, awkward_rows, awkward_dir, deliver, out_dir
):
    job = HoldPressure(spark, out_dir)
    sources = (
        deliver("holds", batch)
        for batch in split_into_batches(awkward_rows["holds"], 2)
    )
    run_with_crash_recovery(job, out_dir, sources, Extract(spark, awkward_dir))
    high_demand_sql = "SELECT bid, holds, items FROM {{title_supply}} WHERE holds > 4 * greatest(1, items)"
    assert_matches_sql(
        job.read().select("bid", "holds", "items"),
        awkward_dir,
        expand_sql_references(high_demand_sql),
    )


def test_vendor_totals_count_every_line_once(
    spark, awkward_rows, awkward_dir, deliver, out_dir
):
    job = LiveVendorTotals(spark, out_dir)
    sources = (
        deliver("order_lines", batch)
        for batch in split_into_batches(awkward_rows["order_lines"], 2)
    )
    run_with_crash_recovery(job, out_dir, sources, Extract(spark, awkward_dir))
    year_totals_df = job.read().where("fund_year = '2018'").drop("fund_year")
    assert_matches_sql(year_totals_df, awkward_dir, load_statement("vendor_spending"))


def test_each_notice_appears_in_exactly_one_letter(
    spark, awkward_rows, awkward_dir, deliver, out_dir
):
    job = NoticeLetterStream(spark, out_dir)
    sources = (
        deliver("notices", batch)
        for batch in split_into_batches(awkward_rows["notices"], 2)
    )
    run_with_crash_recovery(job, out_dir, sources, Extract(spark, awkward_dir))

    issued_df = job.read()
    letter_notices_sql = f"""
        SELECT {", ".join(issued_df.columns)} FROM ({load_statement("detailed_notices")})
        WHERE noticetype IN ('L1', 'HL', 'O2')
    """
    assert_matches_sql(issued_df, awkward_dir, letter_notices_sql)
    batch_texts = [written_text(batch_dir) for batch_dir in job.print_batches()]
    billed_df = issued_df.where("noticetype = 'L1' AND amountdebited IS NOT NULL")
    assert (
        len(batch_texts) == 2
        and "".join(batch_texts).count("Cost to replace:") == billed_df.count()
    )


def test_live_alerts_process_each_message_once(
    spark, awkward_rows, awkward_dir, deliver, out_dir
):
    job = LiveAlerts(spark, out_dir)
    messages = awkward_rows["monitor_messages"]
    run_with_crash_recovery(
        job,
        out_dir,
        (
            deliver("monitor_messages", batch)
            for batch in split_into_batches(messages, 2)
        ),
    )
    alerts_sql = (
        "SELECT message_id, alert, sent_at::DATE AS alert_date FROM {{message_alerts}}"
    )
    assert_matches_sql(job.read(), awkward_dir, expand_sql_references(alerts_sql))

"""Tests for borrower history, late-data merges, the heat map and approximate borrower counts."""

from collections import defaultdict
from datetime import date, datetime
from itertools import combinations, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfspark.reports.circulation import borrowers, jobs
from shelfspark.reports.circulation.history import BorrowerHistory
from shelfspark.sources.event_store import EventStore
from shelfspark.sources.extract import Extract
from shelfspark.statements import expand_sql_references
from tests.support import get_executed_plan, collect_sorted, run_sql, get_sample_dir


def make_checkout(time: str, patron: str | None = "p", **overrides) -> dict:
    row = {
        "transactiontype": "CH",
        "envbranch": 3,
        "patronid": patron,
        "systemtimestamp": time,
    }
    return {**row, "loaded_at": time, **overrides}


def test_counts_distinct_patrons_per_hour_in_half_open_range(spark, extract):
    times = ("01 00:00", "01 09:05", "01 09:55", "01 10:00", "02 00:00")
    txlog = [make_checkout(f"2018-03-{time}") for time in times] + [
        make_checkout("2018-03-01 12:00", "")
    ]
    data_dir = extract(txlog=txlog)
    history_df = jobs.circ_trends(
        spark, data_dir, start=date(2018, 3, 1), as_of=datetime(2018, 3, 2)
    )
    assert collect_sorted(history_df, "circhour", "transactions") == [
        (0, 1),
        (9, 1),
        (10, 1),
        (12, 0),
    ]


def test_daily_run_overwrites_target_day_in_its_year_partition(spark, extract, out_dir):
    initial_dir = extract(
        txlog=[make_checkout(f"2018-12-{time}") for time in ("30 09:00", "31 09:00")]
    )
    corrected_dir = extract(txlog=[make_checkout("2018-12-31 15:00")])
    dec_31 = date(2018, 12, 31)
    jan_1 = date(2019, 1, 1)
    jan_2 = date(2019, 1, 2)
    jobs.circ_trends_daily(spark, initial_dir, out_dir, run_dates=[dec_31, jan_1])
    history_df = jobs.circ_trends_daily(
        spark, corrected_dir, out_dir, run_dates=[jan_1, jan_2]
    )

    assert collect_sorted(history_df, "circdate", "circhour") == [
        (date(2018, 12, 30), 9),
        (dec_31, 15),
    ]
    assert {partition.name for partition in Path(out_dir).glob("*/year=*")} == {
        "year=2018"
    }


def test_partial_rebuild_writes_only_requested_days(spark, extract, out_dir):
    data_dir = extract(
        txlog=[make_checkout(f"2018-03-0{day} 09:00") for day in (1, 2, 3)]
    )
    jobs.circ_trends(spark, data_dir, out_dir)
    corrected_dir = extract(txlog=[make_checkout("2018-03-02 15:00")])
    jobs.circ_trends(
        spark,
        corrected_dir,
        out_dir,
        start=date(2018, 3, 2),
        as_of=datetime(2018, 3, 3),
    )

    stored_rows = collect_sorted(
        BorrowerHistory(spark, out_dir).read(), "circdate", "circhour"
    )
    assert [(day.day, hour) for day, hour in stored_rows] == [(1, 9), (2, 15), (3, 9)]
    latest_version_df = spark.read.parquet(str(max(Path(out_dir).glob("version=*"))))
    assert set(collect_sorted(latest_version_df, "circdate")) == {(date(2018, 3, 2),)}


def test_late_data_merge_corrects_history_idempotently(spark, extract, out_dir):
    late = {"loaded_at": "2018-03-02 00:00:01"}
    txlog = [
        make_checkout("2018-03-01 09:00", loaded_at="2018-03-02"),
        make_checkout("2018-03-01 09:10", **late),
        make_checkout("2018-03-01 10:00"),
        make_checkout("2018-03-01 10:10", "q", **late),
        make_checkout("2018-03-01 11:00", None, **late),
    ]
    data_dir = extract(txlog=txlog)
    history_dir = f"{out_dir}/history"
    corrections_df = jobs.circ_history_late_merge(spark, data_dir, out_dir)
    assert collect_sorted(corrections_df, "circhour", "old_count", "new_count") == [
        (10, 1, 2),
        (11, None, 0),
    ]

    assert jobs.circ_history_late_merge(
        spark, data_dir, history_dir=history_dir
    ).isEmpty()
    history_df = BorrowerHistory(spark, history_dir).read()
    assert collect_sorted(history_df, "circhour", "transactions") == [
        (9, 1),
        (10, 2),
        (11, 0),
    ]


def test_heatmap_aggregates_history_over_inclusive_date_range(
    spark, extract, empty_dir, out_dir
):
    visits = {"2018-03-05": "ab", "2018-03-12": "abc", "2018-03-19": "a"}
    txlog = [
        make_checkout(f"{day} 09:00", patron)
        for day in visits
        for patron in visits[day]
    ]
    txlog.append(make_checkout("2018-03-06 09:00", envbranch=4))
    jobs.circ_trends(spark, extract(txlog=txlog), out_dir)

    period = {"first": date(2018, 3, 5), "last": date(2018, 3, 12)}
    cells = collect_sorted(
        jobs.circ_heatmap(spark, empty_dir, history_dir=out_dir, branch=3, **period)
    )
    assert len(cells) == 168
    assert [cell for cell in cells if cell[2:] != (0, 0.0)] == [(9, 2, 5, 1.0)]


def test_date_and_branch_filters_are_pushed_down(spark, awkward_dir):
    plan = get_executed_plan(jobs.hour_weekday_grid(spark, awkward_dir))
    assert "GreaterThanOrEqual(systemtimestamp,2018-06-01T00:00)" in plan
    assert "EqualTo(envbranch,3)" in plan


def test_daily_run_prunes_event_store_partitions(spark, extract, tmp_path):
    txlog = [make_checkout(f"2018-03-0{day} 09:00", item="c") for day in (1, 2, 3)]
    EventStore(spark, f"{tmp_path}/event_store").ingest(
        Extract(spark, extract(txlog=txlog)).txlog
    )
    pruned_files = list(
        tmp_path.glob("event_store/**/event_date=2018-03-0[13]/*.parquet")
    )
    for path in pruned_files:
        path.write_text("Spoiled for the test: opening this file would fail the job.")

    history_df = jobs.circ_trends_daily(
        spark, str(tmp_path), run_dates=[date(2018, 3, 3)]
    )
    assert len(pruned_files) == 2 and collect_sorted(history_df, "circdate") == [
        (date(2018, 3, 2),)
    ]


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_borrower_estimates_are_close_to_exact_counts(spark, awkward_dir, data):
    data_dir = awkward_dir if data == "awkward" else get_sample_dir("sf0.01")
    sql = "SELECT branch::VARCHAR, strftime(circdate, '%Y-%m'), patronid FROM {{desk_checkouts}}"
    exact = defaultdict(set)
    for branch, month, patron in (
        run_sql(data_dir, expand_sql_references(sql))
        .filter("patronid <> ''")
        .fetchall()
    ):
        for group in product((branch, "*"), (month, "*")):
            exact[group].add(patron)

    rollup = {
        row[:2]: row[2]
        for row in jobs.approx_borrowers_rollup(spark, data_dir).collect()
    }
    assert rollup == pytest.approx(
        {group: len(exact[group]) for group in exact}, rel=0.05, abs=2
    )

    overlap = {
        row[:2]: row[2:]
        for row in jobs.approx_branch_overlap(spark, data_dir).collect()
    }
    branches = sorted({int(branch) for branch, _ in exact if branch != "*"})
    assert sorted(overlap) == list(combinations(branches, 2))
    for pair, estimates in overlap.items():
        a, b = (exact[str(branch), "*"] for branch in pair)
        assert estimates == pytest.approx(
            (len(a | b), len(a & b)), abs=max(2, 0.05 * len(a | b))
        )


def test_borrower_estimates_stay_accurate_at_high_cardinality(spark):
    checkouts_df = spark.range(300_000).select(
        (F.col("id") % 250_000).cast("string").alias("patronid"),
        (F.col("id") >= 150_000).cast("int").alias("envbranch"),
        F.lit(date(2018, 3, 1)).alias("systemtimestamp"),
    )
    overlap = borrowers.estimate_branch_overlap(checkouts_df).first()
    assert overlap[2:] == pytest.approx((250_000, 50_000), abs=0.05 * 250_000)
    grand_total = collect_sorted(
        borrowers.monthly_rollup(borrowers.build_daily_sketches(checkouts_df))
    )[0]
    assert grand_total == ("*", "*", pytest.approx(250_000, rel=0.05))

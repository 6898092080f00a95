"""Tests for copies stuck in transit, their search lists and stock drift projections."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfspark.reports.staff.lists import export_route_lists
from shelfspark.reports.transit import jobs
from shelfspark.reports.transit.rules import TransitRules
from shelfspark.sinks.versions import VersionedFolder
from tests.support import (
    assert_same_rows,
    collect_sorted,
    run_sql,
    get_sample_dir,
    written_text,
)


def copy(item: str, **overrides) -> dict:
    defaults = {"bid": 1, "status": "I", "location": 1, "branch": 3, "owningbranch": 3}
    return {**defaults, "item": item, "statusdate": "2018-12-28", **overrides}


def make_scan_event(
    item: str, branch_code: str = "E03", event_time: str = "2018-12-28"
) -> dict:
    return {
        "item": item,
        "transactiontype": "DS",
        "envbranch_code": branch_code,
        "systemtimestamp": event_time,
    }


def test_long_in_transit_selects_and_routes_stuck_copies(spark, extract):
    copies = [
        copy("one branch"),
        copy("three branches", branch=4, owningbranch=5),
        copy("unknown desk"),
        copy("tied scans"),
        copy("just in time", statusdate="2019-01-02"),
        copy("for a hold", status="IH"),
        copy("no pickup branch", status="IH"),
    ]
    txlog = [
        make_scan_event(row["item"]) for row in copies if row["item"] != "unknown desk"
    ]
    txlog += [
        make_scan_event("unknown desk", "ZZ"),
        make_scan_event("tied scans", "E04"),
    ]
    txlog += [
        make_scan_event("one branch", "E09", "2019-01-06"),
        make_scan_event("one branch", "E08", "2018-12-01"),
    ]
    holds = [
        {"item": "for a hold", "transcode": "IH", "renew": 2, "patronid": "p"},
        {"item": "no pickup branch", "transcode": "IH", "renew": 0},
    ]
    data_dir = extract(titles=[{"bid": 1}], copies=copies, txlog=txlog, holds=holds)
    search_lists_df = jobs.long_in_transit(spark, data_dir)
    assert collect_sorted(
        search_lists_df, "item", "transit_from", "route", "patronid"
    ) == [
        ("for a hold", "BR03", "BR03", "p"),
        ("for a hold", "BR03", "SYSTEM", "p"),
        ("one branch", "BR03", "BR03", None),
        ("three branches", "BR03", "BR03", None),
        ("three branches", "BR03", "BR04", None),
        ("three branches", "BR03", "BR05", None),
        ("tied scans", "BR03", "BR03", None),
        ("tied scans", "BR04", "BR03", None),
        ("tied scans", "BR04", "BR04", None),
        ("unknown desk", "BR13", "BR03", None),
        ("unknown desk", "BR13", "SYSTEM", None),
    ]


def test_route_lists_use_shelf_order_and_rerun_drops_empty_partitions(
    spark, extract, out_dir
):
    copies = [copy("a", cn="Z"), copy("b"), copy("c", cn="A")]
    copies.append(copy("recent", owningbranch=4, statusdate="2019-01-01"))
    data_dir = extract(
        titles=[{"bid": 1}],
        copies=copies,
        txlog=[make_scan_event(row["item"]) for row in copies],
    )

    def run_and_read_lists(max_days: int) -> dict[str, list[str]]:
        jobs.long_in_transit(
            spark, data_dir, out_dir, rules=TransitRules(max_days=max_days)
        )
        (version_dir,) = VersionedFolder(spark, out_dir).current()
        route_dirs = Path(version_dir).glob("route=*")
        return {
            path.name: pq.read_table(path)["item"].to_pylist() for path in route_dirs
        }

    assert run_and_read_lists(5)["route=BR04"] == ["recent"]
    assert run_and_read_lists(8) == {"route=BR03": ["c", "a", "b"]}


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_stock_drift_matches_transition_matrix_power(spark, awkward_dir, data):
    data_dir = awkward_dir if data == "awkward" else get_sample_dir("sf0.001")
    copies = run_sql(
        data_dir, "SELECT item, location, branch FROM copies WHERE location IS NOT NULL"
    )
    events_sql = """
        SELECT DISTINCT item, systemtimestamp, transactiontype = 'CH', envbranch FROM txlog
        WHERE transactiontype IN ('CH', 'DC', 'DN', 'DS') AND systemtimestamp IS NOT NULL
          AND envbranch BETWEEN 1 AND 14
    """
    events = defaultdict(list)
    for item, *event in run_sql(data_dir, events_sql).fetchall():
        events[item].append(event)

    stock = defaultdict(lambda: np.zeros(14, int))
    transitions = defaultdict(lambda: np.zeros((14, 14)))
    for item, location, branch in copies.fetchall():
        stock[location] += np.arange(1, 15) == branch
        for event_time, is_checkout, origin in events[item]:
            next_event = min(
                (event for event in events[item] if event[0] > event_time), default=None
            )
            if is_checkout and next_event and not next_event[1]:
                transitions[location][origin - 1, next_event[2] - 1] += 1

    expected = []
    for location, current in stock.items():
        counts = transitions[location] + np.diag(transitions[location].sum(axis=1) == 0)
        projected = current @ np.linalg.matrix_power(
            counts / counts.sum(axis=1, keepdims=True), 20
        )
        expected += zip(
            [location] * 14,
            range(1, 15),
            current.tolist(),
            projected.tolist(),
            strict=True,
        )
    assert_same_rows(jobs.stock_drift(spark, data_dir).collect(), expected)


def test_export_route_lists_counts_unrouted_rows(spark, awkward_dir, out_dir):
    unrouted_df = jobs.long_in_transit(spark, awkward_dir).withColumn(
        "route", F.lit("br03")
    )
    export_route_lists(unrouted_df, out_dir, TransitRules())
    assert (
        written_text(f"{out_dir}/unrouted")
        == f"route,count\nbr03,{unrouted_df.count()}\n"
    )

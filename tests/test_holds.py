"""Tests for hold threshold boundaries, snapshots, copy allocation and approximate aggregates."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfspark.reports.holds import alternatives, jobs, purchasing
from shelfspark.reports.holds.alternatives import top_co_borrowed_titles
from shelfspark.reports.holds.queues import most_held_titles
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.sinks.workspace import session_settings
from tests.support import (
    NO_OPTIMIZATIONS_CONF,
    get_executed_plan,
    create_df,
    collect_sorted,
    run_sql,
    get_sample_dir,
    shuffle_meter,
)

BOOK, DVD, MUSIC_CD, BOOK_ON_CD, AUDIOBOOK, KIT = range(1, 7)
ON_SHELF_COPY = {
    "status": "S",
    "media": 1,
    "owningbranch": 1,
    "creationdate": "2018-01-01",
}


def make_catalogue_tables(*titles: dict) -> dict[str, list[dict]]:
    """Build tables from each title's ``format``, ``holds``, ``copies``, ``ordered`` and ``waiting``."""
    tables = defaultdict(list)
    for bid, title in enumerate(titles, 1):
        tables["titles"].append({"bid": bid, "format": title.get("format")})
        tables["holds"] += [{"bid": bid, "transcode": "R*"}] * title["holds"]
        for copy_index in range(title.get("copies", 0)):
            tables["copies"].append(
                {**ON_SHELF_COPY, "bid": bid, "item": f"{bid}-{copy_index}"}
            )
        order = {"bid": bid, "fund": "2018", "status": "O", "unitsreceivedcount": 0}
        tables["order_lines"].append({**order, "copycount": title.get("ordered")})
        received_order = {
            **order,
            "status": "R",
            "destination": "BR01",
            "statusdate": "2018-06-01",
        }
        for quantity in title.get("waiting", ()):
            fully_received = {"copycount": quantity, "unitsreceivedcount": quantity}
            tables["order_lines"].append({**received_order, **fully_received})
    return tables


def test_high_holds_threshold_boundaries(spark, extract):
    cases = [
        ({"format": BOOK, "holds": 8, "copies": 2}, []),
        ({"format": BOOK, "holds": 9, "copies": 2}, [4.5]),
        ({"format": DVD, "holds": 19, "copies": 2}, []),
        ({"format": DVD, "holds": 20, "copies": 2}, [10.0]),
        ({"format": MUSIC_CD, "holds": 5, "copies": 1}, [5.0]),
        ({"format": BOOK_ON_CD, "holds": 5, "copies": 1}, []),
        ({"format": AUDIOBOOK, "holds": 5, "copies": 1}, [5.0]),
        ({"format": KIT, "holds": 5}, []),
        ({"holds": 5}, [5.0]),
        (
            {"format": BOOK, "holds": 30, "copies": 2, "ordered": 1, "waiting": [3]},
            [10.0],
        ),
        ({"format": BOOK, "holds": 30, "copies": 1, "waiting": [1, 2]}, [10.0, 15.0]),
        ({"format": BOOK, "holds": 9, "copies": 1, "ordered": -2}, []),
    ]
    result_df = jobs.high_holds(
        spark, extract(**make_catalogue_tables(*(title for title, _ in cases)))
    )
    expected = [
        (bid, ratio) for bid, (_, ratios) in enumerate(cases, 1) for ratio in ratios
    ]
    assert collect_sorted(result_df, "bid", "ratio") == expected


def test_received_copies_count_only_when_placeholder_is_sole_item(spark, extract):
    title = {"holds": 20, "waiting": [2, 1]}
    tables = make_catalogue_tables(title, {**title, "copies": 1})
    tables["copies"] += [
        {"item": f"B{bid}", "bid": bid, "status": "R"} for bid in (1, 2)
    ]
    result_df = jobs.high_holds_placeholder(spark, extract(**tables))
    assert collect_sorted(result_df, "bid", "items", "on_order") == [
        (1, None, 3),
        (2, 1, None),
    ]


def test_rerun_appends_sorted_snapshot_and_preserves_previous(spark, extract, out_dir):
    demand = [(None, 7), (DVD, 10), (BOOK, 9), (BOOK, 6)]
    data_dir = extract(
        **make_catalogue_tables(
            *({"format": code, "holds": holds} for code, holds in demand)
        )
    )
    jobs.high_holds(spark, data_dir, out_dir)
    jobs.high_holds(spark, data_dir, out_dir, rules=HoldRules(max_ratio=8))

    snapshot_dirs = sorted(Path(out_dir, "run_date=2019-01-07").iterdir())
    snapshot_bids = [pq.read_table(path)["bid"].to_pylist() for path in snapshot_dirs]
    assert snapshot_bids == [[4, 3, 2, 1], [3, 2]]


@pytest.mark.parametrize("budget", [0, 1, 57, 58, 333, 10**6])
def test_allocation_matches_greedy_reference(spark, monkeypatch, budget):
    monkeypatch.setattr(purchasing, "LEVELS_PER_PASS", 16)
    rng = random.Random(budget)
    tie_prone_counts = (4, 5, 12, 24, 36, 90)
    demand = [
        (bid, rng.choice(tie_prone_counts), rng.randrange(3)) for bid in range(60)
    ]
    demand.append((60, 1500, 0))

    allocated = defaultdict(int)
    for _ in range(budget):
        ratio, bid = max(
            (Fraction(holds, max(1, items + allocated[bid])), -bid)
            for bid, holds, items in demand
        )
        if ratio <= 4:
            break
        allocated[-bid] += 1

    titles_df = create_df(spark, demand, "bid long, holds long, items long")
    actual = collect_sorted(
        purchasing.allocate_copies(titles_df, budget, HoldRules()), "bid", "added"
    )
    assert actual == [
        (bid, copies) for bid, copies in sorted(allocated.items()) if copies
    ]


def test_wait_percentile_rank_error_is_within_half_percent(spark):
    data_dir = get_sample_dir("sf0.1")
    exact_waits_sql = """
        SELECT coalesce(nullif(name, ''), 'unknown'),
               list_sort(list(date_diff('second', transdate, TIMESTAMP '2019-01-07') / 86400))
        FROM holds JOIN titles USING (bid)
        LEFT JOIN code_lists ON kind = 'format' AND code = format::VARCHAR
        WHERE transcode = 'R*' AND transdate < '2019-01-07' GROUP BY 1
    """
    waits = dict(run_sql(data_dir, exact_waits_sql).fetchall())
    rows = jobs.approx_hold_wait_percentiles(spark, data_dir).collect()
    assert {row.format: row.holds for row in rows} == {
        name: len(w) for name, w in waits.items()
    }
    for name, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert waits[name][min_rank - 1] <= estimate <= waits[name][max_rank - 1]


def test_finds_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    bid = "if(id % 3 = 0, 0, if(id % 3 = 1, floor(sqrt(id / 2)), id + 1000)) AS bid"
    holds_df = spark.range(300_000, numPartitions=6).selectExpr(
        bid, "'R*' AS transcode"
    )
    exact_counts = dict(holds_df.groupBy("bid").count().where("count > 1").collect())
    result_df = most_held_titles(holds_df, 1_000, HoldRules())

    estimates = {
        row.bid: row.holds for row in result_df.collect() if row.total_holds == 300_000
    }
    assert estimates.keys() >= {
        bid for bid, count in exact_counts.items() if count >= 300
    }
    assert all(
        exact_counts[bid] >= 150 and abs(exact_counts[bid] - estimates[bid]) <= 150
        for bid in estimates
    )
    assert "hashpartitioning(bid" not in get_executed_plan(result_df)


def test_empty_holds_return_no_frequent_titles(spark, empty_dir):
    assert jobs.approx_most_held_titles(spark, empty_dir).collect() == []


def make_readings_df(spark, bids_by_patron: dict[str, set[int]]):
    """Build a DataFrame of patron-title pairs, marking titles with even IDs as reserved."""
    rows = [
        (patron, bid, bid % 2 == 0)
        for patron, bids in bids_by_patron.items()
        for bid in bids
    ]
    return create_df(spark, rows, "patronid string, bid long, reserved boolean")


@pytest.mark.parametrize("heavy_cards", [0, 1, 4])
def test_alternatives_are_independent_of_heavy_card_count(spark, heavy_cards):
    rng = random.Random(heavy_cards)
    sizes = [70, 60, 60, 50, 40, *(rng.randint(1, 8) for _ in range(40))]
    bids_by_patron = {
        f"card{n}": set(rng.sample(range(100), size)) for n, size in enumerate(sizes)
    }
    readers = {
        bid: {patron for patron in bids_by_patron if bid in bids_by_patron[patron]}
        for bid in range(100)
    }

    expected = []
    for bid in range(0, 100, 2):
        sort_keys = (
            (-len(readers[bid] & readers[n]), len(readers[n]), n)
            for n in range(1, 100, 2)
        )
        ranked = enumerate(sorted(key for key in sort_keys if key[0] <= -2)[:3], 1)
        expected += [
            (bid, rank, other_bid, -neg_overlap, reader_count)
            for rank, (neg_overlap, reader_count, other_bid) in ranked
        ]
    result_df = top_co_borrowed_titles(
        make_readings_df(spark, bids_by_patron), 3, heavy_cards, pairs_per_tile=50
    )
    assert collect_sorted(result_df) == expected


def test_skewed_patrons_are_excluded_from_pair_generation(spark):
    bids_by_patron = {
        "school": set(range(2000)),
        "prison": set(range(2000)),
        "person": {0, 1999},
    }
    with shuffle_meter(spark) as shuffle_metrics:
        actual = collect_sorted(
            top_co_borrowed_titles(make_readings_df(spark, bids_by_patron), 2),
            "bid",
            "place",
            "other_bid",
        )
    assert (
        actual[:4] == [(0, 1, 1999), (0, 2, 1), (2, 1, 1), (2, 2, 3)]
        and len(actual) == 2000
    )
    assert shuffle_metrics.rows < 1000 * 1000 / 20


def brute_force_best_partners(
    bids_by_patron: dict[str, set[int]], top_n: int
) -> list[tuple]:
    """Compute the expected ``top_co_borrowed_titles`` rows for a ``make_readings_df`` input."""
    readers = defaultdict(set)
    for patron, bids in bids_by_patron.items():
        for bid in bids:
            readers[bid].add(patron)
    expected = []
    for bid in sorted(bid for bid in readers if bid % 2 == 0):
        candidate_bids = {
            n for patron in readers[bid] for n in bids_by_patron[patron] if n % 2
        }
        sort_keys = (
            (-len(readers[bid] & readers[n]), len(readers[n]), n)
            for n in candidate_bids
        )
        ranked = enumerate(sorted(key for key in sort_keys if key[0] <= -2)[:top_n], 1)
        expected += [
            (bid, rank, other_bid, -neg_overlap, reader_count)
            for rank, (neg_overlap, reader_count, other_bid) in ranked
        ]
    return expected


def test_pairs_with_one_shared_reader_are_shuffled_only_once(spark):
    rng = random.Random(0)
    bids_by_patron = {f"card{n}": set(rng.sample(range(4000), 80)) for n in range(200)}
    unreserved_counts = [
        sum(bid % 2 for bid in bids) for bids in bids_by_patron.values()
    ]
    with session_settings(spark, NO_OPTIMIZATIONS_CONF), shuffle_meter(
        spark
    ) as shuffle_metrics:
        actual = collect_sorted(
            top_co_borrowed_titles(make_readings_df(spark, bids_by_patron), 5)
        )
    assert actual == brute_force_best_partners(bids_by_patron, 5)
    assert shuffle_metrics.rows < 1.3 * sum(
        count * (80 - count) for count in unreserved_counts
    )


def test_single_skewed_patron_uses_lookup_instead_of_pair_generation(spark):
    bids_by_patron = {f"card{n}": {2 * n, 2 * n + 1, 2 * n + 2001} for n in range(1000)}
    bids_by_patron["school"] = set(range(2000))
    with shuffle_meter(spark) as shuffle_metrics:
        actual = collect_sorted(
            top_co_borrowed_titles(
                make_readings_df(spark, bids_by_patron), 5, 0, pairs_per_tile=250_000
            )
        )
    assert actual == [(2 * n, 1, 2 * n + 1, 2, 2) for n in range(1000)]
    assert shuffle_metrics.rows < 1000 * 1000 / 20


def test_skewed_title_is_counted_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(alternatives, "PAIRS_PER_PARTITION", 100)
    rng = random.Random(0)
    bids_by_patron = {f"card{n}": {0, 1, *rng.sample(range(60), 6)} for n in range(100)}
    assert collect_sorted(
        top_co_borrowed_titles(make_readings_df(spark, bids_by_patron), 5)
    ) == brute_force_best_partners(bids_by_patron, 5)


def test_alternatives_ignore_duplicate_rows_and_missing_keys(spark, extract):
    copies = [
        {**ON_SHELF_COPY, "item": item, "bid": bid}
        for bid, item in enumerate(["", *"xyz"])
    ]
    loans = [
        (patron, item)
        for patron in ("a", "b", "", None)
        for item in ("x", "y", "?", "", None)
    ]
    tables = {
        "titles": [{"bid": bid} for bid in (0, 1, 2, 3, None)],
        "holds": [{"bid": bid, "transcode": "R*"} for bid in (1, None)],
        "copies": [*copies, {**ON_SHELF_COPY, "item": "?"}],
        "patrons": [{"patronid": patron, "bty": 1} for patron in ("a", "b", "", None)],
        "txlog": [
            {"patronid": patron, "item": item, "transactiontype": "CH"}
            for patron, item in [*loans, ("a", "z")]
        ],
    }
    data_dir = extract(**{name: rows * 2 for name, rows in tables.items()})
    assert collect_sorted(jobs.hold_alternatives(spark, data_dir)) == [(1, 1, 2, 2, 2)]
    assert collect_sorted(jobs.hold_alternatives(spark, extract())) == []

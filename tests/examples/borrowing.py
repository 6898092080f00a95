"""Test cases for the circulation jobs and transaction log quality checks."""

from datetime import date, timedelta
from itertools import product

from tests.examples import ONE_MICROSECOND, Example, ago, copies, log, titles

# Distinct borrowers: 2 and 4 in the 09:00 hour of two Mondays, 2 in the 10:00 hour of a Tuesday.
VISITS = {
    "2018-03-05 09:10": "aab",
    "2018-03-12 09:00": "abcd",
    "2018-03-06 10:59": "ab",
}
TRAFFIC_TABLES = {
    "txlog": log(
        "systemtimestamp patronid",
        *((ts, patron_id) for ts in VISITS for patron_id in VISITS[ts]),
    )
}
HOUR_WEEKDAY_PAIRS = list(product(range(24), range(1, 8)))


def week(metrics_by_cell: dict[tuple, tuple]) -> list[tuple]:
    return [
        (*cell, *metrics_by_cell.get(cell, (0, 0.0))) for cell in HOUR_WEEKDAY_PAIRS
    ]


EXAMPLES = [
    Example(
        "branch_heat_intensity",
        TRAFFIC_TABLES,
        "circhour circday transactions intensity",
        week({(9, 2): (6, 1.0), (10, 3): (2, 0.5 + 0.5 * 2 / 6)}),
    ),
    Example(
        "branch_peak_hours",
        TRAFFIC_TABLES,
        "place circday circhour transactions share busiest",
        [(1, 2, 9, 6, 0.75, 4), (2, 3, 10, 2, 0.25, 2)],
    ),
    Example(
        "circ_weekly_change",
        TRAFFIC_TABLES,
        "week_start transactions change mean_4_weeks",
        [
            (date(2018, 3, 5) + timedelta(weeks=week_offset), *metrics)
            for week_offset, metrics in enumerate(
                [(4, None, 4.0), (4, 0, 4.0), (0, -4, 8 / 3), (0, 0, 2.0), (0, 0, 1.0)]
            )
        ],
        {"first_day": date(2018, 3, 5), "weeks": 5},
    ),
    Example(
        "hour_weekday_grid",
        {
            "txlog": log(
                "envbranch",
                (3,),
                (4,),
                patronid="a",
                systemtimestamp="2018-08-31 23:59",
            )
        },
        "circhour fri",
        [(hour, 2 * (hour == 23)) for hour in range(24)],
        {"branch": " "},
    ),
    Example(
        "daily_heatmap_refresh",
        {
            "txlog": log(
                "patronid systemtimestamp loaded_at",
                ("rebuilt", "2018-12-24 09:00", "2018-12-31"),
                ("missed the rebuild", "2018-12-24 09:00", "2018-12-31 00:00:01"),
                ("daily", "2018-12-31 09:00", "2019-01-01"),
                ("missed the daily run", "2019-01-01 09:00", "2019-02-01"),
                ("too early", "2017-12-31 09:00", "2019-02-01"),
                ("today", "2019-01-07 00:00", "2019-02-01"),
            )
        },
        "stage circhour circday transactions intensity",
        [
            *((1, *row) for row in week({(9, 2): (1, 1.0)})),
            *((2, *row) for row in week({(9, 2): (2, 1.0)})),
            *((3, *row) for row in week({(9, 2): (3, 1.0), (9, 3): (1, 1 / 3)})),
        ],
    ),
    Example(
        "loan_history",
        {
            "txlog": log(
                "transactiontype systemtimestamp patronid",
                *[("CH", ago(9), "b"), ("CH", ago(9), "a"), ("DC", ago(9), "x")],
                *[("RN", ago(8), "a"), ("DC", ago(6.5), "x"), ("CH", ago(6.5), "c")],
                ("CH", ago(2), ""),
                item="1",
            )
        },
        "out_at patronid outcome days_out",
        [
            (ago(9), "a", "returned", 2.5),
            (ago(6.5), "c", "no_checkin", None),
            (ago(2), None, "open", None),
        ],
    ),
    Example(
        "top_titles_by_branch",
        {
            "titles": titles(1, 2, 3) + titles(4, bibtype=1),
            "copies": copies(
                "bid item branch", (1, "a", 3), (2, "b", 3), (3, "c", 4), (4, "d", 3)
            ),
            "txlog": log("item", *zip("abbbcd"), systemtimestamp=ago(1))
            + log("item", *zip("cd"), systemtimestamp=ago(2)),
        },
        "place bid checkouts local_copies",
        [(1, 3, 2, 0), (2, 1, 1, 1)],
        {"places": 2},
    ),
    Example(
        "spare_copies",
        {
            "copies": copies(
                "item bid creationdate",
                ("a", 1, None),
                ("b", 1, ago(8)),
                ("c", 1, ago(-1)),
                ("d", 2, ago(1)),
                ("e", 2, ago(400)),
                ("f", 3, ago(5)),
            ),
            # Title 1: a is the only copy for two days and is returned exactly when b is checked out.
            # Title 2: e has been on loan since before the window; d's checkout predates its creation.
            "txlog": log(
                "item transactiontype systemtimestamp",
                ("a", "CH", ago(10)),
                ("a", "DC", ago(6)),
                ("b", "CH", ago(6)),
                ("c", "CH", ago(0)),
                ("e", "CH", ago(380)),
                ("d", "CH", ago(4)),
                ("d", "CH", ago(3)),
                ("d", "DC", ago(2.5)),
                ("f", "CH", ago(380)),
                ("f", "DC", ago(371)),
            ),
        },
        "bid items peak_out peak_at spare all_out_days",
        [
            (1, 3, 1, ago(10), 2, 2.0),
            (2, 2, 2, ago(4), 0, 368.5),
            (3, 1, 0, None, 1, 0.0),
        ],
    ),
    Example(
        "copy_status_mismatches",
        {
            "copies": copies(
                "item status", ("a", "S"), ("b", "C"), ("c", "C"), ("d", "L")
            ),
            "txlog": log(
                "item", *zip("abcd"), transactiontype="DC", systemtimestamp=ago(1)
            )
            + log("item", *zip("ab"), systemtimestamp=ago(1)),
        },
        "item last_seen log_says",
        [("a", ago(1), "out"), ("c", ago(1), "in")],
    ),
    Example(
        "log_arrival_delays",
        {
            "txlog": log(
                "systemtimestamp",
                *zip([ago(-1), ago(0), ago(1), ago(1) - ONE_MICROSECOND, None]),
            )
        },
        "delay_days log_rows share_arrived",
        [(0, 2, 0.5), (1, 1, 0.75), (2, 1, 1.0)],
    ),
]

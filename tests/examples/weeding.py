"""Test cases for the collection check (weeding) and its component jobs."""

from datetime import date, datetime

from tests.examples import ONE_MICROSECOND, Example, ago, copies, holds, log, table

TITLES_BY_YEAR = table(
    "bid publishingdate",
    (1, "2009"),
    (2, "2010"),
    (3, "c1999"),
    (4, "1900"),
    bibtype=0,
    acqtype=0,
)
PUBLICATION_YEAR_TABLES = {
    "titles": TITLES_BY_YEAR,
    "copies": copies(
        "bid item status", *zip((1, 2, 3, 4, 4), "abcde", "CCCHS", strict=True)
    ),
}


def make_aged_copies(column: str, days: int) -> dict:
    rows = [
        ("at", ago(days)),
        ("short", ago(days) + ONE_MICROSECOND),
        ("undated", None),
    ]
    return {"copies": copies(f"item {column}", *rows)}


def used(checkouts: int) -> dict:
    rows = [("at", checkouts), ("short", checkouts - 1), ("unknown", None)]
    return {"copies": copies("item cumulativehistory", *rows, creationdate=ago(365))}


EXAMPLES = [
    Example(
        "inactive_items",
        make_aged_copies("statusdate", 1080),
        "item months_idle",
        [("at", 36.0)],
    ),
    Example(
        "inactive_items",
        make_aged_copies("statusdate", 3630),
        "item",
        [("at",)],
        {"months": 121},
    ),
    Example(
        "inactive_items",
        make_aged_copies("statusdate", 3630),
        "item",
        [],
        {"months": 10**9},
    ),
    Example(
        "long_owned",
        make_aged_copies("creationdate", 3650),
        "item years_owned",
        [("at", 10.0)],
    ),
    Example(
        "long_owned",
        make_aged_copies("creationdate", 365 * 51),
        "item",
        [("at",)],
        {"years": 51},
    ),
    Example("heavily_used", used(100), "item title", [("at", None)]),
    Example("heavily_used", used(301), "item", [("at",)], {"checkouts": 301}),
    Example("constantly_used", used(15), "item circs_per_year", [("at", 15.0)]),
    Example("constantly_used", used(51), "item", [("at",)], {"per_year": 51}),
    Example("constantly_used", used(15), "item", [], {"as_of": ago(365)}),
    Example(
        "old_and_out",
        PUBLICATION_YEAR_TABLES,
        "item pub_date",
        [("a", date(2009, 1, 1)), ("d", date(1900, 1, 1))],
        {"as_of": datetime(2018, 12, 30)},
    ),
    Example("old_and_out", PUBLICATION_YEAR_TABLES, "item", [("d",)], {"years": 51}),
    Example(
        "last_checkout",
        {
            "copies": copies(
                "item statusdate", ("a", ago(1)), ("b", ago(9)), ("c", None)
            ),
            "txlog": log(
                "item transactiontype systemtimestamp",
                *[("a", "CH", ago(5)), ("a", "CH", ago(7)), ("b", "RN", ago(2))],
            ),
        },
        "item last_circ",
        [("a", ago(5)), ("b", ago(9)), ("c", None)],
    ),
    Example(
        "weeding_flags_custom",
        {
            "copies": copies(
                "item cumulativehistory creationdate statusdate",
                ("25 a year", 25, ago(364.5), ago(1)),
                ("26 a year", 26, ago(365), ago(1)),
                ("five years", 1, ago(1825), ago(547)),
                ("a day more", 1, ago(1826), ago(547)),
                ("idle", 0, ago(1826), ago(547.5)),
                ("unused", None, ago(548), None),
            )
        },
        "item flag",
        [
            ("25 a year", None),
            ("26 a year", "constant_use"),
            ("five years", None),
            ("a day more", "old_but_active"),
            ("idle", "inactive"),
            ("unused", "never_borrowed"),
        ],
    ),
    Example(
        "flag_categories",
        {
            "titles": TITLES_BY_YEAR,
            "copies": copies(
                "item bid status cumulativehistory price",
                *[("a", 4, "C", 0, 1), ("b", 2, "IH", 101, 2), ("c", 2, "SM", 101, 3)],
                *[("d", 2, "SM", 100, 4), ("e", 2, "S", 0, 5), ("f", 2, "IT", 0, None)],
            ),
        },
        "category copies total_price",
        [
            ("old_and_out", 1, 1),
            ("out_or_on_hold", 1, 2),
            ("heavy_use", 1, 3),
            ("problem", 1, 4),
            ("none", 2, 5),
        ],
    ),
    Example(
        "stock_bands",
        {
            # Five areas with five copies each, averaging 16 checkouts per area.
            "copies": copies(
                "item location circhistory",
                *(
                    (f"{area}-{i}", area, checkouts if i == 0 else None)
                    for area, checkouts in enumerate((11, 12, 16, 20, 21))
                    for i in range(5)
                ),
            )
        },
        "circs turnover stock_level turnover_band stock_band",
        [
            (11, 0.55, "overstocked", "low", "low"),
            (12, 0.6, "balanced", None, None),
            (16, 0.8, "balanced", None, None),
            (20, 1.0, "balanced", "high", None),
            (21, 1.05, "understocked", "high", "high"),
        ],
    ),
    Example(
        "collection_age_profile",
        {
            "titles": TITLES_BY_YEAR,
            "copies": copies(
                "item bid creationdate statusdate",
                *[
                    ("a", 1, ago(730), ago(45)),
                    ("b", 2, ago(0), None),
                    ("c", 3, ago(-1), ago(-1)),
                ],
            ),
        },
        "copies undated median_year mean_years_owned mean_months_idle",
        [(3, 1, 2009.5, 1.0, 1.5)],
    ),
    Example(
        "weeding_conflicts",
        {
            "holds": holds(1, 2),
            "copies": copies(
                "item bid", ("a", 1), ("b", 2), ("c", 3), statusdate=ago(1080)
            )
            + copies(
                "item bid", ("d", 1), ("e", 3), statusdate=ago(1080) + ONE_MICROSECOND
            ),
        },
        "item holds remaining conflict",
        [("a", 2, 1, "has_holds"), ("b", 0, 0, "last_copies")],
    ),
]

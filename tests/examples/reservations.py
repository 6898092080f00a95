"""Test cases for the hold, transit and identifier jobs."""

from tests.examples import (
    ONE_MICROSECOND,
    Example,
    ago,
    copies,
    holds,
    log,
    table,
    titles,
)

STOCK_COPIES = copies(
    "item status media owningbranch",
    ("shelved", "S", 1, 3),
    ("in process", "SP", 1, 3),
    ("at head office", "SP", 1, 13),
    ("express", "S", 42, 3),
    ("outpost", "S", 1, 11),
    ("lost", "L", 1, 3),
    ("no media", "S", None, 3),
)
ORDERS = table(
    "status fund copycount unitsreceivedcount",
    ("O", "2018A", 5, 1),
    ("RP", "2018A", 1, 2),
    ("O", "2017ALL", 9, 0),
    ("O", None, 9, 0),
    ("X", "2018A", 9, 0),
    bid=1,
)
SUPPLY_TABLES = {
    "titles": titles(1, 2, 3),
    "copies": STOCK_COPIES,
    "order_lines": ORDERS,
}
RECEIVED_ORDER = {
    "bid": 1,
    "status": "R",
    "destination": "MAIN",
    "unitsreceivedcount": 2,
}
TAGS = table(
    "bid tagnumber worddata",
    (1, "020", "9781111111 PBK"),
    (1, "024", "9781111111"),
    (2, "020", "9781111111"),
    (2, "028", "22-22222x"),
    (3, "020", "2222222X"),
    (3, "020", "0000000000"),
    (4, "020", "0000000000"),
    (4, "020", "9782222"),
    (4, "500", "9781111111"),
    (9, "020", "9781111111"),
    tagid=1,
)
ISBN_PROBES = table(
    "row_no raw_isbn", (1, "978-1111111"), (2, "978"), (3, None), (4, " 9781111111")
)
IDENTIFIER_TABLES = {
    "titles": titles(1, 2, 3, 4),
    "title_tags": TAGS,
    "isbn_probes": ISBN_PROBES,
}
STUCK_COPY_TABLES = {
    "titles": titles(1, title='A "B",\nC'),
    "copies": copies(
        "item cn price statusdate",
        ("b", "A", 4, ago(5) - ONE_MICROSECOND),
        ("a", "Z", None, ago(9)),
        ("fresh", "A", 8, ago(5)),
        status="I",
    ),
    "txlog": log(
        "item systemtimestamp",
        ("a", ago(9)),
        ("b", ago(6)),
        ("fresh", ago(6)),
        transactiontype="DS",
        envbranch_code="E01",
    ),
    "holds": holds(1, 14),
}

EXAMPLES = [
    Example("holdable_items", SUPPLY_TABLES, "item", [("shelved",), ("in process",)]),
    Example("open_orders", SUPPLY_TABLES, "status outstanding", [("O", 4), ("RP", -1)]),
    Example(
        "title_supply",
        SUPPLY_TABLES
        | {
            "holds": holds(1, 10)
            + holds(2, 3)
            + holds(3, 1, transcode="RS")
            + holds(9, 1)
        },
        "bid holds items on_order ratio",
        [(1, 10, 2, 3, 2.0), (2, 3, 0, 0, 3.0)],
    ),
    Example(
        "high_holds_changes",
        {
            "titles": titles(1, 2, 3, 4),
            "holds": [
                *holds(1, 5, transdate=ago(14) - ONE_MICROSECOND),
                *holds(2, 5, transdate=ago(14)),
                *holds(3, 5),
                *holds(3, 1, transdate=ago(1)),
                *holds(4, 5, transdate=ago(0)),
            ],
        },
        "bid old_holds new_holds change",
        [(1, 5, 5, "same"), (2, None, 5, "entered"), (3, 5, 6, "rose")],
    ),
    Example(
        "placeholder_only",
        {
            "copies": copies(
                "bid item status",
                (1, "B1", "R"),
                (2, "B2", "R"),
                (2, "2", "S"),
                (3, "B3", "O"),
            ),
            "order_lines": table("bid", (1,), (1,), (2,), (3,), **RECEIVED_ORDER),
        },
        "bid pending",
        [(1, 4)],
    ),
    Example(
        "received_not_linked",
        {
            "copies": copies("item creationdate", ("a", ago(9)), ("b", ago(3))),
            "order_lines": [
                *table(
                    "copycount statusdate",
                    (1, ago(3)),
                    (2, ago(2.5)),
                    (3, ago(4)),
                    **RECEIVED_ORDER,
                ),
                RECEIVED_ORDER | {"statusdate": ago(1), "destination": "BGL-RS"},
            ],
        },
        "copycount newest_copy days_waiting",
        [(2, ago(3), 2.5)],
    ),
    Example(
        "hold_queue_positions",
        {
            "copies": STOCK_COPIES,
            "holds": table(
                "patronid transdate",
                *[
                    ("a", None),
                    ("c", ago(2)),
                    ("b", ago(2)),
                    ("c", ago(1)),
                    ("", ago(9)),
                ],
                bid=1,
                transcode="R*",
            ),
        },
        "patronid placed_at place turn",
        [("b", ago(2), 1, 1), ("c", ago(2), 2, 1), ("a", None, 3, 2)],
    ),
    Example(
        "hold_pull_list",
        {
            "copies": copies("item branch", ("1", 4), ("2", 5)),
            "holds": table(
                "patronid renew transdate",
                *[("first", 7, ago(3)), ("second", 4, ago(2)), ("third", 5, ago(1))],
                bid=1,
                transcode="R*",
            ),
        },
        "item branch patronid pickup_branch",
        [("1", 4, "second", 4), ("2", 5, "first", 7)],
    ),
    Example(
        "purchase_suggestions",
        {
            "titles": titles(1, 2, format=2) + titles(3),
            "copies": copies("bid item", (1, "a"), (2, "b")),
            "holds": holds(1, 10) + holds(2, 21) + holds(3, 5),
            "order_lines": table(
                "price statusdate",
                (9, ago(3)),
                (7, ago(2)),
                (6, ago(2)),
                (0, ago(1)),
                bid=2,
            ),
        },
        "bid supply target to_buy unit_price cost",
        [(2, 1, 10, 2, 7, 14), (3, 0, 4, 2, None, None)],
    ),
    Example(
        "hold_alternatives",
        {
            "titles": titles(1, 2, 3, 4, 5),
            "holds": holds(1, 1),
            "copies": copies(
                "bid item status", *zip(range(1, 6), "12345", "SSSSC", strict=True)
            ),
            "patrons": table(
                "patronid bty", ("a", 1), ("b", 1), ("c", 1), ("school", 12)
            ),
            "txlog": log(
                "patronid item",
                *[
                    (patron_id, item)
                    for patron_id in ("a", "school")
                    for item in "112345"
                ],
                *[("b", item) for item in "1235"],
                ("c", "2"),
            ),
        },
        "bid place other_bid shared_readers other_readers",
        [(1, 1, 3, 2, 2), (1, 2, 2, 2, 3)],
    ),
    Example(
        "transit_backlog_by_lane",
        STUCK_COPY_TABLES,
        "transit_from transit_to items patrons total_price oldest",
        [("BR01", "BR03", 2, 0, 4, ago(9))],
    ),
    Example(
        "holds_blocked_by_transit",
        STUCK_COPY_TABLES,
        "bid items stuck stuck_since listed_ratio real_ratio",
        [(1, 3, 2, ago(9), 14 / 3, 14.0)],
    ),
    Example(
        "publish_staff_lists",
        STUCK_COPY_TABLES,
        "list_name row_no cell_1 cell_2 cell_5 cell_9",
        [
            *(
                (name, 1, "Item", "Title", "Transit Date", "On Hold?")
                for name in "BR01 BR03 BR04 BR05 BR06 BR07 BR08 BR09 BR10 BR12 SYSTEM".split()
            ),
            *(
                (name, 2, "b", 'A "B",\nC', "01/01/2019", None)
                for name in ("BR01", "BR03")
            ),
            *(
                (name, 3, "a", 'A "B",\nC', "12/29/2018", None)
                for name in ("BR01", "BR03")
            ),
            ("high_holds", 1, "BID", "Author", "Format", "Ratio"),
            ("high_holds", 2, "1", None, None, "5"),
        ],
    ),
    Example(
        "transit_trip_times",
        {
            "txlog": [
                *log("item", *zip("abc"), transactiontype="DS", systemtimestamp=ago(9)),
                *log(
                    "item systemtimestamp envbranch",
                    *[
                        ("a", ago(4), 4),
                        ("a", ago(4), 5),
                        ("b", ago(3), 4),
                        ("c", ago(9), 4),
                    ],
                ),
            ]
        },
        "origin destination trips median_hours slow_trips",
        [(3, 4, 2, 132.0, 1)],
    ),
    Example(
        "isbn_match_counts",
        IDENTIFIER_TABLES,
        "row_no matches first_bid last_bid repeats_row",
        [
            (1, 2, 1, 2, None),
            (2, 3, 1, 4, None),
            (3, 0, None, None, None),
            (4, 2, 1, 2, 1),
        ],
    ),
    Example(
        "isbn_list_holdings",
        SUPPLY_TABLES | IDENTIFIER_TABLES | {"holds": holds(1, 2)},
        "row_no bid holds items on_order",
        [(row_no, 1, 2, 2, 3) for row_no in (1, 2, 4)],
    ),
    Example(
        "title_identifiers",
        IDENTIFIER_TABLES,
        "bid identifier",
        [(1, "9781111111"), (2, "9781111111"), (2, "2222222X"), (3, "2222222X")],
    ),
    Example(
        "duplicate_title_groups",
        IDENTIFIER_TABLES | {"holds": holds(1, 2) + holds(3, 1) + holds(4, 5)},
        "bid group_bid group_size group_holds",
        [(bid, 1, 3, 3) for bid in (1, 2, 3)],
    ),
]

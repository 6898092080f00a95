"""Test cases for the vendor, fund and ledger jobs."""

from datetime import date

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

ACCOUNTING_TABLES = {
    "order_lines": table(
        "vendorcode fund status price cost copycount statusdate",
        ("BT1", "2018A", "O", 10, 1, 2, "2018-02-01"),
        ("BT1", "2018A", "R", 9, 6, 3, "2018-01-31 23:59"),
        ("BT2", "2018B", "X", 9, -1, 1, "2018-02-01"),
        ("THP", "2018B", "R", 9, 5, 1, "2018-02-01"),
        ("V", "2018B", "N", 3, 1, 1, None),
        ("unlisted", "GIFT", "R", 9, 7, 1, None),
        unitsreceivedcount=1,
    ),
    "vendor_ledger": table(
        "row_no vendor amount_1 amount_4",
        *[(3, "BT", 30, 7), (4, "V", "2.99", None), (5, "MID", 1, 1), (6, "MID", 1, 1)],
        (7, "bt", None, None),
    ),
}

EXAMPLES = [
    Example(
        "vendor_code_totals",
        ACCOUNTING_TABLES,
        "vendorcode line_count encumbered spent",
        [
            *[
                ("BT1", 2, 20, 18),
                ("BT2", 1, None, -1),
                ("THP", 1, None, 5),
                ("V", 1, 3, None),
            ],
            *((code, 0, None, None) for code in ("BT", "bt1", "MID2", "GAL", "IDLE")),
        ],
    ),
    Example(
        "fund_spending_rollup",
        ACCOUNTING_TABLES,
        "level fund_year fund line_count outstanding encumbered spent",
        [
            (0, "2018", "2018A", 2, 1, 20, 18),
            (0, "2018", "2018B", 3, 0, 3, 4),
            (0, "other", "GIFT", 1, 0, 0, 7),
            (1, "2018", "*", 5, 1, 23, 22),
            (1, "other", "*", 1, 0, 0, 7),
            (2, "*", "*", 6, 1, 23, 29),
        ],
    ),
    Example(
        "order_line_amounts",
        ACCOUNTING_TABLES,
        "encumbered spent outstanding",
        [
            (20, None, 1),
            (3, None, 0),
            *((None, spent, None) for spent in (18, -1, 5, 7)),
        ],
    ),
    Example(
        "ledger_reconciliation",
        ACCOUNTING_TABLES,
        "vendor ledger_rows committed finding",
        [
            ("BT", 1, 37, "ok"),
            ("V", 1, 3, "over_budget"),
            ("GAL", 0, 5, "not_in_ledger"),
            ("MID", 2, None, "listed_twice"),
            ("bt", 1, None, "no_orders"),
        ],
    ),
    Example(
        "vendor_monthly_spending",
        ACCOUNTING_TABLES,
        "vendor month spent spent_to_date remaining",
        [
            ("BT", date(2018, 1, 1), 18, 18, 19),
            ("BT", date(2018, 2, 1), -1, 17, 20),
            ("GAL", date(2018, 2, 1), 5, 5, None),
        ],
    ),
    Example(
        "late_orders_by_vendor",
        {
            "holds": holds(1, 4),
            "order_lines": table(
                "vendorcode statusdate unitsreceivedcount",
                *[("BT1", ago(90) - ONE_MICROSECOND, 1), ("BT2", ago(99), 0)],
                *[("V", ago(90), 0), ("V", ago(99), 3)],
                bid=1,
                status="O",
                price=2,
                copycount=3,
            ),
        },
        "vendor line_count outstanding encumbered oldest holds",
        [("BT", 2, 5, 12, ago(99), 4)],
    ),
    Example(
        "fund_cost_per_checkout",
        {
            "titles": titles(1, 2, format=1) + titles(3),
            "order_lines": table(
                "bid fund copycount",
                *[(1, "2018A", 3), (1, "2018B", 1), (1, "2017A", 4), (2, "2018A", 1)],
                *[(3, "2018A", 1), (3, "2018C", 0)],
                status="R",
                cost=3,
            ),
            "copies": copies(
                "bid item creationdate", (1, "a", "2018-01-01"), (2, "b", ago(372))
            ),
            "txlog": log(
                "item systemtimestamp",
                *zip("aaab", map(ago, (1, 1, 2, 1)), strict=True),
            ),
        },
        "fund format titles copies spent checkouts cost_per_checkout unused_spent",
        [
            ("2018A", 1, 2, 4, 12, 1.5, 8.0, 3),
            ("2018B", 1, 1, 1, 3, 0.5, 6.0, 0),
            ("2018A", None, 1, 1, 3, 0.0, None, 3),
        ],
    ),
]

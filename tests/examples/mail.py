"""Test cases for the notice and mail run log jobs. All patrons and messages are synthetic."""

from datetime import date

from tests.examples import ONE_MICROSECOND, Example, ago, copies, log, table, titles

UNSENT_NOTICE = {
    "noticedeliverytype": "P",
    "processed": "N",
    "noticetype": "L1",
    "patronid": "a",
    "item": "1",
    **dict.fromkeys(("media", "location", "noticebranch", "holdingbranch"), 1),
}
LIBRARY_TABLES = {
    "titles": titles(1, title="Tides", author="", callnumber="FIC"),
    "copies": copies("item", ("1",)),
    "patrons": table(
        "patronid firstname lastname street1 bty",
        *[("a", "MARY-ANN", "Ray", "7 Elm Rd", 1), ("b", "", "van dyk", "", 1)],
        ("school", None, None, None, 12),
        city1="Town",
        state1="ZZ",
        zip1="00101",
    ),
}
SUCCESSFUL_RUN_BODY = "relay ok Sent 60 out of 60"
MAILBOX_TABLES = {
    "monitor_messages": table(
        "message_id thread_id sent_at subject body",
        (1, 1, ago(3), "notice", "Sent 60 out of 60"),
        (2, 2, ago(2.5), "notice", "relay ok Sent 1 out of 2, Sent 2 out of 2"),
        (3, 3, ago(1), "notice", SUCCESSFUL_RUN_BODY),
        (
            4,
            4,
            ago(1) - ONE_MICROSECOND,
            "bounce",
            "1002 Messages found PARSED shutdown",
        ),
        (5, 5, ago(1), "Notice", SUCCESSFUL_RUN_BODY),
        (6, 1, ago(0.5), "bounce", "a reply"),
        label="logs",
        sender="m",
    )
}


def notices(columns: str, *rows: tuple, **common_values) -> dict:
    return LIBRARY_TABLES | {
        "notices": table(columns, *rows, **UNSENT_NOTICE | common_values)
    }


EXAMPLES = [
    Example(
        "letter_boundaries",
        notices(
            "noticetype noticedate item",
            *[("L1", None, "1"), ("L1", ago(1), "3"), ("L1", ago(1), "2")],
            *[("HL", ago(1), "4"), ("O1", ago(1), "5")],
        ),
        "item line_no opens closes",
        [
            ("2", 1, True, False),
            ("3", 2, False, False),
            ("1", 3, False, True),
            ("4", 1, True, True),
        ],
    ),
    Example(
        "address_blocks",
        notices("patronid noticebranch", ("a", 3), ("a", 3), ("b", 13), ("b", 99)),
        "sender contact recipient salutation",
        [
            (
                "Branch 3\n3 High St",
                "Branch 3 at 555-0101",
                "MARY-ANN Ray\n7 Elm Rd\nTown ZZ 00101",
                "Mary-ann",
            ),
            (
                "1 Main St\nCentral ZZ 00100",
                "Head office at 555-0100",
                "van dyk\nTown ZZ 00101",
                "Van Dyk",
            ),
        ],
    ),
    Example(
        "notice_item_lines",
        notices(
            "noticetype amountdebited",
            *(("L1", cents) for cents in (0, 5, 50, 125_000, -1250, None)),
        ),
        "cost_text",
        list(zip(["$0.00", "$0.05", "$0.50", "$1250.00", "$-12.50", None])),
    ),
    Example(
        "notice_item_lines",
        notices("noticetype dueornotneededafterdate", ("O2", ago(7)), ("HL", None)),
        "title_line call_line date_text pickup",
        [
            ("Tides", "FIC (1)", "Monday, December 31, 2018", None),
            ("Tides", "FIC", None, "Branch 1"),
        ],
    ),
    Example(
        "unmailable_notices",
        notices(
            "patronid item media",
            *[("a", "1", 1), ("a", "2", 1), ("a", "1", 99), ("b", "1", 1)],
            *[("school", "2", 1), ("nobody", "2", 1)],
        ),
        "patronid reason",
        [
            ("a", "unknown copy"),
            ("a", "unknown media"),
            ("b", "no street1"),
            ("nobody", "unknown patron"),
        ],
    ),
    Example(
        "stale_notices",
        notices("item", *zip("1123"), transdate=ago(9))
        | {
            "txlog": log(
                "item systemtimestamp",
                *[
                    ("1", ago(9) + ONE_MICROSECOND),
                    ("1", ago(2)),
                    ("2", ago(9)),
                    ("3", ago(0)),
                ],
                transactiontype="DN",
            )
        },
        "item returned_at notice_rows",
        [("1", ago(9) + ONE_MICROSECOND, 2)],
    ),
    Example(
        "collection_agency_accounts",
        notices(
            "patronid item noticedate amountdebited",
            *[
                ("a", "1", ago(9), 9000),
                ("a", "1", ago(2), 7000),
                ("a", "1", ago(2), 10),
            ],
            *[
                ("a", "2", ago(5), 500),
                ("b", "1", ago(1), 7499),
                ("school", "1", ago(1), 9000),
            ],
        ),
        "patronid billed_items balance refer_on",
        [("a", 2, 75, date(2019, 1, 12))],
    ),
    Example(
        "notice_escalation",
        notices(
            "item noticetype noticedate",
            *[
                ("1", "O2", ago(9)),
                ("1", "O2", ago(3)),
                ("1", "L1", ago(5)),
                ("1", "L1", ago(1)),
            ],
            *[("2", "O2", ago(8)), ("2", "L1", ago(8))],
            transdate=ago(30),
        ),
        "month delivery loans billed billed_share mean_days",
        [(date(2018, 12, 1), "P", 2, 1, 0.5, 4.0)],
    ),
    Example(
        "log_metrics",
        MAILBOX_TABLES,
        "message_id sent total bounces markers_ok",
        [
            (1, 60, 60, None, False),
            (2, 1, 2, None, True),
            (3, 60, 60, None, True),
            (4, None, None, 1002, True),
        ],
    ),
    Example(
        "newest_threads",
        MAILBOX_TABLES,
        "place thread_id",
        [(1, 3), (2, 5), (3, 4), (4, 2)],
    ),
    Example(
        "missing_mail_runs",
        MAILBOX_TABLES,
        "kind run_date",
        [
            ("notice", date(2019, 1, 5)),
            ("bounce", date(2019, 1, 4)),
            ("bounce", date(2019, 1, 6)),
        ],
    ),
    Example(
        "mail_failure_streaks",
        MAILBOX_TABLES,
        "first_message_id kind started_at ended_at runs ongoing",
        [(1, "notice", ago(3), ago(2.5), 2, False)],
    ),
]

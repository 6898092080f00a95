"""A small synthetic extract in which nearly every row is an edge case.

Values are sampled from small pools to produce combinations of ties, duplicates, boundary values,
nulls and empty strings. The unusual names and malformed log lines are intentional.
"""

import random
from datetime import datetime, timedelta

from shelfspark.defaults import RUN_TIME
from tests.support import at

TEXTS = (
    "Plain",
    "",
    None,
    ' "quoted", spaced ',
    "two\nlines",
    "back\\slash",
    "Ölçü 📖",
    "a\r\nb",
)
NAMES = ("MARY-ANN", "o'neil", "ÉLISE  van DYK", " lead", "", None, "Öz")
UNREADABLE_YEARS = ("0000", "0999", "c1999", " 1999", "1999\n", "", None)
YEARS = ("1999", "2008", "2009", "2010", *UNREADABLE_YEARS, "9999")
STATUSES = (
    "C",
    "C",
    "S",
    "S",
    "I",
    "IT",
    "IH",
    "IH",
    "H",
    "SP",
    "SM",
    "R",
    "s",
    "",
    None,
)
BRANCHES = (1, 3, 3, 3, 4, 4, 6, 2, 13, 14, 42, None)
IDENTIFIERS = (
    *(f"97800000000{number:02d}" for number in range(25)),
    "012345678X",
    "0000000000",
)
AGES_IN_DAYS = (
    0,
    -1,
    5,
    6,
    30,
    365,
    547,
    548,
    730,
    1080,
    1095,
    1096,
    1825,
    1826,
    3650,
    3651,
)
LOG_DAYS = (
    "2017-12-31",
    "2018-01-01",
    "2018-03-11",
    "2018-06-01",
    "2018-08-31",
    "2018-09-01",
    "2018-11-04",
    "2018-12-19",
    "2018-12-24",
    "2018-12-29",
    "2018-12-31",
    "2019-01-02",
    "2019-01-07",
)
# Daylight saving transitions in New York: 02:30 does not exist on 11 March 2018, and 01:30 occurs
# twice on 4 November.
LOG_TIMES = ("00:00", "01:30", "02:30", "03:00", "03:30:00.000001", "23:59:59.999999")
BODIES = (
    *(f"relay ok\nSent {n} out of {n}" for n in (0, 49, 50, 300, 301, "9" * 40)),
    "relay ok Sent 007 out of 7",
    f"relay ok Sent {'9' * 40} out of {'9' * 39}8",
    "relay ok Sent 10 out of 20, then Sent 20 out of 20",
    "Relay OK Sent 400 out of 400",
    "relay ok Sent ５ out of ５",
    *(f"{n} Messages found PARSED Shutdown" for n in (4, 5, 35, 36, 1002, "1" * 30)),
    "40 Messages found, parsed",
    "parsed shutdown",
    "",
    None,
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, deterministically for a given seed."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def pick_boundary_timestamp() -> datetime | None:
        jitter = pick(0, 0, 1, -1) * timedelta(microseconds=1)
        timestamp = RUN_TIME - timedelta(days=pick(*AGES_IN_DAYS)) + jitter
        return None if rng.random() < 0.15 else timestamp

    def pick_log_timestamp() -> datetime | None:
        return (
            None if rng.random() < 0.04 else at(f"{pick(*LOG_DAYS)} {pick(*LOG_TIMES)}")
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 8)

    bids = [*range(1, 40), -5, 2**62]
    items = [f"{pick('0', '0', 'B')}{number:04d}" for number in range(130)]
    patron_ids = ["001", "002", "010", "1", "B", "a", "é", "😀", "￮"]

    def pick_bid():
        return pick(*bids, *[1] * 12, 777, None)

    def pick_item():
        return pick(*items[:70], *[items[0]] * 20, "gone", "", None)

    def pick_patron_id():
        return pick(*patron_ids, "001", "001", "001", "stranger", "", None)

    def generate_log_row() -> dict:
        event_time = pick_log_timestamp()
        load_delay = pick(0, 0, 0, 1, 24, 25, 900, -200) * timedelta(hours=1)
        return {
            "item": pick_item(),
            "patronid": pick_patron_id(),
            "transactiontype": pick(
                "CH", "CH", "CH", "DC", "DN", "DS", "DS", "RN", "ch", "", None
            ),
            "systemtimestamp": event_time,
            "envbranch": pick(*BRANCHES),
            "envbranch_code": pick(
                "E01", "E02", "E03", "E14", "E15", "ZZ", "e03", "", None
            ),
            "loaded_at": (event_time or RUN_TIME) + load_delay,
        }

    titles = [
        {
            "bid": bid,
            "author": pick(*TEXTS),
            "title": pick(*TEXTS),
            "isbn": pick("0123", "", None),
            "upc": pick("0456", "", None),
            "format": pick(*range(1, 10), 99, None),
            "publishingdate": pick(*YEARS),
            "callnumber": pick(*TEXTS),
            "bibtype": pick(*[0] * 10, 1, None),
            "acqtype": pick(*[0] * 10, 1, None),
        }
        for bid in bids
    ]
    copies = [
        {
            "item": barcode,
            "bid": pick_bid(),
            "status": pick(*STATUSES),
            "media": pick(1, 1, 1, 1, 11, 11, 12, 42, None),
            "location": pick(1, 1, 1, 2, 2, 3, 9, None),
            "branch": pick(*BRANCHES),
            "owningbranch": pick(*BRANCHES),
            "cn": pick(*TEXTS),
            "price": pick(0, 9.99, 1250, None),
            "circhistory": pick(0, 2, 3, 4, 5, 2**31 - 1, None),
            "cumulativehistory": pick(
                0, 0, 1, 15, 25, 30, 99, 100, 101, 2**31 - 1, None
            ),
            "inhousecirc": pick(0, 1, None),
            "creationdate": pick_boundary_timestamp(),
            "editdate": pick_boundary_timestamp(),
            "statusdate": pick_boundary_timestamp(),
        }
        for barcode in items
    ]
    holds = [
        {
            "bid": pick_bid(),
            "item": pick_item(),
            "patronid": pick_patron_id(),
            "transcode": pick(*["R*"] * 9, "IH", "IH", "IH", "RS", "r*", None),
            "renew": pick(0, 1, 2, 3, 42, None),
            "transdate": pick_log_timestamp(),
        }
        for _ in range(900)
    ]
    order_lines = [
        {
            "bid": pick_bid(),
            "vendorcode": pick(
                "BT", "BT1", "bt1", "MID2", "THP", "GAL", "V", "BT9", "", None
            ),
            "fund": pick(
                "2018A", "2018A", "2018", "2017ALL", "GIFT2018", "201", "none", "", None
            ),
            "status": pick("O", "N", "O$", "R", "R", "RC", "RP", "X", "o", "", None),
            "destination": pick("BR01", "BR01", "BR01", "BGL-RS", "", None),
            "copycount": pick(0, 1, 1, 2, None),
            "unitsreceivedcount": pick(0, 1, 1, 2, None),
            "price": pick(0, 10, 19.99, None),
            "cost": pick(-5, 0, 7.77, None),
            "statusdate": pick_boundary_timestamp(),
        }
        for _ in range(200)
    ]
    notices = [
        {
            "item": pick_item(),
            "patronid": pick_patron_id(),
            "media": pick(*[1] * 8, 77, None),
            "location": pick(*[1] * 8, 3, 9),
            "noticebranch": pick(*BRANCHES),
            "holdingbranch": pick(*BRANCHES),
            "noticetype": pick(
                "L1", "L1", "HL", "HL", "O2", "O2", "O1", "hl", "", None
            ),
            "noticeformat": pick("T", "", None),
            "noticedeliverytype": pick(*["P"] * 9, "E", "z", "", None),
            "processed": pick(*["N"] * 8, "Y", None),
            "amountdebited": pick(0, 5, -5, -1250, 2500, 7500, 125000, None),
            "noticedate": pick(
                pick_log_timestamp(),
                pick_log_timestamp(),
                at("2019-01-04"),
                at("2019-01-05 04:00"),
            ),
            "transdate": pick(pick_log_timestamp(), at("2018-12-24")),
            "dueornotneededafterdate": pick_log_timestamp(),
        }
        for _ in range(700)
    ]
    patrons = [
        {
            "patronid": patron_id,
            "firstname": pick(*NAMES),
            "lastname": pick(*NAMES),
            "street1": pick("1 Elm", "", None),
            "city1": pick("Town", " ", "", None),
            "state1": pick("ZZ", None),
            "zip1": pick("00100", ""),
            "bty": 1 if patron_id == "001" else pick(1, 1, 2, 2, 12, 14, None),
        }
        for patron_id in patron_ids
    ]
    title_tags = [
        {
            "bid": pick(*bids, 777),
            "tagid": tag_id,
            "tagnumber": pick("020", "020", "024", "028", "245", "20", None),
            "worddata": pick("", "", "", "", "-", " ")
            + pick(*IDENTIFIERS)
            + pick("", " PBK", "x"),
        }
        for tag_id in range(110)
    ]
    raw_isbns = (
        *IDENTIFIERS,
        "978",
        "9",
        "0-12-345678-x",
        " 978 0000000001 ",
        "%",
        "９７８",
        "",
        None,
    )
    messages = [
        {
            "message_id": message_id,
            "thread_id": rng.randrange(260),
            "label": pick(*["logs"] * 8, "Logs", None),
            "sent_at": RUN_TIME
            - timedelta(hours=pick(-30, 0, 1, 12, 12, 23, 24, 70, 200)),
            "sender": pick("a", "a", "a", "A", f"m{message_id % 30}", "", None),
            "subject": pick(
                "notice run", "bounce run", "bounce notice", "Notice", "", None
            ),
            "body": pick(*BODIES),
        }
        for message_id in range(320)
    ]
    ledger = [
        {
            "row_no": row_no,
            "vendor": vendor,
            "vendor_name": pick(*TEXTS),
            **{f"amount_{n}": pick(0, 20, -5.5, None) for n in range(1, 5)},
            **{name: pick(1, None) for name in ("spent", "balance", "encumbered")},
        }
        for row_no, vendor in enumerate(
            ("BT", "MID", "MID", "GAL", "V ", "IDLE", "", None), 3
        )
    ]
    return {
        "titles": titles,
        "copies": copies,
        "txlog": with_duplicates([generate_log_row() for _ in range(1500)]),
        "holds": with_duplicates(holds),
        "order_lines": with_duplicates(order_lines),
        "notices": with_duplicates(notices),
        "patrons": patrons,
        "title_tags": with_duplicates(title_tags),
        "isbn_probes": [
            {"row_no": row_no, "raw_isbn": pick(*raw_isbns)} for row_no in range(1, 70)
        ],
        "monitor_messages": messages,
        "code_lists": code_lists(),
        "vendor_ledger": ledger,
    }


def code_lists() -> list[dict]:
    """Return lookup rows with unnamed codes, missing branch addresses and a zero-padded code."""
    formats = (
        "Book",
        "DVD",
        "Music CD",
        "Book on CD",
        "Audiobook",
        "Kit",
        "LARGE",
        "Book\n",
        "",
    )
    statuses = {
        "C": "Checked Out",
        "S": "On shelf",
        "I": "In transit",
        "IT": None,
        "IH": "Travelling for a HOLD",
        "H": "",
        "SM": "Missing",
    }
    branches = [
        {
            "kind": "branch",
            "code": str(branch_id),
            "abbrev": None if branch_id == 6 else f"BR{branch_id:02d}",
            "name": "" if branch_id == 4 else f"Branch {branch_id}",
            "address1": {13: None, 14: ""}.get(branch_id, f"{branch_id} High St"),
            "city": None if branch_id == 3 else "Town",
            "zipcode": "" if branch_id == 3 else "00101",
            "phone": None if branch_id == 6 else "555-0101",
        }
        for branch_id in range(1, 15)
    ]
    names_by_kind = {
        "format": {str(code): name for code, name in enumerate(formats, 1)}
        | {"099": "Padded"},
        "status": statuses,
        "location": {"1": "Adult", "2": "Adult", "3": ""},
        "media": {"1": "Hardback", "11": None, "12": "Disc", "42": "Express"},
        "vendor": dict.fromkeys(
            ("BT", "BT1", "BT2", "bt1", "MID2", "THP", "GAL", "V", "IDLE")
        ),
    }
    return branches + [
        {"kind": kind, "code": code, "name": name, "abbrev": f"{kind[0].upper()}{code}"}
        for kind, names in names_by_kind.items()
        for code, name in names.items()
    ]

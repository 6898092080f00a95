"""Tests for notice selection and letter rendering, using synthetic patrons and addresses."""

from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from shelfspark.reports.notices import jobs
from shelfspark.reports.notices.letters import (
    ENTRY,
    build_letter_slices,
    assemble_letters,
)
from shelfspark.reports.notices.rules import NoticeRules, Stationery, LetterTemplate
from shelfspark.sinks.workspace import session_settings
from shelfspark.statements import load_statement
from tests.support import (
    assert_matches_sql,
    collect_sorted,
    get_sample_dir,
    written_text,
)

PLAIN_STATIONERY = Stationery(
    bill=LetterTemplate("BILL", "You owe us.", "Due:", "Pay now."), sign_off="Bye."
)
BILLING_LETTER = """\
Public Library
1 Main St
Central ZZ 00100

O'NEIL
7 Elm Rd
ZZ

January 4, 2019

Dear O'neil,

BILL

You owe us.

    Tides - Ames
    FIC AME (c1)
    Due: Monday, December 31, 2018
    Cost to replace: $0.05

    Tides - Ames
    FIC AME (c0)

Pay now.

Questions? Please contact Head office at 555-0100.

Bye."""


def notice(kind: str, item: str = "c0", **changes) -> dict:
    codes = {"media": 1, "location": 1, "noticebranch": 1, "holdingbranch": 5}
    pending_fields = {
        "noticedeliverytype": "P",
        "processed": "N",
        "noticedate": "2019-01-05",
    }
    return {
        **codes,
        **pending_fields,
        "patronid": "p",
        "noticetype": kind,
        "item": item,
        **changes,
    }


@pytest.fixture
def with_notices(extract):
    def write_extract(*notices: dict) -> str:
        patron = {
            "patronid": "p",
            "lastname": "O'NEIL",
            "street1": "7 Elm Rd",
            "state1": "ZZ",
        }
        return extract(
            notices=notices,
            patrons=[{**patron, "bty": 1}],
            copies=[{"item": f"c{number}", "bid": 1} for number in range(9)],
            titles=[
                {"bid": 1, "title": "Tides", "author": "Ames", "callnumber": "FIC AME"}
            ],
        )

    return write_extract


def test_only_monday_run_includes_weekend_notices(spark, with_notices):
    data_dir = with_notices(
        notice(None), notice("O2", noticedate="2019-01-06"), notice("HL")
    )
    monday_rows = jobs.pending_notices(spark, data_dir).collect()
    assert [row.noticetype for row in monday_rows] == ["HL", "O2", None]
    assert jobs.pending_notices(spark, data_dir, as_of=datetime(2019, 1, 8)).isEmpty()


def test_letter_omits_missing_values(spark, with_notices):
    header_fields = {"noticedate": "2019-01-04", "noticebranch": 13}
    item_fields = {"amountdebited": 5, "dueornotneededafterdate": "2018-12-31"}
    data_dir = with_notices(
        *map(notice, ("HL", "L1", "O1")),
        notice("L1", "c1", **header_fields, **item_fields),
    )
    bill, pickup = sorted(
        jobs.notice_letters(spark, data_dir, stationery=PLAIN_STATIONERY).collect()
    )
    assert bill.letter == BILLING_LETTER
    assert "Collect from: Branch 1" in pickup.letter and "(c0)" not in pickup.letter


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_print_batch_orders_letters_by_section_and_patron(
    spark, awkward_dir, out_dir, data
):
    data_dir = awkward_dir if data == "awkward" else get_sample_dir("sf0.01")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        letters_df = jobs.notice_letters(spark, data_dir, out_dir)
    assert_matches_sql(
        letters_df.drop("letter"), data_dir, load_statement("letter_summaries")
    )

    sorted_letters = sorted(
        letters_df.collect(), key=lambda row: (row.section, row.patronid)
    )
    batch_text = written_text(f"{out_dir}/run_date=2019-01-07")
    assert batch_text == "".join(f"{row.letter}\n\f\n" for row in sorted_letters)


def test_long_letter_is_split_into_numbered_pages(spark, with_notices, out_dir):
    header_fields = {"noticedate": "2019-01-04", "noticebranch": 13}
    item_fields = {"amountdebited": 5, "dueornotneededafterdate": "2018-12-31"}
    data_dir = with_notices(
        notice("L1"), notice("L1", "c1", **header_fields, **item_fields)
    )
    pages_df = jobs.notice_print_document(
        spark, data_dir, out_dir, page_lines=12, stationery=PLAIN_STATIONERY
    )
    assert collect_sorted(pages_df, "page", "pages", "item_count") == [
        (1, 3, 0),
        (2, 3, 2),
        (3, 3, 0),
    ]

    lines = BILLING_LETTER.split("\n")
    bodies = ["\n".join(lines[start : start + 12]) for start in (0, 12, 24)]
    expected = (
        f"{body}\n\nCard p, page {page} of 3\n\f\n"
        for page, body in enumerate(bodies, 1)
    )
    assert written_text(out_dir) == "".join(expected)


def test_pagination_preserves_letter_text_on_small_pages(spark, awkward_dir, out_dir):
    pages_df = jobs.notice_print_document(
        spark, awkward_dir, out_dir, page_width=14, page_lines=9
    )
    sorted_pages = sorted(
        pages_df.collect(), key=lambda row: (row.section, row.patronid, row.page)
    )
    assert written_text(out_dir) == "".join(
        f"{page.text}\n\f\n" for page in sorted_pages
    )

    texts, counts = defaultdict(str), Counter()
    for page in sorted_pages:
        body = page.text.split("\n")[:-2]
        assert len(body) <= 9 and max(map(len, body)) <= 14
        texts[page.noticetype, page.patronid] += "".join("".join(body).split())
        counts[page.noticetype, page.patronid] += page.item_count
    letters = {
        row[1:3]: row for row in jobs.notice_letters(spark, awkward_dir).collect()
    }
    assert texts == {key: "".join(row.letter.split()) for key, row in letters.items()}
    assert counts == {key: row.item_count for key, row in letters.items()}


def test_weekend_backlog_is_batched_on_monday_without_duplicates(
    spark, with_notices, out_dir
):
    data_dir = with_notices(
        *(notice("O2", noticedate=f"2018-12-{day}") for day in (27, 28, 29, 30))
    )
    jobs.notice_backlog_batches(spark, data_dir, out_dir)
    batches = collect_sorted(
        jobs.notice_backlog_batches(spark, data_dir, out_dir), "run_date", "item_count"
    )
    assert [(str(day), count) for day, count in batches] == [
        ("2018-12-28", 1),
        ("2018-12-31", 3),
    ]
    assert len(list(Path(out_dir).glob("version=*2-full/run_date=*"))) == 2


def test_long_letter_is_assembled_from_slices(spark):
    blocks_df = spark.range(1000, 3000).selectExpr(
        *(
            "'L1' noticetype",
            "'hot' patronid",
            f"{ENTRY} part",
            "0 noticedate",
            "1 noticebranch",
        ),
        *("string(id) item", "string(id) text", "'' notice_date", "'' salutation"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert max(collect_sorted(build_letter_slices(blocks_df), "item_count")) < (
            1000,
        )
        (letter,) = assemble_letters(blocks_df).collect()
    entries = [str(number) for number in range(1000, 3000)]
    assert (letter["items"], letter.letter) == (",".join(entries), "\n\n".join(entries))


def test_bill_includes_referral_terms():
    stationery = Stationery().under(NoticeRules(referral_cents=5050, referral_days=14))
    assert "After 14 days we pass balances of $50.50 or more" in stationery.bill.warning

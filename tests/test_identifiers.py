"""Tests for matching user-supplied identifiers against the catalogue."""

import re

from shelfspark.reports.identifiers import jobs
from shelfspark.statements import load_statement
from tests.support import (
    assert_same_rows,
    collect_sorted,
    run_sql,
    get_sample_dir,
    written_text,
)


def make_tag_tables(*tags: tuple[int, str, str]) -> dict[str, list[dict]]:
    return {
        "titles": [{"bid": bid} for bid in {tag[0] for tag in tags}],
        "title_tags": [
            {"bid": bid, "tagid": 1, "tagnumber": tag_number, "worddata": text}
            for bid, tag_number, text in tags
        ],
    }


def test_check_isbns_labels_matches_and_preserves_input_order(
    spark, extract, tmp_path, out_dir
):
    tags = [(7, "020", "012345678X PBK"), (3, "028", "012345678X"), (1, "245", "555")]
    data_dir = extract(**make_tag_tables(*tags))
    (tmp_path / "list.txt").write_text("555\n0-12-345678-x\n\n%\n0123\n")
    result_df = jobs.check_isbns(
        spark, data_dir, out_dir, list_file=str(tmp_path / "list.txt")
    )

    assert collect_sorted(result_df, "row_no", "bid") == [
        (1, None),
        (2, 3),
        (3, None),
        (4, None),
        (5, 3),
    ]
    assert (
        written_text(out_dir) == '555,""\n012345678X,BID 3\n"",""\n"",""\n0123,BID 3\n'
    )


def test_matches_titles_across_isbn10_and_isbn13(spark, extract):
    raw_isbns = [
        "0-306-40615-2",
        "978-0-8044-2957-3",
        "0-306-40615-3",
        "979-10-90636-07-1",
    ]
    raw_isbns += ["978", None]
    data_dir = extract(
        isbn_probes=[
            {"row_no": row_no, "raw_isbn": raw}
            for row_no, raw in enumerate(raw_isbns, 1)
        ],
        **make_tag_tables((1, "020", "9780306406157 HBK"), (2, "020", "080442957X")),
    )
    assert collect_sorted(
        jobs.isbn_other_form_matches(spark, data_dir).drop("isbn")
    ) == [
        (1, True, "9780306406157", 1),
        (2, True, "080442957X", 2),
        (3, False, None, None),
        (4, True, None, None),
    ]


def test_isbn_conversion_matches_brute_force_check_digit_search(spark):
    def has_valid_checksum(isbn: str) -> bool:
        digits = ["0123456789X".index(char) for char in isbn]
        if len(isbn) == 10:
            return (
                sum(digit * (10 - index) for index, digit in enumerate(digits)) % 11
                == 0
            )
        return "X" not in isbn and (sum(digits) + 2 * sum(digits[1::2])) % 10 == 0

    data_dir = get_sample_dir("sf0.01")
    tags = (
        run_sql(data_dir, load_statement("identifier_tags"))
        .filter("worddata <> ''")
        .fetchall()
    )
    expected = []
    for row_no, isbn, *_ in run_sql(data_dir, load_statement("check_isbns")).fetchall():
        if re.fullmatch(r"\d{9}[\dX]|97[89]\d{10}", isbn):
            converted_isbn = bid = None
            if has_valid_checksum(isbn) and not (
                len(isbn) == 13 and isbn.startswith("979")
            ):
                stem = f"978{isbn[:9]}" if len(isbn) == 10 else isbn[3:12]
                converted_isbn = next(
                    stem + check_digit
                    for check_digit in "0123456789X"
                    if has_valid_checksum(stem + check_digit)
                )
                bid = min(
                    (bid for bid, text in tags if text.startswith(converted_isbn)),
                    default=None,
                )
            expected.append(
                (row_no, isbn, has_valid_checksum(isbn), converted_isbn, bid)
            )
    assert_same_rows(jobs.isbn_other_form_matches(spark, data_dir).collect(), expected)

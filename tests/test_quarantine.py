"""Tests for summarizing quarantined rows and reprocessing them with corrections."""

import pytest
from pyspark.sql.types import StructType

from shelfspark.sources.delimited import import_delimited
from tests.support import collect_sorted, corrupt_file_in_place

# The malformed rows are synthetic.
MALFORMED_CSV = 'name,price,loans\nn/a,1,1\n"b\nb",n/a,2\nc,n/a,many\nd,4\n"e,5,5\n'


def test_corrections_recover_rows_incrementally_without_rereading_source(
    spark, tmp_path, out_dir
):
    (export_path := tmp_path / "export.csv").write_text(MALFORMED_CSV)
    schema = StructType.fromDDL("name string, price int, loans int")
    load_result = import_delimited(spark, str(export_path), schema, f"{out_dir}/load")
    corrupt_file_in_place(export_path)
    assert collect_sorted(
        load_result.problems(), "reason", "bad_text", "rows", "source_line"
    ) == [
        ("expected 3 cells", None, 1, 6),
        ("price is no int", "n/a", 2, 3),
        ("stray quote", None, 1, 7),
    ]

    price_corrections = {"price": {"n/a": None}}
    first_pass = load_result.readmit(f"{out_dir}/once", price_corrections)
    assert collect_sorted(first_pass.readable) == [("b\nb", None, 2), ("n/a", 1, 1)]
    assert collect_sorted(
        first_pass.quarantined, "source_line", "raw_text", "reason"
    ) == [
        (5, "c,n/a,many", "loans is no int"),
        (6, "d,4", "expected 3 cells"),
        (7, '"e,5,5', "stray quote"),
    ]

    all_corrections = price_corrections | {"loans": {"many": "99"}}
    second_pass = first_pass.readmit(
        f"{out_dir}/twice", all_corrections, quotes_as_text=True
    )
    assert collect_sorted(second_pass.readable.exceptAll(first_pass.readable)) == [
        ('"e', 5, 5),
        ("c", None, 99),
    ]
    assert collect_sorted(second_pass.quarantined, "raw_text") == [("d,4",)]
    with pytest.raises(ValueError, match="no such column to correct: cost"):
        second_pass.readmit(f"{out_dir}/never", {"cost": {}})


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_rows_between_stray_quotes_are_quarantined_and_recovered(
    spark, tmp_path, out_dir, line_end
):
    # Two synthetic pairs of stray quotes, followed by two valid multiline fields.
    text_quote_lines = ['1,"single', "2,tape", "", '3,12"']
    numeric_quote_lines = ['"4,x', "5,y", '6",z']
    lines = [
        "number,name",
        *text_quote_lines,
        *numeric_quote_lines,
        '7,"two',
        'lines, 8"',
        '9,"a',
        ',b"',
        "",
    ]
    (export_path := tmp_path / "export.csv").write_bytes(line_end.join(lines).encode())
    schema = StructType.fromDDL("number int, name string")
    load_result = import_delimited(
        spark, str(export_path), schema, f"{out_dir}/load", line_end
    )

    valid_rows = [(7, f"two{line_end}lines, 8"), (9, f"a{line_end},b")]
    assert collect_sorted(load_result.readable) == valid_rows
    expected_quarantined = [
        (2, "quotes may enclose rows"),
        (6, "quotes may enclose rows"),
    ]
    for result in (load_result, load_result.readmit(f"{out_dir}/unsettled", {})):
        assert (
            collect_sorted(result.quarantined, "source_line", "reason")
            == expected_quarantined
        )

    split_result = load_result.readmit(f"{out_dir}/apart", {}, release_enclosed=True)
    assert collect_sorted(split_result.readable) == [
        (2, "tape"),
        (3, '12"'),
        (5, "y"),
        *valid_rows,
    ]
    assert collect_sorted(
        split_result.quarantined, "source_line", "raw_text", "reason"
    ) == [
        (2, '1,"single', "stray quote"),
        (6, '"4,x', "stray quote"),
        (8, '6",z', "number is no int"),
    ]

    multiline_result = load_result.readmit(
        f"{out_dir}/as cell", {}, release_enclosed=False
    )
    assert collect_sorted(multiline_result.readable) == [
        (1, line_end.join(text_quote_lines)[3:-1]),
        *valid_rows,
    ]

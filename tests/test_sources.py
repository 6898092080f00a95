"""Tests for source readers: schema validation, round trips and malformed input handling."""

import csv
import uuid
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.functions.amounts import format_accounting, parse_amount
from shelfspark.functions.text import nullify_empty_strings
from shelfspark.sinks.exports import export_csv
from shelfspark.sinks.workspace import session_settings
from shelfspark.sources.delimited import import_delimited
from shelfspark.sources.event_store import EVENT_COLUMNS, EventStore
from shelfspark.sources.extract import Extract
from shelfspark.sources.records import find_records
from shelfspark.sources.schemas import SCHEMAS, SchemaError
from shelfspark.sources.sheets import read_identifier_list, read_ledger_sheet
from tests.support import (
    assert_matches_sql,
    at,
    get_executed_plan,
    create_df,
    collect_sorted,
    shuffle_meter,
)


def test_schema_error_lists_all_invalid_columns(spark, awkward_dir):
    holds_df = (
        Extract(spark, awkward_dir).holds.drop("item").withColumn("renew", F.lit("3"))
    )
    with pytest.raises(
        SchemaError, match="holds: item is missing; renew is string, not int"
    ):
        Extract(spark, awkward_dir, holds=holds_df)


def test_missing_table_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="titles"):
        Extract(spark, str(tmp_path)).check(["titles"])


def test_csv_export_round_trips(spark, awkward_dir, tmp_path, out_dir):
    copies_df = Extract(spark, awkward_dir).copies
    loaded = import_delimited(
        spark, export_csv(copies_df, f"{tmp_path}/text"), copies_df.schema, out_dir
    )
    assert collect_sorted(loaded.readable) == collect_sorted(
        nullify_empty_strings(copies_df)
    )
    assert loaded.quarantined.isEmpty()


def test_csv_round_trip_preserves_special_characters(spark, tmp_path, out_dir):
    special_chars = 'a",\\\n\r \t\0#\ufeff'
    rows = [
        ("".join(chars),) * 2
        for size in (1, 2, 3)
        for chars in product(special_chars, repeat=size)
    ]
    df = create_df(spark, rows, "first string, last string")
    loaded = import_delimited(
        spark, export_csv(df, f"{tmp_path}/text"), df.schema, out_dir
    )
    assert collect_sorted(loaded.readable) == sorted(rows)


def test_malformed_rows_are_quarantined_with_raw_text(spark, tmp_path, out_dir):
    # Every data line except the first is intentionally malformed.
    (tmp_path / "copies.csv").write_text('item,price\n007,\n"0,8",n/a\n009\n010,1,2\n')
    schema = StructType.fromDDL("item string, price decimal(18,2)")
    loaded = import_delimited(spark, str(tmp_path / "copies.csv"), schema, out_dir)
    assert collect_sorted(loaded.readable) == [("007", None)]
    assert collect_sorted(loaded.quarantined, "raw_text", "bad_column", "reason") == [
        ('"0,8",n/a', "price", "price is no decimal(18,2)"),
        ("009", None, "expected 2 cells"),
        ("010,1,2", None, "expected 2 cells"),
    ]


def test_header_mismatch_aborts_import(spark, tmp_path, out_dir):
    (tmp_path / "list.csv").write_text("raw_isbn,row_no\n1,2\n")
    with pytest.raises(ValueError, match="list.csv: the header does not conform"):
        import_delimited(
            spark, str(tmp_path / "list.csv"), SCHEMAS["isbn_probes"], out_dir
        )
    assert not Path(out_dir).exists()


def test_import_result_is_independent_of_input_splits(spark, tmp_path):
    special_chars = 'a",\\\n\r #'
    rows = [
        ("".join(chars),) * 2
        for size in (1, 2, 3)
        for chars in product(special_chars, repeat=size)
    ]
    rows.append(("longer than several blocks", "looks,like a row\n" * 200))
    (tmp_path / "text").mkdir()
    (tmp_path / "text/small.csv").write_text('first,last\n"sm\nall",file\n')
    with open(tmp_path / "text/large.csv", "w", newline="") as file:
        # Intentionally malformed input: stray quotes and rows with the wrong field count.
        file.write(
            '\nFirst,last\n12" disc,stray\n\nshort\n"too\nlong",1,2\nnever,"closed\n'
        )
        csv.writer(file, lineterminator="\n").writerows(rows)
        file.write('7" disc,stray\ncut,"off\n')

    def load(name: str):
        schema = StructType.fromDDL("first string, last string")
        return import_delimited(spark, f"{tmp_path}/text", schema, f"{tmp_path}/{name}")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1200"}):
        split = load("in blocks")
    unsplit = load("whole")
    extra_rows = [('12" disc', "stray"), ('7" disc', "stray"), ("sm\nall", "file")]
    assert (
        collect_sorted(split.readable)
        == collect_sorted(unsplit.readable)
        == sorted(rows + extra_rows)
    )
    assert collect_sorted(split.quarantined) == collect_sorted(unsplit.quarantined)
    quarantined_lines = [
        text
        for _, text in collect_sorted(unsplit.quarantined, "source_line", "raw_text")
    ]
    assert quarantined_lines == [
        "short",
        '"too',
        'long",1,2',
        'never,"closed',
        'cut,"off',
    ]
    assert len(split.readable.inputFiles()) > len(unsplit.readable.inputFiles())


def test_stray_quote_quarantines_only_affected_row(spark, tmp_path, out_dir):
    # Each intentionally malformed line is followed once by every kind of valid row.
    malformed_lines = [
        '0,x,"last',
        '0,"middle,x',
        '"0,first,x',
        '0,"cut off',
        '0,"early" end,x',
    ]
    cells = ["plain", "a, comma", ", first", '"quoted"', "two\nlines", 'ends in"']
    valid_rows = [(1, a, b) for a, b in product(cells, repeat=2)]
    with open(tmp_path / "rows.csv", "w", newline="") as file:
        file.write("number,a,b\n")
        for malformed_line, valid_row in product(malformed_lines, valid_rows):
            file.write(f"{malformed_line}\n")
            csv.writer(file, lineterminator="\n").writerows(
                [(2, "in", "between"), valid_row]
            )

    schema = StructType.fromDDL("number int, a string, b string")
    loaded = import_delimited(spark, str(tmp_path / "rows.csv"), schema, out_dir)
    expected = (valid_rows + [(2, "in", "between")] * len(valid_rows)) * len(
        malformed_lines
    )
    assert collect_sorted(loaded.readable) == sorted(expected)
    expected_quarantined = [
        (text, "stray quote") for text in sorted(malformed_lines * len(valid_rows))
    ]
    assert (
        collect_sorted(loaded.quarantined, "raw_text", "reason") == expected_quarantined
    )


def reference_find_records(
    lines: list[str], width: int | None, max_lines: int
) -> list[tuple]:
    """Parse records sequentially, character by character, as a reference for ``find_records``."""

    def count_record_lines(start: int) -> int:
        state, field_count = "start", 1
        for offset, line in enumerate(lines[start : start + max_lines]):
            for char in line:
                if state == "open":
                    state = "closed" if char == '"' else state
                elif char == ",":
                    state, field_count = "start", field_count + 1
                elif char == '"' and state != "plain":
                    state = "open"
                elif state == "closed" or (char == '"' and offset > 0):
                    return 1
                else:
                    state = "plain"
            if state != "open":
                return offset + 1 if width in (None, field_count) else 1
        return 1

    records, start = [], 0
    while start < len(lines):
        line_count = count_record_lines(start)
        records.append((start + 1, "\n".join(lines[start : start + line_count])))
        start += line_count
    return records


@pytest.mark.parametrize(("width", "max_lines"), [(None, 3), (2, 4), (1, 2), (2, 1000)])
def test_find_records_matches_sequential_parser(spark, tmp_path, width, max_lines):
    rng, expected = Random(max_lines), []
    for name in ("a", "b", "c"):
        # Synthetic fuzz input. In a run of lone quotes, parsing a line depends on all prior lines.
        lines = ["".join(rng.choices('""x,', k=rng.randint(0, 4))) for _ in range(1500)]
        lines[700:700] = ['"'] * 151
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        expected += reference_find_records(lines, width, max_lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        records_df = find_records(
            spark.read.text(str(tmp_path)), width, max_record_lines=max_lines
        )
    assert [
        row[1:] for row in collect_sorted(records_df, "file", "line", "record")
    ] == expected
    assert sum("\n" in record for _, record in expected) > 100


def test_quote_in_unquoted_field_does_not_merge_rows(spark, tmp_path):
    (tmp_path / "list.txt").write_text('12" disc\n2\n7" disc\n')
    actual = collect_sorted(read_identifier_list(spark, str(tmp_path / "list.txt")))
    assert actual == [(1, '12" disc'), (2, "2"), (3, '7" disc')]


def test_row_numbers_are_preserved_across_input_splits(spark, tmp_path):
    edge_cases = ["", 'two\n"lines"', "a,\r\n\nb\r", " back\\slash "]
    cells = [
        edge_cases[row_no % 4] if row_no % 7 == 0 else f"{row_no:010d}"
        for row_no in range(1, 600)
    ]
    with open(tmp_path / "list.txt", "w", newline="") as file:
        csv.writer(file).writerows([cell] if cell else [] for cell in cells)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = collect_sorted(read_identifier_list(spark, str(tmp_path / "list.txt")))
    assert actual == [(row_no, cell or None) for row_no, cell in enumerate(cells, 1)]


def test_unclosed_quote_in_sheet_does_not_drop_rows(spark, tmp_path):
    (tmp_path / "list.txt").write_text('1\n"2\n3\n"4\n5"\n"\n')
    actual = collect_sorted(read_identifier_list(spark, str(tmp_path / "list.txt")))
    assert actual == [(1, "1"), (2, '"2'), (3, "3"), (4, "4\n5"), (5, '"')]


def test_parse_amount_handles_numeric_and_accounting_formats(spark):
    texts_by_value = {
        "1250": [
            "1250",
            "1250.00",
            "1,250",
            "$1,250.00",
            " $ 1,250.00 ",
            "$1250",
            "1.25e3",
        ],
        "-1040": [
            "-1040",
            "(1,040.00)",
            "($1,040.00)",
            "$(1,040.00)",
            "-$1,040.00",
            "$-1040",
        ],
        "9999999999999999.99": ["$9,999,999,999,999,999.99"],
        "0": ["$0.00", " $ -  "],
        None: [
            "1,25",
            "12,50.00",
            "(40",
            "(-40)",
            "$",
            "()",
            "40 USD",
            "$99,999,999,999,999,999",
        ],
    }
    rows = [
        (text, value and Decimal(value))
        for value, texts in texts_by_value.items()
        for text in texts
    ]
    df = create_df(spark, rows, "text string, value decimal(18,2)")
    assert collect_sorted(df.select("text", parse_amount("text"))) == collect_sorted(df)
    assert collect_sorted(
        df.select("text", parse_amount(format_accounting("value")))
    ) == collect_sorted(df)


def test_ledger_accepts_balance_formulas_and_rejects_amount_formulas(spark, tmp_path):
    sheet_path = tmp_path / "ledger.csv"
    rows = [
        'A,,"$1,250.00",(40.00),,,$10.00,= (c3+D3+E3+F3) - $G3,',
        "B,,5,,,,,=SUM(C4:F4),",
    ]
    sheet_path.write_text("\n".join(["Budget", "", *rows]))
    actual = collect_sorted(
        read_ledger_sheet(spark, str(sheet_path)), "vendor", "amount_2", "balance"
    )
    assert actual == [("A", -40, 1200), ("B", None, None)]
    sheet_path.write_text("Budget\n\nA,,=1+1,,,,,,\n")
    with pytest.raises(Exception, match="row 3 of the ledger sheet is malformed"):
        read_ledger_sheet(spark, str(sheet_path)).collect()


def test_ledger_data_starts_on_row_three(spark, tmp_path):
    sheet_path = tmp_path / "ledger.csv"
    sheet_path.write_text(
        'Budget\n\nBT ,"Big ""T"", Inc.",100,,,-0.5,1,2,3\n,,,,,,,,\n'
    )
    assert collect_sorted(read_ledger_sheet(spark, str(sheet_path))) == [
        (3, "BT ", 'Big "T", Inc.', 100, None, None, Decimal("-0.5"), 1, 2, 3),
        (4, *[None] * 9),
    ]
    sheet_path.write_text("Budget\n\nBT,Big T,plenty,,,,,,\n")
    with pytest.raises(Exception, match="row 3 of the ledger sheet is malformed"):
        read_ledger_sheet(spark, str(sheet_path)).collect()


def test_event_store_deduplicates_replayed_and_out_of_order_batches(
    spark, awkward_dir, out_dir
):
    txlog_df = Extract(spark, awkward_dir).txlog
    replayed_df = txlog_df.withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("INTERVAL 3 DAYS")
    )
    store = EventStore(spark, out_dir)
    for batch_df in (replayed_df.where("envbranch = 3"), txlog_df, txlog_df):
        store.ingest(batch_df)

    distinct_events_sql = """
        SELECT item, nullif(patronid, '') AS patronid, transactiontype, systemtimestamp, envbranch,
               nullif(envbranch_code, '') AS envbranch_code, min(loaded_at) AS first_loaded_at
        FROM txlog WHERE item <> '' AND transactiontype <> '' AND systemtimestamp IS NOT NULL
        GROUP BY ALL
    """
    assert_matches_sql(
        store.read().drop("event_date"), awkward_dir, distinct_events_sql
    )
    assert not list(Path(out_dir).glob("events/version=*3-*/**/*.parquet"))

    quarantined = collect_sorted(
        store.quarantined(), "reason", *EVENT_COLUMNS, "loaded_at"
    )
    assert len(quarantined) == len(set(quarantined))
    reasons = {row[0] for row in quarantined}
    assert reasons == {"no item", "no transactiontype", "no systemtimestamp"}

    plan = get_executed_plan(
        store.read().where(F.col("event_date") == date(2018, 6, 1))
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all(
        "2018-06-01" in line.partition("PartitionFilters")[2] for line in scans
    )


LOAN = {
    "transactiontype": "CH",
    "systemtimestamp": "2018-03-01",
    "loaded_at": "2018-03-05",
}


def test_ingest_scans_batch_twice_and_prunes_other_date_partitions(
    spark, extract, out_dir
):
    loans = [{**LOAN, "item": str(i)} for i in range(100)]
    store = EventStore(spark, out_dir)
    store.ingest(Extract(spark, extract(txlog=loans)).txlog)

    rows = [LOAN, *({**loan, "systemtimestamp": "2018-03-02"} for loan in loans)]
    batch_df = Extract(spark, extract(txlog=rows)).txlog
    with shuffle_meter(spark) as metrics:
        store.ingest(batch_df)
    assert metrics.scanned == 2 * len(rows)
    assert (store.read().count(), store.quarantined().count()) == (200, 1)


def test_ingest_is_idempotent_for_empty_valid_and_invalid_batches(
    spark, extract, out_dir
):
    valid_rows = [{**LOAN, "item": "a"}, {**LOAN, "item": "a", "patronid": ""}]
    invalid_rows = [
        LOAN,
        {**LOAN, "item": ""},
        {**LOAN, "item": "a", "systemtimestamp": None},
        {},
    ]
    store = EventStore(spark, out_dir)
    for rows in ([], valid_rows, invalid_rows) * 2:
        store.ingest(Extract(spark, extract(txlog=rows)).txlog)
    # With literal columns, Spark can infer without a scan that there are no rows to quarantine.
    literals = {"item": F.lit("b"), "transactiontype": F.lit("CH")}
    literals["systemtimestamp"] = F.expr("TIMESTAMP_NTZ '2018-03-02'")
    literal_df = Extract(spark, extract(txlog=valid_rows)).txlog.withColumns(literals)
    for batch_df in (literal_df, literal_df, literal_df.limit(0)):
        store.ingest(batch_df)

    assert collect_sorted(store.read(), "item", "patronid", "first_loaded_at") == [
        ("a", None, at("2018-03-05")),
        ("b", None, at("2018-03-05")),
    ]
    assert collect_sorted(
        store.quarantined(), "reason", "item", "systemtimestamp", "loaded_at"
    ) == [
        ("no item", None, at("2018-03-01"), at("2018-03-05")),
        ("no item", None, None, None),
        ("no systemtimestamp", "a", None, at("2018-03-05")),
    ]

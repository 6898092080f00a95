"""Tests for the collection check's flags, forms and exports."""

import csv
import io
import json
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pytest

from shelfspark.defaults import RUN_TIME
from shelfspark.reports.collection import jobs, saved_forms, weeding
from shelfspark.reports.collection.forms import MAX_LIMITS, CheckForm, DateRange
from shelfspark.reports.collection.weeding import Limits, Rule
from shelfspark.statements import expand_sql_references
from shelfspark.streaming.circulation import LastCheckouts
from shelfspark.streaming.feeds import ParquetStreamSource
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    collect_sorted,
    shuffle_meter,
    write_table,
    written_text,
)

TITLE = {
    "bid": 1,
    "bibtype": 0,
    "acqtype": 0,
    "publishingdate": "1990",
    "title": 'A "B",\nC',
}
COPY = {"bid": 1, "status": "C", "media": 1, "location": 1, "branch": 3}
COPIES = [
    {**COPY, "item": "worn", "cumulativehistory": 101, "creationdate": "2017-01-07"},
    {**COPY, "item": "at the limit", "cumulativehistory": 100, "status": "S"},
    {
        **COPY,
        "item": "unused",
        "status": "S",
        "creationdate": "2015-01-07",
        "inhousecirc": 2,
    },
]


@pytest.mark.parametrize(("name", "highest"), MAX_LIMITS.items())
def test_form_rejects_out_of_range_limits(name, highest):
    CheckForm(limits=Limits(**{name: 1})), CheckForm(limits=Limits(**{name: highest}))
    for value in (0, highest + 1):
        with pytest.raises(ValueError, match=name):
            CheckForm(limits=Limits(**{name: value}))


def test_form_fields_accept_scalar_or_iterable():
    assert CheckForm(status="SM", branch=3, filters="inactive") == CheckForm(
        status=["SM"], branch=range(3, 4), filters=[Rule.INACTIVE]
    )
    with pytest.raises(ValueError, match="dusty"):
        CheckForm(flags="dusty")


def test_form_ignores_empty_values_and_rejects_invalid_types():
    assert (
        CheckForm(status=None, branch=None, media="", location=[None], filters="")
        == CheckForm()
    )
    for name, invalid in (
        ("status", 5),
        ("branch", "3"),
        ("media", [1.5]),
        ("location", True),
    ):
        with pytest.raises(ValueError, match=name):
            CheckForm(**{name: invalid})


def test_exports_report_with_parameters(spark, extract, out_dir):
    data_dir = extract(titles=[TITLE], copies=COPIES)
    report_df = jobs.collection_check(
        spark, data_dir, out_dir, form=CheckForm(filters=Rule.HEAVY_USE)
    )
    assert collect_sorted(report_df, "item", "flag") == [
        ("at the limit", None),
        ("worn", "heavy_use"),
    ]

    exported = list(csv.DictReader(io.StringIO(written_text(f"{out_dir}/report"))))
    assert [row["title"] for row in exported] == [TITLE["title"]] * 2
    params = json.loads(written_text(f"{out_dir}/parameters"))
    assert (params["filters"], params["limits"]["checkouts"]) == (["heavy_use"], 100)


def test_disabling_rules_falls_back_to_lower_priority_flags(spark, extract, out_dir):
    forms = {
        f"from rule {start}": CheckForm(flags=list(Rule)[start:]) for start in range(3)
    }
    forms["nothing"] = CheckForm(branch=9)
    data_dir = extract(titles=[TITLE], copies=COPIES)
    report_df = jobs.collection_check_many_forms(spark, data_dir, out_dir, forms=forms)

    assert collect_sorted(
        report_df.where("flag IS NOT NULL"), "item", "form", "flag", "inhousecirc"
    ) == [
        *(("unused", f"from rule {start}", "never_borrowed", 2) for start in range(3)),
        ("worn", "from rule 0", "heavy_use", None),
        ("worn", "from rule 1", "constant_use", None),
        ("worn", "from rule 2", "old_and_out", None),
    ]
    param_lines = written_text(f"{out_dir}/parameters").splitlines()
    assert [json.loads(line)["form"] for line in param_lines] == list(forms)


def test_exports_report_and_parameters_for_each_valid_form(spark, extract, out_dir):
    form_rows = [
        {"form_id": 1},
        {
            "form_id": 2,
            "status": ["C", "", None],
            "branch": [3, 3],
            "heavy_use_flag": False,
        },
        {
            "form_id": 3,
            "status": [""],
            "media": [],
            "creationdate_to": date(2017, 1, 7),
        },
        {"form_id": 4, "branch": [9]},
        {"form_id": 5, "inactive_limit": 121},
    ]
    data_dir = extract(titles=[TITLE], copies=COPIES, collection_forms=form_rows)
    report_df = jobs.collection_check_many_forms(spark, data_dir, out_dir)
    assert collect_sorted(report_df.where("form_id = 2"), "flag") == [("constant_use",)]

    expected_items = [["at the limit", "unused", "worn"], ["worn"], ["unused"], []]
    for form_id, expected in enumerate(expected_items, 1):
        texts = map(written_text, sorted(Path(out_dir).glob(f"*/*/form_id={form_id}")))
        params, rows = json.loads(next(texts)), list(
            csv.reader(io.StringIO(next(texts)))
        )
        assert [row[1] for row in rows] == ["item", *expected]
        assert (params["form_id"], params["inactive_limit"]) == (form_id, 36)
    assert not list(Path(out_dir).glob("*/*/form_id=5"))
    rejected = written_text(f"{out_dir}/rejected").splitlines()
    assert rejected == ["form_id,staff,reason", "5,,idle_months must be from 1 to 120"]


def test_uses_streamed_last_checkouts_instead_of_txlog(
    spark, extract, tmp_path, out_dir
):
    checkout = {
        "item": "worn",
        "transactiontype": "CH",
        "systemtimestamp": "2018-05-01",
    }
    write_table(tmp_path / "inbox" / "1.parquet", "txlog", [checkout])
    LastCheckouts(spark, out_dir).run(ParquetStreamSource(str(tmp_path / "inbox")))
    data_dir = extract(titles=[TITLE], copies=COPIES)
    report_df = jobs.collection_check(spark, data_dir, last_checkouts_dir=out_dir)
    assert collect_sorted(report_df.where("item = 'worn'"), "last_circ") == [
        (at("2018-05-01"),)
    ]


def test_assigns_bands_to_precomputed_turnover_and_stock_levels(
    spark, empty_dir, tmp_path
):
    (tmp_path / "areas.csv").write_text(
        "area,turnover,stock_level\na,1,overstocked\nb,0.6,\n"
    )
    bands_df = jobs.stock_bands(
        spark, empty_dir, areas_file=str(tmp_path / "areas.csv")
    )
    assert collect_sorted(bands_df, "turnover_band", "stock_band") == [
        ("high", "low"),
        (None, None),
    ]


def test_multi_form_report_matches_union_of_single_form_reports(spark, awkward_dir):
    forms = {
        "all": CheckForm(),
        "idle": CheckForm(filters=Rule.INACTIVE),
        "old and busy": CheckForm(filters=[Rule.OLD_BUT_ACTIVE, Rule.CONSTANT_USE]),
        "out": CheckForm(filters=Rule.OLD_AND_OUT),
        "audit": jobs.SHELF_AUDIT_FORM,
    }
    reference_sql = expand_sql_references("""
        WITH report AS (SELECT * FROM {{collection_check}})
        SELECT 'all' AS form, * FROM report
        UNION ALL SELECT 'idle', * FROM report SEMI JOIN {{inactive_items}} USING (item)
        UNION ALL SELECT 'old and busy', * FROM report
                  SEMI JOIN {{long_owned}} USING (item) SEMI JOIN {{constantly_used}} USING (item)
        UNION ALL SELECT 'out', * FROM report SEMI JOIN {{old_and_out}} USING (item)
        UNION ALL SELECT 'audit', * FROM report SEMI JOIN {{collection_form_filter}} USING (item)
    """)
    report_df = jobs.collection_check_many_forms(spark, awkward_dir, forms=forms)
    assert_matches_sql(report_df, awkward_dir, reference_sql)


def test_empty_result_still_exports_header(spark, extract, out_dir):
    form = CheckForm(editdate=DateRange(end=date(2018, 11, 30)))
    filtered_df = jobs.collection_form_filter(
        spark, extract(copies=COPIES), out_dir, form=form
    )
    assert written_text(f"{out_dir}/report") == ",".join(filtered_df.columns) + "\n"
    assert (
        json.loads(written_text(f"{out_dir}/parameters"))["editdate"]["end"]
        == "2018-11-30"
    )


def test_precomputed_measures_match_inline_measures_at_boundaries(spark):
    days = [0, 30, 365, 1080, 1095, 3650]
    offsets = [-1, 0, 1]
    times = [
        RUN_TIME - timedelta(day, microseconds=off)
        for day, off in product(days, offsets)
    ]
    checkout_counts = [None, 0, 15, 150, 2**31 - 1]
    cases = product([*times, datetime.max, None], checkout_counts, [1, 10, 15, 36])
    copies_df = create_df(
        spark, cases, "last_circ timestamp_ntz, cumulativehistory int, most int"
    )
    date_exprs = (
        "last_circ AS creationdate",
        "last_circ AS statusdate",
        "'2009' AS publishingdate",
    )
    copies_df = copies_df.selectExpr(
        "*", *date_exprs, "'C' AS status", "'Checked out' AS status_name"
    )
    limits = Limits(*[copies_df["most"]] * 5)

    def build_rule_columns(measures: weeding.InlineMeasures) -> list:
        filters = [weeding.passes(rule, limits, RUN_TIME, measures) for rule in Rule]
        return filters + [
            weeding.flag([rule], limits, RUN_TIME, measures) for rule in Rule
        ]

    precomputed = weeding.PrecomputedMeasures()
    rule_columns = build_rule_columns(precomputed)
    actual_df = copies_df.select("*", *precomputed.columns).select(
        *copies_df.columns, *rule_columns
    )
    assert collect_sorted(actual_df) == collect_sorted(
        copies_df.select("*", *build_rule_columns(weeding.InlineMeasures()))
    )


def test_exports_shared_copy_with_form_specific_flag(spark, extract, out_dir):
    form_rows = [{"form_id": 1}, {"form_id": 2, "heavy_use_flag": False}]
    data_dir = extract(titles=[TITLE], copies=COPIES, collection_forms=form_rows)
    report_df = jobs.collection_check_many_forms(spark, data_dir, out_dir)
    header = report_df.columns[1:]
    for form_id in (1, 2):
        (form_dir,) = Path(out_dir).glob(f"report/*/form_id={form_id}")
        form_df = report_df.where(f"form_id = {form_id}")
        expected = collect_sorted(
            form_df.selectExpr(*(f"coalesce(string({name}), '')" for name in header))
        )
        assert list(csv.reader(io.StringIO(written_text(form_dir)))) == [
            header,
            *map(list, expected),
        ]


@pytest.mark.parametrize(
    ("worn_only", "per_form", "passes"), [(False, 1000, 6), (True, 1, 4)]
)
def test_rows_scanned_do_not_scale_with_form_count(
    spark, extract, worn_only, per_form, passes
):
    copies = [COPIES[0], *({**COPY, "item": str(i)} for i in range(999))]
    form_rows = [{"form_id": i, "branch": [3]} for i in range(10)]
    form_rows = [{**form, "heavy_use_filter": worn_only} for form in form_rows]
    data_dir = extract(titles=[TITLE], copies=copies, collection_forms=form_rows)
    with shuffle_meter(spark) as metrics:
        assert jobs.collection_check_many_forms(
            spark, data_dir
        ).count() == per_form * len(form_rows)
    assert metrics.scanned < passes * len(copies)


def test_materialized_and_recomputed_edge_case_results_match(
    spark, extract, tmp_path, monkeypatch
):
    edge_cases = [
        {**COPY, "item": ""},
        COPY,
        {**COPY, "item": "lost", "bid": None},
        {"item": "bare"},
    ]
    form_rows = [
        {"form_id": 1},
        {"form_id": 1},
        {"form_id": 2, "status": ["C", None]},
        {},
    ]
    data_dir = extract(
        titles=[TITLE],
        copies=[*COPIES, *COPIES, *edge_cases],
        collection_forms=form_rows,
    )

    def run_report(materialize: bool) -> tuple:
        monkeypatch.setattr(saved_forms, "_storing_pays", lambda *_: materialize)
        output_dir = tmp_path / str(materialize)
        report_df = jobs.collection_check_many_forms(spark, data_dir, str(output_dir))
        return collect_sorted(report_df), written_text(output_dir / "report")

    rows, text = run_report(False)
    assert (rows, text) == run_report(True)
    assert [row[0] for row in rows] == [1] * 16 + [2] * 4 + [None] * 8

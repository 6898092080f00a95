"""Tests for the morning run, its run history, settings and CLI."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfspark import __main__ as command_line
from shelfspark.defaults import RUN_TIME
from shelfspark.plans import morning
from shelfspark.plans.catalog import all_jobs, build_job_options
from shelfspark.plans.morning import MorningRun, scheduled_reports
from shelfspark.plans.settings import Settings
from shelfspark.reports.collection.forms import CheckForm
from shelfspark.reports.collection.weeding import Rule
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.sources.extract import requires_tables
from shelfspark.sources.schemas import SCHEMAS
from shelfspark.statements import load_statement
from tests.support import assert_matches_sql, collect_sorted, write_table, written_text


@pytest.fixture
def run_command(spark, monkeypatch, out_dir):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)

    def run_cli(data_dir: str, *extra_args: str) -> None:
        path_args = ["--input", data_dir, "--output", out_dir]
        command_line.main([*path_args, "--run-time", "2019-01-07", *extra_args])

    return run_cli


def test_each_job_runs_once_across_two_attempts(spark, awkward_dir, out_dir):
    run_record_df = scheduled_reports(spark, awkward_dir, out_dir)
    assert_matches_sql(run_record_df, awkward_dir, load_statement("scheduled_reports"))
    for (job,) in collect_sorted(run_record_df, "job"):
        versions = {path.name[:16] for path in Path(out_dir, job).rglob("version=*")}
        assert versions == {"version=00000001"}


def test_failure_is_recorded_and_only_failed_job_is_retried(
    spark, empty_dir, out_dir, monkeypatch
):
    calls = []

    @requires_tables()
    def stub_job(session, data_dir, out_dir):
        calls.append(Path(out_dir).name)
        if calls.count("flaky") == 1 and out_dir.endswith("flaky"):
            raise OSError("disk full")
        return session.range(3)

    monkeypatch.setattr(
        morning, "all_jobs", lambda: {"flaky": stub_job, "steady": stub_job}
    )
    monkeypatch.setattr(morning, "ROUTINE", ("flaky", "steady"))
    run = MorningRun(spark, empty_dir, out_dir, RUN_TIME)
    with pytest.raises(ExceptionGroup, match="attempt 1"):
        run.attempt()
    assert (
        collect_sorted(run.attempt())
        == collect_sorted(run.attempt())
        == [("flaky", 2, 3), ("steady", 1, 3)]
    )
    assert sorted(calls) == ["flaky", "flaky", "steady"]
    assert ("flaky", 1, "failed", None) in collect_sorted(run.history())


def test_cli_runs_named_jobs(run_command, awkward_dir, out_dir, capsys):
    run_command(awkward_dir, "refresh_ledger", "circ_trends", "--stop-after", "1")
    assert sorted(path.name for path in Path(out_dir).iterdir()) == [
        "refresh_ledger",
        "run_record",
    ]
    assert "refresh_ledger" in capsys.readouterr().out


def test_cli_runs_any_job_with_settings_file(run_command, extract, tmp_path, out_dir):
    (tmp_path / "list.txt").write_text("978\n")
    (tmp_path / "library.toml").write_text(f"""
        jobs.heavily_used.checkouts = 5
        jobs.check_isbns.list_file = "{tmp_path}/list.txt"
    """)
    data_dir = extract(
        copies=[
            {"item": str(checkouts), "cumulativehistory": checkouts}
            for checkouts in (4, 5)
        ]
    )
    write_table(Path(data_dir, "isbn_probes.parquet"), "patrons", [])
    run_command(
        data_dir,
        "--settings",
        f"{tmp_path}/library.toml",
        "heavily_used",
        "check_isbns",
    )

    assert pq.read_table(f"{out_dir}/heavily_used")["item"].to_pylist() == ["5"]
    assert written_text(f"{out_dir}/check_isbns") == '978,""\n'


def test_job_options_combine_run_time_shared_rules_and_job_settings():
    job = all_jobs()["late_orders_by_vendor"]
    settings = Settings.from_toml(
        "holds.max_ratio = 9\njobs.late_orders_by_vendor.days = 30"
    )
    assert build_job_options(job, datetime(2020, 1, 1), settings) == {
        "as_of": datetime(2020, 1, 1),
        "days": 30,
        "rules": settings.vendors,
        "hold_rules": HoldRules(max_ratio=9),
    }
    with pytest.raises(ValueError, match="weeks"):
        build_job_options(
            job, RUN_TIME, Settings.from_toml("jobs.late_orders_by_vendor.weeks = 4")
        )


def test_job_options_derive_run_dates_from_run_time_and_forms_from_settings():
    jobs = all_jobs()
    settings = Settings.from_toml(
        "jobs.collection_check_many_forms.forms.mine.branch = 4"
    )
    daily_options = build_job_options(jobs["circ_trends_daily"], RUN_TIME, settings)
    forms_options = build_job_options(
        jobs["collection_check_many_forms"], RUN_TIME, settings
    )
    assert daily_options["run_dates"] == (date(2019, 1, 7),)
    assert forms_options["forms"] == {"mine": CheckForm(branch=4)}


def test_invalid_input_schema_is_rejected_before_any_write(
    run_command, extract, out_dir, capsys
):
    data_dir = extract()
    write_table(Path(data_dir, "title_tags.parquet"), "patrons", [])
    with pytest.raises(SystemExit):
        run_command(data_dir, "--stop-after", "1")
    assert "title_tags: bid is missing" in capsys.readouterr().err
    assert not Path(out_dir).exists()


def test_inputs_of_all_named_jobs_are_validated_before_running(
    run_command, extract, out_dir
):
    assert all(
        job.tables and set(job.tables) <= SCHEMAS.keys() for job in all_jobs().values()
    )
    data_dir = extract()
    write_table(Path(data_dir, "copies.parquet"), "patrons", [])
    with pytest.raises(SystemExit):
        run_command(data_dir, "refresh_ledger", "heavily_used")
    assert not Path(out_dir).exists()


def test_periods_and_fund_year_are_derived_from_run_time():
    def get_option(job_name: str, option_name: str, run_time: datetime):
        return build_job_options(all_jobs()[job_name], run_time, Settings())[
            option_name
        ]

    assert get_option("vendor_spending", "fund_prefix", datetime(2020, 1, 31)) == "2019"
    assert get_option("vendor_spending", "fund_prefix", datetime(2020, 2, 1)) == "2020"
    assert get_option("circ_heatmap", "last", datetime(2020, 1, 6)) == date(
        2019, 12, 30
    )
    assert get_option("predict_copy_demand", "cutoff", datetime(2020, 1, 6)) == date(
        2019, 9, 30
    )


def test_pattern_jobs_reuse_stored_days_and_compute_missing_days(
    run_command, extract, out_dir
):
    def write_txlog(*times: str) -> str:
        checkout = {"transactiontype": "CH", "envbranch": 3, "patronid": "p"}
        return extract(
            txlog=[{**checkout, "systemtimestamp": f"2019-01-{time}"} for time in times]
        )

    run_command(write_txlog("06 09:00", "05 10:00"), "circ_trends_daily")
    run_command(write_txlog("06 23:00", "05 10:00"), "branch_peak_hours")
    assert sorted(
        pq.read_table(f"{out_dir}/branch_peak_hours")["circhour"].to_pylist()
    ) == [9, 10]


def test_settings_override_only_specified_keys():
    settings = Settings.from_toml("""
        fund_prefix = "2019"
        vendors.families = [["AC", "ACME"]]
        stationery.bill.heading = "INVOICE"
        collection = {filters = "inactive", limits.idle_months = 12, editdate.start = 2018-01-01}
    """)
    assert (settings.fund_prefix, settings.vendors.families) == (
        "2019",
        (("AC", "ACME"),),
    )
    assert settings.stationery.bill.heading == "INVOICE"
    assert settings.stationery.bill.warning == Settings().stationery.bill.warning
    assert settings.collection.filters == (Rule.INACTIVE,)
    assert settings.collection.editdate.start == date(2018, 1, 1)
    for invalid_toml in ("holds.max_ration = 3", "collection.limits.idle_months = 500"):
        with pytest.raises(ValueError, match="max_ration|idle_months"):
            Settings.from_toml(invalid_toml)

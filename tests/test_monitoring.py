"""Tests for alert thresholds and the alert log, using synthetic log messages."""

import json
from datetime import datetime

from shelfspark.operators import joins
from shelfspark.reports.monitoring import jobs
from shelfspark.reports.monitoring.alerts import AlertLog
from shelfspark.reports.monitoring.runs import MonitorRules
from shelfspark.statements import load_statement
from tests.support import assert_matches_sql, get_executed_plan, collect_sorted


def make_message(message_id: int, subject: str, body: str | None, **overrides) -> dict:
    defaults = {
        "thread_id": message_id,
        "label": "logs",
        "sent_at": "2019-01-06T05:00:00",
    }
    return {
        **defaults,
        "message_id": message_id,
        "subject": subject,
        "body": body,
        **overrides,
    }


def test_alerts_at_threshold_boundaries(spark, extract):
    volumes = {
        49: ["low_volume"],
        50: [],
        300: [],
        301: ["high_volume"],
        1200: ["high_volume"],
    }
    bounces = {
        4: ["low_bounce"],
        5: [],
        35: [],
        36: ["high_bounce"],
        1002: ["high_bounce"],
    }
    cases = [
        *(("notice", f"relay ok Sent {n} out of {n}", volumes[n]) for n in volumes),
        *(
            ("bounce", f"{n} Messages found Parsed SHUTDOWN", bounces[n])
            for n in bounces
        ),
        ("notice", "relay ok Sent 10 out of 20", ["notice_failure"]),
        ("notice", None, ["notice_failure"]),
        ("bounce", "40 Messages found parsed", ["bounce_incomplete", "high_bounce"]),
        ("Notice", None, []),
    ]
    data_dir = extract(
        monitor_messages=[make_message(n, *case[:2]) for n, case in enumerate(cases)]
    )
    expected = [
        (message_id, alert)
        for message_id, case in enumerate(cases)
        for alert in case[2]
    ]
    assert collect_sorted(jobs.monitor_alerts(spark, data_dir)) == expected


def test_overlapping_runs_on_exported_messages_do_not_duplicate_alerts(
    spark, tmp_path, out_dir
):
    messages = [
        make_message(1, "notice", "aborted", label="jobs"),
        make_message(2, "Re: notice", "on it", label="jobs", thread_id=1),
        make_message(
            3, "bounce", "aborted", label="jobs", sent_at="2019-01-07T01:00:00"
        ),
    ]
    export_path = tmp_path / "messages.json"
    export_path.write_text("\n".join(map(json.dumps, messages)))
    options = {
        "exported_messages": str(export_path),
        "rules": MonitorRules(label="jobs"),
    }
    for hour in (0, 2):
        jobs.monitor_alerts(
            spark, "unused", out_dir, as_of=datetime(2019, 1, 7, hour), **options
        )

    recorded_df = AlertLog(spark, out_dir).between(
        datetime(2019, 1, 1), datetime(2019, 2, 1)
    )
    expected = [(1, "notice_failure"), (3, "bounce_incomplete")]
    assert collect_sorted(recorded_df, "message_id", "alert") == expected


def test_missing_mail_runs_prunes_body_column(spark, awkward_dir):
    assert "body" not in get_executed_plan(jobs.missing_mail_runs(spark, awkward_dir))


def test_alerts_match_sql_when_input_exceeds_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    alerts_df = jobs.monitor_alerts(spark, awkward_dir)
    assert_matches_sql(alerts_df, awkward_dir, load_statement("monitor_alerts"))

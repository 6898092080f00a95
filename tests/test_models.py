"""Evaluate the models on held-out data."""

import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from shelfspark.models.copy_demand import predict_copy_demand
from shelfspark.models.mail_volumes import learned_mail_volume_limits
from shelfspark.models.overdue_loans import predict_overdue_loans
from shelfspark.models.title_formats import predict_title_format
from shelfspark.models.traffic import branch_day_profiles, forecast_hourly_borrowers
from shelfspark.sinks.workspace import session_settings
from shelfspark.statements import expand_sql_references, load_statement
from tests.support import assert_same_rows, collect_sorted, run_sql, get_sample_dir


@pytest.fixture(scope="module")
def sample():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="module")
def hourly_counts(sample):
    rows = run_sql(sample, load_statement("hourly_borrowers")).fetchall()
    return {(branch, day, hour): count for day, _, hour, branch, count in rows}


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def extract_labels_and_scores(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    labels = np.array([row[-2] for row in rows])
    scores = np.array([row[-1] for row in rows])
    assert ((scores >= 0) & (scores <= 1)).all()
    return labels, scores


def before(rows: list[dict], column: str, cutoff: datetime) -> list[dict]:
    return [row for row in rows if row[column] is not None and row[column] < cutoff]


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, sample, hourly_counts):
    rows = forecast_hourly_borrowers(spark, sample).collect()
    cutoff = date(2018, 12, 3)
    branch_means = defaultdict(float)
    for (branch, day, _), count in hourly_counts.items():
        if day < cutoff:
            branch_means[branch] += count / ((cutoff - date(2018, 1, 1)).days * 24)

    def seasonal_naive(row):
        day = cutoff - timedelta(days=7 - row.circdate.weekday())
        return hourly_counts.get((row.branch, day, row.circhour), 0)

    def sse(predict):
        return sum((predict(row) - row.actual) ** 2 for row in rows)

    assert len({row[:3] for row in rows}) == len(rows) == len(branch_means) * 14 * 24
    assert all(
        row.actual == hourly_counts.get(row[:3], 0) and row.forecast >= 0
        for row in rows
    )
    model_sse = sse(lambda row: row.forecast)
    assert model_sse < 0.7 * min(
        sse(seasonal_naive), sse(lambda row: branch_means[row.branch])
    )


def test_forecast_ignores_data_after_cutoff(spark, awkward_dir, awkward_rows, extract):
    truncated_dir = extract(
        txlog=before(awkward_rows["txlog"], "systemtimestamp", datetime(2018, 12, 3))
    )
    full_df, truncated_df = (
        forecast_hourly_borrowers(spark, d).drop("actual")
        for d in (awkward_dir, truncated_dir)
    )
    assert collect_sorted(full_df) == collect_sorted(truncated_df)


def test_day_profiles_have_lower_inertia_than_single_cluster(
    spark, sample, hourly_counts
):
    rows = branch_day_profiles(spark, sample).collect()
    counts = np.array(
        [
            [hourly_counts.get((row.branch, row.circdate, h), 0) for h in range(24)]
            for row in rows
        ]
    )
    hourly_shares = counts / counts.sum(axis=1, keepdims=True)
    profiles = np.array([row.profile for row in rows])
    centroids = np.array(
        [hourly_shares[profiles == profile].mean(axis=0) for profile in range(4)]
    )
    distances = ((hourly_shares - centroids[profiles]) ** 2).sum(axis=1)

    assert {row[:2] for row in rows} == {
        key[:2] for key, count in hourly_counts.items() if count
    }
    assert [row.transactions for row in rows] == counts.sum(axis=1).tolist()
    assert [row.distance for row in rows] == pytest.approx(distances)
    assert (
        distances.sum()
        <= 0.9 * ((hourly_shares - hourly_shares.mean(axis=0)) ** 2).sum()
    )


def test_day_profiles_do_not_depend_on_partitioning(spark, awkward_dir):
    expected = branch_day_profiles(spark, awkward_dir).collect()
    partition_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, partition_conf):
        assert_same_rows(branch_day_profiles(spark, awkward_dir).collect(), expected)


@pytest.mark.parametrize("shapes", [1, 4])
def test_distinct_hourly_distributions_get_separate_clusters_up_to_k(
    spark, extract, shapes
):
    checkout = {"transactiontype": "CH", "envbranch": 3, "patronid": "p"}
    timestamps = [datetime(2018, 3, day, 9 + day % shapes) for day in range(1, 13)]
    data_dir = extract(
        txlog=[{**checkout, "systemtimestamp": time} for time in timestamps]
    )
    result = collect_sorted(branch_day_profiles(spark, data_dir), "profile", "distance")
    assert set(result) == {(profile, 0.0) for profile in range(shapes)}


def test_copy_demand_meets_auc_and_brier_thresholds_for_next_quarter(spark, sample):
    rows = collect_sorted(predict_copy_demand(spark, sample))
    labels_sql = """
        SELECT item, EXISTS (SELECT 1 FROM txlog x WHERE x.item = c.item AND transactiontype = 'CH'
                             AND systemtimestamp >= '2018-10-01' AND systemtimestamp < '2019-01-01')
        FROM copies c WHERE creationdate < '2018-10-01'
    """
    assert_same_rows((row[:2] for row in rows), run_sql(sample, labels_sql).fetchall())
    borrowed, scores = extract_labels_and_scores(rows)
    assert area_under_roc(borrowed, scores) >= 0.85
    assert ((scores - borrowed) ** 2).mean() < borrowed.var()


def test_copy_demand_ignores_data_after_cutoff(
    spark, awkward_dir, awkward_rows, extract
):
    static_columns = (
        "item",
        "bid",
        "media",
        "location",
        "branch",
        "price",
        "creationdate",
    )
    truncated_dir = extract(
        copies=[
            {name: copy[name] for name in static_columns}
            for copy in awkward_rows["copies"]
        ],
        txlog=2
        * before(awkward_rows["txlog"], "systemtimestamp", datetime(2018, 10, 1)),
    )
    full_df, truncated_df = (
        predict_copy_demand(spark, d) for d in (awkward_dir, truncated_dir)
    )
    assert collect_sorted(full_df, "item", "score") == collect_sorted(
        truncated_df, "item", "score"
    )


def test_overdue_scores_meet_auc_threshold_and_match_base_rate(spark, sample):
    rows = collect_sorted(predict_overdue_loans(spark, sample))
    labels_sql = """
        SELECT DISTINCT item, patronid, systemtimestamp,
               EXISTS (SELECT 1 FROM notices n WHERE n.item = x.item AND n.patronid = x.patronid
                       AND transdate = systemtimestamp AND noticetype IN ('O1', 'O2', 'L1'))
        FROM txlog x
        WHERE transactiontype = 'CH' AND item <> '' AND patronid <> ''
          AND systemtimestamp >= '2018-09-01' AND systemtimestamp < '2018-11-01'
    """
    assert_same_rows((row[:4] for row in rows), run_sql(sample, labels_sql).fetchall())
    overdue, scores = extract_labels_and_scores(rows)
    assert area_under_roc(overdue, scores) >= 0.65
    assert abs(scores.mean() - overdue.mean()) < 0.03


def test_overdue_scores_ignore_notices_after_cutoff(
    spark, awkward_dir, awkward_rows, extract
):
    early_notices = before(awkward_rows["notices"], "noticedate", datetime(2018, 9, 1))
    truncated_dir = extract(**{**awkward_rows, "notices": early_notices})
    full_df, truncated_df = (
        predict_overdue_loans(spark, d).drop("overdue")
        for d in (awkward_dir, truncated_dir)
    )
    assert collect_sorted(full_df) == collect_sorted(truncated_df) != []


def test_learned_volumes_beat_per_sender_median_baseline(spark, sample):
    rows = learned_mail_volume_limits(spark, sample).collect()
    volumes_sql = expand_sql_references("""
        SELECT message_id, sender, kind, coalesce(total, bounces) AS volume, sent_at < '2018-12-31'
        FROM {{log_metrics}} WHERE sender IS NOT NULL AND volume IS NOT NULL
    """)
    history, held_out_runs = defaultdict(list), []
    for *run, is_training in run_sql(sample, volumes_sql).fetchall():
        if is_training:
            history[run[1], run[2]].append(run[3])
        else:
            held_out_runs.append(run)
    assert_same_rows((row[:4] for row in rows), held_out_runs)

    for row in rows:
        alerts = {
            "high": row.volume > 2 * row.expected,
            "low": row.volume < row.expected / 2,
        }
        assert row.expected > 0
        assert row.alert == next(
            (name for name, raised in alerts.items() if raised), None
        )
    rows_with_history = [row for row in rows if history[row.sender, row.kind]]
    model_errors = [abs(row.expected - row.volume) for row in rows_with_history]
    baseline_errors = [
        abs(statistics.median(history[row.sender, row.kind]) - row.volume)
        for row in rows_with_history
    ]
    assert statistics.median(model_errors) < 0.9 * statistics.median(baseline_errors)


def test_unseen_sender_volume_is_estimated_from_other_senders(spark, extract):
    def make_message(message_id, sender, day, volume):
        message = {
            "message_id": message_id,
            "thread_id": message_id,
            "label": "logs",
            "subject": "notice",
        }
        return {
            **message,
            "sender": sender,
            "sent_at": day,
            "body": f"Sent 0 out of {volume}",
        }

    messages = [
        make_message(1, "old", "2018-12-24", 100),
        make_message(2, "new", "2018-12-31", 201),
    ]
    result_df = learned_mail_volume_limits(spark, extract(monitor_messages=messages))
    assert collect_sorted(result_df) == [(2, "new", "notice", 201, 100.0, "high")]


def test_title_format_meets_accuracy_threshold_on_held_out_titles(spark, sample):
    rows = predict_title_format(spark, sample).collect()
    labels_sql = """
        SELECT bid, code::INT FROM titles
        LEFT JOIN code_lists ON kind = 'format' AND code = format::VARCHAR
        WHERE code IS NULL OR bid % 5 = 0
    """
    assert_same_rows((row[:2] for row in rows), run_sql(sample, labels_sql).fetchall())
    is_correct = [
        row.predicted_format == row.known_format for row in rows if row.known_format
    ]
    assert all(row.predicted_format is not None for row in rows)
    assert statistics.mean(is_correct) >= 0.9


def test_title_format_always_predicts_sole_training_class(spark, extract):
    titles = [
        {"bid": 1, "format": 2},
        {"bid": 5, "format": 3},
        {"bid": 6, "format": 99},
    ]
    result_df = predict_title_format(spark, extract(titles=titles))
    assert collect_sorted(result_df) == [(5, 3, 2), (6, None, 2)]


@pytest.mark.parametrize(
    "model",
    [
        forecast_hourly_borrowers,
        branch_day_profiles,
        predict_copy_demand,
        predict_overdue_loans,
        learned_mail_volume_limits,
        predict_title_format,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []

"""Parse mail runs from log messages.

A mailer reports two kinds of run: ``notice``, which sends the day's emails, and ``bounce``,
which processes bounced emails. Bodies can be long, so they are parsed before the shuffle
and only the extracted fields are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import all_of, first_match
from shelfspark.functions.dates import epoch_micros
from shelfspark.functions.text import contains_any, null_if_empty

NOTICE, BOUNCE = KINDS = ("notice", "bounce")

# Patterns for the count lines in the notice and bounce logs, respectively.
SENT_LINE_PATTERN = "Sent ([0-9]++) out of ([0-9]++)"
FOUND_LINE_PATTERN = "(?<![0-9])([0-9]++) Messages found"


@dataclass(frozen=True)
class MonitorRules:
    """Monitoring configuration: the mailbox label, completion markers and volume thresholds."""

    label: str = "logs"
    relay_marker: str = "relay ok"
    bounce_markers: tuple[str, ...] = ("parsed", "shutdown")
    fewest_notices: int = 50
    most_notices: int = 300
    fewest_bounces: int = 5
    most_bounces: int = 35


def filter_log_messages(messages: DataFrame, rules: MonitorRules) -> DataFrame:
    """Return the messages with the configured log label."""
    return messages.where(F.col("label") == rules.label)


def first_message_per_thread(messages: DataFrame) -> DataFrame:
    """Return each thread's earliest message, with the thread's message count as ``messages``."""
    sort_columns = ["sent_at", "message_id"]
    other_columns = [
        name for name in messages.columns if name not in ("thread_id", *sort_columns)
    ]
    return (
        messages.groupBy("thread_id")
        .agg(
            F.min(F.struct(*sort_columns, *other_columns)).alias("first"),
            F.count("*").alias("messages"),
        )
        .select("thread_id", "first.*", "messages")
    )


def newest(threads: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` threads, ranked in ``place``; ties go to the lowest ``thread_id``."""
    sortable_row = F.struct((-epoch_micros("sent_at")).alias("age"), *threads.columns)
    return (
        threads.orderBy(F.desc("sent_at"), "thread_id")
        .limit(limit)
        .select(
            F.posexplode(F.sort_array(F.collect_list(sortable_row))).alias(
                "index", "thread"
            )
        )
        .select((F.col("index") + 1).alias("place"), "thread.*")
        .drop("age")
    )


def run_kind() -> Column:
    """Return the run kind found in the subject, or null if there is none."""
    return first_match((F.col("subject").contains(kind), kind) for kind in KINDS)


def parse_logs(messages: DataFrame, rules: MonitorRules) -> DataFrame:
    """Parse subject and body into ``kind``, the counts, ``markers_ok`` and ``failed``.

    The counts ``sent``, ``total`` and ``bounces`` stay digit strings, since a log may contain a
    number of any length. ``all_sent`` is true when ``sent`` and ``total`` are numerically equal.
    """
    is_notice = F.col("kind") == NOTICE

    def extract_count(pattern: str, group: int) -> Column:
        return null_if_empty(F.regexp_extract("body", pattern, group))

    has_markers = F.when(
        is_notice, F.col("body").contains(rules.relay_marker)
    ).otherwise(all_of(contains_any("body", marker) for marker in rules.bounce_markers))
    all_sent = F.regexp_replace("sent", "^0+", "") == F.regexp_replace(
        "total", "^0+", ""
    )
    has_valid_counts = F.when(is_notice, F.col("all_sent")).otherwise(
        F.col("bounces").isNotNull()
    )
    return (
        messages.withColumn("kind", run_kind())
        .withColumns(
            {
                "sent": F.when(is_notice, extract_count(SENT_LINE_PATTERN, 1)),
                "total": F.when(is_notice, extract_count(SENT_LINE_PATTERN, 2)),
                "bounces": F.when(~is_notice, extract_count(FOUND_LINE_PATTERN, 1)),
                "markers_ok": F.coalesce(has_markers, F.lit(False)),
            }
        )
        .withColumn("all_sent", F.coalesce(all_sent, F.lit(False)))
        .withColumn("failed", ~(F.col("markers_ok") & has_valid_counts))
        .drop("label", "subject", "body")
    )


def extract_mail_runs(
    messages: DataFrame, rules: MonitorRules, *fields: str
) -> DataFrame:
    """Return one row per run (a thread's first message) with the requested ``parse_logs`` fields.

    If no fields are requested, column pruning avoids reading the bodies.
    """
    logs = parse_logs(filter_log_messages(messages, rules), rules)
    projected = logs.select(
        "thread_id", "message_id", "sender", "sent_at", "kind", *fields
    )
    return first_message_per_thread(projected).where(F.col("kind").isNotNull())

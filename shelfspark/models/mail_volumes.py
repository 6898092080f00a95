"""Learn each mailer's baseline run volume, as a replacement for fixed alert thresholds."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.conditions import first_match, all_not_null
from shelfspark.functions.dates import within
from shelfspark.operators.joins import attach
from shelfspark.reports.monitoring.runs import MonitorRules, extract_mail_runs
from shelfspark.sinks.workspace import materialize
from shelfspark.sources.extract import Extract, requires_tables

MAILER_KEY = ["sender", "kind"]
WEEKDAY_KEY = ["kind", "weekday"]
# Empty runs are clamped to this volume in training, so expected volumes are always positive.
MIN_VOLUME = 0.5


@requires_tables("monitor_messages")
def learned_mail_volume_limits(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2018, 12, 31),
    tolerance: float = 2.0,
    rules: MonitorRules = MonitorRules(),
) -> DataFrame:
    """Flag runs from ``cutoff`` on that miss their expected volume by over ``tolerance`` times.

    The expected volume is the mailer's baseline level times a weekday factor shared by all
    mailers. Both are medians, fitted alternately, so they are robust to past outages and spikes.
    An unseen mailer falls back to the median level for its kind of run.
    """
    parsed_df = extract_mail_runs(
        Extract(spark, data_dir).monitor_messages, rules, "total", "bounces"
    )
    runs_df = materialize(
        parsed_df.withColumn("volume", F.coalesce("total", "bounces").try_cast("long"))
        .withColumn("weekday", F.dayofweek(F.to_date("sent_at")))
        .where(all_not_null("sender", "volume"))
    )
    train_df = runs_df.where(within("sent_at", end=cutoff))
    volume = F.greatest("volume", F.lit(MIN_VOLUME))

    initial_levels_df = _approx_medians(train_df, MAILER_KEY, volume, "level")
    with_levels_df = attach(train_df, initial_levels_df, MAILER_KEY)
    # Safe to broadcast: two kinds of run give at most 14 factors and two default levels.
    factors_df = _approx_medians(
        with_levels_df, WEEKDAY_KEY, volume / F.col("level"), "factor"
    )
    factors_df = F.broadcast(materialize(factors_df))
    default_levels_df = F.broadcast(
        _approx_medians(initial_levels_df, ["kind"], F.col("level"), "usual_level")
    )
    levels_df = _approx_medians(
        train_df.join(factors_df, WEEKDAY_KEY),
        MAILER_KEY,
        volume / F.col("factor"),
        "level",
    )

    scoring_df = (
        attach(
            runs_df.where(within("sent_at", start=cutoff)),
            levels_df,
            MAILER_KEY,
            "left",
        )
        .join(factors_df, WEEKDAY_KEY, "left")
        .join(default_levels_df, "kind", "left")
    )
    expected = F.coalesce("level", "usual_level", F.lit(1.0)) * F.coalesce(
        "factor", F.lit(1.0)
    )
    alert = first_match(
        [
            (F.col("volume") > expected * tolerance, "high"),
            (F.col("volume") < expected / tolerance, "low"),
        ]
    )
    return scoring_df.select(
        "message_id",
        *MAILER_KEY,
        "volume",
        expected.alias("expected"),
        alert.alias("alert"),
    )


def _approx_medians(
    df: DataFrame, keys: list[str], value: Column, output_col: str
) -> DataFrame:
    """Approximate per-group medians with mergeable sketches, so no task holds a whole group."""
    # Query just below and above 0.5 to get both middle values when the count is even.
    middle_values = F.percentile_approx(value, [0.4999, 0.5001])
    return df.groupBy(keys).agg(
        ((middle_values[0] + middle_values[1]) / 2).alias(output_col)
    )

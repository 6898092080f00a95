"""Branch traffic models for shift planning, trained on hourly borrower counts."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.amounts import coalesce_zero
from shelfspark.functions.dates import within
from shelfspark.reports.circulation.events import TrafficRules, desk_checkouts
from shelfspark.reports.circulation.history import HOUR_KEY, hourly_borrowers
from shelfspark.reports.circulation.patterns import HOURS_PER_DAY, slot_totals
from shelfspark.sinks.workspace import materialize
from shelfspark.sources.extract import Extract, requires_tables

# Shapes are quantized to fixed point, and the partition count depends only on the row count.
# Quantized sums are exact in any order, so clustering is independent of file layout and timing.
SHAPE_QUANTIZATION_SCALE = 2**30
DAYS_PER_PARTITION = 50_000
SEEDS = range(20)


@requires_tables("txlog")
def forecast_hourly_borrowers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2018, 12, 3),
    days: int = 14,
    recent_weeks: int = 6,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Forecast each branch's hourly borrowers for ``days`` days starting at ``cutoff``.

    The hour-of-week distribution changes slowly, so it is estimated from the branch's full
    history. Weekly volume is seasonal, so it is estimated from the last ``recent_weeks`` weeks.
    The forecast is the product of the two.
    """
    end = cutoff + timedelta(days=days)
    checkouts_df = desk_checkouts(Extract(spark, data_dir).txlog, rules)
    counts_df = materialize(
        hourly_borrowers(checkouts_df.where(within("systemtimestamp", end=end)))
    )
    history_df = counts_df.where(F.col("circdate") < cutoff)

    days_ago = F.date_diff(F.lit(cutoff), "circdate")
    recent_total = F.sum(F.when(days_ago <= 7 * recent_weeks, F.col("transactions")))
    weeks_open = F.least(F.ceil(F.max(days_ago) / 7), F.lit(recent_weeks))
    levels_df = history_df.groupBy("branch").agg(
        F.try_divide(recent_total / weeks_open, F.sum("transactions")).alias(
            "week_per_total"
        )
    )
    hour_of_week_key = ["branch", "circday", "circhour"]
    weekly_pattern_df = history_df.groupBy(hour_of_week_key).agg(
        F.sum("transactions").alias("total")
    )

    forecast_dates = F.sequence(F.lit(cutoff), F.lit(end - timedelta(days=1)))
    return (
        levels_df.withColumn("circdate", F.explode(forecast_dates))
        .withColumn(
            "circhour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
        .withColumn("circday", F.dayofweek("circdate"))
        .join(weekly_pattern_df, hour_of_week_key, "left")
        .join(
            counts_df.where(F.col("circdate") >= cutoff).drop("circday"),
            HOUR_KEY,
            "left",
        )
        .select(
            "branch",
            "circdate",
            "circhour",
            coalesce_zero("transactions").alias("actual"),
            coalesce_zero(F.col("total") * F.col("week_per_total")).alias("forecast"),
        )
    )


@requires_tables("txlog")
def branch_day_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    profiles: int = 4,
    rules: TrafficRules = TrafficRules(),
) -> DataFrame:
    """Cluster branch days by traffic shape with k-means, so a few shift plans can cover them.

    A day's shape is each hour's share of its traffic. ``distance`` is the squared distance to the
    centroid of its profile, which measures how poorly that profile's plan would fit the day.
    """
    counts_df = hourly_borrowers(desk_checkouts(Extract(spark, data_dir).txlog, rules))
    daily_total = F.aggregate(
        "hours", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    days_df = materialize(
        slot_totals(
            counts_df, ["branch", "circdate"], F.col("circhour"), HOURS_PER_DAY, "hours"
        )
        .withColumn("transactions", daily_total)
        .where(F.col("transactions") > 0)
        .withColumn(
            "shape", F.transform("hours", lambda count: count / F.col("transactions"))
        )
    )
    clustered_df = _assign_profiles(days_df, profiles)
    mean_shape = F.array(
        *(F.avg(F.col("shape")[hour]) for hour in range(HOURS_PER_DAY))
    )
    centroids_df = clustered_df.groupBy("profile").agg(mean_shape.alias("mean"))
    return clustered_df.join(F.broadcast(centroids_df), "profile").select(
        "branch",
        "circdate",
        "transactions",
        "profile",
        _squared_distance(F.col("shape"), F.col("mean")).alias("distance"),
    )


def _assign_profiles(days_df: DataFrame, profiles: int) -> DataFrame:
    days_df = days_df.withColumn(
        "point", F.transform("shape", lambda x: F.rint(x * SHAPE_QUANTIZATION_SCALE))
    )
    features = array_to_vector(F.col("point"))
    points_df = (
        days_df.groupBy("point")
        .count()
        .repartition(days_df.count() // DAYS_PER_PARTITION + 1, "point")
        .sortWithinPartitions("point")
        .select(features.alias("features"), "count")
        .persist()
    )
    try:
        num_clusters = min(profiles, points_df.count())
        if num_clusters < 2:
            return days_df.withColumn("profile", F.lit(0))
        model = _fit_without_empty_clusters(points_df, num_clusters)
    finally:
        points_df.unpersist()
    return model.transform(days_df.withColumn("features", features))


def _fit_without_empty_clusters(points_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with the next seed whenever a cluster ends up empty."""
    k_means = KMeans(k=num_clusters, weightCol="count", predictionCol="profile")
    for seed in SEEDS:
        model = k_means.setSeed(seed).fit(points_df)
        if all(model.summary.clusterSizes):
            return model
    raise ArithmeticError(
        f"no seed of {len(SEEDS)} filled all {num_clusters} profiles; ask for fewer"
    )


def _squared_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

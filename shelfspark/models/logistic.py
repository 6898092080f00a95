"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.sinks.workspace import materialize

RIDGE_PENALTY = 1e-4
# Parallel floating-point sums vary slightly between runs; rounding keeps coefficients reproducible.
ROUNDING_DECIMALS = 5


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    weight: str | None = None,
) -> Column:
    """Fit a model of the binary ``label_col`` and return its predicted probability as a column.

    Rows with identical ``features`` are pre-aggregated, and the fit iterates over those counts.
    Features must not be null. ``weight`` names a column holding the number of examples each row
    represents. If either class is missing, the probability is a constant.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    counts_df = materialize(
        train_df.groupBy(*features).agg(
            F.sum(row_weight).alias("rows"),
            F.sum(row_weight * F.col(label_col).cast("int")).alias("positives"),
        )
    )
    num_examples, num_positives = (
        counts_df.agg(F.sum("rows"), F.sum("positives")).fillna(0).first()
    )
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))

    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(counts_df)
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="rows", regParam=RIDGE_PENALTY
    )
    model = regression.fit(
        assembled_df.withColumn("label", F.col("positives") / F.col("rows"))
    )
    coefficients = model.coefficients.toArray().round(ROUNDING_DECIMALS).tolist()
    log_odds = sum(
        F.col(name) * coef for name, coef in zip(features, coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-log_odds - round(model.intercept, ROUNDING_DECIMALS)))

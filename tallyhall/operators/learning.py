"""Distributed logistic regression and k-means, with fallbacks for insufficient training data."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
)

# Clip log-odds to this magnitude so that a probability is never exactly 0 or 1.
_MAX_LOG_ODDS = 12.0


def smoothed_log_odds(
    successes: Column, trials: Column, prior: float, prior_strength: float
) -> Column:
    """Return the log-odds of a success rate smoothed toward `prior` with `prior_strength` pseudo-observations."""
    success_count = coalesce(successes, lit(0))
    failure_count = coalesce(trials, lit(0)) - success_count
    return log(
        (success_count + prior_strength * prior)
        / (failure_count + prior_strength * (1 - prior))
    )


def fit_logistic_regression(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight_col: str | None = None,
) -> Column:
    """Fit a model to a boolean label and return the predicted probability as an expression over the features.

    Features must be finite. `df` is read more than once and should be materialized. If either class
    is missing, returns the smoothed base rate instead.
    """
    train_df = df.select(
        col(label_col).cast("double").alias("label"),
        (col(weight_col) if weight_col else lit(1)).cast("double").alias("weight"),
        array_to_vector(
            array(*[col(name).cast("double") for name in feature_cols])
        ).alias("features"),
    ).filter(col("weight") > 0)
    totals = train_df.agg(
        F.sum(col("label") * col("weight")).alias("positive"),
        F.sum("weight").alias("total"),
    )
    positive_weight, total_weight = totals.fillna(0.0).first()
    if positive_weight in (0, total_weight):
        return lit((positive_weight + 1) / (total_weight + 2))

    model = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4).fit(
        train_df
    )
    log_odds = sum(
        (
            col(name) * float(coef)
            for name, coef in zip(feature_cols, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (
        1 + exp(-greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)))
    )


def assign_clusters(
    df: DataFrame, features: Sequence[Column], k: int, output_col: str, seed: int = 0
) -> DataFrame:
    """Run k-means on the standardised features and add each row's zero-based cluster ID.

    `df` is read more than once and should be materialized. With fewer than `k` distinct points
    there are fewer clusters.
    """
    means, stddevs = df.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if not any(stddevs):
        return df.withColumn(output_col, lit(0))
    standardised = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(features, means, stddevs)
        if stddev
    ]
    points = df.withColumn("_point", array_to_vector(array(*standardised)))
    model = KMeans(
        featuresCol="_point",
        predictionCol=output_col,
        k=k,
        seed=seed,
        maxIter=50,
        tol=0.01,
    ).fit(points)
    return model.transform(points).drop("_point")

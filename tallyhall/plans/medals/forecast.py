"""Predict which entries in an edition will win a medal, using earlier editions as training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    stddev_pop,
    tanh,
    try_divide,
    when,
)

from tallyhall.functions.text import is_finite
from tallyhall.operators.joins import skew_join
from tallyhall.operators.learning import fit_logistic_regression, smoothed_log_odds
from tallyhall.plans.medals.awards import mark_medalled
from tallyhall.plans.medals.entries import ENTRY_KEY
from tallyhall.scratch import materialize

_NUMERIC_FEATURES = ("personal_best", "num_followers", "num_articles")
_SMOOTHING_WEIGHT = 2


def predict_medal_probabilities(
    entries: DataFrame, medals: DataFrame, year: int
) -> DataFrame:
    """Return each distinct entry in `year` with its actual outcome and predicted medal probability.

    A logistic regression is trained on earlier editions. Its features are personal best and media attention
    standardized within the event, the number of entries in the event, and the athlete's medal history.
    Medals from the target year do not leak into the predictions.
    """
    distinct_entries = (
        entries.filter(col("year") <= year)
        .dropna(subset=list(ENTRY_KEY))
        .groupBy(*ENTRY_KEY)
        .agg(
            *[
                F.max(_log_transform(col(name).cast("double"))).alias(name)
                for name in _NUMERIC_FEATURES
            ]
        )
    )
    outcomes = materialize(mark_medalled(distinct_entries, medals))
    feature_columns = [*_NUMERIC_FEATURES, "field_size", "record"]
    examples = materialize(
        _with_historical_log_odds(_standardize_within_event(outcomes), outcomes).select(
            *ENTRY_KEY, "medalled", *feature_columns
        )
    )
    probability = fit_logistic_regression(
        examples.filter(col("year") < year), feature_columns, "medalled"
    )
    target_examples = examples.filter(col("year") == year)
    return target_examples.select(
        "id", "sport", "event", "medalled", probability.alias("probability")
    )


def _log_transform(value: Column) -> Column:
    return when((value >= 0) & is_finite(value), log1p(value))


def _standardize_within_event(outcomes: DataFrame) -> DataFrame:
    """Replace each numeric feature with its tanh-bounded z-score within the event, or 0 if missing."""
    event_key = ["sport", "event", "year"]
    event_stats = outcomes.groupBy(*event_key).agg(
        log(count("*")).alias("field_size"),
        *[avg(name).alias(f"{name}_mean") for name in _NUMERIC_FEATURES],
        *[stddev_pop(name).alias(f"{name}_spread") for name in _NUMERIC_FEATURES],
    )

    def standardize(name: str) -> Column:
        z_score = try_divide(col(name) - col(f"{name}_mean"), col(f"{name}_spread"))
        return coalesce(tanh(z_score / 3), lit(0.0))

    return skew_join(outcomes, event_stats, event_key).withColumns(
        {name: standardize(name) for name in _NUMERIC_FEATURES}
    )


def _with_historical_log_odds(df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add `record`, the smoothed log-odds of the athlete's medal rate in strictly earlier editions."""
    prior_years_window = (
        Window.partitionBy("id")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    yearly_counts = outcomes.groupBy("id", "year").agg(
        count("*").alias("entered"), count_if("medalled").alias("won")
    )
    log_odds = smoothed_log_odds(
        F.sum("won").over(prior_years_window),
        F.sum("entered").over(prior_years_window),
        0.5,
        _SMOOTHING_WEIGHT,
    )
    return skew_join(
        df, yearly_counts.select("id", "year", log_odds.alias("record")), ["id", "year"]
    )

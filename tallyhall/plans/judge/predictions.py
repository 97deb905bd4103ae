"""Pass prediction and problem recommendation models, trained on practice submissions before a cutoff."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, pmod, stack, when, xxhash64

from tallyhall.operators.joins import skew_join
from tallyhall.operators.learning import fit_logistic_regression, smoothed_log_odds
from tallyhall.operators.recommending import recommend_items
from tallyhall.plans.judge.events import STATISTICS_RULE, parse_valid_events, is_pass
from tallyhall.scratch import materialize, spool

TRAINING_CUTOFF = datetime(2024, 4, 15, tzinfo=UTC)

_CATEGORICAL_FEATURES = ("user_id", "problem_id", "category", "difficulty", "language")
_LOG_ODDS_COLUMNS = tuple(f"{feature}_odds" for feature in _CATEGORICAL_FEATURES)
_SMOOTHING_WEIGHT = 8
_NUM_FOLDS = 8


def predict_pass_probabilities(
    log: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the outcome and predicted pass probability of each practice submission at or after the cutoff.

    Fits a logistic regression on the historical pass rates of the submission's user, problem, category,
    difficulty and language. Training examples use out-of-fold target encoding to prevent target leakage.
    Unseen feature values fall back to the overall pass rate.
    """
    timestamped_events = parse_valid_events(
        log.filter(col("logged_at").isNotNull()), STATISTICS_RULE
    )
    is_before_cutoff = col("logged_at") < cutoff
    submissions = spool(
        timestamped_events.select(
            "seq",
            *_CATEGORICAL_FEATURES,
            is_pass().alias("passed"),
            is_before_cutoff.alias("past"),
        )
    )
    aggregates = [F.count("*").alias("tries"), count_if("passed").alias("passes")]
    fold = pmod(xxhash64("user_id", "problem_id"), lit(_NUM_FOLDS)).cast("int")
    train_counts = spool(
        submissions.filter("past")
        .groupBy(*_CATEGORICAL_FEATURES)
        .agg(*aggregates)
        .withColumn("fold", fold)
    )
    encode_features = _fit_target_encoder(train_counts)

    weighted_labels = stack(
        lit(2), lit(True), "passes", lit(False), col("tries") - col("passes")
    )
    train_df = materialize(
        encode_features(train_counts).select(
            *_LOG_ODDS_COLUMNS, weighted_labels.alias("passed", "weight")
        )
    )
    probability = fit_logistic_regression(
        train_df, _LOG_ODDS_COLUMNS, "passed", "weight"
    )
    test_df = submissions.filter(~col("past")).withColumn("fold", lit(_NUM_FOLDS))
    return encode_features(test_df).select(
        "seq", "passed", probability.alias("probability")
    )


def _fit_target_encoder(train_counts: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds each feature's log-odds of passing, computed without the row's own `fold`."""
    total_attempts, total_passes = (
        total or 0
        for total in train_counts.agg(F.sum("tries"), F.sum("passes")).first()
    )
    prior_pass_rate = (total_passes + 1) / (total_attempts + 2)
    fold = col("fold")

    def out_of_fold_sums(col_name: str) -> Column:
        return array(
            *[
                F.sum(when(fold != held_out_fold, col(col_name)))
                for held_out_fold in range(_NUM_FOLDS + 1)
            ]
        )

    encoding_stats = spool(
        train_counts.unpivot(
            ["fold", "tries", "passes"], list(_CATEGORICAL_FEATURES), "trait", "value"
        )
        .groupBy("trait", "value")
        .agg(
            *[
                out_of_fold_sums(col_name).alias(f"other_{col_name}")
                for col_name in ("tries", "passes")
            ]
        )
    )
    log_odds = smoothed_log_odds(
        col("other_passes")[fold],
        col("other_tries")[fold],
        prior_pass_rate,
        _SMOOTHING_WEIGHT,
    )

    def encode_features(df: DataFrame) -> DataFrame:
        for feature, output_col in zip(_CATEGORICAL_FEATURES, _LOG_ODDS_COLUMNS):
            feature_stats = (
                encoding_stats.filter(col("trait") == feature)
                .drop("trait")
                .withColumnRenamed("value", feature)
            )
            df = (
                skew_join(df, feature_stats, [feature], "left")
                .withColumn(output_col, log_odds)
                .drop("other_tries", "other_passes")
            )
        return df

    return encode_features


def recommend_problems(
    log: DataFrame, cutoff: datetime = TRAINING_CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend the top `count` unattempted problems for each user who practised before the cutoff.

    User and problem latent factors are learned from all attempts before the cutoff, regardless of recency
    or outcome. The score is the predicted preference.
    """
    attempts = parse_valid_events(
        log.filter(col("logged_at") < cutoff), STATISTICS_RULE
    ).withColumnRenamed("problem_id", "item_id")
    return recommend_items(attempts, count).withColumnRenamed("item_id", "problem_id")

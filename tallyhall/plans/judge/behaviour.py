"""User behaviour analysis: segmentation, duplicate account detection and bot detection."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    floor,
    greatest,
    lag,
    lit,
    percentile_approx,
    pmod,
    size,
    try_sum,
    unix_seconds,
    when,
)

from tallyhall.functions.calendar import SECONDS_PER_DAY
from tallyhall.functions.scoring import rating
from tallyhall.functions.sums import fixed_point, integer_sum, wide_sum
from tallyhall.operators.joins import skew_join
from tallyhall.operators.learning import assign_clusters
from tallyhall.operators.similarity import find_similar_sets
from tallyhall.plans.judge.events import (
    COMPETITION,
    LEADERBOARD_RULE,
    RATING_RULE,
    STATISTICS_RULE,
    SUBMISSIONS_RULE,
    parse_valid_events,
    parse_passed_submissions,
    is_pass,
    rating_delta_column,
    points_column,
)
from tallyhall.scratch import materialize, spool


@dataclass(frozen=True)
class HabitThreshold:
    """Minimum share and count for flagging a behaviour. Both are required, to avoid flagging users by chance."""

    share: float
    count: int

    def shown_by(self, count_column: str, total_column: str) -> Column:
        """Check whether `count_column` meets both the minimum count and the minimum share of `total_column`."""
        return (col(count_column) >= self.count) & (
            col(count_column) >= self.share * col(total_column)
        )


@dataclass(frozen=True)
class SuspicionThresholds:
    """Thresholds for detecting point farming, including the maximum plausible speedup over the median runtime."""

    regular_timing: HabitThreshold = HabitThreshold(share=0.5, count=15)
    repeated_passes: HabitThreshold = HabitThreshold(share=2 / 3, count=50)
    implausible_runs: HabitThreshold = HabitThreshold(share=0.1, count=5)
    implausible_speedup: float = 20.0


def user_segments(log: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each user's submission count, shares of passed, hard and contest submissions, and k-means segment."""
    conditions = {
        "pass_share": is_pass(),
        "hard_share": col("difficulty") == "Hard",
        "contest_share": col("kind") == COMPETITION,
    }
    shares = [
        (count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    user_features = materialize(
        parse_valid_events(log, SUBMISSIONS_RULE)
        .groupBy("user_id")
        .agg(F.count("*").alias("submissions"), *shares)
    )
    return assign_clusters(
        user_features,
        [F.log("submissions"), *map(col, conditions)],
        num_segments,
        "segment",
    )


def similar_solvers(
    log: DataFrame, threshold: Fraction = Fraction(4, 5), min_solved: int = 5
) -> DataFrame:
    """Find pairs of users who solved nearly the same practice problems, a sign of duplicate accounts."""
    solved = (
        parse_passed_submissions(log, STATISTICS_RULE)
        .select("user_id", "problem_id")
        .toDF("set_id", "item")
    )
    return find_similar_sets(solved, threshold, min_solved).toDF(
        "user_a", "user_b", "shared_problems", "similarity"
    )


def find_suspicious_contestants(
    log: DataFrame, thresholds: SuspicionThresholds = SuspicionThresholds()
) -> DataFrame:
    """Return accounts suspected of farming, with their points, rating and supporting metrics.

    `reasons` lists one or more of:

    - `robotic_timing`: submissions occur at the same second of the minute or at a fixed interval;
    - `mass_resubmission`: most passes are for already solved problems, which score again each time;
    - `implausible_runtimes`: runtimes are non-positive or far below the problem's median passing runtime.

    Duplicate lines from client retries each score, but count as a single submission for detection.
    """
    submissions = spool(
        parse_valid_events(
            log, SUBMISSIONS_RULE, [*RATING_RULE.numbers, *LEADERBOARD_RULE.numbers]
        ).select(
            "user_id",
            "comp_id",
            "problem_id",
            "submission_id",
            "runtime",
            unix_seconds("logged_at").alias("second"),
            is_pass().alias("passed"),
            when(LEADERBOARD_RULE.accepts(), points_column()).alias("points"),
            when(RATING_RULE.accepts(), rating_delta_column()).alias("delta"),
        )
    )
    user_features = _compute_submission_features(submissions, thresholds).join(
        _compute_timing_features(submissions), "user_id", "left"
    )
    reasons = array(
        when(
            thresholds.regular_timing.shown_by("regular_times", "distinct_times"),
            "robotic_timing",
        ),
        when(
            thresholds.repeated_passes.shown_by("repeated_passes", "passes"),
            "mass_resubmission",
        ),
        when(
            thresholds.implausible_runs.shown_by("implausible_runs", "submissions"),
            "implausible_runtimes",
        ),
    )
    flagged = user_features.fillna(0, ["distinct_times", "regular_times"]).withColumn(
        "reasons", array_compact(reasons)
    )
    return flagged.filter(size("reasons") > 0).select(
        "user_id", "reasons", *user_features.columns[1:]
    )


def _compute_submission_features(
    events: DataFrame, thresholds: SuspicionThresholds
) -> DataFrame:
    runtime = col("runtime")
    submissions = spool(
        events.groupBy(
            "user_id", "comp_id", "problem_id", "submission_id", "runtime", "passed"
        ).agg(
            wide_sum("points").alias("points"),
            try_sum(fixed_point(col("delta"))).alias("rating_change"),
        )
    )
    passed_submissions = submissions.filter(col("passed") & (runtime > 0))
    median_runtimes = spool(
        passed_submissions.groupBy("problem_id").agg(
            percentile_approx(runtime, 0.5).alias("median")
        )
    )
    is_implausible = (runtime <= 0) | (
        runtime < col("median") / thresholds.implausible_speedup
    )
    user_problem_stats = (
        skew_join(submissions, median_runtimes, ["problem_id"], "left")
        .groupBy("user_id", "comp_id", "problem_id")
        .agg(
            F.count("*").alias("submissions"),
            count_if("passed").alias("passes"),
            count_if(is_implausible).alias("implausible_runs"),
            wide_sum("points").alias("points"),
            try_sum("rating_change").alias("rating_change"),
        )
    )
    return user_problem_stats.groupBy("user_id").agg(
        integer_sum("points").alias("contest_points"),
        rating(try_sum("rating_change")).alias("rating"),
        *[
            F.sum(name).alias(name)
            for name in ("submissions", "implausible_runs", "passes")
        ],
        F.sum(greatest(col("passes") - 1, lit(0))).alias("repeated_passes"),
    )


def _compute_timing_features(submissions: DataFrame) -> DataFrame:
    """Count each user's distinct submission times and the most that share a second of the minute or an interval.

    Intervals are computed within a day, which caps each window partition at 86,400 rows for any user.
    """
    epoch_second = col("second")
    user_day_window = Window.partitionBy(
        "user_id", floor(epoch_second / SECONDS_PER_DAY)
    ).orderBy(epoch_second)
    return (
        submissions.filter(epoch_second.isNotNull())
        .select("user_id", "second")
        .distinct()
        .withColumns(
            {
                "beat": pmod(epoch_second, lit(60)),
                "interval": epoch_second - lag(epoch_second).over(user_day_window),
            }
        )
        .unpivot("user_id", ["beat", "interval"], "pattern", "value")
        .groupBy("user_id", "pattern", "value")
        .agg(F.count("*").alias("times"))
        .groupBy("user_id")
        .agg(
            F.sum(when(col("pattern") == "beat", col("times"))).alias("distinct_times"),
            F.max("times").alias("regular_times"),
        )
    )

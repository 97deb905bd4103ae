"""Statistics for practice submissions, defined as problem log lines with exactly nine tokens."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from tallyhall.functions.calendar import utc_date, utc_monday
from tallyhall.operators.joins import skew_join
from tallyhall.operators.leaders import mark_extreme
from tallyhall.operators.ordered import add_group_rank_stats
from tallyhall.plans.judge.events import (
    STATISTICS_RULE,
    parse_valid_events,
    parse_passed_submissions,
    is_pass,
)
from tallyhall.scratch import materialize
from tallyhall.session import get_shuffle_partitions


def _count_aggregates() -> list[Column]:
    return [count("*").alias("submissions"), count_if(is_pass()).alias("passed")]


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("submissions", "passed")]


def count_practice_submissions(log: DataFrame) -> DataFrame:
    """Count `submissions` and `passed` per language and category, and materialize the result for reuse."""
    return materialize(
        parse_valid_events(log, STATISTICS_RULE)
        .groupBy("language", "category")
        .agg(*_count_aggregates())
    )


def language_usage(counts: DataFrame) -> DataFrame:
    """Sum submissions per language and flag all languages tied for the highest count as `most_used`."""
    return mark_extreme(
        counts.groupBy("language").agg(*_sum_aggregates()), "most_used", "submissions"
    )


def category_pass_rate(counts: DataFrame) -> DataFrame:
    """Compute the pass rate per category and flag all categories tied for the lowest rate as `hardest`."""
    totals = counts.groupBy("category").agg(*_sum_aggregates())
    rates = totals.withColumn("pass_rate", col("passed") / col("submissions"))
    return mark_extreme(rates, "hardest", "pass_rate", F.min)


def submission_cube(log: DataFrame) -> DataFrame:
    """Build a cube of submission, pass and exact distinct user counts over category, difficulty and language.

    Pre-aggregating by user limits skew to one row per user and dimension combination. Rows are repartitioned
    by user before being expanded into the eight grouping sets, so the expanded rows are never shuffled.
    """
    dimensions = ["category", "difficulty", "language"]
    per_user = (
        parse_valid_events(log, STATISTICS_RULE)
        .groupBy(*dimensions, "user_id")
        .agg(*_count_aggregates())
    )
    # Double the partitions, because each task holds both the partial and merged tables for the distinct count.
    expanded = per_user.repartition(
        2 * get_shuffle_partitions(log.sparkSession), "user_id"
    )
    # Expand manually, because `cube` loses the partitioning by user. Tokens are never null, so null can mean "all".
    for dimension in dimensions:
        expanded = expanded.withColumn(dimension, explode(array(dimension, lit(None))))
    return expanded.groupBy(*dimensions).agg(
        *_sum_aggregates(), count_distinct("user_id").alias("user_count")
    )


def problem_solve_stats(log: DataFrame) -> DataFrame:
    """Compute each problem's user, solver and first-try solver counts, and the mean attempts to solve it.

    Attempts are counted by comparing their `seq` with that of the user's first pass, which avoids a sort.
    """
    join_keys = ["problem_id", "user_id"]
    attempts = materialize(
        parse_valid_events(log, STATISTICS_RULE).select(
            *join_keys, "seq", is_pass().alias("passed")
        )
    )
    first_passes = (
        attempts.filter("passed")
        .groupBy(*join_keys)
        .agg(F.min("seq").alias("solved_seq"))
    )
    attempts_to_solve = col("needed")
    return (
        skew_join(attempts, first_passes, join_keys, "left")
        .groupBy(*join_keys)
        .agg(count_if(col("seq") <= col("solved_seq")).alias("needed"))
        .groupBy("problem_id")
        .agg(
            count("*").alias("user_count"),
            count_if(attempts_to_solve > 0).alias("solvers"),
            count_if(attempts_to_solve == 1).alias("first_try_solvers"),
            avg(when(attempts_to_solve > 0, attempts_to_solve)).alias("mean_attempts"),
        )
    )


def runtime_percentile(log: DataFrame) -> DataFrame:
    """For each pass with a positive runtime, compute the fraction of slower passes for its problem and language."""
    group_keys = ["problem_id", "language"]
    passes = parse_passed_submissions(log, STATISTICS_RULE, ["runtime"]).filter(
        col("runtime") > 0
    )
    # Materialize the narrow projection so that sampling for the sort does not parse the log a second time.
    runtimes = materialize(passes.select("seq", *group_keys, "runtime"))
    ranked = add_group_rank_stats(runtimes, group_keys, "runtime", "seq")
    group_size = col("group_size")
    return ranked.select(
        *runtimes.columns,
        group_size.alias("peers"),
        (col("higher") / group_size).alias("faster_than")
    )


def practice_streaks(log: DataFrame) -> DataFrame:
    """Compute each user's active UTC day count and the length and start of their longest streak (earliest on ties).

    Events are first deduplicated by user and day, so the number of days bounds the window partition size.
    """
    timestamped_events = parse_valid_events(
        log.filter(col("logged_at").isNotNull()), STATISTICS_RULE
    )
    user_days = timestamped_events.select(
        "user_id", utc_date(col("logged_at")).alias("day")
    ).distinct()
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    return (
        user_days.withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(count("*").alias("days"), F.min("day").alias("start"))
        .groupBy("user_id")
        .agg(
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
            min_by("start", struct(-col("days"), "start")).alias("streak_start"),
        )
    )


def practice_retention(log: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first week of practice.

    Events are first deduplicated by user and week, so the number of weeks bounds the partition size of both windows.
    """
    timestamped_events = parse_valid_events(
        log.filter(col("logged_at").isNotNull()), STATISTICS_RULE
    )
    user_weeks = timestamped_events.select(
        "user_id", utc_monday(col("logged_at")).alias("week")
    ).distinct()
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )

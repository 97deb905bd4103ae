"""Approximate usage metrics from a single pass over the log, shuffling fixed-size sketches instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    hll_union_agg,
    inline,
    lit,
    sequence,
    stack,
    when,
)

from tallyhall.functions.calendar import utc_day
from tallyhall.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    sketch_merge_key,
    merged_quantiles,
    quantile_sketch,
)
from tallyhall.plans.judge.events import (
    SUBMISSIONS_RULE,
    parse_valid_events,
    parse_passed_submissions,
)

RUNTIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch that tracks n items overcounts by at most 3.5 / n of all rows.
_SKETCH_ERROR_FACTOR = 3.5


def estimate_active_users(log: DataFrame) -> DataFrame:
    """Return the submission count and estimated daily and trailing 7-day active users per UTC date.

    Weekly sketches are unions of daily sketches, which avoids reading or shuffling each line seven times.
    """
    daily_sketches = (
        parse_valid_events(log.filter(col("logged_at").isNotNull()), SUBMISSIONS_RULE)
        .groupBy(utc_day(col("logged_at")).alias("day"))
        .agg(count("*").alias("submissions"), distinct_sketch("user_id").alias("users"))
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_from_unix_date(col("day") + col("days_later")).alias("log_date"))
        .agg(
            F.sum(when(is_same_day, col("submissions"))).alias("submissions"),
            F.sum(when(is_same_day, distinct_estimate("users"))).alias("daily_users"),
            distinct_estimate(hll_union_agg("users")).alias("weekly_users"),
        )
        .filter(col("submissions").isNotNull())
    )


def estimate_runtime_quantiles(log: DataFrame) -> DataFrame:
    """Estimate runtime quantiles of passing submissions per language and difficulty, for setting time limits."""
    quantiles = merged_quantiles("sketch", RUNTIME_QUANTILES.values())
    return (
        parse_passed_submissions(log, SUBMISSIONS_RULE, ["runtime"])
        .filter(col("runtime") > 0)
        .select("language", "difficulty", "runtime", sketch_merge_key())
        .groupBy("language", "difficulty", "merge_group")
        .agg(
            count("*").alias("submissions"), quantile_sketch("runtime").alias("sketch")
        )
        .groupBy("language", "difficulty")
        .agg(
            F.sum("submissions").alias("submissions"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(RUNTIME_QUANTILES)
            ],
        )
    )


def find_heavy_hitters(
    log: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find the users and problems that account for at least `min_share` of all submissions.

    There are no false negatives. Counts are overestimated by at most `max_error` of all submissions,
    so items within that margin below the threshold may appear as false positives.
    """
    max_items_tracked = int(_SKETCH_ERROR_FACTOR / max_error) + 1
    max_results = int(1 / (min_share - max_error)) + 1
    items = parse_valid_events(log, SUBMISSIONS_RULE).select(
        stack(lit(2), lit("user"), "user_id", lit("problem"), "problem_id").alias(
            "dimension", "item"
        )
    )
    sketches = (
        items.select("*", sketch_merge_key())
        .groupBy("dimension", "merge_group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        )
        .groupBy("dimension")
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
    )
    return (
        sketches.select(
            "dimension",
            "total",
            inline(expr(f"approx_top_k_estimate(sketch, {max_results})")),
        )
        .filter(col("count") / col("total") >= min_share)
        .select("dimension", "item", col("count").alias("submissions"))
    )

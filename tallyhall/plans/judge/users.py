"""User ratings and upvote totals.

A rating is the base rating plus the sum of the deltas from all the user's practice and contest submissions.
Deltas are summed in fixed point and truncated once, so results do not depend on partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    pmod,
    try_sum,
    xxhash64,
    zeroifnull,
)

from tallyhall.functions.scoring import BASE_RATING, rating
from tallyhall.functions.sums import fixed_point, integer_sum
from tallyhall.operators.leaders import mark_extreme
from tallyhall.operators.ordered import (
    SAMPLE_MODULUS,
    add_group_rank_stats,
    split_into_blocks,
    add_row_numbers,
    running_count,
    running_sum,
    running_sum_and_peak,
)
from tallyhall.plans.judge.events import (
    RATING_RULE,
    UPVOTES_RULE,
    parse_valid_events,
    rating_delta_column,
)
from tallyhall.scratch import materialize, spool


def compute_rating_deltas(log: DataFrame) -> DataFrame:
    """Return the rating delta for each practice and contest submission."""
    return parse_valid_events(log, RATING_RULE).select(
        "seq", "kind", "user_id", rating_delta_column().alias("delta")
    )


def compute_ratings(log: DataFrame, base_rating: int = BASE_RATING) -> DataFrame:
    """Return each user's final rating. Users who only published solutions are excluded."""
    total_delta = try_sum(fixed_point(col("delta")))
    return (
        compute_rating_deltas(log)
        .groupBy("user_id")
        .agg(rating(total_delta, base_rating).alias("rating"))
    )


def rank_users_by_rating(log: DataFrame, base_rating: int = BASE_RATING) -> DataFrame:
    """Return each user's rating, global rank (shared on ties) and row number ordered by user id."""
    rank_stats = add_group_rank_stats(
        compute_ratings(log, base_rating), [], "rating", "user_id"
    )
    ranked = rank_stats.select("user_id", "rating", (col("higher") + 1).alias("place"))
    return add_row_numbers(ranked, [], ["user_id"], "list_position")


def rating_history(log: DataFrame, base_rating: int = BASE_RATING) -> DataFrame:
    """Return the user's rating and running peak rating after each submission."""
    sample = log.filter(pmod(xxhash64("seq"), lit(SAMPLE_MODULUS)) == 0)
    running_totals = running_sum_and_peak(
        _get_rating_changes(log),
        _get_rating_changes(sample),
        "user_id",
        "seq",
        "change",
    )
    return running_totals.select(
        "seq",
        "user_id",
        rating(col("total"), base_rating).alias("rating"),
        rating(col("peak"), base_rating).alias("peak_rating"),
    )


def rating_at_contest_entry(
    log: DataFrame, base_rating: int = BASE_RATING
) -> DataFrame:
    """Return each contestant's rating and submission count just before their first submission to a competition."""
    prior_aggregates = {
        "total": running_sum(col("change")).before(),
        "lines": running_count().before(),
    }
    return (
        split_into_blocks(
            spool(_get_rating_changes(log, "comp_id")), ["user_id"], "seq"
        )
        .scan(**prior_aggregates)
        .rows.filter(col("comp_id").isNotNull())
        .groupBy("comp_id", "user_id")
        .agg(
            F.min("seq").alias("entry_seq"),
            F.min(zeroifnull("lines")).alias("earlier_submissions"),
            rating(min_by(zeroifnull("total"), "seq"), base_rating).alias(
                "rating_before"
            ),
        )
    )


def _get_rating_changes(log: DataFrame, *extra_columns: str) -> DataFrame:
    return parse_valid_events(log, RATING_RULE).select(
        "seq",
        "user_id",
        *extra_columns,
        fixed_point(rating_delta_column()).alias("change")
    )


def user_upvotes(log: DataFrame) -> DataFrame:
    """Total solutions and upvotes per user. `best_contributor` flags everyone tied for the most upvotes."""
    solutions_by_user = parse_valid_events(log, UPVOTES_RULE).groupBy("user_id")
    totals = solutions_by_user.agg(
        count("*").alias("solutions"), integer_sum("upvotes").alias("upvotes")
    )
    return mark_extreme(materialize(totals), "best_contributor", "upvotes")

"""Athlete progress across editions, and per-sport statistics for medallists and non-medallists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    lag,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyhall.functions.text import is_finite
from tallyhall.operators.ordered import group_sum, running_sum, sort_into_blocks
from tallyhall.plans.medals.awards import tally_entries, mark_medalled


def compute_edition_progress(entries: DataFrame, medals: DataFrame) -> DataFrame:
    """Compare each athlete's points per sport and year with their previous edition in that sport.

    Coach ids are never collected, since their number per athlete is unbounded. Two years have different
    coaches exactly when some coach appears in only one of them, so it is enough to collect the distinct
    `terms`: the sets of years in which a coach was active. Their count is bounded by the years alone.
    """
    athlete_sport_key = ["id", "sport"]
    year = col("year")
    per_coach = (
        tally_entries(entries.dropna(subset=athlete_sport_key), medals, "left")
        .groupBy(*athlete_sport_key, "coach_id", "year")
        .agg(F.sum("total_points").alias("points"))
        .withColumn(
            "term",
            sort_array(
                collect_list(year).over(
                    Window.partitionBy(*athlete_sport_key, "coach_id")
                )
            ),
        )
    )
    per_year = per_coach.groupBy(*athlete_sport_key, "year").agg(
        coalesce(F.sum("points"), lit(0)).alias("points"),
        collect_set(when(col("coach_id").isNotNull(), col("term"))).alias("terms"),
    )
    previous_edition = lag(struct("year", "points", "terms")).over(
        Window.partitionBy(*athlete_sport_key).orderBy(year)
    )
    previous = col("previous")

    def any_coach_absent(terms: Column, other_year: Column) -> Column:
        return exists(terms, lambda term: ~array_contains(term, other_year))

    coach_changed = any_coach_absent(col("terms"), previous["year"]) | any_coach_absent(
        previous["terms"], year
    )
    return per_year.withColumn("previous", previous_edition).select(
        *athlete_sport_key,
        "year",
        "points",
        previous["year"].alias("previous_year"),
        (col("points") - previous["points"]).alias("points_change"),
        when(previous.isNotNull(), coach_changed).alias("coach_changed"),
    )


def sport_profile(entries: DataFrame, medals: DataFrame) -> DataFrame:
    """Compute mean height, mean weight and exact median follower count by sport and medal status.

    Invalid values are ignored. The median comes from a histogram of follower counts that also holds the
    partial sums for the means, so entries are scanned once and no sport is shuffled into a single task.
    """
    group_keys = ["sport", "medalled"]
    height, weight = (
        _positive_or_null(col(name).cast("double"))
        for name in ("height_m", "weight_kg")
    )
    histogram = (
        mark_medalled(entries.filter(col("sport").isNotNull()), medals)
        .groupBy(
            *group_keys,
            when(col("num_followers") >= 0, col("num_followers")).alias("followers"),
        )
        .agg(
            count("*").alias("entries"),
            F.sum(height).alias("height_sum"),
            count(height).alias("heights"),
            F.sum(weight).alias("weight_sum"),
            count(weight).alias("weights"),
        )
    )
    frequency = when(col("followers").isNotNull(), col("entries"))
    blocks = sort_into_blocks(histogram, group_keys, ["followers"])
    cumulative = blocks.scan(
        so_far=running_sum(frequency), total=group_sum(frequency)
    ).rows
    lower_median = F.min(when(2 * col("so_far") >= col("total"), col("followers")))
    upper_median = F.min(when(2 * col("so_far") > col("total"), col("followers")))
    return cumulative.groupBy(*group_keys).agg(
        F.sum("entries").alias("entries"),
        try_divide(F.sum("height_sum"), F.sum("heights")).alias("mean_height_m"),
        try_divide(F.sum("weight_sum"), F.sum("weights")).alias("mean_weight_kg"),
        ((lower_median.cast("double") + upper_median) / 2).alias("median_followers"),
    )


def _positive_or_null(value: Column) -> Column:
    return when((value > 0) & is_finite(value), value)

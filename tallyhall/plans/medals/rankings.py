"""Rankings of athletes, coaches and countries. `tallied_entries` come from `tally_entries`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    desc_nulls_last,
    explode,
    lit,
    rank,
    size,
    sort_array,
    when,
)

from tallyhall.operators.leaders import top_k
from tallyhall.operators.ordered import add_row_numbers
from tallyhall.plans.medals.awards import TALLY_COLUMNS, add_up, tally_coach_credits

# The countries whose top coaches are reported, and the number of coaches per country.
FEATURED_COUNTRIES = ("CHINA", "INDIA", "USA")
COACHES_PER_COUNTRY = 5


def _ranking_order(*tie_breakers: str) -> list[Column]:
    """Return the sort order: points, golds, silvers and bronzes descending, then tie-breakers ascending."""
    return [*map(desc_nulls_last, TALLY_COLUMNS), *map(asc_nulls_first, tie_breakers)]


def tally_athletes(tallied_entries: DataFrame) -> DataFrame:
    """Sum points and medal counts across all years by sport, athlete id and name."""
    return add_up(tallied_entries, ["sport", "id", "name"])


def tally_coaches(tallied_entries: DataFrame, coaches: DataFrame) -> DataFrame:
    """Sum points and medal counts by coach and country.

    The country is the athletes', not the coach's own, so a coach may appear under several.
    """
    coach_credits = tally_coach_credits(tallied_entries, coaches.drop("coach_country"))
    return add_up(
        coach_credits.withColumnRenamed("coach_name", "name"),
        ["country", "coach_id", "name"],
    )


def rank_athletes(tallied_entries: DataFrame) -> DataFrame:
    """Rank all medallists within each sport. Ranks are never shared."""
    return _ranked(tally_athletes(tallied_entries), "sport", "id")


def rank_coaches(tallied_entries: DataFrame, coaches: DataFrame) -> DataFrame:
    """Rank all credited coaches within each country. Ranks are never shared."""
    return _ranked(tally_coaches(tallied_entries, coaches), "country", "coach_id")


def _ranked(tallies: DataFrame, group_column: str, id_column: str) -> DataFrame:
    ranked = add_row_numbers(
        tallies, [group_column], _ranking_order("name", id_column), "place"
    )
    return ranked.select(
        group_column, col("place").cast("int"), id_column, "name", *TALLY_COLUMNS
    )


def get_top_athletes(tallied_entries: DataFrame) -> DataFrame:
    """Return the single top-ranked athlete in each sport."""
    return top_k(
        tally_athletes(tallied_entries), ["sport"], _ranking_order("name", "id"), 1
    ).drop("place")


def get_top_coaches(
    tallied_entries: DataFrame,
    coaches: DataFrame,
    countries: Sequence[str] = FEATURED_COUNTRIES,
    coaches_per_country: int = COACHES_PER_COUNTRY,
) -> DataFrame:
    """Return the top coaches for each of the given countries, based on the athletes' country."""
    featured_entries = tallied_entries.filter(
        col("country").isin([country.upper() for country in countries])
    )
    top_coaches = top_k(
        tally_coaches(featured_entries, coaches),
        ["country"],
        _ranking_order("name", "coach_id"),
        coaches_per_country,
    )
    return top_coaches.select("country", "place", "coach_id", "name", *TALLY_COLUMNS)


def country_medal_table(tallied_entries: DataFrame) -> DataFrame:
    """Rank countries per edition and overall (where `games` is `ALL`). Exact ties share a rank.

    Each window partition holds one row per country, regardless of the number of medals.
    """
    yearly_totals = add_up(
        tallied_entries.filter(col("country").isNotNull()), ["year", "country"]
    )
    edition_labels = explode(array(col("year").cast("string"), lit("ALL")))
    medal_table = add_up(
        yearly_totals.withColumn("games", edition_labels), ["games", "country"]
    )
    return medal_table.withColumn(
        "place", rank().over(Window.partitionBy("games").orderBy(*_ranking_order()))
    )


def international_coaches(tallied_entries: DataFrame, coaches: DataFrame) -> DataFrame:
    """Return coaches credited with medals for a country other than their own, with home and foreign points."""
    is_foreign = col("country") != col("coach_country")

    def sum_points_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("total_points"))), lit(0))

    return (
        tally_coach_credits(tallied_entries, coaches.drop("coach_name"))
        .dropna(subset=["country", "coach_country"])
        .groupBy("coach_id", "coach_country")
        .agg(
            sum_points_if(~is_foreign).alias("home_points"),
            sum_points_if(is_foreign).alias("foreign_points"),
            sort_array(collect_set(when(is_foreign, col("country")))).alias(
                "foreign_countries"
            ),
        )
        .filter(size("foreign_countries") > 0)
    )

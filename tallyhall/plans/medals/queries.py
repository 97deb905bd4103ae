"""Entry points for the medal jobs, which read the yearly athlete tables, `medals` and `coaches` from `data_dir`.

Jobs that persist data write to a new directory under `spark.checkpoint.dir`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators.concurrency import run_concurrently
from tallyhall.plans.medals import (
    audits,
    awards,
    entries,
    forecast,
    profiles,
    rankings,
    report,
)
from tallyhall.scratch import new_scratch_path
from tallyhall.sources.csv import write_csv
from tallyhall.sources.schemas import GAMES_YEARS, athlete_table
from tallyhall.sources.tables import read_editions, read_table

_ATHLETE_TABLES = tuple(map(athlete_table, GAMES_YEARS))


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.union_editions(read_editions(spark, data_dir))


def _read_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return awards.normalize_coaches(read_table(spark, data_dir, "coaches"))


def _build_entry_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return awards.tally_entries(
        _entries(spark, data_dir), medal_points(spark, data_dir)
    )


def _export_csv(
    spark: SparkSession, data_dir: str, folder: str, *tables: str
) -> list[str]:
    """Export tables in the input format of the CSV jobs and return the output paths."""

    def export_table(table: str) -> str:
        path = f"{folder}/csv/{table}"
        write_csv(read_table(spark, data_dir, table), path)
        return path

    return run_concurrently(spark, *[partial(export_table, table) for table in tables])


def medal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five input tables as CSV and build the single-line report of top athletes and coaches from them."""
    folder = new_scratch_path(spark, "medal-report")
    *athlete_paths, coaches_path, medals_path = _export_csv(
        spark, data_dir, folder, *_ATHLETE_TABLES, "coaches", "medals"
    )
    output_path = f"{folder}/report.txt"
    report.write_medal_report(
        spark,
        dict(zip(GAMES_YEARS, athlete_paths)),
        coaches_path,
        medals_path,
        output_path,
    )
    return spark.read.text(output_path, wholetext=True).toDF("report")


def load_athlete_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each year's entries as CSV and load the files into a single uppercased table, partitioned by year."""
    folder = new_scratch_path(spark, "athlete-entries")
    csv_paths = _export_csv(spark, data_dir, folder, *_ATHLETE_TABLES)
    return entries.load_editions(
        spark, dict(zip(GAMES_YEARS, csv_paths)), f"{folder}/table"
    )


def athlete_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each edition into a master table of athletes' latest attributes and first and last years."""
    master = entries.open_athlete_master(
        spark, new_scratch_path(spark, "athlete-master")
    )
    for year, edition in read_editions(spark, data_dir).items():
        entries.merge_edition(master, year, edition)
    return master.read()


def medal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each medal using the weights for its edition."""
    return awards.score_medals(read_table(spark, data_dir, "medals"))


def medal_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each medal with the winning athlete, their country and their coach."""
    return awards.build_awards(_entries(spark, data_dir), medal_points(spark, data_dir))


def coach_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medals credited to each coach: those their athletes won in a sport the coach is listed for."""
    return awards.coach_credits(
        _entries(spark, data_dir),
        medal_points(spark, data_dir),
        _read_coaches(spark, data_dir),
    )


def rank_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all medallists within each sport by points, then medal counts, then name."""
    return rankings.rank_athletes(_build_entry_tallies(spark, data_dir))


def rank_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all coaches within each country for which their athletes won medals."""
    return rankings.rank_coaches(
        _build_entry_tallies(spark, data_dir), _read_coaches(spark, data_dir)
    )


def top_athlete_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top athlete in each sport across all editions."""
    return rankings.get_top_athletes(_build_entry_tallies(spark, data_dir))


def top_coaches_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five coaches for each featured country: China, India and the USA."""
    return rankings.get_top_coaches(
        _build_entry_tallies(spark, data_dir), _read_coaches(spark, data_dir)
    )


def country_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by medal points, per edition and overall."""
    return rankings.country_medal_table(_build_entry_tallies(spark, data_dir))


def international_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coaches credited with medals for a foreign country, with their home and foreign points."""
    return rankings.international_coaches(
        _build_entry_tallies(spark, data_dir), _read_coaches(spark, data_dir)
    )


def medal_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join key quality for the five input tables. Review this before relying on a ranking."""
    medals, coaches = (
        read_table(spark, data_dir, name) for name in ("medals", "coaches")
    )
    return audits.check_inputs(read_editions(spark, data_dir), medals, coaches)


def uncredited_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medals not credited to any coach, indicating which join dropped them."""
    return audits.uncredited_medals(
        _entries(spark, data_dir),
        medal_points(spark, data_dir),
        _read_coaches(spark, data_dir),
    )


def medal_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest join key corrections for unmatched medals, with the points each would restore."""
    return audits.suggest_key_repairs(
        _entries(spark, data_dir), medal_points(spark, data_dir)
    )


def irregular_podiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose podium has an extra medal, a missing medal or a duplicate athlete."""
    return audits.irregular_podiums(medal_points(spark, data_dir))


def athlete_edition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's change in points between editions, and whether their coaches changed."""
    return profiles.compute_edition_progress(
        _entries(spark, data_dir), medal_points(spark, data_dir)
    )


def sport_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean height, mean weight and median follower count per sport, for medallists and non-medallists."""
    return profiles.sport_profile(
        _entries(spark, data_dir), medal_points(spark, data_dir)
    )


def medal_chance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict medal probabilities for the latest edition's entries, training on earlier editions."""
    return forecast.predict_medal_probabilities(
        _entries(spark, data_dir), medal_points(spark, data_dir), max(GAMES_YEARS)
    )

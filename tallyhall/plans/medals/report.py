"""Single-line medal report listing the top athlete in each sport and the top coaches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from tallyhall import files
from tallyhall.plans.medals.awards import (
    TALLY_COLUMNS,
    normalize_coaches,
    tally_entries,
    score_medals,
)
from tallyhall.plans.medals.entries import union_editions
from tallyhall.plans.medals.rankings import get_top_athletes, get_top_coaches
from tallyhall.scratch import materialize
from tallyhall.sources.csv import read_csv
from tallyhall.sources.schemas import (
    ATHLETE_ENTRIES_SCHEMA,
    COACHES_SCHEMA,
    MEDALS_SCHEMA,
)

_ENTRY_COLUMNS = ("id", "name", "sport", "country", "coach_id")


def write_medal_report(
    spark: SparkSession,
    athlete_paths: Mapping[int, str],
    coaches_path: str,
    medals_path: str,
    output_path: str,
    multiline: bool = True,
) -> None:
    """Read the CSV exports and write the report as a single text file without a trailing newline.

    `athlete_paths` maps each year to its file. The output is only replaced once the report is complete.
    """
    editions = {
        year: read_csv(
            spark, path, ATHLETE_ENTRIES_SCHEMA, [*_ENTRY_COLUMNS, "event"], multiline
        )
        for year, path in athlete_paths.items()
    }
    coaches = read_csv(
        spark, coaches_path, COACHES_SCHEMA, ["id", "name", "sport"], multiline
    )
    medals = read_csv(
        spark,
        medals_path,
        MEDALS_SCHEMA,
        ["id", "sport", "event", "year", "medal"],
        multiline,
    )
    report = render_report(
        union_editions(editions), score_medals(medals), normalize_coaches(coaches)
    )
    files.write_text(spark, output_path, report.first()["report"])


def render_report(
    entries: DataFrame, medals: DataFrame, coaches: DataFrame
) -> DataFrame:
    """Return a single row with a `report` column formatted as `(["A", "B"], ["C", "D"])`.

    The first list holds each sport's top athlete, ordered by sport. The second holds the top coaches,
    ordered by country and rank. The output size therefore grows only with the number of sports.
    """
    tallied_entries = materialize(
        tally_entries(entries, medals).select(*_ENTRY_COLUMNS, *TALLY_COLUMNS)
    )
    athlete_names = _format_name_list(get_top_athletes(tallied_entries), "sport")
    coach_names = _format_name_list(
        get_top_coaches(tallied_entries, coaches), "country", "place"
    )
    report_text = concat(lit("("), athlete_names, lit(", "), coach_names, lit(")"))
    return entries.sparkSession.range(1, numPartitions=1).select(
        report_text.alias("report")
    )


def _format_name_list(df: DataFrame, *order_by: str) -> Column:
    """Format names as a quoted list, without escaping. Null names render as `""` and an empty list as `[""]`."""
    sorted_names = sort_array(collect_list(struct(*order_by, "name")))["name"]
    return df.select(
        concat(lit('["'), array_join(sorted_names, '", "', ""), lit('"]'))
    ).scalar()

"""Tests for the medal jobs that read and write files, using hand-verifiable cases. All names are fictional."""

from pyspark.sql.functions import explode, lit, sequence

from tallyhall.cli import main
from tallyhall.plans.medals import awards, entries, rankings, sql
from tallyhall.sources.schemas import (
    ATHLETE_ENTRIES_SCHEMA,
    COACHES_SCHEMA,
    GAMES_YEARS,
    MEDALS_SCHEMA,
)
from tallyhall.sources.tables import read_editions
from tests.support import assert_same_table, create_df, sorted_rows, run_sql

ENTRY_HEADER = "id,name,dob,height(m),weight(kg),sport,country,num_followers,num_articles,personal_best,event,coach_id"

RESULTS = [
    (2012, "a_1", "Zoe", "judo", "light", "inDia", "c_1", "gold"),
    (2016, "a_1", "Zoe", "judo", "light", "India", "c_3", "gold"),
    (2012, "a_2", "Bea", "judo", "heavy", "USA", "c_1", "gold"),
    (2020, "a_2", "Bea", "judo", "heavy", "usa", "c_3", "silver"),
    (2012, "a_3", "Cy", "rowing", "pair", "USA", "c_1", "silver"),
    (2012, "a_4", "Weiß", "rowing", "pair", "France", "c_2", "gold"),
]


def write_lines(path, *lines):
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def write_entries(base_dir, year, results):
    rows = [
        f"{athlete_id},{name},1990-01-31,1.8,70,{sport},{country},1,2,3.5,{event},{coach_id}"
        for games_year, athlete_id, name, sport, event, country, coach_id, _ in results
        if games_year == year
    ]
    return write_lines(base_dir / f"entries-{year}.csv", ENTRY_HEADER, *rows)


def run_report(base_dir, results):
    medal_rows = [
        f"{athlete_id},{sport},{event},{year},Host,{medal}"
        for year, athlete_id, _, sport, event, _, _, medal in results
    ]
    input_paths = [
        *[write_entries(base_dir, year, results) for year in GAMES_YEARS],
        write_lines(
            base_dir / "staff.csv",
            "id,name,sport,country",
            "c_1,Kim,judo,Japan",
            "c_2,Lee,rowing,China",
            "c_3,,judo,UK",
        ),
        write_lines(
            base_dir / "won.csv", "id,sport,event,year,country,medal", *medal_rows
        ),
    ]
    main(["medal-report", *input_paths, str(base_dir / "out" / "report.txt")])
    (report_path,) = (base_dir / "out").iterdir()
    return report_path.read_text()


def test_report_is_single_file_overwritten_on_rerun(spark, tmp_path):
    """Zoe outranks Bea on gold medals. Coaches are ranked under their athletes' countries; Kim gets no rowing points."""
    assert run_report(tmp_path, RESULTS) == '(["ZOE", "WEISS"], ["KIM", "", "KIM", ""])'
    assert run_report(tmp_path, []) == '([""], [""])'


def test_reload_overwrites_only_requested_years(spark, tmp_path):
    def load_and_count_by_year(years, results):
        paths = {year: write_entries(tmp_path, year, results) for year in years}
        return dict(
            sorted_rows(
                entries.load_editions(spark, paths, str(tmp_path / "table"))
                .groupBy("year")
                .count()
            )
        )

    assert load_and_count_by_year(GAMES_YEARS, RESULTS) == {2012: 4, 2016: 1, 2020: 1}
    assert load_and_count_by_year([2012, 2016], RESULTS[:1]) == {2012: 1, 2020: 1}


def test_athlete_master_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    editions = read_editions(spark, odd_dir)
    applied = [
        entries.merge_edition(
            entries.open_athlete_master(spark, str(tmp_path)), year, editions[year]
        )
        for year in (2020, 2012, 2020, 2016)
    ]
    assert applied == [True, True, False, True]
    assert_same_table(
        entries.open_athlete_master(spark, str(tmp_path)).read(),
        run_sql(odd_dir, sql.ATHLETE_MASTER_SQL),
    )


def test_duplicates_in_all_join_inputs_multiply_counts_without_row_explosion(spark):
    def replicate_row(row, schema):
        copy_index = explode(sequence(lit(1), lit(50_000)))
        return (
            create_df(spark, [row], schema).withColumn("copy", copy_index).drop("copy")
        )

    entries_df = replicate_row(
        ("a", "Zoe", None, None, None, "judo", "Peru", None, None, None, "open", "c"),
        ATHLETE_ENTRIES_SCHEMA,
    )
    medals_df = awards.score_medals(
        replicate_row(("a", "judo", "open", 2024, "Host", "gold"), MEDALS_SCHEMA),
        {2024: {"GOLD": 3}},
    )
    coaches_df = awards.normalize_coaches(
        replicate_row(
            ("c", "Kim", "judo", None, None, None, None, None), COACHES_SCHEMA
        )
    )
    top_coaches_df = rankings.get_top_coaches(
        awards.tally_entries(entries.union_editions({2024: entries_df}), medals_df),
        coaches_df,
        ["Peru"],
    )
    assert sorted_rows(top_coaches_df) == [
        ("PERU", 1, "C", "KIM", 3 * 50_000**3, 50_000**3, 0, 0)
    ]

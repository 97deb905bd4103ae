"""Tests for the contest site's batch jobs that write output, and for the end-to-end CLI pipeline."""

import json

import pytest
from pyspark.sql.functions import col

from tallyhall.catalog import QUERIES
from tallyhall.cli import main
from tallyhall.plans.judge import (
    backfill,
    contests,
    events,
    ingest,
    merges,
    reports,
    sql,
    users,
)
from tallyhall.sources.tables import read_table
from tallyhall.streaming import sql as streaming_sql
from tests.support import (
    assert_same_table,
    create_log_df,
    read_document,
    sorted_rows,
    run_sql,
)

# Synthetic log whose expected reports were computed by hand.
LOG_LINES = """\
problem u1 p1 Arrays Easy s1 Passed Python 100
problem u1 p2 DP Hard s2 Failed Python 200
problem u2 p3 Graphs Medium s3 TLE Java 4000
problem u10 p1 Arrays Easy s4 Passed Java 500
competition c1 u1 q1 DP Hard cs1 Passed C++ 100 20
competition c1 u1 q2 Graphs Medium cs2 TLE C++ 3000 10
competition c1 u2 q3 Arrays Easy cs3 Passed C++ 10000 60
competition c2 u10 q2 Graphs Medium cs4 Failed C 50 1
solution u1 p1 s1 7
solution u3 p2 s9 3
solution u3 p3 s8 4
solution u4 p3 s7 many

EOF
solution u5 p1 s6 99""".splitlines()

EXPECTED_REPORTS = {
    "problem_stats": {
        "most_used_language": ["Java", "Python"],
        "most_difficult_category": ["DP", "Graphs"],
    },
    "leaderboard": {"c1": {"u1": 28873, "u2": 100}, "c2": {"u10": 0}},
    "user_stats": {
        "best_contributor": ["u1", "u3"],
        "user_elo_rating": {"u1": 1489, "u10": 1422, "u2": 1217},
    },
}


def assert_reports(output_dir):
    for name, expected in EXPECTED_REPORTS.items():
        assert (
            read_document(output_dir / name / "report")
            == json.dumps(expected, indent=4) + "\n"
        )


@pytest.fixture
def text_log(tmp_path):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "today.log").write_text("\n".join(LOG_LINES))
    return str(tmp_path / "text")


def test_streaming_pipeline_builds_reports_from_text_log(
    spark, tmp_path, text_log, capsys
):
    topic_args = ["--topics", f"{tmp_path}/topics", "--names", "t1", "t2", "t3"]
    main(
        [
            "collect-log",
            text_log,
            f"{tmp_path}/log",
            "--folder",
            f"{tmp_path}/collector",
        ]
    )
    main(
        [
            "route-judge",
            f"{tmp_path}/log",
            *topic_args,
            "--folder",
            f"{tmp_path}/router",
        ]
    )
    for name in EXPECTED_REPORTS:
        main([name.replace("_", "-"), *topic_args, "--folder", f"{tmp_path}/{name}"])
    assert_reports(tmp_path)
    main(["rejects", f"{tmp_path}/user_stats"])
    assert "solution u4 p3 s7 many" in capsys.readouterr().out


def test_backfill_retry_after_failure_is_idempotent(
    spark, tmp_path, text_log, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    output_dir = tmp_path / "output"
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(reports, "write_document", raise_disk_full)
        backfill.backfill(create_log_df(spark, LOG_LINES), str(output_dir))
    main(["backfill", "--text", text_log, str(output_dir)])

    assert_reports(output_dir)
    topic_counts_df = (
        spark.read.parquet(f"{output_dir}/topics").groupBy("topic").count()
    )
    assert dict(sorted_rows(topic_counts_df)) == {
        "problem": 5,
        "competition": 5,
        "solution": 6,
    }
    assert sorted_rows(spark.read.parquet(f"{output_dir}/malformed")) == [
        (12, "upvotes", "bad_upvotes", LOG_LINES[11])
    ]


def test_json_reports_match_streaming_reference_sql(scattered, odd_dir):
    def render_report(name):
        return "\n".join(
            line for _, line in sorted_rows(QUERIES[name](scattered, odd_dir))
        )

    def assert_report_equals(name, expected):
        assert json.dumps(json.loads(render_report(name))) == json.dumps(expected)

    problem_stats = sorted_rows(run_sql(odd_dir, streaming_sql.PROBLEM_STATS_SQL))
    assert_report_equals(
        "report_problems_json",
        {
            key: [row[1] for row in problem_stats if row[0] == key]
            for key in EXPECTED_REPORTS["problem_stats"]
        },
    )

    leaderboard = sorted_rows(run_sql(odd_dir, streaming_sql.LEADERBOARD_SQL))
    assert_report_equals(
        "report_leaderboard_json",
        {
            comp_id: dict(row[1:] for row in leaderboard if row[0] == comp_id)
            for comp_id, _, _ in leaderboard
        },
    )

    user_stats = sorted_rows(run_sql(odd_dir, streaming_sql.USER_STATS_SQL))
    ratings = {user: rating for user, rating, _, _ in user_stats if rating is not None}
    assert_report_equals(
        "report_users_json",
        {
            "best_contributor": [row[0] for row in user_stats if row[3]],
            "user_elo_rating": ratings,
        },
    )


@pytest.mark.parametrize("rule", ingest.ANALYSIS_RULES, ids=lambda rule: rule.name)
def test_rule_classifies_each_applicable_line_as_valid_or_malformed(
    spark, odd_dir, rule
):
    log_df = read_table(spark, odd_dir, "judge_log")
    classified_df = (
        events.parse_valid_events(log_df, rule)
        .select("seq")
        .union(ingest.find_malformed_lines(log_df, [rule]).select("seq"))
    )
    assert sorted_rows(classified_df) == sorted_rows(
        events.parse_events(log_df, [rule]).select("seq")
    )


def test_ingest_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    for _ in range(2):
        ingested_df = ingest.ingest_solutions(
            create_log_df(spark, LOG_LINES), str(tmp_path)
        )
    assert sorted_rows(ingested_df.select("seq", "upvotes")) == [
        (9, 7),
        (10, 3),
        (11, 4),
        (15, 99),
    ]
    assert sorted_rows(
        ingest.read_rejected_lines(spark, str(tmp_path)).select("reason", "line")
    ) == [("bad_upvotes", LOG_LINES[11])]


def test_numeric_overflow_yields_null_only_for_affected_user(spark):
    log_df = create_log_df(
        spark,
        [
            "competition c1 fair p c Easy s Passed C 100 0",
            f"competition c1 absurd p c Hard s Passed C 1 {-(2**63)}",
            "problem tiny p c Easy s Passed C 1e-320",
            *["problem huge p c Easy s Passed C 2e-15"] * 30,
        ],
    )
    standings_df = contests.competition_standings(log_df).select(
        "user_id", "points", "place"
    )
    assert sorted_rows(standings_df) == [("absurd", None, 2), ("fair", 10100, 1)]
    assert dict(sorted_rows(users.compute_ratings(log_df))) == {
        "fair": 1309,
        "absurd": 11232,
        "tiny": None,
        "huge": None,
    }
    assert users.rating_history(log_df).count() == 33


def test_user_totals_handle_duplicate_overlapping_and_out_of_order_batches(
    spark, odd_dir, tmp_path
):
    log_df = read_table(spark, odd_dir, "judge_log")
    first, second, third = merges.split_seq_ranges(log_df, 3)
    for min_seq, max_seq in [third, first, third, (first[0], second[1])]:
        merges.UserTotals(spark, str(tmp_path)).merge(log_df, min_seq, max_seq)
    assert_same_table(
        merges.UserTotals(spark, str(tmp_path)).read(),
        run_sql(odd_dir, sql.USER_TOTALS_SQL),
    )


def test_late_arriving_records_do_not_overwrite_newer_verdicts(
    spark, odd_dir, tmp_path
):
    log_df = read_table(spark, odd_dir, "judge_log")
    older, newer = merges.split_seq_ranges(log_df, 2)
    for batch_id, seq_range in [
        ("newer", newer),
        ("older", older),
        ("older, sent again", older),
    ]:
        merges.LatestVerdicts(spark, str(tmp_path)).merge(
            batch_id, log_df.filter(col("seq").between(*seq_range))
        )
    assert_same_table(
        merges.LatestVerdicts(spark, str(tmp_path)).read(),
        run_sql(odd_dir, sql.LATEST_VERDICTS_SQL),
    )


def test_leaderboard_pages_sort_user_ids_lexicographically_and_overwrite_previous_export(
    scattered, tmp_path
):
    log_df = create_log_df(
        scattered,
        [
            f"competition c1 u{user} p c Easy s Failed C 1 1"
            for user in (1, 2, 3, 10, 11)
        ],
    )
    contests.export_leaderboard_pages(log_df, str(tmp_path), users_per_page=1)
    assert sorted_rows(
        contests.export_leaderboard_pages(log_df, str(tmp_path), users_per_page=4)
    ) == [
        ("c1", 1, 4, "u1", "u2", '{"u1":0,"u10":0,"u11":0,"u2":0}'),
        ("c1", 2, 1, "u3", "u3", '{"u3":0}'),
    ]


def test_cli_lists_queries_and_runs_query_by_name(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(["query", "language_usage", odd_dir, "--output", str(tmp_path)])
    assert_same_table(
        spark.read.parquet(str(tmp_path)), run_sql(odd_dir, sql.LANGUAGE_USAGE_SQL)
    )

"""Small test cases with hand-calculated expected results. All log lines, names and messages are synthetic."""

from datetime import date

from tallyhall.plans.judge import contests, practice
from tallyhall.plans.medals import audits
from tallyhall.plans.medals.awards import score_medals
from tallyhall.plans.transport import health
from tallyhall.sources.schemas import LOG_SCHEMA, MEDALS_SCHEMA, MESSAGES_SCHEMA
from tests.support import create_df, create_log_df, minutes_after_start, sorted_rows

MINUTES_PER_DAY = 24 * 60


def contest_line(user_id, submission_id, status="Passed", difficulty="Easy", comp="c1"):
    """Build a contest log line with no runtime bonus: Passed scores 100, 200 or 300 by difficulty, TLE 20% of that."""
    return f"competition {comp} {user_id} p c {difficulty} {submission_id} {status} C 10000 60"


def test_final_verdict_leaderboard_keeps_latest_verdict_per_submission(spark):
    lines = [
        *[contest_line("resent", "s1")] * 3,
        contest_line("rejudged", "s2", difficulty="Hard"),
        contest_line("rejudged", "s2", "TLE", "Hard"),
        contest_line("plain", "s3"),
    ]
    assert sorted_rows(
        contests.final_verdict_leaderboard(create_log_df(spark, lines))
    ) == [
        ("c1", "plain", 100, 100, 0, 1),
        ("c1", "rejudged", 360, 60, 1, 3),
        ("c1", "resent", 300, 100, 2, 1),
    ]


def test_lead_change_requires_strictly_higher_score(spark):
    lines = [
        contest_line("ann", "s1", "Failed"),
        contest_line("ann", "s2"),
        contest_line("bob", "s3"),
        contest_line("bob", "s4", "TLE"),
        contest_line("bob", "s5"),
        contest_line("ann", "s6", "TLE", comp="c2"),
        contest_line("ann", "s7", difficulty="Medium"),
    ]
    assert sorted_rows(contests.find_lead_changes(create_log_df(spark, lines))) == [
        ("c1", 2, "ann", 100, None),
        ("c1", 4, "bob", 120, "ann"),
        ("c1", 7, "ann", 300, "bob"),
        ("c2", 6, "ann", 20, None),
    ]


def test_practice_streaks_count_distinct_days_and_break_ties_by_earliest_start(spark):
    timestamps = [
        minutes_after_start(minutes)
        for minutes in (
            MINUTES_PER_DAY - 1,
            MINUTES_PER_DAY,
            MINUTES_PER_DAY + 1,
            3 * MINUTES_PER_DAY,
            4 * MINUTES_PER_DAY,
            9 * MINUTES_PER_DAY,
        )
    ] + [None]
    rows = [
        (seq, timestamp, "problem u1 p c Easy s Failed C 1")
        for seq, timestamp in enumerate(timestamps)
    ]
    rows.append((9, minutes_after_start(2 * MINUTES_PER_DAY), contest_line("u1", "s")))
    assert sorted_rows(
        practice.practice_streaks(create_df(spark, rows, LOG_SCHEMA))
    ) == [("u1", 5, 2, date(2024, 3, 4))]


def test_medal_key_repair_requires_exactly_one_matching_entry(spark):
    entry_rows = [
        ("A", "JUDO", "LIGHT", 2012),
        ("B", "JUDO", "LIGHT", 2012),
        ("B", "BOXING", "LIGHT", 2012),
    ]
    medal_rows = [
        ("a", "judo", "light", 2012, "host", "gold"),
        *[("a ", "judo", "light", 2012, "host", "silver")] * 2,
        ("a", "rowing", "light", 2012, "host", "bronze"),
        ("a", "judo", "light", 2016, "host", "gold"),
        ("b", "rowing", "light", 2012, "host", "gold"),
    ]
    entries_df = create_df(
        spark, entry_rows, "id string, sport string, event string, year int"
    )
    assert sorted_rows(
        audits.suggest_key_repairs(
            entries_df, score_medals(create_df(spark, medal_rows, MEDALS_SCHEMA))
        )
    ) == [
        ("A", "ROWING", "LIGHT", 2012, 1, 10, "sport", "A", "JUDO", "LIGHT"),
        ("A ", "JUDO", "LIGHT", 2012, 2, 30, "padding", "A", "JUDO", "LIGHT"),
    ]


def test_delivery_audit_distinguishes_redeliveries_from_messages_sharing_only_payload_or_seq(
    spark,
):
    # The invalid UTF-8 payload is synthetic.
    payloads = [
        (1, b"problem x"),
        (1, b"problem x"),
        (2, b"problem x"),
        (3, b"solution y"),
        (4, None),
        (5, b"\xff"),
    ]
    rows = [(seq, "problem", None, payload) for seq, payload in payloads] + [
        (1, "solution", None, b"EOF")
    ]
    assert sorted_rows(
        health.audit_delivery(create_df(spark, rows, MESSAGES_SCHEMA))
    ) == [
        ("problem", 5, 1, 1, 1, 1),
        ("solution", 1, 0, 0, 0, 0),
    ]


def test_submission_cube_includes_duplicate_lines_and_counts_distinct_users_per_group(
    scattered,
):
    lines = [
        *["problem u1 p null Easy s Passed C 1"] * 2,
        "problem u1 p null Easy s TLE Go 1",
        "problem u2 p null Easy s Passed Go 1",
        *["problem u3 p null Easy s Passed Go", "", None],
    ]
    assert sorted_rows(practice.submission_cube(create_log_df(scattered, lines))) == [
        (category, difficulty, *totals)
        for category in (None, "null")
        for difficulty in (None, "Easy")
        for totals in [(None, 4, 3, 2), ("C", 2, 2, 1), ("Go", 2, 1, 2)]
    ]
    assert practice.submission_cube(create_log_df(scattered, lines[-3:])).isEmpty()

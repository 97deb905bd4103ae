"""Every query with an exact result must match its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhall.catalog import QUERIES
from tallyhall.plans.judge import sql as judge
from tallyhall.plans.medals import sql as medals
from tallyhall.plans.social import sql as social
from tallyhall.plans.transport import sql as transport
from tallyhall.streaming import sql as streaming
from tests.support import (
    MULTI_PARTITION_NON_UTC_CONF,
    assert_same_table,
    run_sql,
    settings,
)

REFERENCE_SQL = {
    "medal_report": medals.MEDAL_REPORT_SQL,
    "load_athlete_entries": medals.ATHLETE_ENTRIES_SQL,
    "athlete_master_upsert": medals.ATHLETE_MASTER_SQL,
    "medal_points": medals.MEDAL_POINTS_SQL,
    "medal_awards": medals.MEDAL_AWARDS_SQL,
    "coach_credits": medals.COACH_CREDITS_SQL,
    "rank_athletes": medals.RANK_ATHLETES_SQL,
    "rank_coaches": medals.RANK_COACHES_SQL,
    "top_athlete_per_sport": medals.TOP_ATHLETE_PER_SPORT_SQL,
    "top_coaches_per_country": medals.TOP_COACHES_PER_COUNTRY_SQL,
    "country_medal_table": medals.COUNTRY_MEDAL_TABLE_SQL,
    "international_coaches": medals.INTERNATIONAL_COACHES_SQL,
    "medal_input_checks": medals.MEDAL_INPUT_CHECKS_SQL,
    "uncredited_medals": medals.UNCREDITED_MEDALS_SQL,
    "medal_key_repairs": medals.MEDAL_KEY_REPAIRS_SQL,
    "irregular_podiums": medals.IRREGULAR_PODIUMS_SQL,
    "athlete_edition_progress": medals.ATHLETE_EDITION_PROGRESS_SQL,
    "sport_profile": medals.SPORT_PROFILE_SQL,
    "judge_log_to_reports": judge.JUDGE_LOG_TO_REPORTS_SQL,
    "ingest_problems": judge.INGEST_PROBLEMS_SQL,
    "ingest_competitions": judge.INGEST_COMPETITIONS_SQL,
    "ingest_solutions": judge.INGEST_SOLUTIONS_SQL,
    "quarantine_malformed": judge.QUARANTINE_MALFORMED_SQL,
    "cut_at_end_marker": judge.CUT_AT_END_MARKER_SQL,
    "language_usage": judge.LANGUAGE_USAGE_SQL,
    "category_pass_rate": judge.CATEGORY_PASS_RATE_SQL,
    "submission_cube": judge.SUBMISSION_CUBE_SQL,
    "problem_solve_stats": judge.PROBLEM_SOLVE_STATS_SQL,
    "runtime_percentile": judge.RUNTIME_PERCENTILE_SQL,
    "practice_retention": judge.PRACTICE_RETENTION_SQL,
    "practice_streaks": judge.PRACTICE_STREAKS_SQL,
    "submission_points": judge.SUBMISSION_POINTS_SQL,
    "competition_standings": judge.COMPETITION_STANDINGS_SQL,
    "best_attempt_leaderboard": judge.BEST_ATTEMPT_LEADERBOARD_SQL,
    "final_verdict_leaderboard": judge.FINAL_VERDICT_LEADERBOARD_SQL,
    "contest_lead_changes": judge.CONTEST_LEAD_CHANGES_SQL,
    "contest_first_solvers": judge.CONTEST_FIRST_SOLVERS_SQL,
    "leaderboard_documents": judge.LEADERBOARD_DOCUMENTS_SQL,
    "rating_delta": judge.RATING_DELTA_SQL,
    "user_rating": judge.USER_RATING_SQL,
    "rating_history": judge.RATING_HISTORY_SQL,
    "rating_at_contest_entry": judge.RATING_AT_CONTEST_ENTRY_SQL,
    "user_upvotes": judge.USER_UPVOTES_SQL,
    "user_totals_merge": judge.USER_TOTALS_SQL,
    "latest_verdict_upsert": judge.LATEST_VERDICTS_SQL,
    "skill_adjusted_pass_rates": judge.SKILL_ADJUSTED_PASS_RATES_SQL,
    "opponent_adjusted_rating": judge.OPPONENT_ADJUSTED_RATING_SQL,
    "similar_solvers": judge.SIMILAR_SOLVERS_SQL,
    "ingest_social": social.INGEST_SOCIAL_SQL,
    "post_engagement": social.POST_ENGAGEMENT_SQL,
    "top_fans_per_owner": social.TOP_FANS_PER_OWNER_SQL,
    "latest_comments": social.LATEST_COMMENTS_SQL,
    "share_edges": social.SHARE_EDGES_SQL,
    "mutual_accounts": social.MUTUAL_ACCOUNTS_SQL,
    "account_influence": social.ACCOUNT_INFLUENCE_SQL,
    "share_components": social.SHARE_COMPONENTS_SQL,
    "share_cascade_depth": social.SHARE_CASCADE_DEPTH_SQL,
    "stream_route_judge": streaming.ROUTED_JUDGE_LOG_SQL,
    "stream_route_social": streaming.ROUTED_SOCIAL_LOG_SQL,
    "stream_problem_stats": streaming.PROBLEM_STATS_SQL,
    "stream_leaderboard": streaming.LEADERBOARD_SQL,
    "stream_user_stats": streaming.USER_STATS_SQL,
    "stream_end_barrier": streaming.END_BARRIER_SQL,
    "stream_topic_archive": streaming.TOPIC_ARCHIVE_SQL,
    "stream_hourly_verdicts": streaming.HOURLY_VERDICTS_SQL,
    "stream_practice_sessions": streaming.PRACTICE_SESSIONS_SQL,
    "stream_first_solves": streaming.FIRST_SOLVES_SQL,
    "stream_owner_activity": streaming.OWNER_ACTIVITY_SQL,
    "stream_trending_posts": streaming.TRENDING_POSTS_SQL,
    "stream_share_to_like": streaming.SHARE_TO_LIKE_SQL,
    "stream_medal_standings": streaming.MEDAL_STANDINGS_SQL,
    "log_lateness": transport.LOG_LATENESS_SQL,
    "topic_delivery_audit": transport.TOPIC_DELIVERY_AUDIT_SQL,
    "scan_log_lines": transport.NUMBERED_LOG_LINES_SQL,
}


@pytest.fixture(scope="class")
def results(request, spark):
    """Yield a future per query selected in the test class. Planning is single-threaded, so they run concurrently."""
    data_dir = request.getfixturevalue(request.cls.data)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with settings(spark, request.cls.session_settings), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


class TestSampleTables:
    data, session_settings = "sample_dir", {}

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_matches_reference_sql(self, results, sample_dir, name):
        assert_same_table(
            results[name].result(), run_sql(sample_dir, REFERENCE_SQL[name])
        )


class TestEdgeCaseRows:
    """Streaming jobs are excluded here; their own tests feed them the edge-case rows in multiple batches."""

    data, session_settings = "odd_dir", MULTI_PARTITION_NON_UTC_CONF

    @pytest.mark.parametrize(
        "name", [name for name in REFERENCE_SQL if not name.startswith("stream_")]
    )
    def test_matches_reference_sql(self, results, odd_dir, name):
        expected = run_sql(odd_dir, REFERENCE_SQL[name])
        assert expected.num_rows > 0
        assert_same_table(results[name].result(), expected)


class TestEmptyTables:
    data, session_settings = "empty_dir", {}

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_matches_reference_sql(self, results, empty_dir, name):
        assert_same_table(
            results[name].result(), run_sql(empty_dir, REFERENCE_SQL[name])
        )

    @pytest.mark.parametrize(
        "name",
        [name for name in QUERIES if name not in REFERENCE_SQL and "json" not in name],
    )
    def test_approximate_and_model_queries_return_no_rows(self, results, name):
        assert results[name].result().num_rows == 0

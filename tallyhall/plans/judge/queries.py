"""Contest site batch jobs that read the `judge_log`, `judge_messages` and `season_log` tables from a data directory.

Jobs that write output use a new directory under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhall.plans.judge import (
    backfill,
    behaviour,
    contests,
    estimates,
    ingest,
    merges,
    practice,
    predictions,
    reports,
    routing,
    strength,
    users,
)
from tallyhall.plans.judge.events import COMPETITION, KINDS, PROBLEM
from tallyhall.scratch import new_scratch_path
from tallyhall.sources.tables import read_table, replace_table
from tallyhall.sources.text_logs import read_text_log

_NUM_LOADS = 3


def _read_judge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "judge_log")


def _build_report_lines(
    spark: SparkSession, data_dir: str, report: reports.Report, *topics: str
) -> DataFrame:
    output_dir = new_scratch_path(spark, report.name)
    messages = read_table(spark, data_dir, "judge_messages").filter(
        col("topic").isin(*topics)
    )
    backfill.run_report(report, messages, output_dir)
    return read_text_log(spark, f"{output_dir}/report").select(
        col("seq").alias("line_number"), "line"
    )


def report_problems_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON report of most used languages and hardest categories from stored topics and return its lines."""
    return _build_report_lines(spark, data_dir, reports.PROBLEM_STATS, PROBLEM)


def report_leaderboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON report of all leaderboards from stored topics and return its lines."""
    return _build_report_lines(spark, data_dir, reports.LEADERBOARD, COMPETITION)


def report_users_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON report of top contributors and ratings from stored topics and return its lines."""
    return _build_report_lines(spark, data_dir, reports.USER_STATS, *KINDS)


def judge_log_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the topics and all three reports from the stored log in one batch run."""
    return backfill.backfill(
        _read_judge_log(spark, data_dir), new_scratch_path(spark, "backfill")
    )


def ingest_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write practice submissions to a typed table, so that downstream tools need not parse the log."""
    return ingest.ingest_problems(
        _read_judge_log(spark, data_dir), new_scratch_path(spark, "problems")
    )


def ingest_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write contest submissions to a typed table, with the runtime parsed both as a number and as an integer."""
    return ingest.ingest_competitions(
        _read_judge_log(spark, data_dir), new_scratch_path(spark, "competitions")
    )


def ingest_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each published solution's author and upvotes to a typed table."""
    return ingest.ingest_solutions(
        _read_judge_log(spark, data_dir), new_scratch_path(spark, "solutions")
    )


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines rejected by each analysis, with the reason, so that none are dropped silently."""
    return replace_table(
        ingest.find_malformed_lines(_read_judge_log(spark, data_dir)),
        new_scratch_path(spark, "quarantine"),
    )


def cut_at_end_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded messages that precede each stored topic's end marker."""
    return routing.cut_at_end_marker(read_table(spark, data_dir, "judge_messages"))


def language_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count practice submissions per language and flag the most used languages."""
    return practice.language_usage(
        practice.count_practice_submissions(_read_judge_log(spark, data_dir))
    ).drop("passed")


def category_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the practice pass rate per category and flag the lowest rates."""
    return practice.category_pass_rate(
        practice.count_practice_submissions(_read_judge_log(spark, data_dir))
    )


def submission_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of practice totals over category, difficulty and language, including all subtotals."""
    return practice.submission_cube(_read_judge_log(spark, data_dir))


def problem_solve_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each practice problem's observed difficulty by solver counts and attempts to solve."""
    return practice.problem_solve_stats(_read_judge_log(spark, data_dir))


def runtime_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each practice pass, compute the fraction of slower passes for the same problem and language."""
    return practice.runtime_percentile(_read_judge_log(spark, data_dir))


def practice_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly practice retention for each cohort of new users."""
    return practice.practice_retention(_read_judge_log(spark, data_dir))


def practice_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's longest streak of consecutive practice days."""
    return practice.practice_streaks(_read_judge_log(spark, data_dir))


def submission_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points for each contest submission."""
    return contests.submission_points(_read_judge_log(spark, data_dir))


def competition_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each competition's standings: points, rank and points behind the leader."""
    return contests.competition_standings(_read_judge_log(spark, data_dir))


def best_attempt_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standings from each user's best attempt per problem, to show who gained by resubmitting."""
    return contests.best_attempt_leaderboard(_read_judge_log(spark, data_dir))


def final_verdict_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standings from each submission's latest verdict, alongside the official points."""
    return contests.final_verdict_leaderboard(_read_judge_log(spark, data_dir))


def contest_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every lead change in each competition."""
    return contests.find_lead_changes(_read_judge_log(spark, data_dir))


def contest_first_solvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest solvers of each contest problem."""
    return contests.find_first_solvers(_read_judge_log(spark, data_dir))


def leaderboard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the leaderboards as JSON pages of 1,000 users, small enough to serve to a browser."""
    return contests.export_leaderboard_pages(
        _read_judge_log(spark, data_dir), new_scratch_path(spark, "leaderboard-pages")
    )


def rating_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating delta for each practice or contest submission."""
    return users.compute_rating_deltas(_read_judge_log(spark, data_dir))


def user_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating, global rank and position when sorted by user ID."""
    return users.rank_users_by_rating(_read_judge_log(spark, data_dir))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's running rating and peak rating after every submission."""
    return users.rating_history(_read_judge_log(spark, data_dir))


def rating_at_contest_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating on entering each competition, for seeding and upset detection."""
    return users.rating_at_contest_entry(_read_judge_log(spark, data_dir))


def user_upvotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate solutions and upvotes per contributor and flag the top contributors."""
    return users.user_upvotes(_read_judge_log(spark, data_dir))


def user_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into a table of per-user totals in three incremental loads, without rereading earlier loads."""
    log = _read_judge_log(spark, data_dir)
    totals = merges.UserTotals(spark, new_scratch_path(spark, "user-totals"))
    for first_seq, last_seq in merges.split_seq_ranges(log, _NUM_LOADS):
        totals.merge(log, first_seq, last_seq)
    return totals.read()


def latest_verdict_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each submission's latest verdict into a table, processing the log in three incremental loads."""
    log = _read_judge_log(spark, data_dir)
    verdicts = merges.LatestVerdicts(spark, new_scratch_path(spark, "verdicts"))
    for first_seq, last_seq in merges.split_seq_ranges(log, _NUM_LOADS):
        verdicts.merge(
            f"{first_seq}_{last_seq}",
            log.filter(col("seq").between(first_seq, last_seq)),
        )
    return verdicts.read()


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active users using sketches."""
    return estimates.estimate_active_users(_read_judge_log(spark, data_dir))


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 runtimes of passing submissions, as a basis for time limits."""
    return estimates.estimate_runtime_quantiles(_read_judge_log(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and problems that each account for at least 0.5% of submissions."""
    return estimates.find_heavy_hitters(_read_judge_log(spark, data_dir))


def skill_adjusted_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user pass rates adjusted for problem difficulty, and problem pass rates adjusted for user skill."""
    return strength.skill_adjusted_pass_rates(_read_judge_log(spark, data_dir))


def opponent_adjusted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rating that rewards beating strong opponents rather than submission volume."""
    return strength.opponent_adjusted_rating(_read_judge_log(spark, data_dir))


def pass_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pass probabilities for practice submissions with a model trained on those before a cutoff."""
    return predictions.predict_pass_probabilities(_read_judge_log(spark, data_dir))


def problem_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unattempted problems per user using collaborative filtering."""
    return predictions.recommend_problems(_read_judge_log(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments using k-means on submission volume, performance and submission mix."""
    return behaviour.user_segments(_read_judge_log(spark, data_dir))


def similar_solvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts: users with nearly identical sets of solved problems."""
    return behaviour.similar_solvers(_read_judge_log(spark, data_dir))


def suspicious_contestants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose timing, repeat submissions or runtimes suggest automation, with supporting evidence."""
    return behaviour.find_suspicious_contestants(_read_judge_log(spark, data_dir))


def season_farming_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts to review before season prizes are paid, with supporting evidence and the points at stake."""
    return behaviour.find_suspicious_contestants(
        read_table(spark, data_dir, "season_log")
    )

"""Competition points and leaderboards, computed from the lines that pass `LEADERBOARD_RULE`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)

from tallyhall.functions.sums import integer_sum, wide_sum
from tallyhall.operators.joins import skew_join
from tallyhall.operators.ordered import (
    add_group_rank_stats,
    add_row_numbers,
    running_max,
    running_sum,
    sort_into_blocks,
)
from tallyhall.plans.judge.events import (
    LEADERBOARD_RULE,
    parse_valid_events,
    parse_passed_submissions,
    is_pass,
    points_column,
)
from tallyhall.scratch import materialize
from tallyhall.sources.tables import replacing

USERS_PER_PAGE = 1000

_CONTESTANT_KEY = ("comp_id", "user_id")


def submission_points(log: DataFrame) -> DataFrame:
    """Return every contest submission with its points."""
    events = parse_valid_events(log, LEADERBOARD_RULE)
    return events.select(
        "seq",
        *_CONTESTANT_KEY,
        "problem_id",
        "submission_id",
        points_column().alias("points")
    )


def build_leaderboard(log: DataFrame) -> DataFrame:
    """Total submissions and points per competition and user, including resubmissions and users with zero points."""
    by_contestant = submission_points(log).groupBy(*_CONTESTANT_KEY)
    return by_contestant.agg(
        count("*").alias("submissions"), integer_sum("points").alias("points")
    )


def _rank_column() -> Column:
    return (col("higher") + 1).alias("place")


def competition_standings(log: DataFrame) -> DataFrame:
    """Return the leaderboard with each user's rank and points behind the leader. Tied users share a rank."""
    ranked = add_group_rank_stats(
        build_leaderboard(log), ["comp_id"], "points", "user_id"
    )
    points_behind = col("top_score") - col("points")
    return ranked.select(
        *_CONTESTANT_KEY,
        "submissions",
        "points",
        _rank_column(),
        points_behind.alias("points_behind")
    )


def best_attempt_leaderboard(log: DataFrame) -> DataFrame:
    """Rank users counting only their best attempt per problem, with the official points for comparison."""
    totals = (
        parse_valid_events(log, LEADERBOARD_RULE)
        .withColumn("points", points_column())
        .groupBy(*_CONTESTANT_KEY, "problem_id")
        .agg(
            wide_sum("points").alias("points"),
            F.max("points").alias("best"),
            bool_or(is_pass()).alias("passed"),
        )
        .groupBy(*_CONTESTANT_KEY)
        .agg(
            integer_sum("points").alias("points"),
            integer_sum("best").alias("best_points"),
            count_if("passed").alias("solved"),
        )
    )
    return add_group_rank_stats(totals, ["comp_id"], "best_points", "user_id").select(
        *totals.columns, _rank_column()
    )


def final_verdict_leaderboard(log: DataFrame) -> DataFrame:
    """Rank users counting only the latest verdict per submission, with the official points for comparison.

    The official points include duplicate lines and every verdict of a rejudged submission.
    """
    totals = (
        submission_points(log)
        .groupBy(*_CONTESTANT_KEY, "submission_id")
        .agg(
            wide_sum("points").alias("points"),
            max_by("points", "seq").alias("final"),
            count("*").alias("lines"),
        )
        .groupBy(*_CONTESTANT_KEY)
        .agg(
            integer_sum("points").alias("points"),
            integer_sum("final").alias("final_points"),
            F.sum(col("lines") - 1).alias("superseded_lines"),
        )
    )
    return add_group_rank_stats(totals, ["comp_id"], "final_points", "user_id").select(
        *totals.columns, _rank_column()
    )


def find_lead_changes(log: DataFrame) -> DataFrame:
    """Return every submission that changed a competition's leader, along with the previous leader.

    Taking the lead requires strictly more points than the leader, or any points if there is no leader yet.
    """
    scoring_submissions = (
        submission_points(log)
        .filter(col("points") > 0)
        .select("seq", *_CONTESTANT_KEY, "points")
    )
    running_totals = (
        sort_into_blocks(materialize(scoring_submissions), _CONTESTANT_KEY, ["seq"])
        .scan(total=running_sum(col("points")))
        .rows
    )
    # Running totals never decrease, so the leader is whoever first reached the highest total so far.
    leader_sort_key = struct("total", bitwise_not("seq").alias("earliness"), "user_id")
    with_leader = (
        sort_into_blocks(running_totals, ["comp_id"], ["seq"])
        .scan(leader=running_max(leader_sort_key).before())
        .rows
    )
    is_lead_change = (col("total") > zeroifnull("leader.total")) & ~col(
        "user_id"
    ).eqNullSafe(col("leader.user_id"))
    return with_leader.filter(is_lead_change).select(
        "comp_id",
        "seq",
        "user_id",
        col("total").alias("points"),
        col("leader.user_id").alias("previous_leader"),
    )


def find_first_solvers(log: DataFrame) -> DataFrame:
    """Return the users with the lowest time taken per contest problem, including ties, and the total solver count."""
    problem_keys = ["comp_id", "problem_id"]
    passed_submissions = parse_passed_submissions(log, LEADERBOARD_RULE)
    solve_times = materialize(
        passed_submissions.groupBy(*problem_keys, "user_id").agg(
            F.min("time_taken").alias("time_taken")
        )
    )
    fastest_times = solve_times.groupBy(*problem_keys).agg(
        F.min("time_taken").alias("time_taken"), count("*").alias("solvers")
    )
    return skew_join(solve_times, fastest_times, [*problem_keys, "time_taken"]).select(
        *solve_times.columns, "solvers"
    )


def paginate_leaderboard(
    totals: DataFrame, users_per_page: int = USERS_PER_PAGE
) -> DataFrame:
    """Paginate each competition's leaderboard by user id, as JSON objects mapping users to points."""
    page = ceil(col("position") / users_per_page).cast("int")
    entries = sort_array(collect_list(struct("user_id", "points")))
    return (
        add_row_numbers(
            totals.select(*_CONTESTANT_KEY, "points"),
            ["comp_id"],
            ["user_id"],
            "position",
        )
        .groupBy("comp_id", page.alias("page"))
        .agg(
            count("*").cast("int").alias("user_count"),
            F.min("user_id").alias("first_user"),
            F.max("user_id").alias("last_user"),
            to_json(map_from_entries(entries)).alias("document"),
        )
    )


def export_leaderboard_pages(
    log: DataFrame, path: str, users_per_page: int = USERS_PER_PAGE
) -> DataFrame:
    """Write the pages as JSON Lines, overwriting any previous export, and return the written rows."""
    pages = paginate_leaderboard(build_leaderboard(log), users_per_page)
    with replacing(log.sparkSession, path) as staging_path:
        pages.write.json(staging_path)
    return log.sparkSession.read.schema(pages.schema).json(path)

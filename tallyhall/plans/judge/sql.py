"""The contest site's results in DuckDB SQL, written the plain way so that the tests can compare the jobs with them."""

from tallyhall.functions.sql import parse_integer_sql, parse_number_sql, strip, tokens

_SELECT_TOKENS = f"SELECT *, {tokens('line')} AS t"

LOG_LINES = f"{_SELECT_TOKENS} FROM judge_log"

MESSAGE_LINES = f"{_SELECT_TOKENS} FROM (SELECT *, try(decode(payload)) AS line FROM judge_messages)"

ROUTED_LINES = f"""
    SELECT unnest(CASE WHEN t[1] IN ('problem', 'competition', 'solution') THEN [t[1]]
                       ELSE ['problem', 'competition', 'solution'] END) AS topic, *
    FROM ({LOG_LINES}) WHERE len(t) > 0"""


def _before_marker_sql(marker: str, lines: str, lane: str = "topic") -> str:
    return f"""SELECT * FROM ({lines})
    QUALIFY coalesce(seq < min(seq) FILTER ({marker}) OVER (PARTITION BY {lane}), true)"""


def _rating_sql(total: str) -> str:
    return f"trunc(round(1200 + {total}, 6))::BIGINT"


def _build_ctes(lines: str) -> str:
    """The lines that each analysis accepts, as common table expressions."""
    return f"""
WITH RECURSIVE lines AS (
    SELECT *, t[1] AS kind, len(t) AS n, (t[1] = 'competition')::INT AS shift FROM ({lines})
), parsed AS (
    SELECT *, CASE WHEN shift = 1 THEN t[2] END AS comp_id, t[2 + shift] AS user_id, t[3 + shift] AS problem_id,
           t[4 + shift] AS category, t[5 + shift] AS difficulty, t[6 + shift] AS submission_id,
           t[7 + shift] AS status, t[8 + shift] AS language, {parse_number_sql("t[9 + shift]")} AS runtime,
           {parse_integer_sql("t[10]")} AS whole_runtime, {parse_integer_sql("t[11]")} AS time_taken, {parse_integer_sql("t[5]")} AS upvotes
    FROM lines
), submissions AS (
    SELECT * FROM parsed WHERE kind IN ('problem', 'competition') AND n >= 9 + shift
), practice AS (
    SELECT * FROM parsed WHERE kind = 'problem' AND n = 9
), solutions AS (
    SELECT * FROM parsed WHERE kind = 'solution' AND upvotes IS NOT NULL
), scored AS (
    SELECT *, trunc(
        CASE status WHEN 'Passed' THEN 100 WHEN 'TLE' THEN 20 ELSE 0 END
        * CASE difficulty WHEN 'Easy' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Hard' THEN 3 ELSE 0 END
        * greatest((1 + if(whole_runtime > 0, 10000 / whole_runtime, 0)) - 0.25::DOUBLE * time_taken, 1)
    )::BIGINT AS points
    FROM parsed WHERE kind = 'competition' AND whole_runtime IS NOT NULL AND time_taken IS NOT NULL
), rated AS (
    SELECT *, 32 * (
        CASE status WHEN 'Passed' THEN 1 WHEN 'TLE' THEN 0.2 WHEN 'Failed' THEN -0.3 ELSE 0 END::DOUBLE
        * CASE difficulty WHEN 'Easy' THEN 0.3 WHEN 'Medium' THEN 0.7 WHEN 'Hard' THEN 1 ELSE 0 END::DOUBLE
    ) + 10000 / runtime AS delta, delta::DECIMAL(38, 12) AS exact_delta
    FROM submissions WHERE runtime <> 0
), leaderboard AS (
    SELECT comp_id, user_id, count(*) AS submissions, sum(points)::BIGINT AS points FROM scored GROUP BY ALL
), ratings AS (
    SELECT user_id, {_rating_sql("sum(exact_delta)")} AS rating FROM rated GROUP BY ALL
), contributors AS (
    SELECT *, upvotes = max(upvotes) OVER () AS best_contributor
    FROM (SELECT user_id, count(*) AS solutions, sum(upvotes)::BIGINT AS upvotes FROM solutions GROUP BY ALL)
), languages AS (
    SELECT *, submissions = max(submissions) OVER () AS most_used
    FROM (SELECT language, count(*) AS submissions, count(*) FILTER (status = 'Passed') AS passed
          FROM practice GROUP BY ALL)
), categories AS (
    SELECT *, passed / submissions AS pass_rate, passed / submissions = min(passed / submissions) OVER () AS hardest
    FROM (SELECT category, count(*) AS submissions, count(*) FILTER (status = 'Passed') AS passed
          FROM practice GROUP BY ALL)
)"""


def problem_stats(messages: str, lane: str = "topic") -> str:
    """SQL for the most used languages and hardest categories on the problem topic of some messages."""
    return f"""{_build_ctes(_before_marker_sql("t = ['EOF']", f"FROM ({messages}) WHERE topic = 'problem'", lane))}
    SELECT measure, name, row_number() OVER (PARTITION BY measure ORDER BY name)::INT AS list_position,
           submissions, passed
    FROM (SELECT 'most_used_language' AS measure, language AS name, submissions, passed FROM languages WHERE most_used
          UNION ALL SELECT 'most_difficult_category', category, submissions, passed FROM categories WHERE hardest)"""


def leaderboard_sql(messages: str, lane: str = "topic") -> str:
    """SQL for the points on the competition topic of some messages."""
    return f"""{_build_ctes(_before_marker_sql("t = ['EOF']", f"FROM ({messages}) WHERE topic = 'competition'", lane))}
    SELECT comp_id, user_id, points FROM leaderboard"""


def user_stats(messages: str, lane: str = "topic") -> str:
    """SQL for the ratings and upvotes on the three topics of some messages."""
    on_topics = (
        f"FROM ({messages}) WHERE topic IN ('problem', 'competition', 'solution')"
    )
    return f"""{_build_ctes(_before_marker_sql("t[1] = 'EOF'", on_topics, lane))}
    SELECT user_id, rating, upvotes, coalesce(best_contributor, false) AS best_contributor
    FROM ratings FULL JOIN contributors USING (user_id)"""


def report_items_sql(messages: str, lane: str = "topic") -> str:
    """SQL for the items of all three reports, where messages with equal `lane` columns share an end marker."""
    users = user_stats(messages, lane)
    return f"""
    SELECT measure AS section, NULL::VARCHAR AS comp_id, name, submissions AS amount
    FROM ({problem_stats(messages, lane)})
    UNION ALL SELECT 'leaderboard', comp_id, user_id, points FROM ({leaderboard_sql(messages, lane)})
    UNION ALL SELECT 'best_contributor', NULL, user_id, upvotes FROM ({users}) WHERE best_contributor
    UNION ALL SELECT 'user_elo_rating', NULL, user_id, rating FROM ({users}) WHERE rating IS NOT NULL"""


LOG_CTES = _build_ctes(LOG_LINES)

JUDGE_LOG_TO_REPORTS_SQL = report_items_sql(ROUTED_LINES)

INGEST_PROBLEMS_SQL = f"""{LOG_CTES}
SELECT seq, logged_at, user_id, problem_id, category, difficulty, submission_id, status, language, runtime,
       (n - 9)::INT AS extra_tokens
FROM submissions WHERE kind = 'problem'
"""

INGEST_COMPETITIONS_SQL = f"""{LOG_CTES}
SELECT seq, logged_at, comp_id, user_id, problem_id, category, difficulty, submission_id, status, language,
       runtime, whole_runtime, time_taken
FROM submissions WHERE kind = 'competition'
"""

INGEST_SOLUTIONS_SQL = (
    f"{LOG_CTES} SELECT seq, logged_at, user_id, upvotes FROM solutions"
)

QUARANTINE_MALFORMED_SQL = f"""{LOG_CTES}, verdicts AS (
    SELECT seq, 'statistics' AS analysis,
           CASE WHEN n < 9 THEN 'too_few_tokens' WHEN n > 9 THEN 'too_many_tokens' END AS reason, line
    FROM parsed WHERE kind = 'problem'
    UNION ALL
    SELECT seq, 'leaderboard', CASE WHEN n < 11 THEN 'too_few_tokens' WHEN whole_runtime IS NULL THEN 'bad_runtime'
                                    WHEN time_taken IS NULL THEN 'bad_time_taken' END, line
    FROM parsed WHERE kind = 'competition'
    UNION ALL
    SELECT seq, 'rating', CASE WHEN n < 9 + shift THEN 'too_few_tokens' WHEN runtime IS NULL THEN 'bad_runtime'
                               WHEN runtime = 0 THEN 'zero_runtime' END, line
    FROM parsed WHERE kind IN ('problem', 'competition')
    UNION ALL
    SELECT seq, 'upvotes', CASE WHEN n < 5 THEN 'too_few_tokens' WHEN upvotes IS NULL THEN 'bad_upvotes' END, line
    FROM parsed WHERE kind = 'solution'
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
"""

CUT_AT_END_MARKER_SQL = f"""
SELECT topic, seq, {strip("line")} AS message FROM ({_before_marker_sql("t[1] = 'EOF'", MESSAGE_LINES)}) WHERE len(t) > 0
"""

LANGUAGE_USAGE_SQL = (
    f"{LOG_CTES} SELECT language, submissions, most_used FROM languages"
)

CATEGORY_PASS_RATE_SQL = f"{LOG_CTES} SELECT * FROM categories"

SUBMISSION_CUBE_SQL = f"""{LOG_CTES}
SELECT category, difficulty, language, count(*) AS submissions, count(*) FILTER (status = 'Passed') AS passed,
       count(DISTINCT user_id) AS user_count
FROM practice GROUP BY CUBE (category, difficulty, language) HAVING count(*) > 0
"""

PROBLEM_SOLVE_STATS_SQL = f"""{LOG_CTES}, attempts AS (
    SELECT *, row_number() OVER (PARTITION BY problem_id, user_id ORDER BY seq) AS attempt FROM practice
), efforts AS (
    SELECT problem_id, user_id, min(attempt) FILTER (status = 'Passed') AS needed FROM attempts GROUP BY ALL
)
SELECT problem_id, count(*) AS user_count, count(needed) AS solvers,
       count(*) FILTER (needed = 1) AS first_try_solvers, avg(needed) AS mean_attempts
FROM efforts GROUP BY ALL
"""

RUNTIME_PERCENTILE_SQL = f"""{LOG_CTES}
SELECT seq, problem_id, language, runtime, count(*) OVER (PARTITION BY problem_id, language) AS peers,
       (rank() OVER (PARTITION BY problem_id, language ORDER BY runtime DESC) - 1) / peers AS faster_than
FROM practice WHERE status = 'Passed' AND runtime > 0
"""

PRACTICE_RETENTION_SQL = f"""{LOG_CTES}, visits AS (
    SELECT DISTINCT user_id, date_trunc('week', make_timestamp(epoch_us(logged_at)))::DATE AS monday
    FROM practice WHERE logged_at IS NOT NULL
), cohorts AS (
    SELECT user_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM visits GROUP BY user_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_users, cohort_size,
       count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (user_id) GROUP BY cohort_week, weeks_later, cohort_size
"""

PRACTICE_STREAKS_SQL = f"""{LOG_CTES}, days AS (
    SELECT DISTINCT user_id, make_timestamp(epoch_us(logged_at))::DATE AS day FROM practice WHERE logged_at IS NOT NULL
), runs(user_id, start, length) AS (
    SELECT user_id, day, 1 FROM days
    UNION ALL
    SELECT user_id, start, length + 1 FROM runs JOIN days USING (user_id) WHERE day = start + length
)
SELECT user_id, count(DISTINCT start) AS active_days, max(length)::BIGINT AS longest_streak,
       first(start ORDER BY length DESC, start) AS streak_start
FROM runs GROUP BY ALL
"""

SUBMISSION_POINTS_SQL = f"{LOG_CTES} SELECT seq, comp_id, user_id, problem_id, submission_id, points FROM scored"

COMPETITION_STANDINGS_SQL = f"""{LOG_CTES}
SELECT *, rank() OVER (PARTITION BY comp_id ORDER BY points DESC) AS place,
       max(points) OVER (PARTITION BY comp_id) - points AS points_behind
FROM leaderboard
"""

BEST_ATTEMPT_LEADERBOARD_SQL = f"""{LOG_CTES}, per_problem AS (
    SELECT comp_id, user_id, problem_id, sum(points) AS points, max(points) AS best,
           bool_or(status = 'Passed') AS passed
    FROM scored GROUP BY ALL
)
SELECT comp_id, user_id, sum(points)::BIGINT AS points, sum(best)::BIGINT AS best_points,
       count(*) FILTER (passed) AS solved, rank() OVER (PARTITION BY comp_id ORDER BY sum(best) DESC) AS place
FROM per_problem GROUP BY comp_id, user_id
"""

FINAL_VERDICT_LEADERBOARD_SQL = f"""{LOG_CTES}, marked AS (
    SELECT *, seq = max(seq) OVER (PARTITION BY comp_id, user_id, submission_id) AS is_final FROM scored
)
SELECT comp_id, user_id, sum(points)::BIGINT AS points, (sum(points) FILTER (is_final))::BIGINT AS final_points,
       count(*) FILTER (NOT is_final) AS superseded_lines,
       rank() OVER (PARTITION BY comp_id ORDER BY final_points DESC) AS place
FROM marked GROUP BY comp_id, user_id
"""

CONTEST_LEAD_CHANGES_SQL = f"""{LOG_CTES}, totals AS (
    SELECT comp_id, seq, user_id, (sum(points) OVER (PARTITION BY comp_id, user_id ORDER BY seq))::BIGINT AS points
    FROM scored
), records AS (
    SELECT * FROM totals
    QUALIFY points > coalesce(
        max(points) OVER (PARTITION BY comp_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
)
SELECT *, lag(user_id) OVER (PARTITION BY comp_id ORDER BY seq) AS previous_leader
FROM records QUALIFY user_id IS DISTINCT FROM previous_leader
"""

CONTEST_FIRST_SOLVERS_SQL = f"""{LOG_CTES}
SELECT DISTINCT comp_id, problem_id, user_id, time_taken, count(DISTINCT user_id) OVER task AS solvers
FROM scored WHERE status = 'Passed'
WINDOW task AS (PARTITION BY comp_id, problem_id)
QUALIFY time_taken = min(time_taken) OVER task
"""

LEADERBOARD_DOCUMENTS_SQL = f"""{LOG_CTES}, paged AS (
    SELECT *, ((row_number() OVER (PARTITION BY comp_id ORDER BY user_id) + 999) // 1000)::INT AS page FROM leaderboard
)
SELECT comp_id, page, count(*)::INT AS user_count, min(user_id) AS first_user, max(user_id) AS last_user,
       to_json(map_from_entries(list((user_id, points) ORDER BY user_id)))::VARCHAR AS document
FROM paged GROUP BY ALL
"""

RATING_DELTA_SQL = f"{LOG_CTES} SELECT seq, kind, user_id, delta FROM rated"

USER_RATING_SQL = f"""{LOG_CTES}
SELECT *, rank() OVER (ORDER BY rating DESC) AS place, row_number() OVER (ORDER BY user_id) AS list_position
FROM ratings
"""

RATING_HISTORY_SQL = f"""{LOG_CTES}, history AS (
    SELECT seq, user_id, {_rating_sql("sum(exact_delta) OVER (PARTITION BY user_id ORDER BY seq)")} AS rating FROM rated
)
SELECT *, max(rating) OVER (PARTITION BY user_id ORDER BY seq) AS peak_rating FROM history
"""

RATING_AT_CONTEST_ENTRY_SQL = f"""{LOG_CTES}, entered AS (
    SELECT comp_id, user_id, min(seq) AS entry_seq FROM rated WHERE kind = 'competition' GROUP BY ALL
)
SELECT e.comp_id, e.user_id, entry_seq, count(r.seq) AS earlier_submissions,
       {_rating_sql("coalesce(sum(exact_delta), 0)")} AS rating_before
FROM entered e LEFT JOIN rated r ON r.user_id = e.user_id AND r.seq < entry_seq GROUP BY ALL
"""

USER_UPVOTES_SQL = f"{LOG_CTES} SELECT * FROM contributors"

USER_TOTALS_SQL = f"""{LOG_CTES}
SELECT user_id, {_rating_sql("sum(exact_delta)")} AS rating, sum(points)::BIGINT AS contest_points,
       sum(upvotes)::BIGINT AS upvotes, max(seq) AS last_seq
FROM (SELECT user_id, seq, exact_delta FROM rated
      UNION ALL BY NAME SELECT user_id, seq, points FROM scored
      UNION ALL BY NAME SELECT user_id, seq, upvotes FROM solutions)
GROUP BY ALL
"""

LATEST_VERDICTS_SQL = f"""{LOG_CTES}
SELECT kind, submission_id, arg_max(user_id, seq) AS user_id, arg_max(problem_id, seq) AS problem_id,
       arg_max(status, seq) AS status, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT status) > 1 AS rejudged
FROM submissions GROUP BY kind, submission_id
"""

# Each step refits one kind of effect from the other, so ten iterations are twenty steps.
SKILL_ADJUSTED_PASS_RATES_SQL = f"""{LOG_CTES}, outcomes AS (
    SELECT user_id, problem_id, (status = 'Passed')::INT AS y, avg(y) OVER () AS mean FROM practice
), links AS (
    SELECT 'problem' AS from_kind, problem_id AS from_id, 'user' AS to_kind, user_id AS to_id, y, mean FROM outcomes
    UNION ALL
    SELECT 'user', user_id, 'problem', problem_id, y, mean FROM outcomes
), effects(step, kind, id, submissions, effect) AS (
    SELECT DISTINCT 0, 'problem', problem_id, 0::BIGINT, 0::DOUBLE FROM outcomes
    UNION ALL
    SELECT step + 1, to_kind, to_id, count(*), sum(y - mean - effect) / (count(*) + 5)
    FROM effects JOIN links ON from_kind = kind AND from_id = id WHERE step < 20 GROUP BY step, to_kind, to_id
)
SELECT kind, id, submissions, (SELECT avg(y) FROM outcomes) + effect AS adjusted_rate FROM effects WHERE step >= 19
"""

OPPONENT_ADJUSTED_RATING_SQL = f"""{LOG_CTES}, games AS (
    SELECT own.user_id, other.user_id AS opponent, sign(own.points - other.points)::INT AS outcome
    FROM leaderboard own JOIN leaderboard other USING (comp_id) WHERE own.user_id <> other.user_id
), estimates(step, user_id, rating) AS (
    SELECT DISTINCT 0, user_id, 1200::DOUBLE FROM games
    UNION ALL
    SELECT step + 1, games.user_id, (1200 + sum(rating + 400 * outcome)) / (count(*) + 1)
    FROM estimates JOIN games ON opponent = estimates.user_id WHERE step < 10 GROUP BY step, games.user_id
)
SELECT user_id, count(*) AS games, count(*) FILTER (outcome = 1) AS wins,
       count(*) FILTER (outcome = -1) AS losses, rating
FROM games JOIN estimates USING (user_id) WHERE step = 10 GROUP BY ALL
"""

SIMILAR_SOLVERS_SQL = f"""{LOG_CTES}, solved AS (
    SELECT user_id, problem_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM practice WHERE status = 'Passed' GROUP BY user_id, problem_id QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_problems,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM solved a JOIN solved b USING (problem_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

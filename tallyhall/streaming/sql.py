"""DuckDB reference queries for tests, giving each streaming job's expected result over its full input."""

from tallyhall.functions.sql import strip_outer_chars, strip
from tallyhall.plans.judge import sql as judge
from tallyhall.plans.medals import sql as medals
from tallyhall.plans.social import sql as social

_EPOCH_HOUR = "(epoch_us(logged_at) // 3600000000)"
_SOCIAL_END_SEQ = "(SELECT min(seq) FROM lines WHERE kind = 'EOF')"

ROUTED_JUDGE_LOG_SQL = (
    f"SELECT topic, seq, {strip('line')} AS message FROM ({judge.ROUTED_LINES})"
)

# DuckDB writes JSON as UTF-8, so replace each non-ASCII character with its UTF-16 escape sequence.
_ASCII_JSON = r"""array_to_string([
    CASE WHEN unicode(c) < 128 THEN c
         WHEN unicode(c) < 65536 THEN printf('\u%04X', unicode(c))
         ELSE printf('\u%04X\u%04X', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024) END
    FOR c IN regexp_extract_all(to_json(fields)::VARCHAR, '[ -~]+|.')], '')"""

ROUTED_SOCIAL_LOG_SQL = f"""{social.LOG_TABLES}, reshaped AS (
    SELECT seq, kind, if(payload IS NULL, t, t[:4] || [payload]) AS parts,
           CASE kind WHEN 'comment' THEN array_pop_back(parts) || [{strip_outer_chars("parts[-1]")}]
                     WHEN 'EOF' THEN NULL ELSE parts END AS whole
    FROM lines WHERE coalesce(seq <= {_SOCIAL_END_SEQ}, true)
)
SELECT *, if(fields IS NULL, '"stop"', {_ASCII_JSON}) AS message
FROM (SELECT 'all' AS topic, seq, whole AS fields FROM reshaped
      UNION ALL SELECT 'comments', seq, whole[3:] FROM reshaped WHERE kind IN ('comment', 'EOF')
      UNION ALL SELECT 'likes', seq, whole[3:] FROM reshaped WHERE kind IN ('like', 'EOF'))
"""

PROBLEM_STATS_SQL = judge.problem_stats(judge.MESSAGE_LINES)

LEADERBOARD_SQL = judge.leaderboard_sql(judge.MESSAGE_LINES)

USER_STATS_SQL = judge.user_stats(judge.MESSAGE_LINES)

END_BARRIER_SQL = f"""
WITH marked AS (
    SELECT *, min(seq) FILTER (t[1] = 'EOF') OVER (PARTITION BY topic) AS end_seq FROM ({judge.MESSAGE_LINES})
)
SELECT topic, end_seq, count(*) FILTER (t[1] = 'EOF') AS markers,
       count(seq) FILTER (end_seq IS NULL OR seq < end_seq) AS before_end, count(*) FILTER (seq > end_seq) AS after_end,
       count(end_seq) OVER () = 3 AS complete
FROM (SELECT unnest(['problem', 'competition', 'solution']) AS topic) LEFT JOIN marked USING (topic)
GROUP BY topic, end_seq
"""

TOPIC_ARCHIVE_SQL = f"""
SELECT DISTINCT topic, seq, sent_at,
       CASE WHEN payload IS NULL THEN 'null_payload' WHEN line IS NULL THEN 'bad_utf8' ELSE 'ok' END AS state,
       line AS message
FROM ({judge.MESSAGE_LINES})
"""

HOURLY_VERDICTS_SQL = f"""{judge.LOG_CTES}
SELECT to_timestamp({_EPOCH_HOUR} * 3600) AS hour_start, kind, status, count(*) AS submissions
FROM submissions WHERE logged_at IS NOT NULL GROUP BY ALL
"""

PRACTICE_SESSIONS_SQL = f"""{judge.LOG_CTES}, gaps AS (
    SELECT *, epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER (PARTITION BY user_id ORDER BY logged_at) AS gap
    FROM practice WHERE logged_at IS NOT NULL
), sittings AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY logged_at) AS sitting FROM gaps
)
SELECT user_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS submissions,
       count(*) FILTER (status = 'Passed') AS passed
FROM sittings GROUP BY user_id, sitting
"""

FIRST_SOLVES_SQL = f"""{judge.LOG_CTES}
SELECT user_id, problem_id, seq, logged_at, language FROM practice WHERE status = 'Passed'
QUALIFY seq = min(seq) OVER (PARTITION BY user_id, problem_id)
"""

OWNER_ACTIVITY_SQL = f"""{social.LOG_TABLES}
SELECT owner, {social.ACTIVITY_COUNTS} FROM actions WHERE coalesce(seq < {_SOCIAL_END_SEQ}, true) GROUP BY ALL
"""

TRENDING_POSTS_SQL = f"""{social.LOG_TABLES}, counts AS (
    SELECT to_timestamp(first_hour * 3600) AS window_start, owner, post_id, count(*) AS event_count
    FROM (SELECT owner, post_id, unnest(generate_series({_EPOCH_HOUR} - 5, {_EPOCH_HOUR})) AS first_hour FROM actions)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY event_count DESC, owner, post_id)::INT AS place,
       owner, post_id, event_count
FROM counts QUALIFY place <= 10
"""

MEDAL_STANDINGS_SQL = f"{medals.MEDAL_CTES} SELECT sport, country, {medals.TALLY_AGGREGATES} FROM awards GROUP BY ALL"

SHARE_TO_LIKE_SQL = f"""{social.LOG_TABLES}
SELECT DISTINCT m.seq AS share_seq, a.seq AS like_seq, owner, post_id, m.actor AS sender, recipient
FROM mentions m JOIN actions a USING (owner, post_id)
WHERE kind = 'like' AND a.actor = recipient AND epoch_us(a.logged_at) - epoch_us(m.logged_at) BETWEEN 0 AND 3600000000
"""

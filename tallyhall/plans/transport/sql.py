"""The transport results in DuckDB SQL, written the plain way so that the tests can compare the jobs with them."""

from tallyhall.functions.sql import strip
from tallyhall.plans.judge.sql import MESSAGE_LINES

LOG_LATENESS_SQL = """
WITH timed AS (
    SELECT 'judge_log' AS log_name, seq, epoch_us(logged_at) AS micros FROM judge_log
    UNION ALL
    SELECT 'social_log', seq, epoch_us(logged_at) FROM social_log
), delays AS (
    SELECT log_name, micros, max(micros) OVER (PARTITION BY log_name ORDER BY seq) - micros AS late_micros
    FROM timed WHERE micros IS NOT NULL
)
SELECT log_name, make_timestamp(micros)::DATE AS log_date, count(*) AS line_count,
       count(*) FILTER (late_micros > 600000000) AS late_count, max(late_micros) AS max_late_micros
FROM delays GROUP BY ALL
"""

TOPIC_DELIVERY_AUDIT_SQL = f"""
SELECT topic, count(DISTINCT seq) AS messages, count(*) - count(DISTINCT seq) AS redeliveries,
       count(DISTINCT seq) FILTER (payload IS NULL) AS null_payload,
       count(DISTINCT seq) FILTER (payload IS NOT NULL AND line IS NULL) AS bad_utf8,
       count(DISTINCT seq) FILTER (t[1] IN ('problem', 'competition', 'solution') AND t[1] <> topic) AS misrouted
FROM ({MESSAGE_LINES}) GROUP BY ALL
"""

NUMBERED_LOG_LINES_SQL = rf"""
WITH pieces AS (
    SELECT seq, unnest(parts) AS piece, generate_subscripts(parts, 1) AS position
    FROM (SELECT seq, regexp_extract_all(line || chr(10), '[^\r\n]*(\r\n|\r|\n)') AS parts FROM judge_log)
)
SELECT row_number() OVER (ORDER BY seq, position) AS line_number, {strip("piece")} AS line
FROM pieces QUALIFY line <> ''
"""

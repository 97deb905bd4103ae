"""The social results in DuckDB SQL, written the plain way so that the tests can compare the jobs with them."""

from tallyhall.functions.sql import WHITE_SPACE, strip_outer_chars, strip, tokens

LOG_TABLES = f"""
WITH RECURSIVE lines AS (
    SELECT seq, logged_at, {tokens("line")} AS t, t[1] AS kind, t[2] AS actor, t[3] AS owner, t[4] AS post_id,
           CASE WHEN len(t) > 4
                THEN regexp_replace({strip("line")}, '^([^{WHITE_SPACE}]+[{WHITE_SPACE}]+){{4}}', '') END AS payload,
           CASE WHEN kind = 'share' THEN t[5:] ELSE [] END AS listed
    FROM social_log WHERE len(t) > 0
), actions AS (
    SELECT * FROM lines WHERE kind IN ('like', 'comment', 'share') AND post_id IS NOT NULL
), mentions AS (
    SELECT seq, logged_at, owner, post_id, actor, unnest(listed) AS recipient FROM actions
), links AS (
    SELECT actor, owner, count(*) AS weight FROM actions WHERE actor <> owner GROUP BY ALL
)"""

ACTIVITY_COUNTS = """count(*) FILTER (kind = 'like') AS likes, count(*) FILTER (kind = 'comment') AS comments,
       count(*) FILTER (kind = 'share') AS shares, sum(len(listed))::BIGINT AS recipients"""

INGEST_SOCIAL_SQL = f"""{LOG_TABLES}
SELECT seq, logged_at, kind, actor, owner, post_id, payload FROM lines WHERE kind <> 'EOF'
"""

POST_ENGAGEMENT_SQL = f"""{LOG_TABLES}
SELECT owner, post_id, {ACTIVITY_COUNTS}, count(DISTINCT actor) AS actors FROM actions GROUP BY ALL
"""

TOP_FANS_PER_OWNER_SQL = f"""{LOG_TABLES}
SELECT owner, row_number() OVER (PARTITION BY owner ORDER BY weight DESC, actor)::INT AS place, actor,
       weight AS event_count
FROM links QUALIFY place <= 5
"""

LATEST_COMMENTS_SQL = f"""{LOG_TABLES}
SELECT owner, post_id, count(*) AS comments, list(actor ORDER BY seq DESC)[:5] AS actors,
       list({strip_outer_chars("payload")} ORDER BY seq DESC)[:5] AS texts
FROM actions WHERE kind = 'comment' AND payload IS NOT NULL GROUP BY ALL
"""

SHARE_EDGES_SQL = f"""{LOG_TABLES}
SELECT actor AS sender, recipient, count(*) AS mentions, count(DISTINCT seq) AS shares,
       count(DISTINCT (owner, post_id)) AS posts
FROM mentions GROUP BY ALL
"""

MUTUAL_ACCOUNTS_SQL = f"""{LOG_TABLES}, mutual AS (
    SELECT there.actor AS account_a, there.owner AS account_b, there.weight AS a_to_b, back.weight AS b_to_a
    FROM links there JOIN links back ON back.actor = there.owner AND back.owner = there.actor
)
SELECT *, (SELECT count(*) FROM mutual x JOIN mutual y USING (account_b)
           WHERE x.account_a = m.account_a AND y.account_a = m.account_b) AS common_mutuals
FROM mutual m WHERE account_a < account_b
"""

ACCOUNT_INFLUENCE_SQL = f"""{LOG_TABLES}, accounts AS (
    SELECT account, account NOT IN (SELECT actor FROM links) AS is_dead_end, count(*) OVER () AS n
    FROM (SELECT actor AS account FROM links UNION SELECT owner FROM links)
), shares AS (
    SELECT actor, owner, weight / sum(weight) OVER (PARTITION BY actor) AS share FROM links
), ranks(step, account, is_dead_end, influence) AS (
    SELECT 0, account, is_dead_end, 1 / n FROM accounts
    UNION ALL
    SELECT step + 1, account, is_dead_end, 0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(inflow, 0) + stranded / n)
    FROM (SELECT step, sum(if(is_dead_end, influence, 0)) AS stranded FROM ranks WHERE step < 10 GROUP BY step)
    JOIN accounts ON true
    LEFT JOIN (SELECT owner AS account, sum(influence * share) AS inflow
               FROM ranks JOIN shares ON actor = account GROUP BY owner) USING (account)
)
SELECT account, influence FROM ranks WHERE step = 10
"""

SHARE_COMPONENTS_SQL = f"""{LOG_TABLES}, ties AS (
    SELECT actor AS account, recipient AS neighbour FROM mentions UNION SELECT recipient, actor FROM mentions
), reaches(origin, account) AS (
    SELECT account, account FROM ties GROUP BY account HAVING account <= min(neighbour)
    UNION
    SELECT origin, neighbour FROM reaches JOIN ties USING (account) WHERE origin < neighbour
)
SELECT account, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reaches GROUP BY account
"""

SHARE_CASCADE_DEPTH_SQL = f"""{LOG_TABLES}, starters AS (
    SELECT owner, post_id, actor AS account FROM mentions WHERE actor = owner
    UNION (SELECT owner, post_id, actor FROM mentions EXCEPT SELECT owner, post_id, recipient FROM mentions)
    UNION SELECT owner, post_id, arg_min(actor, seq) FROM mentions GROUP BY ALL
), steps AS (
    SELECT DISTINCT owner, post_id, actor AS account, recipient,
           count(DISTINCT actor) OVER (PARTITION BY owner, post_id) AS longest
    FROM mentions
), walks(owner, post_id, account, length) AS (
    SELECT *, 0 FROM starters
    UNION
    SELECT owner, post_id, recipient, length + 1 FROM walks JOIN steps USING (owner, post_id, account)
    WHERE length < longest
)
SELECT owner, post_id, count(*) FILTER (distance = 0) AS starters, count(*) FILTER (distance > 0) AS reached,
       max(distance) AS max_depth
FROM (SELECT owner, post_id, account, min(length) AS distance FROM walks GROUP BY ALL) GROUP BY ALL
"""

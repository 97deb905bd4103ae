"""The medal results in DuckDB SQL, written the plain way so that the tests can compare the jobs with them.

DuckDB uppercases one character at a time, so these agree with the jobs on all text but the few letters,
such as ß, whose uppercase is longer.
"""

from tallyhall.functions.sql import strip

_ENTRY_COLUMNS = """upper(id) AS id, upper(name) AS name, dob, height_m, weight_kg, upper(sport) AS sport,
           upper(country) AS country, num_followers, num_articles, personal_best, upper(event) AS event,
           upper(coach_id) AS coach_id"""

TALLY_AGGREGATES = """sum(points)::BIGINT AS total_points, count(*) FILTER (medal = 'GOLD') AS gold_count,
           count(*) FILTER (medal = 'SILVER') AS silver_count, count(*) FILTER (medal = 'BRONZE') AS bronze_count"""

_RANKING_ORDER = "total_points DESC NULLS LAST, gold_count DESC, silver_count DESC, bronze_count DESC"

MEDAL_CTES = f"""
WITH entries AS (
    SELECT {_ENTRY_COLUMNS}, year
    FROM (SELECT *, 2012 AS year FROM athletes_2012
          UNION ALL SELECT *, 2016 FROM athletes_2016
          UNION ALL SELECT *, 2020 FROM athletes_2020)
), weights(year, medal, points) AS (
    VALUES (2012, 'GOLD', 20), (2012, 'SILVER', 15), (2012, 'BRONZE', 10),
           (2016, 'GOLD', 12), (2016, 'SILVER', 8), (2016, 'BRONZE', 6),
           (2020, 'GOLD', 15), (2020, 'SILVER', 12), (2020, 'BRONZE', 7)
), scored AS (
    SELECT * FROM (SELECT upper(id) AS id, upper(sport) AS sport, upper(event) AS event, year,
                          upper(country) AS host_country, upper(medal) AS medal FROM medals)
    LEFT JOIN weights USING (year, medal)
), listings AS (
    SELECT upper(id) AS coach_id, upper(sport) AS sport, upper(name) AS coach_name, upper(country) AS coach_country
    FROM coaches
), awards AS (
    SELECT id, sport, event, year, name, country, coach_id, medal, points
    FROM scored JOIN entries USING (id, sport, event, year)
), credits AS (
    SELECT * FROM awards JOIN listings USING (coach_id, sport)
), athlete_tally AS (
    SELECT sport, id, name, {TALLY_AGGREGATES} FROM awards GROUP BY ALL
), coach_tally AS (
    SELECT country, coach_id, coach_name AS name, {TALLY_AGGREGATES} FROM credits GROUP BY ALL
), athlete_ranks AS (
    SELECT sport, row_number() OVER (PARTITION BY sport ORDER BY {_RANKING_ORDER}, name NULLS FIRST, id)::INT AS place,
           * EXCLUDE (sport)
    FROM athlete_tally
), coach_ranks AS (
    SELECT country,
           row_number() OVER (PARTITION BY country ORDER BY {_RANKING_ORDER}, name NULLS FIRST, coach_id)::INT AS place,
           * EXCLUDE (country)
    FROM coach_tally
), top_coaches AS (
    SELECT * FROM coach_ranks WHERE country IN ('CHINA', 'INDIA', 'USA') AND place <= 5
)"""

ATHLETE_ENTRIES_SQL = f"""{MEDAL_CTES}
SELECT * REPLACE (nullif(id, '') AS id, nullif(name, '') AS name, nullif(sport, '') AS sport,
                  nullif(country, '') AS country, nullif(event, '') AS event, nullif(coach_id, '') AS coach_id)
FROM entries
"""

MEDAL_POINTS_SQL = (
    f"{MEDAL_CTES} SELECT *, coalesce(points, 0) AS points_or_zero FROM scored"
)

MEDAL_AWARDS_SQL = f"{MEDAL_CTES} SELECT * FROM awards"

COACH_CREDITS_SQL = f"""{MEDAL_CTES}
SELECT coach_id, coach_name, id AS athlete_id, country, sport, event, year, medal, points FROM credits
"""

RANK_ATHLETES_SQL = f"{MEDAL_CTES} SELECT * FROM athlete_ranks"

RANK_COACHES_SQL = f"{MEDAL_CTES} SELECT * FROM coach_ranks"

TOP_ATHLETE_PER_SPORT_SQL = (
    f"{MEDAL_CTES} SELECT * EXCLUDE (place) FROM athlete_ranks WHERE place = 1"
)

TOP_COACHES_PER_COUNTRY_SQL = f"{MEDAL_CTES} SELECT * FROM top_coaches"

MEDAL_REPORT_SQL = f"""{MEDAL_CTES}
SELECT concat('(["', (SELECT string_agg(coalesce(name, ''), '", "' ORDER BY sport) FROM athlete_ranks WHERE place = 1),
              '"], ["', (SELECT string_agg(coalesce(name, ''), '", "' ORDER BY country, place) FROM top_coaches),
              '"])') AS report
"""

COUNTRY_MEDAL_TABLE_SQL = f"""{MEDAL_CTES}, totals AS (
    SELECT coalesce(year::VARCHAR, 'ALL') AS games, country, {TALLY_AGGREGATES}
    FROM awards WHERE country IS NOT NULL GROUP BY GROUPING SETS ((country, year), (country))
)
SELECT *, rank() OVER (PARTITION BY games ORDER BY {_RANKING_ORDER})::INT AS place FROM totals
"""

INTERNATIONAL_COACHES_SQL = f"""{MEDAL_CTES}
SELECT coach_id, coach_country,
       coalesce(sum(points) FILTER (country = coach_country), 0)::BIGINT AS home_points,
       coalesce(sum(points) FILTER (country <> coach_country), 0)::BIGINT AS foreign_points,
       list_sort(list(DISTINCT country) FILTER (country <> coach_country)) AS foreign_countries
FROM credits GROUP BY ALL HAVING bool_or(country <> coach_country)
"""

MEDAL_INPUT_CHECKS_SQL = f"""{MEDAL_CTES}, inputs AS (
    SELECT 'athletes_' || year AS table_name, [id, sport, event] AS key_parts, to_json(entries)::VARCHAR AS whole
    FROM entries
    UNION ALL
    SELECT 'medals', [id, sport, event, year::VARCHAR], to_json(scored)::VARCHAR FROM scored
    UNION ALL
    SELECT 'coaches', [upper(id), upper(sport)], upper(to_json(coaches)) FROM coaches
), marked AS (
    SELECT *, list_count(key_parts) < len(key_parts) AS has_null,
           list_bool_or([part <> {strip("part")} FOR part IN key_parts]) AS is_padded,
           count(*) OVER (PARTITION BY table_name, key_parts) AS key_rows
    FROM inputs
)
SELECT table_name, count(whole) AS total_rows, count(*) FILTER (has_null) AS null_key_rows,
       count(*) FILTER (is_padded) AS padded_key_rows,
       count(DISTINCT key_parts) FILTER (key_rows > 1 AND NOT has_null) AS repeated_keys,
       count(whole) - count(DISTINCT whole) AS surplus_rows
FROM (SELECT unnest(['athletes_2012', 'athletes_2016', 'athletes_2020', 'medals', 'coaches']) AS table_name)
LEFT JOIN marked USING (table_name) GROUP BY ALL
"""

UNCREDITED_MEDALS_SQL = f"""{MEDAL_CTES}
SELECT id, sport, event, year, medal,
       CASE WHEN NOT EXISTS (FROM awards a WHERE a.id = m.id AND a.sport = m.sport AND a.event = m.event
                                                 AND a.year = m.year) THEN 'no_entry'
            WHEN NOT EXISTS (FROM awards a JOIN listings USING (coach_id)
                             WHERE a.id = m.id AND a.sport = m.sport AND a.event = m.event
                                   AND a.year = m.year) THEN 'no_coach'
            ELSE 'other_sport' END AS reason
FROM scored m ANTI JOIN credits USING (id, sport, event, year)
"""

MEDAL_KEY_REPAIRS_SQL = f"""{MEDAL_CTES}, lost AS (
    SELECT id, sport, event, year, count(*) AS medals, coalesce(sum(points), 0)::BIGINT AS points
    FROM scored ANTI JOIN entries USING (id, sport, event, year) GROUP BY ALL
)
SELECT m.*, if({strip("m.sport")} = {strip("e.sport")}, 'padding', 'sport') AS flaw,
       e.id AS entry_id, e.sport AS entry_sport, e.event AS entry_event
FROM lost m JOIN (SELECT DISTINCT id, sport, event, year FROM entries WHERE sport IS NOT NULL) e
  ON m.year = e.year AND {strip("m.id")} = {strip("e.id")} AND {strip("m.event")} = {strip("e.event")}
QUALIFY count(*) OVER (PARTITION BY m.id, m.sport, m.event, m.year) = 1
"""

IRREGULAR_PODIUMS_SQL = f"""{MEDAL_CTES}, podiums AS (
    SELECT year, sport, event, {TALLY_AGGREGATES},
           count(*) - gold_count - silver_count - bronze_count AS other_count, count(DISTINCT id) AS athletes
    FROM scored WHERE year IS NOT NULL AND sport IS NOT NULL AND event IS NOT NULL GROUP BY year, sport, event
)
SELECT * EXCLUDE (total_points) FROM podiums
WHERE [gold_count, silver_count, bronze_count, other_count, athletes] <> [1, 1, 1, 0, 3]
"""

ATHLETE_MASTER_SQL = f"""{MEDAL_CTES}
SELECT id, name, country, sport, coach_id, min(year) OVER (PARTITION BY id) AS first_year, year AS last_year
FROM entries WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY year DESC, name NULLS LAST, country NULLS LAST,
                                                    sport NULLS LAST, coach_id NULLS LAST) = 1
"""

ATHLETE_EDITION_PROGRESS_SQL = f"""{MEDAL_CTES}, appearances AS (
    SELECT id, sport, year, list_sort(list_distinct(list(coach_id))) AS staff
    FROM entries WHERE id IS NOT NULL AND sport IS NOT NULL GROUP BY ALL
), yearly AS (
    SELECT id, sport, year, staff, coalesce(sum(points), 0)::BIGINT AS points
    FROM appearances LEFT JOIN awards USING (id, sport, year) GROUP BY ALL
)
SELECT id, sport, year, points, lag(year) OVER career AS previous_year,
       points - lag(points) OVER career AS points_change, staff <> lag(staff) OVER career AS coach_changed
FROM yearly WINDOW career AS (PARTITION BY id, sport ORDER BY year)
"""

SPORT_PROFILE_SQL = f"""{MEDAL_CTES}, winners AS (
    SELECT DISTINCT id, sport, event, year, true AS won FROM scored WHERE medal IN ('GOLD', 'SILVER', 'BRONZE')
)
SELECT sport, won IS NOT NULL AS medalled, count(*) AS entries,
       avg(height_m) FILTER (height_m > 0 AND isfinite(height_m)) AS mean_height_m,
       avg(weight_kg) FILTER (weight_kg > 0) AS mean_weight_kg,
       median(num_followers::DOUBLE) FILTER (num_followers >= 0) AS median_followers
FROM entries LEFT JOIN winners USING (id, sport, event, year) WHERE sport IS NOT NULL GROUP BY ALL
"""

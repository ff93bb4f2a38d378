"""Reference SQL (DuckDB dialect) for what the match jobs compute.

Each constant states, over the landed tables registered as views under their
own names, the rows a job must return.  The tests run these in DuckDB and
compare them with the Spark jobs; they are specifications, not code paths.
"""

# Current version of every match, and the valid ones with trimmed team names.
CURRENT_VALID_CTE = """
cur AS (
  SELECT * FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY feed_ts DESC) = 1
),
vm AS (
  SELECT * REPLACE (trim(HomeTeam, ' ') AS HomeTeam, trim(AwayTeam, ' ') AS AwayTeam)
  FROM cur
  WHERE regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
    AND trim(HomeTeam, ' ') <> trim(AwayTeam, ' ')
)"""

APPEARANCES_CTE = CURRENT_VALID_CTE + """,
app AS (
  SELECT match_id, Date, 'home' AS side, HomeTeam AS team, FTHG AS goals, HST AS shots_on FROM vm
  UNION ALL
  SELECT match_id, Date, 'away' AS side, AwayTeam AS team, FTAG AS goals, AST AS shots_on FROM vm
)"""

FORM_CTE = APPEARANCES_CTE + """,
form AS (
  SELECT match_id, side, Date, team,
         CAST(COALESCE(SUM(goals) OVER w, 0) AS DOUBLE) AS last5goals,
         CAST(COALESCE(SUM(shots_on) OVER w, 0) AS DOUBLE) AS last5shots_on
  FROM app
  WINDOW w AS (PARTITION BY team ORDER BY Date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)"""

WIDE_CTE = FORM_CTE + """,
wide AS (
  SELECT m.*,
         CAST(CASE WHEN m.FTHG + m.FTAG > 2.5 THEN 1 ELSE 0 END AS BIGINT) AS label,
         h.last5goals AS homeLast5goals, a.last5goals AS awayLast5goals,
         h.last5shots_on AS homeLast5shots_on, a.last5shots_on AS awayLast5shots_on
  FROM vm m
  JOIN form h ON h.match_id = m.match_id AND h.side = 'home'
  JOIN form a ON a.match_id = m.match_id AND a.side = 'away'
)"""

FEATURES_CTE = WIDE_CTE + """,
features AS (
  SELECT match_id, Div, Season, Time, HomeTeam, AwayTeam, Attendance, feed_ts, label,
         homeLast5goals, awayLast5goals, homeLast5shots_on, awayLast5shots_on
  FROM wide WHERE Date >= '2017-09-23'
)"""

MATCH_FEATURES_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"

TEAM_FORM_SQL = "WITH " + FORM_CTE + "\nSELECT * FROM form"

TEAM_APPEARANCES_SQL = "WITH " + APPEARANCES_CTE + "\nSELECT match_id, side, Date, team, goals, shots_on FROM app"

MERGE_MATCH_FEATURES_SQL = "WITH " + WIDE_CTE + "\nSELECT * FROM wide"

CURRENT_MATCH_RESULTS_SQL = "WITH " + CURRENT_VALID_CTE + "\nSELECT * FROM cur"

LABEL_MATCHES_SQL = "WITH " + CURRENT_VALID_CTE + """
SELECT match_id, FTHG + FTAG AS total_score,
       CAST(CASE WHEN FTHG + FTAG > 2.5 THEN 1 ELSE 0 END AS BIGINT) AS label
FROM cur"""

JOIN_TEAM_FORM_SQL = "WITH " + FORM_CTE + """
SELECT match_id, Date, team,
       CASE WHEN side = 'home' THEN last5goals ELSE 0.0 END AS homeLast5goals,
       CASE WHEN side = 'away' THEN last5goals ELSE 0.0 END AS awayLast5goals,
       CASE WHEN side = 'home' THEN last5shots_on ELSE 0.0 END AS homeLast5shots_on,
       CASE WHEN side = 'away' THEN last5shots_on ELSE 0.0 END AS awayLast5shots_on
FROM form"""

HOME_AWAY_FORM_SQL = "WITH " + APPEARANCES_CTE + """,
earlier AS (
  SELECT a.match_id, a.side, a.Date, a.team, e.side AS ground, e.goals, e.shots_on,
         row_number() OVER (PARTITION BY a.match_id, a.side, e.side ORDER BY e.Date DESC, e.match_id DESC) AS back
  FROM app a LEFT JOIN app e ON e.team = a.team AND (e.Date, e.match_id) < (a.Date, a.match_id)
)
SELECT match_id, side, Date, team,
       CAST(COALESCE(SUM(goals) FILTER (ground = 'home'), 0) AS DOUBLE) AS last5home_goals,
       CAST(COALESCE(SUM(shots_on) FILTER (ground = 'home'), 0) AS DOUBLE) AS last5home_shots_on,
       CAST(COALESCE(SUM(goals) FILTER (ground = 'away'), 0) AS DOUBLE) AS last5away_goals,
       CAST(COALESCE(SUM(shots_on) FILTER (ground = 'away'), 0) AS DOUBLE) AS last5away_shots_on
FROM earlier WHERE back <= 5
GROUP BY ALL"""

HEAD_TO_HEAD_FORM_SQL = "WITH " + CURRENT_VALID_CTE + """,
earlier AS (
  SELECT m.match_id, m.Date, m.HomeTeam, m.AwayTeam, e.match_id AS met, e.HomeTeam = m.HomeTeam AS same, e.FTHG, e.FTAG,
         row_number() OVER (PARTITION BY m.match_id ORDER BY e.Date DESC, e.match_id DESC) AS back
  FROM vm m LEFT JOIN vm e ON least(e.HomeTeam, e.AwayTeam) = least(m.HomeTeam, m.AwayTeam)
    AND greatest(e.HomeTeam, e.AwayTeam) = greatest(m.HomeTeam, m.AwayTeam) AND (e.Date, e.match_id) < (m.Date, m.match_id)
)
SELECT match_id, Date, HomeTeam, AwayTeam, count(met) AS meetings,
       CAST(COALESCE(SUM(CASE WHEN same THEN FTHG ELSE FTAG END), 0) AS DOUBLE) AS home_goals,
       CAST(COALESCE(SUM(CASE WHEN same THEN FTAG ELSE FTHG END), 0) AS DOUBLE) AS away_goals,
       CAST(AVG(CASE WHEN FTHG + FTAG > 2.5 THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS over_rate
FROM earlier WHERE back <= 5
GROUP BY ALL"""

ROLLING_SUM_SQL = "WITH " + APPEARANCES_CTE + """
SELECT match_id, side, team,
       CAST(SUM(goals) OVER w AS DOUBLE) AS rolling_goals,
       CAST(SUM(shots_on) OVER w AS DOUBLE) AS rolling_shots_on
FROM app
WINDOW w AS (PARTITION BY team ORDER BY Date, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

LAG_ONE_MATCH_SQL = "WITH " + APPEARANCES_CTE + """
SELECT match_id, side, team,
       lag(match_id) OVER w AS prev_match_id,
       lag(goals) OVER w AS prev_goals,
       lag(shots_on) OVER w AS prev_shots_on
FROM app
WINDOW w AS (PARTITION BY team ORDER BY Date, match_id)"""

MATCH_INDEX_SQL = "WITH " + CURRENT_VALID_CTE + """
SELECT match_id, CAST(row_number() OVER (ORDER BY Date, match_id) - 1 AS BIGINT) AS idx FROM vm"""

SORT_BY_DATE_SQL = "WITH " + CURRENT_VALID_CTE + """
SELECT match_id, Date, HomeTeam, AwayTeam FROM vm ORDER BY Date, match_id"""

FIRST_MATCHES_SQL = SORT_BY_DATE_SQL + "\nLIMIT 20"

TEAM_KEY_SQL = "WITH " + CURRENT_VALID_CTE + """
SELECT team, replace(team, ' ', '_') || '_sql' AS team_key
FROM (SELECT HomeTeam AS team FROM vm UNION SELECT AwayTeam FROM vm)"""

DISTINCT_HOME_TEAMS_SQL = "WITH " + CURRENT_VALID_CTE + """
SELECT DISTINCT Season, HomeTeam FROM vm"""

TEAM_UNIVERSE_SQL = "WITH " + CURRENT_VALID_CTE + """
SELECT DISTINCT HomeTeam AS team FROM vm"""

OVER_RATE_BY_LEAGUE_SEASON_SQL = "WITH " + CURRENT_VALID_CTE + """
SELECT Div, Season, count(*) AS matches,
       count(*) FILTER (WHERE FTHG + FTAG > 2.5) AS overs,
       count(*) FILTER (WHERE FTHG + FTAG > 2.5) / count(*) AS over_rate,
       avg(FTHG + FTAG) AS mean_goals
FROM vm WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL GROUP BY Div, Season"""

SIDES_CTE = CURRENT_VALID_CTE + """,
sides AS (
  SELECT Div, Season, HomeTeam AS team, FTHG AS gf, FTAG AS ga FROM vm
  WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL
  UNION ALL
  SELECT Div, Season, AwayTeam, FTAG, FTHG FROM vm
  WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL
)"""

TEAM_OVER_RATE_SQL = "WITH " + SIDES_CTE + """
SELECT team, count(*) AS matches, count(*) FILTER (WHERE gf + ga > 2.5) AS overs,
       count(*) FILTER (WHERE gf + ga > 2.5) / count(*) AS over_rate
FROM sides GROUP BY team"""

SEASON_STANDINGS_SQL = "WITH " + SIDES_CTE + """,
t AS (
  SELECT Div, Season, team, count(*) AS played,
         count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
         count(*) FILTER (WHERE gf < ga) AS lost,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM sides GROUP BY Div, Season, team
)
SELECT *, won * 3 + drawn AS points,
       CAST(row_number() OVER (PARTITION BY Div, Season
            ORDER BY won * 3 + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team)
            AS INTEGER) AS position
FROM t"""

LATE_RESULTS_REPORT_SQL = "WITH " + CURRENT_VALID_CTE + """,
firsts AS (SELECT match_id, min(feed_ts) AS first_ts FROM match_results GROUP BY match_id),
d AS (
  SELECT vm.Div, vm.Season,
         (epoch_us(f.first_ts) - epoch_us(CAST(CAST(vm.Date AS DATE) AS TIMESTAMP))) / 86400e6 AS delay
  FROM vm JOIN firsts f USING (match_id)
)
SELECT Div, Season, count(*) AS matches, count(*) FILTER (WHERE delay > 3) AS late_matches,
       max(delay) AS max_delay_days
FROM d GROUP BY Div, Season"""

MATCH_FEED_CORRECTIONS_SQL = """
WITH v AS (
  SELECT DISTINCT ON (match_id, feed_ts) match_id, feed_ts, FTHG, FTAG FROM match_results
), a AS (
  SELECT match_id, count(*) AS versions, min(feed_ts) AS first_feed_ts, max(feed_ts) AS last_feed_ts,
         arg_min(FTHG, feed_ts) AS first_FTHG, arg_min(FTAG, feed_ts) AS first_FTAG,
         arg_max(FTHG, feed_ts) AS last_FTHG, arg_max(FTAG, feed_ts) AS last_FTAG
  FROM v GROUP BY match_id HAVING count(*) >= 2
)
SELECT *, (first_FTHG IS DISTINCT FROM last_FTHG) OR (first_FTAG IS DISTINCT FROM last_FTAG) AS score_changed
FROM a"""

VALIDATE_MATCH_RESULTS_SQL = "WITH " + CURRENT_VALID_CTE + """,
p AS (
  SELECT match_id, unnest([
    CASE WHEN NOT coalesce(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END,
    CASE WHEN regexp_matches(HomeTeam, '^\\s|\\s$') OR regexp_matches(AwayTeam, '^\\s|\\s$')
         THEN 'team_spaces' END,
    CASE WHEN trim(HomeTeam, ' ') = trim(AwayTeam, ' ') THEN 'same_teams' END,
    CASE WHEN FTHG IS NULL OR FTAG IS NULL THEN 'missing_score' END,
    CASE WHEN least(FTHG, FTAG, HTHG, HTAG, HS, "AS", HST, AST, HF, AF, HC, AC, HY, AY, HR, AR) < 0
         THEN 'negative' END,
    CASE WHEN FTR IS NOT NULL AND FTHG IS NOT NULL AND FTAG IS NOT NULL AND FTR <>
         CASE WHEN FTHG > FTAG THEN 'H' WHEN FTHG < FTAG THEN 'A' ELSE 'D' END THEN 'result_mismatch' END,
    CASE WHEN HTHG > FTHG OR HTAG > FTAG THEN 'half_exceeds_full' END,
    CASE WHEN HST > HS OR AST > "AS" THEN 'on_target_exceeds_shots' END
  ]) AS problem
  FROM cur
)
SELECT match_id, problem FROM p WHERE problem IS NOT NULL"""

SCORE_UPCOMING_FIXTURES_SQL = "WITH " + APPEARANCES_CTE + """,
fx AS (
  SELECT fixture_id, Div, Date, trim(HomeTeam, ' ') AS HomeTeam, trim(AwayTeam, ' ') AS AwayTeam
  FROM fixture_list
  WHERE regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
),
pts AS (
  SELECT fixture_id, Date, 'home' AS side, HomeTeam AS team FROM fx
  UNION ALL SELECT fixture_id, Date, 'away', AwayTeam FROM fx
),
ranked AS (
  SELECT p.fixture_id, p.side, a.goals, a.shots_on,
         row_number() OVER (PARTITION BY p.fixture_id, p.side ORDER BY a.Date DESC, a.match_id DESC) AS rn
  FROM pts p JOIN app a ON a.team = p.team AND a.Date < p.Date
),
f AS (
  SELECT p.fixture_id, p.side,
         CAST(coalesce(sum(r.goals), 0) AS DOUBLE) AS g, CAST(coalesce(sum(r.shots_on), 0) AS DOUBLE) AS s
  FROM pts p LEFT JOIN ranked r ON r.fixture_id = p.fixture_id AND r.side = p.side AND r.rn <= 5
  GROUP BY p.fixture_id, p.side
),
w AS (
  SELECT fx.*, h.g AS homeLast5goals, a.g AS awayLast5goals, h.s AS homeLast5shots_on, a.s AS awayLast5shots_on
  FROM fx JOIN f h ON h.fixture_id = fx.fixture_id AND h.side = 'home'
          JOIN f a ON a.fixture_id = fx.fixture_id AND a.side = 'away'
)
SELECT *, CAST(1 / (1 + exp(-(-1.7005 + 0.11 * homeLast5goals + 0.09 * awayLast5goals
                               + 0.013 * homeLast5shots_on + 0.007 * awayLast5shots_on))) AS FLOAT) AS pos_prob,
       CASE WHEN -1.7005 + 0.11 * homeLast5goals + 0.09 * awayLast5goals
                 + 0.013 * homeLast5shots_on + 0.007 * awayLast5shots_on > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM w"""

STREAM_WEEKLY_OVER_RATE_SQL = "WITH " + CURRENT_VALID_CTE + """
SELECT Div, CAST(date_trunc('week', CAST(Date AS DATE)) AS DATE) AS week_start,
       count(*) AS matches, count(*) FILTER (WHERE FTHG + FTAG > 2.5) AS overs
FROM vm WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL GROUP BY 1, 2"""

TEAM_MATCHES_SQL = "WITH " + CURRENT_VALID_CTE + """,
first_team AS (SELECT HomeTeam AS t FROM vm ORDER BY Date, match_id LIMIT 1)
SELECT vm.* FROM vm, first_team WHERE vm.HomeTeam = first_team.t OR vm.AwayTeam = first_team.t"""

TEAM_FORM_ASOF_SQL = "WITH " + APPEARANCES_CTE + """,
b AS (SELECT * FROM app WHERE Date < '2020-01-01'),
r AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY Date DESC, match_id DESC) AS rn FROM b)
SELECT team, count(*) AS appearances, max(Date) AS last_date,
       CAST(coalesce(sum(goals) FILTER (WHERE rn <= 5), 0) AS DOUBLE) AS last5goals,
       CAST(coalesce(sum(shots_on) FILTER (WHERE rn <= 5), 0) AS DOUBLE) AS last5shots_on
FROM r GROUP BY team"""

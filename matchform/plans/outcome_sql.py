"""Reference SQL (DuckDB dialect) for the checks of clients' form values, of
predictions against results, and of drift against the training rows."""

from matchform.plans.model_sql import TRAIN_TEST_SPLIT_SQL
from matchform.plans.request_sql import ELEMENTS_CTE
from matchform.plans.sql import APPEARANCES_CTE, MATCH_FEATURES_SQL, SCORE_UPCOMING_FIXTURES_SQL

_P = ("1 / (1 + exp(-(-1.7005 + 0.11 * {0}homeLast5goals + 0.09 * {0}awayLast5goals"
      " + 0.013 * {0}homeLast5shots_on + 0.007 * {0}awayLast5shots_on)))")

REQUEST_FORM_CHECK_SQL = "WITH " + APPEARANCES_CTE + "," + ELEMENTS_CTE + f""",
s AS (
  SELECT b.client_key, strftime(b.received_at, '%Y-%m-%d') AS day, trim(p.HomeTeam, ' ') AS home, trim(p.AwayTeam, ' ') AS away,
         p.* EXCLUDE (HomeTeam, AwayTeam)
  FROM parsed p JOIN b USING (request_id) WHERE p.valid
),
pts AS (SELECT day, home AS team FROM s UNION SELECT day, away FROM s),
ranked AS (
  SELECT pts.*, a.goals, a.shots_on, row_number() OVER (PARTITION BY pts.team, day ORDER BY a.Date DESC, a.match_id DESC) AS rn
  FROM pts JOIN app a ON a.team = pts.team AND a.Date < pts.day
),
f AS (
  SELECT team, day, coalesce(sum(goals), 0) AS g, coalesce(sum(shots_on), 0) AS s FROM ranked WHERE rn <= 5 GROUP BY team, day
),
c AS (
  SELECT s.client_key, h.team IS NOT NULL AND a.team IS NOT NULL AS checked,
         s.homeLast5goals = h.g AND s.awayLast5goals = a.g AND s.homeLast5shots_on = h.s AND s.awayLast5shots_on = a.s AS correct,
         {_P.format("s.")} AS sent,
         1 / (1 + exp(-(-1.7005 + 0.11 * h.g + 0.09 * a.g + 0.013 * h.s + 0.007 * a.s))) AS real
  FROM s LEFT JOIN f h ON h.team = s.home AND h.day = s.day LEFT JOIN f a ON a.team = s.away AND a.day = s.day
)
SELECT client_key, count(*) AS elements, count(*) FILTER (WHERE checked) AS checked,
       count(*) FILTER (WHERE checked AND correct) AS correct,
       count(*) FILTER (WHERE checked AND (sent > 0.5) <> (real > 0.5)) AS flipped,
       avg(abs(sent - real)) FILTER (WHERE checked) AS mean_prob_gap
FROM c GROUP BY client_key"""

PREDICTION_OUTCOMES_SQL = "WITH fixtures AS (" + SCORE_UPCOMING_FIXTURES_SQL + """),
last AS (
  SELECT * FROM fixture_results QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY feed_ts DESC) = 1
),
r AS (
  SELECT CAST(date_trunc('week', CAST(f.Date AS DATE)) AS DATE) AS week_start, f.pos_prob, f.prediction,
         CASE WHEN l.FTHG IS NOT NULL AND l.FTAG IS NOT NULL THEN CAST(l.FTHG + l.FTAG > 2.5 AS INTEGER) END AS label
  FROM fixtures f LEFT JOIN last l USING (fixture_id)
),
pairs AS (
  SELECT a.week_start, avg(CASE WHEN a.pos_prob > b.pos_prob THEN 1.0 WHEN a.pos_prob = b.pos_prob THEN 0.5 ELSE 0.0 END) AS auc
  FROM r a JOIN r b ON a.week_start = b.week_start AND a.label = 1 AND b.label = 0 GROUP BY a.week_start
),
w AS (
  SELECT week_start, count(*) AS scored, count(label) AS resolved, count(*) FILTER (WHERE prediction = label) AS hits
  FROM r GROUP BY week_start
)
SELECT w.*, CASE WHEN resolved > 0 THEN hits / resolved END AS hit_rate, auc FROM w LEFT JOIN pairs USING (week_start)"""

_FORMS = "(homeLast5goals, awayLast5goals, homeLast5shots_on, awayLast5shots_on)"

FEATURE_DRIFT_WEEKLY_SQL = "WITH feats AS (" + MATCH_FEATURES_SQL + "), split AS (" + TRAIN_TEST_SPLIT_SQL + ")," + ELEMENTS_CTE + f""",
tr AS (
  SELECT feature, avg(value) AS train_mean, stddev_samp(value) AS train_stddev
  FROM (SELECT feats.* FROM feats JOIN split USING (match_id) WHERE train) UNPIVOT (value FOR feature IN {_FORMS}) GROUP BY feature
),
q AS (
  SELECT CAST(date_trunc('week', b.received_at) AS DATE) AS week_start, p.* FROM parsed p JOIN b USING (request_id) WHERE valid
)
SELECT week_start, feature, count(*) AS elements, avg(value) AS request_mean, stddev_samp(value) AS request_stddev,
       any_value(train_mean) AS train_mean, any_value(train_stddev) AS train_stddev
FROM q UNPIVOT (value FOR feature IN {_FORMS}) JOIN tr USING (feature) GROUP BY week_start, feature"""

WEEKLY_FIXTURE_PREDICTIONS_SQL = f"""WITH fx AS (
  SELECT fixture_id, CAST(date_trunc('week', try_strptime(Date, '%Y-%m-%d')) AS DATE) AS run_date, Div, Date,
         trim(HomeTeam, ' ') AS HomeTeam, trim(AwayTeam, ' ') AS AwayTeam
  FROM fixture_list
),
dated AS (
  SELECT * FROM fx WHERE regexp_full_match(Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND run_date IS NOT NULL
),
v AS (
  SELECT 0 AS src, match_id AS id, Date, trim(HomeTeam, ' ') AS h, trim(AwayTeam, ' ') AS a, FTHG, FTAG, HST, AST, feed_ts
  FROM match_results
  UNION ALL
  SELECT 1, r.fixture_id, r.Date, fx.HomeTeam, fx.AwayTeam, FTHG, FTAG, HST, AST, feed_ts
  FROM fixture_results r JOIN fx USING (fixture_id)
),
known AS (
  SELECT * FROM (SELECT DISTINCT run_date FROM dated) JOIN v ON feed_ts < CAST(run_date AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY run_date, src, id ORDER BY feed_ts DESC) = 1
),
valid AS (
  SELECT * FROM known
  WHERE regexp_full_match(Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(Date, '%Y-%m-%d') < run_date AND h <> a
),
app AS (
  SELECT run_date, src, id, Date, h AS team, FTHG AS goals, HST AS shots FROM valid
  UNION ALL SELECT run_date, src, id, Date, a, FTAG, AST FROM valid
),
last5 AS (
  SELECT * FROM app QUALIFY row_number() OVER (PARTITION BY run_date, team ORDER BY Date DESC, src DESC, id DESC) <= 5
),
f AS (SELECT run_date, team, coalesce(sum(goals), 0) AS g, coalesce(sum(shots), 0) AS s FROM last5 GROUP BY ALL),
w AS (
  SELECT d.fixture_id, d.run_date, d.Div, d.Date, d.HomeTeam, d.AwayTeam,
         CAST(coalesce(h.g, 0) AS DOUBLE) AS homeLast5goals, CAST(coalesce(a.g, 0) AS DOUBLE) AS awayLast5goals,
         CAST(coalesce(h.s, 0) AS DOUBLE) AS homeLast5shots_on, CAST(coalesce(a.s, 0) AS DOUBLE) AS awayLast5shots_on
  FROM dated d LEFT JOIN f h ON h.run_date = d.run_date AND h.team = d.HomeTeam
               LEFT JOIN f a ON a.run_date = d.run_date AND a.team = d.AwayTeam
)
SELECT *, CAST({_P.format("")} AS FLOAT) AS pos_prob, CASE WHEN {_P.format("")} > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM w"""

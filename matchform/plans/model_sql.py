"""Reference SQL (DuckDB dialect) for the split, encoding and pinned-model jobs."""

from matchform.plans.sql import FEATURES_CTE

# The hash split (first 8 hex digits of a salted md5, read as a number) and folds.
SPLIT_CTE = FEATURES_CTE + """,
split AS (
  SELECT *,
         CAST(('0x' || substr(md5('12345:' || CAST(match_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 75 AS train,
         CAST(CAST(('0x' || substr(md5('fold:' || CAST(match_id AS VARCHAR)), 1, 8)) AS BIGINT) % 3 AS INTEGER) AS fold
  FROM features
),
pinned AS (
  SELECT *, -1.7005 + 0.11 * homeLast5goals + 0.09 * awayLast5goals
              + 0.013 * homeLast5shots_on + 0.007 * awayLast5shots_on AS z
  FROM split
)"""

TRAIN_TEST_SPLIT_SQL = "WITH " + SPLIT_CTE + "\nSELECT match_id, train FROM split"

CV_FOLDS_SQL = "WITH " + SPLIT_CTE + "\nSELECT match_id, fold FROM split WHERE train"

PREDICT_SQL = "WITH " + SPLIT_CTE + """
SELECT match_id, label, z, 1 / (1 + exp(-z)) AS pos_prob, CASE WHEN z > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM pinned"""

CALIBRATION_TABLE_SQL = "WITH " + SPLIT_CTE + """
SELECT CAST(least(floor(10 / (1 + exp(-z))), 9) AS INTEGER) AS bucket, count(*) AS rows,
       avg(1 / (1 + exp(-z))) AS mean_pos_prob, avg(CAST(label AS DOUBLE)) AS over_rate
FROM pinned GROUP BY 1"""

ROC_AUC_SQL = "WITH " + SPLIT_CTE + """,
h AS (SELECT round(z, 9) AS z, label FROM pinned WHERE NOT train),
r AS (
  SELECT label, rank() OVER (ORDER BY z) + (count(*) OVER (PARTITION BY z) - 1) / 2.0 AS avg_rank FROM h
),
s AS (
  SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
         sum(avg_rank) FILTER (WHERE label = 1) AS rank_sum
  FROM r
)
SELECT CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc,
       positives, negatives
FROM s"""

VOCAB_CTE = SPLIT_CTE + """,
vocab AS (
  SELECT col AS "column", team, count(*) AS freq,
         CAST(row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, team) - 1 AS INTEGER) AS idx
  FROM (SELECT 'HomeTeam' AS col, HomeTeam AS team FROM split WHERE train
        UNION ALL SELECT 'AwayTeam', AwayTeam FROM split WHERE train)
  GROUP BY col, team
),
sizes AS (
  SELECT CAST(count(*) FILTER (WHERE "column" = 'HomeTeam') AS INTEGER) AS home_size,
         CAST(count(*) FILTER (WHERE "column" = 'AwayTeam') AS INTEGER) AS away_size
  FROM vocab
),
slots AS (
  SELECT s.match_id, h.idx AS home_slot, a.idx AS away_slot, z.home_size, z.away_size
  FROM split s
  LEFT JOIN vocab h ON h."column" = 'HomeTeam' AND h.team = s.HomeTeam
  LEFT JOIN vocab a ON a."column" = 'AwayTeam' AND a.team = s.AwayTeam
  CROSS JOIN sizes z
)"""

INDEX_TEAMS_SQL = "WITH " + VOCAB_CTE + '\nSELECT "column", team, freq, idx FROM vocab'

ONE_HOT_TEAMS_SQL = "WITH " + VOCAB_CTE + "\nSELECT * FROM slots"

SCALE_CTE = SPLIT_CTE + """,
sd AS (
  SELECT stddev_samp(homeLast5goals) AS s1, stddev_samp(awayLast5goals) AS s2,
         stddev_samp(homeLast5shots_on) AS s3, stddev_samp(awayLast5shots_on) AS s4
  FROM split WHERE train
),
scaled AS (
  SELECT match_id,
         CASE WHEN s1 = 0 THEN 0.0 ELSE homeLast5goals / s1 END AS homeLast5goals,
         CASE WHEN s2 = 0 THEN 0.0 ELSE awayLast5goals / s2 END AS awayLast5goals,
         CASE WHEN s3 = 0 THEN 0.0 ELSE homeLast5shots_on / s3 END AS homeLast5shots_on,
         CASE WHEN s4 = 0 THEN 0.0 ELSE awayLast5shots_on / s4 END AS awayLast5shots_on
  FROM split CROSS JOIN sd
)"""

SCALE_FORM_SQL = "WITH " + SCALE_CTE + "\nSELECT * FROM scaled"

ASSEMBLE_FEATURES_SQL = "WITH " + VOCAB_CTE + """,
parts AS (
  SELECT sl.match_id, sl.home_size + sl.away_size + 4 AS size,
         list_filter([
           {'i': sl.home_slot, 'v': 1.0::DOUBLE},
           {'i': sl.home_size + sl.away_slot, 'v': 1.0::DOUBLE},
           {'i': sl.home_size + sl.away_size, 'v': s.homeLast5goals},
           {'i': sl.home_size + sl.away_size + 1, 'v': s.awayLast5goals},
           {'i': sl.home_size + sl.away_size + 2, 'v': s.homeLast5shots_on},
           {'i': sl.home_size + sl.away_size + 3, 'v': s.awayLast5shots_on}
         ], lambda x: x.i IS NOT NULL AND x.v <> 0) AS nz
  FROM slots sl JOIN split s USING (match_id)
)
SELECT match_id, CAST(size AS INTEGER) AS size,
       CAST(list_transform(nz, lambda x: x.i) AS INTEGER[]) AS indices,
       list_transform(nz, lambda x: x.v) AS "values"
FROM parts"""

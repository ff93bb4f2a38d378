"""Reference SQL (DuckDB dialect) for the request-log jobs.

Used by the tests as an independent statement of what the Spark jobs
return; the request log is registered as the view ``score_requests``.
"""

# Earliest row per request_id, and the elements of array bodies with their types.
ELEMENTS_CTE = """
r AS (
  SELECT * FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
b AS (
  SELECT request_id, client_key, received_at, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array
  FROM r
),
el AS (
  SELECT request_id, unnest(range(CAST(json_array_length(body::JSON) AS BIGINT))) AS pos, body::JSON AS j
  FROM b WHERE is_array
),
e AS (SELECT request_id, pos, json_extract(j, '$[' || pos || ']') AS e FROM el),
t AS (
  SELECT request_id, CAST(pos AS INTEGER) AS pos, e,
         json_type(e) AS et,
         json_type(e, '$.HomeTeam') AS th, json_type(e, '$.AwayTeam') AS ta,
         json_type(e, '$.homeLast5goals') AS n1, json_type(e, '$.awayLast5goals') AS n2,
         json_type(e, '$.homeLast5shots_on') AS n3, json_type(e, '$.awayLast5shots_on') AS n4
  FROM e
),
typed AS (
  SELECT request_id, pos,
         CASE WHEN th = 'VARCHAR' THEN json_extract_string(e, '$.HomeTeam') END AS HomeTeam,
         CASE WHEN ta = 'VARCHAR' THEN json_extract_string(e, '$.AwayTeam') END AS AwayTeam,
         CASE WHEN n1 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.homeLast5goals') AS DOUBLE) END AS homeLast5goals,
         CASE WHEN n2 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.awayLast5goals') AS DOUBLE) END AS awayLast5goals,
         CASE WHEN n3 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.homeLast5shots_on') AS DOUBLE) END AS homeLast5shots_on,
         CASE WHEN n4 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.awayLast5shots_on') AS DOUBLE) END AS awayLast5shots_on,
         CASE WHEN et <> 'OBJECT' THEN 'not_object'
              WHEN th IS NULL OR ta IS NULL OR n1 IS NULL OR n2 IS NULL OR n3 IS NULL OR n4 IS NULL
                   OR 'NULL' IN (th, ta, n1, n2, n3, n4) THEN 'missing'
              WHEN th <> 'VARCHAR' OR ta <> 'VARCHAR' THEN 'not_string'
              WHEN n1 NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR n2 NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR n3 NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR n4 NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN 'not_number'
         END AS problem
  FROM t
),
parsed AS (
  SELECT request_id, pos, HomeTeam, AwayTeam, homeLast5goals, awayLast5goals,
         homeLast5shots_on, awayLast5shots_on, problem IS NULL AS valid, problem
  FROM typed
  UNION ALL
  SELECT request_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, false, 'bad_body' FROM b WHERE NOT is_array
),
scored AS (
  SELECT *, -1.7005 + 0.11 * homeLast5goals + 0.09 * awayLast5goals
              + 0.013 * homeLast5shots_on + 0.007 * awayLast5shots_on AS z
  FROM parsed WHERE valid
)"""

PARSE_REQUESTS_SQL = "WITH " + ELEMENTS_CTE + "\nSELECT * FROM parsed"

SCORE_REQUESTS_SQL = "WITH " + ELEMENTS_CTE + """
SELECT request_id, pos, HomeTeam, AwayTeam, homeLast5goals, awayLast5goals, homeLast5shots_on,
       awayLast5shots_on, CAST(1 - 1 / (1 + exp(-z)) AS FLOAT) AS neg_prob,
       CAST(1 / (1 + exp(-z)) AS FLOAT) AS pos_prob, CASE WHEN z > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM scored"""

DEDUPE_REQUESTS_SQL = """
SELECT request_id, client_key, received_at, body,
       count(*) OVER (PARTITION BY request_id) AS copies
FROM score_requests
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, body IS NULL) = 1"""

REQUEST_VOLUME_BY_CLIENT_HOUR_SQL = """
SELECT client_key, date_trunc('hour', received_at) AS hour, count(*) AS rows,
       count(DISTINCT request_id) AS requests
FROM score_requests GROUP BY 1, 2"""

TEAM_REQUEST_POPULARITY_SQL = "WITH " + ELEMENTS_CTE + """,
m AS (SELECT HomeTeam AS team FROM parsed WHERE valid UNION ALL SELECT AwayTeam FROM parsed WHERE valid),
c AS (SELECT team, count(*) AS mentions FROM m GROUP BY team)
SELECT team, mentions, CAST(row_number() OVER (ORDER BY mentions DESC, team) AS INTEGER) AS rank
FROM c ORDER BY mentions DESC, team LIMIT 20"""

UNSEEN_TEAM_REQUESTS_SQL = "WITH " + ELEMENTS_CTE + """,
known AS (SELECT trim(HomeTeam, ' ') AS t FROM match_results UNION SELECT trim(AwayTeam, ' ') FROM match_results),
s AS (
  SELECT request_id, pos, 'home' AS side, HomeTeam AS team FROM parsed WHERE valid
  UNION ALL SELECT request_id, pos, 'away', AwayTeam FROM parsed WHERE valid
)
SELECT * FROM s WHERE trim(team, ' ') NOT IN (SELECT t FROM known)"""

CLIENT_REJECT_RATES_SQL = "WITH " + ELEMENTS_CTE + """,
per AS (
  SELECT request_id, bool_or(problem = 'bad_body') AS bad,
         count(pos) AS elements, count(pos) FILTER (WHERE NOT valid) AS invalid
  FROM parsed GROUP BY request_id
)
SELECT b.client_key, count(*) AS requests, count(*) FILTER (WHERE per.bad) AS bad_bodies,
       CAST(coalesce(sum(per.elements), 0) AS BIGINT) AS elements,
       CAST(coalesce(sum(per.invalid), 0) AS BIGINT) AS invalid_elements
FROM b LEFT JOIN per USING (request_id) GROUP BY b.client_key"""

REQUEST_SCORE_DRIFT_WEEKLY_SQL = "WITH " + ELEMENTS_CTE + """
SELECT CAST(date_trunc('week', CAST(b.received_at AS DATE)) AS DATE) AS week_start,
       count(DISTINCT s.request_id) AS requests, count(*) AS elements,
       avg(CAST(CAST(1 / (1 + exp(-s.z)) AS FLOAT) AS DOUBLE)) AS mean_pos_prob,
       avg(CASE WHEN s.z > 0 THEN 1.0 ELSE 0.0 END) AS over_share
FROM scored s JOIN b USING (request_id) GROUP BY 1"""

ENCODE_RESPONSES_SQL = "WITH " + ELEMENTS_CTE + """,
p AS (
  SELECT request_id, list({'pos': pos, 'neg_prob': CAST(1 - 1 / (1 + exp(-z)) AS FLOAT),
                           'pos_prob': CAST(1 / (1 + exp(-z)) AS FLOAT),
                           'prediction': CASE WHEN z > 0 THEN 1.0 ELSE 0.0 END} ORDER BY pos) AS ps
  FROM scored GROUP BY request_id
)
SELECT b.request_id, coalesce(CAST(to_json(p.ps) AS VARCHAR), '[]') AS response
FROM b LEFT JOIN p USING (request_id) WHERE b.is_array"""

"""Declared schemas of the tables the jobs read and write.

Nothing is inferred: every source is read with one of these types, so a
malformed file cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Count columns of a match record, in the order the feed publishes them.
MATCH_COUNT_COLUMNS = ["FTHG", "FTAG", "HTHG", "HTAG", "HS", "AS", "HST", "AST",
                       "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR"]

# Columns that hold the match outcome and in-match statistics.  The feature
# table drops them: they are not known before kick-off.
OUTCOME_COLUMNS = ["Date", "FTHG", "FTAG", "FTR", "HTHG", "HTAG", "HTR", "Referee",
                   "HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR"]

FORM_COLUMNS = ["homeLast5goals", "awayLast5goals", "homeLast5shots_on", "awayLast5shots_on"]


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "float": T.FloatType(), "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(), "date": T.DateType(),
}


def _fields(spec: str) -> list[T.StructField]:
    """Fields from a flat ``name type, name type`` list (no session needed)."""
    out = []
    for item in spec.split(","):
        name, type_name = item.strip().split()
        out.append(T.StructField(name.strip("`"), _SIMPLE_TYPES[type_name], True))
    return out


def struct(spec: str) -> T.StructType:
    """A flat StructType from ``name type, ...``."""
    return T.StructType(_fields(spec))


MATCH_RESULTS = T.StructType(_fields(
    "match_id bigint, Div string, Season string, Date string, Time string, "
    "HomeTeam string, AwayTeam string, FTHG bigint, FTAG bigint, FTR string, "
    "HTHG bigint, HTAG bigint, HTR string, Referee string, HS bigint, `AS` bigint, "
    "HST bigint, AST bigint, HF bigint, AF bigint, HC bigint, AC bigint, HY bigint, "
    "AY bigint, HR bigint, AR bigint, Attendance bigint, feed_ts timestamp"))

SEASON_FEEDS = T.StructType(_fields(
    "feed_id bigint, url string, fetched_at timestamp, body string"))

SEASON_CSV_LINES = T.StructType(_fields(
    "file_id bigint, path string, line_no bigint, line string"))

FIXTURE_LIST = T.StructType(_fields(
    "fixture_id bigint, Div string, Season string, Date string, HomeTeam string, "
    "AwayTeam string, published_at timestamp"))

FIXTURE_RESULTS = T.StructType(_fields(
    "fixture_id bigint, Date string, FTHG bigint, FTAG bigint, HST bigint, AST bigint, feed_ts timestamp"))

SCORE_REQUESTS = T.StructType(_fields(
    "request_id bigint, client_key string, received_at timestamp, body string"))

# One match object inside a landed JSON season file.
SEASON_JSON_STRING_FIELDS = ["Div", "Date", "HomeTeam", "AwayTeam", "FTR", "HTR", "Referee"]
SEASON_JSON_LONG_FIELDS = MATCH_COUNT_COLUMNS + ["Attendance"]
SEASON_JSON_DOUBLE_FIELDS = ["PSH"]

# Header fields of a landed CSV season file.
SEASON_CSV_STRING_FIELDS = ["Div", "Date", "HomeTeam", "AwayTeam", "FTR", "HTR", "Referee"]
SEASON_CSV_LONG_FIELDS = list(MATCH_COUNT_COLUMNS)

# One element of a scoring request body.
REQUEST_TEAM_FIELDS = ["HomeTeam", "AwayTeam"]
REQUEST_NUMBER_FIELDS = list(FORM_COLUMNS)

FEATURES = T.StructType(_fields(
    "match_id bigint, Div string, Season string, Time string, HomeTeam string, "
    "AwayTeam string, Attendance bigint, feed_ts timestamp, label bigint, "
    "homeLast5goals double, awayLast5goals double, homeLast5shots_on double, "
    "awayLast5shots_on double"))

SCORED_REQUESTS = T.StructType(_fields(
    "request_id bigint, pos int, HomeTeam string, AwayTeam string, "
    "homeLast5goals double, awayLast5goals double, homeLast5shots_on double, "
    "awayLast5shots_on double, neg_prob float, pos_prob float, prediction double"))

TABLE_SCHEMAS = {
    "match_results": MATCH_RESULTS,
    "season_feeds": SEASON_FEEDS,
    "season_csv_lines": SEASON_CSV_LINES,
    "fixture_list": FIXTURE_LIST,
    "fixture_results": FIXTURE_RESULTS,
    "score_requests": SCORE_REQUESTS,
}

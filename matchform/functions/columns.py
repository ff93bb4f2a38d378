"""Column expressions for match data.

All of these are compositions of built-in functions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_GOAL_LINE = 2.5
DEFAULT_CUTOFF = "2017-09-23"
SPLIT_SALT = "12345:"
FOLD_SALT = "fold:"
TRAIN_PERCENT = 75
NUM_FOLDS = 3

# The pinned scoring model used to check scoring end to end: intercept and the
# weights of homeLast5goals, awayLast5goals, homeLast5shots_on, awayLast5shots_on.
PINNED_INTERCEPT = -1.7005
PINNED_WEIGHTS = (0.11, 0.09, 0.013, 0.007)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_score(home_goals="FTHG", away_goals="FTAG") -> Column:
    """Home plus away goals; null when either is missing."""
    return _c(home_goals) + _c(away_goals)


def over_label(total, line: float = DEFAULT_GOAL_LINE) -> Column:
    """1 when the total exceeds the goal line, else 0 (also for a missing total).

    A NaN total counts as missing: Spark orders NaN above every number.
    """
    t = _c(total)
    known = t.isNotNull() & ~F.isnan(t.cast("double"))
    return F.when(known & (t > F.lit(line)), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def is_iso_date(c="Date") -> Column:
    """True when the string is a real calendar date written yyyy-MM-dd."""
    s = _c(c)
    parsed = F.try_to_date(s, "yyyy-MM-dd")
    return F.coalesce(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & parsed.isNotNull()
        & (F.date_format(parsed, "yyyy-MM-dd") == s),
        F.lit(False))


def clean_team(c) -> Column:
    """Team names compare after trimming surrounding spaces, otherwise exactly."""
    return F.trim(_c(c))


def valid_match(date="Date", home="HomeTeam", away="AwayTeam") -> Column:
    """A match counts when its date is real and its two (trimmed) teams differ."""
    return is_iso_date(date) & F.coalesce(clean_team(home) != clean_team(away), F.lit(False))


def team_key(team, suffix: str = "_sql") -> Column:
    """A name-safe key: spaces become underscores, then a suffix is appended."""
    return F.concat(F.replace(_c(team), F.lit(" "), F.lit("_")), F.lit(suffix))


def hash_bucket(key, salt: str, modulus: int) -> Column:
    """First 8 hex digits of md5(salt || key) read as a number, modulo ``modulus``.

    Depends only on the key, so it is stable under any ordering or partitioning.
    """
    digest = F.md5(F.concat(F.lit(salt), _c(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(modulus)).cast("int")


def in_training(key="match_id", salt: str = SPLIT_SALT, percent: int = TRAIN_PERCENT) -> Column:
    """Hash split: True for the training share, False for hold-out."""
    return hash_bucket(key, salt, 100) < F.lit(percent)


def cv_fold(key="match_id", salt: str = FOLD_SALT, folds: int = NUM_FOLDS) -> Column:
    """Cross-validation fold of a training row, from a salted hash of its key."""
    return hash_bucket(key, salt, folds)


def pinned_score(cols=("homeLast5goals", "awayLast5goals", "homeLast5shots_on",
                       "awayLast5shots_on"),
                 intercept: float = PINNED_INTERCEPT, weights=PINNED_WEIGHTS) -> Column:
    """Linear score z of the pinned model."""
    z = F.lit(intercept)
    for c, w in zip(cols, weights):
        z = z + F.lit(w) * _c(c)
    return z


def sigmoid(z) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(z)))


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding the instant, independent of the session time zone."""
    secs = F.unix_seconds(_c(ts))
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600)


def utc_day(ts) -> Column:
    """UTC calendar day of the instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def week_start(d) -> Column:
    """The Monday on or before the date."""
    d = _c(d)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


_DMY = r"^([0-9]{2})/([0-9]{2})/([0-9]{2}|[0-9]{4})$"


def parse_day_month_year(c) -> Column:
    """``dd/MM/yy`` or ``dd/MM/yyyy`` to ISO ``yyyy-MM-dd``; two-digit years are 20yy.

    Null when the text is not such a date or names no real day.
    """
    s = _c(c)
    day = F.regexp_extract(s, _DMY, 1)
    month = F.regexp_extract(s, _DMY, 2)
    year = F.regexp_extract(s, _DMY, 3)
    year4 = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    iso = F.concat_ws("-", year4, month, day)
    return F.when(F.coalesce(s.rlike(_DMY), F.lit(False)) & is_iso_date(iso), iso)

"""Current, valid matches and simple match-level operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.columns import (
    DEFAULT_GOAL_LINE, clean_team, over_label, team_key as team_key_col, total_score,
    valid_match,
)
from matchform.operators.sequence import global_positions
from matchform.operators.versions import latest_per_key


def current_results(results: DataFrame, key: str = "match_id",
                    version_col: str = "feed_ts") -> DataFrame:
    """The current version of every match: the one published last."""
    return latest_per_key(results, key, version_col).select(*results.columns)


def valid_matches(current: DataFrame) -> DataFrame:
    """Current matches with a real ISO date and two different teams, names trimmed.

    Invalid current rows are dropped; an earlier valid version never stands in.
    """
    return (current.where(valid_match())
            .withColumn("HomeTeam", clean_team("HomeTeam"))
            .withColumn("AwayTeam", clean_team("AwayTeam")))


def valid_current_matches(results: DataFrame) -> DataFrame:
    return valid_matches(current_results(results))


def label_matches(current: DataFrame, line: float = DEFAULT_GOAL_LINE) -> DataFrame:
    """match_id, total_score and the over/under label against ``line``."""
    total = total_score()
    return current.select("match_id", total.alias("total_score"),
                          over_label(total, line).alias("label"))


def match_index(matches: DataFrame, idx_col: str = "idx") -> DataFrame:
    """Number matches 0..N-1 by Date, then match_id (no single-task window)."""
    seq = global_positions(matches.select("match_id", "Date"), ["Date", "match_id"], idx_col)
    return seq.select("match_id", idx_col)


def sort_by_date(matches: DataFrame) -> DataFrame:
    """Matches ordered by Date, then match_id (a range-partitioned global sort)."""
    return matches.select("match_id", "Date", "HomeTeam", "AwayTeam").orderBy("Date", "match_id")


def first_matches(matches: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` matches by Date, then match_id (a top-k, not a full sort)."""
    return sort_by_date(matches).limit(n)


def team_matches(matches: DataFrame, team: str) -> DataFrame:
    """Matches in which ``team`` (trimmed, otherwise exact) plays on either side."""
    name = team.strip(" ")
    return matches.where((F.col("HomeTeam") == F.lit(name)) | (F.col("AwayTeam") == F.lit(name)))


def distinct_home_teams(matches: DataFrame) -> DataFrame:
    """Season and each distinct team with a home match in it."""
    return matches.select("Season", "HomeTeam").distinct()


def team_universe(matches: DataFrame) -> DataFrame:
    """Every distinct team with a home match in any season."""
    return matches.select(F.col("HomeTeam").alias("team")).distinct()


def all_teams(matches: DataFrame) -> DataFrame:
    """Every distinct team on either side."""
    return matches.select(F.explode(F.array("HomeTeam", "AwayTeam")).alias("team")).distinct()


def team_keys(matches: DataFrame, suffix: str = "_sql") -> DataFrame:
    """Each team with its name-safe key."""
    return all_teams(matches).select("team", team_key_col("team", suffix).alias("team_key"))

"""Jobs over the match feed: current results, features and match-level views.

Every job takes a session and the folder holding the landed tables, and
returns a DataFrame.  Jobs with a required side effect (writing a table)
perform it and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.columns import DEFAULT_CUTOFF, DEFAULT_GOAL_LINE
from matchform.operators import features as feat
from matchform.operators import form as frm
from matchform.operators import matches as mt
from matchform.operators import meetings
from matchform.schemas import FEATURES
from matchform.session import work_dir
from matchform.sources.sinks import write_parquet
from matchform.sources.tables import read_match_results


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.valid_current_matches(read_match_results(spark, tables_dir))


def current_match_results(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Current-results table: one row per match, its last published version.

    Written (overwriting) to ``out_path`` or a fresh working folder, and read
    back; re-running on the same input writes the same rows.
    """
    current = mt.current_results(read_match_results(spark, tables_dir))
    path = out_path or work_dir(spark, "current_results")
    write_parquet(current, path, mode="overwrite")
    return spark.read.parquet(path)


def match_features(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                   cutoff: str = DEFAULT_CUTOFF, mode: str = "error") -> DataFrame:
    """Flagship job: raw match results to the labelled feature table.

    Writes Parquet to ``out_path`` (default: a new working folder); with the
    default mode an existing target is an error.  Returns the written table.
    """
    features = feat.feature_columns_only(feat.feature_table(_valid(spark, tables_dir), cutoff))
    path = out_path or work_dir(spark, "features")
    write_parquet(features, path, mode=mode)
    return spark.read.schema(FEATURES).parquet(path)


def feature_rows(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The feature table as a lazy plan (nothing written)."""
    return feat.feature_columns_only(feat.feature_table(_valid(spark, tables_dir), cutoff))


def match_features_reference_mode(spark: SparkSession, tables_dir: str,
                                  cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The feature table with the original job's home-team-only form and
    same-day form addition kept, for comparison with :func:`match_features`."""
    return feat.feature_columns_only(
        feat.reference_mode_feature_table(_valid(spark, tables_dir), cutoff))


def merge_match_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid current match with all its columns, label and both sides' form."""
    return feat.wide_match_table(_valid(spark, tables_dir))


def team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's form going into each of its matches (one row per side)."""
    return frm.team_form(frm.team_appearances(_valid(spark, tables_dir)))


def team_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per valid current match: each side's team and own figures."""
    return frm.team_appearances(_valid(spark, tables_dir)).select(
        "match_id", "side", "Date", "team", "goals", "shots_on")


def join_team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form routed to the home or away columns of each match, zeros on the other side."""
    return frm.route_form_by_side(frm.team_form(frm.team_appearances(_valid(spark, tables_dir))))


def rolling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of this and the four previous appearances' figures per team."""
    return frm.rolling_sum(frm.team_appearances(_valid(spark, tables_dir)))


def lag_one_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each appearance with the team's previous appearance's match and figures."""
    return frm.lag_one_match(frm.team_appearances(_valid(spark, tables_dir)))


def team_form_asof(spark: SparkSession, tables_dir: str, as_of: str = "2020-01-01") -> DataFrame:
    """Every team's form from its last five matches before ``as_of``."""
    return frm.form_as_of(frm.team_appearances(_valid(spark, tables_dir)), as_of)


def home_away_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's form going into each match, its home and away appearances summed apart."""
    return meetings.ground_form(_valid(spark, tables_dir))


def head_to_head_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the two teams of each match fared in their previous five meetings."""
    return meetings.head_to_head(_valid(spark, tables_dir))


def label_matches(spark: SparkSession, tables_dir: str, line: float = DEFAULT_GOAL_LINE) -> DataFrame:
    """Total goals and the over/under label of every current match."""
    return mt.label_matches(mt.current_results(read_match_results(spark, tables_dir)), line)


def match_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current matches numbered 0..N-1 by Date, then match_id."""
    return mt.match_index(_valid(spark, tables_dir))


def sort_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.sort_by_date(_valid(spark, tables_dir))


def first_matches(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return mt.first_matches(_valid(spark, tables_dir), n)


def team_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.team_keys(_valid(spark, tables_dir))


def team_matches(spark: SparkSession, tables_dir: str, team: str | None = None) -> DataFrame:
    """All valid current matches of one team.  Without ``team``, the team of
    the earliest valid current match is used."""
    valid = _valid(spark, tables_dir)
    if team is None:
        first = mt.first_matches(valid, 1).select("HomeTeam").first()
        if first is None:
            return valid.limit(0)
        team = first[0]
    return mt.team_matches(valid, team)


def distinct_home_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.distinct_home_teams(_valid(spark, tables_dir))


def team_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.team_universe(_valid(spark, tables_dir))

"""The labelled feature table: each side's form going into every match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.columns import DEFAULT_CUTOFF, DEFAULT_GOAL_LINE, over_label, total_score
from matchform.operators.form import FORM_WINDOW, form_by_match, team_appearances, team_form
from matchform.schemas import FEATURES, FORM_COLUMNS, OUTCOME_COLUMNS


def wide_match_table(matches: DataFrame, line: float = DEFAULT_GOAL_LINE,
                     window: int = FORM_WINDOW, tie_cols=("match_id",)) -> DataFrame:
    """Every valid current match with all its columns, its label and both
    sides' form going in (no cutoff).  Same-day matches of a team are ordered
    by ``tie_cols``."""
    extra = [c for c in tie_cols if c != "match_id"]
    form = team_form(team_appearances(matches, extra=extra), window=window, tie_cols=tie_cols)
    wide = form_by_match(form, window=window)
    labelled = matches.withColumn("label", over_label(total_score(), line))
    form_cols = [f"homeLast{window}goals", f"awayLast{window}goals",
                 f"homeLast{window}shots_on", f"awayLast{window}shots_on"]
    return labelled.join(wide, "match_id").select(*matches.columns, "label", *form_cols)


def feature_table(matches: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                  line: float = DEFAULT_GOAL_LINE, tie_cols=("match_id",)) -> DataFrame:
    """The feature table: matches from ``cutoff`` on (applied after form, so
    early-season windows still see the previous matches), outcome columns
    dropped, any other match column carried through."""
    wide = wide_match_table(matches, line, tie_cols=tie_cols)
    kept = [c for c in matches.columns if c not in OUTCOME_COLUMNS]
    return wide.where(F.col("Date") >= F.lit(cutoff)).select(*kept, "label", *FORM_COLUMNS)


def feature_columns_only(features: DataFrame) -> DataFrame:
    """Project the declared feature columns, in order."""
    return features.select(*[F.col(f.name).cast(f.dataType) for f in FEATURES.fields])


def reference_mode_feature_table(matches: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                                 line: float = DEFAULT_GOAL_LINE) -> DataFrame:
    """The feature table with the original job's two quirks kept:

    * only teams with a home match anywhere get form; away-only teams get 0;
    * a match takes, for each of its teams, the form of *every* appearance of
      that team on the match's date, added up (so two matches of one team on
      one day each receive both form values).

    The second quirk is computed without pairing rows: the form of a team's
    appearances is summed per (team, Date) first, then looked up by that key.
    """
    universe = matches.select(F.col("HomeTeam").alias("team")).distinct()
    apps = team_appearances(matches).join(universe, "team", "left_semi")
    form = team_form(apps)
    per_day = form.groupBy("team", "Date").agg(F.sum("last5goals").alias("g"),
                                               F.sum("last5shots_on").alias("s"))
    sides = matches.select("match_id", "Date", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("HomeTeam").alias("team")),
        F.struct(F.lit("away").alias("side"), F.col("AwayTeam").alias("team")))))
    routed = sides.join(per_day, ["team", "Date"], "left").groupBy("match_id").agg(
        F.sum(F.when(F.col("side") == "home", F.col("g"))).alias("homeLast5goals"),
        F.sum(F.when(F.col("side") == "away", F.col("g"))).alias("awayLast5goals"),
        F.sum(F.when(F.col("side") == "home", F.col("s"))).alias("homeLast5shots_on"),
        F.sum(F.when(F.col("side") == "away", F.col("s"))).alias("awayLast5shots_on"))
    labelled = matches.withColumn("label", over_label(total_score(), line))
    kept = [c for c in matches.columns if c not in OUTCOME_COLUMNS]
    out = labelled.where(F.col("Date") >= F.lit(cutoff)).join(routed, "match_id")
    return out.select(*kept, "label", *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c)
                                        for c in FORM_COLUMNS])

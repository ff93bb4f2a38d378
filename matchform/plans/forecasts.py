"""Forecasts of announced fixtures: the weekly predictions of the over/under model,
and goals from each club's attack and defence."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.columns import clean_team, is_iso_date, week_start
from matchform.ml import goals, scoring
from matchform.operators import matches as mt
from matchform.operators.published import RESULT_COLUMNS, form_at_runs
from matchform.schemas import FORM_COLUMNS
from matchform.session import work_dir
from matchform.sources.tables import read_fixture_list, read_fixture_results, read_match_results

WEEKLY_COLUMNS = ["fixture_id", "run_date", "Div", "Date", "HomeTeam", "AwayTeam", *FORM_COLUMNS]


def _trimmed(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: clean_team(c) for c in ("HomeTeam", "AwayTeam")})


def weekly_form(fixtures: DataFrame, history: DataFrame, results: DataFrame) -> DataFrame:
    """Each dated fixture with its run, the Monday on or before it, and both sides'
    form from the results published before that Monday (UTC).

    ``history`` holds versions of earlier matches' results, ``results`` those of the fixtures.
    """
    fixtures = _trimmed(fixtures)
    season = results.join(fixtures.select("fixture_id", "HomeTeam", "AwayTeam"), "fixture_id") \
        .withColumnRenamed("fixture_id", "match_id")
    dated = fixtures.where(is_iso_date("Date")).withColumn("run_date", week_start(F.to_date("Date")))
    points = dated.select(F.explode(F.array("HomeTeam", "AwayTeam")).alias("team"), "run_date").distinct()
    form = form_at_runs(_trimmed(history).select(*RESULT_COLUMNS, "feed_ts"), season.select(*RESULT_COLUMNS, "feed_ts"), points)
    for side in ("home", "away"):
        own = form.select(F.col("team").alias(f"{side.title()}Team"), "run_date", F.col("last5goals").alias(f"{side}Last5goals"),
                          F.col("last5shots_on").alias(f"{side}Last5shots_on"))
        dated = dated.join(own, [f"{side.title()}Team", "run_date"], "left")
    return dated.fillna(0.0, FORM_COLUMNS).select(*WEEKLY_COLUMNS)


def weekly_fixture_predictions(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None,
                               out_path: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """The predictions that a run every Monday makes for its week's fixtures.

    Written to ``out_path``, one folder for each run.  A run replaces its own folder
    only, so repeating it changes nothing.  With ``run_date`` (a Monday) only that
    run is made; without it, all of them.  Returns the stored table.
    """
    fixtures = read_fixture_list(spark, tables_dir)
    if run_date is not None:
        week = week_start(F.to_date("Date")) == F.lit(run_date)
        # Other weeks' fixtures lend their teams to results, but get no prediction.
        fixtures = fixtures.withColumn("Date", F.when(is_iso_date("Date") & week, F.col("Date")))
    form = weekly_form(fixtures, read_match_results(spark, tables_dir), read_fixture_results(spark, tables_dir))
    scored = scoring.probabilities(model or scoring.pinned_model(spark), form, WEEKLY_COLUMNS).drop("neg_prob")
    path = out_path or work_dir(spark, "weekly_predictions")
    scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
    return spark.read.schema(scored.schema).parquet(path).select(scored.columns)


def forecast_goals(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Expected goals of both sides of every fixture, and the chance of more than 2.5 in all.

    ``matches`` are valid current matches.  A team that a league has not seen counts
    as an average one; a league without matches expects one goal a side.
    """
    strengths = goals.team_strengths(matches)
    league = strengths.where("team is null").select("Div", "level", "home_edge")
    teams = strengths.where("team is not null")
    rows = _trimmed(fixtures).select("fixture_id", "Div", "HomeTeam", "AwayTeam").join(league, "Div", "left")
    for side in ("Home", "Away"):
        own = teams.select("Div", F.col("team").alias(f"{side}Team"), F.col("attack").alias(f"{side}_attack"),
                           F.col("defence").alias(f"{side}_defence"))
        rows = rows.join(own, ["Div", f"{side}Team"], "left")
    rows = rows.fillna(0.0, ["level", "home_edge", "Home_attack", "Home_defence", "Away_attack", "Away_defence"])
    rows = rows.select("fixture_id", "Div", "HomeTeam", "AwayTeam",
                       F.exp(F.col("level") + F.col("home_edge") + F.col("Home_attack") - F.col("Away_defence")).alias("home_goals"),
                       F.exp(F.col("level") + F.col("Away_attack") - F.col("Home_defence")).alias("away_goals"))
    total = F.col("home_goals") + F.col("away_goals")
    return rows.withColumn("over_prob", 1 - F.exp(-total) * (1 + total + total * total / 2))


def fixture_goal_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals to expect in every announced fixture, from all past results of its league."""
    return forecast_goals(read_fixture_list(spark, tables_dir), mt.valid_current_matches(read_match_results(spark, tables_dir)))

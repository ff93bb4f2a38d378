"""Report and audit jobs over the match feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import matches as mt
from matchform.operators import reports as rp
from matchform.session import work_dir
from matchform.sources.sinks import write_parquet
from matchform.sources.tables import read_match_results


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.valid_current_matches(read_match_results(spark, tables_dir))


def over_rate_by_league_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.over_rate_by_league_season(_valid(spark, tables_dir))


def team_over_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.team_over_rate(_valid(spark, tables_dir))


def season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.season_standings(_valid(spark, tables_dir))


def late_results_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.late_results(read_match_results(spark, tables_dir))


def match_feed_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.feed_corrections(read_match_results(spark, tables_dir))


def validate_match_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every current match against the feed's rules.

    Writes failing current matches to ``<out_dir>/quarantine`` and the others
    to ``<out_dir>/clean`` (default: a new working folder), and returns one
    row per match and problem.
    """
    current = mt.current_results(read_match_results(spark, tables_dir))
    flagged = rp.with_problems(current).checkpoint(eager=True)
    base = out_dir or work_dir(spark, "validation")
    failing = F.size("problems") > 0
    write_parquet(flagged.where(failing), f"{base}/quarantine", mode="overwrite")
    write_parquet(flagged.where(~failing).drop("problems"), f"{base}/clean", mode="overwrite")
    return rp.problem_rows(flagged)


def approx_goal_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of total goals per league
    (Greenwald-Khanna summaries, merged across tasks)."""
    scored = _valid(spark, tables_dir).where(F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull())
    total = F.col("FTHG") + F.col("FTAG")
    q = F.percentile_approx(total, [0.5, 0.9], accuracy)
    return (scored.groupBy("Div").agg(F.count(F.lit(1)).alias("matches"), q.alias("q"))
            .select("Div", "matches", F.col("q")[0].cast("bigint").alias("median_goals"),
                    F.col("q")[1].cast("bigint").alias("p90_goals")))

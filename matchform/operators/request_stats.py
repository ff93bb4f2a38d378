"""Monitoring of the scoring service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.columns import clean_team, utc_day, utc_hour, week_start


def volume_by_client_hour(requests: DataFrame) -> DataFrame:
    """Rows and distinct requests per client and UTC hour."""
    return (requests.groupBy("client_key", utc_hour("received_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("request_id").alias("requests")))


def team_mentions(valid_elements: DataFrame) -> DataFrame:
    """One row per team named by a valid element, per side."""
    return valid_elements.select(F.explode(F.array("HomeTeam", "AwayTeam")).alias("team"))


def top_teams(valid_elements: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most mentioned teams (ties by name), with 1-based rank.

    Counting is a hash aggregate with map-side combine; the top-n is a
    bounded ``TakeOrderedAndProject``; only those n rows are ranked.
    """
    counts = team_mentions(valid_elements).groupBy("team").agg(F.count(F.lit(1)).alias("mentions"))
    top = counts.orderBy(F.col("mentions").desc(), F.col("team").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("mentions").desc(), F.col("team").asc()))
    return top.select("team", "mentions", rank.cast("int").alias("rank"))


def unseen_teams(valid_elements: DataFrame, results: DataFrame) -> DataFrame:
    """Valid elements naming, on a side, a team no match result knows
    (compared after trimming)."""
    known = results.select(F.explode(F.array(clean_team("HomeTeam"), clean_team("AwayTeam")))
                           .alias("_known")).distinct()
    sides = valid_elements.select("request_id", "pos", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("HomeTeam").alias("team")),
        F.struct(F.lit("away").alias("side"), F.col("AwayTeam").alias("team")))))
    return (sides.join(known, clean_team("team") == F.col("_known"), "left_anti")
            .select("request_id", "pos", "side", "team"))


def reject_rates(parsed: DataFrame) -> DataFrame:
    """Per client: requests, bad bodies, elements and invalid elements.

    ``parsed`` has ``client_key`` and at least one row for every request, of
    which exactly one has no ``pos`` or the first.
    """
    element = F.col("pos").isNotNull()
    return parsed.groupBy("client_key").agg(
        F.count(F.when(F.coalesce("pos", F.lit(0)) == 0, 1)).alias("requests"),
        F.count(F.when(F.col("problem") == "bad_body", 1)).alias("bad_bodies"),
        F.count("pos").alias("elements"),
        F.count(F.when(element & ~F.col("valid"), 1)).alias("invalid_elements"))


def weekly_drift(scored: DataFrame) -> DataFrame:
    """Per week of ``received_at``: requests with a valid element, valid
    elements, mean positive probability and share predicted over."""
    return scored.groupBy(week_start(utc_day("received_at")).alias("week_start")).agg(
        F.count_distinct("request_id").alias("requests"),
        F.count(F.lit(1)).alias("elements"),
        F.avg(F.col("pos_prob").cast("double")).alias("mean_pos_prob"),
        F.avg((F.col("prediction") == 1.0).cast("double")).alias("over_share"))


def approx_clients_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per UTC day."""
    return requests.groupBy(utc_day("received_at").alias("day")).agg(
        F.approx_count_distinct("client_key", rsd).alias("approx_clients"))


def approx_top_teams(valid_elements: DataFrame, n: int = 20, tracked: int = 10_000) -> DataFrame:
    """Approximate top-``n`` teams by mentions in bounded memory.

    A sketch of at most ``tracked`` teams is kept per task, and the sketches are
    merged.  With the default an estimate is within 0.03 % of all mentions.
    """
    top = F.expr(f"approx_top_k(team, {int(n)}, {int(tracked)})")
    return (team_mentions(valid_elements).where(F.col("team").isNotNull()).agg(top.alias("top"))
            .select(F.inline("top")).toDF("team", "approx_mentions"))

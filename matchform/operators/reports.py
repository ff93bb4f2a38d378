"""League reports and feed audits over current match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.columns import DEFAULT_GOAL_LINE, clean_team, is_iso_date, valid_match
from matchform.schemas import MATCH_COUNT_COLUMNS


def _scored(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull())


def over_rate_by_league_season(matches: DataFrame, line: float = DEFAULT_GOAL_LINE) -> DataFrame:
    """Per league and season: scored matches, overs, over rate, mean goals."""
    total = F.col("FTHG") + F.col("FTAG")
    return (_scored(matches).groupBy("Div", "Season")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count(F.when(total > F.lit(line), 1)).alias("overs"),
                 F.avg(total.cast("double")).alias("mean_goals"))
            .select("Div", "Season", "matches", "overs",
                    (F.col("overs") / F.col("matches")).alias("over_rate"), "mean_goals"))


def _sides(matches: DataFrame) -> DataFrame:
    """Each scored match from both teams' point of view: goals for and against."""
    return _scored(matches).select("Div", "Season", F.inline(F.array(
        F.struct(F.col("HomeTeam").alias("team"), F.col("FTHG").alias("gf"), F.col("FTAG").alias("ga")),
        F.struct(F.col("AwayTeam").alias("team"), F.col("FTAG").alias("gf"), F.col("FTHG").alias("ga")))))


def team_over_rate(matches: DataFrame, line: float = DEFAULT_GOAL_LINE) -> DataFrame:
    """Per team: its scored matches, how many went over the line, and the rate."""
    sides = _sides(matches)
    return (sides.groupBy("team")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count(F.when(F.col("gf") + F.col("ga") > F.lit(line), 1)).alias("overs"))
            .select("team", "matches", "overs", (F.col("overs") / F.col("matches")).alias("over_rate")))


def season_standings(matches: DataFrame) -> DataFrame:
    """League table per league and season with 1-based positions.

    Totals are a hash aggregate; the ranking window runs over the (small)
    table of one row per team and league-season.
    """
    table = (_sides(matches).groupBy("Div", "Season", "team")
             .agg(F.count(F.lit(1)).alias("played"),
                  F.count(F.when(F.col("gf") > F.col("ga"), 1)).alias("won"),
                  F.count(F.when(F.col("gf") == F.col("ga"), 1)).alias("drawn"),
                  F.count(F.when(F.col("gf") < F.col("ga"), 1)).alias("lost"),
                  F.sum("gf").alias("goals_for"), F.sum("ga").alias("goals_against"))
             .withColumn("points", F.col("won") * 3 + F.col("drawn")))
    order = Window.partitionBy("Div", "Season").orderBy(
        F.col("points").desc(), (F.col("goals_for") - F.col("goals_against")).desc(),
        F.col("goals_for").desc(), F.col("team").asc())
    return table.select("Div", "Season", "team", "played", "won", "drawn", "lost",
                        "goals_for", "goals_against", "points",
                        F.row_number().over(order).cast("int").alias("position"))


def late_results(results: DataFrame, late_days: float = 3.0) -> DataFrame:
    """How late matches reach the feed, per league and season.

    One aggregation per match gives both its current version and its first
    publication time; delay is first publication minus midnight UTC of Date.
    """
    rec = F.struct(*[F.col(c) for c in ("Div", "Season", "Date", "HomeTeam", "AwayTeam")])
    per_match = results.groupBy("match_id").agg(
        F.max_by(rec, F.col("feed_ts")).alias("cur"), F.min("feed_ts").alias("first_ts"))
    cur = per_match.select("match_id", "cur.*", "first_ts").where(valid_match())
    day_micros = F.lit(86400 * 1_000_000)
    midnight = F.unix_date(F.to_date(F.col("Date"), "yyyy-MM-dd")).cast("bigint") * day_micros
    delay = (F.unix_micros("first_ts") - midnight) / day_micros.cast("double")
    return (cur.select("Div", "Season", delay.alias("delay"))
            .groupBy("Div", "Season")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count(F.when(F.col("delay") > F.lit(late_days), 1)).alias("late_matches"),
                 F.max("delay").alias("max_delay_days")))


def feed_corrections(results: DataFrame) -> DataFrame:
    """Matches published in two or more versions, with first and last scores."""
    score = F.struct(F.col("FTHG"), F.col("FTAG"))
    per = results.groupBy("match_id").agg(
        F.count_distinct("feed_ts").alias("versions"),
        F.min("feed_ts").alias("first_feed_ts"), F.max("feed_ts").alias("last_feed_ts"),
        F.min_by(score, F.col("feed_ts")).alias("first"), F.max_by(score, F.col("feed_ts")).alias("last"))
    changed = ~(F.col("first.FTHG").eqNullSafe(F.col("last.FTHG"))
                & F.col("first.FTAG").eqNullSafe(F.col("last.FTAG")))
    return per.where(F.col("versions") >= 2).select(
        "match_id", "versions", "first_feed_ts", "last_feed_ts",
        F.col("first.FTHG").alias("first_FTHG"), F.col("first.FTAG").alias("first_FTAG"),
        F.col("last.FTHG").alias("last_FTHG"), F.col("last.FTAG").alias("last_FTAG"),
        changed.alias("score_changed"))


def _gt(a: str, b: str):
    return F.coalesce(F.col(a) > F.col(b), F.lit(False))


# Rule name and the condition under which a current match breaks it.
def validation_rules() -> list[tuple[str, object]]:
    spaced = F.lit(False)
    for c in ("HomeTeam", "AwayTeam"):
        spaced = spaced | F.coalesce(F.col(c).rlike(r"^\s|\s$"), F.lit(False))
    negative = F.lit(False)
    for c in MATCH_COUNT_COLUMNS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    expected = (F.when(F.col("FTHG") > F.col("FTAG"), F.lit("H"))
                .when(F.col("FTHG") < F.col("FTAG"), F.lit("A")).otherwise(F.lit("D")))
    mismatch = (F.col("FTR").isNotNull() & F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()
                & (F.col("FTR") != expected))
    return [
        ("bad_date", ~is_iso_date("Date")),
        ("team_spaces", spaced),
        ("same_teams", F.coalesce(clean_team("HomeTeam") == clean_team("AwayTeam"), F.lit(False))),
        ("missing_score", F.col("FTHG").isNull() | F.col("FTAG").isNull()),
        ("negative", negative),
        ("result_mismatch", F.coalesce(mismatch, F.lit(False))),
        ("half_exceeds_full", _gt("HTHG", "FTHG") | _gt("HTAG", "FTAG")),
        ("on_target_exceeds_shots", _gt("HST", "HS") | _gt("AST", "AS")),
    ]


def with_problems(current: DataFrame) -> DataFrame:
    """Current matches with ``problems``: the names of the rules each breaks."""
    checks = [F.when(cond, F.lit(name)) for name, cond in validation_rules()]
    return current.withColumn("problems", F.array_compact(F.array(*checks)))


def problem_rows(flagged: DataFrame) -> DataFrame:
    return flagged.select("match_id", F.explode("problems").alias("problem"))

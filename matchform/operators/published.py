"""What was known when: results as a weekly run saw them, and form from those results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.columns import is_iso_date
from matchform.operators.form import FORM_WINDOW, team_appearances
from matchform.operators.versions import latest_per_key

RESULT_COLUMNS = ["match_id", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "HST", "AST"]


def _midnight(day: Column | str) -> Column:
    """Microseconds of 00:00 UTC on a date."""
    return F.unix_date(day).cast("long") * 86_400_000_000


def version_spans(versions: DataFrame, key: str, version_col: str = "feed_ts") -> DataFrame:
    """Adds ``known_from`` and ``known_until``: a reader at time t sees this version,
    and no other of its key, if known_from < t <= known_until (microseconds; null
    means for ever)."""
    at = F.unix_micros(version_col)
    later = Window.partitionBy(key).orderBy(version_col)
    return (latest_per_key(versions, [key, version_col], version_col)
            .withColumns({"known_from": at, "known_until": F.lead(at).over(later)}))


def _latest(appearances: DataFrame, by: list[str], window: int) -> DataFrame:
    """The last ``window`` appearances of each group.

    The rank filter is applied before the shuffle as well, so each task sends at
    most ``window`` rows of a group, however large it is.
    """
    newest = Window.partitionBy(*by).orderBy(F.desc("Date"), F.desc("in_season"), F.desc("match_id"))
    return appearances.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= window).drop("_rank")


def form_at_runs(history: DataFrame, season: DataFrame, points: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Form of each (team, run_date) of ``points`` from what was published before that day.

    ``history`` and ``season`` hold published versions of results, teams trimmed,
    with the columns of RESULT_COLUMNS and ``feed_ts``; their ids are separate.  A
    result counts for a run if its last version before the run names a real date
    before it and two different teams.  On one date, results of ``season`` count as
    later than those of ``history``.  Returns team, run_date, last5goals and last5shots_on; a
    null adds 0 but uses a slot.

    Most results were settled before the first run and look the same to all of
    them.  Of these only each team's last ``window`` can matter, so they are cut to
    that before they meet the runs.
    """
    first, last = points.agg(F.min(_midnight("run_date")), F.max(_midnight("run_date"))).first()
    spans = version_spans(history, "match_id").withColumn("in_season", F.lit(0)).unionByName(
        version_spans(season, "match_id").withColumn("in_season", F.lit(1)))
    spans = spans.where(is_iso_date("Date") & (F.col("HomeTeam") != F.col("AwayTeam"))).where(
        (F.col("known_from") < F.lit(last)) & (F.coalesce("known_until", F.lit(last)) >= F.lit(first)))
    appearances = team_appearances(spans, extra=["in_season", "known_from", "known_until"]).withColumn(
        "settled", (F.col("known_from") < F.lit(first)) & (F.coalesce("known_until", F.lit(last)) >= F.lit(last))
        & (_midnight(F.to_date("Date")) < F.lit(first)))
    moving = appearances.where("not settled")
    seen = (_latest(appearances.where("settled"), ["team"], window).unionByName(moving).join(points, "team")
            .where((F.col("known_from") < _midnight("run_date"))
                   & (F.col("known_until").isNull() | (F.col("known_until") >= _midnight("run_date")))
                   & (F.to_date("Date") < F.col("run_date"))))
    return _latest(seen, ["team", "run_date"], window).groupBy("team", "run_date").agg(*[
        F.coalesce(F.sum(m), F.lit(0)).cast("double").alias(f"last{window}{m}") for m in ("goals", "shots_on")])

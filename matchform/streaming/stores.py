"""Incrementally maintained match tables.

* :class:`CurrentResults`: one row per match, the last published version.
* :class:`FormTable`: every team appearance of valid current matches with the
  team's form going in.
* :class:`FeatureStore`: the labelled feature table.

A batch reads and changes only matches with a new version, the appearances of the
teams that play or played in them, and the features of the matches these reach.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.functions.columns import DEFAULT_CUTOFF, clean_team, over_label, total_score, valid_match
from matchform.operators.form import FORM_WINDOW, team_appearances, team_form
from matchform.operators.versions import latest_per_key
from matchform.schemas import FEATURES, MATCH_RESULTS, struct
from matchform.session import checkpoint_root
from matchform.streaming.tables import ChangeTable, sized

FORM_SCHEMA = struct("match_id bigint, side string, team string, Date string, goals bigint, shots_on bigint, "
                     "last5goals double, last5shots_on double")


class CurrentResults:
    """Current-results table: the version with the latest ``feed_ts`` wins."""

    def __init__(self, spark: SparkSession, path: str):
        checkpoint_root(spark)
        self.changes = ChangeTable(spark, path, MATCH_RESULTS, ("match_id",), ("match_id",))

    def upsert(self, rows: DataFrame, batch: int) -> tuple[DataFrame, DataFrame]:
        """Merge feed rows; returns the changed matches as they were and as they are now."""
        incoming = latest_per_key(rows.select(*MATCH_RESULTS.fieldNames()), "match_id", "feed_ts").checkpoint()
        with sized(self.changes.known(incoming.select("match_id"), batch)) as known:
            old = self.changes.rows(before=batch, only=known).checkpoint()
        new = latest_per_key(old.unionByName(incoming), "match_id", "feed_ts").checkpoint()
        changed = self.changes.replace(batch, old, new)
        return old.join(changed, "match_id", "left_semi"), new.join(changed, "match_id", "left_semi")

    def table(self, only: DataFrame | None = None, columns: Sequence[str] | None = None) -> DataFrame:
        """All matches, or those whose match_id is in ``only``, with all or some ``columns``."""
        return self.changes.rows(only=only, columns=columns)


def _appearances(matches: DataFrame) -> DataFrame:
    """Both teams' appearances in those ``matches`` that are valid."""
    return team_appearances(matches.where(valid_match()).select(
        "match_id", "Date", clean_team("HomeTeam").alias("HomeTeam"), clean_team("AwayTeam").alias("AwayTeam"),
        "FTHG", "FTAG", "HST", "AST"))


class FormTable:
    """Team appearances with form going in, derived anew for a team from the first date on that a batch changes.

    A row also has the team's own figures, so a team's form follows from its rows here.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.changes = ChangeTable(spark, path, FORM_SCHEMA, ("match_id", "side", "team"), ("team",))

    def refresh(self, old: DataFrame, new: DataFrame, batch: int) -> DataFrame:
        """Update form after matches changed from ``old`` to ``new``; returns the match_ids whose rows changed.

        A team that a correction takes out of a match counts as changed, too.  Of a
        team's earlier appearances only the last few are read again, for the form after them.
        """
        first = _appearances(old).union(_appearances(new)).groupBy("team").agg(F.min("Date").alias("first"))
        with sized(first) as changed:
            before = self.changes.rows(before=batch, only=changed.select("team")).join(changed, "team").checkpoint()
        later = before.where(F.col("Date") >= F.col("first"))
        latest = Window.partitionBy("team").orderBy(F.desc("Date"), F.desc("match_id"), F.desc("side"))
        earlier = (before.where(F.col("Date") < F.col("first")).withColumn("back", F.row_number().over(latest))
                   .where(F.col("back") <= FORM_WINDOW))
        own = ["match_id", "side", "Date", "team", "goals", "shots_on"]
        apps = (later.join(old.select("match_id"), "match_id", "left_anti").select(own)
                .unionByName(_appearances(new)).checkpoint())
        form = team_form(apps.unionByName(earlier.select(own)), keep=("match_id", "side"))
        return self.changes.replace(batch, later, apps.join(form, ["match_id", "side"])).select("match_id").distinct()

    def team_form(self, only: DataFrame | None = None) -> DataFrame:
        """Form of every appearance in a valid current match, or of those in ``only`` (match_id, side, team)."""
        return self.changes.rows(only=only, columns=("match_id", "side", "Date", "team", "last5goals", "last5shots_on"))


class FeatureStore:
    """The feature table, with new rows only for matches whose values change."""

    def __init__(self, spark: SparkSession, path: str, cutoff: str = DEFAULT_CUTOFF):
        self.changes, self.cutoff = ChangeTable(spark, path, FEATURES, ("match_id",), ("match_id",)), cutoff

    def refresh(self, match_ids: DataFrame, current: CurrentResults, form: FormTable, batch: int) -> None:
        ids = match_ids.distinct().checkpoint()
        columns = [c for c in MATCH_RESULTS.fieldNames() if c in (*FEATURES.fieldNames(), "Date", "FTHG", "FTAG")]
        matches = current.table(only=ids, columns=columns).where(valid_match() & (F.col("Date") >= F.lit(self.cutoff))).checkpoint()
        sides = matches.select("match_id", F.inline(F.array(*[
            F.struct(F.lit(side).alias("side"), clean_team(team).alias("team"))
            for side, team in (("home", "HomeTeam"), ("away", "AwayTeam"))])))
        wide = form.team_form(only=sides).groupBy("match_id").agg(
            *[F.max(F.when(F.col("side") == s, F.col(f"last5{m}"))).alias(f"{s}Last5{m}")
              for m in ("goals", "shots_on") for s in ("home", "away")])
        rows = matches.withColumns({"label": over_label(total_score()), "HomeTeam": clean_team("HomeTeam"),
                                    "AwayTeam": clean_team("AwayTeam")}).join(wide, "match_id")
        with sized(self.changes.known(ids, batch)) as known:
            old = self.changes.rows(before=batch, only=known).checkpoint()
        self.changes.replace(batch, old, rows.select(*[F.col(f.name).cast(f.dataType) for f in FEATURES.fields]).checkpoint())

    def table(self) -> DataFrame:
        return self.changes.rows()

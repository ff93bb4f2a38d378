"""Team appearances and team form.

A team's *form* going into a match is the sum of its own goals (and of its
shots on target) over its previous five matches, home and away together,
across seasons.  The window counts matches, not days.  A missing figure takes
a slot and adds nothing; no history gives 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.sequence import global_positions, neighbour_aggregates, shifted_values

FORM_WINDOW = 5
SEQ_POS = "_seq_pos"
APPEARANCE_ORDER = ["team", "Date", "match_id", "side"]


def team_appearances(matches: DataFrame, measures: dict[str, tuple[str, str]] | None = None,
                     extra: list[str] | None = None) -> DataFrame:
    """Two rows per match, one per side: match_id, side, Date, team and the
    side's own figure for each measure (by default goals and shots on target).

    A generator over an array of two structs: no shuffle, no join.
    """
    measures = measures or {"goals": ("FTHG", "FTAG"), "shots_on": ("HST", "AST")}
    extra = extra or []
    home = F.struct(F.lit("home").alias("side"), F.col("HomeTeam").alias("team"),
                    *[F.col(h).alias(m) for m, (h, _) in measures.items()])
    away = F.struct(F.lit("away").alias("side"), F.col("AwayTeam").alias("team"),
                    *[F.col(a).alias(m) for m, (_, a) in measures.items()])
    return matches.select("match_id", "Date", *extra, F.inline(F.array(home, away)))


def appearance_sequence(appearances: DataFrame, tie_cols=("match_id",)) -> DataFrame:
    """Appearances with their global position in (team, Date, ties..., side) order."""
    return global_positions(appearances, ["team", "Date", *tie_cols, "side"], SEQ_POS)


def team_form(appearances: DataFrame, window: int = FORM_WINDOW,
              measures=("goals", "shots_on"), keep=("match_id", "side", "Date", "team"),
              tie_cols=("match_id",)) -> DataFrame:
    """Form going into each appearance: per measure, ``last{window}<measure>``.

    Sums over at most ``window`` previous appearances of the same team; a null
    adds 0 but uses a slot; no history gives 0.0.  Appearances on the same
    date are ordered by ``tie_cols``.
    """
    seq = appearance_sequence(appearances, tie_cols)
    sums = neighbour_aggregates(seq, "team", SEQ_POS, list(measures), range(-window, 0), ["match_id", "side", "Date"])
    return sums.select(*keep, *[F.coalesce(F.col(f"{m}_sum"), F.lit(0.0)).alias(f"last{window}{m}") for m in measures])


def rolling_sum(appearances: DataFrame, window: int = FORM_WINDOW, min_periods: int = 1,
                measures=("goals", "shots_on"), keep=("match_id", "side", "team")) -> DataFrame:
    """``rolling_<measure>``: sum over this and up to ``window - 1`` previous
    appearances of the team, null unless at least ``min_periods`` values are known."""
    seq = appearance_sequence(appearances)
    sums = neighbour_aggregates(seq, "team", SEQ_POS, list(measures), range(-(window - 1), 1), ["match_id", "side", "Date"])
    return sums.select(*keep, *[F.when(F.col(f"{m}_n") >= min_periods, F.col(f"{m}_sum")).alias(f"rolling_{m}")
                                for m in measures])


def lag_one_match(appearances: DataFrame, measures=("goals", "shots_on"),
                  keep=("match_id", "side", "team")) -> DataFrame:
    """The team's previous appearance: its match_id and own figures (null at first)."""
    seq = appearance_sequence(appearances)
    return shifted_values(seq, "team", SEQ_POS, ["match_id", *measures], 1, list(keep), "prev_")


def form_by_match(form: DataFrame, window: int = FORM_WINDOW, measures=("goals", "shots_on")) -> DataFrame:
    """Pivot per-appearance form to one row per match with home and away columns."""
    aggs = []
    for m in measures:
        for side in ("home", "away"):
            aggs.append(F.max(F.when(F.col("side") == side, F.col(f"last{window}{m}")))
                        .alias(f"{side}Last{window}{m}"))
    return form.groupBy("match_id").agg(*aggs)


def route_form_by_side(form: DataFrame, window: int = FORM_WINDOW,
                       measures=("goals", "shots_on")) -> DataFrame:
    """One row per appearance, with the team's form in its side's columns and
    0.0 in the other side's: summing a match's two rows gives its form."""
    cols = []
    for m in measures:
        for side in ("home", "away"):
            cols.append(F.when(F.col("side") == side, F.col(f"last{window}{m}"))
                        .otherwise(F.lit(0.0)).alias(f"{side}Last{window}{m}"))
    return form.select("match_id", "Date", "team", *cols)


def form_as_of(appearances: DataFrame, as_of: str, window: int = FORM_WINDOW,
               measures=("goals", "shots_on")) -> DataFrame:
    """Each team's form as of a date: its appearances before ``as_of``, the
    latest of them, and sums over its last ``window`` such appearances.

    A row is among its team's last ``window`` exactly when the row ``window``
    positions later belongs to another team (or does not exist).
    """
    before = appearances.where(F.col("Date") < F.lit(as_of))
    seq = appearance_sequence(before)
    later = seq.select((F.col(SEQ_POS) - F.lit(window)).alias(SEQ_POS), "team")
    tail = seq.join(later, [SEQ_POS, "team"], "left_anti")
    sums = tail.groupBy("team").agg(*[F.sum(m).alias(f"last{window}{m}") for m in measures])
    counts = before.groupBy("team").agg(F.count(F.lit(1)).alias("appearances"),
                                        F.max("Date").alias("last_date"))
    return counts.join(sums, "team").select(
        "team", "appearances", "last_date",
        *[F.coalesce(F.col(f"last{window}{m}"), F.lit(0)).cast("double").alias(f"last{window}{m}")
          for m in measures])


def form_before(appearances: DataFrame, points: DataFrame, window: int = FORM_WINDOW,
                measures=("goals", "shots_on"), point_key=("fixture_id", "side")) -> DataFrame:
    """Form of a team going into arbitrary (team, Date) points, such as fixtures:
    sums over its latest ``window`` appearances dated strictly before the point,
    and ``known``, how many of these there are.

    Points and appearances are numbered in one (team, Date, kind, id) order in
    which a point sorts before the same day's matches.  A point's position in
    that merged order minus its position among points alone is the number of
    appearances before it; the appearances ``1..window`` positions back in the
    appearance-only numbering, if of the same team, are its window.  Each
    point looks up those ``window`` positions with an equi-join on the unique
    key (team, position), so the appearances are shuffled once and only the
    points are multiplied.  Three global numberings; no per-team task, no pairs.
    """
    pk = list(point_key)
    apps = appearances.select("team", "Date", F.lit(1).alias("_kind"),
                              F.col("match_id").alias("_n"), F.lit("").alias("_id"), *measures)
    pts = points.select("team", "Date", F.lit(0).alias("_kind"), F.lit(0).cast("bigint").alias("_n"),
                        F.concat_ws("/", *[F.col(k).cast("string") for k in pk]).alias("_id"), *pk)
    order = ["team", "Date", "_kind", "_n", "_id"]
    merged = global_positions(
        apps.select(*order).unionByName(pts.select(*order)), order, "_p")
    merged_pts = merged.where(F.col("_kind") == 0).select("_id", "_p")
    pts_only = global_positions(pts, order, "_f")
    before = pts_only.join(merged_pts, "_id").select(
        *pk, "team", (F.col("_p") - F.col("_f")).alias("_c"))
    app_seq = global_positions(apps, order, "_g").select("team", "_g", F.lit(1).alias("_hit"), *measures)
    wanted = before.select(*pk, "team", F.explode(F.array(
        *[F.col("_c") - F.lit(k) for k in range(1, window + 1)])).alias("_g"))
    found = wanted.join(app_seq, ["team", "_g"], "left")
    sums = found.groupBy(*pk, "team").agg(F.count("_hit").alias("known"), *[F.sum(m).alias(m) for m in measures])
    return sums.select(*pk, "team", "known", *[F.coalesce(F.col(m), F.lit(0)).cast("double")
                                      .alias(f"last{window}{m}") for m in measures])

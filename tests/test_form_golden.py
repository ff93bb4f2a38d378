"""Form on small hand-built histories, with a brute-force check for a team
that holds most of the rows."""

import random

from pyspark.sql import functions as F

from matchform.operators import features as feat
from matchform.operators import form as frm
from matchform.operators import matches as mt
from matchform.schemas import MATCH_RESULTS

# A worked example: nine matches of three clubs across a season break, a late
# joiner (New Oak), a missing score and the cutoff date.  Columns: match_id,
# Date, HomeTeam, AwayTeam, FTHG, FTAG, HST, AST, then the expected label and
# home/away goals form and home/away shots form.
GOLDEN = [
    (1, "2017-08-12", "Ash", "Elm", 1, 0, 4, 2, 0, 0, 0, 0, 0),
    (2, "2017-08-19", "Elm", "Ash", 2, 2, 5, 6, 1, 0, 1, 2, 4),
    (3, "2017-08-26", "Ash", "Elm", 3, 0, 7, 1, 1, 3, 2, 10, 7),
    (4, "2017-09-09", "Elm", "Ash", 1, 1, 3, 3, 0, 2, 6, 8, 17),
    (5, "2017-09-22", "Ash", "Elm", 0, 0, 2, 2, 0, 7, 3, 20, 11),
    (6, "2017-09-23", "Elm", "Ash", 0, 4, 1, 9, 1, 3, 7, 13, 22),
    (7, "2018-08-11", "Ash", "New Oak", 2, 1, 5, 4, 1, 10, 0, 27, 0),
    (8, "2018-08-18", "New Oak", "Elm", None, 1, 3, 2, 0, 1, 3, 4, 12),
    (9, "2018-08-25", "Elm", "New Oak", 1, 1, 4, 2, 0, 2, 1, 9, 7),
]


def _results(spark, rows):
    full = []
    for (mid, date, home, away, fthg, ftag, hst, ast) in rows:
        rec = {f.name: None for f in MATCH_RESULTS.fields}
        rec.update(match_id=mid, Div="T1", Season="s", Date=date, HomeTeam=home, AwayTeam=away,
                   FTHG=fthg, FTAG=ftag, HST=hst, AST=ast)
        full.append(tuple(rec[f.name] for f in MATCH_RESULTS.fields))
    return spark.createDataFrame(full, MATCH_RESULTS).withColumn(
        "feed_ts", F.timestamp_seconds(F.col("match_id")))


def test_golden_feature_table(spark):
    results = _results(spark, [g[:8] for g in GOLDEN])
    wide = feat.wide_match_table(mt.valid_current_matches(results))
    got = {r.match_id: (r.label, r.homeLast5goals, r.awayLast5goals, r.homeLast5shots_on,
                        r.awayLast5shots_on) for r in wide.collect()}
    for g in GOLDEN:
        assert got[g[0]] == (g[8], float(g[9]), float(g[10]), float(g[11]), float(g[12])), g[0]
    features = feat.feature_table(mt.valid_current_matches(results))
    assert sorted(r.match_id for r in features.collect()) == [6, 7, 8, 9]


def test_away_only_team_gets_form(spark):
    rows = [(1, "2018-01-01", "A", "B", 2, 0, 5, 1), (2, "2018-01-08", "C", "B", 1, 3, 2, 6)]
    form = frm.team_form(frm.team_appearances(mt.valid_current_matches(_results(spark, rows))))
    got = {(r.match_id, r.side): r.last5goals for r in form.collect()}
    assert got[(2, "away")] == 0.0 and got[(1, "away")] == 0.0
    rows.append((3, "2018-01-15", "A", "B", 0, 0, 0, 0))
    form = frm.team_form(frm.team_appearances(mt.valid_current_matches(_results(spark, rows))))
    got = {(r.match_id, r.side): r.last5goals for r in form.collect()}
    assert got[(3, "away")] == 3.0


def test_reference_mode_adds_same_day_form(spark):
    # Club X plays twice on one day: the original job gives each of those
    # matches the sum of both appearances' form.
    rows = [(1, "2018-01-01", "X", "Y", 2, 0, 1, 1), (2, "2018-01-08", "X", "Z", 1, 0, 1, 1),
            (3, "2018-01-08", "W", "X", 0, 3, 1, 1)]
    ref = feat.reference_mode_feature_table(mt.valid_current_matches(_results(spark, rows)), "2018-01-01")
    got = {r.match_id: r for r in ref.collect()}
    # Form of X going into match 2 is 2, going into match 3 it is 3; both add up.
    assert got[2].homeLast5goals == 5.0
    assert got[3].awayLast5goals == 5.0
    # Y and Z never play at home: no form for them in this mode.
    assert got[2].awayLast5goals == 0.0


def test_hot_team_matches_brute_force(spark):
    """One club in most matches: positions split it over tasks; sums must
    equal a plain per-team loop."""
    rnd = random.Random(7)
    rows = []
    for i in range(1, 401):
        other = f"T{rnd.randint(1, 5)}"
        home, away = ("Hot", other) if rnd.random() < 0.5 else (other, "Hot")
        goals = None if rnd.random() < 0.05 else rnd.randint(0, 4)
        day = f"2019-{1 + (i // 28) % 12:02d}-{1 + i % 28:02d}"
        rows.append((i, day, home, away, goals, rnd.randint(0, 3), rnd.randint(0, 9), rnd.randint(0, 9)))
    results = _results(spark, rows)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        form = frm.team_form(frm.team_appearances(mt.valid_current_matches(results)))
        got = {(r.match_id, r.side): (r.last5goals, r.last5shots_on) for r in form.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    history = {}
    apps = []
    for (mid, day, home, away, hg, ag, hs, as_) in rows:
        apps.append((home, day, mid, "home", hg, hs))
        apps.append((away, day, mid, "away", ag, as_))
    for team, day, mid, side, g, s in sorted(apps, key=lambda a: (a[0], a[1], a[2])):
        prev = history.setdefault(team, [])
        last = prev[-5:]
        expect = (float(sum(x[0] or 0 for x in last)), float(sum(x[1] or 0 for x in last)))
        assert got[(mid, side)] == expect, (mid, side)
        prev.append((g, s))


def test_fixture_form_orders_ids_by_number(spark):
    from matchform.operators.form import form_before
    days = ["2020-01-01", "2020-01-01", "2020-01-02", "2020-01-03", "2020-01-04", "2020-01-05"]
    ids, goals = [99, 100, 101, 102, 103, 104], [10.0, 1.0, 0.0, 0.0, 0.0, 0.0]
    apps = spark.createDataFrame([("A", d, i, g, g) for d, i, g in zip(days, ids, goals)],
                                 "team string, Date string, match_id long, goals double, shots_on double")
    points = spark.createDataFrame([("A", "2020-02-01", 1, "home")], "team string, Date string, fixture_id long, side string")
    assert form_before(apps, points).first()["last5goals"] == 1.0

"""Weekly predictions against their SQL and worked cases; goal forecasts against the equations they solve."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from matchform.plans import forecasts
from tests.conftest import rows_of

RESULTS = "match_id long, Date string, HomeTeam string, AwayTeam string, FTHG long, FTAG long, HST long, AST long, feed_ts timestamp"
FIXTURES = "fixture_id long, Div string, Date string, HomeTeam string, AwayTeam string"


def test_repeated_runs_change_nothing(spark, small, tmp_path):
    path = str(tmp_path / "predictions")
    every = rows_of(forecasts.weekly_fixture_predictions(spark, small, out_path=path))
    monday = every[1][0][1]
    for _ in range(2):
        assert rows_of(forecasts.weekly_fixture_predictions(spark, small, out_path=path, run_date=monday)) == every
    alone = rows_of(forecasts.weekly_fixture_predictions(spark, small, run_date=monday))
    assert alone[1] == [row for row in every[1] if row[1] == monday]


def test_a_run_knows_only_what_was_published_before_it(spark):
    # Clubs, results and corrections made up for the test; 2024-08-12 and 2024-08-19 are Mondays.
    day = lambda d, hour=0: dt.datetime(2024, 8, d, hour)
    history = spark.createDataFrame([
        (1, "2024-05-01", "A ", "B", 1, 0, 5, 5, dt.datetime(2024, 5, 2)),
        (1, "2024-05-01", "A", "B", 4, 0, 5, 5, day(14)),         # corrected after the first run
        (2, "2024-05-08", "B", "A", None, 2, None, 3, day(11, 23)),
        (3, "2024-05-09", "A", "C", 7, 7, 7, 7, day(12)),         # published as the run starts: too late for it
        (4, "2024-05-10", "A", "C", 9, 9, 9, 9, dt.datetime(2024, 5, 11)),
        (4, None, "A", "C", 9, 9, 9, 9, dt.datetime(2024, 5, 12)),  # withdrawn
    ], RESULTS)
    fixtures = spark.createDataFrame([(1, "L", "2024-08-12", "A", "B"), (2, "L", "2024-08-25", " B", "A"), (3, "L", None, "A", "D"),
                                      (4, "L", "2024-08-18", "D", "E")], FIXTURES)
    results = spark.createDataFrame([(1, "2024-08-12", 3, 1, 2, 1, day(13)), (3, "2024-08-20", 8, 8, 8, 8, day(15)), (99, "2024-08-13", 1, 1, 1, 1, day(14))],
                                    "fixture_id long, Date string, FTHG long, FTAG long, HST long, AST long, feed_ts timestamp")
    got = {r.fixture_id: tuple(r)[1:2] + tuple(r)[6:] for r in forecasts.weekly_form(fixtures, history, results).collect()}
    assert got == {1: (dt.date(2024, 8, 12), 3.0, 0.0, 8.0, 5.0), 4: (dt.date(2024, 8, 12), 0.0, 0.0, 0.0, 0.0),
                   2: (dt.date(2024, 8, 19), 1.0, 4 + 2 + 7 + 3.0, 5 + 1.0, 5 + 3 + 7 + 2.0)}


def test_goal_forecasts_balance_goals_and_parameters(spark):
    rng = random.Random(3)
    teams = {"L1": "ABCDE", "L2": "AX"}
    matches = [(div, *rng.sample(teams[div], 2), rng.randrange(6), rng.randrange(4)) for div in ["L1"] * 90 + ["L2"] * 4]
    matches += [("L1", "A", "B", None, 3), ("L1", "A", "B", -1, 3), ("L3", "P", "Q", None, None)]
    df = spark.createDataFrame(matches, "Div string, HomeTeam string, AwayTeam string, FTHG long, FTAG long")
    x = {(r.Div, r.team): r for r in forecasts.goals.team_strengths(df.repartition(5)).collect()}
    assert sorted(k for k in x if k[1]) == sorted((d, t) for d, ts in teams.items() for t in ts)
    # At the optimum, every parameter equals the goals it explains less those it expects.
    rest = Counter()
    for div, home, away, scored, let_in in matches[:94]:
        h, a = x[div, home], x[div, away]
        over = scored - math.exp(h.level + h.home_edge + h.attack - a.defence), let_in - math.exp(h.level + a.attack - h.defence)
        rest.update({(div, "level"): sum(over), (div, "edge"): over[0], (div, home, "+"): over[0], (div, away, "+"): over[1],
                     (div, home, "-"): -over[1], (div, away, "-"): -over[0]})
    for (div, team), r in x.items():
        want = (rest[div, team, "+"], rest[div, team, "-"]) if team else (rest[div, "level"], rest[div, "edge"])
        assert ((r.attack, r.defence) if team else (r.level, r.home_edge)) == pytest.approx(want, abs=1e-7)

    fixtures = spark.createDataFrame([(1, "L1", None, " A", "B"), (2, "L2", "2024-08-12", "New", "A"), (3, "L9", "?", "A", "B")], FIXTURES)
    got = {r.fixture_id: r for r in forecasts.forecast_goals(fixtures, df).collect()}
    level, old = x["L2", None], x["L2", "A"]
    assert got[1].home_goals == pytest.approx(math.exp(x["L1", None].level + x["L1", None].home_edge + x["L1", "A"].attack - x["L1", "B"].defence))
    assert (got[2].home_goals, got[2].away_goals) == pytest.approx((math.exp(level.level + level.home_edge - old.defence), math.exp(level.level + old.attack)))
    assert (got[3].home_goals, got[3].away_goals, got[3].over_prob) == pytest.approx((1, 1, 1 - 5 * math.exp(-2)))


def test_every_fixture_gets_a_goal_forecast(spark, mid):
    rows = forecasts.fixture_goal_forecast(spark, mid).collect()
    assert len({r.fixture_id for r in rows}) == len(rows) == 90
    assert all(0.2 < r.home_goals < 6 and 0.2 < r.away_goals < 6 and 0 < r.over_prob < 1 for r in rows)

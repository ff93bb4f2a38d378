"""Attack and defence of every club, from the goals of past matches.

In each league, goals are Poisson with the means

    home: exp(level + home_edge + attack(home team) - defence(away team))
    away: exp(level + attack(away team) - defence(home team))

and the parameters maximise the likelihood less half the sum of their squares.
That pull towards 0 makes the answer unique and keeps clubs with few matches near
the average.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRENGTHS = "Div string, team string, attack double, defence double, level double, home_edge double"


class _League:
    """Pairs of teams with their number of matches and goals; parameters in one
    vector: level, home edge, attacks, defences."""

    def __init__(self, home: np.ndarray, away: np.ndarray, matches: np.ndarray, goals: np.ndarray, teams: int):
        self.home, self.away, self.matches, self.goals, self.teams = home, away, matches, goals, teams

    def log_means(self, x: np.ndarray) -> np.ndarray:
        attack, defence = x[2:2 + self.teams], x[2 + self.teams:]
        return x[0] + np.stack([x[1] + attack[self.home] - defence[self.away], attack[self.away] - defence[self.home]])

    def gather(self, values: np.ndarray) -> np.ndarray:
        """The transpose of ``log_means``."""
        def by_team(home: np.ndarray, away: np.ndarray) -> np.ndarray:
            return np.bincount(self.home, home, self.teams) + np.bincount(self.away, away, self.teams)
        return np.concatenate([[values.sum(), values[0].sum()], by_team(*values), -by_team(*values[::-1])])

    def loss(self, x: np.ndarray) -> float:
        eta = self.log_means(x)
        return float((self.matches * np.exp(eta) - self.goals * eta).sum() + x @ x / 2)


def _solve(times, right: np.ndarray, scale: np.ndarray, tolerance: float) -> np.ndarray:
    """Conjugate gradients with a diagonal preconditioner."""
    x, rest = np.zeros_like(right), right.copy()
    direction = near = rest / scale
    size = rest @ near
    for _ in range(20 * len(right)):
        if np.abs(rest).max() <= tolerance:
            break
        moved = times(direction)
        step = size / (direction @ moved)
        x, rest = x + step * direction, rest - step * moved
        near = rest / scale
        size, before = rest @ near, size
        direction = near + size / before * direction
    return x


def fit_league(home: np.ndarray, away: np.ndarray, matches: np.ndarray, goals: np.ndarray, teams: int) -> np.ndarray:
    """Newton's method with step halving; needs memory for the pairs and teams only.

    ``home`` and ``away`` number the teams of each pair; ``goals`` has one row for
    the home side and one for the away side.
    """
    league = _League(home, away, matches, goals, teams)
    x = np.zeros(2 + 2 * teams)
    exact = 1e-11 * max(1.0, goals.sum())
    for _ in range(100):
        means = matches * np.exp(league.log_means(x))
        slope = league.gather(means - goals) + x
        if np.abs(slope).max() <= exact:
            break
        scale = np.abs(league.gather(means)) + 1
        step = _solve(lambda v: league.gather(means * league.log_means(v)) + v, slope, scale, np.abs(slope).max() * 1e-6)
        loss, size = league.loss(x), 1.0
        while size > 1e-6 and not league.loss(x - size * step) <= loss + 1e-12 * abs(loss):
            size /= 2
        x = x - size * step
    return x


def team_strengths(matches: DataFrame) -> DataFrame:
    """Attack and defence of each team of each ``Div``, and a row without a team for
    the league's level and home edge.

    Matches without both goals, or with a negative number, are left out.  Goals are
    added up by pair of teams first, so the task that fits a league gets one row for
    each pair that met there, however many matches they played.
    """
    pairs = matches.where("FTHG >= 0 and FTAG >= 0").groupBy("Div", "HomeTeam", "AwayTeam").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("FTHG").alias("home_goals"), F.sum("FTAG").alias("away_goals"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["HomeTeam", "AwayTeam"])
        codes, teams = pd.factorize(pd.concat([rows["HomeTeam"], rows["AwayTeam"]]), sort=True)
        x = fit_league(codes[:len(rows)], codes[len(rows):], rows["matches"].to_numpy(float),
                       rows[["home_goals", "away_goals"]].to_numpy(float).T, len(teams))
        return pd.DataFrame({"Div": rows["Div"].iloc[0], "team": [None, *teams], "attack": [0.0, *x[2:2 + len(teams)]],
                             "defence": [0.0, *x[2 + len(teams):]], "level": x[0], "home_edge": x[1]})

    return pairs.groupBy("Div").applyInPandas(fit, STRENGTHS)

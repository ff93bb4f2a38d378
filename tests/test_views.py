"""SQL text of a user's own over the match views."""

from __future__ import annotations

from matchform.plans import matches
from matchform.plans.views import sql_over_views


def test_sql_over_views(spark, small):
    features = {r.match_id: r.homeLast5goals for r in matches.match_features(spark, small).collect()}
    rows = sql_over_views(spark, small).collect()
    assert {r.match_id: r.last5goals for r in rows} == features
    team = rows[0].HomeTeam
    found = sql_over_views(spark, small, "SELECT count(*) AS n FROM matches WHERE :team IN (HomeTeam, AwayTeam)", {"team": team})
    assert found.first().n == matches.team_matches(spark, small, team).count()
    # A parameter is a value, never part of the statement.
    assert sql_over_views(spark, small, "SELECT * FROM matches WHERE HomeTeam = :team", {"team": "x' OR '1' = '1"}).count() == 0

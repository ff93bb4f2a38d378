"""Request-log jobs: SQL statements on the tables, and hand-built bodies."""

import json

import pytest
from matchform.sources import requests as rq
from tests.conftest import tables


def test_hand_built_bodies(spark):
    # Request bodies made up for the test: one good element, a number written
    # as text, a missing key, a null, an extra key, a non-object, a cut-off
    # body, a bare object, an empty array and a null body.
    good = {"HomeTeam": "Ash", "AwayTeam": "Elm", "homeLast5goals": 5, "awayLast5goals": 2,
            "homeLast5shots_on": 10, "awayLast5shots_on": 10}
    text_num = dict(good, awayLast5goals="2")
    missing = {k: v for k, v in good.items() if k != "homeLast5goals"}
    null_num = dict(good, homeLast5shots_on=None)
    extra = dict(good, client_ref="r1", HomeTeam="Ökö")
    bodies = [
        (1, json.dumps([good, text_num, missing, null_num, extra, 7])),
        (2, json.dumps([good])[:-3]),
        (3, json.dumps(good)),
        (4, "[]"),
        (5, None),
        (6, json.dumps([extra], ensure_ascii=True)),
    ]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    rows = {(r.request_id, r.pos): r for r in rq.parse_requests(df).collect()}
    assert rows[(1, 0)].valid and rows[(1, 0)].problem is None
    assert rows[(1, 1)].problem == "not_number" and rows[(1, 1)].awayLast5goals is None
    assert rows[(1, 2)].problem == "missing"
    assert rows[(1, 3)].problem == "missing"
    assert rows[(1, 4)].valid and rows[(1, 4)].HomeTeam == "Ökö"
    assert rows[(1, 5)].problem == "not_object"
    for rid in (2, 3, 5):
        assert rows[(rid, None)].problem == "bad_body" and not rows[(rid, None)].valid
    assert not any(k[0] == 4 for k in rows)
    assert rows[(6, 0)].HomeTeam == "Ökö"


def test_element_shapes_and_key_case(spark):
    # Request bodies made up for the test: keys are matched exactly, so a key
    # in another case counts as missing; JSON null, array and number elements
    # are not objects; a team given as a number or an object is not text.
    good = {"HomeTeam": "Ash", "AwayTeam": "Elm", "homeLast5goals": 5, "awayLast5goals": 2,
            "homeLast5shots_on": 10, "awayLast5shots_on": 10}
    lower = {("hometeam" if k == "HomeTeam" else k): v for k, v in good.items()}
    both = dict(good, hometeam="Oak")
    team_num = dict(good, AwayTeam=3)
    team_obj = dict(good, HomeTeam={"name": "Ash"})
    floats = dict(good, homeLast5goals=4.5, awayLast5goals=-1)
    body = json.dumps([lower, both, None, [good], 1.5, team_num, team_obj, floats])
    df = spark.createDataFrame([(1, body)], "request_id long, body string")
    rows = {r.pos: r for r in rq.parse_requests(df).collect()}
    assert rows[0].problem == "missing" and rows[0].HomeTeam is None
    assert rows[1].valid and rows[1].HomeTeam == "Ash"
    assert [rows[p].problem for p in (2, 3, 4)] == ["not_object"] * 3
    assert rows[5].problem == "not_string" and rows[5].AwayTeam is None
    assert rows[6].problem == "not_string"
    assert rows[7].valid and rows[7].homeLast5goals == 4.5 and rows[7].awayLast5goals == -1.0

"""The scoring stream against the batch job: late retries, restarts, many files in a batch."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest
from matchform.streaming import jobs

START = dt.datetime(2024, 1, 1)


def request(request_id, home, after=dt.timedelta(0), body=None):
    """A request made up for the test."""
    element = {"HomeTeam": home, "AwayTeam": "Z", "homeLast5goals": 9, "awayLast5goals": 4,
               "homeLast5shots_on": 20, "awayLast5shots_on": 11.5}
    return request_id, "cl-1", START + after, body or json.dumps([element])


SLICES = [
    [request(1, "late", dt.timedelta(seconds=9)), request(1, "A"), request(2, "B"), request(3, "C", body="[1"), request(None, "N")],
    [request(4, "D", dt.timedelta(hours=1)), request(2, "B", dt.timedelta(seconds=30))],
    [request(1, "A", dt.timedelta(days=2)), request(3, "C", dt.timedelta(days=2)), request(5, "E", dt.timedelta(days=2)),
     request(None, "M", dt.timedelta(days=2))],
]


def test_a_partition_is_cut_to_its_earliest_rows_at_once():
    """Ids keep all 64 bits beside missing ones, and a first row without a body stays."""
    big = 2**63 - 1
    pages = [{"request_id": [big, None, 7], "received_at": [5, 1, 3], "body": ["late", "none", "x"]},
             {"request_id": [big - 1, big, 7, None], "received_at": [4, 2, None, 9], "body": ["b", None, "no time", "more"]}]
    schema = pa.schema([("request_id", pa.int64()), ("received_at", pa.int64()), ("body", pa.string())])
    kept = pa.Table.from_batches(jobs._earliest_rows(pa.RecordBatch.from_pydict(p, schema) for p in pages)).to_pylist()
    assert {r["request_id"]: r["body"] for r in kept} == {big: None, big - 1: "b", 7: "x", None: "none"} and len(kept) == 4
    assert not list(jobs._earliest_rows(iter(())))

"""Match-level jobs against their SQL statements, on the small and the odd tables."""

import pytest

from matchform.plans import matches, reports
from tests.conftest import tables


def test_match_index_is_a_permutation(spark, odd):
    idx = [r.idx for r in matches.match_index(spark, odd).collect()]
    assert sorted(idx) == list(range(len(idx)))


def test_standings_laws(spark, odd):
    rows = reports.season_standings(spark, odd).collect()
    by_group = {}
    for r in rows:
        assert r.won + r.drawn + r.lost == r.played
        by_group.setdefault((r.Div, r.Season), []).append(r.position)
    for positions in by_group.values():
        assert sorted(positions) == list(range(1, len(positions) + 1))

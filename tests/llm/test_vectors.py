"""Nearest neighbours and groups of vectors against all pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.llm.pivots import _close_pairs, _nearest_points, vector_groups
from matchform.llm.vectors import usable_vectors
from matchform.llm.vptree import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(spark):
    """1,200 random vectors, copies and near copies of some, and rows that can't be compared."""
    rng = np.random.default_rng(9)
    v = rng.normal(size=(1200, 16)) * rng.uniform(0.5, 2, (1200, 1))
    v[1000:1060] = v[3]
    v[1060:] = v[rng.integers(0, 20, 140)] + rng.normal(size=(140, 16)) * 0.15
    v = v.astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, x.tolist(), 0) for i, x in enumerate(v)] + [(5000 + i, x, None) for i, x in enumerate(odd)]
    return v.astype(np.float64), spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("shard_rows", [20_000, 700])
def test_nearest_equals_brute_force(spark, shard_rows):
    v, rows = vectors(spark)
    usable = usable_vectors(rows)
    got = nearest(usable, usable.where("id % 20 = 0"), k=20, shard_rows=shard_rows, query_block=16).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 1200, 20))
    for q, hits in found.items():
        scores = (v * v[q]).sum(1)
        want = sorted((i for i in range(1200) if i != q), key=lambda i: (-scores[i], i))[:20]
        assert [i for i, _ in hits] == want
        assert np.allclose([s for _, s in hits], scores[want], rtol=0, atol=1e-12)


def test_relaxed_search_still_finds_most(spark):
    v, rows = vectors(spark)
    usable = usable_vectors(rows)
    got = nearest(usable, usable.where("id % 20 = 0"), k=5, factor=1.2).collect()
    right = sum(r.score >= np.sort((v * v[r.query_id]).sum(1)[np.arange(1200) != r.query_id])[-5] - 1e-9 for r in got)
    assert right >= 0.9 * 5 * 60


@pytest.mark.parametrize("block", [4000, 50])
def test_groups_equal_all_pairs(spark, block):
    v, rows = vectors(spark)
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    close = u @ u.T >= 0.9
    np.fill_diagonal(close, False)
    group = np.arange(1200)
    for i, j in zip(*np.nonzero(close)):
        if group[i] != group[j]:
            group[group == max(group[i], group[j])] = min(group[i], group[j])
    got = {r.id: (r.n_links, r.component) for r in vector_groups(usable_vectors(rows), block=block).collect()}
    assert set(got) == set(range(1200))
    assert sum(n for n, _ in got.values()) >= 0.97 * close.sum()
    assert all(got[i][0] <= close[i].sum() for i in range(1200))
    assert sum(got[i][1] == group[i] for i in range(1200)) >= 1180


def test_too_few_vectors(spark):
    _, rows = vectors(spark)
    usable = usable_vectors(rows.where("vec_id in (0, 1, 5002)"))
    assert nearest(usable, usable).count() == 2
    assert vector_groups(usable).count() == 2
    none = usable_vectors(rows.where(F.col("vec_id") > 4999).limit(3))
    assert nearest(none, none).count() == 0 and vector_groups(none).count() == 0


def test_memory_of_groups_is_bounded():
    """A full batch against all reference points, and a list whose vectors are all close."""
    rng = np.random.default_rng(4)
    units, points = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (rng.normal(size=(n, 8)) for n in (10_000, 4096)))
    tracemalloc.start()
    order = _nearest_points(units, points, 8)
    near = np.tile(units[:1], (1500, 1))
    lists = np.tile(np.array([4095, 7, 9, 11], np.int32), (1500, 1))
    found = {pivot: sum(len(i) for i, _ in _close_pairs(near, lists, np.zeros(1500, np.int32), pivot, 0.9, 2)) for pivot in (7, 9)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000
    assert (order[:50] == np.argsort(-(units[:50] @ points.T), axis=1)[:, :8]).all()
    assert found == {7: 1500 * 1499, 9: 0}

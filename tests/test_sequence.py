"""Global positions and neighbour sums on skewed data, against brute force."""

import random

import pytest

from matchform.operators.sequence import global_positions, neighbour_aggregates, shifted_values


def test_positions_follow_the_order(spark):
    rnd = random.Random(3)
    # One group holds most rows, so range partitions split it.
    data = [("hot" if rnd.random() < 0.8 else f"g{rnd.randint(0, 9)}", rnd.randint(0, 50), i)
            for i in range(2000)]
    df = spark.createDataFrame(data, "g string, d int, k int").repartition(7)
    rows = global_positions(df, ["g", "d", "k"], "p").collect()
    ordered = sorted(data)
    assert sorted(r.p for r in rows) == list(range(len(data)))
    by_pos = {r.p: (r.g, r.d, r.k) for r in rows}
    assert [by_pos[i] for i in range(len(data))] == ordered


@pytest.mark.parametrize("chunk", [3, 7, 100_000])
def test_neighbour_sums_and_shift(spark, chunk):
    rnd = random.Random(5)
    data = [(f"g{rnd.randint(0, 2)}", i, None if rnd.random() < 0.1 else rnd.randint(0, 5))
            for i in range(300)]
    df = spark.createDataFrame(data, "g string, k long, v long")
    seq = global_positions(df, ["g", "k"], "p")
    sums = {(r.g, r.k): (r.v_sum, r.v_n)
            for r in neighbour_aggregates(seq, "g", "p", ["v"], range(-3, 0), ["k"], chunk).collect()}
    prev = {(r.k): r.prev_v for r in shifted_values(seq, "g", "p", ["v"], 1, ["k"], "prev_").collect()}
    groups = {}
    for g, k, v in sorted(data):
        groups.setdefault(g, []).append((k, v))
    for g, items in groups.items():
        for i, (k, v) in enumerate(items):
            window = [x[1] for x in items[max(0, i - 3):i] if x[1] is not None]
            expect_sum = float(sum(window)) if window else None
            assert sums[(g, k)] == (expect_sum, len(window))
            assert prev[k] == (items[i - 1][1] if i > 0 else None)

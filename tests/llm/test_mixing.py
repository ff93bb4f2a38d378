"""Shares, apportionment and mix of sources."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from matchform.llm.mixing import _step, mix_sources, repeat_documents, sainte_lague, source_targets
from tests.llm.rows import documents, odd_texts, words


def test_targets_share_out_what_a_source_cannot_take():
    assert source_targets([10, 1000, 0], [5, 2, 1], 3) == [30.0, 980.0, 0.0]


def test_seats_equal_one_by_one_dealing():
    rng = random.Random(2)
    for _ in range(50):
        shares = [rng.choice([0, 1, 5, 5, 40, rng.random() * 100]) for _ in range(rng.randrange(1, 9))]
        seats = rng.randrange(0, 60)
        want = [0] * len(shares)
        for _ in range(seats if any(shares) else 0):
            i = max(range(len(shares)), key=lambda k: (shares[k] / (2 * want[k] + 1), -k))
            want[i] += 1
        assert sainte_lague(shares, seats) == want


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(4)
    texts = odd_texts()[:-1] + [" ".join(words(rng, rng.randrange(1, 900))) for _ in range(300)]
    docs = documents(spark, texts, sources=("a", "a", "a", "b", "c", None))
    rows = mix_sources(docs, shard_words=20_000).collect()
    assert len(rows) == len(texts)
    by = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        assert r.size == len((texts[r.doc_id] or "").split())
        by.setdefault(r.source, [r.target, r.source_size, 0])[2] += r.taken
    total = sum(size for _, size, _ in by.values())
    assert abs(sum(target for target, _, _ in by.values()) - total) < 1e-6 * total
    assert all(abs(taken - target) <= 0.02 * target + 128 for target, _, taken in by.values())
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(7), shard_words=20_000).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_small_sources_meet_their_targets(spark):
    for sizes in ([20] * 50 + [2000], [1, 2, 3, 70, 5000], [1], [7, 7]):
        texts = [" ".join(["w"] * n) for n in sizes]
        docs = documents(spark, texts, sources=[f"s{i:02}" for i in range(len(texts))])
        rows = mix_sources(docs).collect()
        assert all(r.taken <= 3 * r.size and abs(r.taken - r.target) <= max(1, 0.04 * r.target) for r in rows), sizes
        assert abs(sum(r.taken for r in rows) - sum(sizes)) <= max(1, 0.02 * sum(sizes))


def test_words_taken_equal_a_walk_over_all_words(spark):
    rng = random.Random(12)
    sizes = [rng.randrange(1, 400) for _ in range(60)]
    docs = documents(spark, [" ".join(["w"] * n) for n in sizes], sources=("a", "b"))
    rows = {r.doc_id: r for r in mix_sources(docs).collect()}
    turns = {r.doc_id: r.turn for r in docs.select("doc_id", F.xxhash64(F.lit(17), "doc_id").alias("turn")).collect()}
    targets = source_targets([sum(sizes[0::2]), sum(sizes[1::2])], [5, 2], 3)
    quotas = sainte_lague(targets, round(sum(targets) / 64))
    for first, quota in enumerate(quotas):
        ids = sorted(range(first, 60, 2), key=turns.get)
        line = [i for i in ids for _ in range(sizes[i])]
        whole, rest = divmod(quota * 64, len(line))
        width = math.ceil(len(line) / math.ceil(len(line) / 64))
        blocks = math.ceil(len(line) / width)
        stride, start = _step(blocks, f"17/{'ab'[first]}/0")
        turn = [(at // width * stride + start) % blocks * width + at % width for at in range(len(line))]
        taken = Counter(i for i, t in zip(line, turn) if t < rest)
        assert {i: rows[i].taken for i in ids} == {i: whole * sizes[i] + taken[i] for i in ids}


def test_repeated_documents_follow_the_mix(spark):
    docs = documents(spark, ["a b c d"] * 60 + ["e f g h"] * 60, sources=("a",) * 60 + ("b",) * 60)
    mixed = repeat_documents(docs, mix_sources(docs))
    assert mixed.columns == docs.columns
    count = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert 70 <= count["a"] <= 102 and 18 <= count["b"] <= 52


def test_documents_without_an_id_stay_in_the_mix(spark):
    texts = [f"a{i} b c d" for i in range(60)] + ["e f g"] * 20
    docs = documents(spark, texts, sources=(None,)).withColumn("doc_id", F.expr("if(doc_id % 2 = 0, null, doc_id)"))
    mix = docs.selectExpr("doc_id", "source", "if(text like 'a%', 4L, 3L) as size", "if(text like 'a%', 4L, 6L) as taken")
    mixed = repeat_documents(docs, mix)
    assert mixed.columns == docs.columns
    assert sorted(r.text for r in mixed.where("doc_id is null").collect()) == sorted(texts[:60:2] + ["e f g"] * 20)


def test_empty_table(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert mix_sources(docs).count() == 0

"""Packing into sequences: nothing lost, no conflict, and a tight fit."""

from __future__ import annotations

import random
from collections import defaultdict

from matchform.llm.packing import best_fit, pack_documents
from tests.llm.rows import documents, odd_texts, words


def test_best_fit_equals_a_plain_search():
    rng = random.Random(5)
    pieces = sorted(((rng.randrange(1, 50), rng.choice("aab"), rng.choice([None, 1, 2, 3])) for _ in range(400)), reverse=True,
                    key=lambda p: p[0])
    chosen = best_fit(*map(list, zip(*pieces)), capacity=50, per_source=3)
    bins = []
    for (size, source, cluster), at in zip(pieces, chosen):
        fits = [50 - sum(p[0] for p in b) for b in bins if sum(p[0] for p in b) + size <= 50
                and sum(p[1] == source for p in b) < 3 and (cluster is None or all(p[2] != cluster for p in b))]
        if at == len(bins):
            assert not fits
            bins.append([])
        else:
            assert 50 - sum(p[0] for p in bins[at]) == min(fits)
        bins[at].append((size, source, cluster))


def test_every_word_is_packed_once(spark):
    rng = random.Random(6)
    texts = odd_texts() + [" ".join(words(rng, rng.randrange(1, 300))) for _ in range(200)] + ["same text here"] * 40
    rows = pack_documents(documents(spark, texts), capacity=256, pieces_per_shard=100).collect()
    room, spans = defaultdict(int), defaultdict(list)
    for r in rows:
        room[r.bin_id] += r.n_words
        spans[r.doc_id].append((r.first_word, r.n_words))
    assert max(room.values()) <= 256
    for i, t in enumerate(texts):
        at = 0
        for first, n in sorted(spans.get(i, [])):
            assert first == at
            at += n
        assert at == len((t or "").split())
    copies = [r.bin_id for r in rows if r.doc_id >= len(texts) - 40]
    assert len(set(copies)) == 40
    assert sum(room.values()) / (256 * len(room)) > 0.85


def test_few_sources_fill_their_bins(spark):
    docs = documents(spark, [" ".join(f"w{i}" for _ in range(10)) for i in range(4_000)], sources=("a",))
    bins = pack_documents(docs).groupBy("bin_id").sum("n_words").collect()
    assert len(bins) <= 4_000 * 10 / 2048 / 0.9


def test_documents_without_an_id(spark):
    docs = documents(spark, ["a b c", "d e", "f"]).selectExpr("if(doc_id = 2, -1, null) as doc_id", "text", "source", "'x' as shard", "1 as size")
    assert sorted((r.n_words, r.doc_id) for r in pack_documents(docs).collect()) == [(1, -1), (2, None), (3, None)]


def test_empty_table(spark):
    assert pack_documents(documents(spark, ["a"]).limit(0)).count() == 0

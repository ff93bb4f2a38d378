"""Near-duplicate groups against all pairs, on texts with edits of every size."""

from __future__ import annotations

import random

import pytest

from matchform.llm.minhash import near_duplicates
from tests.llm.rows import documents, odd_texts, words


def brute_force(texts, size, similarity):
    sets = []
    for t in texts:
        w = "".join(c.lower() if c.isascii() else c for c in t or "")
        w = [x for x in w.replace("\t", " ").replace("\n", " ").split(" ") if x]
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


@pytest.mark.parametrize("block", [2000, 7])
def test_groups_equal_all_pairs(spark, block):
    rng = random.Random(1)
    texts = odd_texts()
    for _ in range(12):
        base = words(rng, rng.choice([3, 8, 40, 200]))
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    rows = near_duplicates(documents(spark, texts), size=4, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute_force(texts, 4, 0.8)
    assert len(rows) == len(texts)


def test_empty_table_and_repeated_rows(spark):
    docs = documents(spark, ["a b c d e f", "x"])
    assert near_duplicates(docs.limit(0)).count() == 0
    assert [r.component_id for r in near_duplicates(docs.union(docs)).orderBy("doc_id").collect()] == [0, 0, 1, 1]


def test_copies_without_an_id_leave_their_group_whole(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (1, "A b c d e f"), (None, "a b c d e f"), (None, "x y z"),
            (5, " ".join(map(str, range(60)))), (None, " ".join(map(str, range(60)))), (4, " ".join(map(str, range(61))))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=4).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=repr) == sorted(
        [(None, 1, False), (3, 1, False), (1, 1, True), (None, 1, False), (None, None, True), (5, 4, False), (None, 4, False),
         (4, 4, True)], key=repr)

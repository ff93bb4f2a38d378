"""Cutting repeats against a count of all windows, and the merge of suffix runs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchform.llm.suffixes import _agree, cut_repeats, merge_runs, repeat_marks
from tests.llm.rows import documents, odd_texts, words


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = {}
    for doc, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out[doc] = (len(d), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(b for b, g in zip(d, gone) if not g))
    return out


def test_merge_equals_sorting():
    rng = random.Random(10)
    for count in range(6):
        plain = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(rng.randrange(30))) for _ in range(count)]
        runs = [([_agree(a, b, 0) for a, b in zip([b"", *r], r)], [b[_agree(a, b, 0):] for a, b in zip([b"", *r], r)]) for r in plain]
        merged = [(plain[k][i], shared) for k, i, shared in merge_runs(runs)]
        want = sorted(x for r in plain for x in r)
        assert merged == [(b, _agree(a, b, 0)) for a, b in zip([b"", *want], want)]


@pytest.mark.parametrize("most", [256, 1])
def test_cuts_equal_brute_force(spark, most):
    rng = random.Random(11)
    passage = " ".join(words(rng, 70, 5000))
    texts = odd_texts() + ["ab" * 300, "x" * 450, "é" * 150 + "y"]
    for i in range(60):
        parts = words(rng, rng.randrange(1, 200), 5000)
        if i % 3 == 0:
            parts.insert(rng.randrange(len(parts)), passage[rng.randrange(100):len(passage) - rng.randrange(100)])
        texts.append(" ".join(parts))
        if i % 5 == 0:
            parts[len(parts) // 2] = "edited"
            texts += [texts[-1], " ".join(parts)]
    rows = cut_repeats(documents(spark, texts), most=most).collect()
    got = {r.doc_id: (r.n_bytes, sum(s["end"] - s["start"] for s in r.spans), len(r.spans), bytes(r.kept)) for r in rows}
    assert got == brute_force(texts, 200)


@pytest.mark.parametrize("size", [60, 150, 199])
def test_short_passage_in_many_documents_is_not_sorted_in_one_place(spark, size):
    rng = random.Random(size)
    passage = "".join(rng.choices("abcdefgh ", k=size))
    texts = [" ".join(words(rng, 40, 10**6)) + passage + " ".join(words(rng, 40, 10**6)) for _ in range(1500)]
    docs = documents(spark, texts).selectExpr("doc_id as id", "text")
    marks = repeat_marks(docs, 200, 256).where("sorted").groupBy("anchor").count()
    assert (marks.agg(F.max("count")).first()[0] or 0) <= 512


def test_empty_table(spark):
    assert cut_repeats(documents(spark, ["a"]).limit(0)).count() == 0

"""Source divergence against a plain count over all rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from matchform.llm.divergence import source_divergence
from tests.llm.rows import SCHEMA, odd_texts


def plain(rows, least, top=50):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= least]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, own = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for source, p in own.items():
            pairs = {other: sum(abs(p[t] - q[t]) for t in kept) for other, q in own.items() if other != source}
            terms = {t: p[t] - whole[t] for t in kept if groups[source][t] and p[t] > whole[t]}
            for part, values in (("pair", pairs), ("term", terms)):
                order = sorted(values, key=lambda item: (-values[item], item.encode()))
                out |= {(lang, source, part, item, values[item], rank) for rank, item in enumerate(order, 1)
                        if part == "pair" or rank <= top}
    return out


def corpus():
    rng = random.Random(9)
    rows = [(t, None, "odd") for t in odd_texts()[:-1]]
    words = ["Straße", "été", "ÉTÉ", "don't", "A1b", "naïve", *(f"t{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(9))]
    for i in range(300):
        source = f"s{min(rng.randrange(9), rng.randrange(9))}"
        text = " ".join(words[min(rng.randrange(len(words)), rng.randrange(len(words)))] for _ in range(rng.randrange(40)))
        rows += [(text, ("en", "de", "")[i % 3], source)] * (1 + (i % 50 == 0) * 20)
        rows += [(text, ("en", "de", "")[i % 3], None)] * (i % 7 == 0)
    return rows + [("only here", "xx", "one"), ("only there", "xx", "two"), (None, "yy", None)]


@pytest.mark.parametrize("sizes", [{}, {"block": 3, "shard": 7, "top": 4}])
def test_equals_plain_counts(spark, sizes):
    rows = corpus()
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], SCHEMA)
    docs = docs.withColumnRenamed("n_chars", "count").withColumnRenamed("doc_id", "term")
    found = [tuple(r) for r in source_divergence(docs, least=12, **sizes).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, 12, sizes.get("top", 50))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0

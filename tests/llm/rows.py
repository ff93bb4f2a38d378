"""Small corpora that the tests of the corpus operators build."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, sources=("a", "b", None), langs=("en",)):
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, no letters, unusual characters, and a very long text."""
    rng = random.Random(3)
    return [None, "", " \t\n", "one", "12 34", "Ünï \U0001f600 çodé\x00 x", " ".join(words(rng, 30_000))]

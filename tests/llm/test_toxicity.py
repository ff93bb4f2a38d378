"""The toxicity model on held-out texts with invented insults."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from matchform.llm.toxicity import fit_toxicity, fold, toxicity_score, train
from tests.llm.rows import documents, odd_texts, words


def labelled(n, seed):
    rng = random.Random(seed)
    texts, toxic = [], []
    for i in range(n):
        parts = words(rng, rng.randrange(5, 120))
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            parts.insert(rng.randrange(len(parts)), rng.choice(["grumblefuss", "snortwaddle"]) + rng.choice(["", "s", "ish"]))
        texts.append(" ".join(parts))
    return texts, toxic


def test_held_out_accuracy_and_misspellings():
    model = train(*labelled(400, 1))
    texts, toxic = labelled(200, 2)
    assert sum((s >= 0.7) == bool(y) for s, y in zip(model.scores(texts), toxic)) >= 190
    assert model.scores(["you grumblefus", "w1 w2 w3"]).round().tolist() == [1, 0]


def test_scores_of_odd_texts_and_missing_labels(spark):
    docs = documents(spark, odd_texts())
    labels = spark.createDataFrame([(0, 1, 1), (1, 1, 0), (None, 1, 1), (2, 0, None)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        model = fit_toxicity(docs, known, fold(F.col("doc_id"), 3) == 1)
        scores = [r[0] for r in docs.select(toxicity_score(F.col("text"), model)).collect()]
        assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)

"""Language identification on held-out texts of two invented languages."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from matchform.llm import language
from matchform.llm.language import fit_languages, predict_language
from tests.llm.rows import documents, odd_texts


def text(rng, syllables):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(4, 60)))


def test_held_out_accuracy(spark):
    rng = random.Random(8)
    kinds = {"xa": ["ka", "lo", "mi", "ra"], "xb": ["sch", "ung", "mi", "ß"]}
    texts = [text(rng, kinds[("xa", "xb")[i % 2]]) for i in range(300)]
    docs = documents(spark, texts, langs=("xa", "xb"))
    model = fit_languages(docs.where("doc_id < 200"))
    rows = docs.where("doc_id >= 200").select("lang", predict_language(F.col("text"), model).alias("p")).collect()
    assert sum(r.p.lang == r.lang for r in rows) >= 98


def test_odd_texts_and_nothing_to_learn_from(spark):
    docs = documents(spark, odd_texts(), langs=("en", None))
    for model in (fit_languages(docs), fit_languages(docs.limit(0))):
        rows = [r.p for r in docs.orderBy("doc_id").select(predict_language(F.col("text"), model).alias("p")).collect()]
        assert [r.lang for r in rows[:3]] + [rows[4].lang] == ["und"] * 4
        assert all(0 <= r.score <= 1 for r in rows)


def test_numbers_that_are_no_letters_and_clashing_columns(spark):
    docs = documents(spark, ["½ ② 7 _", "aé"]).withColumnRenamed("source", "score").withColumnRenamed("n_chars", "bucket")
    rows = docs.orderBy("doc_id").select("*", predict_language(F.col("text"), fit_languages(docs)).alias("p")).collect()
    assert [r.p.lang for r in rows] == ["und", "en"]


def test_long_texts_are_counted_piece_by_piece(monkeypatch):
    rng = random.Random(3)
    texts = [text(rng, ["ab", "Öf", "İ", "x"]) * 3 for _ in range(20)] + ["", "a", "ab"]
    want = sum(np.bincount(language.gram_buckets(t), minlength=language.BUCKETS) for t in texts)
    for piece in (1, 3, 50, 1000):
        monkeypatch.setattr(language, "_PIECE", piece)
        assert (language.gram_counts(texts) == want).all()

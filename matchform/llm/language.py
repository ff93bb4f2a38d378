"""Language identification: naive Bayes over hashed character n-grams.

Counts of n-grams per language are summed by Spark over all training texts.
The table of log-probabilities has a fixed number of buckets and one column per
language; it is broadcast, and texts are scored in batches with numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 15
SIZES = (2, 3)
UNKNOWN = "und"
#: Characters whose n-grams are held at once.
_PIECE = 1 << 19
_FACTORS = np.random.default_rng(5).integers(1, 2**63, max(SIZES), dtype=np.uint64) | np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def gram_buckets(text: str) -> np.ndarray:
    """Bucket of every character n-gram of a text in lower case."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    parts, h = [], np.zeros(len(code), np.uint64)
    for n in range(1, min(max(SIZES), len(code)) + 1):
        h = h[:len(code) - n + 1] + code[n - 1:] * _FACTORS[n - 1]
        if n in SIZES:
            parts.append((h * _SPREAD) >> np.uint64(49))
    return np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def gram_counts(texts: Iterable[str]) -> np.ndarray:
    """How often each bucket occurs in all texts; long texts are counted piece by piece."""
    counts, held, size = np.zeros(BUCKETS, np.int64), [], 0
    for text in texts:
        lower, more = text.lower(), max(SIZES) - 1
        for at in range(0, max(len(lower) - more, 1), _PIECE):
            if at:  # the n-grams in the characters that two pieces share were counted before
                counts -= np.bincount(gram_buckets(lower[at:at + more]), minlength=BUCKETS)
            held.append(gram_buckets(lower[at:at + _PIECE + more]).astype(np.uint16))
            size += len(held[-1])
            if size > _PIECE:
                counts += np.bincount(np.concatenate(held), minlength=BUCKETS)
                held, size = [], 0
    return counts + np.bincount(np.concatenate(held), minlength=BUCKETS) if held else counts


@dataclass(frozen=True)
class LanguageModel:
    """``log_p[b, l]``: log-probability of bucket b in language l; ``prior[l]``: of the language."""

    languages: list[str]
    log_p: np.ndarray
    prior: np.ndarray

    def predict(self, texts) -> tuple[list[str], np.ndarray]:
        """Likeliest language of each text and its probability; ``und`` and 0 without a letter."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i, text in enumerate(texts):
            if not self.languages or not has_letter(text):
                continue
            short = len(text) < BUCKETS // 8
            odds = self.prior + (self.log_p[gram_buckets(text)].sum(0) if short else gram_counts([text]) @ self.log_p)
            p = np.exp(odds - odds.max())
            best = int(p.argmax())
            names[i], scores[i] = self.languages[best], p[best] / p.sum()
        return names, scores


def fit_languages(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit on all rows of (text, lang) whose ``lang`` is not null and whose text has a letter.

    The driver gets one count per language and bucket, of which there are ``BUCKETS``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            own: dict[str, list[str]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                if has_letter(text):
                    own.setdefault(lang, []).append(text)
            for lang, parts in own.items():
                seen[lang] = seen.get(lang, 0) + gram_counts(parts)
                texts[lang] = texts.get(lang, 0) + len(parts)
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + 1)), pa.array(np.append(used, -1)), pa.array(np.append(counts[used], texts[lang]))],
                ["lang", "bucket", "n"])

    rows = (docs.select("text", "lang").where("lang is not null").mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    languages = sorted(set(rows["lang"]))
    at = {lang: i for i, lang in enumerate(languages)}
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[rows["bucket"], [at[lang] for lang in rows["lang"]]] = rows["n"]
    prior, counts = table[-1], table[:-1] + smoothing
    if not languages:
        return LanguageModel([], counts, prior)
    return LanguageModel(languages, np.log(counts / counts.sum(0)), np.log(prior / prior.sum()))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """(lang, score) of whole texts: a learned language and its probability.

    Null texts and texts without a letter, and all texts if nothing was
    learned, are ``und`` with a score of 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return predict(text)

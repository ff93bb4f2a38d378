"""Toxicity classifier on bags of character n-grams.

A passage is the average of the vectors of its character n-grams, and a linear
softmax on top gives its score; vectors and softmax are trained together.  A
misspelt or inflected word that was never seen shares most n-grams, and so most
of its vector, with the word it resembles.  A text scores as its most toxic
passage, so an insult in a long text isn't averaged away.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
DIM = 8
SIZES = (3, 4, 5)
#: Characters of a passage.
PASSAGE = 12
_BREAK = re.compile(r"\W+")
_FACTORS = np.random.default_rng(11).integers(1, 2**63, max(SIZES), dtype=np.uint64) | np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def gram_buckets(text: str | None) -> np.ndarray:
    """Buckets of the n-grams that start at each character, one row per n.

    Everything but letters, digits and underscores is one space.  N-grams don't
    reach across a space, but may begin or end with one.  Bucket 0 means none.
    """
    plain = f" {_BREAK.sub(' ', (text or '').lower()).strip()} "
    code = np.frombuffer(plain.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    out = np.zeros((len(SIZES), len(code)), np.uint16)
    spaces = np.concatenate(([0], np.cumsum(code == 32)))
    h = np.zeros(len(code), np.uint64)
    for n in range(1, min(max(SIZES), len(code)) + 1):
        count = len(code) - n + 1
        h = h[:count] + code[n - 1:] * _FACTORS[n - 1]
        if n in SIZES:
            inside = spaces[n - 1:n - 1 + count] == spaces[1:1 + count]
            out[SIZES.index(n), :count] = np.maximum((h * _SPREAD) >> np.uint64(48), 1) * inside
    return out


def _best_passage(buckets: np.ndarray, weights: np.ndarray) -> tuple[int, float]:
    """Start and mean weight of the passage with the highest mean; 0 and 0.0 without n-grams."""
    total = np.concatenate(([0.0], np.cumsum(weights[buckets].sum(0, dtype=np.float64))))
    count = np.concatenate(([0], np.cumsum((buckets > 0).sum(0))))
    width = min(PASSAGE, buckets.shape[1])
    mean = (total[width:] - total[:-width]) / np.maximum(count[width:] - count[:-width], width)
    at = int(mean.argmax())
    return at, float(mean[at])


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: what an n-gram of each bucket adds to a passage's log-odds; ``bias``: the
    log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def scores(self, texts) -> np.ndarray:
        """Probability of the toxic label for each text; null counts as empty."""
        odds = np.array([self.bias + _best_passage(gram_buckets(t), self.weights)[1] for t in texts], np.float64)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _first_weights(bags: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Log-odds of the toxic label given a bucket, to choose the first passages."""
    seen = np.zeros((2, BUCKETS))
    for bag, label in zip(bags, y):
        seen[label, np.unique(bag)] += 1
    base = y.mean()
    weights = np.log((seen[1] + 5 * base) / (base * (seen.sum(0) + 5)))
    weights[0] = 0
    return weights.astype(np.float32)


def train(texts: list[str | None], toxic: list[int], steps: int = 400, batch: int = 256,
          rate: float = 0.03, decay: float = 1e-3, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors and softmax together with Adam.

    Each pass learns from the passage of every text that currently looks most
    toxic: in toxic texts that is the cause of the label, in others the likeliest
    mistake.  Both labels weigh the same in total.  Without examples, or with
    clean ones only, every score is about 0; with toxic ones only, about 1.
    """
    y = np.asarray(toxic, np.int64)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 20.0 if len(y) and y[0] == 1 else -20.0)
    bags = [gram_buckets(t) for t in texts]
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (BUCKETS, DIM)).astype(np.float32),
              rng.normal(0, 0.5, (DIM, 2)).astype(np.float32), np.zeros(2, np.float32)]
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    weight = (len(y) / (2 * np.bincount(y, minlength=2)))[y]
    weights, step = _first_weights(bags, y), 0
    while step < steps:
        passages = []
        for bag in bags:
            at = _best_passage(bag, weights)[0]
            part = bag[:, at:at + PASSAGE].ravel()
            passages.append(part[part > 0])
        turns = np.concatenate([rng.permutation(len(y)) for _ in range(4)])
        for rows in np.array_split(turns, -(-len(turns) // batch)):
            index = np.concatenate([passages[r] for r in rows]).astype(np.int64)
            sizes = np.array([len(passages[r]) for r in rows])
            owner = np.repeat(np.arange(len(rows)), sizes)
            share = 1 / np.maximum(sizes, PASSAGE)
            vectors = params[0][index]
            mean = np.stack([np.bincount(owner, vectors[:, d], len(rows)) for d in range(DIM)], 1) * share[:, None]
            logits = mean @ params[1] + params[2]
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            p *= weight[rows, None] / len(rows)
            back = ((p @ params[1].T) * share[:, None])[owner]
            grads = [np.stack([np.bincount(index, back[:, d], BUCKETS) for d in range(DIM)], 1), mean.T @ p, p.sum(0)]
            step += 1
            for k, grad in enumerate(grads):
                first[k] += 0.1 * (grad - first[k])
                second[k] += 0.001 * (grad * grad - second[k])
                move = (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                params[k] -= (rate * (move + decay * params[k])).astype(np.float32)
        weights = params[0] @ (params[1][:, 1] - params[1][:, 0])
        weights[0] = 0
    return ToxicityModel(weights.astype(np.float32), float(params[2][1] - params[2][0]))


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, max_per_label: int = 2500) -> ToxicityModel:
    """Fit on labelled documents outside the fold ``held_out`` (a condition on doc_id).

    ``max_per_label`` bounds the documents used of each label: the first by a
    hash of their id.  Labels other than 0 and 1 are left out; of repeated
    labels of one document the highest counts.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out)
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    first = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_label)
             for label in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(first[0].union(first[1])), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of whole texts, from 0 to 1; null counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return score(text)

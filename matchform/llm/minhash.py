"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

A document's set of word shingles is summed up by one register per bucket: the
bucket's hash function is minimised over the set, and of the minimum only the
count of leading zeros and a few mantissa bits are kept.  Four registers fill a
64-bit band.  Documents that share a band are candidates; their similarity is
estimated from equal registers, corrected for registers that agree by chance,
and pairs that pass are compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import checkpointed, mix, sorted_groups
from matchform.llm.components import connected_components

REGISTERS = 128
MANTISSA_BITS = 10
_RNG = np.random.default_rng(20)
_FLIPS = _RNG.integers(0, 2**63, REGISTERS, dtype=np.uint64)
_FACTORS = _RNG.integers(1, 2**63, REGISTERS, dtype=np.uint64) | np.uint64(1)
_PLACES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_CACHED_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, size: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if len(words) < size:
        size = len(words)
    count = len(words) - size + 1
    total = sum(hashes[j:j + count] * _PLACES[j] for j in range(size))
    return np.unique(mix(total + np.uint64(size)))


def registers(hashes: np.ndarray) -> np.ndarray:
    """Compressed minimum of each bucket's hash function over a non-empty set."""
    low = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096, None]
        low = np.minimum(low, ((part ^ _FLIPS) * _FACTORS).min(0))
    fraction, exponent = np.frexp(low.astype(np.float64) + 1)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return (np.clip(64 - exponent, 0, 63).astype(np.uint16) << MANTISSA_BITS) | mantissa


def estimate_jaccard(equal: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers of sets of sizes n and m.

    Unrelated minima fall into one cell with a probability of about the cell's
    mean relative width, 0.72 / 2**MANTISSA_BITS, times n*m / (n+m)**2.
    """
    chance = 0.72 / (1 << MANTISSA_BITS) * n * m / (n + m) ** 2
    return (equal - chance) / (1 - chance)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, digest of the shingle set, bands) for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            counts, digests, bands = [], [], []
            for text in batch.column("text").to_pylist():
                own = shingles(text, size, known)
                counts.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                bands.append(registers(own).view(np.int64) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(
        run, "id long, n_shingles long, digest binary, bands array<long>")


def _links(size: int, similarity: float):
    """Confirmed links that connect what is similar within each block of candidates."""
    share = np.float64(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for group in sorted_groups(batches, "work"):
            ids = group.column("id").to_numpy()
            side = group.column("side").to_numpy()
            sketches = np.stack([np.asarray(b, np.int64) for b in group.column("bands").to_pylist()]).view(np.uint16)
            sets = [shingles(t, size, known) for t in group.column("text").to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            parent = np.arange(len(ids))
            src, dst = [], []
            for i in range(1, len(ids)):
                near = np.flatnonzero((parent[:i] != parent[i]) & ((side[:i] != side[i]) | (side[i] == 0))
                                      & (np.minimum(sizes[:i], sizes[i]) >= share * np.maximum(sizes[:i], sizes[i])))
                if not len(near):
                    continue
                equal = (sketches[near] == sketches[i]).mean(1)
                near = near[estimate_jaccard(equal, sizes[near], sizes[i]) >= share - 0.2]
                for j in near:
                    if parent[j] == parent[i]:
                        continue
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if both >= share * (sizes[i] + sizes[j] - both) - 1e-9:
                        src.append(ids[i])
                        dst.append(ids[j])
                        parent[parent == parent[i]] = parent[j]
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return run


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8, block: int = 2000) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Takes (doc_id, text); other columns are ignored.  Returns one row per input
    row: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (whether that is the document itself).  Null, empty and
    blank texts have no shingles and link with nothing.  A row without a doc_id is
    put in the group of the documents with an equal set, but never stands for it;
    if there is none, its component_id is null and it is kept.

    Documents with equal sets are collapsed first, so only different sets are
    compared.  Documents connected by shared bands form a cluster of candidates;
    clusters of over ``block`` sets (or 4 million shingles) are compared in pairs
    of blocks, so no task holds more than two blocks.  A block returns only links
    that join what wasn't joined yet.
    """
    base = checkpointed(sketch(docs, size))
    sets = checkpointed(base.where("digest is not null and id is not null").groupBy("digest")
                        .agg(F.min(F.struct("id", "n_shingles", "bands")).alias("first"))
                        .select("digest", "first.*"))
    bands = sets.select("id", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    edges = bands.join(shared, ["band", "value"]).select(F.col("id").alias("src"), F.col("low").alias("dst"))
    clusters = connected_components(edges)

    members = clusters.join(sets.select("id", "n_shingles", "bands"), "id")
    blocks = (members.groupBy("component")
              .agg(F.ceil(F.greatest(F.count(F.lit(1)) / block, F.sum("n_shingles") / 4e6)).cast("int").alias("blocks")))
    members = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    work = (members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("id", "bands",
                    F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("work"),
                    F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1)
                    .otherwise(2).alias("side")))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = (work.join(texts, "id").repartition("work").sortWithinPartitions("work", "id")
             .mapInArrow(_links(size, similarity), "src long, dst long"))
    linked = connected_components(found)

    groups = (sets.select("digest", "id").join(linked, "id", "left")
              .select("digest", F.coalesce("component", "id").alias("component_id")))
    return (base.select("id", "n_shingles", "digest").join(groups, "digest", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))

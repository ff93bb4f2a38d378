"""Mix sources to target weights by apportioning equal blocks of words.

Every source gets a target share of the mix.  The mix is cut into blocks of
equal size, which Sainte-Laguë's rule deals to the sources (each block goes to
the highest quotient target / (2 * blocks so far + 1)), and again to the shards
of each source.  A shard then takes its documents' words as often as its quota
covers them, and for the rest of the quota a seeded choice of its blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import checkpointed, word_count


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Split the sum of all sizes by weight, at most ``most`` times a source's own size.

    What a source can't take goes to the others by weight, until none is above.
    """
    targets, open_, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0], float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def sainte_lague(shares: Sequence[float], seats: int, limits: Sequence[int] | None = None) -> list[int]:
    """Seats dealt one by one to the highest quotient share / (2 * seats so far + 1).

    Equal quotients favour the earlier entry; ``limits`` bound an entry's seats.
    All quotients above a common threshold are dealt at once, which gives the
    same seats as dealing them singly.
    """
    share = np.asarray(shares, np.float64)
    limit = np.full(len(share), seats, np.int64) if limits is None else np.asarray(limits, np.int64)
    limit = np.where(share > 0, limit, 0)
    seats = min(seats, int(limit.sum()))
    if seats <= 0:
        return [0] * len(share)

    def above(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((share / quotient + 1) / 2).astype(np.int64), limit)

    low, high = float(share[share > 0].min()) / (2 * seats + 3), float(share.max()) * 2
    for _ in range(200):
        middle = math.sqrt(low * high)
        if above(middle).sum() > seats:
            low = middle
        else:
            high = middle
    out = above(high)
    while out.sum() < seats:
        quotient = np.where(out < limit, share / (2 * out + 1), -1)
        out[int(quotient.argmax())] += 1
    return out.tolist()


def _step(blocks: int, seed: str) -> tuple[int, int]:
    """A seeded stride, coprime to the number of blocks, and start: they order all blocks at random."""
    draw = int.from_bytes(hashlib.blake2b(seed.encode(), digest_size=16).digest(), "big")
    stride = 1 + draw % max(1, min(blocks - 1, 2**31))
    while math.gcd(stride, blocks) != 1:
        stride = stride % blocks + 1
    return stride, (draw >> 64) % blocks


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, block: int = 64,
                shard_words: int = 1 << 20, seed: int = 17) -> DataFrame:
    """Words that a mix of all sources takes from each document.

    Takes (doc_id, text, source).  Sources in code point order, a null source
    last, get ``weights`` in turn, repeating; together they share as many words
    as there are.  No source gives more than ``most`` times its words.

    Returns doc_id, source, size (its words), source_size, target (its source's)
    and taken (words the mix takes, repeats counted; never over ``most`` times
    size).  Sources without words have a target of 0.  Repeated rows are mixed
    like separate documents.  The same rows and seed give the same mix.

    Blocks have ``block`` words.  If a source's target is under 32 blocks, all
    sources are dealt smaller ones, so that each can come within a few per cent
    of its target; a source of a few words then gets its share to the word.

    One row per shard comes to the driver: a source has a shard for each
    ``shard_words`` words, at most 1,024.
    """
    sizes = checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                                     word_count(F.col("text")).alias("size")))
    sources = [tuple(r) for r in sizes.groupBy("source").agg(F.sum("size")).collect()]
    sources.sort(key=lambda r: (r[0] is None, (r[0] or "").encode("utf-8", "surrogatepass")))
    targets = source_targets([s for _, s in sources], [weights[i % len(weights)] for i in range(len(sources))], most)
    dealt = max(1, min([block, *(int(t // 32) for t in targets if t > 0)]))
    seats = sainte_lague(targets, round(sum(targets) / dealt))
    spark = docs.sparkSession
    quotas = spark.createDataFrame(
        [(name, size, target, quota, min(1024, 1 + size // shard_words))
         for (name, size), target, quota in zip(sources, targets, seats)],
        "name string, source_size long, target double, quota long, shards int")
    keyed = (sizes.join(quotas, F.col("source").eqNullSafe(F.col("name")))
             .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")).cast("int")))

    held: dict[str | None, list[tuple[int, int]]] = {}
    for name, shard, size in keyed.groupBy("source", "shard").agg(F.sum("size")).collect():
        held.setdefault(name, []).append((shard, size))
    plan = []
    for (name, _), quota in zip(sources, seats):
        shards = sorted(held.get(name, []))
        own = sainte_lague([s for _, s in shards], quota, [math.floor(most * s / dealt) for _, s in shards])
        for (shard, size), blocks in zip(shards, own):
            if not size:
                continue
            width = -(-size // -(-size // block))  # of at most ``block`` words, and nearly equal
            count = -(-size // width)
            whole, rest = divmod(blocks * dealt, size)
            stride, start = _step(count, f"{seed}/{name}/{shard}")
            plan.append((name, shard, whole, rest // width, rest % width, width, count, stride, start))
    plans = spark.createDataFrame(plan, "at_source string, at_shard int, whole long, part long, tail long, width long, "
                                        "blocks long, stride long, start long")

    # Words of a shard form one line in seeded order of the documents; the running sum places them on it.
    line = (keyed.select("*", F.xxhash64(F.lit(seed), "doc_id").alias("turn"))
            .selectExpr("*", "sum(size) over (partition by source, shard order by turn, doc_id, size "
                             "rows unbounded preceding) - size as first"))
    # The first ``part`` blocks in seeded order are taken, and the first ``tail`` words of the next.
    inside = F.expr("""
        case when part + tail > 0 and size > 0 then
          aggregate(sequence(first div width, (first + size - 1) div width), 0L, (sum, k) ->
            sum + greatest(0L, least(k * width + case when pmod(k * stride + start, blocks) < part then width
                                                      when pmod(k * stride + start, blocks) = part then tail else 0L end,
                                     first + size) - greatest(k * width, first)))
        else 0L end""")
    return (line.join(plans, F.col("source").eqNullSafe(F.col("at_source")) & (F.col("shard") == F.col("at_shard")), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce(F.col("whole") * F.col("size") + inside, F.lit(0)).cast("long").alias("taken")))


def repeat_documents(docs: DataFrame, mix: DataFrame, seed: int = 17) -> DataFrame:
    """The mix as documents: each appears as often as the mix takes it.

    The fraction left over, taken / size less the whole repeats, is the chance
    of one more, drawn from a hash of the document's id.  Documents without an id
    share what the mix takes from those of their source and size, and draw by
    their text.
    """
    def alike(size: Column) -> Column:
        return F.when(F.col("doc_id").isNull(), F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(), size))

    taken = (mix.where("size > 0").groupBy(F.col("doc_id").alias("__id"), alike(F.col("size")).alias("__alike"))
             .agg((F.sum("taken") / F.sum("size")).alias("__ratio")).where("__ratio > 0"))
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), F.lit("repeat"), "text")).otherwise(
        F.xxhash64(F.lit(seed), F.lit("repeat"), F.col("doc_id").cast("long")))
    times = F.floor(F.col("__ratio") + F.pmod(draw, F.lit(1 << 30)) / (1 << 30)).cast("int")
    return (docs.withColumn("__like", alike(word_count(F.col("text"))))
            .join(taken, F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("__like").eqNullSafe(F.col("__alike")))
            .withColumn("__times", times).where("__times > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
            .select(docs.columns))

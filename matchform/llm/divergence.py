"""How the sources of each language differ in their use of words.

Identical texts of a language are put together first, with the number of copies
in each source, so a text is split into terms once however often it was copied;
its counts are then weighted by the copies.  A source uses most terms never, and
for those its share is a constant.  Pairs of sources are therefore compared on
the terms that occur in one of them, in blocks of sources and terms, and the
constant difference is added for the rest.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.common import checkpointed, sorted_groups

#: A term is a run of letters A-Z and characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[A-Za-z\x80-\xFF]+")
SHARES_OF = 1_000_000_000
#: Counts, and texts remembered, that a task holds before it sends them on.
_HELD = 1_000_000


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sends each text of a task once; its further copies are only counted, by source."""
    more: dict[bytes, Counter] = {}

    def counted() -> pa.RecordBatch:
        rows = [(digest, source, n) for digest, own in more.items() for source, n in own.items()]
        more.clear()
        return _rows([r[0] for r in rows], None, [r[1] for r in rows], [r[2] for r in rows], None)

    for batch in batches:
        digests, langs, sources, texts = [], [], [], []
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            digest = hashlib.blake2b(text, digest_size=16, key=hashlib.md5(lang.encode()).digest()).digest()
            if digest in more:
                more[digest][source] += 1
                continue
            more[digest] = Counter()
            for column, value in zip((digests, langs, sources, texts), (digest, lang, source, text)):
                column.append(value)
        yield _rows(digests, langs, sources, [1] * len(texts), texts)
        if len(more) > _HELD:
            yield counted()
    yield counted()


def _rows(digests, langs, sources, copies, texts) -> pa.RecordBatch:
    empty = [None] * len(digests)
    return pa.RecordBatch.from_arrays(
        [pa.array(digests, pa.binary()), pa.array(langs or empty, pa.string()), pa.array(sources, pa.string()),
         pa.array(copies, pa.int64()), pa.array(texts or empty, pa.binary())], ["digest", "lang", "source", "copies", "text"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Splits each text once and counts its terms for every source that has it."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    last, lang, text, sources = None, None, None, Counter()

    def add() -> None:
        terms = Counter(TERM.findall(text.lower()))
        for source, copies in sources.items():
            own, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            own.update(terms if copies == 1 else {t: n * copies for t, n in terms.items()})
            docs.update(terms.keys() if copies == 1 else dict.fromkeys(terms, copies))

    def flush() -> Iterator[pa.RecordBatch]:
        for (own_lang, source), (own, docs) in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([own_lang] * len(own), pa.string()), pa.array([source] * len(own), pa.string()),
                 pa.array(list(own), pa.string()), pa.array(list(own.values()), pa.int64()),
                 pa.array([docs[t] for t in own], pa.int64())], ["lang", "source", "term", "count", "docs"])
        counts.clear()

    for batch in batches:
        for digest, *row in zip(*(batch.column(c).to_pylist() for c in ("digest", "lang", "source", "copies", "text"))):
            if digest != last:
                if last is not None:
                    add()
                last, lang, text, sources = digest, row[0], row[3], Counter()
            sources[row[1]] += row[2]
        if sum(len(own) for own, _ in counts.values()) > _HELD:
            yield from flush()
    if last is not None:
        add()
    yield from flush()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs): occurrences of each term, and documents that hold it.

    Takes (text, lang, source); nulls count as ''.  All rows of a language's term are in one partition.
    """
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = (rows.mapInArrow(_collapse, "digest binary, lang string, source string, copies long, text binary")
             .repartition("digest").sortWithinPartitions("digest", F.col("text").isNull()))
    return (texts.mapInArrow(_count, "lang string, source string, term string, count long, docs long")
            .repartition("term", "lang")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), exact for up to 2 * 10^14 words.

    The factor is applied in two steps, so that no product exceeds 64 bits.
    """
    over = F.greatest(total + 5 * terms, F.lit(1))
    high, low = 32_000, SHARES_OF // 32_000
    first = (count + 5) * high
    return F.lit(1) + F.call_function("div", first, over) * low + F.call_function("div", (first % over) * low, over)


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of differences for each pair of sources in a block, as far as they aren't the pair's constant."""
    for group in sorted_groups(batches, "work"):
        sources = group.column("source").combine_chunks().dictionary_encode()
        terms = group.column("term").combine_chunks().dictionary_encode()
        row, names = sources.indices.to_numpy(), sources.dictionary
        used = terms.is_valid().to_numpy(zero_copy_only=False)
        rare, side = (np.zeros(len(names), np.int64) for _ in range(2))
        rare[row] = group.column("rare").to_numpy()
        side[row] = group.column("side").to_numpy()
        table = np.repeat(rare[:, None], len(terms.dictionary), 1)
        table[row[used], terms.indices.drop_null().to_numpy()] = group.column("share").to_numpy()[used]
        everywhere = int(group.column("terms").to_numpy().max()) - table.shape[1]
        a, b, value = [], [], []
        for i in range(len(names) - 1):
            others = i + 1 + np.flatnonzero((side[i + 1:] != side[i]) | (side[i] == 0))
            a.append(np.full(len(others), i))
            b.append(others)
            value.append(np.abs(table[others] - table[i]).sum(1) + everywhere * np.abs(rare[others] - rare[i]))
        if a:
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays(
                [group.column("lang").combine_chunks().take(pa.array(np.zeros(len(a), np.int64))), names.take(pa.array(a)),
                 names.take(pa.array(b)), pa.array(np.concatenate(value))], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least: int = 30, top: int = 50, block: int = 128, shard: int = 4096) -> DataFrame:
    """Differences between the sources of each language, and the terms that a source overuses.

    Takes (text, lang, source); nulls count as '', other columns are ignored, and
    repeated rows are documents of their own.  A language keeps the terms that
    occur in at least ``least`` of its documents.  A term's share of a source, in
    billionths, is smoothed by 5 occurrences.

    Returns (lang, source, part, item, value, rank), ranked from 1 by falling
    value, then item.  Part ``pair`` has each other source of the language with
    the sum of differences over all kept terms (0 without any).  Part ``term``
    has the ``top`` terms whose share is the furthest above the language's.

    Pairs are compared in tasks of at most about twice ``block`` sources and
    ``shard`` terms.  Its result grows with the square of a language's sources.
    """
    same = Window.partitionBy("term", "lang")
    used = checkpointed(term_counts(docs).withColumn("docs", F.sum("docs").over(same)).withColumn("in_lang", F.sum("count").over(same))
                        .where(F.col("docs") >= least).drop("docs"))
    kept = used.groupBy("lang", "term").agg(F.max("in_lang").alias("in_lang"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_size"))
    sizes = used.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = checkpointed(groups.join(langs, "lang", "left").join(sizes, ["lang", "source"], "left").na.fill(0)
                          .withColumn("rare", _share(F.lit(0), F.col("size"), F.col("terms"))))
    shares = (used.join(groups, ["lang", "source"])
              .withColumn("share", _share(F.col("count"), F.col("size"), F.col("terms"))))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = (shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                           (F.col("share") - _share(F.col("in_lang"), F.col("lang_size"), F.col("terms"))).alias("value"))
             .where("value > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))

    # Each source also appears once in every shard, so that it meets those without any of its terms.
    cuts = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"),
                                      F.greatest(F.ceil(F.max("terms") / shard), F.lit(1)).cast("int").alias("shards"))
    every = (groups.join(cuts, "lang").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
             .select("lang", "source", "rare", F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("share"),
                     "blocks", "shard", F.when(F.col("shard") == 0, F.col("terms")).otherwise(0).alias("terms")))
    cells = (shares.join(cuts, "lang")
             .select("lang", "source", "rare", "term", "share", "blocks",
                     F.pmod(F.xxhash64("term"), F.col("shards")).cast("int").alias("shard"), F.lit(0).alias("terms")))
    work = (every.unionByName(cells).withColumn("own", F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("lang", "source", "rare", "term", "share", "terms",
                    F.xxhash64("lang", "shard", F.least("own", "other"), F.greatest("own", "other")).alias("work"),
                    F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side")))
    apart = (work.repartition("work").sortWithinPartitions("work")
             .mapInArrow(_distances, "lang string, source string, item string, value long")
             .select("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"), "value")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = (apart.select("lang", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
                          .alias("pair"), "value")
             .select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
             .withColumn("rank", F.row_number().over(best)))
    return pairs.unionByName(above)

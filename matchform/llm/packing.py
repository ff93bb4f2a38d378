"""Pack documents into training sequences: best fit under conflicts.

A sequence (bin) has room for a fixed number of words.  Pieces go, largest
first, into the bin whose free room fits tightest, unless the bin already holds
a copy of the piece or enough of its source.  Open bins are kept by free room;
each carries a bitmap of its duplicate clusters and one of its sources, and the
search moves on to the next larger room until a bin fits and has no conflict.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import checkpointed, sorted_groups, word_count

def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[int]:
    """Bin of each piece, for pieces in the order in which they are placed.

    A bin takes one piece of a cluster (None: no cluster) and ``per_source``
    pieces of a source, or a quarter more than the source's share of full bins if
    that is higher: else few sources with short texts would leave bins empty.  No
    size may exceed ``capacity``.
    """
    source_at: dict = {}
    full = max(1, -(-sum(sizes) // capacity))
    limits = {source: max(per_source, -(-5 * n // (4 * full))) for source, n in Counter(sources).items()}
    bits = max(limits.values(), default=1).bit_length()  # that count a source's pieces in a bin's source bitmap
    repeated = [c for c, n in Counter(clusters).items() if n > 1 and c is not None]
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}
    rooms: list[dict[tuple[int, int], list[int]]] = [{} for _ in range(capacity + 1)]
    filled, bins, out = 0, 0, []  # bit r of filled: rooms[r] has a bin
    for size, source, cluster in zip(sizes, sources, clusters):
        shift = bits * source_at.setdefault(source, len(source_at))
        bit = cluster_bit.get(cluster, 0)
        later, room, held = filled >> size, 0, None
        while later and held is None:
            room = size + (later & -later).bit_length() - 1
            held = next((k for k in rooms[room] if not k[1] & bit
                         and (k[0] >> shift) & ((1 << bits) - 1) < limits[source]), None)
            later &= later - 1
        if held is None:
            room, held, chosen = capacity, (0, 0), bins
            bins += 1
        else:
            chosen = rooms[room][held].pop()
            if not rooms[room][held]:
                del rooms[room][held]
                if not rooms[room]:
                    filled ^= 1 << room
        out.append(chosen)
        left = room - size
        if left:
            rooms[left].setdefault((held[0] + (1 << shift), held[1] | bit), []).append(chosen)
            filled |= 1 << left
    return out


def pack_documents(docs: DataFrame, cluster: Column | None = None, capacity: int = 2048, per_source: int = 8,
                   pieces_per_shard: int = 8192) -> DataFrame:
    """Place every word of every document into a bin of ``capacity`` words.

    Takes (doc_id, text, source) and a column that is equal for duplicates; by
    default the text in lower case.  Documents over ``capacity`` are cut into
    full pieces and a rest.  Returns one row per piece: bin_id, position in the
    bin, doc_id, first_word (from 0) and n_words.  Texts without words have no
    row.  Repeated rows are packed like copies, into different bins.  Documents
    without an id are packed, too; their doc_id stays null.

    Pieces are dealt to shards of about ``pieces_per_shard`` by a hash, and each
    shard is packed by itself, so a large source or group of copies is spread
    over all shards.
    """
    key = F.xxhash64(F.lower("text")) if cluster is None else cluster
    sizes = checkpointed(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.col("source").isNull().alias("no_source"), key.cast("string").alias("cluster"),
        word_count(F.col("text")).alias("size")))
    pieces = (sizes.where("size > 0")
              .withColumn("piece", F.explode(F.expr(f"sequence(0L, (size - 1) div {capacity})")))
              .selectExpr("doc_id", "source", "no_source", "cluster", f"piece * {capacity} as first_word",
                          f"least({capacity}, size - piece * {capacity}) as n_words"))
    total = sizes.agg(F.sum(F.ceil(F.col("size") / capacity))).first()[0] or 0
    shards = max(1, -(-int(total) // pieces_per_shard))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "shard"):
            doc, first, size = (group.column(c).to_numpy() for c in ("doc_id", "first_word", "n_words"))
            unnamed = group.column("no_id").to_numpy()
            sources = list(zip(group.column("source").to_pylist(), group.column("no_source").to_pylist()))
            clusters = [None if c is None else (c, int(f)) for c, f in zip(group.column("cluster").to_pylist(), first)]
            chosen = np.array(best_fit(size.tolist(), sources, clusters, capacity, per_source), np.int64)
            order = np.argsort(chosen, kind="stable")
            starts = np.flatnonzero(np.diff(chosen[order], prepend=-1))
            position = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
            shard = group.column("shard")[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array((shard << 32) + chosen[order]), pa.array(position.astype(np.int32)), pa.array(doc[order], mask=unnamed[order]),
                 pa.array(first[order]), pa.array(size[order])],
                ["bin_id", "position", "doc_id", "first_word", "n_words"])

    return (pieces.withColumn("shard", F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("cluster", "n_words")), "first_word"),
                                              F.lit(shards)))
            .withColumns({"no_id": F.col("doc_id").isNull(), "doc_id": F.coalesce("doc_id", F.lit(0))})
            .repartition("shard").sortWithinPartitions("shard", F.desc("n_words"), "no_id", "doc_id", "first_word", "source", "cluster")
            .mapInArrow(run, "bin_id long, position int, doc_id long, first_word long, n_words long"))

"""Near-duplicate vectors by a pivot-permutation index.

A sample of the vectors serves as reference points.  Every vector is described
by its nearest reference points in order of nearness, and entered in the list of
each.  Vectors that share enough reference points are candidates and are
compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import checkpointed, sorted_groups
from matchform.llm.components import connected_components


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _nearest_points(units: np.ndarray, points: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of each vector's ``nearest`` reference points, the nearest first.

    Only a few vectors at a time are compared with all points, so memory doesn't
    grow with the number of vectors times that of points.
    """
    order = np.empty((len(units), nearest), np.int32)
    for at in range(0, len(units), 256):
        order[at:at + 256] = np.argsort(-(units[at:at + 256] @ points.T), axis=1, kind="stable")[:, :nearest]
    return order


def _close_pairs(units: np.ndarray, lists: np.ndarray, side: np.ndarray, pivot: int, cosine: float,
                 shared: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Both orders of each pair with a cosine of ``cosine`` or more that shares
    ``shared`` reference points, the first of them ``pivot``.

    Pairs come in portions of bounded size, however many are close.
    """
    for at in range(0, len(units), 256):
        first, second = np.nonzero(units[at:at + 256] @ units.T >= cosine - 1e-12)
        first += at
        for cut in range(0, len(first), 1 << 16):
            i, j = first[cut:cut + (1 << 16)], second[cut:cut + (1 << 16)]
            keep = (i != j) & ((side[i] != side[j]) | (side[i] == 0))
            i, j = i[keep], j[keep]
            same = lists[i][:, :, None] == lists[j][:, None, :]
            # A pair that shares several reference points is counted in the list of the first of them.
            earlier = same & (lists[i] < pivot)[:, :, None]
            keep = (same.sum((1, 2)) >= shared) & ~earlier.any((1, 2))
            yield i[keep], j[keep]


def vector_groups(vectors: DataFrame, cosine: float = 0.9, list_rows: int = 100, nearest: int = 8, shared: int = 2,
                  max_pivots: int = 4096, block: int = 4000) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, and group them by links.

    Takes (id, v), v an array of doubles of one length, finite and not zero, ids
    distinct.  Returns id, n_links (vectors linked directly) and component (the
    smallest id reachable).

    The reference points are the first vectors by a hash of their id: one for
    each ``list_rows`` different vectors, at least 16 and at most ``max_pivots``.
    Every vector is indexed under its ``nearest`` ones, and pairs that share
    ``shared`` are compared.  Equal vectors are collapsed first.  Lists of more
    than ``block`` vectors are compared in pairs of blocks.  A task returns one
    row per vector, not one per pair.
    """
    same = checkpointed(vectors.groupBy("v").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("copies")))
    count = same.count()
    pivots = [r["v"] for r in same.orderBy(F.xxhash64("low"), "low").limit(min(max_pivots, max(16, count // list_rows))).collect()]
    points = vectors.sparkSession.sparkContext.broadcast(_unit(np.array(pivots, np.float64)) if pivots else None)
    nearest = min(nearest, max(1, len(pivots)))
    shared = min(shared, nearest)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order = _nearest_points(_unit(_matrix(batch.column("v"))), points.value, nearest)
            yield batch.append_column("pivots", pa.FixedSizeListArray.from_arrays(pa.array(order.ravel()), nearest).cast(pa.list_(pa.int32())))

    indexed = checkpointed(same.mapInArrow(describe, "v array<double>, low long, copies long, pivots array<int>"))
    entries = indexed.withColumn("pivot", F.explode("pivots"))
    sizes = indexed.select(F.explode("pivots").alias("pivot")).groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    work = (entries.join(F.broadcast(sizes), "pivot")
            .withColumn("own", F.pmod(F.xxhash64("low"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("pivot", F.xxhash64("pivot", F.least("own", "other"), F.greatest("own", "other")).alias("work"),
                    F.signum(F.col("other") - F.col("own")).cast("int").alias("side"), "low", "copies", "v", "pivots"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "work"):
            ids, side, copies = (group.column(c).to_numpy() for c in ("low", "side", "copies"))
            units, lists, pivot = _unit(_matrix(group.column("v"))), _matrix(group.column("pivots")), group.column("pivot")[0].as_py()
            links, label, src, dst = np.zeros(len(ids), np.int64), np.arange(len(ids)), [], []
            for i, j in _close_pairs(units, lists, side, pivot, cosine, shared):
                links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
                apart = (i > j) & (label[i] != label[j])
                for a, b in zip(i[apart], j[apart]):
                    if label[a] != label[b]:
                        src.append(ids[a])
                        dst.append(ids[b])
                        label[label == label[a]] = label[b]
            used = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids[used], np.array(src, np.int64)])),
                 pa.array(np.concatenate([links[used], np.zeros(len(src), np.int64)])),
                 pa.array([None] * len(used) + dst, pa.int64())], ["id", "links", "other"])

    found = checkpointed(work.repartition("work").sortWithinPartitions("work", "low")
                         .mapInArrow(compare, "id long, links long, other long"))
    groups = connected_components(found.where("other is not null").select(F.col("id").alias("src"), F.col("other").alias("dst")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (same.join(links, same["low"] == links["id"], "left").drop("id")
               .join(groups, F.col("low") == groups["id"], "left")
               .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "low").alias("component")))
    return vectors.join(classes, "v").select("id", "n_links", "component")

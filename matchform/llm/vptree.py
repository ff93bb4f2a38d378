"""Nearest neighbours by largest inner product, with a vantage-point tree per shard.

A vantage-point tree splits points by their distance to one of them.  Inner
products become distances by one more coordinate that gives all indexed vectors
the same length; queries get 0 there.  A subtree is skipped if the triangle
inequality rules out anything nearer than what a query has found so far.  The
factor relaxes this: at 1 the search is exact, above 1 it skips more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import sorted_groups

LEAF = 512


@dataclass
class Node:
    """``rows`` in a leaf; otherwise a vantage point, the radius that halves the rest, and both halves."""

    rows: np.ndarray | None = None
    point: np.ndarray | None = None
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def build(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Node:
    if len(rows) <= LEAF:
        return Node(rows=rows)
    point = points[rows[rng.integers(len(rows))]]
    distance = np.sqrt(((points[rows] - point) ** 2).sum(1))
    order = np.argsort(distance, kind="stable")
    half = len(rows) // 2
    return Node(point=point, radius=float(distance[order[half]]), inner=build(points, rows[order[:half]], rng),
                outer=build(points, rows[order[half:]], rng))


class Shard:
    """The tree over one shard's vectors, searched by many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, factor: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.longest, self.factor = ids[order], vectors[order], longest, factor
        rest = np.sqrt(np.maximum(longest ** 2 - (self.vectors ** 2).sum(1), 0))
        self.root = build(np.column_stack([self.vectors, rest]), np.arange(len(ids)), np.random.default_rng(1))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
        """The k largest (inner product, id) of each query, its own id left out, ties to smaller ids."""
        self.queries, self.own, self.k = np.column_stack([queries, np.zeros(len(queries))]), ids, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.rows = np.full((len(ids), k), -1)
        self._visit(self.root, np.arange(len(ids)))
        return [sorted(((s, int(self.ids[r])) for s, r in zip(scores, rows) if r >= 0), key=lambda x: (-x[0], x[1]))
                for scores, rows in zip(self.scores, self.rows)]

    def _visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.rows is not None:
            self._scan(node.rows, active)
            return
        distance = np.sqrt(((self.queries[active] - node.point) ** 2).sum(1))
        inside = distance < node.radius
        self._visit(node.inner, active[inside])
        self._visit(node.outer, active[~inside])
        # What a query has found so far bounds the distance of anything still worth finding.
        worst = np.sqrt(np.maximum((self.queries[active] ** 2).sum(1) + self.longest ** 2
                                   - 2 * self.scores[active].min(1), 0)) / self.factor + 1e-9
        self._visit(node.outer, active[inside & (node.radius - distance <= worst)])
        self._visit(node.inner, active[~inside & (distance - node.radius <= worst)])

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        rows = np.sort(rows)
        near = self.queries[active, :-1] @ self.vectors[rows].T
        near[self.own[active][:, None] == self.ids[rows][None, :]] = -np.inf
        better = np.flatnonzero(near.max(1) >= self.scores[active].min(1) - 1e-9)
        for i in better:
            q = active[i]
            # Rows are ordered by id, so the first of equal products are those with the smaller ids.
            keep = np.flatnonzero(near[i] >= max(np.partition(near[i], -self.k)[-self.k] if len(rows) > self.k else -np.inf,
                                                 self.scores[q].min()) - 1e-9)
            keep = keep[near[i][keep] > -np.inf]
            exact = (self.vectors[rows[keep]] * self.queries[q, :-1]).sum(1)
            scores, found = np.append(self.scores[q], exact), np.append(self.rows[q], rows[keep])
            order = np.lexsort((np.where(found < 0, len(self.ids), found), -scores))[:self.k]
            self.scores[q], self.rows[q] = scores[order], found[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, shard_rows: int = 20_000,
            query_block: int = 1024) -> DataFrame:
    """The k vectors with the largest inner product for each query, itself left out.

    Both tables hold (id, v), v an array of doubles of one length without nulls.
    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id; if
    there are fewer than k others, all of them.  Equal ids count as one vector.

    Vectors are dealt to shards of about ``shard_rows``.  Queries are packed into
    blocks, and every block goes to every shard, where it is searched as it comes
    in; a task holds one shard and one block.
    """
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.sqrt(F.expr("aggregate(v, 0D, (s, x) -> s + x * x)"))).alias("norm")).first()
    shards = max(1, -(-size["n"] // shard_rows))
    longest = float(size["norm"] or 0) * (1 + 1e-12)
    blocks = max(1, -(-queries.count() // query_block))
    data = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(-1).cast("long").alias("block"), "id", "v")
    asked = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                           F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).alias("block"), "id", "v")

    def matrix(table: pa.Table) -> np.ndarray:
        column = table.column("v").combine_chunks()
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for group in sorted_groups((_keyed(b) for b in batches), "key"):
            ids = group.column("id").to_numpy()
            if group.column("block")[0].as_py() < 0:
                ids, first = np.unique(ids, return_index=True)
                tree, shard = Shard(ids, matrix(group)[first], longest, factor), group.column("shard")[0].as_py()
            elif tree is not None and shard == group.column("shard")[0].as_py():
                found = tree.search(ids, matrix(group), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array([[{"score": s, "vec_id": i} for s, i in x] for x in found],
                                             pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])))],
                    ["query_id", "found"])

    return (data.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "block", "id")
            .mapInArrow(run, "query_id long, found array<struct<score:double,vec_id:long>>")
            .groupBy("query_id").agg(F.flatten(F.collect_set("found")).alias("found"))
            .select("query_id", F.posexplode(F.expr(f"""
                slice(transform(array_sort(transform(found, f -> struct(-f.score as low, f.vec_id as vec_id))),
                                f -> struct(f.vec_id as vec_id, -f.low as score)), 1, {k})""")).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def _keyed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Adds ``key``, which differs between neighbouring (shard, block) groups."""
    shard, block = batch.column("shard").to_numpy(), batch.column("block").to_numpy()
    return batch.append_column("key", pa.array(shard * (1 << 32) + block + 1))

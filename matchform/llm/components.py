"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (both.join(low, "src").where("dst > src")
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.where("src <> dst").union(low.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge, as (id, component).

    ``edges`` holds two long columns, ``src`` and ``dst``; direction, repeats,
    loops and nulls don't matter.  A component is named by its smallest id.

    Each round links every node to the smallest node around it, from both ends
    (alternating large and small stars), until nothing moves.  The number of
    rounds grows with the logarithm of the longest path.
    """
    current = checkpointed(edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = checkpointed(_small_star(_large_star(current)))
    own = current.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("id"), F.col("dst").alias("component")).union(own)

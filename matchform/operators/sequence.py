"""Ordered sequences without a single-task window.

A window partitioned by a group key sends every row of a group to one task; a
group holding a large share of the data (one very busy team, one date) would
then be processed serially.  These operators number rows in one global order
instead:

1. ``orderBy`` range-partitions the rows by the full sort key, with bounds
   sampled from the data, so a large group is split over many tasks.
2. Each row gets its partition id and its index inside the partition.  The
   result is checkpointed so the numbering is fixed and lineage is cut.
3. Per-partition row counts (one row per partition, a size bounded by the
   partition count) give each partition's offset through a broadcast join.

With a group's rows contiguous in the order, "the k-th previous row of the
same group" is simply position ``p - k`` with the same group value.  A sequence
window becomes an equi-join on (position, group), a unique key and so free of
skew, or a window over chunks of positions of a fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import checkpoint_root

_PART = "_seq_part"
_RID = "_seq_rid"


def global_positions(df: DataFrame, order: Sequence[str | Column], pos_col: str = "pos") -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in the given total order.

    ``order`` must make the order unique (include a key as the last column).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = df.columns
    tagged = (df.orderBy(*order)
              .select(*[F.col(c) for c in cols],
                      F.spark_partition_id().alias(_PART),
                      F.monotonically_increasing_id().alias(_RID))
              .checkpoint(eager=True))
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local_index = F.col(_RID) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), _PART)
            .select(*[F.col(c) for c in cols], (F.col("_off") + local_index).alias(pos_col)))


def neighbour_aggregates(seq: DataFrame, group: str | Sequence[str], pos_col: str, values: Sequence[str],
                         offsets: range, keep: Sequence[str], chunk: int = 100_000) -> DataFrame:
    """For each row at position p, sum and count the non-null ``values`` of the
    rows at positions ``p + k`` (k in ``offsets``, none above 0) that belong to the same group.

    Returns the ``group`` column or columns, ``keep`` columns plus ``<v>_sum`` (null when no value)
    and ``<v>_n`` (non-null values found) for each value.

    Positions are cut into chunks, and the last rows of a chunk are copied to the
    next one.  A window over a group's rows in one chunk then sees all that it
    needs, so one shuffle moves each row about once and a large group is split.
    """
    group = [group] if isinstance(group, str) else group
    reach = -offsets[0]
    own = F.floor(F.col(pos_col) / chunk)
    rows = seq.select(*group, *keep, pos_col, *[F.col(v).cast("double").alias(v) for v in values],
                      F.explode(F.when(F.col(pos_col) % chunk >= chunk - reach, F.array(own, own + 1))
                                .otherwise(F.array(own))).alias("_chunk"))
    near = Window.partitionBy("_chunk", *group).orderBy(pos_col).rowsBetween(offsets[0], offsets[-1])
    found = [c for v in values for c in (F.sum(v).over(near).alias(f"{v}_sum"), F.count(v).over(near).alias(f"{v}_n"))]
    return (rows.select(*group, *keep, (F.col("_chunk") == own).alias("_own"), *found)
            .where("_own").drop("_own"))


def shifted_values(seq: DataFrame, group: str, pos_col: str, columns: Sequence[str],
                   shift: int, keep: Sequence[str], prefix: str) -> DataFrame:
    """Attach the ``columns`` of the row ``shift`` positions earlier in the same
    group (null when there is none), named ``prefix + column``."""
    src = seq.select((F.col(pos_col) + F.lit(shift)).alias(pos_col), F.col(group),
                     *[F.col(c).alias(prefix + c) for c in columns])
    return seq.select(*keep, pos_col, group).join(src, [pos_col, group], "left") \
        .select(*keep, *[prefix + c for c in columns])

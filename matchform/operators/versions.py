"""Latest and earliest versions of keyed records.

Both are hash aggregates with a map-side partial step: the copies of one key
collapse to a single row before the shuffle, so a key with very many copies
(re-deliveries, retries) never sends them all to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_count(cols: list[str]):
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNull().cast("int")
    return total


def latest_per_key(df: DataFrame, key: str | list[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows tied on (key, version) should be identical copies; if they are not,
    the one with the fewest nulls wins, so the choice never depends on order.
    Rows with a null version never win over a versioned row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    rec = F.struct(*[F.col(c) for c in others])
    order = F.struct(F.col(version_col), -_null_count(others))
    picked = df.groupBy(*keys).agg(F.max_by(rec, order).alias("_rec"))
    return picked.select(*keys, *[F.col("_rec")[c].alias(c) for c in others])


def earliest_per_key(df: DataFrame, key: str | list[str], version_col: str,
                     copies_col: str | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``version_col``.

    With ``copies_col`` set, also counts the rows that share the key.  Among
    rows tied on the version, the one with the fewest nulls is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    rec = F.struct(*[F.col(c) for c in others])
    order = F.struct(F.col(version_col), _null_count(others))
    aggs = [F.min_by(rec, order).alias("_rec")]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    picked = df.groupBy(*keys).agg(*aggs)
    cols = [F.col("_rec")[c].alias(c) for c in others]
    if copies_col:
        cols.append(F.col(copies_col))
    return picked.select(*keys, *cols)

"""Read vectors from a column of arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """(id, v) for the rows whose vector can be compared, with v as doubles.

    Left out are vectors that are null, empty or zero and those that hold a null,
    an infinity or NaN.  If lengths differ, the commonest one counts (of equally
    common ones the greatest).
    """
    v = F.col(vector).cast("array<double>")
    good = (rows.select(F.col(key).cast("long").alias("id"), v.alias("v")).where("id is not null")
            .where("forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)"))
    sizes = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return good.where(F.size("v") == (sizes["n"] if sizes else 0))

"""Tables that micro-batches update by adding rows.

Each batch writes what it changes under its own folder, ``batch=<id>``; the row
of the latest batch counts, and a row may mark its key as deleted.  Nothing that
an earlier batch wrote is touched, so a batch that was stopped part-way is
simply written again, and it compares with the state before itself, not with
its own first attempt.

Every few batches the whole table is written as a snapshot, in buckets.  Later
reads take the last complete snapshot and only the changes since.  A reader that
needs some keys reads only their buckets.  A snapshot that was stopped part-way
is passed over: the changes it would have replaced are still there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path`` with ``schema``, or an empty frame if absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # a missing path is an AnalysisException
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def complete_snapshots(spark: SparkSession, path: str) -> list[int]:
    """Batches up to which ``path`` holds finished snapshots."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    return [int(entry.getPath().getName().split("=")[1]) for entry in files.listStatus(folder)
            if files.exists(spark._jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS"))]


@contextmanager
def sized(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, stored while in use.  Spark then knows their size when it plans a
    join with them, and broadcasts them only if they are few."""
    stored = rows.persist()
    try:
        stored.count()
        yield stored
    finally:
        stored.unpersist()


class ChangeTable:
    """A keyed table held as snapshots and the changes of each batch.

    ``lookup`` (columns of the key) is what readers look rows up by.  A snapshot
    follows each ``every`` batches.
    """

    buckets = 64

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: tuple[str, ...], lookup: tuple[str, ...],
                 every: int = 10):
        self.spark, self.path, self.schema, self.key, self.lookup, self.every = spark, path, schema, key, lookup, every
        self.stored = StructType([*schema.fields, StructField("deleted", BooleanType()), StructField("batch", LongType())])

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.lookup), F.lit(self.buckets)).cast("int")

    def _versions(self, before: int | None, only: DataFrame | None) -> DataFrame:
        """All stored versions of rows, from the last snapshot on; with ``only``, at least those it needs."""
        stored = read_or_empty(self.spark, self.path, self.stored)
        if before is not None:
            stored = stored.where(F.col("batch") < before)
        last = max((n for n in complete_snapshots(self.spark, f"{self.path}.snapshots") if before is None or n < before), default=None)
        if last is None:
            return stored
        snapshot = self.spark.read.schema(StructType([*self.schema.fields, StructField("bucket", IntegerType())])) \
            .parquet(f"{self.path}.snapshots/upto={last}")
        if only is not None:
            touched = [r[0] for r in only.select(self._bucket()).distinct().collect()]
            snapshot = snapshot.where(F.col("bucket").isin(touched))
        return stored.where(F.col("batch") > last).unionByName(
            snapshot.drop("bucket").withColumns({"deleted": F.lit(False), "batch": F.lit(last).cast("long")}))

    def known(self, keys: DataFrame, before: int) -> DataFrame:
        """Those of ``keys`` (``lookup`` columns) that the table had rows for before a batch."""
        return keys.join(self._versions(before, keys).select(*self.lookup), list(self.lookup), "left_semi")

    def rows(self, before: int | None = None, only: DataFrame | None = None, columns: Sequence[str] | None = None) -> DataFrame:
        """Rows as they are now, or as they were before a batch.

        ``only`` restricts them to those that match one of its rows; it has the
        ``lookup`` columns and may have more.  ``columns`` are those to read, by default all.
        """
        columns = columns or self.schema.fieldNames()
        stored = self._versions(before, only).select(*dict.fromkeys([*self.key, *columns]), "deleted", "batch")
        if only is not None:
            stored = stored.join(only, only.columns, "left_semi")
        values = F.struct(*[c for c in stored.columns if c not in (*self.key, "batch")])
        latest = stored.groupBy(*self.key).agg(F.max_by(values, "batch").alias("row"))
        return latest.select(*self.key, "row.*").where(~F.col("deleted")).select(*columns)

    def replace(self, batch: int, old: DataFrame, new: DataFrame) -> DataFrame:
        """Record that ``old`` (rows of the table) became ``new``; returns the keys that changed."""
        columns, key = self.schema.fieldNames(), list(self.key)
        values = F.struct(*[c for c in columns if c not in key])
        both = old.select(*key, values.alias("was")).join(new.select(*key, values.alias("now")), key, "full")
        (both.where(~F.col("was").eqNullSafe(F.col("now")))
         .select(*key, F.coalesce("now", "was").alias("row"), F.col("now").isNull().alias("deleted"))
         .select(*key, "row.*", "deleted").write.mode("overwrite").parquet(f"{self.path}/batch={batch}"))
        if batch % self.every == self.every - 1:
            self.snapshot(batch)
        return self.spark.read.schema(StructType(self.stored.fields[:-1])).parquet(f"{self.path}/batch={batch}").select(*key)

    def snapshot(self, batch: int) -> None:
        """Write the table as it is after ``batch``."""
        (self.rows(before=batch + 1).withColumn("bucket", self._bucket()).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}.snapshots/upto={batch}"))

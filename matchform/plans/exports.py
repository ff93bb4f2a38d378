"""Exports of the feature table, each checked by reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.plans.matches import feature_rows
from matchform.schemas import FEATURES
from matchform.session import work_dir
from matchform.sources.sinks import read_csv, write_csv, write_parquet


def export_features_csv(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the feature table as CSV with a header, replacing the folder, and
    read it back with the header and the declared types."""
    path = out_path or work_dir(spark, "features_csv")
    write_csv(feature_rows(spark, tables_dir), path, mode="overwrite")
    return read_csv(spark, path, FEATURES, header=True)


def write_features_parquet(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                           mode: str = "error") -> DataFrame:
    """Write the feature table as Parquet partitioned by Season.

    ``mode='error'`` (default) refuses an existing target and leaves it as it
    was; ``'overwrite'`` replaces it.  Returns the folder read back with the
    declared schema, columns in declared order.
    """
    path = out_path or work_dir(spark, "features_by_season")
    write_parquet(feature_rows(spark, tables_dir), path, mode=mode, partition_by=["Season"])
    back = spark.read.schema(FEATURES).parquet(path)
    return back.select(*[F.col(f.name) for f in FEATURES.fields])

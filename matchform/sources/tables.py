"""Scans of the landed Parquet tables, each with its declared schema.

Reading with a declared schema (instead of the file footer) keeps the column
types fixed and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform import schemas
from matchform.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table by name from a folder of ``<name>.parquet`` tables."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_results")


def read_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_requests")


def read_fixture_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fixture_list")


def read_fixture_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fixture_results")


def read_season_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "season_feeds")


def read_season_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "season_csv_lines")

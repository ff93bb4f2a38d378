"""Prepares the documents of a folder for training, in stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which
is written as Parquet and read again for the next one.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import jobs, minhash, mixing, packing, secrets, toxicity
from matchform.llm.common import read
from matchform.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that score as toxic."""
    score = toxicity.toxicity_score(F.col("text"), jobs.toxicity_model(docs, tables_dir))
    return docs.where(score < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest doc_id, of each group of near-duplicates.

    Documents are dropped by their id: one without an id stays, and rows that
    share an id stay or go together.
    """
    groups = minhash.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts and keeps every document."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target weights."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2,048 words."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; the stages' tables are kept in the shared working folder."""
    folder = work_dir(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""The corpus operators applied to the tables of a folder.

Each job is a function of (spark, folder of tables) that returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import (divergence, language, minhash, mixing, packing, personal, pivots, secrets, suffixes, toxicity,
                           vptree)
from matchform.llm.common import read
from matchform.llm.vectors import usable_vectors

TOXIC_FROM = 0.7


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by the similarity of their 4-word shingles, one of each group kept."""
    return minhash.near_duplicates(read(spark, tables_dir, "documents"), size=4)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the known forms, and all spans."""
    found = secrets.find_secrets(read(spark, tables_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind, *_ in secrets.FORMS]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(F.col("base")), 256).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"))


def toxicity_model(docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """Fitted on labelled documents outside fold 1 of 3."""
    labels = read(docs.sparkSession, tables_dir, "labels")
    return toxicity.fit_toxicity(docs, labels, toxicity.fold(F.col("doc_id"), 3) == 1)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; fold 1 of 3 is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(docs, tables_dir))
    return (docs.select("doc_id", (toxicity.fold(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words."""
    return packing.pack_documents(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    held_out = toxicity.fold(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every vector whose id is divisible by 20."""
    rows = usable_vectors(read(spark, tables_dir, "embeddings"))
    return vptree.nearest(rows, rows.where("id % 20 = 0"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors, linked and grouped by a cosine of 0.9 or more; one of each group is kept."""
    rows = read(spark, tables_dir, "embeddings")
    groups = pivots.vector_groups(usable_vectors(rows).dropDuplicates(["id"]))
    return (rows.select("vec_id").join(groups, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere."""
    rest = suffixes.cut_repeats(read(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences in the use of words between the sources of each language."""
    return divergence.source_divergence(read(spark, tables_dir, "documents"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what is written plainly, and all spans."""
    found = personal.with_personal_data(read(spark, tables_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(personal.base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(F.col("personal.base")), 256).alias("base_sha256"),
                        secrets.span_list(F.col("personal.spans")).alias("spans"))

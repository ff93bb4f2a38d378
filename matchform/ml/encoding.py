"""Splitting and feature encoding for the over/under models.

Feature vector = home-team one-hot, away-team one-hot, then the four form
values (optionally divided by their sample standard deviation).  Vocabularies
and scales are learned on training rows only; a team unseen there encodes as
all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.columns import cv_fold, in_training
from matchform.schemas import FORM_COLUMNS

TEAM_COLUMNS = ["HomeTeam", "AwayTeam"]
INDEX_COLUMNS = ["home_idx", "away_idx"]
ONE_HOT_COLUMNS = ["home_vec", "away_vec"]


def with_split(features: DataFrame, key: str = "match_id") -> DataFrame:
    """Add ``train``: the 75/25 hash split, independent of partitioning."""
    return features.withColumn("train", in_training(key))


def with_fold(rows: DataFrame, key: str = "match_id") -> DataFrame:
    """Add ``fold`` (0, 1 or 2) from a salted hash of the key."""
    return rows.withColumn("fold", cv_fold(key))


def random_split(features: DataFrame, weights=(0.75, 0.25), seed: int = 12345) -> DataFrame:
    """The seeded random split: ``train`` is True for the first share.

    Membership depends on the input's partitioning, as ``randomSplit`` does;
    prefer :func:`with_split` where reproducibility matters.
    """
    u = F.rand(seed)
    return features.withColumn("train", u < F.lit(weights[0] / sum(weights)))


def team_indexer() -> StringIndexer:
    """Both team columns indexed by descending frequency, ties alphabetical;
    unseen teams get the extra index k."""
    return StringIndexer(inputCols=TEAM_COLUMNS, outputCols=INDEX_COLUMNS,
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def team_one_hot() -> OneHotEncoder:
    """One-hot of size k per side: the extra 'unseen' index is the dropped last
    category, so an unseen team is all zeros."""
    return OneHotEncoder(inputCols=INDEX_COLUMNS, outputCols=ONE_HOT_COLUMNS, dropLast=True)


def feature_stages(scaled: bool, numbers: Sequence[str] = FORM_COLUMNS) -> list:
    """Stages from raw feature rows to the ``features`` vector: teams, then the columns ``numbers``."""
    stages = [team_indexer(), team_one_hot(),
              VectorAssembler(inputCols=list(numbers), outputCol="form_raw")]
    form_col = "form_raw"
    if scaled:
        stages.append(StandardScaler(inputCol="form_raw", outputCol="form_scaled",
                                     withMean=False, withStd=True))
        form_col = "form_scaled"
    stages.append(VectorAssembler(inputCols=[*ONE_HOT_COLUMNS, form_col], outputCol="features"))
    return stages


def fit_encoding(train: DataFrame, scaled: bool):
    """Fit the encoding stages on training rows."""
    return Pipeline(stages=feature_stages(scaled)).fit(train)


def team_vocabulary(train: DataFrame) -> DataFrame:
    """Per team column: each team's training frequency and its index
    (frequency descending, ties by name).  The ranking window runs over the
    vocabulary (one row per team), never over the rows."""
    counts = train.select(F.inline(F.array(
        F.struct(F.lit("HomeTeam").alias("column"), F.col("HomeTeam").alias("team")),
        F.struct(F.lit("AwayTeam").alias("column"), F.col("AwayTeam").alias("team"))))) \
        .groupBy("column", "team").agg(F.count(F.lit(1)).alias("freq"))
    order = Window.partitionBy("column").orderBy(F.col("freq").desc(), F.col("team").asc())
    return counts.select("column", "team", "freq", (F.row_number().over(order) - 1).cast("int").alias("idx"))


def slots(encoded: DataFrame, model) -> DataFrame:
    """One-hot positions from a fitted encoding: slot null for an unseen team."""
    k_home, k_away = (len(labels) for labels in model.stages[0].labelsArray)
    return encoded.select(
        "match_id",
        F.when(F.col("home_idx") < k_home, F.col("home_idx")).cast("int").alias("home_slot"),
        F.when(F.col("away_idx") < k_away, F.col("away_idx")).cast("int").alias("away_slot"),
        F.lit(k_home).cast("int").alias("home_size"), F.lit(k_away).cast("int").alias("away_size"))


def sparse_parts(encoded: DataFrame, model, scaled: bool) -> DataFrame:
    """Size and non-zero entries (indices ascending, values) of the assembled
    vector, computed from the slots and form values in O(1) per row rather
    than by scanning a vector whose width grows with the number of teams."""
    k_home, k_away = (len(labels) for labels in model.stages[0].labelsArray)
    form = (F.col("form_scaled") if scaled else F.col("form_raw"))
    from pyspark.ml.functions import vector_to_array
    arr = vector_to_array(form)
    base = k_home + k_away
    entries = [F.when(F.col("home_idx") < k_home, F.struct(F.col("home_idx").cast("int").alias("i"),
                                                           F.lit(1.0).alias("v"))),
               F.when(F.col("away_idx") < k_away, F.struct((F.col("away_idx") + k_home).cast("int").alias("i"),
                                                           F.lit(1.0).alias("v")))]
    for j in range(len(FORM_COLUMNS)):
        entries.append(F.when(arr[j] != 0.0, F.struct(F.lit(base + j).cast("int").alias("i"),
                                                      arr[j].alias("v"))))
    nz = F.array_compact(F.array(*entries))
    return encoded.select("match_id", F.lit(base + len(FORM_COLUMNS)).cast("int").alias("size"),
                          F.transform(nz, lambda e: e["i"]).alias("indices"),
                          F.transform(nz, lambda e: e["v"]).alias("values"))

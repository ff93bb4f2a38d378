"""Model jobs: splits, encodings, fits, searches, evaluation and the
train-and-choose job that saves the best model."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.columns import DEFAULT_CUTOFF
from matchform.ml import encoding as enc
from matchform.ml import evaluation as ev
from matchform.ml import scoring
from matchform.ml import training as tr
from matchform.plans.matches import feature_rows
from matchform.schemas import FORM_COLUMNS
from matchform.session import work_dir
from matchform.sources.tables import read_match_results


def split_features(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Feature rows with ``train`` (hash split) and ``fold`` (training rows'
    cross-validation fold), checkpointed once so every fit reads the same
    materialised rows instead of recomputing the feature plan."""
    rows = enc.with_fold(enc.with_split(feature_rows(spark, tables_dir, cutoff)))
    return rows.checkpoint(eager=True)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enc.with_split(feature_rows(spark, tables_dir)).select("match_id", "train")


def cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = enc.with_split(feature_rows(spark, tables_dir))
    return enc.with_fold(rows.where("train")).select("match_id", "fold")


def random_train_test_split(spark: SparkSession, tables_dir: str, seed: int = 12345) -> DataFrame:
    """The seeded random 75/25 split (layout-dependent, as the original's)."""
    rows = feature_rows(spark, tables_dir).checkpoint(eager=True)
    return enc.random_split(rows, seed=seed).select("match_id", "train")


def index_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = split_features(spark, tables_dir)
    return enc.team_vocabulary(rows.where("train"))


def _encoded(spark: SparkSession, tables_dir: str, scaled: bool):
    rows = split_features(spark, tables_dir)
    model = enc.fit_encoding(rows.where("train"), scaled)
    return model, model.transform(rows)


def one_hot_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, encoded = _encoded(spark, tables_dir, scaled=False)
    return enc.slots(encoded, model)


def scale_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form values divided by their training-row sample standard deviation."""
    _, encoded = _encoded(spark, tables_dir, scaled=True)
    arr = vector_to_array("form_scaled")
    return encoded.select("match_id", *[arr[i].alias(c) for i, c in enumerate(FORM_COLUMNS)])


def assemble_features(spark: SparkSession, tables_dir: str, scaled: bool = False) -> DataFrame:
    model, encoded = _encoded(spark, tables_dir, scaled=scaled)
    return enc.sparse_parts(encoded, model, scaled)


def _holdout_scores(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.where(~F.col("train")))
    prob = vector_to_array("probability")
    return scored.select("match_id", "label", prob[1].alias("pos_prob"),
                         F.col("prediction").cast("double").alias("prediction"))


def fit_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised LR on one-hot teams and scaled form; hold-out rows scored."""
    rows = split_features(spark, tables_dir)
    model = tr.lr_pipeline().fit(rows.where("train"))
    return _holdout_scores(model, rows)


def fit_boosted_trees(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """20 boosted trees of depth 5 on one-hot teams and raw form; hold-out scored."""
    rows = split_features(spark, tables_dir)
    model = tr.gbt_pipeline(tr.boosted_trees(seed=seed)).fit(rows.where("train"))
    return _holdout_scores(model, rows)


def _grid_table(spark: SparkSession, tuned: tr.Tuned, names: dict[str, tuple[str, str]]) -> DataFrame:
    out = []
    for i, (params, auc) in enumerate(zip(tuned.grid, tuned.mean_auc)):
        out.append(tuple(params[k] for k in names) + (auc, i == tuned.best_index))
    schema = ", ".join(f"{alias} {t}" for alias, t in names.values()) + ", mean_auc double, best boolean"
    return spark.createDataFrame(out, schema)


def tune_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold ROC AUC of every regularisation grid point."""
    rows = split_features(spark, tables_dir)
    tuned = tr.tune_logistic_regression(rows.where("train"))
    return _grid_table(spark, tuned, {"regParam": ("reg_param", "double"),
                                      "elasticNetParam": ("elastic_net_param", "double")})


def tune_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold ROC AUC of every subsampling-rate and depth grid point."""
    rows = split_features(spark, tables_dir)
    tuned = tr.tune_boosted_trees(rows.where("train"))
    table = _grid_table(spark, tuned, {"subsamplingRate": ("subsampling_rate", "double"),
                                       "maxDepth": ("max_depth", "int")})
    return table


def _pinned_scores(spark: SparkSession, rows: DataFrame) -> DataFrame:
    return scoring.predict(scoring.pinned_model(spark), rows, ["match_id", "label"])


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pinned model applied to every feature row."""
    return _pinned_scores(spark, feature_rows(spark, tables_dir))


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.calibration(_pinned_scores(spark, feature_rows(spark, tables_dir)))


def _holdout_pinned_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pinned-model scores of hold-out rows.  Scores are rounded to 9 decimals
    so that mathematically equal scores (integer inputs, short weights) tie
    exactly instead of differing in the last bit of a floating-point sum."""
    rows = split_features(spark, tables_dir).where(~F.col("train"))
    return _pinned_scores(spark, rows).withColumn("z", F.round("z", 9))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact hold-out ROC AUC of the pinned model (ties count one half)."""
    return ev.auc_table(spark, _holdout_pinned_scores(spark, tables_dir), "z", "auc", num_bins=0)


def roc_auc_binned(spark: SparkSession, tables_dir: str, bins: int = 1000) -> DataFrame:
    """Hold-out ROC AUC of the pinned model from at most ``bins`` thresholds."""
    return ev.auc_table(spark, _holdout_pinned_scores(spark, tables_dir), "z", "auc_binned", num_bins=bins)


def save_load_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit, score, save (twice, overwriting), load, score again."""
    rows = split_features(spark, tables_dir)
    model = tr.lr_pipeline().fit(rows.where("train"))
    path = path or work_dir(spark, "saved_model")
    tr.save_model(model, path)
    tr.save_model(model, path)
    loaded = tr.load_model(path)
    before = _holdout_scores(model, rows).select("match_id", F.col("pos_prob").alias("pos_prob_saved"))
    after = _holdout_scores(loaded, rows).select("match_id", F.col("pos_prob").alias("pos_prob_loaded"))
    return before.join(after, "match_id")


def train_and_choose(spark: SparkSession, rows: DataFrame, model_path: str) -> DataFrame:
    """Tune both candidates on training rows, score hold-out rows exactly,
    save the chosen model (overwriting) and check the reloaded model."""
    train = rows.where("train")
    holdout = rows.where(~F.col("train"))
    tuned = [tr.tune_logistic_regression(train), tr.tune_boosted_trees(train)]
    results = []
    for t in tuned:
        auc = ev.roc_auc(t.model.transform(holdout))
        results.append((t.name, tr.params_text(t.grid[t.best_index]), t.mean_auc[t.best_index], auc))
    chosen = tr.choose([(name, auc) for name, _, _, auc in results])
    winner = next(t for t in tuned if t.name == chosen)
    tr.save_model(winner.model, model_path)
    reloaded_auc = ev.roc_auc(tr.load_model(model_path).transform(holdout))
    expected = next(auc for name, _, _, auc in results if name == chosen)
    if reloaded_auc is not None and expected is not None and abs(reloaded_auc - expected) > 1e-9:
        raise RuntimeError(f"reloaded model scores {reloaded_auc}, saved one {expected}")
    return spark.createDataFrame(
        [(name, params, cv, auc, name == chosen) for name, params, cv, auc in results],
        "candidate string, best_params string, cv_auc double, holdout_auc double, chosen boolean")


def train_best_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train, tune and compare both candidates; save the better one."""
    rows = split_features(spark, tables_dir)
    return train_and_choose(spark, rows, model_path or work_dir(spark, "best_model"))


_TRAINED: dict[tuple, str] = {}


def best_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the training job saved its chosen model for these tables.

    Trains once per application and state of the match feed; later callers load
    the same saved model until the feed changes.
    """
    state = read_match_results(spark, tables_dir).agg(
        F.count(F.lit(1)), F.max("feed_ts"), F.bit_xor(F.xxhash64("match_id", "feed_ts", "FTHG", "FTAG"))).first()
    key = (spark.sparkContext.applicationId, tables_dir, *state)
    if key not in _TRAINED:
        path = work_dir(spark, "best_model")
        train_best_model(spark, tables_dir, model_path=path)
        _TRAINED[key] = path
    return _TRAINED[key]

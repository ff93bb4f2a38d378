"""Splits, encodings and models: SQL statements where values are fixed,
invariants where they come from an optimiser."""

import pytest
from matchform.plans import model_sql as S
from matchform.plans import models as M
from matchform.schemas import MATCH_RESULTS

CASES = [
    (M.train_test_split, S.TRAIN_TEST_SPLIT_SQL),
    (M.cv_folds, S.CV_FOLDS_SQL),
    (M.index_teams, S.INDEX_TEAMS_SQL),
    (M.one_hot_teams, S.ONE_HOT_TEAMS_SQL),
    (M.scale_form, S.SCALE_FORM_SQL),
    (M.assemble_features, S.ASSEMBLE_FEATURES_SQL),
    (M.predict, S.PREDICT_SQL),
    (M.calibration_table, S.CALIBRATION_TABLE_SQL),
    (M.roc_auc, S.ROC_AUC_SQL),
]


def test_binned_auc_close_to_exact(spark, small):
    exact = M.roc_auc(spark, small).first()
    binned = M.roc_auc_binned(spark, small).first()
    assert abs(exact.auc - binned.auc_binned) <= 0.005
    assert (exact.positives, exact.negatives) == (binned.positives, binned.negatives)


def test_random_split_is_whole_and_near_share(spark, mid):
    rows = M.random_train_test_split(spark, mid).collect()
    ids = [r.match_id for r in rows]
    assert len(ids) == len(set(ids))
    share = sum(r.train for r in rows) / len(rows)
    assert abs(share - 0.75) < 0.05


def test_boosted_trees_are_repeatable(spark, small):
    a = {r.match_id: r.pos_prob for r in M.fit_boosted_trees(spark, small).collect()}
    b = {r.match_id: r.pos_prob for r in M.fit_boosted_trees(spark, small).collect()}
    assert a == b
    assert all(0 <= p <= 1 for p in a.values())


def test_save_and_load_score_alike(spark, small):
    rows = M.save_load_model(spark, small).collect()
    assert rows and all(abs(r.pos_prob_saved - r.pos_prob_loaded) < 1e-12 for r in rows)


def test_a_changed_feed_trains_a_new_model(spark, tmp_path, monkeypatch):
    # One match made up for the test, and then its correction.
    trained = []
    monkeypatch.setattr(M, "train_best_model", lambda spark, tables_dir, model_path: trained.append(model_path))
    for goals in (1, 1, 2):
        row = dict.fromkeys(MATCH_RESULTS.fieldNames()) | {"match_id": 1, "FTHG": goals, "FTAG": 0}
        spark.createDataFrame([tuple(row.values())], MATCH_RESULTS).write.mode("overwrite").parquet(str(tmp_path / "match_results.parquet"))
        assert M.best_model_path(spark, str(tmp_path)) == trained[-1]
    assert len(trained) == 2


def _chosen(rows):
    assert [r.candidate for r in rows] == ["lr", "gbt"]
    chosen, = (r for r in rows if r.chosen)
    assert chosen == max(rows, key=lambda r: r.holdout_auc)
    return chosen

"""Incremental tables against a full rebuild: stops, corrections, renames, re-deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from matchform.operators import features as feat
from matchform.operators import form
from matchform.operators.matches import valid_current_matches
from matchform.schemas import FEATURES, MATCH_RESULTS, struct
from matchform.session import work_dir
from matchform.streaming import jobs, stores, tables


def match(match_id, day, home, away, goals, published=1, **more):
    row = dict.fromkeys(MATCH_RESULTS.fieldNames()) | {
        "match_id": match_id, "Div": "L1", "Season": "2016-17", "Date": f"2016-{day}", "HomeTeam": home, "AwayTeam": away,
        "FTHG": goals, "FTAG": 0, "HST": goals + 1, "AST": 1, "feed_ts": dt.datetime(2017, 1, published)} | more
    return tuple(row[c] for c in MATCH_RESULTS.fieldNames())


FIRST = [match(1, "09-01", "A", "B", 1), match(2, "09-08", "A", "C", 2), match(3, "09-15", "B", "A", 3), match(4, "09-20", "D", "E", 1)]
CHANGES = {
    "late result": [match(5, "08-30", "A", "G", 4, 2)],
    "invalid after correction": [match(2, "09-08", "A", "C", 2, 2, Date=None)],
    "renamed team": [match(1, "09-01", "F", "B", 1, 2)],
    "delivered again": FIRST[:2],
}


def rebuilt(spark, rows):
    want = feat.feature_table(valid_current_matches(spark.createDataFrame(rows, MATCH_RESULTS)), "2016-01-01")
    return sorted(map(str, want.select(*FEATURES.fieldNames()).collect()))


@pytest.mark.parametrize("change", CHANGES)
def test_features_follow_changes_and_survive_a_stop(spark, change, monkeypatch):
    base = work_dir(spark, "test-features")
    frame = lambda rows: spark.createDataFrame(rows, MATCH_RESULTS)
    jobs.apply_feature_increment(spark, frame(FIRST), base, 0, "2016-01-01")
    with monkeypatch.context() as stopped:
        stopped.setattr(stores.FeatureStore, "refresh", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.apply_feature_increment(spark, frame(CHANGES[change]), base, 1, "2016-01-01")
    jobs.apply_feature_increment(spark, frame(CHANGES[change]), base, 1, "2016-01-01")
    got = jobs.incremental_features_table(spark, base)
    assert sorted(map(str, got.select(*FEATURES.fieldNames()).collect())) == rebuilt(spark, FIRST + CHANGES[change])
    written = {r.match_id for r in spark.read.parquet(f"{base}/features/batch=1").collect()}
    assert 4 not in written and (change != "delivered again" or not written)


def test_snapshots_take_the_place_of_changes(spark, monkeypatch):
    base = work_dir(spark, "test-snapshots")
    batches = [FIRST, *CHANGES.values(), [match(6, "09-25", "A", "B", 2)], [match(4, "09-20", "D", "A", 1, 3)]]
    initial = tables.ChangeTable.__init__
    monkeypatch.setattr(tables.ChangeTable, "__init__", lambda *a, **k: initial(*a, **k, every=2))
    whole = tables.ChangeTable.snapshot

    def stopped(table, batch):
        """The first attempt of each snapshot of the form table leaves part of it behind."""
        folder = f"{table.path}.snapshots/upto={batch}"
        if table.path.endswith("form") and not os.path.exists(folder):
            os.makedirs(f"{folder}/bucket=0")
            raise RuntimeError("stopped")
        whole(table, batch)

    monkeypatch.setattr(tables.ChangeTable, "snapshot", stopped)
    for batch, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, MATCH_RESULTS)
        if batch % 2:
            with pytest.raises(RuntimeError):
                jobs.apply_feature_increment(spark, frame, base, batch, "2016-01-01")
        jobs.apply_feature_increment(spark, frame, base, batch, "2016-01-01")
        if batch in (2, 5):
            got = jobs.incremental_features_table(spark, base)
            assert sorted(map(str, got.select(*FEATURES.fieldNames()).collect())) == rebuilt(spark, sum(batches[:batch + 1], []))
    assert sorted(tables.complete_snapshots(spark, f"{base}/form.snapshots")) == [1, 3, 5]
    # The state before a batch is still there.
    form = stores.FormTable(spark, f"{base}/form").changes
    assert form.rows(before=1).count() == 2 * len(FIRST)
    found = form.rows(only=spark.createDataFrame([("G",)], "team string"))
    assert [r.match_id for r in found.collect()] == [5]


def test_form_starts_from_a_teams_last_matches(spark, monkeypatch):
    """Only the last five matches before a change are summed again; repeated, invalid and late rows included."""
    base, given = work_dir(spark, "test-form"), []

    def noted(appearances, **options):
        given.append(appearances.count())
        return form.team_form(appearances, **options)

    monkeypatch.setattr(stores, "team_form", noted)
    history = [match(n, f"01-{n:02}", "A", "B", n) for n in range(1, 13)]
    newer = [match(20, "02-01", " B", "A ", 3, 2)] * 2 + [match(21, "02-02", "A", "B", 1, 2, FTAG=None, HST=None),
                                                         match(22, "02-03", "A", "A ", 1, 2), match(23, "02-03", "A", "B", 1, 2, Date=None)]
    late = [match(11, "01-11", "A", "C", 2, 3), match(21, "02-02", "A", "B", 1, 3, Date=None)]
    for batch, rows in enumerate((history, newer, late)):
        jobs.apply_form_increment(spark, spark.createDataFrame(rows, MATCH_RESULTS), base, batch)
    matches = valid_current_matches(spark.createDataFrame(history + newer + late, MATCH_RESULTS))
    got = jobs.match_form_table(spark, base)
    assert sorted(map(str, got.collect())) == sorted(map(str, form.team_form(form.team_appearances(matches)).select(*got.columns).collect()))
    assert given == [2 * 12, 2 * 5 + 2 * 2, 2 * 5 + 2 * 3]


def test_features_look_up_only_what_they_need(spark, monkeypatch):
    base, asked, rows = work_dir(spark, "test-lookups"), {}, tables.ChangeTable.rows

    def noted(table, before=None, only=None, columns=None):
        found = rows(table, before=before, only=only, columns=columns)
        if only is not None:
            asked[table.path.rpartition("/")[2]] = only.count(), found.columns
        return found

    monkeypatch.setattr(tables.ChangeTable, "rows", noted)
    for batch, part in enumerate((FIRST, [match(6, "09-25", "A", "B", 2)])):
        jobs.apply_feature_increment(spark, spark.createDataFrame(part, MATCH_RESULTS), base, batch, "2016-01-01")
    assert asked["features"][0] == 0 and asked["current"][0] == 1
    assert "FTHG" in asked["current"][1] and "Referee" not in asked["current"][1]


def test_replaced_rows_are_written_once_and_read_by_column(spark):
    table = tables.ChangeTable(spark, work_dir(spark, "test-changes"), struct("id bigint, a string, b bigint"), ("id",), ("id",))
    frame = lambda *rows: spark.createDataFrame(rows, table.schema)
    first = frame((1, "x", None), (2, None, None), (3, "z", 3), (4, "", 4))
    assert table.replace(0, frame(), first).count() == 4
    changed = table.replace(1, first, frame((1, "x", None), (2, None, None), (3, None, 3), (5, "n", 5)))
    assert sorted(r.id for r in changed.collect()) == [3, 4, 5]
    assert sorted(table.rows().collect())[0] == (1, "x", None) and table.rows().count() == 4
    assert [r.id for r in table.known(spark.createDataFrame([(3,), (5,), (9,)], "id bigint"), before=1).collect()] == [3]
    narrow = table.rows(columns=["id", "b"])
    assert sorted(narrow.where("id > 2").collect()) == [(3, 3), (5, 5)]
    assert "a:string" not in narrow._jdf.queryExecution().toString().split("ReadSchema")[-1]


def test_weekly_counts_with_many_versions_in_a_batch(spark):
    base = work_dir(spark, "test-weeks")
    rows = spark.range(12_000).select(F.lit(1).alias("n"), "id").crossJoin(spark.createDataFrame(FIRST[:1], MATCH_RESULTS)) \
        .withColumn("FTHG", F.col("id") % 5).withColumn("feed_ts", F.timestamp_seconds(F.lit(1.5e9) + F.col("id")))
    for batch, part in enumerate((rows.where("id < 6000"), rows.where("id >= 6000"), rows.where("id < 10"))):
        jobs.apply_weekly_increment(spark, part.select(*MATCH_RESULTS.fieldNames()), base, batch)
    assert [(r.Div, r.matches, r.overs) for r in jobs.weekly_over_rate_table(spark, base).collect()] == [("L1", 1, 1)]

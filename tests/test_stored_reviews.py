"""Merging deliveries into stored reviews, scoring a corpus and predicting unseen games."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from burstscope.operators import crossval, logistic
from burstscope.plans import episode_queries, store_queries, text_queries
from burstscope.plans.jobs import ingest_review_csv
from burstscope.plans.review_store import ReviewStore
from burstscope.plans.study import ReviewStudy
from burstscope.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from tests.oracle import spark_rows


def test_a_merged_delivery_equals_cleaning_all_rows_together(spark, sf001, tmp_path):
    store_path = str(tmp_path / "store")
    before = {(r["game"], r["day"]): (r["n"], r["label"]) for r in episode_queries.labeled_days(spark, sf001).collect()}
    changes = {tuple(r)[:2]: tuple(r)[2:] for r in store_queries.merge_csv_exports(spark, sf001, store_path).collect()}
    # All rows in one table, with the cohort that the reviews alone decide.
    s = ReviewStudy(spark, sf001)
    delivered = ingest_review_csv(spark, sf001).where("language = 'english'").select(*REVIEW_COLUMNS).join(s.cohort.select("game"), "game", "left_semi")
    together = ReviewStudy(spark, sf001)
    together.cohort_rows = s.cohort_rows.unionByName(delivered.select(*REVIEW_COLUMNS))
    after = {(r["game"], r["day"]): (r["n"], r["label"]) for r in together.labeled_days.collect()}
    expected = {}
    for key in before.keys() | after.keys():
        (n0, l0), (n1, l1) = before.get(key, (0, None)), after.get(key, (0, None))
        if (n0, l0) != (n1, l1):
            expected[key] = (n0, n1, l0, l1)
    assert changes == expected and changes
    store = ReviewStore(spark, store_path)
    assert spark_rows(store.clean) == spark_rows(together.clean.select(*store.clean.columns))
    assert store_queries.merge_csv_exports(spark, sf001, store_path).isEmpty()
    game = max(after, key=lambda k: after[k][0])[0]
    assert {r["day"]: r["n"] for r in store_queries.stored_game_series(store, game).collect()} == {d: n for (g, d), (n, _) in after.items() if g == game}


def _review(rid, created, text, vote=0, game="G"):
    row = {c: None for c in REVIEW_COLUMNS}
    row.update(recommendationid=rid, game=game, language="english", review=text, timestamp_created=created, voted_up=vote)
    return tuple(row[c] for c in REVIEW_COLUMNS)


def test_merging_rewrites_only_touched_folders_and_settles_copies(spark, tmp_path):
    # Made-up reviews for the test.
    store = ReviewStore(spark, str(tmp_path / "store"), ids_per_folder=10)
    old = [_review(1, 50, "stays"), _review(15, 100_000, "later copy"), _review(16, 50, " "), _review(None, 60, "no id")]
    store.build(spark.createDataFrame(old, REVIEW_SCHEMA), spark.createDataFrame([("G",)], "game string"))
    untouched = os.listdir(tmp_path / "store" / "records" / "ids=0")
    new = [_review(15, 40, "earlier copy"), _review(16, 99, "hidden by its blank first version"), _review(None, 70, "later"), _review(17, 5, "x", game="other")]
    changes = store.merge(spark.createDataFrame(new, REVIEW_SCHEMA)).collect()
    assert {(r["day"], r["n_before"], r["n_after"], r["label_before"], r["label_after"]) for r in changes} == {
        (dt.date(1970, 1, 1), 2, 3, 0, 0), (dt.date(1970, 1, 2), 1, 0, 0, None)}
    assert {r["review"] for r in store.clean.collect()} == {"stays", "earlier copy", "no id"}
    assert os.listdir(tmp_path / "store" / "records" / "ids=0") == untouched
    assert store.merge(spark.createDataFrame(new, REVIEW_SCHEMA)).isEmpty()
    assert store.merge(spark.createDataFrame([], REVIEW_SCHEMA)).isEmpty()


def test_text_signal_is_stronger_on_episode_days_and_repeatable(spark, sf001):
    t = text_queries.TextStudy(spark, sf001)
    path = t.saved_models
    days = text_queries.text_signal_days(spark, sf001, path).collect()
    labeled = {(r["game"], r["day"]): (r["n"], r["label"]) for r in episode_queries.labeled_days(spark, sf001).collect() if r["day"]}
    assert {(r["game"], r["day"]): (r["n"], r["label"]) for r in days} == labeled
    assert all(r["scored"] <= r["n"] and (r["mean_probability"] is None) == (r["scored"] == 0) for r in days)
    mean = lambda label: np.mean([r["mean_probability"] for r in days if r["label"] == label and r["scored"]])
    assert 1 >= mean(1) > mean(0) >= 0
    # One pass over vectors gives what the long form of scoring gives.
    texts = t.texts()
    fast = {r["text_id"]: r["probability"] for r in t.score_corpus(texts, "text").collect()}
    slow = {r["text_id"]: r["probability"] for r in text_queries.score_texts(spark, sf001, path).collect()}
    assert fast.keys() == slow.keys() and all(fast[k] == pytest.approx(slow[k], abs=1e-9) for k in slow)
    # The saved coefficients minimize the objective: no partial derivative is left.
    assert np.abs(logistic.gradient(t.logistic, t.train_vectors, "features")).max() <= 1e-6 * (1 + t.train.count())


def test_unseen_games_are_predicted_by_models_without_them(spark):
    # Made-up reviews: one word marks class 1 in every game, another only names the game.
    rows = [(i, f"{'awful' if i % 4 == 0 else 'lovely'} thing of game{i % 7} again", int(i % 4 == 0), f"game{i % 7}" if i % 7 else None) for i in range(280)]
    df = spark.createDataFrame(rows, "id long, text string, label int, game string")
    found = crossval.grouped_predictions(df, "id", "text", "label", "game", folds=3).collect()
    folds = {}
    for r in found:
        folds.setdefault(r["game"], set()).add(r["fold"])
        assert (r["probability"] > 0.5) == (r["label"] == 1)
    assert len(found) == 280 and all(len(f) == 1 for f in folds.values()) and {f for s in folds.values() for f in s} == {1, 2, 3}
    one = crossval.grouped_predictions(df.where("game = 'game1'"), "id", "text", "label", "game", folds=3)
    assert {r["probability"] for r in one.collect()} == {None}
    assert crossval.grouped_predictions(df.limit(0), "id", "text", "label", "game").isEmpty()
    report = {r["fold"]: r["f1"] for r in crossval.class_report(spark.createDataFrame(found)).collect()}
    assert report == {None: 1.0, 1: 1.0, 2: 1.0, 3: 1.0}

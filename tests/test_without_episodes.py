"""The text models and clusters on reviews without a single episode, and on a saved model."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from burstscope.operators import cleaning
from burstscope.plans import text_queries as t
from burstscope.plans.study import ID, TEXT, ReviewStudy


@pytest.fixture(scope="module")
def calm(spark, sf0001, tmp_path_factory):
    """The tables with favourable reviews only."""
    root = str(tmp_path_factory.mktemp("calm"))
    for name in ("watchlist", "keywords", "texts_to_score"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), root)
    reviews = spark.read.parquet(os.path.join(sf0001, "reviews.parquet"))
    reviews.withColumn("voted_up", F.lit(1)).write.parquet(os.path.join(root, "reviews.parquet"))
    return root


@pytest.mark.parametrize("query", [t.lsa_kmeans_clusters, t.cluster_composition, t.cluster_top_terms, t.cluster_projection_2d])
def test_no_rows_have_no_clusters(spark, calm, query):
    assert query(spark, calm).collect() == []


def test_no_rows_have_no_silhouette(spark, calm):
    rows = t.silhouette_by_k(spark, calm).orderBy("k").collect()
    assert [tuple(r) for r in rows] == [(k, None, False) for k in range(2, 7)]


def test_model_without_training_rows_is_an_intercept(spark, calm):
    assert [tuple(r) for r in t.fit_text_logistic(spark, calm).collect()] == [(None, 0.0)]
    assert t.text_term_contributions(spark, calm).count() == 0
    rows = t.score_and_explain_texts(spark, calm).collect()
    assert len(rows) == spark.read.parquet(os.path.join(calm, "texts_to_score.parquet")).count()
    assert {r["probability"] for r in rows} == {None, 0.5}


def test_reports_without_test_rows_count_nothing(spark, calm):
    assert {r["n"] for r in t.classifier_confusion_matrix(spark, calm).collect()} == {0}
    assert {r["support"] for r in t.classification_report(spark, calm).collect()} == {0}
    assert {r["f1"] for r in t.train_text_classifiers(spark, calm).collect()} == {0.0}


def test_deduplication_reads_only_what_is_asked_for(spark, sf0001, capsys):
    ReviewStudy(spark, sf0001).kept_rows([ID, TEXT]).explain("formatted")
    plan = capsys.readouterr().out
    assert "votes_up" in plan and "author_steamid" not in plan


def test_earliest_row_is_kept_with_the_chosen_columns(spark):
    rows = spark.createDataFrame(
        [(1, 5, "b", 7), (1, 5, "a", 8), (1, None, "", 9), (None, 2, "x", 1), (None, 1, None, 2)],
        "id long, at long, text string, other int",
    )
    got = cleaning.dedup_earliest(rows, "id", ["at", "text"], ["id", "other"]).collect()
    assert sorted((tuple(r) for r in got), key=str) == [(1, 8), (None, 2)]

"""Queries whose rows are random or approximate: sizes, quotas, error bounds and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from burstscope.operators import sampling
from burstscope.plans import descriptive, jobs, sampling_queries, text_queries
from burstscope.plans import review_sql as q
from tests.oracle import duckdb_result


def _scalar(root, sql):
    return duckdb_result(root, sql)[1][0][0]


def test_approx_distinct_ids_within_two_percent(spark, sf001):
    row = descriptive.approx_duplicate_audit(spark, sf001).first()
    exact = _scalar(sf001, "SELECT count(DISTINCT recommendationid) FROM reviews")
    assert abs(row["approx_distinct_ids"] - exact) <= 0.02 * exact
    assert row["n_rows"] - row["approx_distinct_ids"] == row["approx_duplicates"]


def test_approx_medians_have_small_rank_error(spark, sf001):
    row = descriptive.approx_text_usage_stats(spark, sf001).first()
    cte = "WITH " + q.CLEAN_BASE_CTE
    n = _scalar(sf001, cte + " SELECT count(review) FROM clean_base")
    below = _scalar(sf001, cte + f" SELECT count(*) FROM clean_base WHERE length(review) < {row['median_length']}")
    upto = _scalar(sf001, cte + f" SELECT count(*) FROM clean_base WHERE length(review) <= {row['median_length']}")
    assert below - 0.01 * n <= n / 2 <= upto + 0.01 * n
    mean = _scalar(sf001, cte + " SELECT avg(length(review)) FROM clean_base")
    assert row["mean_length"] == pytest.approx(mean)


def test_sample_sizes(spark, sf001):
    small = sampling_queries.sample_reviews_exact(spark, sf001, n=123)
    assert small.count() == 123 and small.select("recommendationid").distinct().count() == 123
    n = _scalar(sf001, "WITH " + q.CLEAN_BASE_CTE + " SELECT count(*) FROM clean_base")
    assert sampling_queries.sample_reviews_exact(spark, sf001).count() == min(25_000, n)


def test_training_set_split_and_weights(spark, sf001):
    balanced = jobs.build_training_labels(spark, sf001)
    counts = sampling.class_counts(balanced, "label")
    assert counts[0] == min(5 * counts[1], counts[0])
    examples = sampling_queries.example_reviews_per_class(spark, sf001).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in examples} == {0: 3, 1: 3}
    split = sampling_queries.stratified_split(spark, sf001)
    total = split.count()
    test = {r["label"]: r["n"] for r in split.where("part = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert sum(test.values()) == math.ceil(0.2 * total)
    assert test == sampling.split_quotas(counts, 0.2)
    weights = {r["label"]: (r["n_class"], r["weight"]) for r in sampling_queries.balanced_class_weights(spark, sf001).collect()}
    train_n = total - sum(test.values())
    for n_class, w in weights.values():
        assert n_class * w == pytest.approx(train_n / 2)


def test_classifier_comparison_laws(spark, sf001):
    t = text_queries.TextStudy(spark, sf001)
    cmp = {r["model"]: r for r in t.comparison().collect()}
    assert set(cmp) == {"logistic_regression", "complement_nb", "lsa_logistic"}
    assert sum(r["best"] for r in cmp.values()) == 1
    test_rows = t.test.count()
    share = t.test.where("label = 1").count() / test_rows
    for r in cmp.values():
        assert 0 <= r["precision"] <= 1 and 0 <= r["recall"] <= 1
        if r["precision"] + r["recall"] > 0:
            assert r["f1"] == pytest.approx(2 * r["precision"] * r["recall"] / (r["precision"] + r["recall"]))
        assert r["f1"] > share
    conf = t.confusion.groupBy("model", "label").agg(F.sum("n").alias("n")).collect()
    per_label = {r["label"]: r["n"] for r in t.test.groupBy("label").count().withColumnRenamed("count", "n").collect()}
    assert all(r["n"] == per_label[r["label"]] for r in conf)


def test_split_is_the_same_on_any_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    picks = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            test = sampling_queries.stratified_split(spark, sf001).where("part = 'test'")
            picks.append(sorted((r["recommendationid"] or 0) for r in test.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert picks[0] == picks[1]

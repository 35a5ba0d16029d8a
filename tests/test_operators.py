"""Operators on small hand-built tables with the awkward cases: nulls, ties, blanks, constants."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from burstscope.functions.stats import pearson
from burstscope.functions.time import utc_day_of_epoch
from burstscope.operators import cleaning, cohort, episodes, sampling, textfeatures
from burstscope.plans.study import DEDUP_ORDER


def test_blank_text_keeps_tabs_and_newlines(spark):
    texts = [None, "", " ", " ", "　", "\t", "\n", "word"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, review string")
    kept = sorted(r["review"] for r in cleaning.drop_blank_text(df, "review").collect())
    assert kept == sorted(["\t", "\n", "word"])


def test_dedup_precedes_blank_filter(spark):
    rows = [(1, " ", 1, 1, 0), (1, "late text", 2, 2, 0), (2, "first", 1, 1, 0), (2, "second", 2, 2, 0)]
    df = spark.createDataFrame(rows, "recommendationid long, review string, timestamp_created long, "
                                     "timestamp_updated long, votes_up long")
    kept = cleaning.drop_blank_text(cleaning.dedup_earliest(df, "recommendationid", DEDUP_ORDER), "review")
    assert [(r["recommendationid"], r["timestamp_created"]) for r in kept.collect()] == [(2, 1)]


def test_dedup_nulls_last_and_null_ids_form_one_group(spark):
    rows = [(None, "a", 5, 1, 0), (None, "b", 3, 1, 0), (7, "x", None, 1, 0), (7, "y", 9, 1, 0)]
    df = spark.createDataFrame(rows, "recommendationid long, review string, timestamp_created long, "
                                     "timestamp_updated long, votes_up long")
    got = {r["recommendationid"]: r["review"] for r in cleaning.dedup_earliest(df, "recommendationid", DEDUP_ORDER).collect()}
    assert got == {None: "b", 7: "y"}


def test_constant_column_gives_null_zscore_and_correlation(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 2.0), (3, 5.0, 3.0)], "id long, x double, y double")
    z = cleaning.standardize(df, {"x": "x_norm"}).select("x_norm").collect()
    assert all(r["x_norm"] is None for r in z)
    assert df.agg(pearson("x", "y").alias("r")).first()["r"] is None
    one = df.limit(1)
    assert cleaning.standardize(one, {"y": "y_norm"}).first()["y_norm"] is None
    assert one.agg(pearson("y", "y").alias("r")).first()["r"] is None


def test_utc_days_do_not_follow_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(86399,), (86400,)], "t long")
        days = [r["d"] for r in df.select(utc_day_of_epoch("t").alias("d")).orderBy("t").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert days == [dt.date(1970, 1, 1), dt.date(1970, 1, 2)]


def _days(spark, per_day):
    rows = [("g", dt.date(2020, 1, 1) + dt.timedelta(days=i), n, neg) for i, (n, neg) in enumerate(per_day)]
    return spark.createDataFrame(rows, "game string, day date, n long, n_neg long")


def test_episode_day_is_labeled(spark):
    days = _days(spark, [(10, 1)] * 19 + [(100, 90)])
    base = episodes.entity_baseline(days, "game").first()
    assert base["mean_n"] == pytest.approx(14.5)
    assert base["sd_n"] == pytest.approx(20.1246, abs=1e-4)
    assert base["mean_neg_rate"] == pytest.approx(0.14)
    last = episodes.label_days(episodes.score_days(days, "game")).orderBy(F.desc("day")).first()
    assert last["z"] == pytest.approx(4.2485, abs=1e-4)
    assert last["neg_gap"] == pytest.approx(0.76)
    assert last["label"] == 1


def test_popularity_surge_is_not_an_episode(spark):
    days = _days(spark, [(10, 1)] * 19 + [(100, 10)])
    last = episodes.label_days(episodes.score_days(days, "game")).orderBy(F.desc("day")).first()
    assert last["z"] > 3 and abs(last["neg_gap"]) < 1e-12 and last["label"] == 0


@pytest.mark.parametrize("n_days,z,spike", [(10, 2.8460, False), (11, 3.0151, True)])
def test_short_history_cannot_spike(spark, n_days, z, spike):
    days = _days(spark, [(10, 1)] * (n_days - 1) + [(100, 90)])
    last = episodes.score_days(days, "game").orderBy(F.desc("day")).first()
    assert last["z"] == pytest.approx(z, abs=1e-4)
    assert (last["z"] > 3) == spike


def test_pooled_rate_pools_all_days(spark):
    votes = [("g", 0)] * 109 + [("g", 1)] * 181 + [("g", None)]
    df = spark.createDataFrame(votes, "game string, voted_up int")
    kpi = episodes.entity_kpis(df, "game", F.col("voted_up") == 0).first()
    assert kpi["total_reviews"] == 291 and kpi["pooled_neg_rate"] == pytest.approx(109 / 291)


def test_cohort_drops_null_breaks_ties_by_name_and_keeps_absent_names(spark):
    counts = spark.createDataFrame([(None, 50), ("b", 10), ("a", 10), ("c", 5)], "game string, review_count long")
    watch = spark.createDataFrame([("zz",), ("c",)], "game string")
    got = {r["game"]: (r["in_top"], r["on_watchlist"], r["review_count"])
           for r in cohort.select_cohort(counts, watch, top_n=2).collect()}
    assert got == {"a": (True, False, 10), "b": (True, False, 10), "c": (False, True, 5), "zz": (False, True, None)}
    assert [r["game"] for r in cohort.missing_entities(watch, counts).collect()] == ["zz"]


@pytest.mark.parametrize("c1,c0,total", [(3, 100, 18), (3, 4, 7), (0, 100, 0)])
def test_balance_sizes(spark, c1, c0, total):
    rows = [(i, 1) for i in range(c1)] + [(1000 + i, 0) for i in range(c0)]
    df = spark.createDataFrame(rows, "id long, label int")
    out = sampling.balance_classes(df, "id", "label", ratio=5, seed=7)
    assert out.count() == total
    assert out.select("id").distinct().count() == total


def test_exact_sample_is_independent_of_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "rid")
    a = {r["rid"] for r in sampling.sample_exact(df.repartition(3), "rid", 777, seed=1).collect()}
    b = {r["rid"] for r in sampling.sample_exact(df.repartition(11), "rid", 777, seed=1).collect()}
    assert len(a) == 777 and a == b
    assert sampling.sample_exact(df, "rid", 10_000, seed=1).count() == 5000


def test_stratified_split_quotas_and_parts(spark):
    rows = [(i, 1 if i % 6 == 0 else 0) for i in range(1248)]
    df = spark.createDataFrame(rows, "id long, label int")
    parts = sampling.stratified_split(df, "id", "label", 0.2, seed=42)
    assert parts.count() == 1248 and parts.select("id").distinct().count() == 1248
    test = {r["label"]: r["n"] for r in parts.where("part = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    counts = {1: 208, 0: 1040}
    assert sum(test.values()) == math.ceil(0.2 * 1248)
    assert test == sampling.split_quotas(counts, 0.2)


def test_tokens_follow_the_word_rule(spark):
    df = spark.createDataFrame([(1, "Don't a Café_2 x²y [b] h1")], "id long, review string")
    toks = textfeatures.tokenize(df, "id", "review", stop_words=()).first()["tokens"]
    assert toks == ["don", "café_2", "x²y", "h1"]


def test_idf_of_a_term_in_every_document_is_one(spark):
    df = spark.createDataFrame([(1, "alpha beta"), (2, "alpha gamma"), (3, "zzzz qqqq")], "id long, review string")
    tokens = textfeatures.tokenize(df.where("id < 3"), "id", "review")
    model, counts = textfeatures.fit_tfidf(tokens, "id", 10)
    idf = {r["term"]: r["idf"] for r in model.vocab.collect()}
    assert idf["alpha"] == pytest.approx(1.0)
    new = textfeatures.term_counts(textfeatures.tokenize(df.where("id = 3"), "id", "review"), "id")
    assert textfeatures.tfidf_long(new, model.vocab, "id").count() == 0
    long = textfeatures.tfidf_long(counts, model.vocab, "id")
    norms = long.groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in norms)


def test_partition_keys_round_trip(spark, tmp_path):
    from burstscope.sources import layouts
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("game", T.StringType())])
    df = spark.createDataFrame([(1, "A: b's/c"), (2, "007"), (3, None), (4, "")], schema)
    path = str(tmp_path / "by_game")
    layouts.write_partitioned(df, path, "game")
    back = {r["v"]: r["game"] for r in layouts.read_partitioned(spark, path, schema, "game").collect()}
    assert back == {1: "A: b's/c", 2: "007", 3: None, 4: None}
    one = layouts.read_partitioned(spark, path, schema, "game").where(F.col("game") == "007")
    plan = one._sc._jvm.PythonSQLUtils.explainString(one._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(game" in plan and "(game" in plan
    assert one.count() == 1


def test_csv_copy_keeps_empty_names_apart_from_null(spark, tmp_path):
    from burstscope.sources import layouts

    df = spark.createDataFrame([("", 3), (None, 2), ('a "quoted", name', 1)], "game string, review_count long")
    path = layouts.write_csv(df, str(tmp_path / "copy"))
    back = {r["review_count"]: r["game"] for r in layouts.read_csv_copy(spark, path, "game string, review_count long").collect()}
    assert back == {3: "", 2: None, 1: 'a "quoted", name'}


def test_exact_median_narrows_to_the_middle_values(spark):
    import statistics

    from burstscope.operators.profile import exact_median

    for values in ([5], [1, 2], [-7, 3, 3, 900_000], [0] * 50 + [2**40], list(range(1000)), []):
        df = spark.createDataFrame([(v,) for v in [*values, None]], "v long")
        assert exact_median(df, "v", bins=10) == (statistics.median(values) if values else None)

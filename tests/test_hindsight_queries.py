"""Queries that look back at episodes: against their SQL statements and on small made-up histories."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from burstscope.operators import classify, complaints, hindsight
from burstscope.plans import episode_queries as e
from burstscope.plans import episode_sql as q
from burstscope.plans import text_queries as t
from tests.oracle import assert_same

CASES = [
    (e.early_warning_backtest, q.EARLY_WARNING_BACKTEST_SQL),
    (e.language_episode_days, q.LANGUAGE_EPISODE_DAYS_SQL),
    (e.slow_decline_trends, q.SLOW_DECLINE_TRENDS_SQL),
    (e.episode_free_ratings, q.EPISODE_FREE_RATINGS_SQL),
    (e.episode_author_profile, q.EPISODE_AUTHOR_PROFILE_SQL),
    (t.episode_terms_vs_baseline, q.EPISODE_TERMS_VS_BASELINE_SQL),
    (t.similar_episodes, q.SIMILAR_EPISODES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_english_episodes_are_those_of_the_english_study(spark, sf001):
    english = e.language_episode_days(spark, sf001).where("language = 'english'").select("game", "day", "n")
    study = e.labeled_days(spark, sf001).where("label = 1 AND day IS NOT NULL").select("game", "day", "n")
    assert sorted(english.collect()) == sorted(study.collect()) and not english.isEmpty()


def test_an_alarm_is_raised_within_the_day_and_later_reviews_never_change_it(spark):
    # Made-up counts: 12 quiet days, then a day with one mild hour and a hostile one.
    day = 86_400
    quiet = [("G", d * day, 2 + d % 2, 0) for d in range(12)]
    burst = [("G", 12 * day + 3600, 3, 0), ("G", 12 * day + 7200, 5, 5), ("G", 12 * day + 9000, 9, 9)]
    late = [("G", 20 * day, 400, 0), ("G", None, 7, 7), ("new", 12 * day, 50, 50)]

    def alarms(rows):
        seconds = spark.createDataFrame(rows, "game string, second long, n long, n_neg long")
        days = seconds.groupBy("game", F.date_from_unix_date((F.col("second") / day).cast("int")).alias("day")).agg(
            F.sum("n").alias("n"), F.sum("n_neg").alias("n_neg"), F.lit(0).alias("label"))
        return [tuple(r) for r in hindsight.early_alarms(seconds, days, "game").collect()]

    found = alarms(quiet + burst)
    assert found == [("G", dt.date(1970, 1, 13), dt.datetime(1970, 1, 13, 2), 8, 17, 0)]
    assert alarms(quiet + burst + late) == found
    assert alarms(quiet[:9] + burst) == [] and alarms([]) == []


def test_trends_weight_months_and_count_them_by_the_calendar(spark):
    # Made-up days: rates 0, 0.5 and 1 in January, March and April; one episode day.
    rows = [("G", dt.date(2020, 1, 5), 10, 0, 0), ("G", dt.date(2020, 3, 5), 30, 15, 0), ("G", dt.date(2020, 4, 1), 10, 10, 0),
            ("G", dt.date(2020, 4, 2), 90, 90, 1), ("G", None, 5, 5, 0), ("one", dt.date(2020, 1, 1), 4, 1, 0)]
    days = spark.createDataFrame(rows, "game string, day date, n long, n_neg long, label int")
    found = {r["game"]: r for r in hindsight.yearly_trends(days, "game").collect()}
    slope = lambda rates, sizes: 12 * np.polyfit([1, 3, 4], rates, 1, w=np.sqrt(sizes))[0]
    assert (found["G"]["months"], found["G"]["n"]) == (3, 50)
    assert found["G"]["trend"] == pytest.approx(slope([0, 0.5, 1], [10, 30, 10]), abs=1e-8)
    assert found["G"]["trend_with_episodes"] == pytest.approx(slope([0, 0.5, 1], [10, 30, 100]), abs=1e-8)
    assert tuple(found["one"]) == ("one", 1, 4, None, None)


def test_similar_episodes_are_the_same_in_one_block_and_in_many(spark, monkeypatch):
    # Made-up vectors, some equal, so that ties occur.
    rng = np.random.default_rng(5)
    rows = [(f"g{i % 7}", dt.date(2020, 1, 1) + dt.timedelta(i), [1, 4, 9 + i % 3], [float(x) for x in rng.integers(-2, 3, 2)] + [1.0])
            for i in range(40)]
    vectors = spark.createDataFrame(rows, "game string, first_day date, indices array<int>, weights array<double>")
    whole = sorted(complaints.most_similar(vectors, "game").collect())
    monkeypatch.setattr(complaints, "EPISODES_PER_BLOCK", 6)
    split = sorted(complaints.most_similar(vectors, "game").collect())
    assert [r[:5] for r in whole] == [r[:5] for r in split] and len(whole) == 200
    cosine = {(r[0], r[1], r[3], r[4]): r["similarity"] for r in split}
    assert all(cosine.get((c, d, a, b), s) == s for (a, b, c, d), s in cosine.items())
    assert complaints.most_similar(vectors.limit(0), "game").isEmpty()
    assert complaints.most_similar(vectors.where("game = 'g1'"), "game").isEmpty()


def test_threshold_curve_counts_every_threshold(spark):
    # Made-up scores; one lies exactly on a threshold and is not flagged there.
    scores = [(1, 0.9), (1, 0.5), (1, 0.2), (0, 0.7), (0, 0.1)]
    df = spark.createDataFrame(scores, "label int, probability double")
    rows = {r["threshold"]: r for r in classify.threshold_curve(df, [0.95, 0.5, 0.15], 10.0).collect()}
    assert tuple(rows[0.5]) == (0.5, 1, 2, 1, pytest.approx(1 / 3), 0.5, pytest.approx(0.4), pytest.approx(1 / 11))
    assert tuple(rows[0.15])[1:4] == (3, 0, 1) and tuple(rows[0.95])[1:] == (0, 3, 0, 0.0, 0.0, 0.0, 0.0)
    assert {tuple(r)[1:] for r in classify.threshold_curve(df.limit(0), [0.5]).collect()} == {(0, 0, 0, 0.0, 0.0, 0.0, 0.0)}


def test_threshold_curve_of_a_saved_model_agrees_with_its_confusion_matrix(spark, sf001):
    study = t.TextStudy(spark, sf001)
    curve = {r["threshold"]: r for r in t.decision_threshold_curve(spark, sf001, study.saved_models).collect()}
    assert len(curve) == 19
    scores = study.held_out_scores().collect()
    for step, r in curve.items():
        flagged = [s["label"] for s in scores if s["probability"] > step]
        assert (r["caught"], r["false_alarms"]) == (sum(flagged), len(flagged) - sum(flagged))
        assert r["real_precision"] <= r["precision"]
    long, model = study.test_long, study.coefficients
    predicted = classify.linear_scores(long, model, study.test.select("row_key", "label"), "row_key").where("prediction = 1")
    assert curve[0.5]["caught"] == predicted.where("label = 1").count() > 0
    assert curve[0.5]["false_alarms"] == predicted.where("label = 0").count()

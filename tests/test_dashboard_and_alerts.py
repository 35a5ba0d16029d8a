"""The dashboard's side results and the alerts raised by the review stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from burstscope.plans import descriptive, episode_queries, stream_queries


def test_dashboard_parts_agree_with_their_queries(spark, sf0001):
    view = episode_queries.dashboard(spark, sf0001)
    top = descriptive.top_games(spark, sf0001, k=1).first()
    totals = view.totals.first()
    kpi = episode_queries.game_kpis(spark, sf0001).where(F.col("game") == top["game"]).first()
    assert totals["total_reviews"] == kpi["total_reviews"] == top["n"]
    assert totals["pooled_neg_rate"] == pytest.approx(kpi["pooled_neg_rate"])
    assert view.series.agg(F.sum("n")).first()[0] == top["n"]
    assert [r["game"] for r in view.games.collect()] == [r["game"] for r in descriptive.distinct_games(spark, sf0001).collect()]
    per_class = {r["label"]: r["count"] for r in view.examples.groupBy("label").count().collect()}
    assert all(v <= 3 for v in per_class.values())


def test_unknown_game_has_an_empty_series_and_zero_totals(spark, sf0001):
    view = episode_queries.dashboard(spark, sf0001, game="no such game")
    assert view.series.count() == 0
    totals = view.totals.first()
    assert totals["total_reviews"] == 0 and totals["pooled_neg_rate"] == 0.0


def test_alerts_of_one_batch_are_the_episode_days(spark, sf001):
    alerts = {(r["game"], r["day"]) for r in stream_queries.stream_episode_alerts(spark, sf001).collect()}
    days = episode_queries.labeled_days(spark, sf001).where("label = 1")
    assert alerts == {(r["game"], r["day"]) for r in days.collect()}

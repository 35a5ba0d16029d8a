"""Streaming queries: each runs its stream over the arrived review files to completion and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.config import join_path, new_run_dir
from burstscope.plans.review_store import ReviewStore
from burstscope.plans.study import ReviewStudy
from burstscope.streaming import reviews as rs


def _run_review_stream(spark: SparkSession, root: str) -> tuple[ReviewStore, str]:
    out = new_run_dir(spark, "stream")
    store = ReviewStore(spark, join_path(out, "reviews"))
    s = ReviewStudy(spark, root)
    store.build(s.reviews.limit(0), s.cohort)
    rs.review_stream(rs.source_stream(spark, root), store, out).awaitTermination()
    return store, out


def stream_game_census(spark: SparkSession, root: str) -> DataFrame:
    """English review counts per game, kept by a streaming aggregation over arriving records."""
    out = new_run_dir(spark, "stream_census")
    rs.census_stream(rs.source_stream(spark, root), out).awaitTermination()
    return rs.current_census(spark, out).orderBy(F.desc("review_count"), F.asc_nulls_last("game"))


def stream_clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The clean table kept current by merging arriving cohort rows by review id."""
    return _run_review_stream(spark, root)[0].clean_base


def stream_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume and negative count per game, updated as rows (late ones included) arrive."""
    return _run_review_stream(spark, root)[0].daily


def stream_labeled_days(spark: SparkSession, root: str) -> DataFrame:
    """Episode labels of game-days over the streamed daily series."""
    return _run_review_stream(spark, root)[0].labeled_days().select("game", "day", "n", "z", "neg_gap", "label")


def stream_episode_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows written when a game-day's label turned 1, with the batch that raised them."""
    return rs.alert_rows(spark, _run_review_stream(spark, root)[1])

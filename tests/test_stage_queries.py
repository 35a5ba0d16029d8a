"""Stored stages, text features and streamed results against their SQL statements."""

from __future__ import annotations

import pytest

from burstscope.plans import jobs, sampling_queries, stream_queries, text_queries
from burstscope.plans import review_sql as q
from tests.oracle import assert_same

CASES = [
    (jobs.game_census, q.GAME_CENSUS_SQL),
    (jobs.cohort_export, q.COHORT_EXPORT_SQL),
    (jobs.review_store_layouts, q.REVIEW_STORE_LAYOUTS_SQL),
    (jobs.partitioned_game_roundtrip, q.PARTITIONED_GAME_ROUNDTRIP_SQL),
    (jobs.clean_reviews, q.CLEAN_REVIEWS_SQL),
    (jobs.staged_batch_run, q.STAGED_BATCH_RUN_SQL),
    (sampling_queries.labeled_class_distribution, q.LABELED_CLASS_DISTRIBUTION_SQL),
    (text_queries.review_tokens, q.REVIEW_TOKENS_SQL),
    (text_queries.text_vocabulary, q.TEXT_VOCABULARY_SQL),
    (text_queries.tfidf_weights, q.TFIDF_WEIGHTS_SQL),
    (stream_queries.stream_game_census, q.GAME_CENSUS_SQL),
    (stream_queries.stream_daily_series, q.DAILY_GAME_SERIES_SQL),
    (stream_queries.stream_labeled_days, q.LABELED_DAYS_SQL),
    (stream_queries.stream_clean_reviews, q.STREAM_CLEAN_REVIEWS_SQL),
    (text_queries.episode_terms, q.EPISODE_TERMS_SQL),
    (stream_queries.stream_episode_alerts, q.STREAM_EPISODE_ALERTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_sf001(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)

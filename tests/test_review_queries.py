"""Each relational query of the review study against its SQL statement, run in DuckDB."""

from __future__ import annotations

import pytest

from burstscope.plans import descriptive as d
from burstscope.plans import episode_queries as e
from burstscope.plans import review_sql as q
from tests.oracle import assert_same

CASES = [
    (d.row_count_check, q.ROW_COUNT_CHECK_SQL),
    (d.game_review_counts, q.GAME_REVIEW_COUNTS_SQL),
    (d.game_census, q.GAME_CENSUS_SQL),
    (d.negative_count_for_game, q.NEGATIVE_COUNT_FOR_GAME_SQL),
    (d.keyword_game_search, q.KEYWORD_GAME_SEARCH_SQL),
    (d.select_cohort, q.SELECT_COHORT_SQL),
    (d.watchlist_review_counts, q.WATCHLIST_REVIEW_COUNTS_SQL),
    (d.missing_watchlist_games, q.MISSING_WATCHLIST_GAMES_SQL),
    (d.dedup_earliest_reviews, q.DEDUP_EARLIEST_REVIEWS_SQL),
    (d.quality_audit, q.QUALITY_AUDIT_SQL),
    (d.clean_column_moments, q.CLEAN_COLUMN_MOMENTS_SQL),
    (d.clean_reviews_table, q.CLEAN_REVIEWS_SQL),
    (d.distinct_games, q.DISTINCT_GAMES_SQL),
    (d.dataset_overview, q.DATASET_OVERVIEW_SQL),
    (d.vote_polarity, q.VOTE_POLARITY_SQL),
    (d.text_usage_stats, q.TEXT_USAGE_STATS_SQL),
    (d.monthly_focus_series, q.MONTHLY_FOCUS_SERIES_SQL),
    (d.feature_correlations, q.FEATURE_CORRELATIONS_SQL),
    (d.top_games, q.TOP_GAMES_SQL),
    (e.daily_game_series, q.DAILY_GAME_SERIES_SQL),
    (e.game_daily_baselines, q.GAME_DAILY_BASELINES_SQL),
    (e.scored_days, q.SCORED_DAYS_SQL),
    (e.labeled_days, q.LABELED_DAYS_SQL),
    (e.day_label_summary, q.DAY_LABEL_SUMMARY_SQL),
    (e.rank_spike_days, q.RANK_SPIKE_DAYS_SQL),
    (e.focus_spike_days, q.FOCUS_SPIKE_DAYS_SQL),
    (e.game_kpis, q.GAME_KPIS_SQL),
    (e.games_with_episodes, q.GAMES_WITH_EPISODES_SQL),
    (e.watchlist_episode_days, q.WATCHLIST_EPISODE_DAYS_SQL),
    (e.label_reviews, q.LABEL_REVIEWS_SQL),
    (e.game_dashboard, q.GAME_DASHBOARD_SQL),
    (e.episode_recovery, q.EPISODE_RECOVERY_SQL),
    (e.episode_hourly_profile, q.EPISODE_HOURLY_PROFILE_SQL),
    (e.label_threshold_sweep, q.LABEL_THRESHOLD_SWEEP_SQL),
    (e.repeat_episode_authors, q.REPEAT_EPISODE_AUTHORS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_sf001(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)

"""Queries that start from stored reviews instead of the raw table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.config import join_path, new_run_dir
from burstscope.operators import episodes
from burstscope.plans import jobs
from burstscope.plans.review_store import ReviewStore
from burstscope.plans.study import ENTITY, ReviewStudy

log = logging.getLogger("burstscope.store")


def open_review_store(spark: SparkSession, root: str, path: str | None = None) -> ReviewStore:
    """The review store at ``path`` (default: a new one), built from the exported cohort if it is missing."""
    store = ReviewStore(spark, path or join_path(new_run_dir(spark, "store"), "reviews"))
    if not store.exists():
        out = new_run_dir(spark, "cohort")
        jobs.run_game_census(spark, root, out)
        exported = jobs.run_cohort_export(spark, root, out)
        store.build(exported.rows, exported.reports["cohort"])
    return store


def merge_csv_exports(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Merge newly delivered CSV exports into the stored clean reviews; the game-days whose volume or label changes.

    Malformed records are quarantined. Merging the same files again changes nothing.
    """
    store = open_review_store(spark, root, store_path)
    files = ReviewStudy(spark, root).table("review_csv", ["file_id", "body"])
    delivered = jobs.parse_review_csv(files, new_run_dir(spark, "ingest"))
    log.info("malformed records of the delivery are stored at %s", delivered.quarantine_path)
    return store.merge(delivered.rows.where(F.col("language") == "english")).drop("z", "neg_gap")


def stored_game_series(store: ReviewStore, game: str, min_days: int = 6) -> DataFrame:
    """One game's daily series with volume z-scores, from the store's daily counts."""
    days = store.daily.where(F.col(ENTITY) == game)
    return episodes.series_zscore(days, ENTITY, min_days).select("day", "n", "n_neg", "z").orderBy(F.asc_nulls_last("day"))

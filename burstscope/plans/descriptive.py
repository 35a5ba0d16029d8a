"""Queries over the raw and clean reviews: counts, cohort choice, cleaning audit and profile.

Every function takes a session and the folder holding the input tables and returns
a DataFrame; the matching SQL statement in ``review_sql`` states the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.functions.time import utc_month
from burstscope.operators import cleaning, cohort, profile
from burstscope.plans.study import ENTITY, ID, TEXT, VOTE, ReviewStudy
from burstscope.schema import STANDARDIZED


def row_count_check(spark: SparkSession, root: str, expect_min: int = 50_000_000) -> DataFrame:
    """Count every reviews row; flag a count below ``expect_min`` as likely truncated input."""
    return cohort.row_count_check(ReviewStudy(spark, root).table("reviews"), expect_min)


def game_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per game over all languages, most first; null game is a group of its own."""
    return cohort.entity_counts(ReviewStudy(spark, root).table("reviews", [ENTITY]), ENTITY, "n")


def game_census(spark: SparkSession, root: str) -> DataFrame:
    """English reviews per game, most first (null game as its own row)."""
    return ReviewStudy(spark, root).census


def negative_count_for_game(spark: SparkSession, root: str, game: str | None = None) -> DataFrame:
    """Negative reviews (vote 0) of one game; default the game with most rows (ties: smallest name).

    No row when the game is unknown or has no negative review.
    """
    reviews = ReviewStudy(spark, root).table("reviews", [ENTITY, VOTE])
    return negative_count(reviews, game)


def negative_count(reviews: DataFrame, game: str | None = None) -> DataFrame:
    """Rows with vote 0 of one game, as (game, n_neg); the default game is the one with most rows."""
    if game is None:
        # One scan: rows and negatives per game, then the game with most rows.
        per_game = reviews.where(F.col(ENTITY).isNotNull()).groupBy(ENTITY).agg(
            F.count(F.lit(1)).alias("_n"), F.count_if(F.col(VOTE) == 0).alias("n_neg"))
        top = per_game.orderBy(F.desc("_n"), F.asc(ENTITY)).limit(1)
        return top.where(F.col("n_neg") > 0).select(ENTITY, "n_neg")
    rows = reviews.where(F.col(ENTITY) == F.lit(game))
    return rows.where(F.col(VOTE) == 0).groupBy(ENTITY).agg(F.count(F.lit(1)).alias("n_neg"))


def keyword_game_search(spark: SparkSession, root: str) -> DataFrame:
    """For each keyword, the games whose lower-cased name contains it, with English review counts."""
    s = ReviewStudy(spark, root)
    return cohort.search_entities(s.census, s.keywords, ENTITY, "keyword", "review_count")


def select_cohort(spark: SparkSession, root: str, top_n: int = 500) -> DataFrame:
    """The 500 most-reviewed English games plus every watchlist game, with membership flags."""
    return ReviewStudy(spark, root, top_n=top_n).cohort


def watchlist_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exported cohort rows per watchlist game, most first."""
    s = ReviewStudy(spark, root)
    return cohort.watchlist_counts(s.cohort_rows, s.watchlist, ENTITY)


def missing_watchlist_games(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist names matching no game of the English counts."""
    s = ReviewStudy(spark, root)
    return cohort.missing_entities(s.watchlist, s.census, ENTITY)


def dedup_earliest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per review id of the cohort rows: the earliest created, before any text filter."""
    return ReviewStudy(spark, root).deduped


def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, repeated ids, blank and null texts before cleaning; rows kept and removed."""
    s = ReviewStudy(spark, root)
    return cleaning.quality_audit(s.cohort_rows, s.kept_rows([ID]), ID, TEXT)


def clean_column_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample standard deviation of the five metrics that cleaning standardizes."""
    s = ReviewStudy(spark, root)
    cols = list(STANDARDIZED)
    return cleaning.column_moments(s.kept_rows(cols), cols)


def clean_reviews_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean reviews with their global z-scores (not written; see ``jobs.clean_reviews``)."""
    return ReviewStudy(spark, root).clean


def distinct_games(spark: SparkSession, root: str) -> DataFrame:
    """Distinct games of the clean reviews in ascending code-point order."""
    return cohort.distinct_entities(ReviewStudy(spark, root).clean_base([ENTITY]), ENTITY)


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct games, first and last creation time of the clean reviews."""
    return profile.overview(ReviewStudy(spark, root).clean_base([ENTITY, "created_at"]), ENTITY, "created_at")


def vote_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Favourable and unfavourable clean reviews and the percentage favourable."""
    return profile.polarity(ReviewStudy(spark, root).clean_base([VOTE]), VOTE)


def text_usage_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean and median of review length and of playtime at review in hours."""
    rows = ReviewStudy(spark, root).clean_base([TEXT, "author_playtime_at_review"])
    return profile.text_usage_stats(rows, TEXT, "author_playtime_at_review")


def approx_text_usage_stats(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based medians (rank error 1/accuracy) and exact means, unrounded."""
    rows = ReviewStudy(spark, root).clean_base([TEXT, "author_playtime_at_review"])
    out = profile.approx_text_usage_stats(rows, TEXT, "author_playtime_at_review", accuracy)
    return out.select("median_length", "median_hours", "mean_length", "mean_hours")


def approx_duplicate_audit(spark: SparkSession, root: str, rsd: float = 0.008) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct ids (relative sd ``rsd``).

    With rsd 0.008 the estimate is within 2% of the truth with probability above
    0.95; the sketch merges across partitions, so it does not depend on row order.
    """
    reviews = ReviewStudy(spark, root).table("reviews", [ID])
    return reviews.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(ID, rsd).cast("bigint").alias("approx_distinct_ids"),
    ).select("n_rows", "approx_distinct_ids", (F.col("n_rows") - F.col("approx_distinct_ids")).alias("approx_duplicates"))


def monthly_focus_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volume and negative count of each focus game."""
    s = ReviewStudy(spark, root)
    rows = s.clean_base([ENTITY, "created_at", VOTE]).join(s.focus_games, ENTITY, "left_semi")
    return profile.period_series(rows, [F.col(ENTITY), utc_month("created_at").alias("month")], F.col(VOTE) == 0).orderBy(
        ENTITY, F.asc_nulls_last("month")
    )


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of four metric pairs over the clean reviews, three decimals."""
    rows = ReviewStudy(spark, root).clean_base(
        ["author_playtime_at_review", VOTE, TEXT, "votes_up", "weighted_vote_score", "author_num_reviews"]
    )
    return profile.review_correlations(rows)


def top_games(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k games with most clean reviews, ranked from 1 (ties by name)."""
    rows = ReviewStudy(spark, root).clean_base([ENTITY])
    counts = rows.groupBy(ENTITY).agg(F.count(F.lit(1)).alias("n"))
    return profile.ranked_top(counts, ENTITY, "n", k)

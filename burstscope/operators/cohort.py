"""Counting entities, finding them by keyword, and choosing and extracting a cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstscope.operators.common import broadcast_if_small


def row_count_check(df: DataFrame, expect_min: int = 50_000_000) -> DataFrame:
    """One row: the row count and whether it falls below ``expect_min`` (truncated input)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", (F.col("n_rows") < F.lit(expect_min)).alias("below_expected")
    )


def entity_counts(df: DataFrame, entity: str, count_col: str = "n") -> DataFrame:
    """Rows per entity value (null is a group of its own), most first, then by name, null last.

    Partial aggregation before the shuffle collapses even a very large entity to
    one row per input partition.
    """
    return (
        df.groupBy(entity)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.desc(count_col), F.asc_nulls_last(entity))
    )


def census(reviews: DataFrame, entity: str = "game", language_col: str = "language", language: str = "english",
           count_col: str = "review_count") -> DataFrame:
    """Rows per entity among rows of one language (exact, case-sensitive match)."""
    return entity_counts(reviews.where(F.col(language_col) == language), entity, count_col)


def distinct_entities(df: DataFrame, entity: str) -> DataFrame:
    """Sorted distinct entity values (code-point order), null last."""
    return df.select(entity).distinct().orderBy(F.asc_nulls_last(entity))


def top_entities(counts: DataFrame, entity: str, count_col: str, k: int) -> DataFrame:
    """The k entities with the highest count, ties by name; null entities excluded.

    A bounded top-k: each partition keeps its best k rows before one merge.
    """
    return (
        counts.where(F.col(entity).isNotNull())
        .orderBy(F.desc(count_col), F.asc(entity))
        .limit(k)
    )


def search_entities(counts: DataFrame, keywords: DataFrame, entity: str = "game", keyword: str = "keyword",
                    count_col: str = "review_count") -> DataFrame:
    """For each keyword, the entities whose lower-cased name contains it.

    The keyword list is a checked-size broadcast probed by every entity row; keywords
    that match nothing come back once with null entity and count.
    """
    kw = broadcast_if_small(keywords.select(keyword).distinct())
    names = counts.where(F.col(entity).isNotNull()).select(entity, count_col)
    matches = names.join(kw, F.contains(F.lower(F.col(entity)), F.col(keyword))).select(keyword, entity, count_col)
    unmatched = kw.join(matches.select(keyword).distinct(), keyword, "left_anti").select(
        keyword,
        F.lit(None).cast("string").alias(entity),
        F.lit(None).cast("bigint").alias(count_col),
    )
    return matches.unionByName(unmatched)


def select_cohort(counts: DataFrame, watchlist: DataFrame, entity: str = "game", count_col: str = "review_count",
                  top_n: int = 500) -> DataFrame:
    """Top ``top_n`` entities by count (ties by name) plus every watchlist name.

    Output: entity, in_top, on_watchlist and the entity's count (null when a
    watchlist name has no count). The result has at most top_n + |watchlist| rows.
    """
    top = top_entities(counts, entity, count_col, top_n).select(entity, F.lit(True).alias("in_top"))
    wl = watchlist.select(entity).where(F.col(entity).isNotNull()).distinct().select(
        entity, F.lit(True).alias("on_watchlist")
    )
    names = top.join(wl, entity, "full_outer").select(
        entity,
        F.coalesce("in_top", F.lit(False)).alias("in_top"),
        F.coalesce("on_watchlist", F.lit(False)).alias("on_watchlist"),
    )
    return names.join(
        counts.where(F.col(entity).isNotNull()).select(entity, count_col), entity, "left"
    ).select(entity, "in_top", "on_watchlist", count_col)


def extract_cohort(reviews: DataFrame, cohort: DataFrame, entity: str = "game", language_col: str = "language",
                   language: str = "english") -> DataFrame:
    """All columns of the rows of one language whose entity is in the cohort.

    A semi join against the cohort names: Spark broadcasts them if their size allows, so the
    large side is filtered where it is scanned. Null never matches.
    """
    names = cohort.select(entity).distinct()
    rows = reviews.where(F.col(language_col) == language)
    return rows.join(names, entity, "left_semi").select(*rows.columns)


def missing_entities(watchlist: DataFrame, counts: DataFrame, entity: str = "game") -> DataFrame:
    """Watchlist names equal to no non-null entity of the counts."""
    present = counts.where(F.col(entity).isNotNull()).select(entity)
    return watchlist.select(entity).distinct().join(present, entity, "left_anti")


def watchlist_counts(rows: DataFrame, watchlist: DataFrame, entity: str = "game") -> DataFrame:
    """Rows per watchlist entity, most first; watchlist names without rows are omitted."""
    wl = broadcast_if_small(watchlist.select(entity).distinct())
    return entity_counts(rows.join(wl, entity, "left_semi"), entity, "n")

"""Descriptive statistics of a review table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstscope.functions.stats import pearson, round_half_up
from burstscope.functions.text import char_length


def overview(df: DataFrame, entity: str, ts: str) -> DataFrame:
    """Rows, distinct non-null entities, first and last non-null time."""
    return df.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct(entity).alias("n_games"),
        F.min(ts).alias("first_created"),
        F.max(ts).alias("last_created"),
    )


def polarity(df: DataFrame, vote: str) -> DataFrame:
    """Counts of 1 and 0 votes and the percent of 1 among non-null votes (2 places)."""
    return df.agg(
        F.count_if(F.col(vote) == 1).alias("n_up"),
        F.count_if(F.col(vote) == 0).alias("n_down"),
        round_half_up(F.avg(F.col(vote).cast("double")) * 100.0, 2).alias("pct_up"),
    )


def exact_median(values: DataFrame, column: str, bins: int = 4096) -> float | None:
    """Median of an integer column, nulls left out; an even count gives the mean of the middle two.

    A histogram of at most ``bins`` counts is narrowed around the middle ranks until each bin
    is one value, so no task ever holds the distinct values. ``values`` is read a few times.
    """
    low, high, count = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if not count:
        return None

    def value_at(rank: int, low: int, high: int) -> int:
        while low < high:
            width = -(-(high - low + 1) // bins)
            inside = values.where(F.col(column).between(low, high))
            bin_of = F.floor((F.col(column) - low) / width).alias("bin")
            for row in sorted(inside.groupBy(bin_of).count().collect()):
                if rank < row["count"]:
                    low, high = low + row["bin"] * width, min(low + (row["bin"] + 1) * width - 1, high)
                    break
                rank -= row["count"]
        return low

    first = value_at((count - 1) // 2, low, high)
    return float(first) if count % 2 else (first + value_at(count // 2, low, high)) / 2


def text_usage_stats(df: DataFrame, text: str, minutes: str) -> DataFrame:
    """Exact mean and median text length (code points) and minutes as hours, to one decimal."""
    values = df.select(char_length(text).cast("long").alias("length"), F.col(minutes).cast("long").alias("minutes")).persist()
    medians = {c: exact_median(values, c) for c in ("length", "minutes")}
    mean_length, mean_hours = values.agg(F.avg("length"), F.avg(F.col("minutes") / 60.0)).first()
    values.unpersist()
    median_hours = None if medians["minutes"] is None else medians["minutes"] / 60
    stats = df.sparkSession.createDataFrame(
        [(mean_length, medians["length"], mean_hours, median_hours)],
        "mean_length double, median_length double, mean_hours double, median_hours double")
    return stats.select(*[round_half_up(c, 1).alias(c) for c in stats.columns])


def approx_text_usage_stats(df: DataFrame, text: str, minutes: str, accuracy: int = 10_000) -> DataFrame:
    """As ``text_usage_stats``, unrounded and in one pass: the medians' rank error is 1 / ``accuracy``."""
    length = char_length(text).cast("double")
    hours = F.col(minutes).cast("double") / 60.0
    median = lambda c: F.percentile_approx(c, 0.5, accuracy).cast("double")
    return df.agg(F.avg(length).alias("mean_length"), median(length).alias("median_length"),
                  F.avg(hours).alias("mean_hours"), median(hours).alias("median_hours"))


def correlations(df: DataFrame, pairs: Mapping[str, tuple[Column | str, Column | str]], decimals: int = 3) -> DataFrame:
    """Pearson r of each named pair over rows where both sides are non-null; null, never NaN."""
    return df.agg(*[round_half_up(pearson(x, y), decimals).alias(name) for name, (x, y) in pairs.items()])


def review_correlations(df: DataFrame) -> DataFrame:
    """The four metric pairs of a review table: playtime, length, score and author activity."""
    return correlations(
        df,
        {
            "playtime_vs_vote": ("author_playtime_at_review", "voted_up"),
            "length_vs_helpful": (char_length("review"), "votes_up"),
            "score_vs_helpful": ("weighted_vote_score", "votes_up"),
            "author_reviews_vs_vote": ("author_num_reviews", "voted_up"),
        },
    )


def period_series(df: DataFrame, keys: Sequence[str | Column], negative: Column) -> DataFrame:
    """Volume and negative count per group of keys (for example entity and period)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if(negative).alias("n_neg"))


def ranked_top(counts: DataFrame, entity: str, count_col: str, k: int) -> DataFrame:
    """The k largest counts with rank from 1; ties by entity ascending; null entity excluded.

    The ranking window runs over the k rows the bounded top-k kept.
    """
    from pyspark.sql import Window

    top = counts.where(F.col(entity).isNotNull()).orderBy(F.desc(count_col), F.asc(entity)).limit(k)
    w = Window.orderBy(F.desc(count_col), F.asc(entity))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), entity, count_col)

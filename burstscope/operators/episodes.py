"""Daily series per entity, baselines, scores and episode labels.

An episode day is a day on which an entity's volume is abnormally high (volume
z-score above a threshold) and its negative rate is abnormally high compared with
its usual rate. Baselines use the entity's active days only, over all history.

The daily table has one row per entity and active day, so it is small next to the
rows it summarizes; the per-entity windows below run over it, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstscope.functions.stats import zscore
from burstscope.functions.time import utc_day


def daily_series(df: DataFrame, entity: str, ts: str, negative: Column, day: str = "day") -> DataFrame:
    """Volume and negative count per entity and UTC day of ``ts`` (active days only).

    Rows with a null time form one row per entity with a null day. A null
    ``negative`` condition counts in the volume only.
    """
    return df.groupBy(F.col(entity), utc_day(ts).alias(day)).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(negative).alias("n_neg")
    )


def entity_baseline(days: DataFrame, entity: str) -> DataFrame:
    """Per entity: active days, mean and sample sd of daily volume, mean of daily negative rates."""
    return days.where(F.col(entity).isNotNull()).groupBy(entity).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.col("n").cast("double")).alias("mean_n"),
        F.stddev_samp(F.col("n").cast("double")).alias("sd_n"),
        F.avg(F.col("n_neg") / F.col("n")).alias("mean_neg_rate"),
    )


def score_days(days: DataFrame, entity: str, day: str = "day") -> DataFrame:
    """Volume z-score and negative-rate gap of each entity-day against the entity's baseline.

    z = (n - mean_n) / sd_n (null when sd_n is null or 0); neg_gap = n_neg / n - the
    entity's mean daily negative rate. Null entities are dropped first.
    """
    w = Window.partitionBy(entity)
    d = days.where(F.col(entity).isNotNull())
    mean_n = F.avg(F.col("n").cast("double")).over(w)
    sd_n = F.stddev_samp(F.col("n").cast("double")).over(w)
    mean_rate = F.avg(F.col("n_neg") / F.col("n")).over(w)
    return d.select(
        entity,
        day,
        "n",
        "n_neg",
        zscore("n", mean_n, sd_n).alias("z"),
        (F.col("n_neg") / F.col("n") - mean_rate).alias("neg_gap"),
    )


def label_days(scored: DataFrame, z_min: float = 3.0, gap_min: float = 0.20) -> DataFrame:
    """label = 1 when z > z_min and neg_gap > gap_min (both strict), else 0; null z gives 0."""
    cond = (F.col("z") > F.lit(z_min)) & (F.col("neg_gap") > F.lit(gap_min))
    return scored.withColumn("label", F.when(cond, 1).otherwise(0).cast("int"))


def label_summary(labeled: DataFrame, z_min: float = 3.0) -> DataFrame:
    """Total entity-days, volume-spike days (z > z_min) and labeled episode days."""
    return labeled.agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if(F.col("z") > F.lit(z_min)).alias("spike_days"),
        F.count_if(F.col("label") == 1).alias("episode_days"),
    )


def spike_days(scored: DataFrame, z_min: float = 3.0) -> DataFrame:
    """Days whose volume z-score exceeds ``z_min`` (strictly)."""
    return scored.where(F.col("z") > F.lit(z_min))


def rank_spikes(scored: DataFrame, baseline: DataFrame, entity: str, day: str = "day", z_min: float = 3.0) -> DataFrame:
    """Spike days with their negative rate, the usual rate and the gap, largest gap first."""
    spikes = spike_days(scored, z_min)
    joined = spikes.join(baseline.select(entity, "mean_neg_rate"), entity)
    return joined.select(
        entity,
        day,
        "n",
        (F.col("n_neg") / F.col("n")).alias("neg_rate"),
        "mean_neg_rate",
        "neg_gap",
        "z",
    ).orderBy(F.desc("neg_gap"), F.asc(entity), F.asc_nulls_last(day))


def series_zscore(days: DataFrame, entity: str, min_days: int = 0) -> DataFrame:
    """Volume z-score of each row within its entity; null when the entity has fewer than ``min_days`` rows."""
    w = Window.partitionBy(entity)
    z = zscore("n", F.avg(F.col("n").cast("double")).over(w), F.stddev_samp(F.col("n").cast("double")).over(w))
    if min_days:
        z = F.when(F.count(F.lit(1)).over(w) >= min_days, z)
    return days.withColumn("z", z)


def label_rows(rows: DataFrame, labeled: DataFrame, entity: str, ts: str, day: str = "day") -> DataFrame:
    """Attach to every row the label, z and gap of its entity and UTC day (null times match nothing).

    The day table is aggregated before the join; adaptive execution picks a
    broadcast when it turns out small and a shuffle join when it does not.
    """
    keyed = rows.withColumn(day, utc_day(ts)).where(F.col(day).isNotNull())
    return keyed.join(labeled.select(entity, day, "label", "z", "neg_gap"), [entity, day])


def entity_kpis(rows: DataFrame, entity: str, negative: Column) -> DataFrame:
    """Per entity: total rows and pooled negative rate (0 when there are no rows)."""
    return rows.groupBy(entity).agg(F.count(F.lit(1)).alias("total_reviews"), F.count_if(negative).alias("_neg")).select(
        entity,
        "total_reviews",
        F.coalesce(F.try_divide(F.col("_neg").cast("double"), F.col("total_reviews").cast("double")), F.lit(0.0)).alias(
            "pooled_neg_rate"
        ),
    )


def episode_summary(labeled: DataFrame, entity: str, day: str = "day") -> DataFrame:
    """Per entity with an episode: episode days, first and last, class-1 rows and the largest z."""
    return (
        labeled.where(F.col("label") == 1)
        .groupBy(entity)
        .agg(
            F.count(F.lit(1)).alias("episode_days"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.sum("n").alias("class1_rows"),
            F.max("z").alias("max_z"),
        )
    )

"""What surrounds episode days: whole episodes, their hours, their authors, and other thresholds.

All of it is derived from counts per entity and day or hour, so hot entities are aggregated
before anything is joined or windowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstscope.functions.stats import safe_ratio


def episode_spans(labeled: DataFrame, entity: str, window: int = 30) -> DataFrame:
    """Runs of consecutive episode days, with volume and negative rate during, ``window`` days before and after.

    Days without rows count as 0, and other episodes inside a window count like any day.
    Rates are pooled and null when there are no rows. Null days are left out.
    """
    at = F.unix_date("day")
    by_day = Window.partitionBy(entity).orderBy(at)
    sides = {"before": by_day.rangeBetween(-window, -1), "after": by_day.rangeBetween(1, window)}
    summed = [F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_{side}") for side, w in sides.items() for c in ("n", "n_neg")]
    around = labeled.where("day IS NOT NULL").select(entity, "day", "n", "n_neg", "label", *summed)
    # Consecutive dates keep the same distance to their row number.
    run = at - F.row_number().over(by_day)
    days = around.where("label = 1").withColumn("run", run)
    spans = days.groupBy(entity, "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("n"), F.sum("n_neg").alias("n_neg"),
        *[F.min_by(f"{c}_before", "day").alias(f"{c}_before") for c in ("n", "n_neg")],
        *[F.max_by(f"{c}_after", "day").alias(f"{c}_after") for c in ("n", "n_neg")],
    )
    return spans.select(
        entity, "first_day", "last_day", "n", safe_ratio("n_neg", "n").alias("neg_rate"),
        "n_before", safe_ratio("n_neg_before", "n_before").alias("neg_rate_before"),
        "n_after", safe_ratio("n_neg_after", "n_after").alias("neg_rate_after"),
    )


def hourly_profile(hours: DataFrame, episode_days: DataFrame, entity: str, days_around: int = 2) -> DataFrame:
    """Volume and negative rate in every hour around each episode day; empty hours stay, with volume 0.

    ``hours`` counts rows per ``hour`` (hours since 1970, UTC). Each episode day asks for its
    own hours, so an hour near two episode days is reported under both.
    """
    offsets = F.sequence(F.lit(-24 * days_around), F.lit(24 * (days_around + 1) - 1))
    wanted = episode_days.select(entity, F.col("day").alias("episode_day"), F.explode(offsets).alias("hour_offset"))
    wanted = wanted.withColumn("hour", F.unix_date("episode_day").cast("long") * 24 + F.col("hour_offset"))
    return wanted.join(hours, [entity, "hour"], "left").select(
        entity, "episode_day", "hour_offset", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_neg", F.lit(0)).alias("n_neg"),
        safe_ratio("n_neg", "n").alias("neg_rate"),
    )


def threshold_sweep(scored: DataFrame, entity: str, z_mins: Sequence[float], gap_mins: Sequence[float]) -> DataFrame:
    """Spike days, episode days, their entities and the rows per class, for every pair of thresholds.

    A day is first reduced to how many thresholds of each kind it exceeds (compared at nine
    decimals), so one aggregation over these few cells serves all pairs. Rows without a day
    count as days but not as labeled rows.
    """
    z_mins, gap_mins = sorted(set(map(float, z_mins))), sorted(set(map(float, gap_mins)))
    exceeded = lambda c, mins: sum((F.when(F.round(c, 9) > F.lit(m), 1).otherwise(0) for m in mins), F.lit(0))
    rows = F.coalesce(F.sum(F.when(F.col("day").isNotNull(), F.col("n"))), F.lit(0))
    cells = scored.groupBy(entity, exceeded("z", z_mins).alias("zs"), exceeded("neg_gap", gap_mins).alias("gaps")).agg(
        F.count(F.lit(1)).alias("days"), rows.alias("rows"))
    total = cells.select(F.coalesce(F.sum("rows"), F.lit(0))).scalar()
    spikes = cells.where("zs > 0").select("*", F.explode(F.sequence(F.lit(1), "zs")).alias("zi"))
    pairs = spikes.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(gap_mins)))).alias("gi"))
    episode = F.col("gaps") >= F.col("gi")
    counted = pairs.groupBy("zi", "gi").agg(
        F.sum("days").alias("spike_days"), F.sum(F.when(episode, F.col("days"))).alias("episode_days"),
        F.count_distinct(F.when(episode, F.col(entity))).alias("games"), F.sum(F.when(episode, F.col("rows"))).alias("class1_rows"))
    grid = scored.sparkSession.createDataFrame(
        [(i, j, z, g) for i, z in enumerate(z_mins, 1) for j, g in enumerate(gap_mins, 1)], "zi int, gi int, z_min double, gap_min double")
    found = grid.join(counted, ["zi", "gi"], "left").na.fill(0, ["spike_days", "episode_days", "games", "class1_rows"])
    return found.select("z_min", "gap_min", "spike_days", "episode_days", "games", "class1_rows", (total - F.col("class1_rows")).alias("class0_rows"))


def repeat_authors(rows: DataFrame, episode_days: DataFrame, entity: str, author: str, vote: str, min_entities: int = 2) -> DataFrame:
    """Authors of negative rows on episode days of ``min_entities`` or more entities, and how they vote otherwise.

    Rows are first counted per author and entity, so the most active authors are spread out
    and distinct entities need no second pass.
    """
    marked = rows.join(episode_days.select(entity, "day", F.lit(True).alias("in_episode")), [entity, "day"], "left")
    inside, negative = F.col("in_episode").isNotNull(), F.col(vote) == 0
    hit = inside & negative
    each = marked.where(F.col(author).isNotNull()).groupBy(author, entity).agg(
        F.count_if(hit).alias("votes"), F.min(F.when(hit, F.col("day"))).alias("first"), F.max(F.when(hit, F.col("day"))).alias("last"),
        F.count_if(~inside).alias("other"), F.count_if(~inside & negative).alias("other_neg"))
    found = each.groupBy(author).agg(
        F.count_if(F.col("votes") > 0).alias("games"), F.sum("votes").alias("episode_votes"), F.min("first").alias("first_day"),
        F.max("last").alias("last_day"), F.sum("other").alias("other_reviews"), F.sum("other_neg").alias("other_neg"))
    return found.where(F.col("games") >= min_entities).select(
        author, "games", "episode_votes", "first_day", "last_day", "other_reviews", safe_ratio("other_neg", "other_reviews").alias("other_neg_rate"))

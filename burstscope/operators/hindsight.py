"""What episodes change in an entity's history: early alarms, ratings, long trends and who wrote them.

Everything starts from counts per entity and day (or second), so no entity is ever windowed or
joined over its raw rows. ``labeled`` is a day table with ``day``, ``n``, ``n_neg`` and ``label``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstscope.functions.stats import safe_ratio, zscore
from burstscope.functions.time import utc_day_of_epoch


def early_alarms(seconds: DataFrame, labeled: DataFrame, entity: str, z_min: float = 3.0, gap_min: float = 0.20,
                 min_days: int = 10) -> DataFrame:
    """When during each day the episode rule would have fired, knowing only the entity's earlier days.

    ``seconds`` counts rows (``n``, ``n_neg``) per entity and epoch ``second``. The rule compares
    the day's count so far with the daily counts before that day, and its negative share with the
    usual one; an entity with fewer than ``min_days`` earlier days, or equal counts on all of
    them, raises nothing. Returned are the days with an alarm or with label 1.
    """
    earlier = Window.partitionBy(entity).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    volume = F.col("n").cast("double")
    days = labeled.where("day IS NOT NULL").select(
        entity, "day", "n", "label", F.count(F.lit(1)).over(earlier).alias("past_days"), F.avg(volume).over(earlier).alias("mean_n"),
        F.stddev_samp(volume).over(earlier).alias("sd_n"), F.avg(F.col("n_neg") / F.col("n")).over(earlier).alias("usual_rate"))

    def busy(count: str) -> Column:
        return F.round(zscore(count, F.col("mean_n"), F.col("sd_n")), 9) > z_min

    # The count only grows during a day, so a day that ends without a spike had none at any time.
    able = days.where((F.col("past_days") >= min_days) & busy("n")).select(entity, "day", "mean_n", "sd_n", "usual_rate")
    so_far = Window.partitionBy(entity, "day").orderBy("second")
    running = seconds.withColumn("day", utc_day_of_epoch("second")).join(able, [entity, "day"]).select(
        entity, "day", "second", "mean_n", "sd_n", "usual_rate",
        F.sum("n").over(so_far).alias("count"), F.sum("n_neg").over(so_far).alias("negative"))
    hostile = F.round(F.col("negative") / F.col("count") - F.col("usual_rate"), 9) > gap_min
    alarms = running.where(busy("count") & hostile).groupBy(entity, "day").agg(F.min(F.struct("second", "count")).alias("alarm"))
    return days.join(alarms, [entity, "day"], "left").where("alarm IS NOT NULL OR label = 1").select(
        entity, "day", F.timestamp_seconds("alarm.second").alias("alarm_at"), F.col("alarm.count").alias("n_at_alarm"), "n", "label")


def yearly_trends(labeled: DataFrame, entity: str) -> DataFrame:
    """Change of the monthly negative rate per year, without and with episode days.

    The slope of a least-squares line through the monthly rates, each month weighted by its
    rows. Months count by the calendar, so a month without rows widens the step. An entity with
    fewer than two months has no trend.
    """
    month = (F.year("day") - 1970) * 12 + F.month("day")
    calm = F.col("label") == 0
    counts = [F.sum(F.when(kept, F.col(c))).alias(f"{c}_{side}")
              for side, kept in (("calm", calm), ("all", F.lit(True))) for c in ("n", "n_neg")]
    months = labeled.where("day IS NOT NULL").groupBy(entity, month.cast("long").alias("month")).agg(*counts)

    def total(value: Column) -> Column:
        # Whole numbers throughout: the products below stay exact for any number of rows.
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,0)")

    def slope(side: str) -> Column:
        x, n, neg = F.col("month"), F.col(f"n_{side}"), F.col(f"n_neg_{side}")
        shared = total(n) * total(x * neg) - total(x * n) * total(neg)
        spread = total(n) * total(x * x * n) - total(x * n) * total(x * n)
        return F.round(safe_ratio(shared, spread) * 12, 9)

    return months.groupBy(entity).agg(
        F.count("n_calm").alias("months"), F.coalesce(F.sum("n_calm"), F.lit(0)).alias("n"),
        slope("calm").alias("trend"), slope("all").alias("trend_with_episodes"))


def ratings_without_episodes(votes: DataFrame, labeled: DataFrame, entity: str) -> DataFrame:
    """Share of favourable votes per entity and its rank, with and without the votes of episode days.

    ``votes`` counts ``votes`` and ``favourable`` per entity and day; votes without a day stay in
    both ratings. Ratings equal at nine decimals share a rank. The ranks order all entities in one
    task, which suits a chosen cohort of them.
    """
    episodes = labeled.where("label = 1").select(entity, "day", F.lit(True).alias("in_episode"))
    outside = F.col("in_episode").isNull()
    rated = votes.join(episodes, [entity, "day"], "left").groupBy(entity).agg(
        F.sum("votes").alias("votes"), F.sum("favourable").alias("favourable"),
        F.coalesce(F.sum(F.when(outside, F.col("votes"))), F.lit(0)).alias("votes_without"),
        F.sum(F.when(outside, F.col("favourable"))).alias("favourable_without"),
    ).where("votes > 0").withColumns({
        "rating": safe_ratio("favourable", "votes"), "rating_without": safe_ratio("favourable_without", "votes_without")})

    def rank(rating: str) -> Column:
        place = F.rank().over(Window.orderBy(F.desc_nulls_last(F.round(rating, 9))))
        return F.when(F.col(rating).isNotNull(), place.cast("long"))

    return rated.select(entity, "votes", "rating", rank("rating").alias("rank"), "votes_without", "rating_without",
                        rank("rating_without").alias("rank_without"))


def trait_shares(days: DataFrame, labeled: DataFrame, entity: str, traits: Mapping[str, str]) -> DataFrame:
    """Share of rows with each trait on every episode day, beside the entity's usual daily share.

    ``days`` counts rows per entity and day: ``n``, and one column per trait, which ``traits``
    maps from its name. The usual share is the plain mean over all days of the entity, the rows
    without a day as one of them.
    """
    usual = Window.partitionBy(entity)
    each = [F.struct(F.lit(name).alias("trait"), (F.col(c) / F.col("n")).alias("share"),
                     F.avg(F.col(c) / F.col("n")).over(usual).alias("usual_share")) for name, c in traits.items()]
    shares = days.select(entity, "day", "n", F.array(*each).alias("shares"))
    episodes = labeled.where("label = 1 AND day IS NOT NULL").select(entity, "day")
    return shares.join(episodes, [entity, "day"], "left_semi").select(
        entity, "day", "n", F.inline("shares")).select(entity, "day", "trait", "n", "share", "usual_share")

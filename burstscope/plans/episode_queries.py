"""Queries of the episode detection: daily series, baselines, scores, labels and summaries."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstscope.config import join_path, new_run_dir
from burstscope.functions.time import utc_day, utc_day_of_epoch
from burstscope.operators import aftermath, cleaning, episodes, hindsight
from burstscope.operators.common import broadcast_if_small
from burstscope.plans.study import CREATED, DEDUP_ORDER, ENTITY, ID, TEXT, VOTE, ReviewStudy
from burstscope.sources.layouts import write_parquet

log = logging.getLogger("burstscope.episodes")


def daily_game_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily review volume and negative count per game, active days only."""
    return ReviewStudy(spark, root).daily


def game_daily_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Per game: active days, mean and spread of daily volume, mean daily negative rate."""
    return ReviewStudy(spark, root).baselines


def scored_days(spark: SparkSession, root: str) -> DataFrame:
    """Each game-day's volume z-score and negative-rate gap."""
    return ReviewStudy(spark, root).scored


def labeled_days(spark: SparkSession, root: str, z_min: float = 3.0, gap_min: float = 0.20) -> DataFrame:
    """Game-days labeled 1 when both volume and negativity are abnormal."""
    return ReviewStudy(spark, root, z_min=z_min, gap_min=gap_min).labeled_days.select(
        ENTITY, "day", "n", "z", "neg_gap", "label"
    )


def day_label_summary(spark: SparkSession, root: str, z_min: float = 3.0) -> DataFrame:
    """Total game-days, volume-spike days and episode days."""
    return episodes.label_summary(ReviewStudy(spark, root, z_min=z_min).labeled_days, z_min)


def rank_spike_days(spark: SparkSession, root: str) -> DataFrame:
    """Volume-spike days with their negative rate against the usual rate, largest excess first."""
    s = ReviewStudy(spark, root)
    return episodes.rank_spikes(s.scored, s.baselines, ENTITY)


def focus_spike_days(spark: SparkSession, root: str) -> DataFrame:
    """Volume-spike days of the focus games, each scored within its own series."""
    s = ReviewStudy(spark, root)
    focus = broadcast_if_small(s.focus_games)
    days = s.daily.join(focus, ENTITY, "left_semi")
    scored = episodes.series_zscore(days, ENTITY)
    return episodes.spike_days(scored).select(ENTITY, "day", "n", "n_neg", "z").orderBy(ENTITY, F.asc_nulls_last("day"))


def game_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per game: total clean reviews and pooled negative rate."""
    rows = ReviewStudy(spark, root).clean_base([ENTITY, VOTE])
    return episodes.entity_kpis(rows, ENTITY, F.col(VOTE) == 0)


def games_with_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Games with at least one episode day: how many, when, how many rows, how strong."""
    return episodes.episode_summary(ReviewStudy(spark, root).labeled_days, ENTITY)


def watchlist_episode_days(spark: SparkSession, root: str) -> DataFrame:
    """Episode days of the watchlist games, with the day's negative rate."""
    s = ReviewStudy(spark, root)
    wl = broadcast_if_small(s.watchlist.select(ENTITY, "focus").dropDuplicates([ENTITY]))
    days = s.labeled_days.where(F.col("label") == 1).join(wl, ENTITY)
    return days.select(
        ENTITY, "day", "focus", "n", (F.col("n_neg") / F.col("n")).alias("neg_rate"), "z", "neg_gap"
    ).orderBy(ENTITY, F.asc_nulls_last("day"))


def label_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every clean review with the label of its game and UTC day."""
    return ReviewStudy(spark, root).labeled_reviews


def episode_recovery(spark: SparkSession, root: str, window: int = 30) -> DataFrame:
    """Whole episodes, with each game's volume and negative rate before, during and after: did it recover?"""
    return aftermath.episode_spans(ReviewStudy(spark, root).labeled_days, ENTITY, window)


def episode_hourly_profile(spark: SparkSession, root: str, days_around: int = 2) -> DataFrame:
    """Hourly volume and negative rate on each episode day and around it: how fast a burst builds and fades."""
    s = ReviewStudy(spark, root)
    hour = F.floor(F.unix_seconds(CREATED) / 3600).alias("hour")
    hours = s.clean_base([ENTITY, CREATED, VOTE]).groupBy(ENTITY, hour).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(VOTE) == 0).alias("n_neg"))
    days = hours.groupBy(ENTITY, F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day")).agg(
        F.sum("n").alias("n"), F.sum("n_neg").alias("n_neg"))
    labeled = episodes.label_days(episodes.score_days(days, ENTITY), s.z_min, s.gap_min)
    return aftermath.hourly_profile(hours, labeled.where("label = 1 AND day IS NOT NULL"), ENTITY, days_around)


def label_threshold_sweep(spark: SparkSession, root: str, z_mins=(2.0, 2.5, 3.0, 4.0, 5.0), gap_mins=(0.1, 0.2, 0.3, 0.4)) -> DataFrame:
    """How episode days and class sizes change with the two labeling thresholds."""
    return aftermath.threshold_sweep(ReviewStudy(spark, root).scored, ENTITY, z_mins, gap_mins)


def repeat_episode_authors(spark: SparkSession, root: str) -> DataFrame:
    """Authors of negative reviews during episodes of several games, and how they vote otherwise."""
    s = ReviewStudy(spark, root)
    rows = s.clean_base([ENTITY, CREATED, VOTE, "author_steamid"]).withColumn("day", utc_day(CREATED))
    return aftermath.repeat_authors(rows, s.labeled_days.where("label = 1 AND day IS NOT NULL"), ENTITY, "author_steamid", VOTE)


def early_warning_backtest(spark: SparkSession, root: str, z_min: float = 3.0, gap_min: float = 0.20, min_days: int = 10) -> DataFrame:
    """Had the episode rule known only the past, when would it have raised an alarm, and was it right?

    The days are stored once; how many episode days had an alarm, how many had none, and how many
    alarms fell on other days is logged from there.
    """
    s = ReviewStudy(spark, root)
    rows = s.clean_base([ENTITY, CREATED, VOTE]).where(F.col(ENTITY).isNotNull())
    seconds = rows.groupBy(ENTITY, F.unix_seconds(CREATED).alias("second")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(VOTE) == 0).alias("n_neg"))
    days = seconds.groupBy(ENTITY, utc_day_of_epoch("second").alias("day")).agg(F.sum("n").alias("n"), F.sum("n_neg").alias("n_neg"))
    labeled = episodes.label_days(episodes.score_days(days, ENTITY), s.z_min, s.gap_min)
    found = hindsight.early_alarms(seconds, labeled, ENTITY, z_min, gap_min, min_days)
    stored = spark.read.parquet(write_parquet(found, join_path(new_run_dir(spark, "early-warning"), "days")))
    alarm, episode = F.col("alarm_at").isNotNull(), F.col("label") == 1
    totals = stored.agg(F.count_if(episode & alarm), F.count_if(episode & ~alarm), F.count_if(~episode)).first()
    log.info("episode days with an alarm: %d, without: %d; alarms on other days: %d", *totals)
    return stored


def language_episode_days(spark: SparkSession, root: str) -> DataFrame:
    """Episode days in every review language, each language cleaned and scored by itself.

    Shows the episodes that a study of English reviews misses: the label of the English series on
    the same day, and in how many languages the day is an episode.
    """
    s = ReviewStudy(spark, root)
    rows = s.reviews.where(F.col("language").isNotNull()).join(s.cohort.select(ENTITY).distinct(), ENTITY, "left_semi")
    # An id that occurs in two languages stays in both, so the language is part of the id here.
    keyed = rows.withColumn("copy", F.struct("language", ID))
    kept = cleaning.drop_blank_text(cleaning.dedup_earliest(
        keyed, "copy", DEDUP_ORDER, ["copy", ENTITY, "timestamp_created", VOTE, TEXT]), TEXT)
    day = utc_day_of_epoch("timestamp_created").alias("day")
    days = kept.groupBy(F.struct(ENTITY, "copy.language").alias("series"), day).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(VOTE) == 0).alias("n_neg"))
    labeled = episodes.label_days(episodes.score_days(days, "series"), s.z_min, s.gap_min)
    same_day = Window.partitionBy(ENTITY, "day")
    return labeled.where("day IS NOT NULL").select("series.*", "day", "n", "z", "neg_gap", "label").withColumns({
        "english_label": F.max(F.when(F.col("language") == s.language, F.col("label"))).over(same_day),
        "languages": F.count_if(F.col("label") == 1).over(same_day),
    }).where("label = 1").drop("label")


def slow_decline_trends(spark: SparkSession, root: str) -> DataFrame:
    """Yearly trend of each game's negative rate, with episode days set aside: slow decline or short wave?"""
    return hindsight.yearly_trends(ReviewStudy(spark, root).labeled_days, ENTITY)


def episode_free_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each game's rating and rank, with and without the reviews of its episode days."""
    s = ReviewStudy(spark, root)
    rows = s.clean_base([ENTITY, CREATED, VOTE]).where(F.col(ENTITY).isNotNull())
    days = rows.groupBy(ENTITY, utc_day(CREATED).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(VOTE) == 0).alias("n_neg"),
        F.count(VOTE).alias("votes"), F.count_if(F.col(VOTE) == 1).alias("favourable"))
    labeled = episodes.label_days(episodes.score_days(days, ENTITY), s.z_min, s.gap_min)
    return hindsight.ratings_without_episodes(days.drop("n", "n_neg"), labeled, ENTITY)


def episode_author_profile(spark: SparkSession, root: str, max_reviews: int = 3, max_games: int = 10, max_minutes: int = 120) -> DataFrame:
    """Are episodes written by unusual authors? Shares of authors with few reviews, few games or little playtime.

    An author who owns 0 games has a private profile and does not count as owning few.
    """
    s = ReviewStudy(spark, root)
    written, owned, played = "author_num_reviews", "author_num_games_owned", "author_playtime_at_review"
    few = {"few_reviews": F.col(written) <= max_reviews, "few_games": F.col(owned).between(1, max_games),
           "little_playtime": F.col(played) < max_minutes}
    few["any"] = few["few_reviews"] | few["few_games"] | few["little_playtime"]
    rows = s.clean_base([ENTITY, CREATED, VOTE, written, owned, played]).where(F.col(ENTITY).isNotNull())
    days = rows.groupBy(ENTITY, utc_day(CREATED).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(VOTE) == 0).alias("n_neg"), *[F.count_if(c).alias(f"n_{t}") for t, c in few.items()])
    labeled = episodes.label_days(episodes.score_days(days, ENTITY), s.z_min, s.gap_min)
    return hindsight.trait_shares(days, labeled, ENTITY, {t: f"n_{t}" for t in few})


def game_dashboard(spark: SparkSession, root: str, game: str | None = None, min_days: int = 6) -> DataFrame:
    """One game's daily series with volume z-scores and spike flags (default: most clean reviews)."""
    s = ReviewStudy(spark, root)
    return dashboard_series(s, game, min_days)


@dataclass
class Dashboard:
    """Everything the per-game dashboard shows."""

    series: DataFrame        # day, n, n_neg, z, is_spike
    totals: DataFrame        # total_reviews, pooled_neg_rate (0 when the game has no rows)
    examples: DataFrame      # three random balanced-set reviews of each class
    games: DataFrame         # every game to choose from


def dashboard(spark: SparkSession, root: str, game: str | None = None, min_days: int = 6) -> Dashboard:
    """The series, totals, example reviews and game list of the dashboard."""
    from burstscope.operators import cohort, sampling
    from burstscope.plans.jobs import build_training_labels
    from burstscope.plans.study import ID, TEXT

    s = ReviewStudy(spark, root)
    series = dashboard_series(s, game, min_days)
    totals = series.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_reviews"),
                        F.coalesce(F.sum("n_neg"), F.lit(0)).alias("_neg")).select(
        "total_reviews",
        F.coalesce(F.try_divide(F.col("_neg").cast("double"), F.col("total_reviews").cast("double")),
                   F.lit(0.0)).alias("pooled_neg_rate"))
    examples = sampling.examples_per_class(build_training_labels(spark, root), ID, "label", 3, s.seed).select(
        ID, TEXT, "label", ENTITY, "day")
    games = cohort.distinct_entities(s.clean_base([ENTITY]), ENTITY)
    return Dashboard(series, totals, examples, games)


def dashboard_series(s: ReviewStudy, game: str | None, min_days: int = 6, z_min: float = 3.0) -> DataFrame:
    rows = s.clean_base([ENTITY, CREATED, VOTE])
    if game is None:
        counts = rows.groupBy(ENTITY).agg(F.count(F.lit(1)).alias("_n"))
        target = counts.where(F.col(ENTITY).isNotNull()).orderBy(F.desc("_n"), F.asc(ENTITY)).limit(1).select(ENTITY)
        rows = rows.join(target, ENTITY, "left_semi")
    else:
        rows = rows.where(F.col(ENTITY) == F.lit(game))
    days = episodes.daily_series(rows, ENTITY, CREATED, F.col(VOTE) == 0)
    scored = episodes.series_zscore(days, ENTITY, min_days=min_days)
    return scored.select(
        "day", "n", "n_neg", "z", F.coalesce(F.col("z") > F.lit(z_min), F.lit(False)).alias("is_spike")
    ).orderBy(F.asc_nulls_last("day"))

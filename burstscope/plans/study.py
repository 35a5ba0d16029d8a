"""The review study: every derived table of the analysis, built lazily from the input tables.

``ReviewStudy(spark, root)`` reads ``reviews``, ``watchlist``, ``keywords``,
``texts_to_score`` and ``review_csv`` from ``root`` and exposes each stage as a
DataFrame property. Nothing runs until an action; Catalyst prunes each plan to the
columns the final query needs and pushes filters into the Parquet scans.

Stages: census (English rows per game) -> cohort (top games plus watchlist) ->
cohort rows (their English reviews) -> clean reviews (deduplicated, non-blank,
timestamps, z-scores) -> daily series -> scores and labels per game-day -> labeled
reviews -> class-balanced training set.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.operators import cleaning, cohort, episodes
from burstscope.schema import EPOCH_RENAMES, REVIEW_COLUMNS, STANDARDIZED
from burstscope.sources.tables import read_table

ENTITY = "game"
ID = "recommendationid"
TEXT = "review"
VOTE = "voted_up"
CREATED = "created_at"
# Earliest creation first; ties by earliest edit, fewest helpful votes, then text.
DEDUP_ORDER = ("timestamp_created", "timestamp_updated", "votes_up", "review")


class ReviewStudy:
    """Lazily built stages of the review analysis over the tables in ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        language: str = "english",
        top_n: int = 500,
        expect_min_rows: int = 50_000_000,
        z_min: float = 3.0,
        gap_min: float = 0.20,
        ratio: int = 5,
        seed: int = 42,
    ) -> None:
        self.spark = spark
        self.root = root
        self.language = language
        self.top_n = top_n
        self.expect_min_rows = expect_min_rows
        self.z_min = z_min
        self.gap_min = gap_min
        self.ratio = ratio
        self.seed = seed

    # -- inputs -------------------------------------------------------------

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews", REVIEW_COLUMNS)

    @property
    def watchlist(self) -> DataFrame:
        return self.table("watchlist", ["game", "focus"])

    @property
    def keywords(self) -> DataFrame:
        return self.table("keywords", ["keyword"])

    @property
    def focus_games(self) -> DataFrame:
        return self.watchlist.where(F.col("focus")).select(ENTITY).distinct()

    # -- census and cohort --------------------------------------------------

    @cached_property
    def census(self) -> DataFrame:
        """English rows per game, null game as its own row, most first."""
        return cohort.census(self.reviews, ENTITY, "language", self.language, "review_count")

    @cached_property
    def cohort(self) -> DataFrame:
        return cohort.select_cohort(self.census, self.watchlist, ENTITY, "review_count", self.top_n)

    @cached_property
    def cohort_rows(self) -> DataFrame:
        """All 24 columns of the cohort's English reviews."""
        return cohort.extract_cohort(self.reviews, self.cohort, ENTITY, "language", self.language)

    # -- cleaning ---------------------------------------------------------------

    @cached_property
    def deduped(self) -> DataFrame:
        return cleaning.dedup_earliest(self.cohort_rows, ID, DEDUP_ORDER)

    def kept_rows(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Deduplicated, non-blank cohort rows with their raw columns, or the given ones of them.

        Deduplication carries no column that is not asked for, except the game and the vote:
        they settle ties alike in all queries that count reviews by game and vote.
        """
        if columns is None:
            return cleaning.drop_blank_text(self.deduped, TEXT)
        carried = [c for c in REVIEW_COLUMNS if c in (*columns, TEXT, ENTITY, VOTE)]
        rows = cleaning.dedup_earliest(self.cohort_rows, ID, DEDUP_ORDER, carried)
        return cleaning.drop_blank_text(rows, TEXT).select(*columns)

    def clean_base(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Clean reviews without the z-scores: timestamps converted, location dropped."""
        if columns is None:
            return cleaning.convert_epochs(self.kept_rows(), EPOCH_RENAMES, drop=("steam_china_location",))
        raw_names = {new: raw for raw, new in EPOCH_RENAMES.items()}
        return cleaning.convert_epochs(self.kept_rows([raw_names.get(c, c) for c in columns]), EPOCH_RENAMES)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean table: base columns plus global z-scores of five metrics."""
        return cleaning.standardize(self.clean_base(), STANDARDIZED)

    # -- daily series and episodes ---------------------------------------------

    @cached_property
    def daily(self) -> DataFrame:
        rows = self.clean_base([ENTITY, CREATED, VOTE])
        return episodes.daily_series(rows, ENTITY, CREATED, F.col(VOTE) == 0)

    @cached_property
    def baselines(self) -> DataFrame:
        return episodes.entity_baseline(self.daily, ENTITY)

    @cached_property
    def scored(self) -> DataFrame:
        return episodes.score_days(self.daily, ENTITY)

    @cached_property
    def labeled_days(self) -> DataFrame:
        return episodes.label_days(self.scored, self.z_min, self.gap_min)

    @cached_property
    def labeled_reviews(self) -> DataFrame:
        """Every clean review with its game-day's label, z and gap."""
        rows = self.clean_base([ID, TEXT, ENTITY, CREATED, VOTE])
        out = episodes.label_rows(rows, self.labeled_days, ENTITY, CREATED)
        return out.select(ID, TEXT, "label", ENTITY, "day", "z", "neg_gap")

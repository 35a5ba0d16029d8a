"""Clean reviews kept on disk between deliveries, and merged with new ones in place.

The store holds the earliest record of every review id, blank texts included, because a
blank earliest record hides later copies of its id. Ids grow with time, so records lie in
folders of consecutive ids: a new delivery touches the latest folders and few others, and only
these are rewritten. Next to each folder of records lie its counts per game and day; summed up,
they are the daily series of the whole history, without reading any review.

Merging is idempotent: the earliest of a record and its copy is the record. A merge that was
interrupted is completed by running it again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.config import join_path, new_run_dir
from burstscope.functions.text import is_blank
from burstscope.functions.time import utc_day_of_epoch
from burstscope.operators import cleaning, episodes
from burstscope.plans.study import DEDUP_ORDER, ENTITY, ID, TEXT, VOTE
from burstscope.schema import CLEAN_COLUMNS, EPOCH_RENAMES, REVIEW_COLUMNS, REVIEW_SCHEMA, STANDARDIZED
from burstscope.sources.layouts import write_parquet

_FOLDER = "ids"
_RECORDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REVIEW_SCHEMA.fields) + f", {_FOLDER} long"
_DAYS = f"{ENTITY} string, day date, n long, n_neg long, {_FOLDER} long"


@dataclass(frozen=True)
class ReviewStore:
    """The stored reviews of one cohort under ``path``."""

    spark: SparkSession
    path: str
    ids_per_folder: int = 1_000_000

    def _folder(self, name: str) -> str:
        return join_path(self.path, name)

    def exists(self) -> bool:
        """Whether the store was built; its cohort is written last."""
        try:
            self.spark.read.parquet(self._folder("cohort"))
            return True
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def build(self, rows: DataFrame, cohort: DataFrame) -> None:
        """Store the given records of the cohort's games."""
        self._replace(rows)
        write_parquet(cohort.select(ENTITY), self._folder("cohort"))

    @property
    def cohort(self) -> DataFrame:
        return self.spark.read.parquet(self._folder("cohort"))

    @property
    def records(self) -> DataFrame:
        """The earliest record per id, blank texts included."""
        return self.spark.read.schema(_RECORDS).parquet(self._folder("records"))

    @property
    def clean_base(self) -> DataFrame:
        """The clean table without its z-scores."""
        kept = cleaning.drop_blank_text(self.records.drop(_FOLDER), TEXT)
        return cleaning.convert_epochs(kept, EPOCH_RENAMES, drop=("steam_china_location",))

    @property
    def clean(self) -> DataFrame:
        """The clean table; its z-scores depend on all rows, so they are added when it is read."""
        return cleaning.standardize(self.clean_base, STANDARDIZED).select(*CLEAN_COLUMNS)

    @property
    def daily(self) -> DataFrame:
        """Volume and negative count per game and day over the whole history; filter it by game for one game's series."""
        counts = self.spark.read.schema(_DAYS).parquet(self._folder("days"))
        return counts.groupBy(ENTITY, "day").agg(F.sum("n").alias("n"), F.sum("n_neg").alias("n_neg")).where("n > 0")

    def labeled_days(self, z_min: float = 3.0, gap_min: float = 0.20) -> DataFrame:
        """Every game-day with its score and episode label, against the whole history."""
        return episodes.label_days(episodes.score_days(self.daily, ENTITY), z_min, gap_min)

    def _replace(self, rows: DataFrame) -> None:
        """Write the earliest record per id, and the counts, of every folder that ``rows`` cover in full."""
        first = cleaning.dedup_earliest(rows.select(*REVIEW_COLUMNS), ID, DEDUP_ORDER).withColumn(_FOLDER, self._folder_of_id())
        # The new folders are complete before the first old one is given up.
        staged = self.spark.read.schema(_RECORDS).parquet(write_parquet(first, self._folder("staged")))
        # Days left with blank texts only count 0, so that every folder of records has one of counts to replace the old one.
        days = staged.groupBy(_FOLDER, ENTITY, utc_day_of_epoch("timestamp_created").alias("day")).agg(
            F.count_if(~is_blank(TEXT)).alias("n"), F.count_if(~is_blank(TEXT) & (F.col(VOTE) == 0)).alias("n_neg"))
        for name, table in (("records", staged), ("days", days)):
            writer = table.hint("rebalance", F.col(_FOLDER)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(_FOLDER).parquet(self._folder(name))

    def _folder_of_id(self) -> Column:
        return F.coalesce(F.floor(F.col(ID) / self.ids_per_folder), F.lit(-1)).cast("long")

    def upsert(self, rows: DataFrame) -> None:
        """Merge records, of which those of the cohort's games count."""
        new = rows.join(F.broadcast(self.cohort), ENTITY, "left_semi").select(*REVIEW_COLUMNS).persist()
        touched = [r[0] for r in new.select(self._folder_of_id()).distinct().collect()]  # no more than there are folders
        if touched:
            self._replace(self.records.where(F.col(_FOLDER).isin(touched)).select(*REVIEW_COLUMNS).unionByName(new))
        new.unpersist()

    def merge(self, rows: DataFrame, z_min: float = 3.0, gap_min: float = 0.20) -> DataFrame:
        """Merge records and return the game-days whose volume or label changed, as ``label_changes`` does.

        Labels are taken over the whole history before and after, so a day without new
        records can change, too.
        """

        def labeled() -> DataFrame:
            days = self.labeled_days(z_min, gap_min)
            return self.spark.read.schema(days.schema).parquet(write_parquet(days, new_run_dir(self.spark, "labeled-days")))

        before = labeled()
        self.upsert(rows)
        return label_changes(before, labeled())


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Game-days whose volume or label differs between two labelings, with the later scores.

    Volumes are 0 and labels null where a game-day does not exist.
    """
    sides = before.withColumn("side", F.lit(0)).unionByName(after.withColumn("side", F.lit(1)))
    of = lambda column, side: F.max(F.when(F.col("side") == side, F.col(column)))
    both = sides.groupBy(ENTITY, "day").agg(
        F.coalesce(of("n", 0), F.lit(0)).alias("n_before"), F.coalesce(of("n", 1), F.lit(0)).alias("n_after"),
        of("label", 0).alias("label_before"), of("label", 1).alias("label_after"), of("z", 1).alias("z"), of("neg_gap", 1).alias("neg_gap"))
    return both.where("n_before != n_after OR NOT label_before <=> label_after")

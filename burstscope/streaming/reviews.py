"""Structured Streaming jobs over arriving review records.

* ``census_stream``: English rows per game, a stateful streaming aggregation whose full
  result is written after every micro-batch.
* ``review_stream``: every micro-batch is merged into a ``ReviewStore``. What is known of each
  review id lies in the store, in folders of consecutive ids, so the stream itself keeps no
  state: a batch rewrites the folders its ids fall into and leaves nothing behind. Merging
  is idempotent, so a batch that is replayed after a restart changes nothing, and a late
  record, however old, still finds its id and its day.

Results that each batch replaces are written to two places in turn, so readers find the last
complete one meanwhile.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.config import join_path
from burstscope.plans.review_store import ReviewStore, label_changes
from burstscope.schema import REVIEW_SCHEMA
from burstscope.sources.layouts import write_parquet

_CENSUS = "game string, review_count bigint, batch bigint"
_LABELS = "game string, day date, n bigint, n_neg bigint, z double, neg_gap double, label int"
_ALERTS = "game string, day date, n bigint, z double, neg_gap double, batch bigint"


def source_stream(spark: SparkSession, root: str, name: str = "reviews", bytes_per_batch: int = 2 << 30) -> DataFrame:
    """Review records arriving in ``root`` as the Parquet file ``<name>.parquet`` or files in a folder of that name.

    A micro-batch takes files up to ``bytes_per_batch``, so a backlog of many small files is
    read in few batches: each one costs a merge into what is stored, however little it brings.
    """
    # A stream reads a single file only by a pattern; this one matches no other name.
    exact = f"{name[:-1]}[{name[-1]}].parquet"
    return spark.readStream.schema(REVIEW_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(join_path(root, exact))


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _slot(out: str, name: str, batch_id: int) -> str:
    return join_path(out, name, f"slot={batch_id % 2}")


def census_stream(stream: DataFrame, out: str, language: str = "english"):
    """Start the aggregation of rows per game in one language; ``current_census`` reads its result."""
    counts = stream.where(F.col("language") == language).groupBy("game").agg(F.count(F.lit(1)).alias("review_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch.withColumn("batch", F.lit(batch_id).cast("long")), _slot(out, "census", batch_id))

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", join_path(out, "checkpoint"))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def current_census(spark: SparkSession, out: str) -> DataFrame:
    """Rows per game after the last complete micro-batch."""
    written = _read_parquet(spark, join_path(out, "census"), _CENSUS)
    return written.where(F.col("batch") == written.select(F.max("batch")).scalar()).select("game", "review_count")


def review_stream(stream: DataFrame, store: ReviewStore, out: str, z_min: float = 3.0, gap_min: float = 0.20):
    """Start merging the cohort's English records into ``store``, and raising alerts under ``out``.

    A game-day raises an alert in the batch that turns its label to 1.
    """
    spark = store.spark

    def write(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch.where(F.col("language") == "english"))
        # The labels before this batch are those that the last one wrote, also when this one is replayed.
        before = _read_parquet(spark, _slot(out, "labels", batch_id - 1), _LABELS)
        after = spark.read.schema(_LABELS).parquet(write_parquet(store.labeled_days(z_min, gap_min), _slot(out, "labels", batch_id)))
        fresh = label_changes(before, after).where("label_after = 1 AND NOT label_before <=> 1")
        write_parquet(fresh.select("game", "day", F.col("n_after").alias("n"), "z", "neg_gap"), join_path(out, "alerts", f"batch={batch_id}"))

    return (
        stream.writeStream.option("checkpointLocation", join_path(out, "checkpoint"))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def alert_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every alert with the micro-batch that raised it."""
    return _read_parquet(spark, join_path(out, "alerts"), _ALERTS)

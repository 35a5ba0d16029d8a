"""Batch jobs that store their results: from raw reviews to the balanced training set.

Each job writes under a folder on shared storage and returns what it stored, read
back, together with the reports it prints. Jobs take their upstream input from
the previous job's stored output, so a stage can be rerun alone: writing uses
overwrite mode, and the seeded draws make a rerun reproduce the same rows.

Stages: ``game_census`` -> ``cohort_export`` -> ``review_store_layouts`` ->
``clean_reviews`` -> ``build_training_labels``.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.config import join_path, new_run_dir
from burstscope.operators import cleaning, cohort, episodes, sampling
from burstscope.plans.descriptive import negative_count
from burstscope.plans.study import CREATED, DEDUP_ORDER, ENTITY, ID, TEXT, VOTE, ReviewStudy
from burstscope.schema import CLEAN_COLUMNS, EPOCH_RENAMES, REVIEW_COLUMNS, REVIEW_SCHEMA, STANDARDIZED
from burstscope.sources import layouts
from burstscope.sources.review_csv import audit_deliveries
from burstscope.sources.review_csv import ingest_review_csv as parse_review_csv

log = logging.getLogger("burstscope.jobs")

CENSUS_SCHEMA = "game string, review_count bigint"
LABELED_COLUMNS = [ID, TEXT, "label", ENTITY, "day", "z", "neg_gap"]


class MissingUpstream(RuntimeError):
    """A stage was started before the stage it reads from stored its output."""


@dataclass
class StageOutput:
    """What a stage stored, read back, and what it reported."""

    name: str
    path: str
    rows: DataFrame
    reports: dict = field(default_factory=dict)


def _table_name(name: str, out: str) -> str:
    """Catalog name of a stage's table: its own for every output folder, so that no run replaces another's."""
    return f"{name}_{hashlib.sha256(out.encode()).hexdigest()[:16]}"


def _require(spark: SparkSession, path: str, stage: str) -> DataFrame:
    try:
        df = spark.read.parquet(path)
        df.schema  # resolve now, so a missing folder fails here
        return df
    except AnalysisException as exc:
        raise MissingUpstream(f"{stage}: upstream output missing at {path}") from exc


# -- stage 1 ------------------------------------------------------------------


def run_game_census(spark: SparkSession, root: str, out: str, expect_min: int = 50_000_000) -> StageOutput:
    """Count all rows (warn when truncated), store English counts per game as a table and a headed CSV."""
    s = ReviewStudy(spark, root, expect_min_rows=expect_min)
    check = cohort.row_count_check(s.table("reviews", [ENTITY]), expect_min).first()
    if check["below_expected"]:
        log.warning("reviews has %d rows, below the expected %d: the input may be truncated", check["n_rows"], expect_min)
    table_path = join_path(out, "game_census")
    csv_path = join_path(out, "game_census_csv")
    stored = layouts.save_table(s.census, _table_name("game_census", out), table_path)
    layouts.write_csv(stored, csv_path)
    matches_path = layouts.write_parquet(
        cohort.search_entities(stored, s.keywords, ENTITY, "keyword", "review_count"), join_path(out, "keyword_matches"))
    matches = spark.read.parquet(matches_path)
    log.info("%d rows in reviews; games found by keyword are stored at %s", check["n_rows"], matches_path)
    rows = stored.orderBy(F.desc("review_count"), F.asc_nulls_last(ENTITY))
    return StageOutput("game_census", table_path, rows,
                       {"n_rows": check["n_rows"], "below_expected": check["below_expected"],
                        "csv_path": csv_path, "keyword_matches": matches})


# -- stage 2 ------------------------------------------------------------------


def run_cohort_export(spark: SparkSession, root: str, out: str, top_n: int = 500) -> StageOutput:
    """Choose the cohort from the stored census CSV and export its English reviews to Parquet."""
    _require(spark, join_path(out, "game_census"), "cohort_export")
    census = layouts.read_csv_copy(spark, join_path(out, "game_census_csv"), CENSUS_SCHEMA)
    s = ReviewStudy(spark, root, top_n=top_n)
    chosen = cohort.select_cohort(census, s.watchlist, ENTITY, "review_count", top_n)
    missing = cohort.missing_entities(s.watchlist, census, ENTITY)
    names = [r[ENTITY] for r in missing.collect()]
    if names:
        log.warning("watchlist names absent from the English counts: %s", names)
    path = join_path(out, "cohort")
    chosen = spark.read.parquet(layouts.write_parquet(chosen, join_path(out, "cohort_games")))
    layouts.write_parquet(cohort.extract_cohort(s.reviews, chosen, ENTITY, "language", s.language), path)
    rows = spark.read.parquet(path)
    counts_path = layouts.write_parquet(cohort.watchlist_counts(rows, s.watchlist), join_path(out, "watchlist_counts"))
    log.info("exported reviews of each watchlist game are counted at %s", counts_path)
    return StageOutput("cohort_export", path, rows,
                       {"cohort": chosen, "missing_watchlist": names, "watchlist_counts": spark.read.parquet(counts_path)})


# -- stage 3 ------------------------------------------------------------------


def run_review_store_layouts(spark: SparkSession, out: str, game: str | None = None) -> StageOutput:
    """Store the cohort as a named table, a clustered copy and a per-game copy; count one game's negatives on each."""
    rows = _require(spark, join_path(out, "cohort"), "review_store_layouts")
    table = layouts.save_table(rows, _table_name("cohort_reviews", out), join_path(out, "store_table"))
    clustered_path = layouts.write_clustered(rows, join_path(out, "store_clustered"), [ENTITY, "timestamp_created", VOTE])
    part_path = layouts.write_partitioned(rows, join_path(out, "store_partitioned"), ENTITY)
    clustered = spark.read.parquet(clustered_path)
    partitioned = layouts.read_partitioned(spark, part_path, REVIEW_SCHEMA, ENTITY)
    if game is None:
        counts = cohort.entity_counts(table.select(ENTITY), ENTITY, "_n")
        game = next((r[ENTITY] for r in cohort.top_entities(counts, ENTITY, "_n", 1).collect()), None)
    parts = []
    for name, df in (("table", table), ("clustered", clustered), ("partitioned", partitioned)):
        parts.append(negative_count(df.select(ENTITY, VOTE), game).select(F.lit(name).alias("layout"), ENTITY, "n_neg"))
    result = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return StageOutput("review_store_layouts", join_path(out, "store_table"), table,
                       {"counts": result, "game": game, "clustered_path": clustered_path, "partitioned_path": part_path})


# -- stage 4 ------------------------------------------------------------------


def run_clean_reviews(spark: SparkSession, out: str, upstream: str = "store_table") -> StageOutput:
    """Deduplicate, drop blank texts, convert times and standardize; store the clean table and a Parquet copy.

    ``upstream`` names the stored cohort rows to read: the layouts stage's table, or
    the cohort export itself.
    """
    raw = _require(spark, join_path(out, upstream), "clean_reviews").select(*REVIEW_COLUMNS)
    kept = cleaning.drop_blank_text(cleaning.dedup_earliest(raw, ID, DEDUP_ORDER), TEXT)
    clean = cleaning.standardize(
        cleaning.convert_epochs(kept, EPOCH_RENAMES, drop=("steam_china_location",)), STANDARDIZED
    ).select(*CLEAN_COLUMNS)
    table_path = join_path(out, "clean_table")
    stored = layouts.save_table(clean, _table_name("reviews_clean", out), table_path)
    copy_path = layouts.write_parquet(stored, join_path(out, "clean_parquet"))
    audit = cleaning.quality_audit(raw, stored, ID, TEXT).first().asDict()
    log.info("cleaning audit: %s", audit)
    return StageOutput("clean_reviews", table_path, stored, {"audit": audit, "parquet_copy": copy_path})


# -- stage 5 ------------------------------------------------------------------


def run_build_training_labels(spark: SparkSession, out: str, z_min: float = 3.0, gap_min: float = 0.20,
                              ratio: int = 5, seed: int = 42) -> StageOutput:
    """Label game-days and reviews, then store a 1:ratio class-balanced training set."""
    clean = _require(spark, join_path(out, "clean_table"), "build_training_labels")
    labeled_rows, summary, per_class = label_clean_reviews(clean, z_min, gap_min)
    log.info("day labels: %s; rows per class before balancing: %s", summary, per_class)
    balanced = sampling.balance_classes(labeled_rows, ID, "label", ratio, seed)
    path = layouts.write_parquet(balanced.select(*LABELED_COLUMNS), join_path(out, "training_set"))
    labeled_rows.unpersist()
    return StageOutput("build_training_labels", path, spark.read.parquet(path),
                       {"day_summary": summary, "class_counts": per_class})


def label_clean_reviews(clean: DataFrame, z_min: float = 3.0, gap_min: float = 0.20):
    """Labeled reviews of a clean table, the day-label totals and the rows per class."""
    daily = episodes.daily_series(clean, ENTITY, CREATED, F.col(VOTE) == 0)
    labeled = episodes.label_days(episodes.score_days(daily, ENTITY), z_min, gap_min)
    summary = episodes.label_summary(labeled, z_min).first().asDict()
    rows = episodes.label_rows(clean.select(ID, TEXT, ENTITY, CREATED), labeled, ENTITY, CREATED).select(*LABELED_COLUMNS)
    # Read three times (class counts, draw buckets, the draw): computed once.
    rows = rows.persist()
    per_class = sampling.class_counts(rows, "label")
    return rows, summary, per_class


# -- query entry points -----------------------------------------------------------


def _run_stage(spark: SparkSession, root: str, out: str, stage: str) -> StageOutput:
    if stage == "game_census":
        return run_game_census(spark, root, out)
    if stage == "cohort_export":
        return run_cohort_export(spark, root, out)
    if stage == "review_store_layouts":
        return run_review_store_layouts(spark, out)
    if stage == "clean_reviews":
        return run_clean_reviews(spark, out)
    if stage == "build_training_labels":
        return run_build_training_labels(spark, out)
    raise ValueError(stage)


STAGES = ("game_census", "cohort_export", "review_store_layouts", "clean_reviews", "build_training_labels")


def game_census(spark: SparkSession, root: str) -> DataFrame:
    """Store English counts per game as a table and a CSV copy; return the stored table."""
    return run_game_census(spark, root, new_run_dir(spark, "census")).rows


def cohort_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the cohort's English reviews to Parquet; return the exported rows."""
    out = new_run_dir(spark, "cohort")
    run_game_census(spark, root, out)
    return run_cohort_export(spark, root, out).rows


def review_store_layouts(spark: SparkSession, root: str) -> DataFrame:
    """One game's negative count on the table, clustered and partitioned layouts."""
    out = new_run_dir(spark, "layouts")
    run_game_census(spark, root, out)
    run_cohort_export(spark, root, out)
    return run_review_store_layouts(spark, out).reports["counts"]


def partitioned_game_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the cohort rows one folder per game, twice, and read them back."""
    s = ReviewStudy(spark, root)
    path = join_path(new_run_dir(spark, "partitioned"), "by_game")
    layouts.write_partitioned(s.cohort_rows, path, ENTITY)
    # Writing again replaces the folders of the games written instead of appending.
    layouts.write_partitioned(s.cohort_rows, path, ENTITY)
    return layouts.read_partitioned(spark, path, REVIEW_SCHEMA, ENTITY)


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Clean the cohort reviews and store the clean table; return it."""
    out = new_run_dir(spark, "clean")
    run_game_census(spark, root, out)
    run_cohort_export(spark, root, out)
    return run_clean_reviews(spark, out, upstream="cohort").rows


def build_training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label reviews by their game-day and store the 1:5 balanced training set; return it."""
    out = new_run_dir(spark, "labels")
    columns = [ID, TEXT, ENTITY, CREATED, VOTE]
    layouts.write_parquet(ReviewStudy(spark, root).clean_base(columns), join_path(out, "clean_table"))
    return run_build_training_labels(spark, out).rows


def staged_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the five stages in order, each reading what the previous stored; rows written per stage."""
    out = new_run_dir(spark, "staged")
    counts = []
    for stage in STAGES:
        result = _run_stage(spark, root, out, stage)
        counts.append((stage, result.rows.count()))
    return spark.createDataFrame(counts, "stage string, rows_written bigint")


def ingest_review_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parse the raw CSV exports, quarantine malformed records and return the landed valid rows."""
    files = ReviewStudy(spark, root).table("review_csv", ["file_id", "file_name", "body"])
    return parse_review_csv(files, new_run_dir(spark, "ingest")).rows


def csv_delivery_audit(spark: SparkSession, root: str, expect_min: int = 50_000_000) -> DataFrame:
    """Check each delivered CSV export before loading it: records, malformed ones, repeated ids, games and time span."""
    return audit_deliveries(ReviewStudy(spark, root).table("review_csv", ["file_id", "file_name", "body"]), expect_min=expect_min)

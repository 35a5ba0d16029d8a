"""Streams over tables of several files, and LSA of matrices with empty rows or a low rank."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from burstscope.operators import lsa
from burstscope.plans import descriptive, episode_queries, stream_queries
from burstscope.plans.review_store import ReviewStore
from burstscope.schema import REVIEW_SCHEMA
from burstscope.streaming import reviews


def test_streams_read_every_file_of_a_table(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/reviews.parquet").repartition(3).write.parquet(str(tmp_path / "reviews.parquet"))
    for name in ("watchlist", "keywords"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    os.symlink(f"{sf0001}/reviews.parquet", tmp_path / "reviews_backup.parquet")  # another table, not to be read
    root = str(tmp_path)
    streamed = stream_queries.stream_daily_series(spark, root).collect()
    batch = episode_queries.daily_game_series(spark, sf0001).select("game", "day", "n", "n_neg").collect()
    assert len(batch) > 100 and set(streamed) == set(batch)
    census = stream_queries.stream_game_census(spark, root).collect()
    assert census == descriptive.game_census(spark, sf0001).collect()


def test_a_backlog_of_small_files_is_one_batch(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/reviews.parquet").repartition(4).write.parquet(str(tmp_path / "reviews.parquet"))
    reviews.census_stream(reviews.source_stream(spark, str(tmp_path)), str(tmp_path / "out")).awaitTermination()
    assert [r["batch"] for r in spark.read.parquet(str(tmp_path / "out" / "census")).select("batch").distinct().collect()] == [0]


def test_an_alert_is_raised_once_by_the_batch_that_turns_the_label(spark, tmp_path):
    # Made-up reviews: twenty quiet days, then a burst of negative ones.
    row = lambda i, day, vote: {"recommendationid": i, "game": "G", "language": "english", "review": "text", "timestamp_created": 86400 * day, "voted_up": vote}
    quiet = [row(i, i // 2, 1) for i in range(40)]
    burst = [row(100 + i, 30, 0) for i in range(60)]
    for name, rows in (("a", quiet), ("b", burst), ("c", [row(300, 31, 1)])):
        spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "src" / name))
        stream = spark.readStream.schema(REVIEW_SCHEMA).option("recursiveFileLookup", True).parquet(str(tmp_path / "src"))
        store = ReviewStore(spark, str(tmp_path / "store"))
        if not store.exists():
            store.build(spark.createDataFrame([], REVIEW_SCHEMA), spark.createDataFrame([("G",)], "game string"))
        reviews.review_stream(stream, store, str(tmp_path / "out")).awaitTermination()
    assert [(r["day"].isoformat(), r["n"], r["batch"]) for r in reviews.alert_rows(spark, str(tmp_path / "out")).collect()] == [("1970-01-31", 60, 1)]


def test_a_read_error_is_not_an_empty_table(spark, tmp_path):
    assert reviews._read_parquet(spark, str(tmp_path / "absent"), "a int").isEmpty()
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        reviews._read_parquet(spark, str(tmp_path / "broken"), "a int").collect()


def test_components_stop_at_the_rank_and_empty_rows_count(spark):
    rng = np.random.default_rng(0)
    x = np.abs(rng.normal(size=(120, 5))) @ np.abs(rng.normal(size=(5, 40)))
    x[::10] = 0
    cells = [(int(i), int(t), float(x[i, t])) for i, t in zip(*np.nonzero(x))]
    long = spark.createDataFrame(cells, "id long, term_id int, weight double")
    sparse = long.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("term_id", "weight"))).alias("c")).select(
        "id", F.col("c.term_id").alias("idx"), F.col("c.weight").alias("val"))
    rows = lsa.with_empty_rows(spark.range(120), sparse, "id").persist()
    model = lsa.fit_lsa(rows, 40, 30)
    assert model.k == 5
    assert np.allclose(model.singular_values, np.linalg.svd(x, compute_uv=False)[:5])
    share = lsa.explained_share(long.withColumnRenamed("term_id", "term"), rows, model, "id", 2)
    kept = (x @ np.linalg.svd(x, full_matrices=False)[2][:2].T).var(axis=0).sum() / x.var(axis=0).sum()
    assert share == pytest.approx(kept)


def test_rows_are_multiplied_in_pieces_without_loss(monkeypatch):
    """Rows without terms, and one wider than a piece may be, keep their place and their product."""
    monkeypatch.setattr(lsa, "_CHUNK_CELLS", 12)
    idx = [[], [0, 2], [1], [], [0, 1, 2, 3, 4, 5], [5], [], []]
    val = [[float(i + n + 1) for i in row] for n, row in enumerate(idx)]
    batch = pa.RecordBatch.from_arrays([pa.array(idx, pa.list_(pa.int32())), pa.array(val, pa.list_(pa.float64()))], ["idx", "val"])
    basis = np.arange(18.0).reshape(6, 3)
    pieces = list(lsa._chunks(batch, 3))
    assert [len(i) for i, _, _ in pieces] == [3, 6, 1]
    dense = np.zeros((len(idx), 6))
    for n, row in enumerate(idx):
        dense[n, row] = val[n]
    assert np.allclose(np.concatenate([lsa._times(*piece, basis) for piece in pieces]), dense @ basis)
    assert lsa._times(*pieces[0], basis[:, :0]).shape == (4, 0)

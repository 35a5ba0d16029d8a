"""Latent semantic analysis: truncated SVD of a sparse TF-IDF matrix, uncentred.

The right singular vectors come from randomized subspace iteration (Halko,
Martinsson and Tropp, 2011). Each pass multiplies the current basis Q (terms x l)
by X^T X: every task forms X_p^T (X_p Q) for its rows with numpy, emits one row per
term it touched, and a grouped vector sum adds the pieces. Only the basis (terms x l)
and an l x l matrix reach the driver. Passes repeat until the leading Ritz values
stop changing.

Rows are held as ``(id, idx array<int>, val array<double>)``; X is never centred, so
projections are X V, not renormalized. Each component is signed so that its
largest-magnitude loading is positive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstscope.config import ship_package

_CHUNK_CELLS = 250_000  # nnz x l doubles that a task multiplies at once: few enough to stay in the processor's cache
_VALUES_PER_TERM = 20  # matrix entries a task should read for each term it may emit


def sparse_rows(long: DataFrame, id_col: str, index: str = "index", weight: str = "weight") -> DataFrame:
    """Long form to one row per id with sorted term indices and their values."""
    packed = long.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct(F.col(index).cast("int").alias("i"),
                                                                             F.col(weight).alias("v")))).alias("_e"))
    return packed.select(id_col, F.col("_e.i").alias("idx"), F.col("_e.v").alias("val"))


def _chunks(batch: pa.RecordBatch, width: int):
    """Consecutive rows of a batch: the term and value of every entry, and the number of entries of every row."""
    lengths = batch["idx"].value_lengths().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        full = ends[start] - lengths[start] + _CHUNK_CELLS // width
        end = max(start + 1, int(np.searchsorted(ends, full, side="right")))
        part = batch.slice(start, end - start)
        yield part["idx"].flatten().to_numpy(), part["val"].flatten().to_numpy(), lengths[start:end]
        start = end


def _times(idx: np.ndarray, val: np.ndarray, lengths: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The rows of a chunk times ``basis``."""
    y = np.zeros((len(lengths), basis.shape[1]))
    filled = np.flatnonzero(lengths)
    if len(filled):
        first = (np.cumsum(lengths) - lengths)[filled]
        y[filled] = np.add.reduceat(val[:, None] * basis[idx], first, axis=0)
    return y


def _gram_times(rows: DataFrame, basis_bc, n_terms: int, width: int) -> DataFrame:
    """Distributed X^T (X Q) as rows ``(t, z array<double>)``."""

    def block(batches):
        q = basis_bc.value
        z = np.zeros((n_terms, width))
        for batch in batches:
            for idx, val, lengths in _chunks(batch, width):
                if len(idx) == 0:
                    continue
                y = _times(idx, val, lengths, q)
                order = np.argsort(idx, kind="stable")
                uniq, first = np.unique(idx[order], return_index=True)
                row = np.repeat(np.arange(len(lengths)), lengths)
                z[uniq] += np.add.reduceat(val[order, None] * y[row[order]], first, axis=0)
        touched = np.flatnonzero(np.any(z != 0.0, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(touched.astype(np.int32)), _lists(z[touched])], ["t", "z"])

    part = rows.select("idx", "val").mapInArrow(block, "t int, z array<double>")
    return part.groupBy("t").agg(vector_to_array(Summarizer.sum(array_to_vector("z"))).alias("z"))


def _lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    n, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, matrix.ravel())


def _collect_matrix(df: DataFrame, n_terms: int, width: int) -> np.ndarray:
    out = np.zeros((n_terms, width))
    for r in df.toLocalIterator():
        out[r["t"]] = r["z"]
    return out


@dataclass
class LsaModel:
    """Leading singular values and right singular vectors (terms x k)."""

    singular_values: np.ndarray
    components: np.ndarray

    @property
    def k(self) -> int:
        return len(self.singular_values)


def _finish(vals: np.ndarray, vecs: np.ndarray, k: int) -> LsaModel:
    top = min(k, len(vals))
    # Eigenvalues below the rounding error of the largest belong to no component.
    noise = len(vecs) * np.finfo(float).eps * max(vals[0], 0.0) if len(vals) else 0.0
    keep = vals[:top] > noise
    sv = np.sqrt(np.clip(vals[:top], 0.0, None))
    sv, v = sv[keep], vecs[:, :top][:, keep].copy()
    for j in range(v.shape[1]):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    return LsaModel(sv, v)


def fit_lsa(rows: DataFrame, n_terms: int, k: int = 100, oversample: int | None = None, max_passes: int = 300,
            tol: float = 1e-10, seed: int = 42) -> LsaModel:
    """Truncated SVD of the matrix held in ``rows`` (cache it: it is read once per pass).

    Passes end when the leading Ritz values change by at most ``tol`` of the largest;
    an error is raised if they still do after ``max_passes``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    n_rows, n_values = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("idx")), F.lit(0))).first()
    width = min(n_terms, n_rows, k + (oversample if oversample is not None else max(k, 10)))
    if width <= 0:
        return LsaModel(np.zeros(0), np.zeros((n_terms, 0)))
    # A task emits up to n_terms rows in each pass, however little it reads: merge small cached partitions.
    worth = math.ceil(n_values / (_VALUES_PER_TERM * n_terms))
    merged = rows.coalesce(max(1, min(worth, spark.sparkContext.defaultParallelism)))
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((n_terms, width)))
    prev = None
    vals = vecs = None
    for _ in range(max_passes):
        bc = spark.sparkContext.broadcast(q)
        z = _collect_matrix(_gram_times(merged, bc, n_terms, width), n_terms, width)
        bc.unpersist()
        g = q.T @ z
        g = (g + g.T) / 2.0
        evals, evecs = np.linalg.eigh(g)
        order = np.argsort(evals)[::-1]
        vals, vecs = evals[order], q @ evecs[:, order]
        lead = vals[: min(k, width)]
        if prev is not None and np.all(np.abs(lead - prev) <= tol * max(lead[0], 1e-300)):
            break
        prev = lead
        q, _ = np.linalg.qr(z)
    else:
        raise RuntimeError(f"the singular values have not converged after {max_passes} passes")
    return _finish(vals, vecs, min(k, width))


def with_empty_rows(ids: DataFrame, rows: DataFrame, id_col: str) -> DataFrame:
    """``ids`` with their sparse rows; an id without terms gets an empty row, which counts in means and variances."""
    right = rows.select(F.col(id_col).alias("_id"), "idx", "val")
    return ids.join(right, F.col(id_col).eqNullSafe(F.col("_id")), "left").select(
        id_col, F.coalesce("idx", F.array().cast("array<int>")).alias("idx"),
        F.coalesce("val", F.array().cast("array<double>")).alias("val"))


def project(rows: DataFrame, model: LsaModel, id_col: str, k: int | None = None, output: str = "lsa") -> DataFrame:
    """X V for each row, as ``array<double>`` of the first k components (rows with no terms give zeros)."""
    spark = rows.sparkSession
    ship_package(spark)
    v = model.components[:, : (k or model.k)]
    width = v.shape[1]
    bc = spark.sparkContext.broadcast(v)

    def proj(batches):
        for batch in batches:
            y = [_times(idx, val, lengths, bc.value) for idx, val, lengths in _chunks(batch, max(width, 1))]
            if y:
                yield pa.RecordBatch.from_arrays([batch[id_col], _lists(np.concatenate(y))], [id_col, output])

    schema = f"{id_col} {rows.schema[id_col].dataType.simpleString()}, {output} array<double>"
    return rows.select(id_col, "idx", "val").mapInArrow(proj, schema)


def explained_share(long: DataFrame, rows: DataFrame, model: LsaModel, id_col: str, k: int | None = None) -> float | None:
    """Sum of the variances of the first k projected columns over the sum of the variances of X's columns.

    Both use the same divisor; the variance of X's columns comes from per-term sums
    of the long form, that of the projections from per-component sums.
    """
    n = rows.count()
    if n < 2:
        return None
    stats = long.groupBy("term").agg(F.sum("weight").alias("s"), F.sum(F.col("weight") ** 2).alias("q"))
    tot = stats.agg(F.sum("q").alias("q"), F.sum(F.col("s") ** 2).alias("s2")).first()
    total_var = (tot["q"] or 0.0) - (tot["s2"] or 0.0) / n
    width = min(k or model.k, model.k)
    if total_var <= 0 or width == 0:
        return None
    proj = project(rows, model, id_col, width)
    agg = proj.agg(*[F.sum(F.col("lsa")[j]).alias(f"s{j}") for j in range(width)],
                   *[F.sum(F.col("lsa")[j] * F.col("lsa")[j]).alias(f"q{j}") for j in range(width)]).first()
    kept = sum(agg[f"q{j}"] - agg[f"s{j}"] ** 2 / n for j in range(width))
    return float(kept / total_var)

"""Class-weighted L2 logistic regression with an unpenalized intercept.

The objective is ``1/2 |beta|^2 + C sum_i w_i log(1 + exp(-y_i (beta . x_i + b)))``. Newton's
method minimizes it in few passes over the rows, however strongly the features depend on each
other. Every step is solved by conjugate gradients, one pass per iteration, so the full matrix of
second derivatives is never formed. They are preconditioned by its exact block for the intercept
and the first features, which are the most frequent terms, and by its diagonal for the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burstscope.config import ship_package

_PARTITION_ROWS = 20_000
_BLOCK = 512  # leading features whose second derivatives are held exactly
_CHUNK_ROWS = 4_096  # rows whose leading features a task holds densely at once


@dataclass
class LogisticFit:
    coefficients: np.ndarray
    intercept: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        return x @ self.coefficients + self.intercept


def fit(df: DataFrame, features: str, dim: int, label: str = "label", weight: str = "weight", C: float = 1.0,
        max_iter: int = 100, tol: float = 1e-10) -> LogisticFit:
    """Fit a table with a vector (or dense array) feature column of width ``dim``; cache it, it is read in every pass.

    Without rows every coefficient is 0; with one class only, the intercept is infinite. Steps end
    when every partial derivative is within ``tol`` (1 + sum of weights) of 0, or when rounding
    allows no further descent. An error is raised if they are not within 1e-6 (1 + sum of weights) then.
    """
    total, ones, n = df.agg(F.sum(weight), F.sum(F.when(F.col(label) == 1, F.col(weight)).otherwise(0.0)), F.count("*")).first()
    if not total:
        return LogisticFit(np.zeros(dim), 0.0)
    if ones in (0, total):
        return LogisticFit(np.zeros(dim), float("inf") if ones else float("-inf"))
    ship_package(df.sparkSession)
    # Every pass is a job over all partitions, so small ones are merged first.
    rows = _sparse(df, features, label, weight).coalesce(-(-n // _PARTITION_ROWS))
    at = np.append(np.zeros(dim), np.log(ones / (total - ones)))  # the intercept comes last
    loss, slope, diagonal, block = _derivatives(rows, at, C)
    for _ in range(max_iter):
        if np.abs(slope).max() <= tol * (1 + total):
            break
        step = _newton_step(rows, at, slope, diagonal, block, C)
        size, descent = 1.0, float(slope @ step)
        while size > 1e-6:
            tried = _derivatives(rows, at + size * step, C)
            # Close to the minimum the loss changes by less than its rounding error, but the slope still falls.
            if tried[0] <= loss + 1e-4 * size * descent or (
                    tried[0] <= loss * (1 + 1e-12) and np.abs(tried[1]).max() < np.abs(slope).max()):
                break
            size /= 2
        else:
            break
        at = at + size * step
        loss, slope, diagonal, block = tried
    left = np.abs(slope).max()
    if left > 1e-6 * (1 + total):
        raise RuntimeError(f"the logistic regression has not converged: its largest partial derivative is {left:g}")
    return LogisticFit(at[:-1], float(at[-1]))


def _newton_step(rows: DataFrame, at: np.ndarray, slope: np.ndarray, diagonal: np.ndarray, block: np.ndarray, C: float) -> np.ndarray:
    """Conjugate gradients on the second derivatives, as exact as the distance to the minimum warrants."""
    lead = np.append(np.arange(len(block) - 1), len(at) - 1)
    values, vectors = np.linalg.eigh(block)

    def precondition(r: np.ndarray) -> np.ndarray:
        z = r / diagonal
        z[lead] = vectors @ (vectors.T @ r[lead] / values)
        return z

    step, r = np.zeros_like(at), -slope
    z = precondition(r)
    p, rz = z, float(r @ z)
    enough = min(0.01, np.sqrt(rz / (1 + len(at)))) ** 2 * rz
    for _ in range(len(at)):
        hp = _curvature(rows, at, p, C)
        alpha = rz / float(p @ hp)
        step, r = step + alpha * p, r - alpha * hp
        z = precondition(r)
        rz, before = float(r @ z), rz
        if rz <= enough:
            break
        p = z + rz / before * p
    return step


def _sparse(df: DataFrame, features: str, label: str, weight: str) -> DataFrame:
    """Rows as feature indices and values, the class and the weight."""
    if isinstance(df.schema[features].dataType, T.ArrayType):
        index, value = F.lit(None), F.col(features)
    else:
        vector = F.unwrap_udt(features)
        index, value = vector["indices"], vector["values"]
    every = F.when(F.size(value) > 0, F.sequence(F.lit(0), F.size(value) - 1)).otherwise(F.array().cast("array<int>"))
    return df.select(F.coalesce(index, every).cast("array<int>").alias("i"), value.cast("array<double>").alias("v"),
                     F.col(label).cast("double").alias("y"), F.col(weight).cast("double").alias("w"))


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Row number, feature and value of every entry of a batch, then the class and weight of every row."""
    lengths = batch["i"].value_lengths().to_numpy(zero_copy_only=False)
    y, w = (batch[c].to_numpy(zero_copy_only=False) for c in ("y", "w"))
    return np.repeat(np.arange(len(lengths)), lengths), batch["i"].flatten().to_numpy(), batch["v"].flatten().to_numpy(), y, w


def _sum_over_tasks(rows: DataFrame, part) -> np.ndarray:
    """Sum of the one array that ``part`` returns for the batches of each task."""
    pieces = rows.mapInArrow(lambda batches: [pa.RecordBatch.from_pydict({"s": pa.array([part(batches)], pa.list_(pa.float64()))})], "s array<double>")
    return pieces.agg(Summarizer.sum(array_to_vector("s")).alias("s")).first()["s"].toArray()


def _derivatives(rows: DataFrame, at: np.ndarray, C: float) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """The objective at ``at``, its first derivatives, the diagonal of the second ones and their leading block."""
    dim = len(at) - 1
    lead = min(dim, _BLOCK)

    def part(batches) -> np.ndarray:
        loss, slope, diagonal, block = 0.0, np.zeros(dim + 1), np.zeros(dim + 1), np.zeros((lead + 1, lead + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, _CHUNK_ROWS):
                row, i, v, y, w = _entries(batch.slice(start, _CHUNK_ROWS))
                logit = np.bincount(row, v * at[i], len(y)) + at[-1]
                loss += w @ (np.logaddexp(0.0, logit) - y * logit)
                chance = 0.5 * (1 + np.tanh(0.5 * logit))
                wrong, bend = w * (chance - y), w * chance * (1 - chance)
                slope += np.append(np.bincount(i, v * wrong[row], dim), wrong.sum())
                diagonal += np.append(np.bincount(i, v * v * bend[row], dim), bend.sum())
                x = np.zeros((len(y), lead + 1))
                x[:, -1] = 1.0
                x[row[i < lead], i[i < lead]] = v[i < lead]
                block += x.T @ (x * bend[:, None])
        return np.concatenate([[loss], slope, diagonal, block.ravel()])

    sums = C * _sum_over_tasks(rows, part)
    penalized = np.append(np.ones(dim), 0.0)
    loss, slope, diagonal, block = np.split(sums, np.cumsum([1, dim + 1, dim + 1]))
    block = block.reshape(lead + 1, lead + 1) + np.diag(np.append(np.ones(lead), 0.0))
    return float(loss[0] + at[:-1] @ at[:-1] / 2), slope + penalized * at, diagonal + penalized, block


def _curvature(rows: DataFrame, at: np.ndarray, along: np.ndarray, C: float) -> np.ndarray:
    """The matrix of second derivatives at ``at`` times ``along``."""
    dim = len(at) - 1

    def part(batches) -> np.ndarray:
        out = np.zeros(dim + 1)
        for batch in batches:
            row, i, v, y, w = _entries(batch)
            chance = 0.5 * (1 + np.tanh(0.5 * (np.bincount(row, v * at[i], len(y)) + at[-1])))
            bend = w * chance * (1 - chance) * (np.bincount(row, v * along[i], len(y)) + along[-1])
            out += np.append(np.bincount(i, v * bend[row], dim), bend.sum())
        return out

    return C * _sum_over_tasks(rows, part) + np.append(along[:-1], 0.0)


def probability(df: DataFrame, features: str, fit: LogisticFit, output: str) -> DataFrame:
    """``df`` with the class-1 probability of its feature vectors, in one pass without a shuffle."""
    weighted = ElementwiseProduct(scalingVec=Vectors.dense(fit.coefficients), inputCol=features, outputCol="_weighted").transform(df)
    logit: Column = F.aggregate(F.unwrap_udt("_weighted")["values"], F.lit(float(fit.intercept)), lambda total, v: total + v)
    return weighted.withColumn(output, 1 / (1 + F.exp(-logit))).drop("_weighted")


def gradient(fit: LogisticFit, df: DataFrame, features: str, label: str = "label", weight: str = "weight", C: float = 1.0) -> np.ndarray:
    """The objective's partial derivatives by each coefficient and, last, by the intercept: one pass over the rows."""
    ship_package(df.sparkSession)
    return _derivatives(_sparse(df, features, label, weight), np.append(fit.coefficients, fit.intercept), C)[1]

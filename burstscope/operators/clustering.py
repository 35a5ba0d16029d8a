"""K-means on dense row vectors, silhouettes, cluster profiles and a 2-D projection.

* K-means runs Lloyd's algorithm from several seeded k-means|| starts side by side,
  one pass over the rows per iteration for all starts, and keeps the start with the
  lowest within-cluster sum of squares. Clusters are numbered 0.. by descending
  size (ties by the fitted index).
* The silhouette is exact on a bounded random sample: the sample's vectors and
  assignments (a few MB) are broadcast, and each task computes, for its share of the
  sampled rows, the mean Euclidean distance to every cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstscope.config import ship_package
from burstscope.operators.sampling import sample_exact

_BLOCK = 256  # rows whose distances to the whole sample a task holds at once
_PASS_ROWS = 2_048  # rows whose distances to all centres a task holds at once
_PARTITION_ROWS = 20_000


def _kmeans_pp(x: np.ndarray, weight: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeding on a few weighted candidates."""
    centers = [x[rng.choice(len(x), p=weight / weight.sum())]]
    d2 = np.sum((x - centers[0]) ** 2, axis=1)
    for _ in range(1, k):
        chance = d2 * weight
        total = chance.sum()
        pick = rng.integers(len(x)) if total <= 0 else rng.choice(len(x), p=chance / total)
        centers.append(x[pick])
        d2 = np.minimum(d2, np.sum((x - x[pick]) ** 2, axis=1))
    return np.stack(centers)


def _stack(col: pd.Series) -> np.ndarray:
    return np.stack(col.map(lambda a: np.asarray(a, dtype=np.float64)).to_numpy())


def _nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d2 = np.sum(x * x, axis=1)[:, None] - 2.0 * x @ c.T + np.sum(c * c, axis=1)[None, :]
    lab = np.argmin(d2, axis=1)
    return lab, np.clip(d2[np.arange(len(x)), lab], 0.0, None)


def _lloyd_pass(df: DataFrame, vec: str, configs: list[np.ndarray]):
    """For every configuration at once: per-cluster sums and counts of the nearest rows, and the cost."""
    dim = configs[0].shape[1]
    offsets = np.cumsum([0] + [len(c) for c in configs])
    bc = df.sparkSession.sparkContext.broadcast(np.vstack(configs))

    def part(batches):
        cs, total = bc.value, int(offsets[-1])
        half = np.einsum("ij,ij->i", cs, cs) / 2
        sums, counts, cost = np.zeros((total, dim)), np.zeros(total), np.zeros(total)
        for batch in batches:
            for start in range(0, batch.num_rows, _PASS_ROWS):
                x = batch.slice(start, _PASS_ROWS)[vec].flatten().to_numpy().reshape(-1, dim)
                row, squares = np.arange(len(x)), np.einsum("ij,ij->i", x, x)
                far = half - x @ cs.T
                member = np.zeros((len(x), total))
                for low, high in zip(offsets, offsets[1:]):
                    lab = low + np.argmin(far[:, low:high], axis=1)
                    member[row, lab] = 1.0
                    cost += np.bincount(lab, np.clip(squares + 2 * far[row, lab], 0.0, None), total)
                sums += member.T @ x
                counts += member.sum(axis=0)
        packed = np.concatenate([sums, counts[:, None], cost[:, None]], axis=1)
        values = pa.ListArray.from_arrays(np.arange(total + 1, dtype=np.int32) * (dim + 2), packed.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total, dtype=np.int32)), values], ["sk", "v"])

    pieces = df.select(vec).mapInArrow(part, "sk int, v array<double>")
    rows = pieces.groupBy("sk").agg(vector_to_array(Summarizer.sum(array_to_vector("v"))).alias("v")).collect()
    bc.unpersist()
    packed = np.zeros((int(offsets[-1]), dim + 2))
    for r in rows:
        packed[r["sk"]] = r["v"]
    out = []
    for i in range(len(configs)):
        block = packed[offsets[i]:offsets[i + 1]]
        out.append((block[:, :dim], block[:, dim], float(block[:, dim + 1].sum())))
    return out


def _draw(df: DataFrame, id_col: str, vec: str, configs: list[np.ndarray], chances: list[float], salts: np.ndarray):
    """For every configuration, rows drawn with a chance in proportion to their squared distance from its centres."""
    bc = df.sparkSession.sparkContext.broadcast((configs, chances, salts))

    def part(it):
        for pdf in it:
            if not len(pdf):
                continue
            x, key = _stack(pdf[vec]), pdf["key"].to_numpy(np.int64).view(np.uint64)
            for i, (c, chance, salt) in enumerate(zip(*bc.value)):
                mixed = (key ^ salt) * np.uint64(0x9E3779B97F4A7C15)
                mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                uniform = (mixed ^ (mixed >> np.uint64(32))) / 2.0**64
                drawn = x[uniform < chance * _nearest(x, c)[1]]
                if len(drawn):
                    yield pd.DataFrame({"i": np.full(len(drawn), i, np.int32), "v": list(drawn)})

    rows = df.select(vec, F.xxhash64(id_col).alias("key")).mapInPandas(part, "i int, v array<double>").toPandas()
    bc.unpersist()
    return {i: _stack(group) for i, group in rows.groupby("i")["v"]}


def _starts(df: DataFrame, id_col: str, vec: str, dim: int, plan: list[tuple[int, int]], seed: int, rounds: int = 4) -> list[np.ndarray]:
    """First centres for each (k, start) by k-means|| (Bahmani et al., 2012), drawn from all rows.

    Candidates begin with the mean of all rows. Each round adds about 2k rows, the likelier the
    farther they lie from the candidates so far. Weighted by the rows nearest to them, the
    candidates are then reduced to k by k-means++.
    """
    sums, counts, _ = _lloyd_pass(df, vec, [np.zeros((1, dim))])[0]
    candidates = [sums / counts[0]] * len(plan)
    for turn in range(rounds):
        costs = [cost for _, _, cost in _lloyd_pass(df, vec, candidates)]
        chances = [2 * k / cost if cost > 0 else 0.0 for (k, _), cost in zip(plan, costs)]
        salts = np.array([np.random.SeedSequence([seed, k, st, turn]).generate_state(1, np.uint64)[0] for k, st in plan])
        drawn = _draw(df, id_col, vec, candidates, chances, salts)
        candidates = [np.unique(np.vstack([c, drawn[i]]), axis=0) if i in drawn else c for i, c in enumerate(candidates)]
    nearest = [counts for _, counts, _ in _lloyd_pass(df, vec, candidates)]
    return [_kmeans_pp(c, n, k, np.random.default_rng([seed, k, st])) for c, n, (k, st) in zip(candidates, nearest, plan)]


@dataclass
class KMeansFit:
    """Centres numbered by descending cluster size, the sizes and the within-cluster sum of squares."""

    centers: np.ndarray
    sizes: np.ndarray
    cost: float


def fit_kmeans(df: DataFrame, id_col: str, vec: str, ks: Sequence[int], seed: int = 42, n_init: int = 10,
               max_iter: int = 1000) -> dict[int, KMeansFit]:
    """Lloyd's k-means for every k in ``ks`` from ``n_init`` seeded starts each, all side by side.

    Every iteration is one pass over the rows that assigns each row under every
    (k, start) and sums the rows per cluster; a start stops once its centres are the
    means of the rows nearest to them. Each start is seeded from (seed, k, start), so
    a k gives the same result whatever other ks are fitted with it. Per k, the kept
    start has the lowest cost among those that converged without an empty cluster; an
    error is raised if none converged in ``max_iter`` iterations. A table without rows has
    k empty clusters. ``df`` should be cached: it is read once per iteration.
    """
    ship_package(df.sparkSession)
    dim, n = df.agg(F.max(F.size(vec)), F.count(F.lit(1))).first()
    if not n:
        return {k: KMeansFit(np.zeros((k, 0)), np.zeros(k), 0.0) for k in ks}
    # Every iteration is a job over all partitions, so small ones are merged first.
    df = df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, -(-n // _PARTITION_ROWS)))
    plan = [(k, st) for k in ks for st in range(n_init)]
    centers = _starts(df, id_col, vec, dim, plan, seed)
    stats = _lloyd_pass(df, vec, centers)
    live = [True] * len(plan)
    for _ in range(max_iter):
        moving = [i for i in range(len(plan)) if live[i]]
        for i in moving:
            sums, counts, _ = stats[i]
            new = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers[i])
            live[i] = bool(np.max(np.abs(new - centers[i])) > 1e-12 * (1.0 + np.max(np.abs(centers[i]))))
            centers[i] = new
        # Starts that had stopped before keep their sums.
        for i, found in zip(moving, _lloyd_pass(df, vec, [centers[i] for i in moving])):
            stats[i] = found
        if not any(live):
            break
    fits: dict[int, KMeansFit] = {}
    for k in ks:
        idx = [i for i, (kk, _) in enumerate(plan) if kk == k and not live[i]]
        if not idx:
            raise RuntimeError(f"no start of k-means with k = {k} has converged after {max_iter} iterations")
        full = [i for i in idx if np.all(stats[i][1] > 0)]
        best = min(full or idx, key=lambda i: stats[i][2])
        sizes = stats[best][1]
        order = sorted(range(k), key=lambda c: (-sizes[c], c))
        fits[k] = KMeansFit(centers[best][order], sizes[order], stats[best][2])
    return fits


def assign_clusters(df: DataFrame, id_col: str, vec: str, fit: KMeansFit) -> DataFrame:
    """``(id, cluster)``: the nearest centre of each row."""
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(fit.centers)

    def assign(it):
        c = bc.value
        for pdf in it:
            if len(pdf):
                lab, _ = _nearest(_stack(pdf[vec]), c)
                yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "cluster": lab.astype(np.int32)})

    schema = f"{id_col} {df.schema[id_col].dataType.simpleString()}, cluster int"
    return df.select(id_col, vec).mapInPandas(assign, schema)


def nearest_labels(x: np.ndarray, fit: KMeansFit) -> np.ndarray:
    """Cluster numbers of local rows (for a bounded sample)."""
    return _nearest(x, fit.centers)[0]


def kmeans(df: DataFrame, id_col: str, vec: str, k: int, seed: int = 42, n_init: int = 10,
           max_iter: int = 1000) -> tuple[DataFrame, float]:
    """Cluster rows: ``(id, cluster)`` numbered by descending size, and the kept cost."""
    fit = fit_kmeans(df, id_col, vec, [k], seed, n_init, max_iter)[k]
    return assign_clusters(df, id_col, vec, fit), fit.cost


def silhouettes(sample: DataFrame, id_col: str, vec: str, assignments: dict[int, str], parts: int | None = None) -> DataFrame:
    """Mean silhouette per k over ``sample`` (rows with ``vec`` and one cluster column per k).

    For a row, a is its mean distance to the other rows of its cluster, b the smallest
    mean distance to another cluster, s = (b - a) / max(a, b), and s = 0 in a
    one-row cluster. The sample is bounded by its size parameter.
    """
    spark = sample.sparkSession
    local = sample.select(id_col, vec, *assignments.values()).toPandas()
    if local.empty:
        return spark.createDataFrame([], "k int, silhouette double")
    x = _stack(local[vec])
    labels = {k: local[c].to_numpy().astype(np.int64) for k, c in assignments.items()}
    return silhouette_scores(spark, x, labels, parts)


def silhouette_scores(spark, x: np.ndarray, labels: dict[int, np.ndarray], parts: int | None = None) -> DataFrame:
    """Mean silhouette per k of local rows ``x`` (a bounded sample) under each labelling.

    The rows and labels are broadcast; each task scores a share of the rows against
    all of them in blocks.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast((x, labels))
    n = len(x)
    pos = spark.range(n).repartition(parts or spark.sparkContext.defaultParallelism)
    def score(it):
        xs, labs = bc.value
        sq = np.einsum("ij,ij->i", xs, xs)
        for pdf in it:
            rows_ = pdf["id"].to_numpy()
            out_k, out_s = [], []
            for start in range(0, len(rows_), _BLOCK):
                r = rows_[start:start + _BLOCK]
                d2 = sq[r][:, None] + sq[None, :] - 2.0 * xs[r] @ xs.T
                d = np.sqrt(np.clip(d2, 0.0, None))
                d[np.arange(len(r)), r] = 0.0
                for k, lab in labs.items():
                    kk = int(lab.max()) + 1
                    sums = np.zeros((len(r), kk))
                    for c in range(kk):
                        sums[:, c] = d[:, lab == c].sum(axis=1)
                    sizes = np.bincount(lab, minlength=kk).astype(np.float64)
                    own = lab[r]
                    own_n = sizes[own]
                    a = np.where(own_n > 1, sums[np.arange(len(r)), own] / np.maximum(own_n - 1, 1), 0.0)
                    means = np.where(sizes[None, :] > 0, sums / np.maximum(sizes[None, :], 1), np.inf)
                    means[np.arange(len(r)), own] = np.inf
                    b = means.min(axis=1)
                    m = np.maximum(a, b)
                    s = np.where((own_n > 1) & np.isfinite(b) & (m > 0), (b - a) / np.where(m > 0, m, 1), 0.0)
                    out_k.append(np.full(len(r), k, dtype=np.int32))
                    out_s.append(s)
            if out_k:
                yield pd.DataFrame({"k": np.concatenate(out_k), "s": np.concatenate(out_s)})

    per_row = pos.mapInPandas(score, "k int, s double")
    return per_row.groupBy("k").agg(F.avg("s").alias("silhouette"))


def composition(clusters: DataFrame, labels: DataFrame, id_col: str, label: str = "label", decimals: int = 4) -> DataFrame:
    """Size and class-1 share per cluster, beside the overall class-1 share."""
    joined = clusters.join(labels.select(id_col, label), id_col)
    overall = joined.select(F.avg(F.col(label).cast("double"))).scalar()
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.round(F.avg(F.col(label).cast("double")), decimals).alias("class1_share")
    ).select("cluster", "size", "class1_share", F.round(overall, decimals).alias("overall_share"))


def top_terms(long: DataFrame, clusters: DataFrame, id_col: str, n: int = 12, sep: str = ", ") -> DataFrame:
    """Per cluster, the n terms of highest mean weight (zeros included), joined in descending order."""
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    sums = long.join(clusters, id_col).groupBy("cluster", "term").agg(F.sum("weight").alias("_sum"))
    means = sums.join(F.broadcast(sizes), "cluster").withColumn("_mean", F.col("_sum") / F.col("_size"))
    w = Window.partitionBy("cluster").orderBy(F.desc("_mean"), F.asc("term"))
    ranked = means.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    packed = ranked.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("_rn", "term"))).alias("_t"))
    return packed.select("cluster", F.array_join(F.col("_t.term"), sep).alias("top_terms"))


def gram_matrix(df: DataFrame, vec: str, dim: int) -> np.ndarray:
    """X^T X of a column of dense vectors, summed by tasks (one dim x dim result)."""
    if dim == 0:
        return np.zeros((0, 0))
    ship_package(df.sparkSession)

    def part(it):
        g = np.zeros((dim, dim))
        for pdf in it:
            if len(pdf):
                x = np.stack(pdf[vec].map(lambda a: np.asarray(a, dtype=np.float64)).to_numpy())
                g += x.T @ x
        yield pd.DataFrame({"g": [g.ravel()]})

    parts = df.select(vec).mapInPandas(part, "g array<double>")
    total = parts.groupBy().agg(Summarizer.sum(array_to_vector("g")).alias("g")).where("g is not null").first()
    return total["g"].toArray().reshape(dim, dim) if total else np.zeros((dim, dim))


def project_2d(df: DataFrame, id_col: str, vec: str, dim: int) -> DataFrame:
    """Coordinates on the two leading right singular vectors of the (uncentred) rows, signed by largest loading."""
    g = gram_matrix(df, vec, dim)
    evals, evecs = np.linalg.eigh(g)
    order = np.argsort(evals)[::-1][:2]
    v = evecs[:, order]
    for j in range(v.shape[1]):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    coords = []
    for j, name in enumerate(("x", "y")):
        if j < v.shape[1]:
            basis = F.array(*[F.lit(float(c)) for c in v[:, j]])
            coords.append(F.aggregate(F.zip_with(F.col(vec), basis, lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t).alias(name))
        else:
            coords.append(F.lit(0.0).alias(name))
    return df.select(id_col, *coords, *[c for c in df.columns if c not in (id_col, vec)])


def sample_rows(df: DataFrame, id_col: str, n: int, seed: int, salt: str) -> DataFrame:
    """A uniform sample of min(n, rows) rows (see ``sampling.sample_exact``)."""
    return sample_exact(df, id_col, n, seed, salt)

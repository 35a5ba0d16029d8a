"""Exact-size random draws, class balancing and stratified splits.

Every draw ranks rows by a seeded 64-bit hash of their id (``functions.keys``), so
it is reproducible and independent of partitioning. To take the n smallest keys
without a global sort or a single-task ``limit``, rows are counted per hash-prefix
bucket (a bounded table of at most 2^bits rows per group), whole buckets below the
cut are kept, and only the one boundary bucket is ranked.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstscope.functions.keys import seeded_key

_BITS = 16


def _bucket(key: str, bits: int) -> "F.Column":
    return F.shiftright(F.col(key), 64 - bits)


def _cuts(with_b: DataFrame, quota: int | Mapping) -> list[tuple]:
    """Per group: the boundary bucket and how many of its rows to take."""
    counts = with_b.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c")).collect()
    per_group: dict = {}
    for r in counts:
        per_group.setdefault(r["_g"], []).append((r["_b"], r["_c"]))
    cuts = []
    for g, buckets in per_group.items():
        want = quota.get(g, 0) if isinstance(quota, Mapping) else quota
        ordered = sorted(buckets)
        cut, rem, taken = ordered[0][0] - 1, 0, 0
        if want > 0:
            cut = ordered[-1][0] + 1
            for b, c in ordered:
                if taken + c >= want:
                    cut, rem = b, want - taken
                    break
                taken += c
        cuts.append((g, int(cut), int(rem)))
    return cuts


def _parts(df: DataFrame, key: str, quota: int | Mapping, group: str | None, tie: str | None, bits: int):
    spark = df.sparkSession
    gcol = F.col(group) if group else F.lit(0)
    with_b = df.withColumn("_g", gcol).withColumn("_b", _bucket(key, bits))
    cuts = _cuts(with_b, quota)
    if not cuts:
        return None
    gtype = with_b.schema["_g"].dataType.simpleString()
    cut_df = spark.createDataFrame(cuts, f"_g {gtype}, _cut long, _rem long")
    # One row per group: a tiny table, broadcast to every task.
    joined = with_b.join(F.broadcast(cut_df), with_b["_g"].eqNullSafe(cut_df["_g"])).drop(cut_df["_g"])
    below = joined.where(F.col("_b") < F.col("_cut"))
    above = joined.where(F.col("_b") > F.col("_cut"))
    order = [F.col(key)] + ([F.col(tie)] if tie else [])
    edge = joined.where(F.col("_b") == F.col("_cut")).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_g").orderBy(*order))
    )
    return below, edge, above


def smallest_by_key(df: DataFrame, key: str, quota: int | Mapping, group: str | None = None, tie: str | None = None,
                    bits: int = _BITS) -> DataFrame:
    """Rows with the ``quota`` smallest keys (per ``group`` when a mapping is given).

    ``tie`` names a column that breaks equal keys. Groups absent from the mapping
    keep nothing; a quota above a group's size keeps the whole group.
    """
    parts = _parts(df, key, quota, group, tie, bits)
    if parts is None:
        return df.limit(0)
    below, edge, _ = parts
    cols = df.columns
    return below.select(*cols).unionByName(edge.where(F.col("_rn") <= F.col("_rem")).select(*cols))


def mark_smallest_by_key(df: DataFrame, key: str, quota: int | Mapping, flag: str, group: str | None = None,
                         tie: str | None = None, bits: int = _BITS) -> DataFrame:
    """Every row, with ``flag`` true for the rows ``smallest_by_key`` would keep."""
    parts = _parts(df, key, quota, group, tie, bits)
    cols = df.columns
    if parts is None:
        return df.withColumn(flag, F.lit(False))
    below, edge, above = parts
    return (
        below.select(*cols, F.lit(True).alias(flag))
        .unionByName(edge.select(*cols, (F.col("_rn") <= F.col("_rem")).alias(flag)))
        .unionByName(above.select(*cols, F.lit(False).alias(flag)))
    )


def sample_exact(df: DataFrame, id_col: str, n: int, seed: int = 42, salt: str = "sample") -> DataFrame:
    """Exactly min(n, rows) rows drawn uniformly without replacement, fixed by the seed."""
    keyed = df.withColumn("_key", seeded_key(seed, salt, id_col))
    return smallest_by_key(keyed, "_key", n, tie=id_col).drop("_key")


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per label value (a small table, collected)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def balance_classes(df: DataFrame, id_col: str, label: str, ratio: int = 5, seed: int = 42,
                    salt: str = "balance") -> DataFrame:
    """All class-1 rows plus min(ratio x class-1, class-0) class-0 rows drawn uniformly.

    No class-1 row gives an empty result.
    """
    counts = class_counts(df, label)
    c1, c0 = counts.get(1, 0), counts.get(0, 0)
    if c1 == 0:
        return df.limit(0)
    keyed = df.withColumn("_key", seeded_key(seed, salt, id_col))
    quota = {1: c1, 0: min(ratio * c1, c0)}
    return smallest_by_key(keyed, "_key", quota, group=label, tie=id_col).drop("_key")


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows and share of each label present."""
    total = df.select(F.count(F.lit(1))).scalar()
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).select(
        label, "n", (F.col("n") / total).alias("share")
    )


def examples_per_class(df: DataFrame, id_col: str, label: str, n: int = 3, seed: int = 42,
                       salt: str = "examples") -> DataFrame:
    """min(n, class rows) random rows of each label.

    The rank filter lets Spark keep only n rows per label inside each partition
    before the shuffle.
    """
    key = seeded_key(seed, salt, id_col)
    w = Window.partitionBy(label).orderBy(key, F.col(id_col))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def split_quotas(counts: Mapping, test_fraction: float) -> dict:
    """Test rows per class: ceil(f x n) in all, shared by largest remainder (ties by label)."""
    n = sum(counts.values())
    t = math.ceil(test_fraction * n - 1e-12) if n else 0
    base = {c: (t * k) // n for c, k in counts.items()} if n else {}
    rema = sorted(counts, key=lambda c: (-((t * counts[c]) % n) if n else 0, c))
    left = t - sum(base.values())
    for c in rema[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, id_col: str, label: str, test_fraction: float = 0.2, seed: int = 42,
                     salt: str = "split") -> DataFrame:
    """Every row with ``part`` 'train' or 'test'; the test part keeps the class shares.

    Within a class, the test rows are the ones with the smallest seeded keys.
    """
    counts = class_counts(df, label)
    quotas = split_quotas(counts, test_fraction)
    keyed = df.withColumn("_key", seeded_key(seed, salt, id_col))
    marked = mark_smallest_by_key(keyed, "_key", quotas, "_test", group=label, tie=id_col)
    return marked.drop("_key").withColumn(
        "part", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_test")


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """Per label: training rows and weight n / (2 x n_class), which balances the classes."""
    n = train.select(F.count(F.lit(1))).scalar()
    return train.groupBy(label).agg(F.count(F.lit(1)).alias("n_class")).select(
        label, "n_class", (n / (F.lit(2.0) * F.col("n_class"))).alias("weight")
    )

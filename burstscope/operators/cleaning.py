"""Deduplication, blank-text removal, time conversion and standardization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstscope.functions.stats import zscore
from burstscope.functions.text import is_blank
from burstscope.functions.time import epoch_to_timestamp
from burstscope.operators.common import global_stats


def dedup_earliest(df: DataFrame, id_col: str, order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per id (null ids form one group): the first row by ``order``, nulls last.

    Written as a grouped minimum over a struct whose leading fields are the sort
    keys, so partial aggregation collapses repeats inside each input partition
    before the shuffle. A hot id, or all null ids, never lands whole in one task.
    Only ``columns`` (default: all) and the keys are shuffled, each once. Rows tied on
    every key are identical in them; the one with the smallest other columns is kept.
    """
    cols = df.columns if columns is None else columns
    keys = [part for c in order for part in (F.col(c).isNull().alias(f"_null_{c}"), F.col(c))]
    packed = F.struct(*keys, *[F.col(c) for c in cols if c not in (id_col, *order)])
    first = df.groupBy(id_col).agg(F.min(packed).alias("_r"))
    return first.select(*[F.col(c) if c == id_col else F.col("_r")[c].alias(c) for c in cols])


def drop_blank_text(df: DataFrame, text: str) -> DataFrame:
    """Drop rows whose text is null or only Unicode space separators."""
    return df.where(~is_blank(text))


def convert_epochs(df: DataFrame, renames: Mapping[str, str], drop: Sequence[str] = ()) -> DataFrame:
    """Replace epoch-second columns by timestamps under new names, in place; drop others."""
    out = []
    for c in df.columns:
        if c in drop:
            continue
        if c in renames:
            out.append(epoch_to_timestamp(c).alias(renames[c]))
        else:
            out.append(F.col(c))
    return df.select(*out)


def column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation of each column, one row per column.

    One aggregation pass computes all moments; the single result row is unpivoted.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}")]
    one = df.agg(*aggs)
    return one.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("stddev")) for c in cols])
        ).alias("r")
    ).select("r.column", "r.mean", "r.stddev")


def standardize(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """Add global z-scores ``(x - mean) / sample sd`` under new names; null where sd is null or 0.

    The moments come from one aggregate over ``df``, attached as a scalar subquery.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}")]
    s = global_stats(df, *aggs)
    return df.select("*", *[zscore(c, s[f"m_{c}"], s[f"s_{c}"]).alias(name) for c, name in cols.items()])


def quality_audit(raw: DataFrame, clean: DataFrame, id_col: str, text: str) -> DataFrame:
    """Rows before, repeated ids, blank and null texts, rows after and rows removed.

    Repeated ids are rows minus distinct non-null ids, so every null-id row counts.
    Both counts are taken on the raw rows and may overlap.
    """
    before = raw.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_distinct(id_col).alias("_distinct"),
        F.count_if(is_blank(text)).alias("blank_texts"),
        F.count_if(F.col(text).isNull()).alias("null_texts"),
    )
    after = global_stats(clean, F.count(F.lit(1)).alias("n"))["n"]
    return before.select(
        "rows_before",
        (F.col("rows_before") - F.col("_distinct")).alias("duplicate_ids"),
        "blank_texts",
        "null_texts",
        after.alias("rows_after"),
        (F.col("rows_before") - after).alias("rows_removed"),
    )

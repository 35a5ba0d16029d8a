"""Reading the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from burstscope.config import join_path


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet``, optionally projected so the scan reads only those columns."""
    df = spark.read.parquet(join_path(root, f"{name}.parquet"))
    return df.select(*columns) if columns else df

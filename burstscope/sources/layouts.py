"""Stored layouts of a table.

* ``write_parquet``: a plain Snappy Parquet copy.
* ``save_table``: a named catalog table over files in a given folder.
* ``write_clustered``: rows range-partitioned and sorted by lookup keys, so that the
  min/max statistics of Parquet row groups let a filter on those keys skip data.
* ``write_partitioned`` / ``read_partitioned``: one folder per key value; a filter on
  the key reads only matching folders. Rewriting replaces only the folders written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str) -> str:
    """Write (replacing) a Snappy Parquet copy and return its path."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def save_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create or replace the catalog table ``name`` stored at ``path``; return it."""
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], files: int | None = None) -> str:
    """Lay rows out by range of ``keys`` and sorted within files; return the path.

    A range partitioning gives each file a narrow band of the first key, and the
    sort gives each row group tight min/max statistics on all keys. Unless ``files`` is
    given, adaptive execution sets the number of files by the size of the data.
    """
    ranged = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    (
        ranged.sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("compression", "snappy")
        .parquet(path)
    )
    return path


def write_partitioned(df: DataFrame, path: str, by: str) -> str:
    """Write one folder per value of ``by``; rewriting replaces only the folders written.

    Rows are first dealt out by the key, so each folder is written by few tasks; a key with
    very many rows is split among several. A null or empty key goes to Hive's default partition folder.
    """
    (
        df.hint("rebalance", F.col(by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(by)
        .parquet(path)
    )
    return path


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, by: str) -> DataFrame:
    """Read a folder-per-key layout with a declared schema, the key column in its place.

    Passing the schema keeps keys that look like numbers as strings. The empty string
    reads back as null, because it shares the default partition folder with null.
    """
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def write_csv(df: DataFrame, path: str, null_marker: str = "\\N") -> str:
    """Write (replacing) a headed CSV copy; null is written as ``null_marker`` so that "" stays "".

    Read it back with ``read_csv_copy`` and the same marker.
    """
    df.write.mode("overwrite").option("header", True).option("escape", '"').option("nullValue", null_marker).csv(path)
    return path


def read_csv_copy(spark: SparkSession, path: str, schema: str, null_marker: str = "\\N") -> DataFrame:
    """Read a copy written by ``write_csv`` with its declared schema."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').option("nullValue", null_marker).csv(path)

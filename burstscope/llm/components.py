"""Connected components of a table of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstscope.llm.tables import store


def _attach_to_smallest(links: DataFrame, keep: bool) -> DataFrame:
    """Link each neighbour ``v`` of ``u`` to the smallest value around ``u``.

    The smallest value is a grouped minimum joined back, never a collected neighbour list,
    so a value with very many neighbours stays spread over tasks.
    """
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    joined = links.join(smallest, "u")
    moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if keep:
        moved = moved.union(joined.select("u", F.col("m").alias("v")))
    return moved.where("u > v").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every value that some link joins to a smaller one; root: its smallest reachable.

    Each pass makes the trees flatter; passes end when the links no longer change. Null
    ends and links of a value to itself are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a) != F.col(b)).distinct()
    before = None
    while True:
        edges = store(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _attach_to_smallest(both, keep=False)
        edges = _attach_to_smallest(large, keep=True)

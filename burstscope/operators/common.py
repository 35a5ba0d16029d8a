"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parameter lists (watchlists, keywords) above this many rows are joined without a
# broadcast hint and left to the planner.
PARAMETER_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = PARAMETER_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a parameter table once its row count is checked.

    The count runs on the parameter table alone; a table above the bound is returned
    unhinted, so the planner picks a shuffle join for it.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def global_stats(df: DataFrame, *aggs) -> Column:
    """One row of aggregates over ``df`` as a struct-valued scalar subquery.

    The subquery runs once and its fields can be used in any expression of another
    DataFrame, without joining the statistics to every row.
    """
    return df.select(F.struct(*aggs).alias("s")).scalar()

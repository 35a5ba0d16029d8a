"""Intermediate tables in the shared folder, and grouped reading of sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from burstscope.config import new_run_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a read of the stored files, not the
    work behind them, and later steps see the table's real size when they choose joins.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``keys`` so that no key is split.

    Each yielded frame has about ``rows`` rows: many small groups share one call, which
    costs far less than one call per group.
    """
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if batch.empty:
            continue
        held.append(batch)
        size += len(batch)
        if size < rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        last = np.ones(len(frame), bool)
        for key in keys:
            last &= (frame[key] == frame[key].iloc[-1]).to_numpy()
        cut = len(frame) - int(last.sum())
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        held, size = [frame.iloc[cut:]], len(frame) - cut
    if size:
        yield pd.concat(held, ignore_index=True)

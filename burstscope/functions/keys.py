"""Seeded sort keys for reproducible random draws.

A draw ranks rows by a 64-bit hash of (seed, salt, id). The key depends only on the
row's id, so the same seed picks the same rows however the data is partitioned, and
different salts make draws of different operators independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key(seed: int, salt: str, *cols: Column | str) -> Column:
    """A uniform pseudo-random 64-bit key per row, fixed by seed, salt and the id columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *parts)

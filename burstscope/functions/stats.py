"""Null-safe arithmetic and statistics that never raise under ANSI mode and never give NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both sides are non-null (an aggregate).

    Null when fewer than two pairs exist or a side is constant, where ``corr`` would
    raise under ANSI mode or give NaN.
    """
    xs, ys = _col(x).cast("double"), _col(y).cast("double")
    sxx = F.regr_sxx(ys, xs)
    syy = F.regr_syy(ys, xs)
    sxy = F.regr_sxy(ys, xs)
    den = F.sqrt(sxx * syy)
    return F.when(den > 0, F.try_divide(sxy, den))


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals."""
    return F.round(_col(c), scale)


def zscore(value: Column | str, mean: Column, sd: Column) -> Column:
    """(value - mean) / sd, null when sd is null or 0."""
    return F.when(sd != 0, (_col(value).cast("double") - mean) / sd)

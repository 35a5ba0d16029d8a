"""Time conversions that do not depend on the session time zone.

Days and months are UTC calendar buckets computed from epoch seconds, so the same
data gives the same days on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch_seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp (an instant)."""
    return F.timestamp_seconds(_col(epoch_seconds))


def utc_day_of_epoch(epoch_seconds: Column | str) -> Column:
    """The UTC calendar date of an epoch second count."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / F.lit(86400)).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return utc_day_of_epoch(F.unix_seconds(_col(ts)))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")

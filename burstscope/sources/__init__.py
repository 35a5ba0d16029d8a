"""Readers and writers: Parquet tables, stored layouts and raw CSV exports."""

from burstscope.sources.layouts import (
    read_csv_copy,
    read_partitioned,
    save_table,
    write_clustered,
    write_csv,
    write_parquet,
    write_partitioned,
)
from burstscope.sources.tables import read_table

__all__ = [
    "read_csv_copy",
    "read_partitioned",
    "read_table",
    "save_table",
    "write_clustered",
    "write_csv",
    "write_parquet",
    "write_partitioned",
]

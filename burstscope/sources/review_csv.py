"""Raw CSV export files as typed review rows.

``split_records`` cuts whole files held in a column into records and keeps each record's exact
text; ``ingest_review_csv`` types them, lands the valid rows and quarantines the others.
``read_csv`` reads files on disk with Spark's multi-line reader, which never holds a whole file.

Records may have quoted fields with commas, line breaks and doubled quotes. Fields are mapped
to columns by the file's own header and checked against the column's type; a record with the
wrong number of fields or a value that does not parse is malformed. All fields are checked
whatever columns are read, so every selection sees the same rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burstscope.config import join_path
from burstscope.schema import REVIEW_FIELDS

log = logging.getLogger("burstscope.csv")

_CORRUPT = "_corrupt_record"
_INT_RE = r"\A-?[0-9]+\z"
_DOUBLE_RE = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
# A quote opens a quoted field only at the field's start. One that is never closed runs to the end of the file.
_ANY_FIELD = r'(?:"(?:[^"]++|"")*+(?:"[^,\n]*+|\z)|[^",\n][^,\n]*+|)'
_RECORD = rf"{_ANY_FIELD}(?:,{_ANY_FIELD})*+(?:\n|\z)"
_FIELD = r'("(?:[^"]++|"")*+"|[^",][^,]*+|),'


@dataclass
class IngestResult:
    """Valid typed rows and quarantined records, both read back from the landed Parquet."""

    rows: DataFrame
    quarantine: DataFrame
    rows_path: str
    quarantine_path: str


def _positional_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType(), True) for name in [*(f"_c{i}" for i in range(width)), _CORRUPT]])


def _parsed_value(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """The typed value of a raw field and whether the field is acceptable."""
    empty = raw.isNull() | (raw == "")
    if isinstance(dtype, T.StringType):
        return F.when(~empty, raw), F.lit(True)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        typed = F.when(raw.rlike(_INT_RE), raw.try_cast(dtype))
    else:
        typed = F.when(raw.rlike(_DOUBLE_RE), raw.try_cast(dtype))
    return F.when(~empty, typed), empty | typed.isNotNull()


def _header_names(line: Column) -> Column:
    """Column names of a header line, quoted or not."""
    return F.split(F.translate(line, '"\r', ""), ",")


def _fields(record: Column) -> Column:
    """The fields of a record without their quotes, or null if it is not well formed."""
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), F.lit(1))
    unquoted = F.transform(raw, lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(F.array_join(raw, ",") == record, unquoted)


def split_records(files: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per record of each file: the other columns of ``files``, ``header`` and ``fields``, and the exact text.

    ``fields`` is null where quotes are out of place. Empty lines outside quotes are no
    records; a file without any record after its header gives no row.
    """
    others = [c for c in files.columns if c != body_col]
    whole = F.regexp_extract_all(F.col(body_col), F.lit(_RECORD), F.lit(0))
    lines = F.filter(F.transform(whole, lambda x: F.regexp_replace(x, r"\r?\n\z", "")), lambda x: x != "")
    split = files.select(*others, lines.alias("_lines")).select(
        *others, _fields(F.get("_lines", F.lit(0))).alias("header"), F.explode(F.slice("_lines", F.lit(2), F.greatest(F.size("_lines"), F.lit(1)))).alias("record")
    )
    return split.withColumn("fields", _fields(F.col("record")))


def typed_records(files: DataFrame, fields: Sequence[tuple[str, T.DataType]] = REVIEW_FIELDS, body_col: str = "body",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Every record of each file with the other columns of ``files``, ``valid``, ``record`` and the typed columns.

    ``fields`` names the columns a file must have, each with the type to read it as;
    ``columns`` are the ones to return (default: all). Columns of malformed records may be null.
    """
    others = [c for c in files.columns if c != body_col]
    ok = F.col("fields").isNotNull() & (F.size("fields") == len(fields)) & (F.size("header") == len(fields))
    typed = []
    for name, dtype in fields:
        value, accepted = _parsed_value(F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1), dtype)
        ok = ok & accepted & F.array_contains("header", name)
        if columns is None or name in columns:
            typed.append(value.cast(dtype).alias(name))
    return split_records(files, body_col).select(*others, F.coalesce(ok, F.lit(False)).alias("valid"), "record", *typed)


def parse_csv_files(spark, path: str, fields=REVIEW_FIELDS) -> DataFrame:
    """Headed CSV files under ``path`` as typed columns with a validity flag, ``_valid``.

    Every field is read as a string by position and mapped to its column through the file's
    own header: the line whose comma-separated names are exactly the column names.
    """
    width = len(fields)
    names = [n for n, _ in fields]
    parsed = (
        spark.read.schema(_positional_schema(width))
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("enforceSchema", True)
        # Never treat a field as null by its text: empty fields are handled below.
        .option("nullValue", "\u0000\u0001null")
        .csv(path)
        .withColumn("_file", F.input_file_name())
    )
    lines = spark.read.text(path).withColumn("_file", F.input_file_name())
    wanted = F.array_sort(F.array(*[F.lit(n) for n in names]))
    found = lines.where(F.array_sort(_header_names(F.col("value"))) == wanted).groupBy("_file").agg(F.min("value").alias("_h"))
    # Per file, the position of each column in its header line.
    header = _header_names(F.col("_h"))
    positions = found.select("_file", *[F.array_position(header, F.lit(name)).cast("int").alias(f"_p{i}") for i, name in enumerate(names)])
    positional = F.array(*[F.col(f"_c{i}") for i in range(width)])
    rows = parsed.join(positions, "_file", "left")
    typed_cols, valid = [], F.col(_CORRUPT).isNull() & F.col("_p0").isNotNull()
    for i, (name, dtype) in enumerate(fields):
        value, ok = _parsed_value(F.get(positional, F.col(f"_p{i}") - 1), dtype)
        typed_cols.append(value.cast(dtype).alias(name))
        valid = valid & ok
    return rows.select(valid.alias("_valid"), *typed_cols)


def read_csv(spark, path: str, fields=REVIEW_FIELDS, columns: list[str] | None = None) -> DataFrame:
    """Valid records of headed CSV files as typed rows, optionally projected.

    Malformed records (wrong field count, a value that does not parse as its type)
    are skipped. For the same rows whatever the projection, land the result first
    (``ingest_review_csv`` does).
    """
    rows = parse_csv_files(spark, path, fields).where("_valid").drop("_valid")
    return rows.select(*columns) if columns else rows


def ingest_review_csv(files: DataFrame, work_dir: str, *, id_col: str = "file_id", body_col: str = "body") -> IngestResult:
    """Parse CSV bodies into review rows; land valid rows and quarantined records.

    ``files`` has one row per CSV file: an id and the whole text. ``work_dir`` is a
    fresh folder on shared storage; the job writes ``rows/`` and ``quarantine/`` under it,
    the latter with each malformed record exactly as it stands in the file.
    """
    spark = files.sparkSession
    parsed = typed_records(files.select(F.col(id_col).alias("file_id"), F.col(body_col).alias("body"))).persist()
    rows_dir, quarantine_dir = join_path(work_dir, "rows"), join_path(work_dir, "quarantine")
    # Both outputs come from the same parsed records.
    parsed.where("valid").drop("valid", "record").write.parquet(rows_dir)
    parsed.where("NOT valid").select("file_id", "record").write.parquet(quarantine_dir)
    parsed.unpersist()
    return IngestResult(
        rows=spark.read.parquet(rows_dir),
        quarantine=spark.read.parquet(quarantine_dir),
        rows_path=rows_dir,
        quarantine_path=quarantine_dir,
    )


def audit_deliveries(files: DataFrame, fields: Sequence[tuple[str, T.DataType]] = REVIEW_FIELDS, expect_min: int = 50_000_000) -> DataFrame:
    """What each delivered file holds: records, malformed ones, and of the valid ones the English, games, repeated ids and time span.

    Truncated downloads show up as a short last record, few records or an early end. A
    warning is logged when all files together hold fewer than ``expect_min`` records.
    """
    wanted = ["language", "game", "recommendationid", "timestamp_created"]
    records = typed_records(files.select("file_id", "body"), fields, columns=wanted)
    valid = F.col("valid")
    of_valid = lambda c: F.when(valid, F.col(c))
    counted = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~valid).alias("malformed"),
        F.count_if(valid & (F.col("language") == "english")).alias("english"),
        F.count_distinct(of_valid("game")).alias("games"),
        (F.count(of_valid("recommendationid")) - F.count_distinct(of_valid("recommendationid"))).alias("repeated_ids"),
        F.min(of_valid("timestamp_created")).alias("first_created"),
        F.max(of_valid("timestamp_created")).alias("last_created"),
    )
    counts = ["records", "malformed", "english", "games", "repeated_ids"]
    audit = files.select("file_id", "file_name").join(counted, "file_id", "left").select(
        "file_id", "file_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "first_created", "last_created"
    ).persist()
    total = audit.agg(F.sum("records")).first()[0] or 0
    if total < expect_min:
        log.warning("the delivered files hold %d records, fewer than the expected %d: some may be truncated", total, expect_min)
    return audit

"""Lines that repeat across documents, reported as compressed bitmaps of the lines each document keeps.

Only hashes of lines are moved, never their text: they are range-partitioned and sorted by
hash, document and position, so the copies of a line stand together, its keeper first. A
task streams over its range and reports every later copy. A line so common that its copies
fill several ranges is settled from one small summary per range.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstscope.config import ship_package
from burstscope.llm.tables import store

#: What is known about a reported line: a later copy, one to settle across ranges, or only evidence for that.
_LATER, _OPEN, _EVIDENCE = 0, 1, 2


def _hash_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """One row per line of ``min_chars`` or more, with 128 bits of hash of its stripped, lower-cased text."""
    for batch in batches:
        rows, places, digests = [], [], []
        for row, text in enumerate(batch.column("text")):
            for place, line in enumerate(text.as_buffer().to_pybytes().split(b"\n")):
                if len(line) < min_chars:
                    continue
                key = line.strip().lower()
                if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                    rows.append(row)
                    places.append(place)
                    digests.append(xxhash.xxh3_128_digest(key))
        halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        taken = batch.select(["id", "document", "text_hash"]).take(pa.array(rows, pa.int64()))
        columns = [*taken.columns, pa.array(places, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1])]
        yield pa.RecordBatch.from_arrays(columns, [*taken.schema.names, "line", "a", "b"])


def _later_copies(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """The copies of each line after its first document, if ``min_docs`` documents hold it.

    A line's copies may begin in an earlier range or go on in the next. All copies at the
    start of a range are therefore left open; of those at its end, only what the range
    cannot settle, with one row per document, up to ``min_docs``, as evidence.
    """
    key = document = None
    docs, opening = 0, True
    pending: list[pa.RecordBatch] = []
    evidence: list[pa.RecordBatch] = []

    def marked(rows: pa.RecordBatch, state: int) -> pa.RecordBatch:
        return rows.append_column("state", pa.array(np.full(len(rows), state, np.int32)))

    for batch in batches:
        if not len(batch):
            continue
        a, b, doc = (batch.column(name).to_numpy() for name in ("a", "b", "document"))
        starts = np.concatenate([[key != (a[0], b[0])], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        fresh = starts | np.concatenate([[document != doc[0]], doc[1:] != doc[:-1]])
        run = np.cumsum(starts)  # 0: the line that the batch before ended with
        seen = np.cumsum(fresh)
        rank = seen - np.concatenate([[-docs], seen[starts] - 1])[run]  # 1: the document that keeps the line
        last = np.flatnonzero(np.append(run[1:] != run[:-1], True))
        holders = np.full(run[-1] + 1, docs)
        holders[run[last]] = rank[last]
        enough = holders[run] >= min_docs
        first = run == int(key is None) if opening else np.zeros(len(run), bool)
        yield marked(batch.filter(pa.array(first)), _OPEN)
        yield marked(batch.filter(pa.array(~first & (rank > 1) & enough)), _LATER)
        if holders[0] >= min_docs:
            yield from (marked(rows, _LATER) for rows in pending)
        if run[-1] or holders[0] >= min_docs:
            pending = []
        if run[-1]:
            evidence = []
        opening = bool(first[-1])
        if not opening:
            going = run == run[-1]
            pending.append(batch.filter(pa.array(going & (rank > 1) & ~enough)))
            evidence.append(batch.filter(pa.array(going & fresh & (rank <= min_docs))))
        key, document, docs = (a[-1], b[-1]), doc[-1], int(rank[-1])
    yield from (marked(rows, _OPEN) for rows in pending)
    yield from (marked(rows, _EVIDENCE) for rows in evidence)


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``(id, text_hash, n_dropped, keep)`` for each document that loses lines.

    Lines are compared without ASCII white space at their ends and with A-Z lower-cased. A
    line of ``min_chars`` or more code points that ``min_docs`` or more documents hold stays
    only in the one with the largest id, there as often as it stands. ``keep`` is a
    zlib-compressed bitmap with one bit per line, 0 for a dropped one; lines beyond its end
    are kept. ``text_hash`` is Spark's ``hash`` of the text. Rows that share an id are one
    document; those without an id are one, too, and keep a line only if no other holds it.
    Null and empty texts lose nothing.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("document"), F.hash(text).alias("text_hash"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, document long, text_hash int, line int, a long, b long"
    lines = rows.mapInArrow(lambda batches: _hash_lines(batches, min_chars), schema)
    order = ["a", "b", F.desc("id"), "text_hash", "line"]
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    found = store(ranged.mapInArrow(lambda batches: _later_copies(batches, min_docs), f"{schema}, state int"), "later-lines")

    unsettled = found.where(F.col("state") != _LATER)
    holders = unsettled.select("a", "b", "id").distinct().groupBy("a", "b").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
    # At most two lines per range are unsettled, so their summary is small.
    common = F.broadcast(holders.where(F.col("docs") >= min_docs).drop("docs"))
    settled = found.where(F.col("state") == _OPEN).join(common, ["a", "b"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    columns = ["id", "text_hash", "line"]
    dropped = found.where(F.col("state") == _LATER).select(columns).unionByName(settled.select(columns))
    listed = dropped.groupBy("id", "text_hash").agg(F.collect_set("line").alias("lines"))
    return listed.select("id", "text_hash", F.size("lines").cast("long").alias("n_dropped"), _bitmap(F.col("lines")).alias("keep"))


def _bitmap(lines: Column) -> Column:
    def build(lines: pd.Series) -> pd.Series:
        def one(dropped: np.ndarray) -> bytes:
            keep = np.ones(8 * (dropped.max() // 8 + 1), bool)  # whole bytes
            keep[dropped] = False
            return zlib.compress(np.packbits(keep).tobytes())

        return lines.map(one)

    return F.pandas_udf(build, "binary")(lines)


def keep_lines(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that a ``keep`` bitmap keeps, joined by line breaks; all of them without a bitmap."""

    def apply(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
        def one(text: str | None, bitmap: bytes | None) -> str | None:
            if text is None or bitmap is None:
                return text
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
            lines = text.split("\n")
            dropped = set(np.flatnonzero(bits[: len(lines)] == 0).tolist())
            return "\n".join(line for at, line in enumerate(lines) if at not in dropped)

        return pd.Series([one(t, b) for t, b in zip(texts, bitmaps)], dtype=object)

    return F.pandas_udf(apply, "string")(text, keep)


def with_kept_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``(id, text, kept, n_dropped)`` for every row of ``docs``: its text before and after ``repeated_lines``."""
    found = store(repeated_lines(docs, id_col, text_col, min_chars, min_docs), "line-bitmaps")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    same = rows["id"].eqNullSafe(found["id"]) & (F.hash(rows["text"]) == found["text_hash"])
    # The bitmaps grow with the corpus, so they are never broadcast.
    return rows.join(found.hint("merge"), same, "left").select(
        rows["id"], "text", keep_lines(F.col("text"), F.col("keep")).alias("kept"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped")
    )

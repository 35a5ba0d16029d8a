"""Removing long byte strings that occur more than once, by suffix arrays.

Two equal strings of ``length`` bytes have the same smallest hash among their short
substrings, their anchor. Documents are therefore cut into stretches of neighbouring
strings with one anchor, and all stretches of an anchor meet in one shard, wherever their
documents lie. A shard's suffix array, with the prefixes its neighbours share, shows which
strings occur again. Equal stretches are folded into one with a count before they move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstscope.config import ship_package
from burstscope.llm.suffixes import common_prefixes, suffix_array
from burstscope.llm.tables import store, whole_groups

_ANCHOR_BYTES = 64
_SHARD_BYTES = 8_192
_PRINTS = 100_000  # fingerprints held at once
_SEPARATOR = b"\xff"  # never part of UTF-8
#: Anchors whose differing stretches exceed this are too common for one shard.
COMMON_BYTES = 8_000_000
_SPANS = "array<struct<start:int,end:int>>"


def _slide(values: np.ndarray, window: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest value of each ``window`` neighbours, by ranges that double."""
    width = 1
    while 2 * width <= window:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = window - width
    return pick(values[: len(values) - rest], values[rest:])


def _anchors(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring strings with one anchor.

    Returns each one's first string, number of strings, anchor, and whether the anchor
    occurs twice close together, so that the stretch may repeat within itself.
    """
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    power, width = 0x9E3779B97F4A7C15, 1
    while width < _ANCHOR_BYTES:
        hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
        power, width = power * power % 2**64, 2 * width
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    window = length - _ANCHOR_BYTES + 1
    lowest = _slide(hashes, window, np.minimum)
    starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    anchors = lowest[starts]
    # A substring is an anchor if its hash is the lowest of some string around it.
    around = _slide(np.pad(lowest, window - 1), window, np.maximum)
    chosen = hashes[hashes == around]
    twice = np.isin(anchors, chosen[1:][chosen[1:] == chosen[:-1]])
    return starts, np.diff(np.append(starts, len(lowest))), anchors.view(np.int64), twice


def _cut(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, parts, contents = [], [], []
        for row, text in enumerate(batch.text):
            data = text.encode("utf-8", "replace") if text else b""
            if len(data) < length:
                continue
            starts, strings, anchors, twice = _anchors(data, length)
            view = memoryview(data)
            contents += [
                xxhash.xxh3_64_intdigest(view[a : a + n + length - 1]) for a, n in zip(starts.tolist(), strings.tolist())
            ]
            rows.append(np.full(len(starts), row))
            parts.append(np.stack([starts, strings, anchors, twice]))
        if rows:
            row = np.concatenate(rows)
            start, strings, anchor, twice = np.concatenate(parts, axis=1)
            keys = batch[["id", "text_hash"]].iloc[row].reset_index(drop=True)
            content = np.array(contents, np.uint64).view(np.int64)
            yield keys.assign(start=start, strings=strings, anchor=anchor, content=content, twice=twice.astype(bool))


def _spans_of(repeated: np.ndarray, length: int) -> list[dict[str, int]]:
    """The bytes that repeated strings cover, from the places where such strings start."""
    at = np.flatnonzero(repeated)
    if not len(at):
        return []
    new = np.flatnonzero(np.diff(at) > length)
    starts, lasts = at[np.append(0, new + 1)], at[np.append(new, len(at) - 1)]
    return [{"start": int(a), "end": int(b) + length} for a, b in zip(starts, lasts)]


def _sort_shard(frame: pd.DataFrame, length: int) -> list[list[dict[str, int]]]:
    text = _SEPARATOR.join(frame.piece)
    order = suffix_array(text, 256)
    shared = common_prefixes(text, order, length) >= length
    # A string repeats if it shares its bytes with the one sorted before or after it.
    repeated = shared.copy()
    order = np.array(order)
    repeated[order[:-1][shared[order[1:]]]] = True
    found, at = [], 0
    for piece, copies in zip(frame.piece, frame.copies):
        own = repeated[at : at + len(piece) - length + 1] | (copies > 1)
        found.append(_spans_of(own, length))
        at += len(piece) + 1
    return found


def _sort_shards(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for frame in whole_groups(batches, ["anchor"], rows=5_000):
        ends = frame.piece.str.len().cumsum().to_numpy()
        last = np.flatnonzero(np.append(frame.anchor.to_numpy()[1:] != frame.anchor.to_numpy()[:-1], True))
        spans, first = [], 0
        for end in last:
            if end == last[-1] or ends[end] - (ends[first - 1] if first else 0) >= _SHARD_BYTES:
                spans += _sort_shard(frame.iloc[first : end + 1], length)
                first = end + 1
        yield frame[["anchor", "content", "strings"]].assign(spans=spans)


def _fingerprint(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for piece, (anchor, content, strings, copies) in zip(
            batch.piece, batch[["anchor", "content", "strings", "copies"]].itertuples(index=False)
        ):
            for first in range(0, strings, _PRINTS):  # a piece may be a whole document of one letter
                places = range(first, min(first + _PRINTS, strings))
                prints = [xxhash.xxh3_128_digest(piece[i : i + length]) for i in places]
                yield pd.DataFrame({"print": prints, "place": places}).assign(
                    anchor=anchor, content=content, strings=strings, copies=copies
                )


def _compare_common(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated strings of anchors too common for one shard: counts of 128-bit fingerprints, spread by value."""
    prints = pieces.mapInPandas(
        lambda batches: _fingerprint(batches, length),
        "print binary, place int, anchor long, content long, strings int, copies long",
    )
    again = prints.groupBy("print").agg(F.sum("copies").alias("n")).where("n > 1").select("print")
    span = F.struct(F.col("place").alias("start"), (F.col("place") + length).alias("end"))
    return prints.join(again, "print").groupBy("anchor", "content", "strings").agg(F.collect_list(span).cast(_SPANS).alias("spans"))


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``(id, text_hash, spans)`` for documents with strings of ``length`` bytes that occur again.

    The spans are byte ranges covered by such strings; they may overlap or touch. Strings
    are compared within and between documents, never across their ends.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), _text_hash(F.col(text_col)).alias("text_hash"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    stretches = store(
        rows.mapInPandas(
            lambda batches: _cut(batches, length),
            f"id {id_type}, text_hash long, start int, strings int, anchor long, content long, twice boolean",
        ),
        "stretches",
    )
    stretch = ["anchor", "content", "strings"]
    kinds = stretches.groupBy(*stretch).agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "text_hash", "start")).alias("first"), F.max("twice").alias("twice")
    )
    anchors = kinds.groupBy("anchor").agg(
        F.sum("copies").alias("total"), F.count("*").alias("kinds"), F.sum(F.col("strings") + length).alias("bytes")
    )
    shared = store(kinds.join(anchors, "anchor").where((F.col("total") > 1) | F.col("twice")), "shared-stretches")

    whole = (F.col("kinds") == 1) & (F.col("copies") > 1)
    everywhere = F.array(F.struct(F.lit(0).alias("start"), (F.col("strings") + length - 1).alias("end")))
    settled = shared.where(whole).select(*stretch, everywhere.cast(_SPANS).alias("spans"))

    wanted = shared.where(~whole).groupBy("first.id", "first.text_hash").agg(
        F.collect_list(F.struct(*stretch, "copies", "bytes", F.col("first.start").alias("start"))).alias("stretches")
    )
    data = F.col("text").cast("binary")
    pieces = (
        _with_text(rows, wanted)
        .select("text", F.explode("stretches").alias("s"))
        .select("s.*", F.substring(data, F.col("s.start") + 1, F.col("s.strings") + length - 1).alias("piece"))
    )
    pieces = store(pieces.select(*stretch, "copies", "bytes", "piece"), "shard-text")
    sorted_ = (
        pieces.where(F.col("bytes") <= COMMON_BYTES)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(lambda batches: _sort_shards(batches, length), f"anchor long, content long, strings int, spans {_SPANS}")
    )
    common = _compare_common(pieces.where(F.col("bytes") > COMMON_BYTES), length)
    found = settled.unionByName(sorted_.where(F.size("spans") > 0)).unionByName(common)
    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["end"] + F.col("start")).alias("end")))
    return (
        stretches.join(found, stretch)
        .select("id", "text_hash", moved.alias("spans"))
        .groupBy("id", "text_hash")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _with_text(rows: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined to what was found for their id (null included) and text."""
    right = found.withColumnsRenamed({"id": "found_id", "text_hash": "found_hash"})
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return rows.join(right, same, how).drop("found_id", "found_hash")


def _remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for text, found in zip(texts, spans):
        data = text.encode("utf-8", "replace") if text else b""
        kept, runs, end = [], 0, 0
        for start, stop in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
            if start > end or not runs:
                kept.append(data[end:start])
                runs += 1
            end = max(end, stop)
        kept.append(data[end:])
        out.append((b"".join(kept), len(data), runs))
    return pd.DataFrame(out, columns=["kept", "n_bytes", "n_spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Each document's UTF-8 bytes without those in a string of ``length`` bytes that also starts elsewhere.

    Returns one row per input row: ``id``, ``kept`` (the remaining bytes), ``n_bytes`` (of
    the input) and ``n_spans`` (maximal removed runs). All copies of a string go, the first
    included. Null texts count as empty; shorter texts stay whole.
    """
    spans = find_repeats(docs, id_col, text_col, length)
    rows = docs.select(F.col(id_col).alias("id"), _text_hash(F.col(text_col)).alias("text_hash"), F.col(text_col).alias("text"))
    remove = F.pandas_udf(_remove, "kept binary, n_bytes long, n_spans long")
    return _with_text(rows, spans, "left").select("id", remove("text", "spans").alias("r")).select("id", "r.*")

"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Two fingerprints of 64 bits that differ in at most ``max_bits`` bits agree on at least one
of ``max_bits + 1`` blocks of bits. The distinct fingerprints are dealt out by the value of
each block; within a block value they form a binary trie whose node pairs are walked
together from the top, adding up differing bits and dropping a pair as soon as it exceeds
the budget. No pair of fingerprints within the budget is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstscope.config import ship_package
from burstscope.llm.components import connected_components
from burstscope.llm.tables import store, whole_groups

_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints of one block value that a task takes at once; larger groups are split into pairs of parts.
GROUP_ROWS = 20_000


def _simhash(text: str | None, words: int) -> int:
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = iter([b" ".join(tokens)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
        total = len(tokens) - words + 1
    digest, seed = xxhash.xxh64_intdigest, _SEED
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _SHINGLES_AT_ONCE):
        size = min(_SHINGLES_AT_ONCE, total - start)
        hashes = np.fromiter((digest(next(shingles), seed) for _ in range(size)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def simhash(text: Column, words: int = 3) -> Column:
    """64-bit SimHash (as a signed long) of the text's word shingles, repeats included.

    ASCII letters are lower-cased and words are split at ASCII white space. A shorter text
    is one shingle; a null text or one without words has fingerprint 0.
    """

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([_simhash(t, words) for t in texts], dtype="int64")

    return F.pandas_udf(fingerprints, "long")(text)


def _walk_tries(prints: np.ndarray, lows: np.ndarray, highs: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions whose fingerprints differ in at most ``max_bits`` bits, in all groups at once.

    A trie node is a range of the sorted fingerprints of its group; ``lows`` and ``highs``
    are the root nodes. A node pair is a row of two ranges and the bits that differ so far.
    """
    a_lo, a_hi, b_lo, b_hi = lows, highs, lows, highs
    bits = np.zeros(len(lows), np.int8)
    for level in range(63, -1, -1):
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(level)) & np.uint64(1), dtype=np.int64)])
        a_mid = a_hi - (ones[a_hi] - ones[a_lo])
        b_mid = b_hi - (ones[b_hi] - ones[b_lo])
        same = (a_lo == b_lo) & (a_hi == b_hi)
        children = [
            (a_lo, a_mid, b_lo, b_mid, bits, slice(None)),
            (a_mid, a_hi, b_mid, b_hi, bits, slice(None)),
            (a_lo, a_mid, b_mid, b_hi, bits + 1, slice(None)),
            (a_mid, a_hi, b_lo, b_mid, bits + 1, ~same),
        ]
        parts = []
        for lo, hi, lo2, hi2, n, which in children:
            rows = np.stack([lo, hi, lo2, hi2, n.astype(np.int64)])[:, which]
            single = (rows[0] == rows[2]) & (rows[1] - rows[0] < 2)  # a fingerprint with itself
            parts.append(rows[:, (rows[0] < rows[1]) & (rows[2] < rows[3]) & (rows[4] <= max_bits) & ~single])
        a_lo, a_hi, b_lo, b_hi, bits = np.concatenate(parts, axis=1)
        if not len(a_lo):
            break
    return a_lo, b_lo


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the first position that links reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _link_groups(batches: Iterator[pd.DataFrame], keys: list[str], max_bits: int) -> Iterator[pd.DataFrame]:
    """One link per fingerprint to the first of its group that it reaches, not one per pair."""
    for frame in whole_groups(batches, keys):
        group = frame.groupby(keys, sort=False).ngroup().to_numpy()
        prints = frame.fingerprint.to_numpy(np.int64).view(np.uint64)
        order = np.lexsort((prints, group))
        group, prints = group[order], prints[order]
        lows = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        highs = np.append(lows[1:], len(group))
        a, b = _walk_tries(prints, lows, highs, max_bits)
        first = _smallest_linked(len(prints), a, b)
        linked = first != np.arange(len(prints))
        signed = prints.view(np.int64)
        yield pd.DataFrame({"a": signed[linked], "b": signed[first[linked]]})


def link_fingerprints(prints: DataFrame, max_bits: int = 2, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values within ``max_bits`` bits of each other.

    The links span the same groups as all pairs would, with at most one row per
    fingerprint and block. A block value shared by more than ``group_rows`` fingerprints is
    split into parts, and each pair of parts is one group, so no task holds more than two.
    """
    ship_package(prints.sparkSession)
    count = max_bits + 1
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("value"),
        )
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ]
    if max_bits == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    dealt = prints.select("fingerprint", F.explode(F.array(*blocks)).alias("k")).select("fingerprint", "k.block", "k.value")
    sizes = dealt.groupBy("block", "value").count().where("count > 1")
    parts = F.ceil(F.col("count") / group_rows).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    groups = (
        dealt.join(sizes, ["block", "value"])
        .select("fingerprint", "block", "value", part.alias("p"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("q"))
        .select("fingerprint", "block", "value", F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q"))
    )
    keys = ["block", "value", "p", "q"]
    return (
        groups.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(lambda batches: _link_groups(batches, keys, max_bits), "a long, b long")
    )


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Returns one row per input row: ``id``, ``text_hash`` (of the text, 0 for null), the
    ``fingerprint``, ``component`` (the smallest id of the group) and ``first`` (true for the
    one row of each group that represents it; repeated rows of it are all true). Rows
    without an id take part; one represents its group only if no row there has an id.
    """
    ship_package(docs.sparkSession)
    rows = store(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"), simhash(F.col(text_col), words).alias("fingerprint")),
        "fingerprints",
    )
    key = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    prints = rows.groupBy("fingerprint").agg(F.min(key).alias("least"))
    roots = connected_components(link_fingerprints(prints.select("fingerprint"), max_bits), "a", "b")
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("chosen"))
    chosen = rooted.join(groups, "root").select("fingerprint", "chosen")
    return rows.join(chosen, "fingerprint").select(
        "id", "text_hash", "fingerprint", F.col("chosen.id").alias("component"), (key == F.col("chosen")).alias("first")
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one document of each group of near copies; all columns as they were.

    Of repeated rows one stays. Choosing the documents and dropping repeats use the same two
    hashes as keys, so the texts are shuffled once at most.
    """
    kept = near_copies(docs, id_col, text_col, words, max_bits).where("first").select("text_hash", F.xxhash64("id").alias("id_hash"))
    text_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    keyed = docs.select(F.struct("*").alias("row"), text_hash.alias("text_hash"), F.xxhash64(id_col).alias("id_hash"))
    keys = ["text_hash", "id_hash"]
    return keyed.join(kept.distinct(), keys, "left_semi").dropDuplicates(keys).select("row.*")

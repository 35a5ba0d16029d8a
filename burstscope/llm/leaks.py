"""Benchmark decontamination by the q-gram lemma.

A passage of ``m`` characters that occurs in a text with at most ``e`` edits shares at least
``m - q + 1 - q * e`` of its character q-grams with the text, all within ``e + 1``
neighbouring diagonals (text position minus passage position). Shared q-grams are counted
in overlapping bands of diagonals; only bands that reach the bound are aligned, by a dynamic
program limited to the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstscope.config import ship_package
from burstscope.llm.tables import store

Q = 8
_FILTER_BITS = 22
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN_CHARS = 1_000_000
_PAIRS_AT_ONCE = 256

# Letters and digits stay, other ASCII characters become spaces; characters beyond ASCII stay.
_FOLD = np.full(128, 32, np.uint32)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = np.arange(97, 123)


def fold(text: str) -> np.ndarray:
    """Code points of the lower-cased text, with punctuation and white space as single spaces."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").copy()
    ascii_ = codes < 128
    codes[ascii_] = _FOLD[codes[ascii_]]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    codes = codes[keep]
    lo, hi = int(len(codes) > 0 and codes[0] == 32), len(codes)
    return codes[lo : hi - int(hi > lo and codes[hi - 1] == 32)]


def _spaced(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, 1, constant_values=32)


def _gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each run of Q (a power of two) code points."""
    hashes, power, width = codes.astype(np.uint64) + np.uint64(1), _BASE, 1
    while width < Q:
        hashes = hashes[:-width] * power + hashes[width:]
        power, width = np.uint64(int(power) ** 2 % 2**64), 2 * width
    return hashes * _BASE


def banded_edits(passages: list[np.ndarray], texts: list[np.ndarray], starts: list[int], width: int) -> np.ndarray:
    """For each passage, the fewest edits that turn it into a stretch of its text, within a band.

    The band holds the ``width`` diagonals from the given start on; places beyond the text
    match nothing. All pairs advance together, one character of each passage at a time.
    """
    lengths = np.array([len(p) for p in passages])
    longest = int(lengths.max())
    wanted = np.zeros((longest, len(passages), 1), np.uint32)
    padded = np.zeros((len(passages), longest + width), np.uint32)
    for n, (passage, text, start) in enumerate(zip(passages, texts, starts)):
        wanted[: len(passage), n, 0] = passage
        lo, hi = max(start, 0), min(start + longest + width, len(text))
        if hi > lo:
            padded[n, lo - start : hi - start] = text[lo:hi]
    steps = np.arange(width, dtype=np.int32)
    row = np.zeros((len(passages), width), np.int32)
    edits = np.zeros(len(passages), np.int64)
    for i in range(longest):
        new = row + (padded[:, i : i + width] != wanted[i])
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(new - steps, axis=1) + steps
        done = lengths == i + 1
        if done.any():
            edits[done] = row[done].min(axis=1)
    return edits


@dataclass(frozen=True)
class PassageIndex:
    """The q-grams of a bounded set of passages, and each passage's edit budget."""

    ids: np.ndarray
    passages: list[np.ndarray] = field(repr=False)
    budget: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    many: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    seen: np.ndarray

    @staticmethod
    def build(items: list[tuple[int, str]], edit_share: float, min_chars: int) -> PassageIndex:
        folded = [(i, fold(t or "")) for i, t in items]
        # The spaces around a short passage make it match whole words only.
        kept = [(i, p if len(p) >= min_chars else _spaced(p)) for i, p in folded if len(p) >= Q - 2]
        lengths = np.array([len(p) for _, p in kept], np.int64)
        # The lemma needs a bound of one shared q-gram at least.
        budget = np.minimum((edit_share * lengths).astype(np.int64), (lengths - Q) // Q)
        budget[np.array([p[0] == 32 for _, p in kept], bool)] = 0
        grams = [_gram_hashes(p) for _, p in kept]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(kept)), [len(g) for g in grams]) if kept else np.zeros(0, np.int64)
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(hashes, kind="stable")
        unique, first, many = np.unique(hashes[order], return_index=True, return_counts=True)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[unique >> np.uint64(64 - _FILTER_BITS)] = True
        ids = np.array([i for i, _ in kept], object)
        return PassageIndex(ids, [p for _, p in kept], budget, unique, first, many, owner[order], place[order], seen)

    def _bands(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and bands of diagonals that share enough q-grams with ``codes``."""
        if len(codes) < Q:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes = _gram_hashes(codes)
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        slot = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        hit = self.hashes[slot] == hashes[at]
        at, slot = at[hit], slot[hit]
        many = self.many[slot]
        entry = np.repeat(self.first[slot] - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        item = self.owner[entry]
        stride = self.budget[item] + 1
        longest = max(map(len, self.passages), default=0)
        band = (np.repeat(at, many) - self.place[entry] + longest) // stride
        # A band is two strides wide, so each q-gram counts in two of them.
        keys = np.concatenate([band, band - 1]) * len(self.passages) + np.concatenate([item, item])
        key, shared = np.unique(keys, return_counts=True)
        item = key % len(self.passages)
        lengths = np.array([len(p) for p in self.passages])
        enough = shared >= lengths[item] - Q + 1 - Q * self.budget[item]
        item, band = item[enough], key[enough] // len(self.passages)
        return item, band * (self.budget[item] + 1) - longest

    def find(self, texts: pd.Series) -> list[list[dict]]:
        """For each text, the passages it holds within their edit budget, with the fewest edits."""
        found: list[dict[int, int]] = [{} for _ in range(len(texts))]
        if not self.passages:
            return [[] for _ in found]
        overlap = 2 * max(map(len, self.passages))
        for run in _runs(texts, overlap):
            starts = np.cumsum([0] + [len(part) + 1 for _, part in run])
            codes = np.concatenate([x for _, part in run for x in (part, np.zeros(1, np.uint32))])
            checks = []
            for item, diagonal in zip(*self._bands(codes)):
                budget = int(self.budget[item])
                reach = diagonal + 2 * (budget + 1) + len(self.passages[item])
                first = max(0, int(np.searchsorted(starts, diagonal, "right")) - 1)
                for which in range(first, min(int(np.searchsorted(starts, reach, "left")), len(run))):
                    checks.append((item, which, int(diagonal - starts[which]) - budget))
            for at in range(0, len(checks), _PAIRS_AT_ONCE):
                items, parts, begins = zip(*checks[at : at + _PAIRS_AT_ONCE])
                width = 4 * int(self.budget[list(items)].max()) + 2
                edits = banded_edits([self.passages[i] for i in items], [run[w][1] for w in parts], begins, width)
                for item, which, n in zip(items, parts, edits.tolist()):
                    if n <= self.budget[item]:
                        known = found[run[which][0]]
                        known[item] = min(n, known.get(item, n))
        return [[{"item_id": self.ids[i], "edits": n} for i, n in sorted(x.items())] for x in found]

    def column(self, text: Column) -> Column:
        """``array<struct<item_id, edits>>``: the passages that a text holds; empty for a null text."""
        return F.pandas_udf(lambda texts: pd.Series(self.find(texts)), "array<struct<item_id:bigint,edits:int>>")(text)


def _runs(texts: pd.Series, overlap: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The folded texts in runs of bounded length; longer texts are cut into overlapping parts."""
    run: list[tuple[int, np.ndarray]] = []
    held = 0
    for row, text in enumerate(texts):
        codes = _spaced(fold(text)) if isinstance(text, str) else np.zeros(0, np.uint32)
        for at in range(0, max(len(codes) - overlap, 1), _RUN_CHARS):
            part = codes[at : at + _RUN_CHARS + overlap]
            run.append((row, part))
            held += len(part)
            if held >= _RUN_CHARS:
                yield run
                run, held = [], 0
    if run:
        yield run


def passage_indexes(
    benchmark: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    edit_share: float = 0.08,
    min_chars: int = 40,
    block_chars: int = 4_000_000,
) -> Iterator[PassageIndex]:
    """Indexes over the whole benchmark, each over passages of ``block_chars`` characters at most.

    The blocks bound what the driver and a task hold, however large the benchmark. Null
    texts are left out, and passages under six folded characters, which are too short to tell
    a leak from chance. Passages under ``min_chars`` count only without edits and as whole words.
    """
    ship_package(benchmark.sparkSession)
    block: list[tuple[int, str]] = []
    held = 0
    for row in benchmark.select(id_col, text_col).where(F.col(text_col).isNotNull()).distinct().toLocalIterator():
        if block and held + len(row[1]) > block_chars:
            yield PassageIndex.build(block, edit_share, min_chars)
            block, held = [], 0
        block.append((row[0], row[1]))
        held += len(row[1])
    yield PassageIndex.build(block, edit_share, min_chars)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``(id_col, item_id, edits)`` for every benchmark passage that a document holds."""
    found = None
    for index in passage_indexes(benchmark, **options):
        part = docs.select(id_col, F.explode(index.column(F.col(text_col))).alias("leak")).select(id_col, "leak.*")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns as they were."""
    kept = None
    for index in passage_indexes(benchmark, **options):
        kept = docs if kept is None else store(kept, "without-leaks")  # one index at a time in the workers
        kept = kept.where(F.size(index.column(F.col(text_col))) == 0)
    return kept

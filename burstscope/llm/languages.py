"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has a set of n-grams that are common in it. The sets are stored as Bloom
filters of equal size, sliced by position: entry ``i`` of the table is a bitmask of the
languages whose filter has bit ``i``. One lookup per hash function and an AND therefore
return all languages that contain an n-gram. A text's language is the one with the most
of its n-grams, after subtracting the hits that false positives would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstscope.config import ship_package

UNDETERMINED = "und"
_POSITION_BITS = 18
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
_SLICE_CHARS = 1_000_000

# Letters stay, every other ASCII character becomes a space; bytes of longer UTF-8 characters stay.
_TO_LETTERS = np.full(256, 32, np.uint8)
_TO_LETTERS[97:123] = np.arange(97, 123)
_TO_LETTERS[128:] = np.arange(128, 256)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Four-byte n-grams of the lower-cased letters: codes, which are valid, and each text's start."""
    parts = [text.lower().encode("utf-8", "replace") for text in texts]
    ends = np.cumsum([len(p) + 3 for p in parts])
    starts = np.concatenate([[0], ends[:-1]])
    raw = _TO_LETTERS[np.frombuffer(b"".join(b"  " + p + b" " for p in parts) + b"   ", np.uint8)]
    raw[starts] = 0
    keep = np.ones(len(raw), bool)
    keep[1:] = (raw[1:] != 32) | (raw[:-1] != 32)
    keep[-3:] = True
    starts = (np.cumsum(keep) - 1)[starts]
    letters = np.ascontiguousarray(raw[keep])
    n = len(letters) - 3
    codes = np.empty(n, np.uint32)
    for shift in range(4):
        view = np.frombuffer(letters, "<u4", count=(len(letters) - shift) // 4, offset=shift)
        codes[shift::4] = view[: len(codes[shift::4])]
    valid = np.ones(n, bool)
    for back in range(4):
        valid[np.maximum(starts - back, 0)] = False
    return codes, valid, starts


def _positions(codes: np.ndarray) -> Iterator[np.ndarray]:
    wide = codes.astype(np.uint64)
    for multiplier in _MULTIPLIERS:
        yield (wide * np.uint64(multiplier)) >> np.uint64(64 - _POSITION_BITS)


def _slices(texts: pd.Series, size: int = 4 * _SLICE_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """The texts as bounded runs of (row, part): very long texts are cut, short ones share a run."""
    rows: list[int] = []
    parts: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        for at in range(0, max(len(text), 1), _SLICE_CHARS):
            rows.append(row)
            parts.append(text[at : at + _SLICE_CHARS])
            held += len(parts[-1])
            if held >= size:
                yield rows, parts
                rows, parts, held = [], [], 0
    if rows:
        yield rows, parts


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of all languages, sliced by position, with their false-positive rates."""

    languages: tuple[str, ...]
    table: np.ndarray  # one row per 64 languages, one bitmask per filter position
    false_rate: np.ndarray

    def counts(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Corrected n-gram counts per text and language, and each text's number of n-grams."""
        hits = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for rows, parts in _slices(texts):
            codes, valid, starts = _grams(parts)
            np.add.at(total, rows, np.add.reduceat(valid, starts, dtype=np.int64))
            places = list(_positions(codes))
            for word, masks in enumerate(self.table):
                found = masks[places[0]]
                for place in places[1:]:
                    found &= masks[place]
                found[~valid] = 0
                for bit in range(min(64, len(self.languages) - 64 * word)):
                    has = ((found >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8)
                    np.add.at(hits[:, 64 * word + bit], rows, np.add.reduceat(has, starts, dtype=np.int64))
        corrected = (hits - total[:, None] * self.false_rate) / np.maximum(1 - self.false_rate, 1e-9)
        return np.maximum(corrected, 0), total

    def column(self, text: Column) -> Column:
        """``struct<lang_pred, score>`` of a text column.

        ``lang_pred`` is ``und`` with score 0 for a null text or one without a letter. The
        score is the share of the text's n-grams that the language's filter holds.
        """

        def identify(texts: pd.Series) -> pd.DataFrame:
            if not self.languages:
                return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
            corrected, total = self.counts(texts)
            best = corrected.argmax(axis=1)
            score = corrected[np.arange(len(best)), best] / np.maximum(total, 1)
            return pd.DataFrame({"lang_pred": np.array(self.languages, object)[best], "score": np.clip(score, 0, 1)})

        found = F.pandas_udf(identify, "lang_pred string, score double")(text)
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
        return F.when(text.rlike(r"\p{L}"), found).otherwise(nothing)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang").text:
            for _, parts in _slices(texts):
                codes, valid, _ = _grams(parts)
                gram, n = np.unique(codes[valid], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})


def fit_language_filters(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 5_000,
    min_share: float = 1e-5,
    rival_share: float = 0.3,
) -> LanguageFilters:
    """Learn the n-gram set of each language from about ``docs_per_language`` of its texts.

    An n-gram belongs to a language if it makes up ``min_share`` of the language's n-grams
    and at least ``rival_share`` of its share in the language where it is most common, so
    quotations and loan words do not enter the set. Rows without text or language are left
    out; without any row the filters are empty and every text is undetermined.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters((), np.zeros((0, 0), np.uint64), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, docs_per_language / n)])
    draw = (F.abs(F.xxhash64("text") % 1_000_003) / 1_000_003) < share[F.col("lang")]
    grams = (
        rows.where(draw)
        .mapInPandas(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .persist()
    )
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    common = grams.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    kept = common.where(F.col("share") >= min_share).toPandas()  # at most 1 / min_share rows per language
    grams.unpersist()
    kept = kept[kept.share >= rival_share * kept.groupby("gram").share.transform("max")]
    languages = tuple(sorted(sizes))
    table = np.zeros(((len(languages) + 63) // 64, 1 << _POSITION_BITS), np.uint64)
    false_rate = np.zeros(len(languages))
    for index, lang in enumerate(languages):
        word, bit = divmod(index, 64)
        for place in _positions(kept.gram[kept.lang == lang].to_numpy(np.uint32)):
            table[word, place] |= np.uint64(1 << bit)
        false_rate[index] = ((table[word] >> np.uint64(bit)) & np.uint64(1)).mean() ** len(_MULTIPLIERS)
    return LanguageFilters(languages, table, false_rate)

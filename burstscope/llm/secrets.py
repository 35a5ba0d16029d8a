"""Secrets in text: known forms, and strings that a primed compressor finds new.

Assignments to credential names, access keys and long hexadecimal runs are found by
pattern. Other strings are candidates if they are assigned to a word that announces a
credential, or are long, mix letters and digits and follow such a word closely. A candidate
is measured by the bytes it adds when compressed after its surroundings, with a dictionary of
the identifiers that are common around candidates: names and placeholders cost little, random
strings nearly their full length. Short strings, and those of letters or digits alone, could
be ordinary words or numbers and must be newer than others.
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstscope.config import ship_package
from burstscope.llm.tables import store

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_ANNOUNCED = re.compile(r"(?ai:passw|secret|token|key|credential|bearer|auth|private|signature)[^\n]{0,40}\Z")
#: A value given to the name of a credential, or sent as a bearer token. Bare "key:" is left out: prose uses it.
_NAMED = re.compile(
    r"""(?ai:(?:private|access|auth|signing|encryption|session|master|license)[_\x20-]?key|credentials?|passphrase)["']?\x20{0,8}[:=]\x20{0,8}["']?"""
    r"""([A-Za-z0-9+/_=-]{8,})|[:="']\x20?[Bb]earer\x20{1,8}([A-Za-z0-9+/_=-]{8,})"""
)
_AROUND = 120
_FOUND = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"


def _candidates(text: str | None) -> list[tuple]:
    """Known forms, and announced strings outside them with their surroundings."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found.sort()
    out = [(*span, None, None) for span in found]
    strings = [m.span(m.lastindex) for m in _NAMED.finditer(text)]
    strings += [m.span() for m in _STRING.finditer(text) if _is_mixed(m[0]) and _ANNOUNCED.search(text, max(0, m.start() - 60), m.start())]
    known, reached = iter(found), 0
    span = next(known, None)
    for start, end in sorted(strings):
        while span and span[0] < end:
            reached, span = max(reached, span[2]), next(known, None)
        if start >= reached:
            out.append((start, 3, end, text[start:end], text[max(0, start - _AROUND) : start]))
            reached = end
    return out


def _is_mixed(value: str) -> bool:
    """Whether a string is long and has both letters and digits, as few words and numbers do."""
    return len(value) >= 16 and bool(re.search("[0-9]", value) and re.search("[A-Za-z]", value))


def _identifier_dictionary(candidates: DataFrame, size: int) -> bytes:
    """The most common identifiers around all candidates, the commonest last, in ``size`` bytes."""
    names = candidates.select(F.explode(F.regexp_extract_all("x.before", F.lit(r"[\p{L}_][\p{L}\p{N}_]{2,}"), F.lit(0))).alias("name"))
    common = names.groupBy("name").count().where("count > 1").orderBy(F.desc("count"), "name").limit(size // 4).collect()
    text = b""
    for row in common:
        name = row["name"].encode()
        if len(text) + len(name) + 1 > size:
            break
        text = name + b" " + text
    return text


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", novelty: float = 0.6, dictionary_bytes: int = 32_768,
    plain_novelty: float = 0.9,
) -> DataFrame:
    """``(id, spans)``: one row per input row, ``spans`` as ``array<struct<start, kind, end>>`` in text order.

    ``kind`` indexes KINDS; places are code points. A candidate is reported if it adds at
    least ``novelty`` bytes for each of its own, or ``plain_novelty`` if it is short or not mixed.
    Null texts have no spans.
    """
    ship_package(docs.sparkSession)
    scan = F.pandas_udf(lambda texts: pd.Series([_candidates(t) for t in texts]), _FOUND)
    found = store(docs.select(F.col(id_col).alias("id"), scan(F.col(text_col)).alias("found")), "secret-candidates")
    candidates = found.select(F.explode("found").alias("x")).where("x.value is not null")
    raw = _identifier_dictionary(candidates, dictionary_bytes)

    def measure(rows: pd.Series) -> pd.Series:
        primed = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(raw) >= 8 else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=primed)

        def added(before: str, value: str) -> float:
            around = before.encode("utf-8", "replace")
            return (len(compressor.compress(around + value.encode())) - len(compressor.compress(around))) / len(value)

        def new(value: str, before: str) -> bool:
            return added(before, value) >= (novelty if _is_mixed(value) else plain_novelty)

        return pd.Series([[x["value"] is None or new(x["value"], x["before"]) for x in row] for row in rows])

    new = F.when(F.exists("found", lambda x: x["value"].isNotNull()), F.pandas_udf(measure, "array<boolean>")("found"))
    kept = F.filter("found", lambda x, i: x["value"].isNull() | F.coalesce(F.get("new", i), F.lit(False)))
    spans = F.sort_array(F.transform(kept, lambda x: F.struct(x["start"], x["kind"], x["end"])))
    return found.withColumn("new", new).select("id", spans.alias("spans"))

"""Operators that compare documents or pack them, against brute force, and the stages together."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from burstscope.llm import near_copies as copies
from burstscope.llm import repeats
from burstscope.llm.packing import difference, pack_documents
from burstscope.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string"


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(1500):
        text = bytes(rng.randrange(97, 97 + rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(40))) * rng.choice([1, 1, 3])
        order = suffix_array(text, 256)
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        expected = [0] * len(text)
        for a, b in zip(order, order[1:]):
            expected[b] = len(os.path.commonprefix([text[a:], text[b:]]))
        assert common_prefixes(text, order, 200).tolist() == expected


def _left(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append(bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("common", [repeats.COMMON_BYTES, 3000])
def test_repeated_strings_are_removed(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON_BYTES", common)
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    p = noise(260)
    texts = ["a" * 5000, None, "", p, "x" * 30 + p[:230], p[40:] + "yy" + p, p, "ab" * 101, "ba" * 150, "q" * 199, "q" * 199, (noise(70) + "\n") * 1]
    line = noise(60)
    texts += [noise(150) + p[10:225] + noise(150) for _ in range(40)] + [noise(100) + line * 5 + noise(100)]
    rows = [(None if i in (3, 6) else i, t) for i, t in enumerate(texts)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).select("id", "kept").collect()
    expected = _left([(t or "").encode() for t in texts], 200)
    assert Counter((r["id"], bytes(r["kept"])) for r in found) == Counter((i, k) for (i, _), k in zip(rows, expected))


def test_a_long_piece_is_fingerprinted_in_blocks(monkeypatch):
    monkeypatch.setattr(repeats, "_PRINTS", 700)
    pieces = pd.DataFrame({"piece": [b"a" * 2500, b"b" * 200], "anchor": 1, "content": [2, 3], "strings": [2301, 1], "copies": 1})
    frames = list(repeats._fingerprint(iter([pieces]), 200))
    assert max(map(len, frames)) == 700
    found = pd.concat(frames)
    assert found.place.tolist() == [*range(2301), 0]
    assert found.print.nunique() == 2


def _simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("group_rows", [copies.GROUP_ROWS, 7])
def test_fingerprint_links_join_what_all_pairs_join(spark, group_rows):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    prints = list({s ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))}) for s in seeds for _ in range(25)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = copies.link_fingerprints(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 2, group_rows)
    roots = {r["node"]: r["root"] for r in copies.connected_components(links, "a", "b").collect()}
    least = dict(zip(signed, signed))
    for _ in range(40):
        for a, x in zip(signed, prints):
            for b, y in zip(signed, prints):
                if (x ^ y).bit_count() <= 2:
                    least[a] = min(least[a], least[b])
    assert {s: roots.get(s, s) for s in signed} == least


def test_near_copies_of_odd_rows(spark):
    rng = random.Random(6)
    long = " ".join(rng.choices("abcdefghijklmnop", k=400))
    rows = [(5, long), (3, long.upper()), (3, long.upper()), (None, long), (7, None), (8, " \n"), (9, "one"), (10, "One"), (11, "other words here too")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("component", F.lit(1))
    for row in copies.near_copies(df).collect():
        if row["id"] in (7, 8):
            assert row["fingerprint"] == 0 and row["component"] == 7
        if row["id"] in (3, 5, None):
            assert row["component"] == 3 and row["fingerprint"] & (2**64 - 1) == _simhash(long)
    kept = copies.drop_near_copies(df)
    assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 9, 11]
    assert copies.near_copies(df.limit(0)).isEmpty()


def test_packed_pieces_hold_every_token_once(spark, sf0001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (-3, "\U0001f600 <|endoftext|>  x\n" * 3000),
                                              (-4, f"a{' ' * 2_000_000}b"), (-5, f"a{chr(10) * 1_200_000} b")], SCHEMA))
    pieces = pack_documents(docs, path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for key, group in pieces.sort_values("start").groupby("id"):
        ids = np.frombuffer(b"".join(group.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[key], add_special_tokens=False).ids, 1]
        assert (group.start == group.length.cumsum() - group.length).all() and (group.doc_tokens == len(ids)).all()
    assert set(pieces.id) == set(texts)
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group.length.sum() <= 2048 and (group.offset == group.length.cumsum() - group.length).all()


def test_differencing_is_near_equal():
    sizes = np.random.default_rng(0).integers(1, 300, 900)
    sums = np.bincount(difference(sizes, 40), sizes)
    assert len(sums) == 40 and sums.max() - sums.min() <= 10


def test_stages_keep_columns_and_hand_on_what_they_keep(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.dtypes == docs.dtypes
        assert 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() > 0.5 * docs.count()
    nothing = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, sf0001).isEmpty()

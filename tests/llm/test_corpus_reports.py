"""Line removal, fill-in-the-middle and manifest queries, against plain Python versions over odd and real tables."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from burstscope.llm import infill, lines, manifests, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, list]:
    """Documents made up for the tests: shared lines, repeats within a text, markers, nulls, empty and long texts."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(2, 9)))
    shared = [" ".join(word() for _ in range(12)) for _ in range(9)]
    texts = [None, "", "\n", "\n\n", "a<P>b\nc\n", "no line break", "é\n", "x\r\n" * 3, "<S", "<M\n>"]
    for i in range(700):
        some = [rng.choice([shared[0], rng.choice(shared), word(), "", " \t" + shared[1].upper() + "\r"]) for _ in range(rng.randrange(1, 9))]
        texts.append("\n".join(some) + rng.choice(["", "\n"]))
    texts.append("\n".join([shared[0], shared[2]] * 60_000))
    ids = rng.sample(range(-50, 10_000), len(texts))
    rows = [(i, t, rng.choice(["en", None]), rng.choice([None, "", "é", "web", "web", "web", "Z"]), rng.choice([None, len(t or "")])) for i, t in zip(ids, texts)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{root}/documents.parquet")
    return root, rows


def _kept_lines(texts: dict[int, str | None]) -> dict[int, tuple]:
    key = lambda line: re.sub(r"\A[ \t-\r]+|[ \t-\r]+\Z", "", line).translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        out[i] = len(every), len(every) - len(kept), _digest("\n".join(kept))
    return out


@pytest.mark.parametrize("partitions", [8, 60])
def test_repeated_lines_are_removed_but_for_the_last_document(spark, corpus, partitions):
    root, rows = corpus
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # with many, a common line fills several ranges
    try:
        found = queries.repeated_line_removal(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r[0]: tuple(r)[1:] for r in found} == _kept_lines({r[0]: r[1] for r in rows}) and len(found) == len(rows)


def test_streamed_copies_do_not_depend_on_batches():
    rng = random.Random(3)
    for _ in range(300):
        rows = sorted((rng.randrange(4), -rng.randrange(9)) for _ in range(rng.randrange(1, 40)))
        table = pa.table({"a": [r[0] for r in rows], "b": [0] * len(rows), "document": [r[1] for r in rows], "row": range(len(rows))})
        cuts = sorted(rng.choices(range(len(rows) + 1), k=4))
        parts = [table.slice(a, b - a).combine_chunks().to_batches() for a, b in zip([0, *cuts], [*cuts, len(rows)])]
        found = [r for batch in lines._later_copies((b for part in parts for b in part), 3) for r in batch.to_pylist()]
        for line in {r[0] for r in rows}:
            docs = sorted({r[1] for r in rows if r[0] == line})
            later = {i for i, r in enumerate(rows) if r[0] == line and len(docs) >= 3 and r[1] != docs[0]}
            mine = [r for r in found if r["a"] == line]
            known = {r["document"] for r in mine if r["state"] != 0}
            settled = {r["row"] for r in mine if r["state"] == 0}
            left_open = {r["row"] for r in mine if r["state"] == 1 and len(known) >= 3 and r["document"] != min(known)}
            assert settled | left_open == later


def test_lines_of_repeated_and_missing_ids(spark):
    line = "a line of more than forty characters, made up for the test"
    rows = [(None, line), (None, f"{line}\nx"), (1, line), (1, line), (1, f"y\n{line}"), (2, line), (3, line.upper()), (4, f" {line}\n{line}"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("keep", F.lit(1))
    found = sorted((r["id"] or 0, r["kept"]) for r in lines.with_kept_lines(docs).collect())
    assert found == sorted([(0, ""), (0, "x"), (1, ""), (1, ""), (1, "y"), (2, ""), (3, ""), (4, f" {line}\n{line}"), (5, "")])
    assert lines.with_kept_lines(docs.limit(0)).isEmpty()


def _example(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = _digest(f"7:{doc_id}")
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, _digest(text), _digest(text)
    spm = h[3] % 100 < 50
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), _digest(output), _digest(text)


def test_examples_are_cut_at_lines_and_can_be_undone(spark, corpus):
    root, rows = corpus
    found = {r[0]: tuple(r)[1:] for r in queries.fill_in_middle_examples(spark, root).collect()}
    assert found == {r[0]: _example(r[0], r[1]) for r in rows}


def test_displacements_carry_over_between_blocks(monkeypatch):
    monkeypatch.setattr(infill, "_BLOCK", 7)
    rng = random.Random(5)
    texts = ["".join(rng.choices("aé\n\U0001f600", k=rng.randrange(1, 40))) for _ in range(50)]
    columns = {"id": range(50), "text": texts, "first": [3 * i for i in range(50)], "second": [5 * i for i in range(50)], "form": [i % 3 for i in range(50)]}
    examples = list(infill._rearrange(pa.table(columns).slice(1).to_batches()))
    for row in examples[0].to_pylist():
        units = re.findall(r"[^\n]*\n|[^\n]+", texts[row["id"]])
        a, b = sorted(x * row["id"] % (len(units) + 1) for x in (3, 5))
        parts = {"p": "<P>" + "".join(units[:a]), "m": "<M>" + "".join(units[a:b]), "s": "<S>" + "".join(units[b:])}
        assert row["output"] == (texts[row["id"]] if row["form"] == "plain" else "".join(parts[x] for x in row["form"]))
    assert next(infill._restore(iter(examples))).column("text").to_pylist() == texts[1:]


def test_examples_of_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (1, None)], "doc_id long, text string").withColumn("form", F.lit(0))
    found = [tuple(r) for r in infill.restore_texts(infill.fill_in_middle(docs)).select("id", "text").collect()]
    assert sorted(found, key=str) == [(1, ""), (None, "a\nb"), (None, "a\nb")]
    assert {r["form"] for r in infill.fill_in_middle(docs, share=0).collect()} == {"plain"}
    assert infill.restore_texts(infill.fill_in_middle(docs.limit(0))).isEmpty()


def _proofs(rows: list[tuple]) -> dict[int, tuple]:
    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf_of = lambda r, text: _digest("".join(map(framed, (r[0], r[3], r[2], r[4], text))))

    def tree(nodes: list[str]) -> list[list[str]]:
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([_digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
        return levels

    def fold(levels: list[list[str]], at: int, node: str) -> tuple[str, str]:
        siblings = ""
        for level in levels[:-1]:
            start = at // 16 * 16
            left, right = "".join(level[start:at]), "".join(level[at + 1 : start + 16])
            siblings, node, at = siblings + left + right, _digest(left + node + right), at // 16
        return siblings, node

    groups = defaultdict(list)
    for r in sorted(rows):
        groups[r[3]].append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf_of(r, r[1]) for r in groups[s]]) for s in order}
    top = tree([trees[s][-1][0] for s in order])
    out = {}
    for g, source in enumerate(order):
        for at, r in enumerate(groups[source]):
            text = r[1]
            if zlib.crc32(str(r[0]).encode()) % 5 == 0 and text is not None:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            low, node = fold(trees[source], at, leaf_of(r, text))
            high, node = fold(top, g, node)
            root = top[-1][0]
            out[r[0]] = leaf_of(r, r[1]), trees[source][-1][0], root, _digest(low + high), node, node == root
    return out


@pytest.mark.parametrize("at_once", [manifests.LEAVES_AT_ONCE, 16])
def test_proofs_match_trees_built_in_one_piece(spark, corpus, monkeypatch, at_once):
    monkeypatch.setattr(manifests, "LEAVES_AT_ONCE", at_once)
    root, rows = corpus
    found = {r[0]: tuple(r)[1:] for r in queries.manifest_proofs(spark, root).collect()}
    expected = _proofs(rows)
    assert found == expected
    assert 0 < sum(not r[-1] for r in expected.values()) < len(rows)


def test_proofs_of_some_rows_and_of_odd_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    manifest = manifests.build_manifest(docs, ["doc_id", "text"])
    some = manifests.verify(manifest, manifest.leaves.where("id % 7 = 0")).collect()
    assert len(some) == docs.where("doc_id % 7 = 0").count() and all(r["verified"] for r in some)
    assert manifests.verify(manifests.build_manifest(docs.limit(0), ["text"])).isEmpty()
    one = manifests.verify(manifests.build_manifest(docs.limit(1), ["text"])).first()
    assert one["leaf"] == one["subroot"] == one["folded_root"] and one["proof"] == _digest("")
    twice = docs.limit(20).union(docs.limit(20)).withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id"))).withColumn("size", F.lit(1))
    assert [r["verified"] for r in manifests.verify(manifests.build_manifest(twice, ["text"])).collect()] == [True] * 40

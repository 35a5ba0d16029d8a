"""CSV ingestion against a plain-Python parse, and streaming across a restart."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burstscope.operators import cleaning
from burstscope.plans.study import DEDUP_ORDER
from burstscope.plans.review_store import ReviewStore
from burstscope.schema import REVIEW_COLUMNS, REVIEW_FIELDS, REVIEW_SCHEMA
from burstscope.sources.review_csv import audit_deliveries, ingest_review_csv, typed_records
from burstscope.streaming import reviews as rs

HEADER = ["review", "recommendationid"] + [c for c in REVIEW_COLUMNS if c not in ("review", "recommendationid")]


def _record(values: dict) -> list[str]:
    return [values.get(c, "") for c in HEADER]


def _body(records: list[list[str]]) -> str:
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(HEADER)
    for r in records:
        w.writerow(r)
    return buf.getvalue()


def test_dirty_csv_keeps_only_valid_records(spark, tmp_path):
    # Made-up records for the test.
    good = _record({"recommendationid": "1", "review": 'line one\nsaid "hi", then left', "voted_up": "1",
                    "weighted_vote_score": "0.5e-1", "game": "A: b's"})
    bad_int = _record({"recommendationid": "x2", "review": "ok"})
    extra = _record({"recommendationid": "3", "review": "ok"}) + ["surplus"]
    missing = _record({"recommendationid": "4", "review": "ok"})[:-3]
    empty_text = _record({"recommendationid": "5", "review": ""})
    date_epoch = _record({"recommendationid": "6", "review": "ok", "timestamp_created": "2021-03-04"})
    body = _body([good, bad_int, extra, missing, empty_text, date_epoch])
    body = body.replace(',"",', ",,")  # keep plain empty fields empty
    files = spark.createDataFrame([(9, "f.csv", body)], "file_id long, file_name string, body string")
    result = ingest_review_csv(files, str(tmp_path / "ingest"))
    rows = {r["recommendationid"]: r for r in result.rows.collect()}
    assert set(rows) == {1, 5}
    assert rows[1]["review"] == 'line one\nsaid "hi", then left' and rows[1]["game"] == "A: b's"
    assert rows[1]["weighted_vote_score"] == pytest.approx(0.05) and rows[5]["review"] is None
    assert result.rows.select("game").count() == result.rows.select("review", "votes_up").count() == 2
    assert result.quarantine.count() == 4
    assert set(result.rows.columns) == {"file_id", *REVIEW_COLUMNS}


def test_quoted_header_names_and_numbers_with_a_line_break(spark, tmp_path):
    # Made-up records for the test.
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n", quoting=csv.QUOTE_ALL)
    w.writerows([HEADER, _record({"recommendationid": "1", "review": "fine"}), _record({"recommendationid": "2\n"})])
    files = spark.createDataFrame([(1, buf.getvalue())], "file_id long, body string")
    result = ingest_review_csv(files, str(tmp_path / "ingest"))
    assert [(r["recommendationid"], r["review"]) for r in result.rows.collect()] == [(1, "fine")]
    assert result.quarantine.count() == 1


def _python_parse(body: str) -> list[dict]:
    types = dict(REVIEW_FIELDS)
    rows = list(csv.reader(io.StringIO(body)))
    header, out = rows[0], []
    for rec in rows[1:]:
        if len(rec) != len(header):
            continue
        vals, ok = {}, True
        for name, raw in zip(header, rec):
            t = types[name].simpleString()
            if raw == "":
                vals[name] = None
            elif t in ("bigint", "int"):
                lim = 2**63 if t == "bigint" else 2**31
                ok = ok and bool(re.fullmatch(r"-?[0-9]+", raw)) and -lim <= int(raw) < lim
                vals[name] = int(raw) if ok else None
            elif t == "double":
                ok = ok and bool(re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?", raw))
                vals[name] = float(raw) if ok else None
            else:
                vals[name] = raw
        if ok:
            out.append(vals)
    return out


def test_ingest_matches_a_plain_parse(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "review_csv.parquet")).to_pylist()
    want = sorted((r["recommendationid"] or 0, r["review"] or "", r["votes_up"] or 0)
                  for t in table for r in _python_parse(t["body"]))
    files = spark.read.parquet(os.path.join(sf001, "review_csv.parquet"))
    got = ingest_review_csv(files, str(tmp_path / "ingest")).rows
    have = sorted((r["recommendationid"] or 0, r["review"] or "", r["votes_up"] or 0) for r in got.collect())
    assert have == want


def test_delivery_audit_and_exact_text_of_malformed_records(spark, tmp_path):
    # Made-up files for the test: odd quoting, an unclosed quote, empty lines, no records, no text.
    types = [("recommendationid", T.LongType()), ("game", T.StringType()), ("language", T.StringType()), ("timestamp_created", T.LongType())]
    head = "game,recommendationid,timestamp_created,language\n"
    good = 'A,1,50,english\n\n"A ""b"",\n",1,,english\r\n5" pipe,2,70,"german"\n,,,\n'
    bad = ['"A",x,1,english', '"A"b,1,1,english', "A,1,1", '"A",3,1,english,"extra"', '"open,1,2,english\nA,5,6,english\n']
    bodies = [head + good + "\n".join(bad), head, "", None, "wrong,header\n1,2\n", head + "B,9,9,english"]
    files = spark.createDataFrame([(i, f"{i}.csv", b) for i, b in enumerate(bodies)], "file_id long, file_name string, body string")
    audit = {r["file_id"]: tuple(r)[2:] for r in audit_deliveries(files, types).collect()}
    nothing = (0, 0, 0, 0, 0, None, None)
    assert audit == {0: (9, 5, 2, 3, 1, 50, 70), 1: nothing, 2: nothing, 3: nothing, 4: (1, 1, 0, 0, 0, None, None), 5: (1, 0, 1, 1, 0, 9, 9)}
    records = typed_records(files.select("file_id", "body"), types)
    assert [r["record"] for r in records.where("NOT valid AND file_id = 0").collect()] == [b.removesuffix("\n") for b in bad]
    assert {r["game"] for r in records.where("valid AND file_id = 0").collect()} == {"A", 'A "b",\n', '5" pipe', None}
    long = head + f'"{"x,y" * 1_000_000}",1,1,english\n' * 2
    assert typed_records(files.limit(1).select("file_id", F.lit(long).alias("body")), types).where("valid").count() == 2


def _review(rid, created, text, game="G", vote=1):
    row = {c: None for c in REVIEW_COLUMNS}
    row.update(recommendationid=rid, game=game, language="english", review=text, timestamp_created=created,
               timestamp_updated=created, voted_up=vote, votes_up=0)
    return tuple(row[c] for c in REVIEW_COLUMNS)


@pytest.mark.parametrize("ids_per_folder", [10, 1])
def test_stream_survives_restart_and_late_earlier_copies(spark, tmp_path, ids_per_folder):
    src = tmp_path / "src"
    first = [_review(1, 200_000, "later copy"), _review(2, 100_000, "plain", vote=0), _review(3, 100_000, " ")]
    first += [_review(None, 100_000, "no id"), _review(5, 100_000, "later blank")]
    second = [_review(1, 90_000, "earlier copy arriving late"), _review(4, 10, "very old row", vote=0),
              _review(None, 90_000, "no id, earlier", vote=0), _review(5, 90_000, " ")]
    spark.createDataFrame(first, REVIEW_SCHEMA).coalesce(1).write.parquet(str(src / "part1"))
    store = ReviewStore(spark, str(tmp_path / "store"), ids_per_folder)
    store.build(spark.createDataFrame([], REVIEW_SCHEMA), spark.createDataFrame([("G",)], "game string"))

    def run():
        stream = (spark.readStream.schema(REVIEW_SCHEMA).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", True).parquet(str(src)))
        rs.review_stream(stream, store, str(tmp_path / "out")).awaitTermination()

    run()
    spark.createDataFrame(second, REVIEW_SCHEMA).coalesce(1).write.parquet(str(src / "part2"))
    run()  # the restart picks up only the new file
    run()  # nothing new: nothing repeated
    both = spark.createDataFrame(first + second, REVIEW_SCHEMA)
    want = cleaning.drop_blank_text(cleaning.dedup_earliest(both, "recommendationid", DEDUP_ORDER), "review")
    got = store.clean_base
    assert sorted((r["recommendationid"] or 0, r["review"]) for r in got.collect()) == sorted(
        (r["recommendationid"] or 0, r["review"]) for r in want.collect())
    daily = {(r["day"], r["n"], r["n_neg"]) for r in store.daily.collect()}
    # Epochs 90,000 and 100,000 share 1970-01-02; the replaced copy's day (1970-01-03) is gone.
    assert daily == {(dt.date(1970, 1, 2), 3, 2), (dt.date(1970, 1, 1), 1, 1)}


def test_read_csv_files_on_disk(spark, tmp_path):
    # Made-up records for the test, in two files with the columns in different orders.
    a = _body([_record({"recommendationid": "1", "review": "ok, fine", "game": "G"}),
               _record({"recommendationid": "zz", "review": "bad id"})])
    other = list(reversed(HEADER))
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(other)
    w.writerow([{"recommendationid": "2", "review": "second\nline", "game": "H"}.get(c, "") for c in other])
    (tmp_path / "a.csv").write_text(a)
    (tmp_path / "b.csv").write_text(buf.getvalue())
    from burstscope.sources.review_csv import read_csv

    got = {r["recommendationid"]: (r["review"], r["game"]) for r in read_csv(spark, str(tmp_path)).collect()}
    assert got == {1: ("ok, fine", "G"), 2: ("second\nline", "H")}

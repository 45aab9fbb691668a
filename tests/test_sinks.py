"""File round trips: JSON objects and text folders."""

import json
import os

from pyspark.sql import functions as F

from tomeworks.sources import read_corpus, read_json_object, write_counts_json, write_json_object
from tomeworks.sources.folder import write_corpus_folder


def test_json_object_keeps_order_and_collapses(spark, scratch):
    ranked = spark.createDataFrame(
        [(1, "said", 4), (2, "go", 3), (3, "end", 2), (4, "go", 1)], "rank int, term string, cnt bigint"
    )
    out = f"{scratch}/counts"
    write_counts_json(ranked, out)
    got = read_json_object(out)
    assert list(got.items()) == [("said", 4), ("go", 1), ("end", 2)]
    write_counts_json(ranked.filter("rank = 1"), out)
    assert list(read_json_object(out).items()) == [("said", 4)]


def test_json_object_many_parts_and_odd_keys(spark, scratch):
    rows = [(i, f'k"{i}\\é', float(i) / 7) for i in range(300)] + [(300, "", 0.0)]
    df = spark.createDataFrame(rows, "pos bigint, term string, value double").repartition(5)
    out = f"{scratch}/big"
    write_json_object(df, out, key="term", value="value", order="pos")
    got = read_json_object(out)
    assert list(got.keys()) == [r[1] for r in rows]
    assert abs(got["k\"7\\é"] - 1.0) < 1e-12


def test_empty_json_object(spark, scratch):
    df = spark.createDataFrame([], "pos bigint, term string, value bigint")
    write_json_object(df, f"{scratch}/empty", key="term", value="value", order="pos")
    assert read_json_object(f"{scratch}/empty") == {}


def test_f6_corpus_folder(spark, scratch):
    root = f"{scratch}/inbox"
    os.makedirs(f"{root}/sub", exist_ok=True)
    files = {
        "a.txt": b"x\r\ny\n",
        "b.md": "﻿bom z".encode(),
        "bad.txt": b"a\xffb",
        "sp ace.txt": b"q",
        "plus+name.TXT": b"p",
        "sub/noext": b"n",
        "empty.txt": b"",
        "_h.txt": b"hidden",
        ".d": b"dot",
    }
    for name, data in files.items():
        with open(f"{root}/{name}", "wb") as f:
            f.write(data)
    got = {r.doc_id: r.text for r in read_corpus(spark, root, "/corpus/inbox/").collect()}
    assert got == {
        "/corpus/inbox/a.txt": "x\r\ny\n",
        "/corpus/inbox/b.md": "﻿bom z",
        "/corpus/inbox/bad.txt": "a�b",
        "/corpus/inbox/sp ace.txt": "q",
        "/corpus/inbox/plus+name.TXT": "p",
        "/corpus/inbox/sub/noext": "n",
    }


def test_folder_round_trip(spark, scratch):
    docs = spark.createDataFrame(
        [("/corpus/inbox/s/b 1/Vol.TXT", "A\r\nb c"), ("/corpus/inbox/s/x", "﻿é")],
        "doc_id string, text string",
    )
    summary = write_corpus_folder(docs, f"{scratch}/out")
    assert summary["n_files"] == 2
    back = read_corpus(spark, f"{scratch}/out", "/corpus/inbox/")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, docs.collect()))

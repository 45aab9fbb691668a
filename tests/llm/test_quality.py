"""Text statistics against plain Python, and the learned operators on documents
that the labels leave out."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tomeworks.llm.chat_format import chat_digests, escape, format_chats, unescape
from tomeworks.llm.licence_scan import notice_pairs, scan_licences, train
from tomeworks.llm.quality_rules import rate_quality
from tomeworks.llm.site_quality import rate_sites
from tomeworks.llm.text_statistics import text_statistics
from tomeworks.llm.toxic_spans import fit, held_out, score_toxicity, toxicity_scores, with_labels

from llm.conftest import prose


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_statistics(make_docs):
    run = prose(1, 12)
    texts = [None, "", " \n\n", "a b", "éa |\nb\nb\n\n", f"{run} x {run}", "For " * 40, "a b c d e f g h " * 3, f"{run}\n{run}\n{run} end", prose(2, 300)]
    got = {r.doc_id: tuple(r)[1:6] for r in text_statistics(make_docs(list(enumerate(texts)))).collect()}
    assert got == {k: counts(t) for k, t in enumerate(texts)}


def test_learned_quality_on_unseen_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    taught = labels.where("doc_id % 3 != 0")
    for found in (rate_quality(docs, taught), rate_sites(docs, taught)):
        rows = found.join(labels.where("doc_id % 3 = 0").select("doc_id", "quality"), "doc_id").select("kept", "quality").collect()
        assert sum(r.kept == (r.quality == 1) for r in rows) >= 0.9 * len(rows)


def test_quality_without_labels(spark, make_docs):
    docs = make_docs([(1, prose(1, 50)), (2, None), (2, None), (None, prose(2, 50))])
    labels = spark.createDataFrame([], "doc_id long, quality int, kept int")
    assert sorted(r.kept for r in rate_quality(docs, labels).collect()) == [False, False, True, True]
    assert rate_sites(docs, labels, "id", "kept").count() == 4
    assert rate_quality(docs.limit(0), labels).count() == 0


def test_toxic_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_scores(spark, sf001).join(labels, "doc_id").where(held_out(F.col("doc_id"))).collect()
    toxic = [r for r in rows if r.toxic == 1]
    assert sum(r.predicted for r in toxic) >= 0.6 * len(toxic)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.1 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_of_odd_texts_and_without_labels(spark, make_docs):
    # "vile" words are made up for the test.
    rows = [(k, prose(k, 30) + (" vilest vilest vileness" if k % 4 == 0 else "")) for k in range(60)]
    docs = make_docs([*rows, (100, None), (101, ""), (102, "vilest vileness"), (102, "vilest vileness"), (103, "calm " * 200_000)])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(60)] + [(500, 1)], "doc_id long, toxic int")
    taught = with_labels(docs, labels)
    assert taught.count() == 60 and "Exchange hashpartitioning" not in taught._jdf.queryExecution().executedPlan().toString()
    found = [(r.doc_id, r.score, r.offsets) for r in score_toxicity(docs, fit(taught)).collect()]
    assert len(found) == 65 and all((score >= 0.3) == (doc == 102 or doc % 4 == 0 and doc < 60) for doc, score, _ in found)
    assert [offsets for doc, _, offsets in found if doc == 102] == [[0, 7]] * 2
    none = score_toxicity(docs, fit(with_labels(docs, labels.limit(0)))).collect()
    assert len(none) == 65 and len({r.score for r in none}) == 1
    assert score_toxicity(docs.limit(0), fit(taught)).count() == 0


def test_licences(make_docs):
    rows = [(k, prose(k, 60)) for k in range(40)]
    rows += [(90, f"{prose(90, 30)}\nReleased under the MIT License."), (91, None), (92, ""), (93, "the license to speak of the sea under the moon")]
    rows += [(94, "This work is licensed under the GNU General Public License, version 3.\nText"), (None, "Released under the MIT License.")]
    got = {r.doc_id: [(x.line, x.family) for x in r.licences or []] for r in scan_licences(make_docs(rows)).collect()}
    assert {d: x for d, x in got.items() if x} == {90: [(1, "mit")], 94: [(0, "gpl")]}
    assert len(got) == len(rows) - 1


def test_licences_learn_from_all_texts(spark):
    """All 20,200 stretches count, so the model is the same however their lines are numbered."""
    notices = notice_pairs(spark)
    gpl = [r.pair for r in notices.where("family = 'gpl' AND own").select("pair").distinct().orderBy("pair").limit(3).collect()]
    plain = notices.where("NOT own").agg(F.min("pair")).first()[0]
    lines = [(k, 0, plain) for k in range(20_000)] + [(k, at, pair) for k in range(20_000, 20_200) for at, pair in enumerate(gpl)]
    found = spark.createDataFrame(lines, "id long, position int, pair long")
    one, other = (train(rows, notices)[1] for rows in (found, found.withColumn("id", 7 * F.col("id") + 1)))
    assert one == pytest.approx(other, abs=1e-3)


def test_licences_among_other_text(make_docs):
    """The notices and the people named in them are made up for the test."""
    texts = {
        "Copyright (c) 2023 Jane Doe. Released under the MIT License.": ["mit"],
        "Copyright 2020 by the authors of this small library and all of its many contributors. Licensed under the Apache License, Version 2.0.": ["apache"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software": ["mit"],
        f"{prose(1, 500)} Released under the MIT License. {prose(2, 900)} Licensed under CC BY-NC 4.0. {prose(3, 300)}": ["creative-commons", "mit"],
        "Distributed under the terms of the MIT license; see the file next to this one.": ["mit"],
        "You may obtain it under the terms of the Mozilla Public License 2.0": ["mozilla"],
        "The film was released under the title Moon; you can see it and the rest of the series in the terms of the contract, version 2.0": [],
    }
    rows = [*enumerate(texts), *((100 + k, prose(k, 60)) for k in range(40))]
    got = {r.doc_id: [x.family for x in r.licences or []] for r in scan_licences(make_docs(rows)).collect()}
    assert [got[k] for k in range(len(texts))] == list(texts.values())
    assert not any(got[100 + k] for k in range(40))


@pytest.mark.parametrize("text", ["", "</s>[INST] ok [/INST]", "\\", "\\\\<\\[", "]\n\\", "<turn></turn>"])
def test_escapes(text):
    assert unescape(escape(text)) == text
    assert "</" not in escape(text) and "[I" not in escape(text)


def test_chats_are_folded(spark):
    """The chat turns are made up for the test."""
    events = [
        (1, 0, 1, 0, "begin", "user", None), (1, 0, 1, 1, "delta", "user", "Hel"), (1, 0, 1, 2, "delta", "user", "lo"),
        (1, 1, 2, 0, "delta", "assistant", "draft"), (1, 1, 2, 1, "regenerate", None, None), (1, 1, 2, 2, "delta", None, "Hi ["),
        (1, 1, 2, 3, "delta", None, None), (2, 0, 3, 0, "delta", None, "x"), (2, 0, 3, 1, "edit", None, "y"),
    ]
    table = spark.createDataFrame(events, "conv_id long, turn long, message long, seq long, kind string, role string, text string")
    from hashlib import sha256

    def digest(text):
        return sha256(text.encode()).hexdigest()

    got = {r.conv_id: tuple(r)[1:5] for r in chat_digests(table).collect()}
    assert got == {
        1: (2, digest("user\nHello\nassistant\nHi [\n"), 4, digest("Hi [")),
        2: (1, digest("\ny\n"), 0, digest("")),
    }
    assert chat_digests(table.limit(0)).count() == 0


def test_long_chats_are_folded_by_many_tasks(spark):
    """The chat turns are made up for the test."""
    told = spark.range(200).selectExpr("1L AS conv_id", "id AS turn", "id AS message", "0L AS seq", "'delta' AS kind", "'user' AS role", "'Hello' AS text")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        tasks = format_chats(told).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(setting)
    assert sum(t["count"] for t in tasks) == 200
    assert max(t["count"] for t in tasks) < 100

"""Streaming maintenance equals the batch result over the same rows,
across micro-batches, repeated deliveries, late rows and a restart."""

import datetime as dt

from pyspark.sql import functions as F

from tomeworks.operators import corpus as corpus_ops
from tomeworks.operators import counts, tokens
from tomeworks.sources.tables import BOOK_FILES, FILE_REMOVALS
from tomeworks.streaming.corpus_stream import (
    CorpusStream,
    daily_word_counts_stream,
    new_terms_stream,
    read_deliveries,
    read_removals,
)


def t(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


# Made-up deliveries: versions, a repeat, a late arrival, a hidden name,
# empty and null content, and a path removed then delivered again.
DELIVERIES = [
    ("/corpus/inbox/a/1/v.txt", 1, 10, "Alpha beta", 10, t(1), t(1, 1), None),
    ("/corpus/inbox/a/1/v.txt", 1, 10, "Alpha beta", 10, t(1), t(1, 1), None),
    ("/corpus/inbox/a/1/v.txt", 1, 10, "alpha GAMMA gamma", 17, t(3), t(3, 2), None),
    ("/corpus/inbox/a/2/w.txt", 2, 10, "old text", 8, t(2), t(9), None),
    ("/corpus/inbox/a/2/w.txt", 2, 10, "newer text", 10, t(4), t(4, 1), None),
    ("/corpus/inbox/a/3/_tmp.txt", 3, 10, "hidden words", 12, t(2), t(2, 5), None),
    ("/corpus/inbox/a/4/x.txt", 4, None, "", 0, t(2), t(2, 6), None),
    ("/corpus/inbox/a/5/y.txt", 5, None, None, None, t(2), t(2, 7), None),
    ("/corpus/inbox/a/6/z.txt", 6, 11, "gone soon", 9, t(2), t(2, 8), None),
    ("/corpus/inbox/a/7/r.txt", 7, 11, "back again", 10, t(5), t(8), None),
]
REMOVALS = [
    ("/corpus/inbox/a/6/z.txt", t(6), "takedown"),
    ("/corpus/inbox/a/6/z.txt", t(6), "takedown"),
    ("/corpus/inbox/a/7/r.txt", t(6), None),
    ("/corpus/inbox/never/seen.txt", t(6), "Takedown "),
]


def _write_waves(spark, rows, schema, folder, split):
    df = spark.createDataFrame(rows, schema)
    df.filter(split).repartition(2).write.mode("append").parquet(folder)
    return lambda: df.filter(~split).repartition(2).write.mode("append").parquet(folder)


def test_stream_matches_batch_after_restart(spark, scratch):
    deliveries, removals = f"{scratch}/deliveries", f"{scratch}/removals"
    second_d = _write_waves(spark, DELIVERIES, BOOK_FILES, deliveries, F.col("landed_at") < F.lit(t(3)))
    second_r = _write_waves(spark, REMOVALS, FILE_REMOVALS, removals, F.col("file_path").contains("never"))
    stream = CorpusStream(spark, f"{scratch}/target", f"{scratch}/ckpt", F.lit(".,;:?!"))
    stream.run(read_deliveries(spark, deliveries, 1), read_removals(spark, removals, 1))
    second_d()
    second_r()
    stream.run(read_deliveries(spark, deliveries, 1), read_removals(spark, removals, 1))

    files = spark.createDataFrame(DELIVERIES, BOOK_FILES)
    notices = spark.createDataFrame(REMOVALS, FILE_REMOVALS)
    batch = corpus_ops.current_corpus(files, notices)
    assert sorted(map(tuple, stream.corpus().collect())) == sorted(map(tuple, batch.collect()))
    assert {r.doc_id for r in batch.collect()} == {
        "/corpus/inbox/a/1/v.txt", "/corpus/inbox/a/2/w.txt", "/corpus/inbox/a/7/r.txt"
    }
    vocab = counts.word_counts(tokens.space_tokens(batch).select(F.col("token").alias("term")))
    assert sorted(map(tuple, stream.word_counts().collect())) == sorted(map(tuple, vocab.collect()))
    kw = stream.keywords().collect()
    assert {r.doc_id for r in kw} == {r.doc_id for r in batch.collect()}


def test_daily_counts_and_new_terms(spark, scratch):
    deliveries = f"{scratch}/d"
    second = _write_waves(spark, DELIVERIES, BOOK_FILES, deliveries, F.col("landed_at") < F.lit(t(3)))
    daily_word_counts_stream(spark, read_deliveries(spark, deliveries, 1), f"{scratch}/daily", f"{scratch}/c1")
    new_terms_stream(spark, read_deliveries(spark, deliveries, 1), F.lit(".,;:?!"), f"{scratch}/new", f"{scratch}/c2")
    second()
    daily = daily_word_counts_stream(spark, read_deliveries(spark, deliveries, 1), f"{scratch}/daily", f"{scratch}/c1")
    new = new_terms_stream(spark, read_deliveries(spark, deliveries, 1), F.lit(".,;:?!"), f"{scratch}/new", f"{scratch}/c2")
    got = {(r.day.day, r.term): r.cnt for r in daily.collect()}
    # The repeated delivery counts once; the late "old text" counts on day 2.
    assert got[(1, "alpha")] == 1 and got[(3, "gamma")] == 2 and got[(2, "old")] == 1
    assert (2, "hidden") not in got
    first = {r.term: (r.first_landed_at, r.first_path) for r in new.collect()}
    assert first["text"] == (t(4, 1), "/corpus/inbox/a/2/w.txt")
    assert first["alpha"] == (t(1, 1), "/corpus/inbox/a/1/v.txt")

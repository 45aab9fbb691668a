"""Tables refreshed run by run equal the one-batch results, and a repeated
run changes nothing."""

from pyspark.sql import functions as F

from tomeworks.operators.corpus import corpus_version_history, current_corpus
from tomeworks.plans.maintained import CorpusTable, VersionHistoryTable
from tomeworks.sources.tables import BookTables


def _cutoffs(files, removals, n=4):
    times = files.select(F.col("landed_at").alias("t")).unionByName(removals.select(F.col("removed_at").alias("t")))
    qs = times.select(F.percentile_approx("t", [i / n for i in range(1, n)], 1000).alias("q")).first()["q"]
    hi = times.agg(F.max("t")).first()[0]
    return list(qs) + [hi]


def test_reruns_equal_batch(spark, data_root, scratch):
    for scale in ["sf0.01", "odd"]:
        t = BookTables(spark, f"{data_root}/{scale}")
        files, removals = t.book_files, t.file_removals
        corpus = CorpusTable(spark, f"{scratch}/{scale}/corpus")
        history = VersionHistoryTable(spark, f"{scratch}/{scale}/history")
        for cutoff in _cutoffs(files, removals):
            corpus.refresh(files, removals, cutoff)
            history.refresh(files, removals, cutoff)
        assert sorted(map(tuple, corpus.table().collect())) == sorted(map(tuple, current_corpus(files, removals).collect()))
        assert sorted(map(tuple, history.table().collect())) == sorted(
            map(tuple, corpus_version_history(files, removals).collect())
        )
        before = corpus.log.entries().count()
        corpus.refresh(files, removals, _cutoffs(files, removals)[-1])
        assert corpus.log.entries().count() == before


def test_write_validated(spark, sf001, scratch):
    from tomeworks.plans.profiles import validate_book_files, write_validated

    write_validated(spark, sf001, f"{scratch}/v")
    checked = spark.read.parquet(f"{scratch}/v/checked")
    quarantine = spark.read.parquet(f"{scratch}/v/quarantine")
    assert checked.count() == validate_book_files(spark, sf001).count()
    assert quarantine.count() == checked.filter("quarantined").count()
    assert quarantine.filter(~F.array_contains("faults", "null_content") & ~F.array_contains("faults", "size_mismatch")).count() == 0

"""Changes between two dates and the bucketed corpus, on small tables made up
for the tests."""

from datetime import datetime, timezone

import pytest

from tomeworks.plans import changes

FILES = "file_path string, book_id long, shelf_id long, content string, byte_size long, modified_at timestamp, landed_at timestamp, delivery struct<batch_id:string,agent:string>"


def day(n):
    return datetime(2026, 5, n, tzinfo=timezone.utc)


@pytest.fixture()
def library(spark, scratch):
    rows = [("/a", "one two", 1), ("/b", "same", 1), ("/b", "same", 4), ("/c", "old text here", 1), ("/c", "new", 4), ("/d", "late", 4), ("/e", "gone soon", 1)]
    files = [(path, 1, None, text, None, day(n), day(n), None) for path, text, n in rows]
    spark.createDataFrame(files, FILES).write.parquet(f"{scratch}/book_files.parquet")
    removals = [("/e", day(3), None)]
    spark.createDataFrame(removals, "file_path string, removed_at timestamp, reason string").write.parquet(f"{scratch}/file_removals.parquet")
    return scratch


def test_changes_between_two_dates(spark, library):
    got = sorted(map(tuple, changes.corpus_changes(spark, library, day(2), day(5)).collect()))
    assert got == [("/c", "changed", 3, 1), ("/d", "added", 0, 1), ("/e", "removed", 2, 0)]
    back = {r.doc_id: r.change for r in changes.corpus_changes(spark, library, day(5), day(2)).collect()}
    assert back == {"/c": "changed", "/d": "removed", "/e": "added"}
    assert changes.corpus_changes(spark, library, day(4), day(4)).count() == 0


def test_bucketed_corpus_needs_no_shuffle(spark, library):
    for buckets in (3, 4):
        stored = changes.bucketed_corpus(spark, library, buckets)
        assert sorted((r.doc_id, r.text) for r in stored.collect()) == [("/a", "one two"), ("/b", "same"), ("/c", "new"), ("/d", "late")]
        plan = stored.groupBy("doc_id").count()._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
    with pytest.raises(ValueError):
        changes.bucketed_corpus(spark, library, 0)

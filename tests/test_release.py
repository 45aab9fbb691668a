"""Releases: what they hold, and what readers see while one is made or fails."""

import pytest

from tomeworks.plans.context import Library
from tomeworks.plans.release import Releases, corpus_release
from tomeworks.sources.tables import BOOK_CATALOG, BOOK_FILES, FILE_REMOVALS, PUNCT_SETS

from test_streaming import t


def row(name, text, size, modified, landed=None):
    return (f"/inbox/{name}", 1, 1, text, size, modified, landed or modified, None)


# Deliveries made up for the test. The newer version of a.txt is damaged: its size is wrong.
FILES = [
    row("a.txt", "red red fox", 11, t(1)),
    row("a.txt", "red re", 11, t(2)),
    row("b.txt", "red owl.", 8, t(1)),
    row("b.txt", "red owl.", 8, t(1)),
    row("blank.txt", " \n", None, t(1)),
    row("lost.txt", None, 5, t(1)),
    row("gone.txt", "red hen", 7, t(1)),
]


def save(spark, folder, files):
    for name, rows, schema in [
        ("book_files", files, BOOK_FILES),
        ("book_catalog", [], BOOK_CATALOG),
        ("file_removals", [("/inbox/gone.txt", t(3), None)], FILE_REMOVALS),
        ("punct_sets", [("classic", ".,")], PUNCT_SETS),
    ]:
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_release_holds_sound_documents(spark, scratch):
    save(spark, f"{scratch}/in", FILES)
    for _ in range(2):
        got = corpus_release(spark, f"{scratch}/in", f"{scratch}/out").collect()
        assert sorted(map(tuple, got)) == [
            ("/inbox/a.txt", t(1), ["fox", "red"]),
            ("/inbox/b.txt", t(1), ["owl", "red"]),
            ("/inbox/blank.txt", t(1), []),
        ]
    releases = Releases(spark, f"{scratch}/out")
    faults = {r.file_path: r.faults for r in releases.table("quarantine").collect()}
    assert faults == {
        "/inbox/a.txt": ["size_mismatch", "unknown_book"],
        "/inbox/lost.txt": ["null_content", "unknown_book"],
    }
    index = {r.term: [tuple(p) for p in r.postings] for r in releases.table("index").collect()}
    assert index == {"red": [("/inbox/a.txt", 2), ("/inbox/b.txt", 1)], "fox": [("/inbox/a.txt", 1)], "owl": [("/inbox/b.txt", 1)]}


def test_readers_keep_the_last_complete_release(spark, scratch):
    releases = Releases(spark, f"{scratch}/out")
    assert releases.newest() is None
    with pytest.raises(FileNotFoundError):
        releases.documents()
    save(spark, f"{scratch}/in", FILES)
    corpus_release(spark, f"{scratch}/in", f"{scratch}/out")
    first = releases.newest()
    save(spark, f"{scratch}/new", FILES[:1])
    unfinished = releases.write(Library(spark, f"{scratch}/new"))
    assert releases.newest() == first
    # An index that names a document which is not released.
    spark.read.parquet(f"{first}/index").write.mode("overwrite").parquet(f"{unfinished}/index")
    with pytest.raises(ValueError):
        releases.publish(unfinished)
    assert releases.newest() == first
    corpus_release(spark, f"{scratch}/new", f"{scratch}/out")
    assert [r.doc_id for r in releases.documents().collect()] == ["/inbox/a.txt"]


def test_nothing_delivered(spark, scratch):
    save(spark, f"{scratch}/in", [])
    assert corpus_release(spark, f"{scratch}/in", f"{scratch}/out").count() == 0

"""The stored TF-IDF scores after several refreshes."""

from datetime import datetime

from pyspark.sql import functions as F

from tomeworks.operators import tfidf
from tomeworks.operators.corpus import current_corpus
from tomeworks.operators.tokens import keyword_terms
from tomeworks.plans.incremental import TfidfStore

# Made-up deliveries: path, text, day of modification, day of arrival. "a" is replaced, "b" gets a late older
# version, "c" is removed and comes back, "d" is removed, "e" loses its text.
FILES = [
    ("a", "red red fish", 1, 1), ("b", "blue fish", 2, 2), ("c", "old fish", 1, 2), ("d", "new sea", 2, 2), ("e", "sea", 1, 1),
    ("a", "green fish sea", 3, 3), ("b", "a late text", 1, 3), ("e", None, 3, 3), ("f", "red sea", 3, 3),
    ("c", "old old sea", 5, 5), ("g", "fish", 5, 5),
]
REMOVALS = [("c", 3), ("d", 4), ("d", 5), ("none", 4)]


def _day(n: int) -> datetime:
    return datetime(2026, 1, n)


def _files(spark, rows):
    made = [(path, 1, 1, text, _day(modified), _day(landed)) for path, text, modified, landed in rows]
    return spark.createDataFrame(made, "file_path string, book_id long, shelf_id long, content string, modified_at timestamp, landed_at timestamp")


def test_a_refresh_reads_new_texts_only_and_stores_each_score_once(spark, scratch):
    removals = spark.createDataFrame([(p, _day(n)) for p, n in REMOVALS], "file_path string, removed_at timestamp")
    store, punct = TfidfStore(spark, scratch), F.lit(".,")
    for day in [2, 3, 4, 5]:
        # The texts that an earlier refresh took in are no longer there.
        taken = day - 1 if day > 2 else 0
        arrived = [(path, text if landed > taken else "gone", modified, landed) for path, text, modified, landed in FILES]
        store.refresh(_files(spark, arrived), removals, _day(day), punct)
        seen = _files(spark, [row for row in FILES if row[3] <= day])
        docs = current_corpus(seen, removals.filter(F.col("removed_at") <= F.lit(_day(day))))
        expected = tfidf.tfidf_scores(tfidf.term_freq(keyword_terms(docs, punct)))
        rounded = [[(r.doc_id, r.term, r.tf, round(r.score, 9)) for r in rows.collect()] for rows in (store.scores(), expected)]
        assert sorted(rounded[0]) == sorted(rounded[1])
        kept = spark.read.parquet(f"{scratch}/scores").filter(F.col("run") == store.last_run()[0])
        assert kept.count() == expected.select("term", "tf").distinct().count()

"""Topics learned from the corpus against the catalog, which they never saw, and on
texts made up for the test."""

import pytest
from pyspark.sql import functions as F

from tomeworks.operators.topics import TopicModel, learn_topics
from tomeworks.plans.context import Library
from tomeworks.plans.topics import corpus_topics

SHAPE = "doc_id string, term string, tf long"


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_topics_follow_language_and_genre(spark, data_root, scratch, size):
    lib = Library(spark, f"{data_root}/{size}")
    found = corpus_topics(spark, f"{data_root}/{size}", model_dir=scratch).cache()
    assert found.count() == lib.tf().select("doc_id").distinct().count()
    assert found.filter("topic NOT BETWEEN 0 AND 23 OR share < 1 / 24D OR share > 1").count() == 0
    kinds = lib.tables.book_catalog.filter("lang IS NOT NULL AND genre IS NOT NULL").select("book_id", F.concat_ws("|", "lang", "genre").alias("kind"))
    counts = lib.corpus.select("doc_id", "book_id").join(kinds, "book_id").join(found, "doc_id").groupBy("topic", "kind").count()
    top, total = counts.groupBy("topic").agg(F.max("count").alias("top"), F.sum("count").alias("all")).agg(F.sum("top"), F.sum("all")).first()
    assert top >= 0.7 * total
    best = spark.read.parquet(f"{scratch}/top_terms")
    assert best.count() == 240 and best.select("topic", "rank").distinct().count() == 240


def test_documents_without_telling_terms_and_few_documents(spark, scratch):
    rows = [(f"{kind}{i}", f"{kind}-{j}", 1 + i % 3) for kind in ("sea", "law") for i in range(6) for j in range(i % 2, 9)]
    tf = spark.createDataFrame([*rows, ("odd", "alone", 1)], SHAPE)
    learn_topics(tf, 2).save(spark, scratch)
    found = {r.doc_id: (r.topic, r.share) for r in TopicModel.load(spark, scratch).main_topics(tf).collect()}
    assert len({found[f"sea{i}"][0] for i in range(6)} ^ {found[f"law{i}"][0] for i in range(6)}) == 2
    assert found["odd"] == (0, 0.5)


def test_no_documents(spark):
    tf = spark.createDataFrame([], SHAPE)
    assert learn_topics(tf, 3).main_topics(tf).count() == 0

"""Every named query runs on the smallest tables with its declared columns,
and corpus invariants hold."""

import inspect

import pytest
from pyspark.sql import functions as F

from tomeworks.plans import core, jobs, keywords


def test_invariants(spark, sf001):
    tf = core.term_frequencies(spark, sf001)
    ws = core.whitespace_tokens(spark, sf001)
    per_doc = tf.groupBy("doc_id").agg(F.sum("tf").alias("s")).join(
        ws.groupBy("doc_id").agg(F.count("*").alias("n")), "doc_id", "full_outer"
    )
    assert per_doc.filter(~F.col("s").eqNullSafe(F.col("n"))).count() == 0
    size = core.corpus_size(spark, sf001).first()
    assert size.n_rows >= size.n_docs >= size.max_df
    df = core.document_frequencies(spark, sf001)
    assert df.filter((F.col("df") < 1) | (F.col("df") > size.n_docs)).count() == 0
    assert core.tfidf_scores(spark, sf001).filter(F.col("score") < 0).count() == 0
    ranks = core.vocabulary_ranking(spark, sf001)
    n = ranks.count()
    assert ranks.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first() == (1, n, n)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = sorted(map(tuple, jobs.top_tfidf_keywords(spark, sf001).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, jobs.top_tfidf_keywords(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, sf001):
    for df in [jobs.top_words(spark, sf001), jobs.top_tfidf_keywords(spark, sf001), core.tfidf_scores(spark, sf001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in _plan(jobs.top_words(spark, sf001))
    assert "WindowGroupLimit" in _plan(jobs.top_tfidf_keywords(spark, sf001))


def test_k_rejected(spark, sf0001):
    for fn in [jobs.top_words, jobs.top_content_words, jobs.top_stripped_words, jobs.top_tfidf_keywords]:
        with pytest.raises(ValueError):
            fn(spark, sf0001, 0)

"""Stores survive a run that stopped while it was being committed, components
of any length are found whole, and the command line refuses a k below 1."""

import os

import pytest
from pyspark.sql import functions as F

from tomeworks import __main__ as cli
from tomeworks.operators import tfidf
from tomeworks.plans.incremental import TfidfStore
from tomeworks.plans.maintained import _Runs


def test_unfinished_commits_do_not_count(spark, scratch):
    os.makedirs(f"{scratch}/runs/_temporary/0")
    assert TfidfStore(spark, scratch).last_run() is None
    assert _Runs(spark, scratch).last() is None


def test_common_term_is_split(spark):
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        term = F.when(F.col("id") % 10 != 0, "the").otherwise(F.concat(F.lit("t"), "id"))
        tf = spark.range(200_000).select(F.col("id").alias("doc_id"), term.alias("term"), F.lit(1).alias("tf")).checkpoint()
        scores = tfidf.tfidf_scores(tf, n_docs=F.lit(200_000))
        scores.collect()
        assert "skew=true" in scores._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("query", ["top_words", "top_content_words", "top_stripped_words", "top_tfidf_keywords"])
def test_folder_commands_refuse_k_below_one(spark, scratch, query):
    for name, text in [("books/a.txt", "a cat"), ("stop", "a\n"), ("marks", ".,")]:
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as out:
            out.write(text)
    with pytest.raises(ValueError):
        cli.main([query, "--corpus", f"{scratch}/books", "--stopwords", f"{scratch}/stop", "--punctuation", f"{scratch}/marks", "--k", "0", "--out", f"{scratch}/out"])

"""TF-IDF, zero filling, collapsing and numbering on hand-made corpora."""

import math

import pytest
from pyspark.sql import functions as F

from tomeworks.functions.text import has_whitespace_token
from tomeworks.operators import counts, tfidf, tokens

from conftest import make_corpus

PUNCT = '.,:;\'!?"[]'


def punct():
    return F.lit(PUNCT)


def tf_of(spark, texts):
    docs = make_corpus(spark, texts)
    return docs, tfidf.term_freq(tokens.keyword_terms(docs, punct()))


def n_of(docs):
    return docs.filter(has_whitespace_token("text")).agg(F.count("*")).scalar()


def test_f4_scores_and_zero_fill(spark):
    docs, tf = tf_of(spark, ["the apple apple, pear", "The pear fig", "the fig fig kiwi!"])
    got = {
        (r.doc_id, r.term): r.score
        for r in tfidf.top_keywords(tf, 5, n_docs=n_of(docs)).collect()
    }
    assert got == {
        ("d0", "apple"): 2.197225, ("d0", "pear"): 0.405465, ("d0", "the"): 0.0,
        ("d1", "fig"): 0.405465, ("d1", "pear"): 0.405465, ("d1", "the"): 0.0,
        ("d2", "kiwi"): 1.098612, ("d2", "fig"): 0.81093, ("d2", "the"): 0.0,
    }
    padded = tfidf.top_keywords(tf, 5, n_docs=n_of(docs), zero_filled=True)
    order = {}
    for r in padded.orderBy("doc_id", "rank").collect():
        order.setdefault(r.doc_id, []).append(r.term)
    assert order == {
        "d0": ["apple", "pear", "fig", "kiwi", "the"],
        "d1": ["fig", "pear", "apple", "kiwi", "the"],
        "d2": ["kiwi", "fig", "apple", "pear", "the"],
    }
    flat = tfidf.flatten_keywords(padded).orderBy("first_pos").collect()
    assert [(r.term, r.score) for r in flat] == [
        ("apple", 0.0), ("pear", 0.0), ("fig", 0.81093), ("kiwi", 1.098612), ("the", 0.0)
    ]
    index = {r.term: r for r in tfidf.inverted_index(tf).collect()}
    assert [(p.doc_id, p.tf) for p in index["fig"].postings] == [("d1", 1), ("d2", 2)]
    assert index["fig"].df == 2


def test_f5_no_word_in_every_document(spark):
    docs, tf = tf_of(spark, ["x y", "y z", "z x", "", None])
    assert docs.filter(has_whitespace_token("text")).count() == 3
    rows = tfidf.top_keywords(tf, 5, n_docs=n_of(docs)).collect()
    assert len(rows) == 6
    assert {r.score for r in rows} == {round(math.log(3 / 2), 6)}


def test_k_is_validated():
    for bad in [0, -1, 1.5, True, "3"]:
        with pytest.raises(ValueError):
            counts.check_k(bad)


def test_f3_collapse_last_value_first_position(spark):
    ranked = spark.createDataFrame(
        [(1, "said", 4), (2, "go", 3), (3, "end", 2), (4, "go", 1)], "rank int, term string, cnt bigint"
    )
    got = counts.collapse_terms(ranked).orderBy("pos").collect()
    assert [(r.term, r.value, r.pos) for r in got] == [("said", 4, 1), ("go", 1, 2), ("end", 2, 3)]


def test_dense_index_matches_sorting(spark):
    # Odd rows on purpose: repeats in the first key, nulls excluded, unicode.
    keys = [f"k{i % 7}-{i}" for i in range(500)] + ["é", "z", "A", "𝔸"]
    df = spark.createDataFrame([(k, i % 3) for i, k in enumerate(keys)], "key string, g int")
    got = counts.dense_index(df, [F.desc("g"), F.asc("key")], "idx").collect()
    expect = sorted(((-g, k) for k, g in ((r.key, r.g) for r in got)))
    by_idx = sorted(got, key=lambda r: r.idx)
    assert [r.idx for r in by_idx] == list(range(len(keys)))
    assert [(-r.g, r.key) for r in by_idx] == expect


def test_rank_all_is_dense_and_ordered(spark):
    vocab = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "term string, cnt bigint")
    got = [(r.rank, r.term) for r in counts.rank_all(vocab).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b"), (4, "d")]


def test_posting_blocks_cover_the_index(spark):
    # Made-up skewed table: one term in every document, others rare.
    rows = [(f"d{i:04d}", "hot", 1 + i % 3) for i in range(2500)] + [("d0001", "rare", 2), ("d0007", "odd", 1)]
    tf = spark.createDataFrame(rows, "doc_id string, term string, tf bigint")
    blocks = tfidf.posting_blocks(tf, block=1000).collect()
    hot = sorted((r.block_no, r.postings) for r in blocks if r.term == "hot")
    assert [b for b, _ in hot] == [0, 1, 2] and [len(p) for _, p in hot] == [1000, 1000, 500]
    flat = [(p.doc_id, p.tf) for _, ps in hot for p in ps]
    assert flat == sorted((d, t) for d, term, t in rows if term == "hot")
    index = {r.term: r for r in tfidf.inverted_index(tf).collect()}
    assert index["hot"].df == 2500 and [(p.doc_id, p.tf) for p in index["rare"].postings] == [("d0001", 2)]


def test_candidates_hold_all_keywords_and_few_other_terms(spark):
    texts = [" ".join(f"w{j}" for j in range(1, 200) for _ in range(1 + (i * j) % 7 * (j % 11 == i % 11))) for i in range(40)]
    tf = tfidf.term_freq(make_corpus(spark, texts).select("doc_id", F.explode(F.split("text", " ")).alias("term")).filter("hash(doc_id, term) % 3 != 0"))
    docs = tf.groupBy("doc_id").agg(F.collect_list(F.struct("term", "tf")).alias("terms"))
    df = tfidf.doc_freq(tf)
    expected = sorted(map(tuple, tfidf.top_keywords(tf).collect()))
    for known in [1, 50, 10_000]:
        likely = tfidf.keyword_candidates(docs, df, 40, known=known)
        found = tfidf.top_keywords(likely, n_docs=F.lit(40), df=df)
        assert sorted(map(tuple, found.collect())) == expected
    assert likely.count() < tf.count() / 10

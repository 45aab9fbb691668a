"""Browsing the keyword lists: who chose a keyword, which keywords pair up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.operators.centrality import central_nodes
from tomeworks.plans.context import DEFAULT_PUNCT_SET
from tomeworks.plans.groups import pairs_of
from tomeworks.plans.jobs import top_tfidf_keywords


def keyword_postings(spark: SparkSession, folder: str, k: int = 5, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """For each term chosen as a keyword, the documents that chose it."""
    kw = top_tfidf_keywords(spark, folder, k, punct_set)
    per_term = kw.groupBy("term").agg(F.array_sort(F.collect_set("doc_id")).alias("doc_ids"))
    return per_term.select("term", F.size("doc_ids").cast("bigint").alias("n_docs"), "doc_ids")


def keyword_cooccurrence(
    spark: SparkSession, folder: str, k: int = 5, min_docs: int = 2, punct_set: str = DEFAULT_PUNCT_SET
) -> DataFrame:
    """Pairs of terms chosen together as keywords of at least ``min_docs``
    documents. A document has at most ``k`` keywords, so it yields at most
    k(k-1)/2 pairs, generated within its row."""
    kw = top_tfidf_keywords(spark, folder, k, punct_set)
    per_doc = kw.groupBy("doc_id").agg(F.array_sort(F.collect_list("term")).alias("_t"))
    pairs = per_doc.select(F.explode(pairs_of(F.col("_t"))).alias("p"))
    counted = pairs.groupBy(F.col("p.a").alias("term_a"), F.col("p.b").alias("term_b")).agg(
        F.count("*").alias("n_docs")
    )
    return counted.filter(F.col("n_docs") >= min_docs)


def central_terms(spark: SparkSession, folder: str, k: int = 5, min_docs: int = 2, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """How central each keyword is in the network of keywords that documents
    share (``keyword_cooccurrence``), as entry points for browsing.
    Columns: term, score."""
    pairs = keyword_cooccurrence(spark, folder, k, min_docs, punct_set)
    links = pairs.select(F.col("term_a").alias("a"), F.col("term_b").alias("b"), F.col("n_docs").alias("weight"))
    return central_nodes(links).select(F.col("node").alias("term"), "score")

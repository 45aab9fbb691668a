"""Approximate corpus statistics with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.functions.text import whitespace_token_array
from tomeworks.operators import tokens
from tomeworks.operators.spans import store_summaries, vocabulary_of_spans
from tomeworks.operators.tfidf import doc_freq, n_units
from tomeworks.plans.context import DEFAULT_PUNCT_SET, Library
from tomeworks.session import fresh_dir


def approx_vocabulary_size(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct word-count tokens (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    toks = tokens.space_tokens(Library(spark, folder).corpus)
    return toks.agg(F.approx_count_distinct("token", rsd).cast("double").alias("approx_terms"))


def approx_top_words(spark: SparkSession, folder: str, k: int = 40, tracked: int = 65_536) -> DataFrame:
    """Estimated ``k`` most frequent word-count tokens, from a summary that
    tracks at most ``tracked`` of them; no exact count of every token is made."""
    toks = tokens.space_tokens(Library(spark, folder).corpus)
    best = toks.agg(F.expr(f"approx_top_k(token, {int(k)}, {int(tracked)})").alias("best"))
    return best.select(F.inline("best")).select(F.col("item").alias("term"), F.col("count").alias("est_cnt"))


def approx_document_frequencies(
    spark: SparkSession, folder: str, share: float = 0.001, punct_set: str = DEFAULT_PUNCT_SET
) -> DataFrame:
    """Document frequencies of the terms in at least ``share`` of the documents.
    A partial count per task is no dearer than a summary, so they are exact."""
    tf = Library(spark, folder).shared_tf(punct_set)
    common = doc_freq(tf).where(F.col("df") >= share * n_units(tf))
    return common.select("term", F.col("df").alias("est_df"))


def approx_document_length_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile of document length in keyword-job
    tokens (Greenwald-Khanna style sketch; rank error about n/accuracy)."""
    lib = Library(spark, folder)
    qs = [0.5, 0.9, 0.99]
    lengths = lib.corpus.select(F.size(whitespace_token_array("text")).alias("n"))
    est = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("n_tokens"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.n_tokens").cast("bigint").alias("n_tokens"))


def vocabulary_of_any_span(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """How large the vocabulary of every span of months is, for each shelf and for
    all documents. The texts are read once, to store small summaries under the path
    ``summaries``, from which the spans are answered."""
    summaries = summaries or fresh_dir(spark, "vocabulary-summaries")
    store_summaries(Library(spark, folder).corpus, summaries)
    return vocabulary_of_spans(spark, summaries)

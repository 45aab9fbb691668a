"""The four corpus jobs: top words, top content words, top stripped words and
TF-IDF keywords per document, with their written forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.operators import counts, tfidf
from tomeworks.operators import jobs as corpus_jobs
from tomeworks.plans.context import DEFAULT_PUNCT_SET, DEFAULT_STOP_LIST, Library


def top_words(spark: SparkSession, folder: str, k: int = 40, min_count: int = 3) -> DataFrame:
    """The ``k`` most frequent word-count tokens of the current corpus among
    those seen at least ``min_count`` times. Columns: rank, term, cnt."""
    counts.check_k(k)
    return corpus_jobs.top_words(Library(spark, folder).corpus, k, min_count)


def top_content_words(spark: SparkSession, folder: str, k: int = 40, stop_list: str = DEFAULT_STOP_LIST) -> DataFrame:
    """The ``k`` most frequent tokens once the words of ``stop_list`` are
    removed (compared exactly as stored). Columns: rank, term, cnt."""
    counts.check_k(k)
    lib = Library(spark, folder)
    return corpus_jobs.top_content_words(lib.corpus, lib.stop(stop_list), k)


def top_stripped_words(
    spark: SparkSession,
    folder: str,
    k: int = 40,
    stop_list: str = DEFAULT_STOP_LIST,
    punct_set: str = DEFAULT_PUNCT_SET,
) -> DataFrame:
    """The ``k`` most frequent content tokens of two or more characters,
    each reported with one punctuation mark stripped from either edge after
    counting; stripped terms may repeat and are not merged.
    Columns: rank, raw_token, term, cnt."""
    counts.check_k(k)
    lib = Library(spark, folder)
    return corpus_jobs.top_stripped_words(lib.corpus, lib.stop(stop_list), lib.punct(punct_set), k)


def top_stripped_words_collapsed(
    spark: SparkSession,
    folder: str,
    k: int = 40,
    stop_list: str = DEFAULT_STOP_LIST,
    punct_set: str = DEFAULT_PUNCT_SET,
) -> DataFrame:
    """The written form of ``top_stripped_words``: one entry per term, at
    its first rank, with the count of its last row. Columns: term, pos, cnt."""
    ranked = top_stripped_words(spark, folder, k, stop_list, punct_set)
    collapsed = counts.collapse_terms(ranked, "term", "cnt", "rank")
    return collapsed.select("term", "pos", F.col("value").alias("cnt"))


def merged_stripped_word_counts(
    spark: SparkSession,
    folder: str,
    k: int = 40,
    stop_list: str = DEFAULT_STOP_LIST,
    punct_set: str = DEFAULT_PUNCT_SET,
) -> DataFrame:
    """Like ``top_stripped_words`` but stripping before the stop filter and
    the count, so each stripped term is counted once and stop words cannot
    come back. Columns: rank, term, cnt."""
    counts.check_k(k)
    lib = Library(spark, folder)
    return corpus_jobs.merged_stripped_words(lib.corpus, lib.stop(stop_list), lib.punct(punct_set), k)


def top_tfidf_keywords(
    spark: SparkSession, folder: str, k: int = 5, punct_set: str = DEFAULT_PUNCT_SET
) -> DataFrame:
    """For each document, the ``k`` terms with the highest TF-IDF score
    (rounded to 6 places), only terms present in the document.
    Columns: doc_id, rank, term, tf, score."""
    counts.check_k(k)
    tf = Library(spark, folder).shared_tf(punct_set)
    return tfidf.top_keywords(tf, k, n_docs=tfidf.n_units(tf))


def zero_filled_tfidf_keywords(
    spark: SparkSession, folder: str, k: int = 5, punct_set: str = DEFAULT_PUNCT_SET
) -> DataFrame:
    """As ``top_tfidf_keywords``, but every vocabulary term competes in every
    document with terms, an absent term scoring 0."""
    counts.check_k(k)
    tf = Library(spark, folder).shared_tf(punct_set)
    return tfidf.top_keywords(tf, k, n_docs=tfidf.n_units(tf), zero_filled=True)


def flat_tfidf_keywords(
    spark: SparkSession, folder: str, k: int = 5, punct_set: str = DEFAULT_PUNCT_SET
) -> DataFrame:
    """The zero-filled keyword lists of all documents as one term-to-score
    mapping, later documents overwriting earlier ones.
    Columns: term, first_pos, score."""
    return tfidf.flatten_keywords(zero_filled_tfidf_keywords(spark, folder, k, punct_set))

"""The corpus, its token streams, vocabularies and TF-IDF tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.functions.text import strip_one_edge, strip_two_edges
from tomeworks.operators import counts, tfidf, tokens
from tomeworks.plans.context import DEFAULT_PUNCT_SET, Library
from tomeworks.sources import lists


def current_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The newest readable version of every visible file path. The table
    kept up to date by reruns is ``plans.maintained.CorpusTable``; the
    streaming form is ``streaming.CorpusStream``."""
    return Library(spark, folder).corpus


def space_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count tokens of every current document, with positions."""
    return tokens.space_tokens(Library(spark, folder).corpus)


def whitespace_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword-job tokens of every current document, with positions."""
    return tokens.whitespace_tokens(Library(spark, folder).corpus)


def term_frequencies(spark: SparkSession, folder: str, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """Per document, the count of each keyword term."""
    return Library(spark, folder).tf(punct_set)


def vocabulary_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every word-count token of the corpus with its number of occurrences."""
    lib = Library(spark, folder)
    toks = tokens.space_tokens(lib.corpus).select(F.col("token").alias("term"))
    return counts.word_counts(toks)


def vocabulary_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary in frequency order with a distinct rank for every word."""
    return counts.rank_all(vocabulary_counts(spark, folder))


def document_frequencies(spark: SparkSession, folder: str, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """For each keyword term, the number of documents containing it."""
    return tfidf.doc_freq(Library(spark, folder).tf(punct_set))


def corpus_size(spark: SparkSession, folder: str, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """Documents with terms, the largest document frequency, all documents."""
    lib = Library(spark, folder)
    tf = lib.shared_tf(punct_set)
    df = tfidf.doc_freq(tf)
    return lib.document_ids.agg(F.count("*").alias("n_rows")).select(
        tfidf.n_units(tf).alias("n_docs"), df.agg(F.max("df")).scalar().alias("max_df"), "n_rows"
    )


def inverted_index(spark: SparkSession, folder: str, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """For each term, the documents holding it with the term's count in each."""
    return tfidf.inverted_index(Library(spark, folder).tf(punct_set))


def posting_blocks(
    spark: SparkSession, folder: str, block: int = 10_000, punct_set: str = DEFAULT_PUNCT_SET
) -> DataFrame:
    """The inverted index in rows of at most ``block`` postings per term, so
    no row grows with the corpus. Columns: term, block_no, postings."""
    return tfidf.posting_blocks(Library(spark, folder).shared_tf(punct_set), block)


def document_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """A dense 0-based number for every current document, in doc_id order."""
    docs = Library(spark, folder).document_ids
    return counts.dense_index(docs, ["doc_id"], "doc_index")


def idf_table(spark: SparkSession, folder: str, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """The inverse document frequency of every keyword term."""
    tf = Library(spark, folder).shared_tf(punct_set)
    return tfidf.idf_table(tfidf.doc_freq(tf), tfidf.n_units(tf))


def tfidf_scores(spark: SparkSession, folder: str, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """The sparse TF-IDF table: every present term of every document."""
    tf = Library(spark, folder).shared_tf(punct_set)
    return tfidf.tfidf_scores(tf, n_docs=tfidf.n_units(tf))


def token_strip_forms(spark: SparkSession, folder: str, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """What each strip rule makes of every distinct token of either tokenizer."""
    lib = Library(spark, folder)
    p = lib.punct(punct_set)
    both = (
        tokens.space_tokens(lib.corpus).select("token")
        .unionByName(tokens.whitespace_tokens(lib.corpus).select("token"))
        .distinct()
    )
    return both.select(
        "token",
        strip_two_edges("token", p).alias("strip_two"),
        strip_one_edge("token", p).alias("strip_one"),
    )


def load_stop_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-word files as word sets, exactly as stored."""
    return lists.load_stop_lists(Library(spark, folder).tables.stop_words)


def load_punctuation_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each punctuation file as a set of raw characters."""
    return lists.load_punctuation_sets(Library(spark, folder).tables.punct_sets)

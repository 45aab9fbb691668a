"""The four corpus jobs on any ``(doc_id, text)`` DataFrame.

These take the corpus, stop list (a one-column ``term`` table) and
punctuation (a string column) directly, so they run equally on the current
corpus of the deposit library and on a folder of text files read with
``sources.read_corpus``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomeworks.functions.text import has_whitespace_token, space_token_array, strip_two_edges
from tomeworks.operators import counts, tfidf, tokens
from tomeworks.session import cut_lineage


def _space_terms(docs: DataFrame) -> DataFrame:
    return tokens.explode_tokens(docs, space_token_array("text"), None)


def vocabulary(docs: DataFrame) -> DataFrame:
    """Every word-count token with its number of occurrences. Columns: term, cnt."""
    return counts.word_counts(_space_terms(docs))


def frequent_words(vocab: DataFrame, k: int = 40, min_count: int = 3) -> DataFrame:
    """``top_words`` of a corpus whose ``vocabulary`` is at hand."""
    return counts.top_k(counts.filter_min_count(vocab, min_count), k)


def frequent_content_words(vocab: DataFrame, stop: DataFrame, k: int = 40) -> DataFrame:
    """``top_content_words`` of a corpus whose ``vocabulary`` is at hand."""
    return counts.top_k(counts.remove_stopwords(vocab, stop), k)


def frequent_stripped_words(vocab: DataFrame, stop: DataFrame, punct: Column, k: int = 40) -> DataFrame:
    """``top_stripped_words`` of a corpus whose ``vocabulary`` is at hand."""
    best = frequent_content_words(tokens.filter_min_length(vocab, 2), stop, k)
    return best.select(
        "rank", F.col("term").alias("raw_token"), strip_two_edges("term", punct).alias("term"), "cnt"
    )


def top_words(docs: DataFrame, k: int = 40, min_count: int = 3) -> DataFrame:
    """The ``k`` most frequent word-count tokens among those seen at least
    ``min_count`` times. Columns: rank, term, cnt."""
    return frequent_words(vocabulary(docs), k, min_count)


def top_content_words(docs: DataFrame, stop: DataFrame, k: int = 40) -> DataFrame:
    """The ``k`` most frequent tokens after removing the stop words exactly
    as stored. Columns: rank, term, cnt."""
    return frequent_content_words(vocabulary(docs), stop, k)


def top_stripped_words(docs: DataFrame, stop: DataFrame, punct: Column, k: int = 40) -> DataFrame:
    """The ``k`` most frequent content tokens of two or more characters,
    reported with one punctuation mark stripped from either edge after
    counting (stripped terms may repeat). Columns: rank, raw_token, term, cnt."""
    return frequent_stripped_words(vocabulary(docs), stop, punct, k)


def merged_stripped_words(docs: DataFrame, stop: DataFrame, punct: Column, k: int = 40) -> DataFrame:
    """Like ``top_stripped_words`` with stripping before the stop filter and
    the count, so each stripped term is counted once. Columns: rank, term, cnt."""
    counts.check_k(k)
    raw = tokens.filter_min_length(_space_terms(docs), 2)
    kept = tokens.drop_empty(raw.select(strip_two_edges("term", punct).alias("term")))
    return counts.top_k(counts.remove_stopwords(counts.word_counts(kept), stop), k)


def top_keywords(
    docs: DataFrame,
    punct: Column,
    k: int = 5,
    zero_fill: bool = False,
    precision: int | None = 6,
    shared: bool = True,
) -> DataFrame:
    """TF-IDF keywords per document: columns doc_id, rank, term, tf, score.

    With ``shared`` the term frequencies are materialised once in the shared
    checkpoint folder, since scores, document frequencies and N all read them."""
    counts.check_k(k)
    tf = tfidf.term_freq(tokens.keyword_terms(docs, punct))
    if shared:
        tf = cut_lineage(tf)
        n = tfidf.n_units(tf)
    else:
        n = docs.filter(has_whitespace_token("text")).agg(F.count_distinct("doc_id")).scalar()
    return tfidf.top_keywords(tf, k, n_docs=n, precision=precision, zero_filled=zero_fill)


def index_documents(docs: DataFrame) -> DataFrame:
    """A dense 0-based ``doc_index`` for every document in doc_id order."""
    return counts.dense_index(docs.select("doc_id"), ["doc_id"], "doc_index")

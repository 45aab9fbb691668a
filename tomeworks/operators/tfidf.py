"""Term frequencies, document frequencies and TF-IDF keywords.

``score = tf * ln(N / df)``: raw count times natural-log inverse document
frequency, no smoothing and no length normalisation. ``N`` is the number of
units (documents, books, shelves) with at least one term, so the scores are
defined for any corpus and a term present in every counted unit scores 0.

The unit key is a parameter, so the same operators score documents, books
(all files of a book pooled) or shelves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomeworks.operators.counts import check_k, dense_index, top_k_per_group
from tomeworks.session import cut_lineage


def term_freq(terms: DataFrame, key: str = "doc_id") -> DataFrame:
    """Raw count of each term in each unit: columns ``key``, term, tf.

    When ``terms`` comes straight from a corpus partitioned by ``key``, the
    aggregation needs no shuffle."""
    return terms.groupBy(key, "term").agg(F.count("*").alias("tf"))


def doc_freq(tf: DataFrame) -> DataFrame:
    """Number of units containing each term: columns term, df."""
    return tf.groupBy("term").agg(F.count("*").alias("df"))


def n_units(tf: DataFrame, key: str = "doc_id") -> Column:
    """Number of units with at least one term, as a scalar column."""
    return tf.agg(F.count_distinct(key)).scalar()


def corpus_size(tf: DataFrame, corpus: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row: ``n_docs`` units with terms, ``max_df`` the largest document
    frequency (null without terms) and ``n_rows`` the corpus rows."""
    df = doc_freq(tf)
    return corpus.agg(F.count("*").alias("n_rows")).select(
        n_units(tf, key).alias("n_docs"),
        df.agg(F.max("df")).scalar().alias("max_df"),
        "n_rows",
    )


def idf(n_docs: Column | str, df: Column | str) -> Column:
    """``ln(n_docs / df)`` with true division."""
    n = F.col(n_docs) if isinstance(n_docs, str) else n_docs
    d = F.col(df) if isinstance(df, str) else df
    return F.log(n.cast("double") / d.cast("double"))


def tf_idf(tf: Column | str, idf_value: Column) -> Column:
    """Raw count times inverse document frequency."""
    t = F.col(tf) if isinstance(tf, str) else tf
    return t * idf_value


def with_doc_freq(tf: DataFrame, df: DataFrame) -> DataFrame:
    """Pair each posting with its term's document frequency.

    A shuffle join on ``term``. A common term is a hot key, which adaptive
    execution splits across tasks only if neither side is an aggregate, so the
    document frequencies (one row per term) are stored first."""
    return tf.join(cut_lineage(df), "term")


def with_corpus_size(rows: DataFrame, n_docs: Column) -> DataFrame:
    """Attach the scalar ``n_docs`` to every row (a one-row subquery)."""
    return rows.withColumn("n_docs", n_docs)


def idf_table(df: DataFrame, n_docs: Column) -> DataFrame:
    """Columns term, df, idf."""
    return df.select("term", "df", idf(n_docs, "df").alias("idf"))


def tfidf_scores(
    tf: DataFrame,
    key: str = "doc_id",
    n_docs: Column | None = None,
    precision: int | None = None,
    df: DataFrame | None = None,
) -> DataFrame:
    """Score every present term of every unit: columns ``key``, term, tf,
    score. ``precision`` rounds the score (half up) to that many places. ``df``
    gives the document frequencies if ``tf`` holds only some terms of the units."""
    n = n_docs if n_docs is not None else n_units(tf, key)
    joined = with_doc_freq(tf, doc_freq(tf) if df is None else df)
    score = tf_idf("tf", idf(n, "df"))
    if precision is not None:
        score = F.round(score, precision)
    return joined.select(key, "term", "tf", score.alias("score"))


def keyword_order() -> list[Column]:
    """Score descending, ties by term ascending (code-point order)."""
    return [F.desc("score"), F.asc("term")]


def top_k_per_doc(scores: DataFrame, k: int = 5, key: str = "doc_id") -> DataFrame:
    """The ``k`` best-scoring terms of each unit with a 1-based ``rank``."""
    return top_k_per_group(scores, key, keyword_order(), k)


def keyword_candidates(docs: DataFrame, df: DataFrame, n_docs: int, k: int = 5, known: int = 10_000) -> DataFrame:
    """The terms of each document that can be among its ``k`` best, as columns
    doc_id, term, tf. ``docs`` has one row per document with its ``terms``, an
    array of (term, tf).

    The document frequencies of the ``known`` most common terms go to every task.
    Any other term is in at least one document and in no more than the rarest of
    those, which bounds its score on both sides. A term is left out only if ``k``
    others of its document surely score higher, so no keyword is lost, and most
    terms never leave their task."""
    check_k(k)
    common = df.orderBy(F.desc("df"), "term").limit(known).collect()
    names, freqs = pa.array([r.term for r in common], pa.string()), np.array([r.df for r in common] + [1])
    most = freqs.copy()
    most[-1] = freqs[:-1].min(initial=n_docs)

    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = pc.list_parent_indices(batch.column("terms"))
            term, tf = pc.list_flatten(batch.column("terms")).flatten()
            if not len(term):
                continue
            at, doc, count = pc.fill_null(pc.index_in(term, names), -1).to_numpy(), row.to_numpy(), tf.to_numpy()
            low, high = count * np.log(n_docs / most[at]), count * np.log(n_docs / freqs[at])
            order = np.lexsort((-low, doc))
            first = np.searchsorted(doc, np.arange(batch.num_rows))
            size = np.bincount(doc, minlength=batch.num_rows)
            kth = low[order[np.minimum(first + k - 1, len(order) - 1)]]
            # The margin covers the rounding of scores.
            keep = pa.array(high >= np.where(size >= k, kth, -np.inf)[doc] - 1e-5)
            ids = batch.column("doc_id").take(row.filter(keep))
            yield pa.record_batch([ids, term.filter(keep), tf.filter(keep)], ["doc_id", "term", "tf"])

    return docs.select("doc_id", "terms").mapInArrow(likely, "doc_id string, term string, tf bigint")


def zero_fill(
    top_present: DataFrame, df: DataFrame, k: int = 5, key: str = "doc_id"
) -> DataFrame:
    """Rank every vocabulary term in every unit, absent terms scoring 0.

    Scores are never negative and ties go to the smaller term, so an absent
    term can only reach the top ``k`` if it is among the ``k`` smallest terms
    of the vocabulary. Each unit's best ``k`` present terms are therefore
    merged with those ``k`` padding terms (``tf`` 0, ``score`` 0) and ranked
    again: at most ``2k`` rows per unit, and never a cross product."""
    check_k(k)
    smallest = (
        df.select("term").orderBy("term").limit(k).agg(F.sort_array(F.collect_list("term"))).scalar()
    )
    units = top_present.select(key).distinct()
    padding = units.select(
        key,
        F.explode(smallest).alias("term"),
        F.lit(0).cast("bigint").alias("tf"),
        F.lit(0.0).alias("score"),
    )
    merged = (
        top_present.select(key, "term", "tf", "score")
        .unionByName(padding)
        .groupBy(key, "term")
        .agg(F.max("tf").alias("tf"), F.max("score").alias("score"))
    )
    return top_k_per_doc(merged, k, key)


def top_keywords(
    tf: DataFrame,
    k: int = 5,
    key: str = "doc_id",
    n_docs: Column | None = None,
    precision: int | None = 6,
    zero_filled: bool = False,
    df: DataFrame | None = None,
) -> DataFrame:
    """TF-IDF keywords: for each unit the ``k`` terms with the highest score
    (rounded to ``precision`` places before ranking). Columns: ``key``,
    rank, term, tf, score. ``df`` is as in ``tfidf_scores``."""
    check_k(k)
    scores = tfidf_scores(tf, key, n_docs, precision, df)
    best = top_k_per_doc(scores, k, key)
    if zero_filled:
        best = zero_fill(best.drop("rank"), doc_freq(tf) if df is None else df, k, key)
    return best.select(key, "rank", "term", "tf", "score")


def flatten_keywords(keywords: DataFrame, k: int | None = None, key: str = "doc_id") -> DataFrame:
    """All units' keyword lists as one sequence (units in key order, each
    unit's rows by rank, positions from 0), collapsed to one row per term:
    ``first_pos`` of its first occurrence and ``score`` of its last, so a
    later unit overwrites an earlier one. Columns: term, first_pos, score."""
    positioned = dense_index(keywords.select(key, "rank", "term", "score"), [key, "rank"], "_pos")
    return positioned.groupBy("term").agg(
        F.min("_pos").alias("first_pos"), F.max_by("score", "_pos").alias("score")
    )


def inverted_index(tf: DataFrame, key: str = "doc_id") -> DataFrame:
    """For each term, its postings: the (doc_id, tf) pairs of every unit
    containing it in ascending key order, and ``df`` their number.

    Postings are gathered with a partial aggregate on each side of the
    shuffle. A term's list is one value, so for a term in most of a very
    large corpus ``posting_blocks`` is the layout to use."""
    postings = tf.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct(F.col(key).alias("doc_id"), "tf"))).alias("postings")
    )
    return postings.select("term", F.size("postings").cast("bigint").alias("df"), "postings")


def posting_blocks(tf: DataFrame, block: int = 10_000, key: str = "doc_id") -> DataFrame:
    """Postings in blocks of at most ``block`` entries per row: columns term,
    block_no, postings (ascending key order across and within blocks).

    Each posting is numbered within its term by a distributed running count
    (``counts.running_sum``), so a term present in most documents is
    numbered across many tasks rather than in one window partition."""
    from tomeworks.operators.counts import running_sum

    one = tf.select("term", F.col(key).alias("doc_id"), "tf", F.lit(1).alias("_one"))
    numbered = running_sum(one, ["term"], ["doc_id"], "_one", "_i")
    return numbered.groupBy("term", F.floor((F.col("_i") - 1) / block).alias("block_no")).agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings")
    )

"""Queries that pool documents into larger units: shelves, languages, books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.operators import counts, tfidf, tokens
from tomeworks.operators.phrases import neighbour_counts, phrase_scores
from tomeworks.plans.context import DEFAULT_PUNCT_SET, Library
from tomeworks.session import cut_lineage


def _unit_counts(docs: DataFrame, key: str) -> DataFrame:
    toks = tokens.space_tokens(docs, key=key).select(key, F.col("token").alias("term"))
    return toks.groupBy(key, "term").agg(F.count("*").alias("cnt"))


def _drop_listed(unit_counts: DataFrame, stop_words: DataFrame, list_col: str) -> DataFrame:
    """Drop (unit, term) rows whose term is a line of the unit's stop list."""
    words = (
        stop_words.select(F.col("list_name").alias("_list"), F.col("raw_line").alias("_word")).distinct()
    )
    cond = (F.col(list_col) == F.col("_list")) & (F.col("term") == F.col("_word"))
    return unit_counts.join(words, cond, "left_anti")


def shelf_top_content_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Each shelf's ``k`` most frequent tokens after the stop list the shelf
    names (a shelf without one removes nothing)."""
    lib = Library(spark, folder)
    docs = lib.corpus.filter(F.col("shelf_id").isNotNull())
    per_shelf = _unit_counts(docs, "shelf_id")
    shelves = (lib.tables.shelves.select("shelf_id", "stop_list"))
    listed = per_shelf.join(shelves, "shelf_id")
    kept = _drop_listed(listed, lib.tables.stop_words, "stop_list")
    best = counts.top_k_per_group(kept, "shelf_id", counts.count_order(), k)
    return best.select("shelf_id", "rank", "term", "cnt")


def language_top_content_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Each catalog language's ``k`` most frequent tokens after its core stop
    list (``<lang>-core``). Documents of unknown books or books without a
    language are left out."""
    lib = Library(spark, folder)
    docs = lib.corpus.filter(F.col("book_id").isNotNull())
    per_book = _unit_counts(docs, "book_id")
    langs = lib.tables.book_catalog.filter(F.col("lang").isNotNull()).select("book_id", "lang")
    per_lang = per_book.join(langs, "book_id").groupBy("lang", "term").agg(F.sum("cnt").alias("cnt"))
    listed = per_lang.withColumn("_list", F.concat("lang", F.lit("-core")))
    kept = _drop_listed(listed.withColumnRenamed("_list", "stop_list"), lib.tables.stop_words, "stop_list")
    best = counts.top_k_per_group(kept, "lang", counts.count_order(), k)
    return best.select("lang", "rank", "term", "cnt")


def language_phrases(spark: SparkSession, folder: str, k: int = 20, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """Each catalog language's ``k`` two-word phrases whose words stand together
    far more often than chance, without words of its core stop list.
    Columns: lang, rank, term_a, term_b, cnt, score."""
    lib = Library(spark, folder)
    langs = lib.tables.book_catalog.filter(F.col("lang").isNotNull()).select("book_id", "lang")
    docs = lib.corpus.select("book_id", "text").join(langs, "book_id")
    per_lang = neighbour_counts(docs, lib.punct(punct_set), "lang")
    scored = phrase_scores(per_lang, "lang").withColumn("stop_list", F.concat("lang", F.lit("-core")))
    for side in ("term_a", "term_b"):
        kept = _drop_listed(scored.withColumn("term", F.col(side)), lib.tables.stop_words, "stop_list")
        scored = kept.drop("term")
    best = counts.top_k_per_group(scored, "lang", [F.desc("score"), F.asc("term_a"), F.asc("term_b")], k)
    return best.select("lang", "rank", "term_a", "term_b", "cnt", "score")


def _unit_keywords(lib: Library, key: str, k: int, punct_set: str, positive_only: bool) -> DataFrame:
    docs = lib.corpus.filter(F.col(key).isNotNull())
    tf = cut_lineage(tfidf.term_freq(lib.terms(punct_set, docs=docs, key=key), key))
    scores = tfidf.tfidf_scores(tf, key, tfidf.n_units(tf, key), precision=6)
    if positive_only:
        scores = scores.filter(F.col("score") > 0)
    best = tfidf.top_k_per_doc(scores, k, key)
    return best.select(key, "rank", "term", "tf", "score")


def book_tfidf_keywords(spark: SparkSession, folder: str, k: int = 5, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """TF-IDF keywords per book, all current files of a book pooled into one
    document; files without a book are left out."""
    return _unit_keywords(Library(spark, folder), "book_id", k, punct_set, positive_only=False)


def shelf_distinctive_terms(spark: SparkSession, folder: str, k: int = 10, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """The terms that set each shelf apart: TF-IDF with each shelf as one
    document, positive scores only."""
    return _unit_keywords(Library(spark, folder), "shelf_id", k, punct_set, positive_only=True)


def pairs_of(arr):
    """All unordered pairs ``(a, b)``, ``a < b``, of a small array column."""
    every = F.flatten(
        F.transform(arr, lambda a: F.transform(arr, lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    return F.filter(every, lambda p: p["a"] < p["b"])


def shelf_vocabulary_overlap(spark: SparkSession, folder: str, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """For every pair of shelves with terms: shared vocabulary and Jaccard.

    Pairs come from each term's set of shelves, so the work per term is
    bounded by the number of shelves squared, not by the corpus."""
    lib = Library(spark, folder)
    docs = lib.corpus.filter(F.col("shelf_id").isNotNull())
    vocab = lib.terms(punct_set, docs=docs, key="shelf_id").select("shelf_id", "term").distinct()
    sizes = vocab.groupBy("shelf_id").agg(F.count("*").alias("_size"))
    holders = vocab.groupBy("term").agg(F.array_sort(F.collect_set("shelf_id")).alias("_s"))
    shared = (
        holders.select(F.explode(pairs_of(F.col("_s"))).alias("p"))
        .groupBy(F.col("p.a").alias("shelf_a"), F.col("p.b").alias("shelf_b"))
        .agg(F.count("*").alias("shared"))
    )
    # Every pair of shelves with terms, shared or not: the shelf list is
    # bounded by the number of shelves.
    all_pairs = sizes.agg(F.array_sort(F.collect_list("shelf_id")).alias("_s")).select(
        F.explode(pairs_of(F.col("_s"))).alias("p")
    ).select(F.col("p.a").alias("shelf_a"), F.col("p.b").alias("shelf_b"))
    sa = sizes.select(F.col("shelf_id").alias("shelf_a"), F.col("_size").alias("_na"))
    sb = sizes.select(F.col("shelf_id").alias("shelf_b"), F.col("_size").alias("_nb"))
    out = (
        all_pairs.join(shared, ["shelf_a", "shelf_b"], "left")
        .join(F.broadcast(sa), "shelf_a")
        .join(F.broadcast(sb), "shelf_b")
    )
    s = F.coalesce(F.col("shared"), F.lit(0)).cast("bigint")
    return out.select(
        "shelf_a", "shelf_b", s.alias("shared"), (s / (F.col("_na") + F.col("_nb") - s)).alias("jaccard")
    )

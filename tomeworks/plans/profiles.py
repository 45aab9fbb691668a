"""Corpus profiles: sizes, rare and common terms, stop-list checks, trends,
and the bookkeeping reports over deliveries, removals and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tomeworks.functions.text import (
    has_space_token,
    line_count,
    space_token_array,
    whitespace_token_array,
)
from tomeworks.functions.time import utc_month
from tomeworks.operators import bursts, corpus as corpus_ops
from tomeworks.operators import counts, tfidf, tokens
from tomeworks.plans.context import DEFAULT_PUNCT_SET, DEFAULT_STOP_LIST, Library
from tomeworks.session import cut_lineage


def document_length_profile(spark: SparkSession, folder: str, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """Per document: characters, lines, tokens under both tokenizers and
    distinct keyword terms, all computed within the row."""
    lib = Library(spark, folder)
    with_terms = tokens.keyword_term_array(lib.corpus, lib.punct(punct_set))
    return with_terms.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        line_count("text").cast("bigint").alias("n_lines"),
        F.size(space_token_array("text")).cast("bigint").alias("n_space_tokens"),
        F.size(whitespace_token_array("text")).cast("bigint").alias("n_ws_tokens"),
        F.size(F.array_distinct("terms")).cast("bigint").alias("n_terms"),
    )


def top_terms_per_document(spark: SparkSession, folder: str, k: int = 5, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """The ``k`` most frequent terms of each document by raw count. They are chosen
    where the text is counted; only they are sorted."""
    counts.check_k(k)
    lib = Library(spark, folder)
    tf = tokens.count_keyword_terms(lib.corpus, lib.punct(punct_set), k=k)
    best = counts.top_k_per_group(tf, "doc_id", [F.desc("tf"), F.asc("term")], k)
    return best.select("doc_id", "rank", "term", "tf")


def rare_terms(spark: SparkSession, folder: str, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """Terms occurring exactly once in the corpus, with their document."""
    tf = Library(spark, folder).tf(punct_set)
    totals = tf.groupBy("term").agg(F.sum("tf").alias("_total"), F.min("doc_id").alias("doc_id"))
    return totals.filter(F.col("_total") == 1).select("term", "doc_id")


def stopword_candidates(
    spark: SparkSession, folder: str, stop_list: str = DEFAULT_STOP_LIST, punct_set: str = DEFAULT_PUNCT_SET
) -> DataFrame:
    """Terms in at least half of all documents, and whether the stop list
    already holds them."""
    lib = Library(spark, folder)
    tf = lib.shared_tf(punct_set)
    n = tfidf.n_units(tf)
    df = tfidf.doc_freq(tf)
    common = df.filter(F.col("df") * 2 >= n)
    listed = (lib.stop(stop_list).withColumn("_listed", F.lit(True)))
    return common.join(listed, "term", "left").select(
        "term",
        "df",
        (F.col("df") / n).alias("doc_share"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("in_list"),
    )


def stop_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For every stop-list line, how many tokens it matches exactly."""
    lib = Library(spark, folder)
    lines = lib.tables.stop_words
    words = (lines.select(F.col("raw_line").alias("term")).distinct())
    toks = tokens.space_tokens(lib.corpus).select(F.col("token").alias("term"))
    hits = counts.word_counts(toks.join(words, "term"))
    return lines.join(hits, lines.raw_line == hits.term, "left").select(
        "list_name", "line_no", "raw_line", F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt")
    )


def term_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per UTC month of file modification, and each token's
    share of that month's occurrences."""
    lib = Library(spark, folder)
    docs = lib.corpus.select("doc_id", utc_month("modified_at").alias("month"), "text")
    toks = docs.select("month", F.explode(space_token_array("text")).alias("term"))
    monthly = toks.groupBy("month", "term").agg(F.count("*").alias("cnt"))
    # One row per month, bounded by the time span.
    totals = monthly.groupBy("month").agg(F.sum("cnt").alias("_total"))
    return monthly.join(F.broadcast(totals), "month").select(
        "month", "term", "cnt", (F.col("cnt") / F.col("_total")).alias("share")
    )


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row overview: documents, documents without tokens, tokens,
    distinct tokens, characters and books."""
    lib = Library(spark, folder)
    c = lib.corpus
    vocab = counts.word_counts(tokens.space_tokens(c).select(F.col("token").alias("term")))
    return c.agg(
        F.count("*").alias("n_docs"),
        F.count_if(~has_space_token("text")).alias("n_no_tokens"),
        F.sum(F.size(space_token_array("text"))).cast("bigint").alias("n_tokens"),
        F.sum(F.length("text")).cast("bigint").alias("n_chars"),
        F.count_distinct("book_id").alias("n_books"),
    ).select(
        "n_docs",
        "n_no_tokens",
        F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        vocab.agg(F.count("*")).scalar().alias("n_terms"),
        F.coalesce("n_chars", F.lit(0)).alias("n_chars"),
        "n_books",
    )


def vocabulary_growth_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month of file modification: documents modified so far, the
    vocabulary so far, and the tokens new that month. Months without
    documents are included."""
    lib = Library(spark, folder)
    docs = lib.corpus.select(utc_month("modified_at").alias("month"), "text")
    first_seen = (
        docs.select("month", F.explode(space_token_array("text")).alias("term"))
        .groupBy("term")
        .agg(F.min("month").alias("month"))
    )
    new_terms = first_seen.groupBy("month").agg(F.count("*").alias("_new"))
    docs_per_month = docs.groupBy("month").agg(F.count("*").alias("_docs"))
    span = docs.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    # One row per month of the span: small, so a global window is fine.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    grid = months.join(docs_per_month, "month", "left").join(new_terms, "month", "left")
    return grid.select(
        "month",
        F.sum(F.coalesce("_docs", F.lit(0))).over(running).cast("bigint").alias("n_docs"),
        F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("bigint").alias("n_terms"),
        F.coalesce("_new", F.lit(0)).cast("bigint").alias("new_terms"),
    )


def catalog_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Books without files, files naming unknown books, file counts per book."""
    lib = Library(spark, folder)
    return corpus_ops.catalog_file_reconciliation(lib.tables.book_catalog, lib.corpus)


def validate_book_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct delivery with its faults and quarantine flag."""
    t = Library(spark, folder).tables
    return corpus_ops.validate_book_files(t.book_files, t.book_catalog)


def write_validated(spark: SparkSession, folder: str, out: str) -> None:
    """Write every checked delivery with its faults to ``out/checked`` and
    the quarantined ones to ``out/quarantine`` (both Parquet, replaced).
    The check runs once; both tables are written from its stored result."""
    checked = cut_lineage(validate_book_files(spark, folder))
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    checked.filter("quarantined").write.mode("overwrite").parquet(f"{out}/quarantine")


def removal_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Removal notices checked against the deliveries."""
    t = Library(spark, folder).tables
    return corpus_ops.removal_audit(t.file_removals, t.book_files)


def corpus_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every path with its validity interval. The form kept
    up to date by reruns is ``plans.maintained.VersionHistoryTable``."""
    t = Library(spark, folder).tables
    return corpus_ops.corpus_version_history(t.book_files, t.file_removals)


def term_bursts(spark: SparkSession, folder: str, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """The periods in which a term is found in far more of the documents modified
    then than usual. Columns: term, first_day, last_day, n_docs, weight."""
    lib = Library(spark, folder)
    docs = lib.corpus.select("doc_id", "modified_at", "text")
    return bursts.term_bursts(lib.terms(punct_set, docs, ["doc_id", "modified_at"]).distinct())

"""Long passages that documents of different books share word for word.

A stretch of terms is marked by the smallest hash among the short runs of terms in
it. Equal stretches have equal marks, and neighbouring stretches mostly share one, so
a document has few marks. Whole stretches are compared only where two books have a
mark in common; no pair of documents is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomeworks.operators.tokens import keyword_term_array
from tomeworks.session import cut_lineage

_KEY = ["key_a", "key_b"]


def _stretches(docs: DataFrame, punct: Column, length: int) -> DataFrame:
    """Every run of ``length`` terms: doc_id, book_id, pos, mark, and two
    independent hashes of all its terms. Hashes of two runs in a row give that of
    a run twice as long, so the work for a term grows with the logarithm of
    ``length``."""
    terms = keyword_term_array(docs.select("doc_id", "book_id", "text"), punct)
    rows = terms.select("doc_id", "book_id", F.posexplode("terms").alias("pos", "term"))
    ahead = Window.partitionBy("doc_id").orderBy("pos")
    rows = rows.select("doc_id", "book_id", "pos", *(F.xxhash64(F.lit(seed), "term").alias(f"{seed}1") for seed in "ab"))
    widths = [1]
    while widths[-1] * 2 <= length:
        width = widths[-1]
        longer = {f"{seed}{2 * width}": F.xxhash64(f"{seed}{width}", F.lead(f"{seed}{width}", width).over(ahead)) for seed in "ab"}
        rows = rows.withColumns(longer)
        widths.append(2 * width)
    run = widths[-2] if len(widths) > 1 else 1
    parts, done = [], 0
    for width in reversed(widths):
        if length & width:
            parts.append((width, done))
            done += width
    keys = [F.xxhash64(*(F.lead(f"{seed}{width}", at).over(ahead) for width, at in parts)).alias(f"key_{seed}") for seed in "ab"]
    mark = F.min(f"a{run}").over(ahead.rowsBetween(0, length - run)).alias("mark")
    whole = F.lead("pos", length - 1).over(ahead).isNotNull().alias("_whole")
    return rows.select("doc_id", "book_id", "pos", mark, *keys, whole).filter("_whole").drop("_whole")


def quoted_passages(docs: DataFrame, punct: Column, length: int = 40) -> DataFrame:
    """The longest runs of terms in each document of ``docs`` (doc_id, book_id,
    text) of which every stretch of ``length`` terms is also in another book.

    Columns: doc_id, start_pos (0-based), n_terms, source_id (the smallest doc_id
    of another book that holds the first ``length`` terms). Documents without a
    book are left out."""
    if length < 1:
        raise ValueError("length must be at least 1")
    docs = docs.filter(F.col("book_id").isNotNull())
    marks = cut_lineage(_stretches(docs, punct, length).select("doc_id", "book_id", "mark").distinct())
    books = marks.groupBy("mark").agg(F.min("book_id").alias("_low"), F.max("book_id").alias("_high"))
    common = cut_lineage(books.filter("_low < _high").select("mark"))
    suspects = cut_lineage(marks.join(common, "mark", "left_semi").select("doc_id", "mark"))
    again = docs.join(suspects.select("doc_id").distinct(), "doc_id", "left_semi")
    rows = cut_lineage(_stretches(again, punct, length).join(suspects, ["doc_id", "mark"], "left_semi").drop("mark"))
    holders = cut_lineage(rows.groupBy(*_KEY, "book_id").agg(F.min("doc_id").alias("doc")))
    first = holders.groupBy(*_KEY).agg(F.min(F.struct("doc", "book_id")).alias("_first"), F.count("*").alias("_books")).filter("_books > 1")
    first = cut_lineage(first)
    other = holders.join(first, _KEY).filter("book_id != _first.book_id").groupBy(*_KEY).agg(F.min("doc").alias("_other"))
    sources = cut_lineage(first.join(other, _KEY))
    source = F.when(F.col("book_id") != F.col("_first.book_id"), F.col("_first.doc")).otherwise(F.col("_other"))
    shared = rows.join(sources, _KEY).select("doc_id", "pos", source.alias("source_id"))
    in_order = Window.partitionBy("doc_id").orderBy("pos")
    begins = F.coalesce(F.col("pos") > F.lag("pos").over(in_order) + length, F.lit(True))
    numbered = shared.withColumn("_begins", begins.cast("int")).withColumn("_passage", F.sum("_begins").over(in_order))
    passages = numbered.groupBy("doc_id", "_passage").agg(
        F.min("pos").cast("long").alias("start_pos"), (F.max("pos") - F.min("pos") + length).cast("long").alias("n_terms"), F.min_by("source_id", "pos").alias("source_id")
    )
    return passages.drop("_passage")

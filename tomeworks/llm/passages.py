"""Benchmark passages inside training documents, by a positional index.

The index has a posting for every document word that also occurs in a
benchmark: term, document and position. A passage is searched from its rarest
terms: the postings of the rarest one, shifted by the term's place in the
passage, are the possible starts; those of the next rarest term, shifted
likewise, leave few of them; these are checked term by term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tomeworks.llm.hashing import ranges, text_chunks, word_hashes
from tomeworks.session import stored

#: Words are runs of digits, letters and bytes beyond ASCII; A-Z count as a-z.
LETTERS = np.zeros(256, np.uint64)
LETTERS[48:58], LETTERS[97:123], LETTERS[128:] = range(48, 58), range(97, 123), range(128, 256)
LETTERS[65:91] = range(97, 123)

#: A benchmark with more different words is searched without a word filter.
MOST_TERMS = 1_000_000
#: The position after the last word of a document is posted under this term.
END = 0


def passages(items: DataFrame, size: int = 10) -> DataFrame:
    """Every run of ``size`` consecutive words of each item (item_id, text); an
    item of fewer words, but not none, is one run. Columns: item_id, passage (an
    id), terms. Equal items yield their runs each; a null text has none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column("text")):
                words, n = word_hashes(data, offsets, LETTERS)
                first = np.cumsum(n) - n
                runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
                length = np.repeat(np.minimum(n, size), runs)
                terms = words[ranges(ranges(first, runs), length)].astype(np.int64)
                ends = np.append(0, np.cumsum(length)).astype(np.int32)
                item = batch.column("item_id").slice(row, end - row).take(pa.array(np.repeat(np.arange(end - row), runs)))
                yield pa.RecordBatch.from_arrays([item, pa.ListArray.from_arrays(pa.array(ends), pa.array(terms))], names=["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, terms array<long>")
    return stored(found.withColumn("passage", F.monotonically_increasing_id()), "passages")


def postings(docs: DataFrame, terms: list[int] | None = None) -> DataFrame:
    """The positional index of ``docs`` (doc_id, text): term (hash of a word),
    doc (number of the row), position; only for ``terms`` if they are given. The
    end of each document is posted as term ``END``, with its doc_id, so its
    position is the number of words. A null text has none."""
    kept = None if terms is None else np.sort(np.array(terms, np.int64))
    broadcast = docs.sparkSession.sparkContext.broadcast(kept)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = broadcast.value
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column("text")):
                words, n = word_hashes(data, offsets, LETTERS)
                words = words.astype(np.int64)
                at = np.arange(len(words))
                if wanted is not None:
                    place = np.minimum(np.searchsorted(wanted, words), max(len(wanted) - 1, 0))
                    at = np.flatnonzero(wanted[place] == words) if len(wanted) else at[:0]
                doc = np.repeat(np.arange(row, end), n)[at]
                position = at - np.repeat(np.cumsum(n) - n, n)[at]
                term = np.concatenate([words[at], np.full(end - row, END)])
                own = pa.array(np.concatenate([doc, np.arange(row, end)]) - row)
                named = pa.array(np.arange(len(term)) < len(at))
                ids = batch.column("doc_id").slice(row, end - row).take(own)
                number = batch.column("doc").slice(row, end - row).take(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(term), number, pa.array(np.concatenate([position, n]).astype(np.int32)), pa.compute.if_else(named, None, ids)],
                    names=["term", "doc", "position", "doc_id"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").withColumn("doc", F.monotonically_increasing_id())
    return stored(rows.mapInArrow(post, f"term long, doc long, position int, doc_id {kind}"), "postings")


def occurrences(index: DataFrame, sought: DataFrame, slop: int = 0) -> DataFrame:
    """Where the passages of ``sought`` occur in the indexed documents.

    With ``slop`` 0 a passage must occur word for word. Otherwise every term but
    the rarest may stand up to ``slop`` words from its place (proximity).
    Columns: passage, item_id, doc, start (of the passage's first word, as placed
    by its rarest term; up to ``slop`` words before the document), length."""
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    places = sought.select("passage", "item_id", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    rarest = Window.partitionBy("passage").orderBy("n", "term", "offset")
    ranked = places.join(frequency, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    ranked = ranked.withColumn("rank", F.row_number().over(rarest))
    complete = Window.partitionBy("passage")
    ranked = stored(ranked.withColumn("rarest", F.min("n").over(complete)).where("rarest > 0"), "ranked")

    def starts(rank: int) -> DataFrame:
        return ranked.where(F.col("rank") == rank).select("term", "passage", "item_id", "length", "offset")

    found = index.join(starts(1), "term").withColumn("start", F.col("position") - F.col("offset")).where(F.col("start") >= -slop)
    found = found.select("passage", "item_id", "length", "doc", "start")
    away = F.explode(F.sequence(F.lit(-slop), F.lit(slop))).alias("away")
    second = starts(2).select("passage", "term", "offset")
    expected = found.where("length > 1").join(second, "passage").select("*", away)
    expected = expected.withColumn("position", F.col("start") + F.col("offset") + F.col("away"))
    # Each step reads only the postings that can decide it: those of second-rarest terms
    # here, and below those of the documents that still have a possible start.
    place = ["term", "doc", "position"]
    seconds = index.select(place).join(second.select("term").distinct(), "term", "left_semi")
    met = expected.join(seconds, place, "left_semi")
    keys = ["passage", "item_id", "length", "doc", "start"]
    met = stored(met.select(*keys).distinct().union(found.where("length = 1").select(*keys)), "starts")
    rest = ranked.where("rank > 2").select("passage", "term", "offset")
    expected = met.where("length > 2").join(rest, "passage").select("*", away)
    expected = expected.withColumn("position", F.col("start") + F.col("offset") + F.col("away"))
    # Documents with a start grow with the corpus, so they are never broadcast.
    possible = index.select(place).join(met.select("doc").hint("merge"), "doc", "left_semi")
    agreed = expected.join(possible, place, "left_semi")
    whole = agreed.groupBy(*keys).agg(F.countDistinct("offset").alias("n")).where("n = length - 2")
    return whole.select(*keys).union(met.where("length <= 2").select(*keys))


def contamination(docs: DataFrame, items: DataFrame, size: int = 10, slop: int = 0) -> DataFrame:
    """How much of each document of ``docs`` (doc_id, text) is made of passages
    of ``items`` (item_id, text).

    One row for each row of ``docs``: doc_id, n_words, n_hit (words inside any
    occurrence), n_items (different items with an occurrence), items (their ids
    as text, sorted). Documents without a word, nulls included, have zeros and
    an empty list; so has every document if there are no items."""
    sought = passages(items, size)
    terms = sought.select(F.explode("terms").alias("term")).distinct().limit(MOST_TERMS + 1).collect()
    index = postings(docs, [t.term for t in terms] if len(terms) <= MOST_TERMS else None)
    found = stored(occurrences(index.where(F.col("term") != END), sought, slop), "occurrences")
    in_order = Window.partitionBy("doc").orderBy("start")
    starts = found.groupBy("doc", "start").agg(F.max("length").alias("length"))
    ends = F.max(F.col("start") + F.col("length")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("start") + F.col("length") - F.greatest("start", ends, F.lit(0))
    hits = starts.select("doc", F.greatest(new, F.lit(0)).alias("new")).groupBy("doc").agg(F.sum("new").alias("n_hit"))
    named = found.select("doc", F.col("item_id").cast("string").alias("item")).distinct()
    named = named.groupBy("doc").agg(F.sort_array(F.collect_list("item")).alias("items"))
    documents = index.where(F.col("term") == END).select("doc_id", "doc", F.col("position").cast("long").alias("n_words"))
    joined = documents.join(hits, "doc", "left").join(named, "doc", "left")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"), items_found.alias("items"),
    )


def clean_documents(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` with the passages of ten words that it
    shares with ``benchmark``."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = contamination(docs, items)
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

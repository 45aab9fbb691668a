"""Who may have written books without a recorded author."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.operators.counts import count_order, top_k_per_group
from tomeworks.plans.context import DEFAULT_PUNCT_SET, Library
from tomeworks.plans.learn import book_term_counts
from tomeworks.session import cut_lineage, stored

#: Books and authors compared at a time, about.
BLOCK = 1_000


def _closest(books: pa.Table, authors: pa.Table) -> pa.Table:
    """The closest of ``authors`` for each of ``books`` (both with ``shares``), and those
    that rounding may put level with it: book_id, author_alias, delta."""
    found: list[tuple[int, str, float]] = []
    if books.num_rows and authors.num_rows:
        authors = authors.sort_by("author_alias")
        names = authors.column("author_alias").to_pylist()
        known = np.array(authors.column("shares").to_pylist(), float)
        for book, shares in zip(books.column("book_id").to_pylist(), books.column("shares").to_pylist(), strict=True):
            delta = np.abs(known - np.array(shares, float)).mean(axis=1)
            near = np.flatnonzero(delta <= delta.min() + 2e-6)
            # Of authors equally close, only the first by name can be the answer.
            level, first = np.unique(delta[near], return_index=True)
            found += [(book, names[near[k]], float(d)) for d, k in zip(level, first, strict=True)]
    columns = zip(*found, strict=True) if found else ([], [], [])
    kinds = (books.schema.field("book_id").type, pa.string(), pa.float64())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["book_id", "author_alias", "delta"])


def closest_authors(counts: DataFrame, books: DataFrame, markers: int = 150) -> DataFrame:
    """For each of ``books`` (book_id, lang, author_alias) without an author the known
    author of its language whose use of common words is closest (Burrows's Delta).

    ``counts`` (book_id, term, n) tells the terms of each book. The ``markers`` most
    frequent terms of a language are compared by their shares of all terms, each
    measured in standard deviations between the authors; terms that all authors use
    alike say nothing. Columns: book_id, author_alias, delta (6 places; ties go to
    the smaller name). Books without a language or terms are left out. Every
    book is compared with every author of its language, block by block; only the closest
    of each block leave it."""
    rows = stored(counts.join(books.filter("lang IS NOT NULL"), "book_id"), "author-terms")
    totals = rows.groupBy("lang", "term").agg(F.sum("n").alias("cnt"))
    common = cut_lineage(top_k_per_group(totals, "lang", count_order(), markers).select("lang", "term"))

    def shares(part: DataFrame, unit: str) -> DataFrame:
        """The share of every marker in each unit, 0 included: lang, unit, term, share."""
        sizes = part.groupBy("lang", unit).agg(F.sum("n").alias("_all"))
        held = part.join(F.broadcast(common), ["lang", "term"]).groupBy("lang", unit, "term").agg(F.sum("n").alias("_n"))
        every = sizes.join(F.broadcast(common), "lang").join(held, ["lang", unit, "term"], "left")
        return every.select("lang", unit, "term", (F.coalesce("_n", F.lit(0)) / F.col("_all")).alias("share"))

    authors = cut_lineage(shares(rows.filter("author_alias IS NOT NULL"), "author_alias"))
    spread = authors.groupBy("lang", "term").agg(F.stddev_pop("share").alias("_sd"), F.min("share").alias("_min"), F.max("share").alias("_max"))
    telling = F.broadcast(spread.filter("_min < _max").select("lang", "term", "_sd"))

    def profiles(found: DataFrame, unit: str) -> DataFrame:
        """One row for each unit: its shares of the telling terms, in term order."""
        shares = F.array_sort(F.collect_list(F.struct("term", (F.col("share") / F.col("_sd")).alias("share"))))
        return stored(found.join(telling, ["lang", "term"]).groupBy("lang", unit).agg(shares["share"].alias("shares")), "profiles")

    unsigned = profiles(shares(rows.filter("author_alias IS NULL"), "book_id"), "book_id")
    signed = profiles(authors, "author_alias")
    n_books, n_authors = (1 + part.count() // BLOCK for part in (unsigned, signed))

    def blocks(part: DataFrame, unit: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row once for every block of the other side."""
        part = part.withColumn(own, F.pmod(F.xxhash64(unit), F.lit(n_own)))
        return part.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    left = blocks(unsigned, "book_id", "_books", n_books, "_authors", n_authors).groupBy("lang", "_books", "_authors")
    right = blocks(signed, "author_alias", "_authors", n_authors, "_books", n_books).groupBy("lang", "_books", "_authors")
    kind = books.schema["book_id"].dataType.simpleString()
    both = left.cogroup(right).applyInArrow(_closest, f"book_id {kind}, author_alias string, delta double")
    # The authors' mean is taken from both shares and so has no part in their difference.
    best = both.groupBy("book_id").agg(F.min(F.struct(F.round("delta", 6).alias("delta"), "author_alias")).alias("_b"))
    return best.select("book_id", "_b.author_alias", "_b.delta")


def unsigned_book_authors(spark: SparkSession, folder: str, punct_set: str = DEFAULT_PUNCT_SET) -> DataFrame:
    """For every book without a recorded author the known author whose use of common
    words is closest. Columns: book_id, author_alias, delta."""
    lib = Library(spark, folder)
    return closest_authors(book_term_counts(lib, punct_set), lib.tables.book_catalog.select("book_id", "lang", "author_alias"))

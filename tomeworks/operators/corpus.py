"""The current corpus and the bookkeeping around deliveries and removals.

The delivery log (``book_files``) holds every version of every file path,
some deliveries twice; removal notices (``file_removals``) hide paths. The
current corpus is the newest version of each visible path. Version order is
``modified_at``, then ``landed_at``.

Only narrow columns and, where needed, a content fingerprint cross a
shuffle, except in ``current_corpus`` itself, whose output is the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomeworks.session import cut_lineage

# Fields of a delivery in version order: the newest version is the maximum.
VERSION_FIELDS = ["modified_at", "landed_at", "content", "book_id", "shelf_id"]


def hidden_name(path: Column | str) -> Column:
    """True when the last path segment starts with ``_`` or ``.``."""
    p = F.col(path) if isinstance(path, str) else path
    last = F.substring_index(p, "/", -1)
    return last.startswith("_") | last.startswith(".")


def _content_print(content: Column | str = "content") -> Column:
    """A fingerprint standing in for the content when rows are compared:
    SHA-256 plus the length, null for null content."""
    c = F.col(content) if isinstance(content, str) else content
    return F.concat_ws(":", F.sha2(c, 256), F.length(c).cast("string"))


def damaged(content_null: Column, content_bytes: Column) -> Column:
    """True for a delivery whose content can't be trusted: it is missing, or its
    size differs from the stated ``byte_size``."""
    return content_null | F.coalesce(F.col("byte_size") != content_bytes, F.lit(False))


def sound_deliveries(book_files: DataFrame) -> DataFrame:
    """The deliveries that ``validate_book_files`` does not quarantine."""
    return book_files.filter(~damaged(F.col("content").isNull(), F.octet_length("content")))


def current_corpus(book_files: DataFrame, file_removals: DataFrame) -> DataFrame:
    """The newest readable version of each visible file path.

    For each path (compared exactly), the latest version is the row with the
    greatest ``modified_at``, then ``landed_at``; repeated deliveries tie and
    collapse. The path is dropped when a removal of it is at or after that
    version's ``landed_at``, when its last segment starts with ``_`` or
    ``.``, or when that version's content is null or empty. A path delivered
    again after its removal comes back.

    Columns: doc_id, book_id, shelf_id, text, modified_at, landed_at. The
    result is hash-partitioned by ``doc_id``, so per-document aggregation
    downstream needs no further shuffle."""
    visible = book_files.filter(~hidden_name("file_path")).select(
        "file_path", "book_id", "shelf_id", "content", "modified_at", "landed_at"
    )
    # Distinct rows tying on both times are ordered by their remaining
    # values, so the pick is deterministic and equals the maximum of the
    # version struct that the streaming form keeps.
    newest_first = Window.partitionBy("file_path").orderBy(*[F.desc(c) for c in VERSION_FIELDS])
    latest = visible.withColumn("_v", F.row_number().over(newest_first)).filter("_v = 1")
    last_removed = file_removals.groupBy("file_path").agg(
        F.max("removed_at").alias("_last_removed")
    )
    kept = latest.join(last_removed, "file_path", "left").filter(
        F.col("_last_removed").isNull() | (F.col("_last_removed") < F.col("landed_at"))
    )
    return kept.filter(F.col("content").isNotNull() & (F.col("content") != "")).select(
        F.col("file_path").alias("doc_id"),
        "book_id",
        "shelf_id",
        F.col("content").alias("text"),
        "modified_at",
        "landed_at",
    )


def distinct_deliveries(book_files: DataFrame) -> DataFrame:
    """Distinct delivery rows with the number of identical copies.

    Rows are compared on every column, the content through its fingerprint,
    so the shuffle carries no text. Facts about the content that later
    checks need are computed before the shuffle."""
    keyed = book_files.select(
        "file_path",
        "book_id",
        "shelf_id",
        "byte_size",
        "modified_at",
        "landed_at",
        "delivery",
        _content_print().alias("content_print"),
        F.col("content").isNull().alias("content_null"),
        (F.col("content") == "").alias("content_empty"),
        F.octet_length("content").alias("content_bytes"),
        F.coalesce(F.col("content").contains("�"), F.lit(False)).alias("has_replacement"),
    )
    keys = [c for c in keyed.columns]
    return keyed.groupBy(*keys).agg(F.count("*").alias("copies"))


def validate_book_files(book_files: DataFrame, book_catalog: DataFrame) -> DataFrame:
    """Check every distinct delivery and list its faults.

    ``faults`` holds, sorted, those of null_content, empty_content,
    size_mismatch (byte_size differs from the UTF-8 length), size_unknown,
    hidden_name, replacement_char (U+FFFD in the text), unknown_book (null
    or not in the catalog), repeated (delivered more than once) and
    superseded (a later version of the path exists). ``quarantined`` marks
    deliveries with null content or a size mismatch."""
    rows = distinct_deliveries(book_files)
    newest = Window.partitionBy("file_path")
    version = F.struct("modified_at", "landed_at")
    rows = rows.withColumn("_newest", F.max(version).over(newest))
    # Stored first, so that the join can split a title with very many files.
    known = cut_lineage(book_catalog.select("book_id").distinct()).withColumn("_known", F.lit(True))
    rows = rows.join(known, "book_id", "left")
    checks = [
        ("null_content", F.col("content_null")),
        ("empty_content", F.col("content_empty")),
        (
            "size_mismatch",
            F.col("byte_size").isNotNull()
            & ~F.col("content_null")
            & (F.col("byte_size") != F.col("content_bytes")),
        ),
        ("size_unknown", F.col("byte_size").isNull()),
        ("hidden_name", hidden_name("file_path")),
        ("replacement_char", F.col("has_replacement")),
        ("unknown_book", F.col("book_id").isNull() | F.col("_known").isNull()),
        ("repeated", F.col("copies") > 1),
        ("superseded", version < F.col("_newest")),
    ]
    faults = F.array_sort(
        F.array_compact(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
        )
    )
    return rows.select(
        "file_path",
        "modified_at",
        "landed_at",
        "copies",
        faults.alias("faults"),
        damaged(F.col("content_null"), F.col("content_bytes")).alias("quarantined"),
    )


def removal_audit(file_removals: DataFrame, book_files: DataFrame) -> DataFrame:
    """Check removal notices against the deliveries.

    One row per distinct notice: ``copies`` counts identical notices,
    ``matched`` is true when a delivery of the same path landed at or before
    the removal, ``revived`` when one landed after it."""
    notices = file_removals.groupBy("file_path", "removed_at", "reason").agg(
        F.count("*").alias("copies")
    )
    landings = book_files.groupBy("file_path").agg(
        F.min("landed_at").alias("_first_landed"), F.max("landed_at").alias("_last_landed")
    )
    joined = notices.join(landings, "file_path", "left")
    return joined.select(
        "file_path",
        "removed_at",
        "reason",
        "copies",
        F.coalesce(F.col("_first_landed") <= F.col("removed_at"), F.lit(False)).alias("matched"),
        F.coalesce(F.col("_last_landed") > F.col("removed_at"), F.lit(False)).alias("revived"),
    )


def corpus_version_history(
    book_files: DataFrame, file_removals: DataFrame, with_identity: bool = False
) -> DataFrame:
    """Every version of every path with its validity interval.

    Versions are the distinct delivery rows of a path in ``modified_at``,
    then ``landed_at`` order; ``version_no`` counts from 1. A version is
    valid from its ``landed_at`` to the earlier of the next version's
    ``landed_at`` and the first removal of the path at or after its start
    (null when neither exists). ``removed`` tells that the interval was
    ended by a removal (one that comes before the next version, or any for
    the last version). Hidden names and empty or null content are kept.
    ``with_identity`` adds ``vid``, a string naming the version by all its
    fields, for tables that track versions across reruns."""
    versions = distinct_deliveries(book_files).select(
        "file_path", "modified_at", "landed_at", "content_print", "book_id", "shelf_id",
        "byte_size", "delivery",
    )
    in_order = Window.partitionBy("file_path").orderBy(
        "modified_at", "landed_at", "content_print", "book_id", "shelf_id", "byte_size",
        "delivery",
    )
    identity = F.to_json(F.struct("modified_at", "landed_at", "content_print", "book_id", "shelf_id", "byte_size", "delivery"))
    versions = versions.select(
        "file_path",
        identity.alias("vid"),
        "modified_at",
        F.col("landed_at").alias("valid_from"),
        F.row_number().over(in_order).cast("int").alias("version_no"),
        F.lead("landed_at").over(in_order).alias("_next_landed"),
    )
    removals = file_removals.select("file_path", "removed_at").distinct()
    # First removal at or after each version's start: a bounded per-path join
    # of narrow rows, reduced by a min per version.
    first_removal = (
        versions.select("file_path", "version_no", "valid_from")
        .join(removals, "file_path")
        .filter(F.col("removed_at") >= F.col("valid_from"))
        .groupBy("file_path", "version_no")
        .agg(F.min("removed_at").alias("_first_removed"))
    )
    v = versions.join(first_removal, ["file_path", "version_no"], "left")
    nxt, rem = F.col("_next_landed"), F.col("_first_removed")
    removed = rem.isNotNull() & (nxt.isNull() | (rem < nxt))
    valid_to = F.when(removed, rem).otherwise(nxt)
    return v.select(
        "file_path",
        *(["vid"] if with_identity else []),
        "version_no",
        "modified_at",
        "valid_from",
        valid_to.alias("valid_to"),
        removed.alias("removed"),
    )


def catalog_file_reconciliation(book_catalog: DataFrame, corpus: DataFrame) -> DataFrame:
    """Books without files, files naming unknown books, and file counts.

    One row per non-null book_id found in the catalog or the corpus."""
    files = (
        corpus.filter(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count("*").alias("_n_files"), F.sum(F.length("text")).alias("_n_chars"))
    )
    books = book_catalog.select("book_id", "title", F.lit(True).alias("_in_catalog"))
    both = books.join(files, "book_id", "full_outer")
    return both.select(
        "book_id",
        F.coalesce(F.col("_in_catalog"), F.lit(False)).alias("in_catalog"),
        "title",
        F.coalesce(F.col("_n_files"), F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce(F.col("_n_chars"), F.lit(0)).cast("bigint").alias("n_chars"),
    )


__all__ = [
    "VERSION_FIELDS",
    "catalog_file_reconciliation",
    "corpus_version_history",
    "current_corpus",
    "distinct_deliveries",
    "hidden_name",
    "removal_audit",
    "sound_deliveries",
    "validate_book_files",
]

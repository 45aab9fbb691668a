"""The corpus over time, and stored for jobs that work document by document."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.functions.text import space_token_array
from tomeworks.operators.corpus import current_corpus
from tomeworks.plans.context import Library

SINCE = datetime(2026, 4, 1, tzinfo=timezone.utc)
UNTIL = datetime(2026, 7, 2, tzinfo=timezone.utc)


def corpus_changes(spark: SparkSession, folder: str, since: datetime = SINCE, until: datetime = UNTIL) -> DataFrame:
    """Documents added, removed or changed between two times, with their number
    of word-count tokens at each. A new delivery of the same text is no change.

    Texts are told apart by a fingerprint made where they are read, so only that
    and the counts are joined."""
    tables = Library(spark, folder).tables

    def as_of(time: datetime, name: str) -> DataFrame:
        files = tables.book_files.where(F.col("landed_at") <= F.lit(time))
        docs = current_corpus(files, tables.file_removals.where(F.col("removed_at") <= F.lit(time)))
        mark = F.struct(F.sha2("text", 256), F.length("text"))
        return docs.select("doc_id", mark.alias(f"text_{name}"), F.size(space_token_array("text")).cast("long").alias(f"tokens_{name}"))

    both = as_of(since, "before").join(as_of(until, "after"), "doc_id", "full")
    differ = both.where(~F.col("text_before").eqNullSafe(F.col("text_after")))
    change = F.when(F.col("text_before").isNull(), "added").when(F.col("text_after").isNull(), "removed").otherwise("changed")
    counts = [F.coalesce(f"tokens_{name}", F.lit(0)).alias(f"tokens_{name}") for name in ("before", "after")]
    return differ.select("doc_id", change.alias("change"), *counts)


def bucketed_corpus(spark: SparkSession, folder: str, buckets: int = 32, table: str = "corpus_by_document") -> DataFrame:
    """Store the current corpus as a table in ``buckets`` buckets by doc_id and
    read it back. Joins and groupings by doc_id then move no rows, also with other
    tables in as many buckets. A rerun replaces the table."""
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}-buckets"
    docs = Library(spark, folder).corpus.repartition(buckets, "doc_id")
    writer = docs.write.mode("overwrite").bucketBy(buckets, "doc_id").sortBy("doc_id")
    writer.option("path", path).saveAsTable(table)
    return spark.table(table)

"""Releases of the corpus with its search index and keywords.

A release is a folder of tables that were made from the same documents. Readers are
shown the newest release that carries a marker, and the marker is written last, after
the tables were checked: a run that fails leaves the release before it in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.operators import corpus as corpus_ops
from tomeworks.operators import tfidf
from tomeworks.operators.tokens import keyword_terms
from tomeworks.plans.context import DEFAULT_PUNCT_SET, Library
from tomeworks.session import cut_lineage, fresh_dir, hadoop_path, subfolders

MARKER = "_RELEASED"


class Releases:
    """The releases under ``target``. Each has the tables ``quarantine`` (deliveries
    set aside, with their faults), ``corpus``, ``index`` (postings in blocks) and
    ``keywords``. Older releases stay, for readers that are still at work on them."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")

    def newest(self) -> str | None:
        """The folder of the newest complete release; None before the first."""
        for name in reversed(subfolders(self.spark, self.target)):
            system, marker = hadoop_path(self.spark, f"{self.target}/{name}/{MARKER}")
            if system.exists(marker):
                return f"{self.target}/{name}"
        return None

    def table(self, name: str) -> DataFrame:
        """A table of the newest complete release."""
        found = self.newest()
        if found is None:
            raise FileNotFoundError(f"no release under {self.target}")
        return self.spark.read.parquet(f"{found}/{name}")

    def write(self, lib: Library, punct_set: str = DEFAULT_PUNCT_SET, k: int = 5) -> str:
        """Write a release of ``lib``'s deliveries without showing it to readers.
        Damaged deliveries are set aside first, so an older sound version of a file
        stands in for a damaged newer one. Returns the release's folder."""
        names = subfolders(self.spark, self.target)
        number = int(names[-1].split("-")[0]) + 1 if names else 1
        path = f"{self.target}/{number:08d}-{uuid.uuid4().hex}"
        files = lib.tables.book_files
        faults = corpus_ops.validate_book_files(files, lib.tables.book_catalog)
        faults.filter("quarantined").write.parquet(f"{path}/quarantine")
        sound = corpus_ops.sound_deliveries(files)
        corpus_ops.current_corpus(sound, lib.tables.file_removals).write.parquet(f"{path}/corpus")
        docs = self.spark.read.parquet(f"{path}/corpus")
        tf = cut_lineage(tfidf.term_freq(keyword_terms(docs, lib.punct(punct_set))))
        tfidf.posting_blocks(tf).write.parquet(f"{path}/index")
        tfidf.top_keywords(tf, k, n_docs=tfidf.n_units(tf)).write.parquet(f"{path}/keywords")
        return path

    def publish(self, path: str) -> None:
        """Show the release in ``path`` to readers, unless its index or keywords name
        a document that it does not hold."""
        read = self.spark.read.parquet
        named = read(f"{path}/index").select(F.explode("postings.doc_id").alias("doc_id"))
        named = named.unionByName(read(f"{path}/keywords").select("doc_id")).distinct()
        strange = named.join(read(f"{path}/corpus"), "doc_id", "left_anti").first()
        if strange is not None:
            raise ValueError(f"{path} names {strange.doc_id!r}, which is not among its documents")
        system, marker = hadoop_path(self.spark, f"{path}/{MARKER}")
        system.create(marker, False).close()

    def documents(self) -> DataFrame:
        """The newest release's documents with their keywords, best first; none for a
        document without terms. Columns: doc_id, modified_at, keywords."""
        ranked = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
        keywords = self.table("keywords").groupBy("doc_id").agg(ranked.alias("keywords"))
        docs = self.table("corpus").select("doc_id", "modified_at").join(keywords, "doc_id", "left")
        return docs.withColumn("keywords", F.coalesce("keywords", F.array().cast("array<string>")))


def corpus_release(
    spark: SparkSession, folder: str, target: str | None = None, punct_set: str = DEFAULT_PUNCT_SET, k: int = 5
) -> DataFrame:
    """Release the corpus, its index and its keywords together under ``target`` (by
    default a new folder in the shared one), and return the released documents."""
    releases = Releases(spark, target or fresh_dir(spark, "releases"))
    releases.publish(releases.write(Library(spark, folder), punct_set, k))
    return releases.documents()

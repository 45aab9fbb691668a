"""Streaming corpus maintenance.

Deliveries and removal notices arrive as two streams, late, out of order
and repeated. They are unioned into one event stream and reduced per file
path by a streaming aggregation whose results do not depend on arrival
order: the newest version is the maximum of the version struct and the last
removal the maximum removal time. Each micro-batch's updated paths go to a
``foreachBatch`` step that writes

* the corpus change log (upserted or deleted documents),
* word-count deltas (+ for the new version's tokens, - for the withdrawn
  version's), so replaced and removed texts leave the counts, and
* the term frequencies of changed documents, and the TF-IDF keyword lists
  of the documents whose lists changed.

Progress is kept in the streaming checkpoint, and every write is keyed by
the batch id, so a stop and restart resumes without losing or repeating
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.functions.text import space_token_array
from tomeworks.functions.time import utc_date
from tomeworks.operators import tfidf
from tomeworks.operators.corpus import VERSION_FIELDS, hidden_name
from tomeworks.operators.counts import dense_index
from tomeworks.operators.tokens import keyword_terms
from tomeworks.session import stored
from tomeworks.sources.tables import BOOK_FILES, FILE_REMOVALS
from tomeworks.streaming.changelog import ChangeLog

_TF_SCHEMA = "doc_id string, terms array<struct<term:string,tf:bigint>>"
_KEYWORDS_SCHEMA = "doc_id string, keywords array<struct<rank:int,term:string,tf:bigint,score:double>>"

CORPUS_SCHEMA = (
    "doc_id string, book_id bigint, shelf_id bigint, text string, "
    "modified_at timestamp, landed_at timestamp"
)


def read_deliveries(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The delivery log as a stream of Parquet files, with its declared schema."""
    reader = spark.readStream.schema(BOOK_FILES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_removals(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The removal notices as a stream of Parquet files, with their declared schema."""
    reader = spark.readStream.schema(FILE_REMOVALS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _version(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def path_states(deliveries: DataFrame, removals: DataFrame) -> DataFrame:
    """Streaming aggregation: per file path, the newest version and the last
    removal time. Both are maxima, so the state is the same whatever the
    order, batching or repetition of the input."""
    versions = deliveries.filter(~hidden_name("file_path")).select(
        "file_path", _version(VERSION_FIELDS).alias("v"), F.lit(None).cast("timestamp").alias("removed_at")
    )
    notices = removals.select(
        "file_path",
        F.lit(None).cast(versions.schema["v"].dataType).alias("v"),
        "removed_at",
    )
    return versions.unionByName(notices).groupBy("file_path").agg(
        F.max("v").alias("v"), F.max("removed_at").alias("last_removed")
    )


def _corpus_changes(states: DataFrame) -> DataFrame:
    v = F.col("v")
    visible = (
        v.isNotNull()
        & (F.col("last_removed").isNull() | (F.col("last_removed") < v["landed_at"]))
        & v["content"].isNotNull()
        & (v["content"] != "")
    )
    return states.select(
        F.col("file_path").alias("doc_id"),
        v["book_id"].alias("book_id"),
        v["shelf_id"].alias("shelf_id"),
        F.when(visible, v["content"]).alias("text"),
        v["modified_at"].alias("modified_at"),
        v["landed_at"].alias("landed_at"),
        (~F.coalesce(visible, F.lit(False))).alias("deleted"),
    )


class CorpusStream:
    """Maintain the current corpus, its word counts and its term
    frequencies from the delivery and removal streams.

    ``punct`` (the raw text of a punctuation set, as a column) enables the
    term-frequency and keyword tables. Tables live under ``target`` as
    change logs: ``corpus``, ``word_counts``, ``tf`` and ``keywords``.
    ``checkpoint`` holds the streaming progress and state."""

    def __init__(self, spark: SparkSession, target: str, checkpoint: str, punct: Column | None = None):
        self.spark = spark
        self.target = target.rstrip("/")
        self.checkpoint = checkpoint
        self.punct = punct
        self.corpus_log = ChangeLog(spark, f"{self.target}/corpus", ["doc_id"])
        self.count_log = ChangeLog(spark, f"{self.target}/word_counts", ["term"])
        self.tf_log = ChangeLog(spark, f"{self.target}/tf", ["doc_id"])
        self.keyword_log = ChangeLog(spark, f"{self.target}/keywords", ["doc_id"])

    def _apply(self, states: DataFrame, batch_id: int) -> None:
        changes = _corpus_changes(states).persist()
        try:
            changed_ids = changes.select("doc_id")
            withdrawn = self.corpus_log.latest(before=batch_id, schema=CORPUS_SCHEMA, among=changed_ids)
            added = changes.filter(~F.col("deleted"))
            delta = (
                added.select(F.explode(space_token_array("text")).alias("term"), F.lit(1).alias("d"))
                .unionByName(
                    withdrawn.select(F.explode(space_token_array("text")).alias("term"), F.lit(-1).alias("d"))
                )
                .groupBy("term")
                .agg(F.sum("d").cast("bigint").alias("delta"))
                .filter(F.col("delta") != 0)
            )
            self.count_log.write(delta.withColumn("deleted", F.lit(False)), batch_id)
            if self.punct is not None:
                tf = tfidf.term_freq(keyword_terms(added.select("doc_id", "text"), self.punct))
                nested = tf.groupBy("doc_id").agg(
                    F.collect_list(F.struct("term", "tf")).alias("terms")
                )
                rows = changes.select("doc_id", "deleted").join(nested, "doc_id", "left")
                self.tf_log.write(rows, batch_id)
                self._refresh_keywords(batch_id)
            self.corpus_log.write(changes, batch_id)
        finally:
            changes.unpersist()

    def _refresh_keywords(self, batch_id: int, k: int = 5) -> None:
        """Store the keyword lists that changed in this batch.

        N and document frequencies move with every batch, so every document
        is ranked again from the stored term frequencies; only documents whose
        list differs from the stored one, and deletions of documents that
        no longer have terms, are written."""
        docs = self.tf_log.latest(before=batch_id + 1, schema=_TF_SCHEMA).filter("terms is not null")
        n_docs = docs.count()
        df = stored(tfidf.doc_freq(docs.select(F.explode("terms.term").alias("term"))), "document-frequencies")
        likely = tfidf.keyword_candidates(docs, df, n_docs, k)
        fresh = tfidf.top_keywords(likely, k, n_docs=F.lit(n_docs), df=df).groupBy("doc_id").agg(
            F.array_sort(F.collect_list(F.struct("rank", "term", "tf", "score"))).alias("keywords")
        )
        fresh = stored(fresh, "keywords")
        known = self.keyword_log.latest(before=batch_id, schema=_KEYWORDS_SCHEMA)
        changed = fresh.join(known, ["doc_id", "keywords"], "left_anti").withColumn("deleted", F.lit(False))
        gone = known.join(fresh.select("doc_id"), "doc_id", "left_anti").withColumn("deleted", F.lit(True))
        self.keyword_log.write(changed.unionByName(gone), batch_id)

    def run(self, deliveries: DataFrame, removals: DataFrame) -> None:
        """Consume everything available on both streams, then stop."""
        query = (
            path_states(deliveries, removals)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def corpus(self) -> DataFrame:
        return self.corpus_log.current(schema=CORPUS_SCHEMA)

    def word_counts(self) -> DataFrame:
        rows = self.count_log.entries()
        if rows is None:
            return self.spark.createDataFrame([], "term string, cnt bigint")
        sums = rows.groupBy("term").agg(F.sum("delta").cast("bigint").alias("cnt"))
        return sums.filter(F.col("cnt") > 0)

    def term_frequencies(self, before: int | None = None) -> DataFrame:
        nested = self.tf_log.current(before=before, schema=_TF_SCHEMA)
        return nested.select("doc_id", F.explode("terms").alias("t")).select("doc_id", "t.term", "t.tf")

    def keywords(self) -> DataFrame:
        """The maintained TF-IDF keyword table (doc_id, rank, term, tf,
        score), as refreshed after the last batch."""
        nested = self.keyword_log.current(schema=_KEYWORDS_SCHEMA)
        return nested.select("doc_id", F.explode("keywords").alias("k")).select(
            "doc_id", "k.rank", "k.term", "k.tf", "k.score"
        )


def daily_word_counts_stream(
    spark: SparkSession, deliveries: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    """Count tokens per UTC day of modification over every distinct
    delivery (old versions and removed files included), late rows counting
    in their own day. Returns the counts table (day, term, cnt)."""
    distinct = (
        deliveries.filter(F.col("content").isNotNull() & ~hidden_name("file_path"))
        .withColumn("_print", F.sha2("content", 256))
        .dropDuplicates(
            ["file_path", "book_id", "shelf_id", "byte_size", "modified_at", "landed_at", "delivery", "_print"]
        )
    )
    toks = distinct.select(utc_date("modified_at").alias("day"), F.explode(space_token_array("content")).alias("term"))
    log = ChangeLog(spark, target, ["day", "term"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("day", "term").agg(F.count("*").alias("cnt"))
        log.write(part.withColumn("deleted", F.lit(False)), batch_id)

    q = (
        toks.writeStream.outputMode("append")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    rows = log.entries()
    if rows is None:
        return spark.createDataFrame([], "day date, term string, cnt bigint")
    return rows.groupBy("day", "term").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def new_terms_stream(
    spark: SparkSession, deliveries: DataFrame, punct: Column, target: str, checkpoint: str
) -> DataFrame:
    """When and where each keyword term first reached the inbox: the
    smallest ``landed_at`` of a delivery holding it and the smallest path
    among those. A minimum, so late rows revise the answer and repeats do
    not matter. Returns (term, first_landed_at, first_path)."""
    rows = deliveries.filter(F.col("content").isNotNull() & ~hidden_name("file_path")).select(
        "file_path", "landed_at", F.col("content").alias("text")
    )
    log = ChangeLog(spark, target, ["term"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        # A term's first delivery is the one with the smallest number. The texts are dealt
        # out first, as a batch of one file is read by few tasks.
        order = ["landed_at", "file_path"]
        numbered = dense_index(batch.select(*order).distinct(), order, "number")
        texts = batch.repartition(*order).join(numbered, order)
        first = keyword_terms(texts, punct, "number").groupBy("term").agg(F.min("number").alias("number"))
        found = first.join(numbered, "number").select("term", F.struct(*order).alias("f"))
        log.write(found.withColumn("deleted", F.lit(False)), batch_id)

    q = (
        rows.writeStream.outputMode("append")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    logged = log.entries()
    if logged is None:
        return spark.createDataFrame([], "term string, first_landed_at timestamp, first_path string")
    best = logged.groupBy("term").agg(F.min("f").alias("f"))
    return best.select("term", F.col("f.landed_at").alias("first_landed_at"), F.col("f.file_path").alias("first_path"))

"""Incremental TF-IDF maintenance.

A store folder keeps, per run: the newest version of every path (its times, no
text), the term frequencies of the documents that the run read, the ids of the
documents whose earlier term frequencies it withdrew, the full
document-frequency table, the scores, and a commit record with the run's cutoff
and ``N``. A run reads only the texts that landed after the previous cutoff and
are now the newest of their path, and derives document frequencies from the
stored tables and what it added and withdrew, never from old text.

Documents that hold a term equally often have the same score for it, so a score
is stored once for each term and count, with the number of its documents. When
``N`` changes, every score changes, but the rows to rewrite are then far fewer
than the postings. If ``N`` stays, only the scores of terms in changed documents
are computed again.

A run's commit record is written last, so a run stopped part way is simply
repeated: it has the same number and overwrites its own partial output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.functions.time import utc_month
from tomeworks.operators import tfidf
from tomeworks.operators.corpus import current_corpus, hidden_name
from tomeworks.operators.tokens import count_keyword_terms
from tomeworks.plans.context import DEFAULT_PUNCT_SET, Library
from tomeworks.session import fresh_dir, stored, subfolders

_TABLES = {
    "versions": "file_path string, version struct<modified_at:timestamp,landed_at:timestamp,run:bigint>, first_run bigint",
    "withdrawn": "doc_id string",
    "tf": "doc_id string, term string, tf bigint",
    "df": "term string, df bigint",
    "scores": "term string, tf bigint, docs bigint, score double",
}


class TfidfStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def last_run(self):
        """(run, cutoff, n_docs) of the last committed run, or None."""
        if not any(name.startswith("run=") for name in subfolders(self.spark, f"{self.path}/runs")):
            return None
        row = self.spark.read.parquet(f"{self.path}/runs").orderBy(F.desc("run")).first()
        return None if row is None else (row["run"], row["cutoff"], row["n_docs"])

    def _write(self, df: DataFrame, sub: str, run: int) -> None:
        (
            df.withColumn("run", F.lit(run).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run")
            .parquet(f"{self.path}/{sub}")
        )

    def _runs(self, sub: str, last: int) -> DataFrame:
        """The rows that the runs up to ``last`` wrote to a table, with their ``run``."""
        if last < 0:
            return self.spark.createDataFrame([], f"{_TABLES[sub]}, run bigint")
        rows = self.spark.read.schema(f"{_TABLES[sub]}, run bigint").parquet(f"{self.path}/{sub}")
        return rows.filter(F.col("run") <= last)

    def _read(self, sub: str, run: int) -> DataFrame:
        return self._runs(sub, run).filter(F.col("run") == run).drop("run")

    def term_frequencies(self, run: int) -> DataFrame:
        """The term frequencies of the current documents as of ``run``: those that
        no later run up to it withdrew."""
        tf, withdrawn = self._runs("tf", run).alias("t"), self._runs("withdrawn", run).alias("w")
        later = (F.col("t.doc_id") == F.col("w.doc_id")) & (F.col("t.run") < F.col("w.run"))
        return tf.join(withdrawn, later, "left_anti").drop("run")

    def scores(self) -> DataFrame:
        last = self.last_run()
        if last is None:
            return self.spark.createDataFrame([], "doc_id string, term string, tf bigint, score double")
        found = self.term_frequencies(last[0]).join(self._read("scores", last[0]), ["term", "tf"])
        return found.select("doc_id", "term", "tf", "score")

    def _note_versions(self, new_files: DataFrame, new_removals: DataFrame, run: int) -> DataFrame:
        """Store the newest version of every path and the documents whose term
        frequencies end with this run. Returns the paths whose newest version is new."""
        this = F.lit(run).cast("bigint")
        arrived = new_files.filter(~hidden_name("file_path")).select(
            "file_path", F.struct("modified_at", "landed_at", this.alias("run")).alias("version"), this.alias("first_run")
        )
        both = self._read("versions", run - 1).unionByName(arrived).groupBy("file_path")
        self._write(both.agg(F.max("version").alias("version"), F.min("first_run").alias("first_run")), "versions", run)
        versions = self._read("versions", run)
        is_new = F.col("version.run") == run
        removed = new_removals.groupBy("file_path").agg(F.max("removed_at").alias("removed_at"))
        ended = versions.filter(F.col("first_run") < run).join(removed, "file_path", "left").filter(
            is_new | (F.col("removed_at") >= F.col("version.landed_at"))
        )
        self._write(ended.select(F.col("file_path").alias("doc_id")), "withdrawn", run)
        return versions.filter(is_new).select("file_path")

    def refresh(self, book_files: DataFrame, file_removals: DataFrame, cutoff, punct: Column) -> int:
        """Bring the store up to ``cutoff`` (a timestamp). Returns the run number."""
        prev = self.last_run()
        run = 0 if prev is None else prev[0] + 1
        new_files = book_files.filter(F.col("landed_at") <= F.lit(cutoff))
        seen_removals = new_removals = file_removals.filter(F.col("removed_at") <= F.lit(cutoff))
        if prev is not None:
            new_files = new_files.filter(F.col("landed_at") > F.lit(prev[1]))
            new_removals = seen_removals.filter(F.col("removed_at") > F.lit(prev[1]))
        newest = self._note_versions(new_files, new_removals, run)
        docs = current_corpus(new_files.join(newest, "file_path", "left_semi"), seen_removals)
        self._write(count_keyword_terms(docs, punct), "tf", run)

        added = self._read("tf", run)
        dropped = self.term_frequencies(run - 1).join(self._read("withdrawn", run), "doc_id", "left_semi")
        n_docs = (0 if prev is None else prev[2]) + added.select("doc_id").distinct().count()
        n_docs -= dropped.select("doc_id").distinct().count()
        signed = added.withColumn("docs", F.lit(1)).unionByName(dropped.withColumn("docs", F.lit(-1)))
        changes = stored(signed.groupBy("term", "tf").agg(F.sum("docs").alias("docs")), "tfidf-changes")

        old = self._read("scores", run - 1)
        counts = old.select("term", "tf", "docs").unionByName(changes).groupBy("term", "tf").agg(F.sum("docs").alias("docs"))
        counts = counts.filter(F.col("docs") > 0)
        self._write(counts.groupBy("term").agg(F.sum("docs").alias("df")), "df", run)
        score = tfidf.tf_idf("tf", tfidf.idf(F.lit(n_docs), "df"))
        scores = counts.join(self._read("df", run), "term").select("term", "tf", "docs", score.alias("score"))
        if prev is not None and prev[2] == n_docs:
            terms = changes.select("term").distinct()
            scores = scores.join(terms, "term", "left_semi").unionByName(old.join(terms, "term", "left_anti"))
        self._write(scores, "scores", run)
        meta = self.spark.createDataFrame([(cutoff, n_docs)], "cutoff timestamp, n_docs bigint")
        self._write(meta, "runs", run)
        return run


def incremental_tfidf_refresh(
    spark: SparkSession, folder: str, store: str | None = None, punct_set: str = DEFAULT_PUNCT_SET
) -> DataFrame:
    """Refresh stored TF-IDF scores month by month over the delivery and
    removal history, then up to the latest row, and return the stored
    scores: doc_id, term, tf, score."""
    lib = Library(spark, folder)
    files, removals = lib.tables.book_files, lib.tables.file_removals
    store = store or fresh_dir(spark, "tfidf-store")
    s = TfidfStore(spark, store)
    times = files.select(F.col("landed_at").alias("t")).unionByName(removals.select(F.col("removed_at").alias("t")))
    bounds = times.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    if bounds["hi"] is None:
        return s.scores()
    month_ends = (
        spark.range(1)
        .select(F.explode(F.sequence(utc_month(F.lit(bounds["lo"])), utc_month(F.lit(bounds["hi"])), F.expr("interval 1 month"))).alias("m"))
        .select(F.to_utc_timestamp(F.add_months("m", 1).cast("timestamp"), "UTC").alias("c"))
        .orderBy("c")
        .collect()
    )
    cutoffs = [r["c"] for r in month_ends if r["c"] < bounds["hi"]] + [bounds["hi"]]
    p = lib.punct(punct_set)
    for cutoff in cutoffs:
        s.refresh(files, removals, cutoff, p)
    return s.scores()

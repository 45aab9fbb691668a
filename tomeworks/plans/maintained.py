"""Tables kept up to date by reruns: the current corpus and the version
history.

Each run reads the deliveries and removals up to a cutoff, finds the paths
touched since the previous run's cutoff, recomputes only those paths, and
logs only rows that are new or changed under the run's number (a change
log, ``streaming.changelog``). The current table is the latest logged row
per key, so unchanged rows, closed history intervals included, are never
rewritten. A run is committed by its cutoff record, written last; a run
stopped part way is repeated with the same number and overwrites its own
partial output, so a rerun after a stop gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.operators.corpus import _content_print, corpus_version_history, current_corpus
from tomeworks.session import subfolders
from tomeworks.streaming.changelog import ChangeLog

CORPUS_COLUMNS = ["doc_id", "book_id", "shelf_id", "text", "modified_at", "landed_at"]
HISTORY_COLUMNS = ["file_path", "version_no", "modified_at", "valid_from", "valid_to", "removed"]


class _Runs:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = f"{path.rstrip('/')}/runs"

    def last(self):
        if not any(name.startswith("run=") for name in subfolders(self.spark, self.path)):
            return None
        row = self.spark.read.parquet(self.path).orderBy(F.desc("run")).first()
        return None if row is None else (row["run"], row["cutoff"])

    def commit(self, run: int, cutoff) -> None:
        meta = self.spark.createDataFrame([(cutoff,)], "cutoff timestamp").withColumn("run", F.lit(run).cast("bigint"))
        meta.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(self.path)


def _window(book_files: DataFrame, file_removals: DataFrame, cutoff, since):
    files = book_files.filter(F.col("landed_at") <= F.lit(cutoff))
    removals = file_removals.filter(F.col("removed_at") <= F.lit(cutoff))
    if since is None:
        touched = files.select("file_path").unionByName(removals.select("file_path")).distinct()
    else:
        touched = (
            files.filter(F.col("landed_at") > F.lit(since)).select("file_path")
            .unionByName(removals.filter(F.col("removed_at") > F.lit(since)).select("file_path"))
            .distinct()
        )
    return (
        files.join(touched, "file_path", "left_semi"),
        removals.join(touched, "file_path", "left_semi"),
        touched,
    )


class CorpusTable:
    """The current corpus as a table keyed by doc_id under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = ChangeLog(spark, f"{path.rstrip('/')}/corpus", ["doc_id"])
        self.runs = _Runs(spark, path)

    def refresh(self, book_files: DataFrame, file_removals: DataFrame, cutoff) -> int:
        last = self.runs.last()
        run = 0 if last is None else last[0] + 1
        files, removals, touched = _window(book_files, file_removals, cutoff, None if last is None else last[1])
        now = current_corpus(files, removals)
        ids = touched.select(F.col("file_path").alias("doc_id"))
        before = self.log.current(before=run, schema=", ".join(
            ["doc_id string", "book_id bigint", "shelf_id bigint", "text string", "modified_at timestamp", "landed_at timestamp"]
        )).join(ids, "doc_id", "left_semi")
        upserts = now.join(before, CORPUS_COLUMNS, "left_anti").withColumn("deleted", F.lit(False))
        gone = before.join(now.select("doc_id"), "doc_id", "left_anti").withColumn("deleted", F.lit(True))
        self.log.write(upserts.unionByName(gone), run)
        self.runs.commit(run, cutoff)
        return run

    def table(self) -> DataFrame:
        return self.log.current(schema=", ".join(
            ["doc_id string", "book_id bigint", "shelf_id bigint", "text string", "modified_at timestamp", "landed_at timestamp"]
        )).select(*CORPUS_COLUMNS)


class VersionHistoryTable:
    """The version history keyed by (file_path, version identity)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = ChangeLog(spark, f"{path.rstrip('/')}/history", ["file_path", "vid"])
        self.runs = _Runs(spark, path)

    _SCHEMA = (
        "file_path string, vid string, version_no int, modified_at timestamp, valid_from timestamp, "
        "valid_to timestamp, removed boolean"
    )

    def refresh(self, book_files: DataFrame, file_removals: DataFrame, cutoff) -> int:
        last = self.runs.last()
        run = 0 if last is None else last[0] + 1
        files, removals, _ = _window(book_files, file_removals, cutoff, None if last is None else last[1])
        now = corpus_version_history(files, removals, with_identity=True)
        before = self.log.current(before=run, schema=self._SCHEMA)
        before = before.join(now.select("file_path").distinct(), "file_path", "left_semi")
        changed = now.join(before, ["file_path", "vid", "version_no", "modified_at", "valid_from", "removed"], "left_anti")
        same_but_closed = now.join(before.withColumnRenamed("valid_to", "_old_to"), ["file_path", "vid", "version_no", "modified_at", "valid_from", "removed"]).filter(
            ~F.col("valid_to").eqNullSafe(F.col("_old_to"))
        ).drop("_old_to")
        rows = changed.unionByName(same_but_closed).withColumn("deleted", F.lit(False))
        self.log.write(rows, run)
        self.runs.commit(run, cutoff)
        return run

    def table(self) -> DataFrame:
        return self.log.current(schema=self._SCHEMA).select(*HISTORY_COLUMNS)

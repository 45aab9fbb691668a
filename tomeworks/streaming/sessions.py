"""Working sessions of a book's deliveries, kept while they stream in.

A session is a run of deliveries without a long pause between their modification
times. Only sessions that a later delivery may still change are carried from one
micro-batch to the next; the others are written once and not read again. Every
micro-batch writes folders named by its number, so one that is repeated after a stop
replaces what it wrote before.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tomeworks.functions.text import space_token_array
from tomeworks.functions.time import utc_date
from tomeworks.session import committed, subfolders

SESSIONS = "book_id long, started_at timestamp, ended_at timestamp, n_deliveries long, n_tokens long"


def join_sessions(parts: DataFrame, pause: timedelta) -> DataFrame:
    """Join the sessions of ``parts`` that are at most ``pause`` apart. Those of a
    day are joined first, so a book with very many deliveries is not left to one task."""

    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy("started_at", "ended_at").rowsBetween(Window.unboundedPreceding, -1)
        begins = F.coalesce(F.col("started_at") > F.max("ended_at").over(before) + F.lit(pause), F.lit(True))
        so_far = Window.partitionBy(*keys).orderBy("started_at", "ended_at").rowsBetween(Window.unboundedPreceding, 0)
        numbered = rows.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(so_far))
        sums = [F.sum(c).alias(c) for c in ("n_deliveries", "n_tokens")]
        return numbered.groupBy(*keys, "_session").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *sums).drop("_session")

    by_day = joined(parts.withColumn("_day", utc_date("started_at")), ["book_id", "_day"])
    return joined(by_day.drop("_day"), ["book_id"])


class UploadSessions:
    """Sessions of deliveries that arrive in ``landed_at`` order.

    Neighbours at most ``pause`` apart belong to one session. Exact repeats count
    once. Deliveries without a book are left out; those modified after they landed,
    or more than ``delay`` before, go to the table ``outside``. Tables lie under
    ``target``, the stream's progress under ``checkpoint``."""

    def __init__(self, spark: SparkSession, target: str, checkpoint: str, pause: timedelta = timedelta(days=3), delay: timedelta = timedelta(days=30)):
        self.spark, self.target, self.checkpoint = spark, target.rstrip("/"), checkpoint
        self.pause, self.delay = pause, delay

    def _table(self, name: str, schema: str) -> DataFrame:
        found = [f"{self.target}/{name}/{n}" for n in subfolders(self.spark, f"{self.target}/{name}")]
        found = [path for path in found if committed(self.spark, path)]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def _open(self, before: int | None = None) -> DataFrame:
        """The sessions carried on by the last micro-batch (before ``before``)."""
        numbers = sorted(int(n) for n in subfolders(self.spark, f"{self.target}/open") if before is None or int(n) < before)
        numbers = [n for n in numbers if committed(self.spark, f"{self.target}/open/{n}")]
        if not numbers:
            return self.spark.createDataFrame([], SESSIONS)
        return self.spark.read.schema(SESSIONS).parquet(f"{self.target}/open/{numbers[-1]}")

    def _apply(self, batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        try:
            landed = batch.agg(F.max("landed_at")).first()[0]
            if landed is not None:
                self._take_in(batch.filter(F.col("book_id").isNotNull()), landed, number)
        finally:
            batch.unpersist()

    def _take_in(self, rows: DataFrame, landed: datetime, number: int) -> None:
        in_time = F.col("modified_at").between(F.col("landed_at") - F.lit(self.delay), F.col("landed_at"))
        rows.filter(~in_time).drop("n_tokens").write.mode("overwrite").parquet(f"{self.target}/outside/{number}")
        new = rows.filter(in_time).groupBy("book_id", F.col("modified_at").alias("started_at")).agg(F.count("*").alias("n_deliveries"), F.sum("n_tokens").alias("n_tokens"))
        sessions = join_sessions(self._open(number).unionByName(new.withColumn("ended_at", F.col("started_at"))), self.pause).persist()
        # A later delivery lands no earlier than this batch's last, so it was modified after this.
        over = F.col("ended_at") + F.lit(self.pause) < F.lit(landed) - F.lit(self.delay)
        sessions.filter(over).write.mode("overwrite").parquet(f"{self.target}/closed/{number}")
        sessions.filter(~over).write.mode("overwrite").parquet(f"{self.target}/open/{number}")
        sessions.unpersist()

    def run(self, deliveries: DataFrame) -> None:
        """Take in all deliveries that have arrived, then stop."""
        counted = F.when(F.col("content").isNull(), 0).otherwise(F.size(space_token_array("content"))).cast("long")
        rows = deliveries.withColumns({"n_tokens": counted, "content": F.sha2("content", 256)}).withColumnRenamed("content", "content_sha256")
        distinct = rows.withWatermark("landed_at", f"{int(self.delay.total_seconds())} seconds").dropDuplicates()
        query = distinct.writeStream.foreachBatch(self._apply).option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()

    def sessions(self) -> DataFrame:
        """All sessions, those still open included."""
        return self._table("closed", SESSIONS).unionByName(self._open())

    def outside(self) -> DataFrame:
        """Deliveries whose times can't be trusted or that came too late."""
        return self._table("outside", "file_path string, book_id long, shelf_id long, content_sha256 string, byte_size long, modified_at timestamp, landed_at timestamp, delivery struct<batch_id:string,agent:string>")

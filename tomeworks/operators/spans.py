"""Vocabulary sizes of any span of months, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.functions.text import space_token_array
from tomeworks.functions.time import utc_month

#: Registers of a summary, as a power of two; its usual error is 0.4 percent.
REGISTERS = 16


def store_summaries(docs: DataFrame, path: str) -> None:
    """Store one summary for each month of modification and shelf of ``docs``
    (shelf_id, modified_at, text) under ``path``: month, shelf_id, n_docs, and a
    sketch of the word-count tokens, which can be joined with others. Its size does
    not depend on the texts."""
    rows = docs.select(utc_month("modified_at").alias("month"), "shelf_id", F.array_distinct(space_token_array("text")).alias("_tokens"))
    # The first row of a document counts it; a document without tokens has one row as well.
    each = rows.select("month", "shelf_id", F.posexplode_outer("_tokens").alias("_pos", "token"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    sums = each.groupBy("month", "shelf_id").agg(F.count_if(first).alias("n_docs"), F.hll_sketch_agg("token", REGISTERS).alias("sketch"))
    sums.write.mode("overwrite").parquet(path)


def vocabulary_of_spans(spark: SparkSession, path: str) -> DataFrame:
    """The vocabulary of every span of months with documents, from the summaries
    under ``path``: first_month, last_month, shelf_id (null: all documents), n_docs,
    approx_terms. The number of spans depends on the calendar only."""
    stored = spark.read.parquet(path)
    months = stored.agg(F.array_sort(F.collect_set("month"))).scalar()
    begun = stored.withColumn("_months", months).withColumn("first_month", F.explode(F.filter("_months", lambda m: m <= F.col("month"))))
    spans = begun.withColumn("last_month", F.explode(F.filter("_months", lambda m: m >= F.col("month"))))

    def merged(rows: DataFrame) -> DataFrame:
        sums = rows.groupBy("first_month", "last_month", "shelf_id").agg(F.sum("n_docs").alias("n_docs"), F.hll_union_agg("sketch").alias("_all"))
        return sums.select("first_month", "last_month", "shelf_id", "n_docs", F.hll_sketch_estimate("_all").cast("double").alias("approx_terms"))

    overall = spans.withColumn("shelf_id", F.lit(None).cast("long"))
    return merged(spans.filter("shelf_id IS NOT NULL")).unionByName(merged(overall))

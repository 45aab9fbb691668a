"""Declared schemas and readers for the deposit library's tables.

Tables are read with fixed schemas instead of inferred ones, so a file with a
drifted schema fails loudly and the scan can prune columns and push filters
into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOK_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("shelf_id", T.LongType()),
        T.StructField("content", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField(
            "delivery",
            T.StructType(
                [
                    T.StructField("batch_id", T.StringType()),
                    T.StructField("agent", T.StringType()),
                ]
            ),
        ),
    ]
)

BOOK_CATALOG = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("author_alias", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("shelf_id", T.LongType()),
        T.StructField("pub_year", T.IntegerType()),
        T.StructField("subjects", T.ArrayType(T.StringType())),
        T.StructField("cataloged_at", T.TimestampType()),
    ]
)

FILE_REMOVALS = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("removed_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

TERM_LOOKUPS = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("shelf_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("query_text", T.StringType()),
    ]
)

SHELVES = T.StructType(
    [
        T.StructField("shelf_id", T.LongType()),
        T.StructField("shelf_code", T.StringType()),
        T.StructField("shelf_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("stop_list", T.StringType()),
        T.StructField("punct_set", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
    ]
)

STOP_WORDS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw_line", T.StringType()),
    ]
)

PUNCT_SETS = T.StructType(
    [
        T.StructField("set_name", T.StringType()),
        T.StructField("raw_text", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "book_files": BOOK_FILES,
    "book_catalog": BOOK_CATALOG,
    "file_removals": FILE_REMOVALS,
    "term_lookups": TERM_LOOKUPS,
    "shelves": SHELVES,
    "stop_words": STOP_WORDS,
    "punct_sets": PUNCT_SETS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class BookTables:
    """The tables of one deposit-library folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def save_bucketed_deliveries(book_files: DataFrame, table: str, buckets: int) -> DataFrame:
    """Store the delivery log as a catalog table bucketed and sorted by
    ``file_path`` and return it.

    Read back through the catalog, the corpus merge (a window per path)
    and every per-document aggregation after it find their input already
    clustered by path, so the text is never shuffled. ``buckets`` should be
    sized so one bucket of text fits a task comfortably."""
    (
        book_files.write.mode("overwrite")
        .bucketBy(buckets, "file_path")
        .sortBy("file_path")
        .saveAsTable(table)
    )
    return book_files.sparkSession.table(table)

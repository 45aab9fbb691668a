"""Stop lists and punctuation sets, read exactly as stored.

A stop-list line is a word exactly as written: no trimming, lowercasing or
comment handling, so a blank line is the empty word and a trailing blank or
carriage return stays part of the word. A punctuation file is not parsed:
every character of it is punctuation, which is why the brackets, quotes,
commas, the space and the newline of a list-like file count too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def load_stop_lists(stop_words: DataFrame) -> DataFrame:
    """One row per list and distinct word; ``first_line`` is the smallest
    line number holding it. Columns: list_name, word, first_line."""
    return stop_words.groupBy("list_name", F.col("raw_line").alias("word")).agg(
        F.min("line_no").alias("first_line")
    )


def stop_list(stop_words: DataFrame, list_name: str | None) -> DataFrame:
    """The distinct words of one list as a one-column ``term`` table; an
    unknown or null name gives an empty table, which removes nothing."""
    words = stop_words.filter(F.col("list_name") == F.lit(list_name))
    return words.select(F.col("raw_line").alias("term")).distinct()


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word text file, one word per line, as a ``term`` table."""
    return spark.read.text(path).select(F.col("value").alias("term")).distinct()


_ANY_CHARACTER = "(?s)."


def load_punctuation_sets(punct_sets: DataFrame) -> DataFrame:
    """One row per set and distinct character (code point) of its raw text.
    Columns: set_name, ch."""
    chars = F.explode(F.regexp_extract_all("raw_text", F.lit(_ANY_CHARACTER), 0))
    return punct_sets.select("set_name", chars.alias("ch")).distinct()


def punctuation(punct_sets: DataFrame, set_name: str) -> Column:
    """The raw text of one punctuation set as a scalar column.

    Evaluated once as a scalar subquery and inlined into the strip
    expressions; a missing set yields null, which strips nothing."""
    return punct_sets.filter(F.col("set_name") == F.lit(set_name)).select("raw_text").scalar()


def read_punctuation(spark: SparkSession, path: str) -> Column:
    """A punctuation file's whole content as a scalar column."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.coalesce(F.max("value"), F.lit("")).alias("raw_text")).scalar()

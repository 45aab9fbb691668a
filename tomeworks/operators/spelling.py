"""Similar words by edit distance, without comparing all words.

If a word turns into another with at most two edits, deleting up to two
characters from the beginnings of both can make them equal. So each word is
filed under its beginning with up to two characters deleted, and only words
filed together are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
#: Characters of a word that are used for filing. Edits further on need no
#: deletion, so long words have no more forms than short ones.
BEGINNING = 10


def _one_deleted(word: Column) -> Column:
    """All strings that ``word`` gives with one character deleted."""
    places = F.sequence(F.lit(1), F.length(word))
    shorter = F.transform(places, lambda i: F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, F.length(word))))
    return F.when(F.length(word) > 0, shorter).otherwise(F.array().cast("array<string>"))


def _forms(df: DataFrame) -> DataFrame:
    """One row per different form that each ``term`` of ``df`` is filed under."""
    begun = df.withColumn("_w0", F.substring("term", 1, BEGINNING))
    once = begun.withColumn("_w1", F.array_distinct(_one_deleted(F.col("_w0"))))
    twice = F.flatten(F.transform("_w1", _one_deleted))
    forms = F.array_distinct(F.concat(F.array("_w0"), F.col("_w1"), twice))
    return once.withColumn("_form", F.explode(forms)).drop("_w0", "_w1")


def nearest_words(unknown: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """For each ``term`` of ``unknown`` the most similar word of
    ``vocabulary`` (term, df): the one with the fewest edits (insertions,
    deletions and replacements of a code point), then the largest df, then the
    smallest. At most two edits count, and fewer than half of the unknown
    term's length. Columns: term, suggestion, distance, df.

    Words of other lengths than the unknown ones are left out before they are
    filed, and the filed words are joined by form, never with each other."""
    lengths = unknown.select(F.explode(F.sequence(F.length("term") - MAX_EDITS, F.length("term") + MAX_EDITS)).alias("_n")).distinct()
    near = vocabulary.join(lengths, F.length("term") == F.col("_n"), "left_semi")
    filed = _forms(near.select("term", "df")).withColumnRenamed("term", "suggestion")
    pairs = _forms(unknown.select("term").distinct()).join(filed, "_form")
    distance = F.levenshtein("term", "suggestion", MAX_EDITS)
    close = pairs.filter(F.abs(F.length("term") - F.length("suggestion")) <= MAX_EDITS).withColumn("distance", distance)
    close = close.filter((F.col("distance") >= 0) & (F.col("distance") * 2 < F.length("term")))
    best = close.groupBy("term").agg(F.min(F.struct("distance", (-F.col("df")).alias("_less"), "suggestion")).alias("_b"))
    return best.select("term", "_b.suggestion", "_b.distance", (-F.col("_b._less")).alias("df"))

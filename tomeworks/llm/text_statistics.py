"""Measures of a text that tell prose from junk, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"
#: Characters rare in prose.
SYMBOLS = r"[#*$%&|<>]"
#: Words of a window in which repetition is measured.
WINDOW = 8

#: Shares that decide about quality, by name; each is null for a text without words.
RATIOS = {
    "words": "cast(n_words AS double)",
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "distinct_words": "n_distinct_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}


def _repeated(windows: Column) -> Column:
    """Number of words in windows that occur twice or more, from the hash of
    the window at each word. Equal windows are neighbours once sorted; the
    steps between their positions, at most a window each, add up to the words."""
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    shifted = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), pairs)
    same = F.zip_with(pairs, shifted, lambda a, b: F.struct((a.h.eqNullSafe(b.h)).alias("same"), a.i.alias("i"), b.i.alias("before")))
    places = F.flatten(F.transform(F.filter(same, lambda x: x.same & x.i.isNotNull()), lambda x: F.array(x.i, x.before)))
    places = F.sort_array(F.array_distinct(places))
    steps = F.zip_with(places, F.slice(places, 2, F.greatest(F.size(places), F.lit(1))), lambda a, b: F.least(F.lit(WINDOW), b - a))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over every whole text of ``docs`` (doc_id, text): doc_id, n_words,
    word_chars, n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (in windows of eight words found more than once), n_capitals,
    n_distinct_words, n_lines. Lines without a word don't count. A null text has
    zeros throughout."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "doc_id",
        F.array_remove(F.split(text, SPACE), "").alias("word"),
        lines.alias("line"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
    )
    hashed = split.withColumn("hash", F.transform("word", lambda w: F.xxhash64(w)))
    hashed = hashed.withColumn("windows", F.col("hash"))
    for width in (1, 2, 4):  # each step joins the hashes of two neighbouring stretches
        after = F.slice("windows", width + 1, F.greatest(F.size("windows"), F.lit(0)))
        hashed = hashed.withColumn("windows", F.zip_with("windows", after, lambda a, b: F.xxhash64(a, b)))
    hashed = hashed.withColumn("windows", F.slice("windows", 1, F.greatest(F.size("windows") - WINDOW + 1, F.lit(0))))
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    return hashed.select(
        "doc_id",
        F.size("word").cast("long").alias("n_words"),
        F.length(F.array_join("word", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("line") - F.size(F.array_distinct("line"))).cast("long").alias("n_dup_lines"),
        F.when(again, _repeated(F.col("windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        "n_capitals",
        F.size(F.array_distinct("hash")).cast("long").alias("n_distinct_words"),
        F.size("line").cast("long").alias("n_lines"),
    )


def with_ratios(statistics: DataFrame) -> DataFrame:
    """Add the columns of ``RATIOS``."""
    return statistics.withColumns({name: F.when(F.col("n_words") > 0, F.expr(rule)) for name, rule in RATIOS.items()})

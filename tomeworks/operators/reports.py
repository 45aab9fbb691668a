"""The four corpus jobs run together, each result left as a JSON object.

The word counts behind the first three jobs are made once and shared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.operators import jobs
from tomeworks.operators.counts import check_k
from tomeworks.session import cut_lineage
from tomeworks.sources.sinks import read_json_entries, write_counts_json, write_keywords_json

# Each job's letter and the folder of its result.
REPORTS = {"A": "top_words", "B": "top_content_words", "C": "top_stripped_words", "D": "keywords"}


def write_reports(docs: DataFrame, stop: DataFrame, punct: Column, out: str, k: int = 40, n_keywords: int = 5) -> None:
    """Write the ``k`` most frequent words, content words and stripped words of
    ``docs`` as one JSON file each, and the ``n_keywords`` keywords of all documents
    as one JSON object, under ``out``. Earlier reports there are replaced."""
    check_k(k)
    check_k(n_keywords)
    vocab = cut_lineage(jobs.vocabulary(docs))
    ranked = {
        "A": jobs.frequent_words(vocab, k),
        "B": jobs.frequent_content_words(vocab, stop, k),
        "C": jobs.frequent_stripped_words(vocab, stop, punct, k),
    }
    for job, words in ranked.items():
        write_counts_json(words, f"{out}/{REPORTS[job]}", one_file=True)
    keywords = jobs.top_keywords(docs, punct, n_keywords, zero_fill=True)
    write_keywords_json(keywords, f"{out}/{REPORTS['D']}", flat=True)


def read_reports(spark: SparkSession, out: str) -> DataFrame:
    """The entries of all reports under ``out``. Columns: job, pos, term, value."""
    parts = [
        read_json_entries(spark, f"{out}/{name}").select(F.lit(job).alias("job"), "pos", "term", "value")
        for job, name in REPORTS.items()
    ]
    return reduce(DataFrame.unionByName, parts)

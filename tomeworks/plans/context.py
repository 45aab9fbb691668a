"""Shared inputs of the named queries: tables, corpus, tokens and terms."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.functions.text import has_whitespace_token
from tomeworks.operators.corpus import current_corpus
from tomeworks.operators.tokens import count_keyword_terms, keyword_terms
from tomeworks.sources.lists import punctuation, stop_list
from tomeworks.session import stored
from tomeworks.sources.tables import BookTables

DEFAULT_PUNCT_SET = "classic"
DEFAULT_STOP_LIST = "en-core"


class Library:
    """The deposit library in one folder, with its derived frames.

    Derived frames are built once per ``Library`` so a query that uses the
    corpus twice refers to one plan, which lets Spark reuse its shuffle."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = BookTables(spark, folder)
        self._shared: dict[str, DataFrame] = {}

    @cached_property
    def corpus(self) -> DataFrame:
        return current_corpus(self.tables.book_files, self.tables.file_removals)

    @cached_property
    def document_ids(self) -> DataFrame:
        """The doc_id of every current document. Whether a version has text can be
        told from its first character, so no text is moved."""
        files = self.tables.book_files.withColumn("content", F.substring("content", 1, 1))
        return current_corpus(files, self.tables.file_removals).select("doc_id")

    def punct(self, set_name: str = DEFAULT_PUNCT_SET) -> Column:
        return punctuation(self.tables.punct_sets, set_name)

    def stop(self, list_name: str | None = DEFAULT_STOP_LIST) -> DataFrame:
        return stop_list(self.tables.stop_words, list_name)

    def terms(self, set_name: str = DEFAULT_PUNCT_SET, docs: DataFrame | None = None, key: str = "doc_id") -> DataFrame:
        return keyword_terms(self.corpus if docs is None else docs, self.punct(set_name), key)

    def tf(self, set_name: str = DEFAULT_PUNCT_SET) -> DataFrame:
        """Per-document term frequencies, lazily planned."""
        return count_keyword_terms(self.corpus, self.punct(set_name))

    def shared_tf(self, set_name: str = DEFAULT_PUNCT_SET) -> DataFrame:
        """Term frequencies stored once in the shared folder, for queries that read them several times (scores, document
        frequencies, N): the text is then merged and tokenized once."""
        if set_name not in self._shared:
            self._shared[set_name] = stored(self.tf(set_name), "term-frequencies")
        return self._shared[set_name]


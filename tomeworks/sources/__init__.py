"""Readers and writers: the book tables, side lists, text folders and JSON."""

from tomeworks.sources.folder import read_corpus, write_corpus_folder
from tomeworks.sources.lists import (
    load_punctuation_sets,
    load_stop_lists,
    punctuation,
    read_punctuation,
    read_stopwords,
    stop_list,
)
from tomeworks.sources.sinks import (
    read_json_object,
    write_counts_json,
    write_json_object,
    write_keywords_json,
)
from tomeworks.sources.tables import SCHEMAS, BookTables, read_table

__all__ = [
    "SCHEMAS",
    "BookTables",
    "load_punctuation_sets",
    "load_stop_lists",
    "punctuation",
    "read_corpus",
    "read_json_object",
    "read_punctuation",
    "read_stopwords",
    "read_table",
    "stop_list",
    "write_corpus_folder",
    "write_counts_json",
    "write_json_object",
    "write_keywords_json",
]

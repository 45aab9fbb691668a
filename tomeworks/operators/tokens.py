"""Token streams: one row per token occurrence.

Tokenizing is a narrow, per-document step: each document's tokens are
generated in the task that holds its text, so the stream inherits the
corpus's partitioning by ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tomeworks.functions.text import (
    space_token_array,
    strip_one_edge,
    whitespace_token_array,
)


def _positioned(docs: DataFrame, tokens: Column, key: str) -> DataFrame:
    return docs.select(key, F.posexplode(tokens).alias("pos", "token")).select(
        key, F.col("pos").cast("bigint").alias("pos"), "token"
    )


def space_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Word-count tokens: lowercase, cut at spaces and line breaks only.
    Columns: doc_id, pos (0-based among the document's tokens), token."""
    return _positioned(docs, space_token_array(text), key)


def whitespace_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keyword-job tokens: lowercase, cut at runs of Unicode white space.
    Columns: doc_id, pos, token."""
    return _positioned(docs, whitespace_token_array(text), key)


def _keys(key: str | list[str] | None) -> list[str]:
    if key is None:
        return []
    return [key] if isinstance(key, str) else list(key)


def explode_tokens(docs: DataFrame, tokens: Column, key: str | list[str] | None = "doc_id") -> DataFrame:
    """One row per token of the array expression ``tokens``: columns
    ``key`` (one name, several, or None) and ``term``."""
    return docs.select(*_keys(key), F.explode(tokens).alias("term"))


def drop_empty(terms: DataFrame, term: str = "term") -> DataFrame:
    """Remove the empty word."""
    return terms.filter(F.col(term) != "")


def filter_min_length(terms: DataFrame, n: int = 2, term: str = "term") -> DataFrame:
    """Keep tokens of at least ``n`` characters (code points)."""
    return terms.filter(F.length(term) >= n)


def keyword_terms(
    docs: DataFrame, punct: Column, key: str | list[str] = "doc_id", text: str = "text"
) -> DataFrame:
    """Keyword-job terms: whitespace tokens with one punctuation mark
    stripped from one edge. Columns: ``key``, term."""
    toks = explode_tokens(docs, whitespace_token_array(text), key)
    return toks.select(*_keys(key), strip_one_edge("term", punct).alias("term"))


def keyword_term_array(docs: DataFrame, punct: Column, text: str = "text", name: str = "terms") -> DataFrame:
    """Add the keyword-job terms of each text as an array column ``name``,
    in text order, computed within the row (no shuffle)."""
    bound = docs.withColumn("_punct", punct)
    stripped = F.transform(whitespace_token_array(text), lambda t: strip_one_edge(t, F.col("_punct")))
    return bound.withColumn(name, stripped).drop("_punct")


def distinct_keyword_terms(docs: DataFrame, punct: Column, text: str = "text", name: str = "terms") -> DataFrame:
    """Add the different keyword-job terms of each text as an array column
    ``name``. Each different token is stripped once."""
    bound = docs.withColumns({"_punct": punct, name: F.array_distinct(whitespace_token_array(text))})
    stripped = F.transform(name, lambda t: strip_one_edge(t, F.col("_punct")))
    return bound.withColumn(name, F.array_distinct(stripped)).drop("_punct")


def _strip_one_edge(token: str, marks: str) -> str:
    """``functions.text.strip_one_edge`` for one token."""
    if len(token) >= 2 and token[-1] in marks:
        return token[:-1]
    return token[1:] if len(token) >= 2 and token[0] in marks else token


def _most_frequent(found: pa.Table, terms: pa.Array, k: int) -> pa.Table:
    """The ``k`` terms of each row with the highest counts, ties by term."""
    place = np.argsort(pc.sort_indices(terms).to_numpy())
    row, term, count = (found[c].to_numpy() for c in ("row", "term", "count_all"))
    order = np.lexsort((place[term], -count, row))
    row = row[order]
    return found.take(order[np.arange(len(row)) - np.searchsorted(row, row) < k])


def _count_in_rows(batches: Iterable[pa.RecordBatch], k: int | None = None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        tokens, marks = batch.column("tokens"), batch.column("punct")[0].as_py() or ""
        coded = pc.list_flatten(tokens).dictionary_encode()
        # Each distinct token is stripped once; several may become the same term.
        terms = pa.array([_strip_one_edge(t, marks) for t in coded.dictionary.to_pylist()], pa.string()).dictionary_encode()
        rows = pa.table({"row": pc.list_parent_indices(tokens), "term": terms.indices.take(coded.indices)})
        found = rows.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
        if k is not None:
            found = _most_frequent(found, terms.dictionary, k)
        keys = batch.drop_columns(["tokens", "punct"]).take(found["row"].combine_chunks())
        term = terms.dictionary.take(found["term"].combine_chunks())
        counted = pa.Table.from_batches([keys]).append_column("term", term).append_column("tf", found["count_all"])
        yield from counted.to_batches()


def count_keyword_terms(
    docs: DataFrame, punct: Column, key: str | list[str] = "doc_id", text: str = "text", k: int | None = None
) -> DataFrame:
    """How often each keyword-job term occurs in the text of each row. Columns:
    ``key``, term, tf. Rows that share a key are counted apart. With ``k``, only
    the ``k`` most frequent terms of each row are given, ties by term.

    A batch of texts is counted at a time, so the memory of a task does not grow
    with the number of its documents."""
    keys = _keys(key)
    rows = docs.select(*keys, whitespace_token_array(text).alias("tokens"), punct.alias("punct"))
    schema = StructType(rows.select(*keys).schema.fields).add("term", StringType()).add("tf", LongType())
    return rows.mapInArrow(partial(_count_in_rows, k=k), schema)

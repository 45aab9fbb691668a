"""Fuzzy line deduplication across all documents.

Equal lines are counted once by a hash. Lines that share a band of MinHash
values over their character shingles become candidates, candidates are compared
exactly, and of each component of linked lines one line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.llm.components import components
from tomeworks.llm.hashing import band_keys, char_shingles, min_hashes, stretch_hashes, text_chunks
from tomeworks.llm.similar import band_groups, links_within, one_text_each
from tomeworks.session import stored

#: A pair at similarity 0.8 shares none of 11 bands of 4 three times in 1,000.
BANDS, ROWS = 11, 4


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and number within the row of every line with a
    character other than white space."""
    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    ends = np.append(starts[1:], len(data))
    last = np.append(row[1:] != row[:-1], True)
    ends = np.where(last, offsets[row + 1], ends - 1)
    number = np.arange(len(row)) - np.searchsorted(row, row)
    seen = np.append(0, np.cumsum(data > ord(" ")))
    full = seen[ends] > seen[starts]
    return starts[full], ends[full], row[full], number[full]


def repeated_lines(docs: DataFrame, similarity: float = 0.8, width: int = 8) -> DataFrame:
    """Which lines of every document of ``docs`` (doc_id long, text) stay.

    Lines are linked if they share at least ``similarity`` of their runs of
    ``width`` characters (Jaccard). Of all lines linked with each other, directly
    or through others, the first one stays, in order of doc_id and line number.

    Columns: doc_id, n_lines (lines that are not blank), kept (0-based numbers of
    those that stay, ascending). Blank lines are no lines here. A null or empty
    text has none. Rows that repeat a doc_id are one document, with one of their
    texts if these differ (see ``one_text_each``); rows without one are left out."""
    bands = [f"band_{k}" for k in range(BANDS)]

    def shingled(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [char_shingles(data, offsets[:-1], offsets[1:], width) for _, _, data, offsets in text_chunks(column)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch.column("text")):
                starts, ends, row, number = _lines(data, offsets)
                shingles, counts = char_shingles(data, starts, ends, width)
                if not len(counts):
                    continue
                marks = [m.astype(np.int64) for m in stretch_hashes(data, starts, ends)]
                keys = band_keys(min_hashes(shingles, counts, BANDS * ROWS), ROWS)
                _, own = np.unique(np.stack([row, marks[0], marks[1]]), axis=1, return_index=True)
                ids = batch.column("doc_id").take(pa.array(first + row[own]))
                columns = [ids, number[own].astype(np.int32), marks[0][own], marks[1][own], *keys[own].T]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "line", "mark_a", "mark_b", *bands])

    texts = one_text_each(docs.where("doc_id IS NOT NULL").select("doc_id", "text"))
    schema = ", ".join(["doc_id long, line int, mark_a long, mark_b long", *(f"{b} long" for b in bands)])
    signed = texts.mapInArrow(sign, schema)
    first = [F.min_by("line", "doc_id").alias("line"), F.min("doc_id").alias("doc_id")]
    distinct = signed.groupBy("mark_a", "mark_b").agg(*first, *[F.min(b).alias(b) for b in bands]).drop("mark_a", "mark_b")
    distinct = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "lines")

    groups = stored(band_groups(distinct, BANDS).join(distinct.select("id", "doc_id", "line"), "id"), "candidates")
    by_doc = groups.groupBy("doc_id").agg(F.collect_list(F.struct("line", "id", "shared")).alias("wanted"))
    asked = texts.join(by_doc, "doc_id").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    members = asked.select("w.id", "w.shared", F.get("lines", F.col("w.line")).alias("text"))
    members = members.withColumn("component", F.explode(F.array_remove("shared", 0)))
    links = stored(links_within(members, shingled, similarity), "links")
    joined = components(links.select("id", "other")).join(groups.select("id", "doc_id", "line"), "id")
    stay = joined.groupBy("component").agg(F.min(F.struct("doc_id", "line", "id")).alias("first"))
    gone = joined.join(stay.select(F.col("first.id").alias("id")), "id", "left_anti").select("id")
    kept = distinct.select("id", "doc_id", "line").join(gone, "id", "left_anti")
    kept = kept.groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("kept"))

    full = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x00-\x20]"))
    sizes = texts.select("doc_id", F.coalesce(F.size(full), F.lit(0)).cast("long").alias("n_lines"))
    sizes = sizes.groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"))
    return sizes.join(kept, "doc_id", "left").select("doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("kept", F.array().cast("array<int>")).alias("kept"))


def without_repeated_lines(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with only the lines that stay by ``found``, blank lines
    included, and n_chars to match. A document that loses all its lines is a copy
    of others and goes; one that had none stays, as do rows without a doc_id. Of
    rows that repeat a doc_id with different texts, those with the text that
    ``found`` speaks of stay."""

    name = "stay"
    while name in docs.columns:
        name += "_"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = batch.column("text").to_pylist(), batch.column(name).to_pylist()
            for i, (text, stay) in enumerate(zip(texts, kept, strict=True)):
                if text is not None and stay is not None:
                    stay = set(stay)
                    lines = enumerate(text.split("\n"))
                    texts[i] = "\n".join(x for k, x in lines if k in stay or not any(c > " " for c in x))
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    changed = found.where("size(kept) < n_lines").select("doc_id", F.col("kept").alias(name))
    joined = one_text_each(docs).join(changed, "doc_id", "left").where(f"{name} IS NULL OR size({name}) > 0").select(*docs.columns, name)
    out = joined.mapInArrow(cut, joined.schema).drop(name)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def line_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that stay in every document of ``documents``."""
    return repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))

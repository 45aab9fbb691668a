"""Near-duplicate documents: a Jaccard self-join on word shingles.

Documents with equal shingle sets are one text from the start. Texts that share
a band of MinHash values become candidates. A pair of candidates is compared a
few MinHash values at a time and dropped once its similarity is very unlikely to
reach the threshold (Bayesian pruning); whatever is left is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.llm.components import components
from tomeworks.llm.hashing import band_keys, min_hashes, mixed, ranges, text_chunks, word_shingles
from tomeworks.llm.similar import candidate_groups, links_within, one_text_each, shingle_sets
from tomeworks.session import stored

#: A pair at similarity 0.8 shares none of 25 bands of 5 once in 20,000 times.
BANDS, ROWS = 25, 5
#: MinHash values compared at a time, and at most, before a pair is verified.
STEP, MOST = 16, 96
#: Pairs less likely than this to reach the threshold are dropped.
TOLERANCE = 1e-4

#: Words are runs of bytes above the blank; A-Z count as a-z.
LETTERS = np.arange(256, dtype=np.uint64)
LETTERS[: ord(" ") + 1] = 0
LETTERS[ord("A") : ord("Z") + 1] += 32


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """The class of every document of ``docs`` (doc_id long, text).

    Columns: doc_id; class_id, the smallest doc_id among the documents it is
    linked with, directly or through others; n_links, the number of other texts
    that share at least ``similarity`` of their runs of ``width`` words with
    it. Texts with equal shingles are one text: copies have J = 1, share a class
    and have the same number of links.

    A text without a word (null and empty ones too) is like no other and is a
    class of its own. A text of fewer than ``width`` words is one run. Rows that
    repeat a doc_id are one document, with one of their texts if these differ (see
    ``one_text_each``), and have a row each; rows without one are left out."""
    bands = [f"band_{k}" for k in range(BANDS)]

    def shingled(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [word_shingles(data, offsets, LETTERS, width) for _, _, data, offsets in text_chunks(column)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column("text")):
                shingles, counts = word_shingles(data, offsets, LETTERS, width)
                full = counts > 0
                marks = np.zeros((2, end - row), np.uint64)
                keys = np.zeros((end - row, BANDS), np.int64)
                if full.any():
                    sets, sizes = shingle_sets(shingles, counts)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    marks[0, full] = np.add.reduceat(mixed(sets, 1), starts)
                    marks[1, full] = np.bitwise_xor.reduceat(mixed(sets, 2), starts)
                    keys[full] = band_keys(min_hashes(shingles, counts[full], BANDS * ROWS), ROWS)
                columns = [batch.column("doc_id").slice(row, end - row), pa.array(full), *map(pa.array, marks.astype(np.int64))]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, keys.T)], names=["doc_id", "full", "mark_a", "mark_b", *bands])

    def may_reach(shingles: np.ndarray, counts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        full = np.flatnonzero(counts)
        signatures = np.zeros((len(counts), MOST), np.uint32)
        signatures[full] = min_hashes(shingles, counts[full], MOST)
        least = fewest_matches(similarity, TOLERANCE)
        left, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
        for seen in range(STEP, MOST + 1, STEP):
            now = slice(seen - STEP, seen)
            matches += (signatures[a[left], now] == signatures[b[left], now]).sum(1)
            likely = matches >= least[seen]
            left, matches = left[likely], matches[likely]
        return left

    schema = ", ".join(["doc_id long, full boolean, mark_a long, mark_b long", *(f"{b} long" for b in bands)])
    texts = one_text_each(docs.where("doc_id IS NOT NULL").select("doc_id", "text"))
    prints = stored(texts.mapInArrow(fingerprints, schema), "fingerprints")
    marks = ["mark_a", "mark_b"]
    classes = prints.where("full").groupBy(*marks).agg(F.min("doc_id").alias("id"), *[F.min(b).alias(b) for b in bands])
    classes = stored(classes, "classes")
    groups = candidate_groups(classes, BANDS)
    members = groups.join(texts.withColumnRenamed("doc_id", "id"), "id").select("id", "component", "text")
    links = stored(links_within(members, shingled, similarity, may_reach), "links")
    joined = components(links.select("id", "other"))
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    of_class = classes.select(*marks, "id").join(counts, "id", "left").join(joined, "id", "left")
    of_class = stored(of_class.select(*marks, F.coalesce("component", "id").alias("class_id"), "n_links"), "classes")
    found = prints.select("doc_id", "full", *marks).join(of_class.withColumn("full", F.lit(True)), ["full", *marks], "left")
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


@cache
def fewest_matches(similarity: float, tolerance: float) -> dict[int, int]:
    """For each number of compared MinHash values, the fewest equal ones at
    which a pair may still reach ``similarity`` with a posterior probability of
    ``tolerance`` or more, all similarities being equally likely beforehand."""
    found = {}
    grid = (np.arange(20_000) + 0.5) / 20_000
    for n in range(STEP, MOST + 1, STEP):
        for matches in range(n + 1):
            scale = lgamma(n + 2) - lgamma(matches + 1) - lgamma(n - matches + 1)
            density = np.exp(scale + matches * np.log(grid) + (n - matches) * np.log1p(-grid))
            if density[grid >= similarity].mean() * (1 - similarity) >= tolerance:
                found[n] = matches
                break
    return found


def one_of_each(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the near-duplicates in ``found``: the document whose id
    names the class stays. Rows without a doc_id stay."""
    extra = found.where("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document in ``documents``: five-word
    shingles, Jaccard 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

"""A topic model of term counts, fitted over all documents.

Every document is a mixture of topics and every topic a weighting of terms
(probabilistic latent semantic analysis with priors). A round of the fit is one
Spark job: each task works out the mixtures of its own documents and adds up what
they say about the topics; only these sums, one for each topic and term, leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.session import stored

#: Terms that take part: found in so large a share of all documents, at most so many.
LEAST_SHARE, MOST_SHARE, VOCABULARY = 0.01, 0.1, 10_000
#: Documents, at most, among which those that the topics start from are looked for.
SEEDS = 2_000
#: Added to a document's count of each topic, and to a topic's of each term.
TOPIC_PRIOR, TERM_PRIOR = 0.1, 0.01
#: Counts worked on at a time.
BLOCK = 100_000


def _mixtures(weights: np.ndarray, sizes: np.ndarray, numbers: np.ndarray, n: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The topics' shares in each document, and the part of each count that each
    topic explains. ``sizes``: terms of each document; ``numbers``, ``n``: the
    terms and how often they occur."""
    doc = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    own = weights[:, numbers].T
    shares = np.full((len(sizes), len(weights)), 1 / len(weights))
    for _ in range(steps):
        parts = shares[doc] * own
        parts *= (n / np.maximum(parts.sum(1), 1e-300))[:, None]
        shares = np.add.reduceat(parts, first, axis=0) + TOPIC_PRIOR
        shares /= shares.sum(1, keepdims=True)
    return shares, parts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        begin = 0
        ends = np.cumsum([len(x) for x in batch.column("terms")])
        while begin < len(ends):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + BLOCK, "right")))
            part = batch.slice(begin, end - begin)
            terms = part.column("terms").flatten()
            yield part, np.diff(ends[begin:end], prepend=done), terms.field("number").to_numpy(), terms.field("n").to_numpy()
            begin = end


@dataclass
class TopicModel:
    """``terms`` and, for each topic, their weights, which add up to 1."""

    terms: list[str]
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as the tables ``weights`` and ``top_terms`` (each
        topic's ten heaviest terms) under ``path``."""
        rows = [(k, i, term, float(w)) for k, own in enumerate(self.weights) for i, (term, w) in enumerate(zip(self.terms, own, strict=True))]
        spark.createDataFrame(rows, "topic int, number int, term string, weight double").write.mode("overwrite").parquet(f"{path}/weights")
        best = [(k, rank, self.terms[i], float(own[i])) for k, own in enumerate(self.weights) for rank, i in enumerate(np.argsort(-own, kind="stable")[:10], 1)]
        spark.createDataFrame(best, "topic int, rank int, term string, weight double").write.mode("overwrite").parquet(f"{path}/top_terms")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        rows = spark.read.parquet(f"{path}/weights").orderBy("topic", "number").toArrow()
        k = len(set(rows["topic"].to_pylist()))
        return cls(rows["term"].to_pylist()[: len(rows) // max(k, 1)], rows["weight"].to_numpy().reshape(k, -1))

    def numbered(self, tf: DataFrame) -> DataFrame:
        """The documents of ``tf`` (doc_id, term, tf) that hold terms of the model:
        doc_id, terms (number and count)."""
        numbers = tf.sparkSession.createDataFrame(list(enumerate(self.terms)), "number int, term string")
        known = tf.join(F.broadcast(numbers), "term")  # at most VOCABULARY rows
        return known.groupBy("doc_id").agg(F.collect_list(F.struct("number", F.col("tf").alias("n"))).alias("terms"))

    def main_topics(self, tf: DataFrame, steps: int = 20) -> DataFrame:
        """The topic with the largest share in each document of ``tf`` (of equals,
        the first): doc_id, topic, share. Where a document has none of the model's
        terms, all topics have the same share."""
        weights = self.weights

        def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, *counts in _blocks(batches):
                shares = _mixtures(weights, *counts, steps)[0]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shares.argmax(1), pa.int32()), pa.array(shares.max(1))], names=["doc_id", "topic", "share"])

        found = self.numbered(tf).mapInArrow(label, f"doc_id {tf.schema['doc_id'].dataType.simpleString()}, topic int, share double")
        even = 1 / len(weights)
        all_docs = tf.select("doc_id").distinct().join(found, "doc_id", "left")
        return all_docs.select("doc_id", F.coalesce("topic", F.lit(0)).alias("topic"), F.greatest(F.coalesce("share", F.lit(even)), F.lit(even)).alias("share"))


def telling_terms(tf: DataFrame) -> list[str]:
    """The terms that tell topics apart, neither rare nor common, the most frequent
    first. A table without such terms uses all."""
    df = stored(tf.groupBy("term").agg(F.count("*").alias("df")), "term-docs")
    n = tf.select("doc_id").distinct().count()
    middle = df.filter(F.col("df").between(max(2, LEAST_SHARE * n), max(10, MOST_SHARE * n)))
    best = [d.orderBy(F.desc("df"), "term").limit(VOCABULARY) for d in (middle, df)]
    return [r.term for r in best[0].collect()] or [r.term for r in best[1].collect()]


def _start(docs: DataFrame, k: int, size: int) -> np.ndarray:
    """Topics that begin as single documents, each unlike those chosen before."""
    rows = docs.orderBy(F.xxhash64("doc_id")).limit(SEEDS).select("terms").toArrow()["terms"].to_pylist()
    counts = np.zeros((len(rows), size), np.float32)
    for own, terms in zip(counts, rows, strict=True):
        own[[t["number"] for t in terms]] = [t["n"] for t in terms]
    unit = counts * np.log(1 + len(rows) / (1 + (counts > 0).sum(0)))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    random = np.random.default_rng(1)
    chosen, closest = [], np.zeros(len(rows))
    while len(chosen) < k:
        chance = np.clip(1 - closest, 1e-9, None) ** 2
        chosen.append(int(random.choice(len(rows), p=chance / chance.sum())))
        closest = np.maximum(closest, unit @ unit[chosen[-1]])
    return counts[chosen] + 0.05 * counts.mean(0) + TERM_PRIOR


def learn_topics(tf: DataFrame, k: int, rounds: int = 10) -> TopicModel:
    """Fit ``k`` topics on all documents of ``tf`` (stored; doc_id, term, tf)."""
    model = TopicModel(telling_terms(tf), np.empty((k, 0)))
    size = len(model.terms)
    docs = stored(model.numbered(tf), "numbered-terms")
    if not size:
        return model
    weights = _start(docs, k, size)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size))
        for _, sizes, numbers, n in _blocks(batches):
            parts = _mixtures(weights, sizes, numbers, n, 5)[1]
            for topic in range(k):
                sums[topic] += np.bincount(numbers, parts[:, topic], size)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], names=["at", "sum"])

    for _ in range(rounds):
        weights = weights / weights.sum(1, keepdims=True)
        sums = docs.select("terms").mapInArrow(gather, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).toArrow()
        weights = np.full(k * size, TERM_PRIOR)
        weights[sums["at"].to_numpy()] += sums["sum"].to_numpy()
        weights = weights.reshape(k, size)
    model.weights = weights / weights.sum(1, keepdims=True)
    return model

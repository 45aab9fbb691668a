"""Toxic words and documents, by a linear-chain conditional random field.

Labels mark whole documents. Words and word beginnings that are far more common
in toxic documents mark the tokens to learn from. The field weighs these signs
against each other and learns that toxic words come in runs. Its marginals tell
which words offend; together they give the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.llm.hashing import mixed, text_chunks, word_hashes

#: Letters and bytes beyond ASCII make up words; A-Z count as a-z.
LETTERS = np.zeros(256, np.uint64)
LETTERS[97:123], LETTERS[65:91], LETTERS[128:] = range(97, 123), range(97, 123), range(128, 256)

#: A word shows itself and its first letters (in bytes).
BEGINNINGS = (5, 7)
#: Labels that are learned from, at most, and documents that the weights are fitted on.
LABELS, FITTED_DOCS = 200_000, 20_000
#: Signs kept, documents that each must occur in, and how much likelier it must
#: be in toxic ones (natural logarithm).
SIGNS, LEAST_DOCS, LEAST_ODDS = 20_000, 4, 2.0
#: Words of a stretch over which the chain runs, and stretches fitted at a time.
STRETCH, BLOCK = 32, 4_096


def word_signs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the signs of every word (a column for each kind), and the number
    of words in each row."""
    words, n = word_hashes(data, offsets, LETTERS)
    folded = LETTERS[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = folded != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[:-1] & (edge[:-1] | ~np.append(False, inside[:-2])))
    signs = [words]
    padded = np.append(folded, np.zeros(max(BEGINNINGS), np.uint64))
    for length in BEGINNINGS:
        total, alive = np.full(len(starts), length, np.uint64), np.ones(len(starts), bool)
        for k in range(length):
            alive &= (padded[starts + k] != 0) & ((k == 0) | ~edge[np.minimum(starts + k, len(data))])
            total = mixed(total) + padded[starts + k]
        signs.append(np.where(alive, mixed(total), 0).astype(np.uint64))
    return np.stack(signs, 1).astype(np.int64), n


@dataclass
class Field:
    """The fitted field. States are 0 (harmless) and 1 (toxic)."""

    signs: np.ndarray  # hashes, ascending
    odds: np.ndarray  # log odds of each
    weights: np.ndarray  # of the bias and of each kind of sign, in state 1
    steps: np.ndarray  # scores of passing from one state to another, 2 x 2
    scale: tuple[float, float] = (0.0, 1.0)  # from the marginals to the document's log odds

    def features(self, signs: np.ndarray) -> np.ndarray:
        """For each word: 1, and the log odds of each kind of sign (0: none)."""
        if not len(self.signs):
            return np.concatenate([np.ones((len(signs), 1)), np.zeros(signs.shape)], 1)
        at = np.minimum(np.searchsorted(self.signs, signs), len(self.signs) - 1)
        return np.concatenate([np.ones((len(signs), 1)), np.where(self.signs[at] == signs, self.odds[at], 0.0)], 1)

    def marginals(self, features: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over stretches (stretch, word, feature) of the given
        lengths: probability of state 1 for each word, and the expected number of
        each step between states."""
        n, size = features.shape[:2]
        emit = np.zeros((n, size, 2))
        emit[..., 1] = features @ self.weights
        live = np.arange(size) < length[:, None]
        emit = np.exp(np.clip(emit, -30, 30)) * live[..., None]
        step = np.exp(self.steps)
        ahead, back = np.zeros((n, size, 2)), np.ones((n, size, 2))
        for k in range(size):
            now = emit[:, k] * (ahead[:, k - 1] @ step if k else 1.0)
            now = np.where(live[:, k, None], now, ahead[:, k - 1] if k else 1.0)
            ahead[:, k] = now / now.sum(1, keepdims=True)
        for k in range(size - 2, -1, -1):
            now = (back[:, k + 1] * emit[:, k + 1]) @ step.T
            now = np.where(live[:, k + 1, None], now, 1.0)
            back[:, k] = now / now.sum(1, keepdims=True)
        both = ahead * back
        both /= both.sum(2, keepdims=True)
        pairs = ahead[:, :-1, :, None] * step * (emit * back)[:, 1:, None, :]
        total = pairs.sum((2, 3), keepdims=True)
        pairs = np.divide(pairs, total, out=np.zeros_like(pairs), where=total > 0)
        return both[..., 1] * live, pairs.sum((0, 1))

    def of_words(self, signs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Probability that each word is toxic; 0 in stretches without a sign."""
        features = self.features(signs)
        begin, length, any_ = _stretches(n, (features[:, 1:] != 0).any(1))
        out = np.zeros(len(signs))
        if any_.any():
            begin, length = begin[any_], length[any_]
            at = np.minimum(begin[:, None] + np.arange(STRETCH), len(signs) - 1)
            found = self.marginals(features[at], length)[0]
            live = np.arange(STRETCH) < length[:, None]
            out[at[live]] = found[live]
        return out


def _stretches(n: np.ndarray, signed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length, and presence of a sign for each stretch of each row."""
    parts = -(-n // STRETCH)
    row = np.repeat(np.arange(len(n)), parts)
    part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(np.cumsum(n) - n, parts) + part * STRETCH
    length = np.minimum(np.repeat(n, parts) - part * STRETCH, STRETCH)
    seen = np.append(0, np.cumsum(signed))
    return begin, length, seen[begin + length] > seen[begin]


def common_signs(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Signs far more common in toxic documents, over all rows of ``labelled``
    (text, toxic), and their log odds."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for row, end, data, offsets in text_chunks(batch.column("text")):
                signs, n = word_signs(data, offsets)
                rows = np.repeat(np.arange(row, end), n * signs.shape[1])
                order = np.lexsort((signs.ravel(), rows))
                own, hashes = rows[order], signs.ravel()[order]
                first = np.append(True, (own[1:] != own[:-1]) | (hashes[1:] != hashes[:-1]))[: len(own)] & (hashes != 0)
                hashes, bad = hashes[first], toxic[own[first]].astype(np.int64)
                found, at = np.unique(hashes, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.bincount(at, bad, len(found)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(found)))],
                    names=["sign", "bad", "n"],
                )

    sums = labelled.agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).first()
    bad, good = (sums.bad or 0) + 1.0, sums.n - (sums.bad or 0) + 1.0
    counts = labelled.mapInArrow(distinct, "sign long, bad long, n long").groupBy("sign").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    odds = F.log((F.col("bad") + 0.1) / bad) - F.log((F.col("n") - F.col("bad") + 0.1) / good)
    kept = counts.where(f"bad >= {LEAST_DOCS}").select("sign", odds.alias("odds"), "bad").where(f"odds >= {LEAST_ODDS}")
    rows = sorted((r.sign, r.odds) for r in kept.orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "sign").limit(SIGNS).collect())
    return np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows])


def fit(labelled: DataFrame) -> Field:
    """Fit the field on ``labelled`` (text, toxic 0 or 1). Signs come from all
    rows, the weights from at most about ``FITTED_DOCS`` of them. Without toxic
    rows, or without any, every text scores the same."""
    signs, odds = common_signs(labelled)
    field = Field(signs, odds, np.array([-4.0, 1.0, 0.5, 0.5]), np.log([[0.98, 0.02], [0.6, 0.4]]))
    n = labelled.count()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column("text")):
                own, n = word_signs(data, offsets)
                signed = (field.features(own)[:, 1:] != 0).any(1)
                begin, length, any_ = _stretches(n, signed)
                parts = np.append(0, np.cumsum(-(-n // STRETCH)))
                for k in range(end - row):
                    mine = slice(parts[k], parts[k + 1])
                    rows = [own[b : b + m].ravel().tolist() for b, m in zip(begin[mine][any_[mine]], length[mine][any_[mine]], strict=True)]
                    yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(row + k, 1), pa.array([rows], pa.list_(pa.list_(pa.int64())))], names=["toxic", "stretches"])

    share = min(1.0, FITTED_DOCS / max(1, n))
    sample = labelled.sample(share, seed=1) if share < 1 else labelled
    docs = sample.mapInArrow(gather, "toxic int, stretches array<array<long>>").limit(2 * FITTED_DOCS).collect()
    toxic = np.array([d.toxic for d in docs], float)
    rows = [(np.array(s, np.int64).reshape(-1, 1 + len(BEGINNINGS)), k) for k, d in enumerate(docs) for s in d.stretches]
    if not rows or not 0 < toxic.sum() < len(toxic):
        rate = (toxic.sum() + 1) / (len(toxic) + 2)
        field.scale = (float(np.log(rate / (1 - rate))), 0.0)
        return field
    features = np.zeros((len(rows), STRETCH, len(field.weights)))
    length, doc = np.array([len(s) for s, _ in rows]), np.array([k for _, k in rows])
    for k, (s, _) in enumerate(rows):
        features[k, : len(s)] = field.features(s)
    truth = (features[..., 1:] != 0).any(2) & (toxic[doc] > 0)[:, None]
    live = np.arange(STRETCH) < length[:, None]
    both = live[:, :-1] & live[:, 1:]
    met = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum() for b in (False, True)] for a in (False, True)])

    def marginals() -> tuple[np.ndarray, np.ndarray]:
        parts = [field.marginals(features[k : k + BLOCK], length[k : k + BLOCK]) for k in range(0, len(rows), BLOCK)]
        return np.concatenate([found for found, _ in parts]), np.sum([steps for _, steps in parts], 0)

    for _ in range(60):  # gradient ascent on the likelihood of the marked tokens
        found, steps = marginals()
        slope = ((truth - found)[..., None] * features).sum((0, 1)) - 0.1 * field.weights
        field.weights = field.weights + 0.5 * slope / (np.abs(features).sum((0, 1)) * 0.25 + 1)
        field.steps = field.steps + 0.2 * (met - steps) / (met + steps + 1)
    found = marginals()[0]
    field.scale = _calibrate(np.bincount(doc, found.sum(1), len(docs)), toxic)
    return field


def _evidence(toxic_words: np.ndarray) -> np.ndarray:
    return np.log(toxic_words + 0.01)


def _calibrate(toxic_words: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on the expected number of toxic words."""
    x = np.stack([np.ones(len(toxic)), _evidence(toxic_words)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (toxic - p) - 1e-2 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text): doc_id, score (0 to 1), and
    offsets, the characters at which its toxic words begin. Null and empty texts
    have the score of a text without toxic words. One row for each row."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column("text")):
                signs, n = word_signs(data, offsets)
                found = own.of_words(signs, n)
                doc = np.repeat(np.arange(end - row), n)
                odds = own.scale[0] + own.scale[1] * _evidence(np.bincount(doc, found, end - row))
                bad = np.flatnonzero(found > 0.5)
                inside = np.append(False, LETTERS[data] != 0)
                edge = np.zeros(len(data) + 1, bool)
                edge[offsets] = True
                starts = np.flatnonzero(inside[1:] & (edge[:-1] | ~inside[:-1]))[bad]
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                at = (chars[starts] - chars[offsets[doc[bad]]]).astype(np.int32)
                ends = np.append(0, np.cumsum(np.bincount(doc[bad], minlength=end - row))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(1 / (1 + np.exp(-odds))), pa.ListArray.from_arrays(pa.array(ends), pa.array(at))],
                    names=["doc_id", "score", "offsets"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, offsets array<int>")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) tell about:
    text, toxic. At most ``LABELS`` of the labels are used, chosen by a hash of their
    doc_id; so few are sent to the texts, which stay where they are."""
    few = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELS)
    return docs.join(F.broadcast(few), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``documents``, as ``labels`` teach."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL").select("doc_id", "toxic")
    scored = score_toxicity(docs, fit(with_labels(docs, labels.where(~held_out(F.col("doc_id"))))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "offsets")

"""Periods in which a term is found in far more new documents than usual.

Each day is calm or a burst. A burst day expects a term in twice its usual share of
the day's documents, and beginning a burst has a price. The cheapest assignment of all
days is found by dynamic programming, day by day for many terms at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeworks.functions.time import utc_date
from tomeworks.session import cut_lineage

#: Costs closer than this are equal.
EQUAL = 1e-9
#: Days times terms worked on at a time.
BLOCK = 2_000_000


def burst_days(held: np.ndarray, documents: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each term (row) and day: whether the day is a burst in the cheapest
    assignment (of equals, that with the fewest burst days), and what is saved by
    calling it one. ``held``: documents with the term; ``share``: of all documents."""
    p = share[:, None]
    saved = held * np.log(2.0) + (documents - held) * (np.log1p(-2 * p) - np.log1p(-p))
    price = np.log(len(documents))
    n = len(held)
    # Cost above that of calm days only, and number of burst days, by the day's state.
    calm, burst = np.zeros((n, 2)), np.stack([np.full(n, np.inf), np.zeros(n)], 1)
    from_burst = np.zeros((*held.shape, 2), bool)

    def cheaper(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            near = np.abs(a[:, 0] - b[:, 0]) <= EQUAL
        return np.where(near, a[:, 1] < b[:, 1], a[:, 0] < b[:, 0])

    for day in range(held.shape[1]):
        begun = calm + [price, 0]
        ended, went_on = cheaper(burst, calm), ~cheaper(begun, burst)
        from_burst[:, day] = np.stack([ended, went_on], 1)
        now_calm = np.where(ended[:, None], burst, calm)
        burst = np.where(went_on[:, None], burst, begun) + np.stack([-saved[:, day], np.ones(n)], 1)
        calm = now_calm
    state = cheaper(burst, calm)
    found = np.zeros(held.shape, bool)
    for day in range(held.shape[1] - 1, -1, -1):
        found[:, day] = state
        state = from_burst[np.arange(n), day, state.astype(int)]
    return found, saved


def term_bursts(dated: DataFrame) -> DataFrame:
    """The bursts of every term of ``dated`` (doc_id, term, modified_at; a row for
    each document and term). Days run from the first to the last UTC date. Columns:
    term, first_day, last_day, n_docs, weight (what the burst saves against calm
    days, without its price; 3 places). Terms in half of all documents have none.

    A burst saves at most ln 2 for each document with the term and costs ln(days),
    so terms in too few documents are left out before any day is looked at."""
    rows = cut_lineage(dated.select("doc_id", "term", utc_date("modified_at").alias("day")))
    per_day = rows.select("doc_id", "day").distinct().groupBy("day").agg(F.count("*").alias("docs"))
    days = {r.day: r.docs for r in per_day.collect()}  # one row for each day of the calendar
    shape = "term string, first_day date, last_day date, n_docs long, weight double"
    if not days:
        return rows.sparkSession.createDataFrame([], shape)
    first, total = min(days), sum(days.values())
    documents = np.zeros((max(days) - first).days + 1)
    for day, docs in days.items():
        documents[(day - first).days] = docs
    counts = rows.groupBy("term", F.datediff("day", F.lit(first)).alias("day")).agg(F.count("*").alias("n"))
    terms = counts.groupBy("term").agg(F.sum("n").alias("df"), F.collect_list(F.struct("day", "n")).alias("days"))
    may = terms.filter((F.col("df") * 2 < total) & (F.col("df") * np.log(2.0) >= np.log(len(documents)) - EQUAL))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK // len(documents))
        for part in (b.slice(k, step) for b in batches for k in range(0, len(b), step)):
            listed = part.column("days")
            row = np.repeat(np.arange(len(part)), [len(x) for x in listed])
            held = np.zeros((len(part), len(documents)))
            held[row, listed.flatten().field("day").to_numpy()] = listed.flatten().field("n").to_numpy()
            found, saved = burst_days(held, documents, part.column("df").to_numpy() / total)
            edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (term, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            sums = [np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (held, saved)]
            n_docs, weight = (s[term, end] - s[term, begin] for s in sums)
            dates = [pa.array(np.datetime64(first) + x.astype("timedelta64[D]")) for x in (begin, end - 1)]
            yield pa.RecordBatch.from_arrays([part.column("term").take(pa.array(term)), *dates, pa.array(n_docs.round().astype(np.int64)), pa.array(weight)], names=["term", "first_day", "last_day", "n_docs", "weight"])

    return may.mapInArrow(search, shape).withColumn("weight", F.round("weight", 3))

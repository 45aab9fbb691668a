"""Exact Jaccard links inside candidate groups, counted without listing pairs.

Candidate groups are either the texts that share one MinHash band, or all texts
connected through shared bands. The first compares fewer pairs, as chance links
don't add up to large groups; the second sends a text to one group only, which
pays for long texts under selective bands. Each pair is compared exactly once.

A large group is cut into blocks and every two blocks are compared by a task of
their own: a text is sent to as many tasks as its group has blocks, and each
task returns one row for each text, never one for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeworks.llm.components import components
from tomeworks.llm.hashing import mixed, ranges
from tomeworks.session import stored

#: Texts of one block of a large candidate group.
BLOCK = 256
#: Elements of the shingle sets that are merged at once.
MERGED = 2_000_000

#: The last bits of a band key hold the number of its band, below this one.
MOST_BANDS = 32

#: Pairs for each row beyond which all rows are compared at once.
MANY = 10

#: Hashes of the shingles of all rows of a text column, and their number by row.
Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
#: Keeps the pairs (two arrays of rows) that may reach the similarity.
Pruner = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def candidate_groups(keys: DataFrame, bands: int) -> DataFrame:
    """Groups of ids connected by shared band keys. ``keys`` has id and the
    columns ``band_0`` and up. Columns: id, component."""
    long = keys.select("id", F.explode(F.array(*[f"band_{k}" for k in range(bands)])).alias("key"))
    first = long.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return components(long.join(first.select("key", "first"), "key").where("id != first").select("id", "first"))


def band_groups(keys: DataFrame, bands: int) -> DataFrame:
    """Groups of ids that share one band key. ``keys`` has id and the columns
    ``band_0`` and up. Columns: id, shared (for each band its key, or 0 if no
    other id has it). Of bands with exactly the same ids only one keeps its key,
    so copies that agree in most bands still meet once."""
    marked = [F.col(f"band_{k}").bitwiseAND(F.lit(-MOST_BANDS)).bitwiseOR(F.lit(k)) for k in range(bands)]
    long = keys.select("id", F.explode(F.array(*marked)).alias("key"))
    several = long.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    long = stored(long.join(several, "key"), "bands")
    same = [F.count("*").alias("n"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("ids")]
    kept = long.groupBy("key").agg(*same).groupBy("n", "first", "ids").agg(F.min("key").alias("key")).select("key")
    band = F.col("key").bitwiseAND(F.lit(MOST_BANDS - 1))
    own = [F.coalesce(F.max(F.when(band == k, F.col("key"))), F.lit(0)) for k in range(bands)]
    return long.join(kept, "key").groupBy("id").agg(F.array(*own).alias("shared"))


def one_text_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one text for each doc_id. Of rows that repeat a doc_id with
    different texts, those with one of the texts stay, always the same one; copies
    and rows without a doc_id stay. Only ids with several texts are joined."""
    mark = F.xxhash64(F.coalesce("text", F.lit("")))
    marks = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(mark).alias("least"), F.max(mark).alias("most"))
    others = stored(marks.where("least != most").select("doc_id", "least"), "texts")
    if others.isEmpty():
        return docs
    other = others.select(F.col("doc_id").alias("_id"), F.col("least").alias("_least"))
    gone = (docs["doc_id"] == other["_id"]) & (mark != other["_least"])
    return docs.join(other, gone, "left_anti")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 2 * BLOCK) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of ``rows`` rows or somewhat more
    that never cut a group of equal keys."""
    kept: list[pa.Table] = []
    for batch in batches:
        kept.append(pa.Table.from_batches([batch]))
        if sum(map(len, kept)) < rows:
            continue
        table = pa.concat_tables(kept)
        starts = group_starts(table, keys)
        done = 0
        for start in starts[1:]:
            if start - done >= rows:
                yield table.slice(done, start - done)
                done = int(start)
        if starts[-1] > done:
            yield table.slice(done, int(starts[-1]) - done)
            done = int(starts[-1])
        kept = [table.slice(done)]
    if sum(map(len, kept)):
        yield pa.concat_tables(kept)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Rows where a new group of equal keys begins."""
    new = np.zeros(len(table), bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def shingle_sets(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row (44 bits of each hash), row by row,
    and their number."""
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    both = np.sort(row << np.uint64(44) | shingles >> np.uint64(20))
    both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
    sizes = np.bincount((both >> np.uint64(44)).astype(np.int64), minlength=len(counts))
    return both & np.uint64((1 << 44) - 1), sizes


def shared_shingles(sets: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Size of the intersection for each pair of rows ``a`` and ``b``."""
    if len(a) > MANY * len(sizes):
        return all_shared(sets, sizes)[a, b].astype(np.int64)
    starts, out, at = np.cumsum(sizes) - sizes, np.zeros(len(a), np.int64), 0
    ends = np.cumsum(sizes[a] + sizes[b])
    while at < len(a):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + MERGED, "right")))
        to = min(to, at + (1 << 19))
        rows = np.concatenate([a[at:to], b[at:to]])
        pair = np.repeat(np.tile(np.arange(to - at, dtype=np.uint64), 2), sizes[rows])
        both = np.sort(pair << np.uint64(44) | sets[ranges(starts[rows], sizes[rows])])
        twice = both[1:][both[1:] == both[:-1]] >> np.uint64(44)
        out[at:to] = np.bincount(twice.astype(np.int64), minlength=to - at)
        at = to
    return out


def all_shared(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Size of the intersection of every two rows, as a matrix product over the
    shingles that more than one row has, in order of the first row that has them: rows of
    different groups then rarely meet in one product."""
    n, width = len(sizes), 1024
    _, first, at, counts = np.unique(sets, return_index=True, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.lexsort((first, counts == 1))] = np.arange(len(counts))
    several = counts[at] > 1
    column = rank[at[several]]
    row, total = np.repeat(np.arange(n), sizes)[several], np.zeros((n, n), np.float32)
    for begin in range(0, int(column.max(initial=-1)) + 1, width):
        here = (column >= begin) & (column < begin + width)
        rows, own = np.unique(row[here], return_inverse=True)
        present = np.zeros((len(rows), width), np.float32)
        present[own, column[here] - begin] = 1
        total[np.ix_(rows, rows)] += present @ present.T
    return total


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row of its component under the links."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def first_shared(shared: pa.ListArray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows, the key of the first band that both share."""
    keys = shared.flatten().to_numpy().reshape(len(shared), -1)
    found = np.zeros(len(a), np.int64)
    for band in reversed(keys.T):
        found = np.where((band[a] == band[b]) & (band[a] != 0), band[a], found)
    return found


def linked_pairs(sets: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the pairs of rows reach the similarity."""
    common = shared_shingles(sets, size, a, b)
    return (common > 0) & (common >= similarity * (size[a] + size[b] - common) - 1e-9)


def links_within(members: DataFrame, shingler: Shingler, similarity: float, prune: Pruner | None = None) -> DataFrame:
    """Texts that share at least ``similarity`` of their shingles (Jaccard)
    with another text of their group. ``members``: id, component, text. Where an
    id is in several groups, ``members`` also has the column shared of
    ``band_groups``, and a pair is compared in the first group that both are in.

    Columns: id, other (an id it is linked with, directly or through others),
    links (partners found by one task). An id has a row for each task that
    found partners for it; the sum of ``links`` is its number of partners."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = members.join(sizes, "component").withColumn("own", own)
    met = met.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    several = [name for name in members.columns if name == "shared"]
    blocks = [F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j")]
    met = met.select("component", *blocks, "own", "id", "text", *several)
    keys = ["component", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            table = table.combine_chunks()
            n = len(table)
            starts = group_starts(table, keys)
            end = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
            row = np.arange(n)
            a, b = np.repeat(row, end - row - 1), ranges(row + 1, end - row - 1)
            own, ids = table["own"].to_numpy(), table["id"].to_numpy()
            one_block = table["i"].to_numpy() == table["j"].to_numpy()
            apart = (one_block[a] | (own[a] != own[b])) & (ids[a] != ids[b])
            a, b = a[apart], b[apart]
            if several:
                here = first_shared(table["shared"].chunk(0), a, b) == table["component"].to_numpy()[a]
                a, b = a[here], b[here]
            shingles, counts = shingler(table["text"].chunk(0))
            sets, size = shingle_sets(shingles, counts)
            group = mixed(np.searchsorted(starts, row, "right").astype(np.uint64)) >> np.uint64(20)
            sets ^= np.repeat(group, size)  # shingles of different groups need no comparison
            near = np.minimum(size[a], size[b]) >= similarity * np.maximum(size[a], size[b]) - 1e-9
            a, b = a[near], b[near]
            if prune and len(a):
                may = prune(shingles, counts, a, b)
                a, b = a[may], b[may]
            linked = linked_pairs(sets, size, a, b, similarity)
            a, b = a[linked], b[linked]
            partners = np.bincount(a, minlength=n) + np.bincount(b, minlength=n)
            has, root = np.flatnonzero(partners), smallest_linked(n, a, b)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[has]), pa.array(ids[root[has]]), pa.array(partners[has])], names=["id", "other", "links"]
            )

    dealt = met.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(compare, "id long, other long, links long")

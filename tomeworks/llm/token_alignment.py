"""Which tokens of two tokenizers cover the same text.

Both tokenizers' tokens end at certain bytes of a text. Where both end one, the text
is cut into groups; within a group, tokens whose bytes overlap are linked. Most of the
two sequences runs side by side at a constant shift between their positions. Such runs
are found by comparing ever longer stretches of the end positions at the current
shift; only where they part are single tokens compared, which gives the next shift.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tomeworks.llm.hashing import ranges, text_chunks
from tomeworks.llm.pieces import USUAL
from tomeworks.llm.token_files import PATTERN
from tomeworks.session import stored

#: Bytes that byte-level vocabularies show as the character of the same number. The
#: others are shown, in order, as the characters from 256 on.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Tokens first compared at a new shift; twice as many each time that all agree.
PROBE = 16
LINKS = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int32())]))


def linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens that overlap, in text order. ``a`` and ``b``:
    ascending end positions of the tokens on either side (32 bits), the last ones
    equal."""
    a_ends, b_ends, a_raw, b_raw = a.tolist(), b.tolist(), a.tobytes(), b.tobytes()
    left, right, runs = [], [], []
    i = j = 0
    while i < len(a_ends):
        run, probe = 0, PROBE
        while True:
            x = a_raw[4 * (i + run) : 4 * (i + run + probe)]
            y = b_raw[4 * (j + run) : 4 * (j + run + probe)]
            if x != y:
                differing = int.from_bytes(x, "little") ^ int.from_bytes(y, "little")
                run += ((differing & -differing).bit_length() - 1) // 32  # equal ends before the first other one
                break
            run += len(x) // 4
            if len(x) < 4 * probe:
                break
            probe *= 2
        if run:
            left.append(i)
            right.append(j)
            runs.append(run)
            i, j = i + run, j + run
            if i == len(a_ends):
                break
        end, other = a_ends[i], b_ends[j]
        while True:
            left.append(i)
            right.append(j)
            runs.append(1)
            if end == other:
                break
            if end < other:
                i += 1
                end = a_ends[i]
            else:
                j += 1
                other = b_ends[j]
        i, j = i + 1, j + 1
    many = np.array(runs, np.int64)
    return ranges(np.array(left, np.int64), many), ranges(np.array(right, np.int64), many)


class Aligner:
    """A byte-level BPE (side A) beside a sentencepiece model (side B)."""

    def __init__(self, byte_level: str, pieces: str):
        self._library = Tokenizer.from_file(byte_level)
        self._library.encode_special_tokens = True
        self._library.no_padding()
        self._library.no_truncation()
        hidden = [byte for byte in range(256) if byte not in SHOWN]
        byte_of = {chr(b): b for b in SHOWN} | {chr(256 + k): b for k, b in enumerate(hidden)}
        special = self._library.get_added_tokens_decoder()
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in self._library.get_vocab().items() if i not in special}
        self._fast = tiktoken.Encoding("side-a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        own = [b""] * (max(ranks.values()) + 1)
        for raw, number in ranks.items():
            own[number] = raw
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.vocab_size())]
        other = [bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self._lengths = [np.array([len(raw) for raw in side], np.int64) for side in (own, other)]
        self._starts = [np.cumsum(sizes) - sizes for sizes in self._lengths]
        self._bytes = [np.frombuffer(b"".join(side), np.uint8) for side in (own, other)]
        # Each id as text, followed by what stands after it: within or at the end of its side of a group.
        self._texts = np.array([f"{i}{mark}".encode() for side, last in ((own, "|"), (other, ";")) for i in range(len(side)) for mark in (",", last)])

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both sides' ids. The faster encoder gives the library's ids for all
        characters that both sort into the same classes."""
        own = [self._fast.encode_ordinary(t) if USUAL.fullmatch(t) else self._library.encode(t, add_special_tokens=False).ids for t in (f" {t}" for t in texts)]
        return own, self._pieces.encode(texts, num_threads=1)

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """Of each text: tokens on either side, groups, links, the groups as text,
        and the different pairs of linked ids with the number of their links."""
        nothing = 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        for text, *ids in zip(texts, *self._encode(texts), strict=True):
            a, b = (np.array(i, np.int64) for i in ids)
            if not text or not self._whole(text, a, b):
                yield nothing
                continue
            a_ends, b_ends = (np.cumsum(sizes[i]).astype("<i4") for sizes, i in zip(self._lengths, (a, b), strict=True))
            left, right = linked(a_ends, b_ends)
            ends = a_ends[left] == b_ends[right]
            pairs, times = np.unique((a[left] << 32) | b[right], return_counts=True)
            yield len(a), len(b), int(ends.sum()), len(left), self._groups(a, b, left[ends], right[ends]), pairs, times

    def _whole(self, text: str, *ids: np.ndarray) -> bool:
        """Whether the tokens of either side spell the text with its space."""
        raw = np.frombuffer(f" {text}".encode(), np.uint8)
        spelt = (table[ranges(starts[i], sizes[i])] for table, starts, sizes, i in zip(self._bytes, self._starts, self._lengths, ids, strict=True))
        return all(np.array_equal(s, raw) for s in spelt)

    def _groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """``1,2|3;4|5,6``: ids of side A and of side B for each group, given the
        last positions of the groups on either side."""
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        coded_a, coded_b = a * 2, (b + len(self._lengths[0])) * 2
        coded_a[a_last] += 1
        coded_b[b_last] += 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = coded_a
        order[np.arange(len(b)) + np.repeat(a_last + 1, b_sizes)] = coded_b
        return self._texts[order].tobytes().translate(None, b"\0")[:-1].decode()  # short texts are filled up with zeros


@cache
def aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align both tokenizers' tokens on every text of ``docs`` (doc_id, text), with a
    space before it. ``byte_level`` and ``pieces``: paths of their files on every machine.

    Columns: doc_id, n_a, n_b, n_groups, n_links, groups (``1,2|3;4|5,6``: the ids of
    either side in each group), links (each pair of linked ids, A's * 2**32 + B's, and
    how many links it has). Texts that are null, empty or that a tokenizer does not keep
    byte for byte have no tokens. One row for each row of ``docs``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_level, pieces)
        for batch in batches:
            for row, end, _, _ in text_chunks(batch.column("text")):
                part = batch.slice(row, end - row)
                n_a, n_b, n_groups, n_links, groups, pairs, times = zip(*own.align([t or "" for t in part.column("text").to_pylist()]), strict=True)
                ends = pa.array(np.append(0, np.cumsum([len(p) for p in pairs])), pa.int32())
                flat = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times), pa.int32())], fields=list(LINKS.value_type))
                numbers = [pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups, n_links)]
                columns = [part.column("doc_id"), *numbers, pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, flat)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<pair:long,times:int>>"
    return docs.select("doc_id", "text").mapInArrow(align, shape)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Tell how common each document's links are in the whole table ``aligned``
    (stored, with doc_id and links). A pair's count is the number of documents that
    link it.

    Replaces links by n_best (links whose count is the highest of their A id, ties
    included) and count_sum (over all links). One row for each row of ``aligned``;
    rows that repeat a doc_id are documents of their own."""
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = stored(rows.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "linked-pairs")
    own = F.shiftright("pair", 32)
    highest = counts.groupBy(own.alias("a")).agg(F.max("docs").alias("highest"))
    rated = stored(counts.join(highest, own == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("highest")).cast("int").alias("best")), "rated-pairs")
    # Spark broadcasts the rated pairs only if they are small; their number is bounded by the vocabularies.
    each = rows.select("_row", F.inline("links")).join(rated, "pair")
    sums = each.groupBy("_row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    kept = [c for c in aligned.columns if c != "links"]
    return rows.drop("links").join(sums, "_row", "left").select(*kept, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")))


def token_alignments(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level BPE with a sentencepiece model on every text of
    ``documents``, with a digest of each document's groups."""
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    aligned = align_tokens(docs, os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

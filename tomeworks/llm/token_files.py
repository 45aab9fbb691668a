"""Token ids in compact binary files with access to single documents.

A shard file holds documents in ascending doc_id order:

* 8 bytes ``TOKENS01`` and the SHA-256 hash of the compression dictionary;
* one zstandard frame for each document, of its ids as little-endian unsigned
  integers of ``width`` bytes;
* the index: doc_id (8 bytes), offset of the frame (8 bytes) and number of ids
  (8 bytes) for each document.

All frames share one dictionary, trained on the ids of a sample of documents, so
short documents compress well and can still be read alone. The dictionary lies
beside the shards. The manifest, a Parquet table with a row for each shard, is
written last and names the files that count; what a lost or repeated task left
behind is never read.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tomeworks.llm.pieces import TOGETHER, Pieces, text_groups
from tomeworks.session import arrow_filesystem, fresh_dir, hadoop_path

MAGIC = b"TOKENS01"
HEADER = len(MAGIC) + 32
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("n_tokens", "<u8")])
#: Documents that the dictionary is trained on, ids taken from each, and its size.
SAMPLE_DOCS, SAMPLE_IDS, DICTIONARY_BYTES = 2_000, 4_096, 64 << 10
#: Bytes read from a shard at a time.
READ_BYTES = 8 << 20
#: The split pattern of byte-level tokenizers.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: White space in a row, which the pattern parts by what follows it.
SPACES = re.compile(r"\s\s|\x01")


def cut_at_blanks(text: str) -> list[str]:
    """Cut a text before blanks and around line breaks."""
    if SPACES.search(text):
        return [text]
    return text.replace(" ", "\x01 ").replace("\n", "\x01\n\x01").split("\x01")


class ByteLevelEncoder:
    """Ids of a byte-level tokenizer file, as little-endian bytes."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self._line_break = self._tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self._pieces = Pieces(self._tokenizer, PATTERN, cut_at_blanks, self._encode, b"".join)

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """Words are encoded in one text, a line each, as they part there again."""
        words = [p for p in pieces if not p.isspace()]
        runs = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        found = {p: self._whole(p) for p in pieces if p.isspace()}
        texts = ["\n".join(run) for run in runs]
        for run, done in zip(runs, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(done.ids, np.int64)
            raw, begin = self.pack(ids), 0
            breaks = np.append(np.flatnonzero(ids == self._line_break), len(ids)) * self.width
            for word, end in zip(run, breaks.tolist(), strict=True):
                found[word] = raw[begin:end]
                begin = end + self.width
        return [found[p] for p in pieces]

    def pack(self, ids: np.ndarray) -> bytes:
        return ids.astype(f"<u{self.width}").tobytes()

    def _whole(self, text: str) -> bytes:
        return self.pack(np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.int64))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, just as the tokenizers library gives them."""
        out = []
        for group in text_groups(texts):
            plain = [t for t in group if self._pieces.plain(t)]
            found = dict(zip(plain, map(b"".join, self._pieces.of(plain)), strict=True))
            out += [found[t] if t in found else self._whole(t) for t in group]
        return out


@cache
def encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary for id arrays like those of ``docs``, trained on at
    most ``SAMPLE_DOCS`` documents. With too few to train on, the ids of the
    sample themselves are the dictionary."""

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([ids[: SAMPLE_IDS * own.width] for ids in own.encode(texts)], pa.binary())], names=["ids"])

    texts = docs.select("text").where("text != ''")
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    sample = texts.sample(share, seed=1) if share < 1 else texts
    sample = [bytes(row.ids) for row in sample.mapInArrow(ids, "ids binary").limit(2 * SAMPLE_DOCS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        return b"".join(sample)[:DICTIONARY_BYTES] or bytes(8)


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    trained = data[:4] == b"\x37\xa4\x30\xec"
    return zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of every text of ``docs`` (doc_id long, text), each followed
    by ``end_id``, to a new folder ``path``. A null text counts as empty. Rows
    that repeat a doc_id are documents of their own; rows without one are left
    out. ``tokenizer``: path of the tokenizer's file on every machine."""
    spark = docs.sparkSession
    system, root = hadoop_path(spark, path)
    root = str(root.toString())
    system.mkdirs(hadoop_path(spark, root)[1])
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    raw = train_dictionary(docs, tokenizer)
    files, folder = arrow_filesystem(root)
    name = f"dictionary-{sha256(raw).hexdigest()}"
    with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
        out.write(raw)
    dictionary = spark.sparkContext.broadcast(raw)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, files = encoder(tokenizer), arrow_filesystem(root)[0]
        end = own.pack(np.array([end_id]))
        shared = _dictionary(dictionary.value)
        shared.precompute_compress(level=3)
        pack = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
        out, index, shard = None, [], f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        for batch in batches:
            if out is None:
                out = files.open_output_stream(f"{folder}/{shard}", compression=None)
                out.write(MAGIC + sha256(dictionary.value).digest())
                at = HEADER
            frames = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), own.encode(batch.column("text").to_pylist()), strict=True):
                ids += end
                frames.append(pack(ids))
                index.append((doc, at, len(ids) // own.width))
                at += len(frames[-1])
            out.write(b"".join(frames))
        if out is not None:
            table = np.array(index, INDEX)
            out.write(table.tobytes())
            out.close()
            row = {"shard": [TaskContext.get().partitionId()], "file": [shard], "dictionary": [name], "width": [own.width], "docs": [len(index)], "index_at": [at], "n_tokens": [int(table["n_tokens"].sum())]}
            yield pa.RecordBatch.from_pydict(row, schema=pa.schema([pa.field("shard", pa.int32()), ("file", pa.string()), ("dictionary", pa.string()), ("width", pa.int32()), ("docs", pa.int64()), ("index_at", pa.int64()), ("n_tokens", pa.int64())]))

    dealt = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = dealt.mapInArrow(write, "shard int, file string, dictionary string, width int, docs long, index_at long, n_tokens long")
    rows.write.parquet(f"{root}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files, read back from the shards:
    doc_id, start (number of ids in all documents before it), n_tokens,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers)."""
    root = str(hadoop_path(spark, path)[1].toString())
    manifest = spark.read.parquet(f"{root}/manifest")
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = manifest.withColumn("start", F.coalesce(before, F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            start = shard["start"]
            for index, ids in documents(root, shard):
                sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
                n = index["n_tokens"].astype(np.int64)
                columns = [index["doc_id"], start + np.cumsum(n) - n, n, np.array(sums, np.int64)]
                start += int(n.sum())
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    dealt = shards.repartition(max(1, manifest.count()))  # so many tasks, however small the manifest
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents(root: str, shard: dict, doc_ids: list[int] | None = None) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Index entries and ids of a shard's documents, ``READ_BYTES`` at a time;
    only of ``doc_ids`` if they are given, whose frames alone are then read.
    ``shard``: its row of the manifest."""
    files, folder = arrow_filesystem(root)
    with files.open_input_stream(f"{folder}/{shard['dictionary']}", compression=None) as source:
        raw = source.read()
    unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(raw)).decompress
    with files.open_input_file(f"{folder}/{shard['file']}") as source:
        if source.read(HEADER) != MAGIC + sha256(raw).digest():
            raise ValueError(f"{shard['file']}: not a token file of this dictionary")
        source.seek(shard["index_at"])
        index = np.frombuffer(source.read(shard["docs"] * INDEX.itemsize), INDEX)
        ends = np.append(index["offset"][1:], np.uint64(shard["index_at"]))
        chosen = np.arange(len(index)) if doc_ids is None else np.flatnonzero(np.isin(index["doc_id"], doc_ids))
        at = 0
        while at < len(chosen):
            first = int(index["offset"][chosen[at]])
            to = at + 1
            while to < len(chosen) and chosen[to] == chosen[to - 1] + 1 and int(ends[chosen[to]]) - first <= READ_BYTES:
                to += 1
            source.seek(first)
            data = source.read(int(ends[chosen[to - 1]]) - first)
            spans = [(int(index["offset"][k]) - first, int(ends[k]) - first) for k in chosen[at:to]]
            yield index[chosen[at:to]], [np.frombuffer(unpack(data[a:b]), f"<u{shard['width']}") for a, b in spans]
            at = to


def token_file_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every text of ``documents`` to token files and list
    what the files hold. The files stay under the session's shared folder."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer)
    system, found = hadoop_path(spark, path)
    system.deleteOnExit(found)
    return read_tokens(spark, path)

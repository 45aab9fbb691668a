"""Word-level BPE through a minimal acyclic transducer of frequent words.

The corpus' most frequent words are compiled into an automaton that shares their
prefixes and suffixes. Numbers along its arcs add up to the word's number, which
points at its ids. Workers memory-map the file and look words up in bulk; words
that it lacks are merged by the tokenizer.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from hashlib import sha256
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tomeworks.llm.pieces import TOGETHER, Pieces, text_groups
from tomeworks.session import fresh_dir, hadoop_path, stored

#: The split pattern of the word tokenizer, after lower-casing.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words compiled into the lexicon, and the longest of them in bytes.
WORDS, LONGEST = 50_000, 24


def frequent_words(docs: DataFrame, count: int = WORDS) -> DataFrame:
    """The ``count`` most frequent words of all texts, lower-cased; ties in
    alphabetical order. The table is made by the executors, in steps."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    words = words.where(f"word != '' AND octet_length(word) <= {LONGEST}").groupBy("word").count()
    return stored(words.orderBy(F.desc("count"), "word").limit(count).select("word"), "frequent-words")


def compile_lexicon(words: dict[str, list[int]]) -> bytes:
    """The file of a minimal acyclic transducer from words to their ids.

    Words are added in byte order. Once a later word leaves a branch, the branch
    is final: if one just like it exists already, that one is shared. The file is
    five arrays, each led by its length: arcs (state * 256 + byte, ascending),
    where each leads, what it adds to the word's number, where the ids of each
    number begin, and all ids. An arc on byte 0 ends a word."""
    ordered = sorted((w.encode() + b"\0", ids) for w, ids in words.items())
    shared: dict[tuple, int] = {}
    size = [0]  # words below each finished state; state 0 is the end of all words
    size[0] = 1
    arcs_of: list[tuple] = [()]
    path: list[list[tuple[int, int]]] = [[]]  # finished arcs of the states along the last word
    last = b""

    def finish(depth: int) -> None:
        for at in range(len(last), depth, -1):
            arcs = tuple(path.pop())
            state = 0 if at == len(last) else shared.get(arcs)
            if state is None:
                state = shared[arcs] = len(arcs_of)
                arcs_of.append(arcs)
                size.append(sum(size[s] for _, s in arcs))
            path[-1].append((last[at - 1], state))

    for word, _ in ordered:
        common = len(os.path.commonprefix([last, word]))
        finish(common)
        path += [[] for _ in range(len(word) - common)]
        last = word
    finish(0)
    root = len(arcs_of)
    arcs_of.append(tuple(path[0]))
    rows = []
    for state, arcs in enumerate(arcs_of):
        number = 0
        for byte, target in arcs:
            rows.append(((0 if state == root else state) * 256 + byte, target, number))
            number += size[target]
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    ends = np.cumsum([0, *(len(ids) for _, ids in ordered)])
    parts = [*table.T, ends, np.array([i for _, ids in ordered for i in ids], np.int64)]
    return b"".join(np.append(len(p), p).astype("<i8").tobytes() for p in parts)


class Lexicon:
    """A memory-mapped transducer."""

    def __init__(self, path: str):
        data, at, parts = np.asarray(np.memmap(path, "<i8", "r")), 0, []
        while at < len(data):
            parts.append(data[at + 1 : at + 1 + int(data[at])])
            at += 1 + int(data[at])
        self._arcs, self._targets, self._adds, self._ends, self._ids = parts

    def find(self, words: list[str]) -> list[np.ndarray | None]:
        """The ids of each word; None for words that are not in the lexicon. All
        words take a step along their arcs at a time."""
        out: list[np.ndarray | None] = [None] * len(words)
        if not len(self._arcs):
            return out
        coded = [w.encode() for w in words]
        row = np.array([i for i, w in enumerate(coded) if len(w) <= LONGEST and b"\0" not in w], np.int64)
        letters = np.zeros((len(row), LONGEST + 1), np.int64)
        for k, i in enumerate(row):
            letters[k, : len(coded[i])] = np.frombuffer(coded[i], np.uint8)
        live, state, number = np.arange(len(row)), np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        for step in range(LONGEST + 1):
            wanted = state * 256 + letters[live, step]
            arc = np.minimum(np.searchsorted(self._arcs, wanted), len(self._arcs) - 1)
            there = self._arcs[arc] == wanted
            ended = there & (letters[live, step] == 0)
            for k, n in zip(row[live[ended]], (number + self._adds[arc])[ended], strict=True):
                out[k] = self._ids[self._ends[n] : self._ends[n + 1]]
            on = there & ~ended
            live, state, number = live[on], self._targets[arc][on], (number + self._adds[arc])[on]
        return out


def cut_at_blanks(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def join_pairs(pairs: list[tuple[str, str]]) -> tuple[str, str]:
    return "".join([p[0] for p in pairs]), "".join([p[1] for p in pairs])


class WordEncoder:
    """Encodes and decodes texts as the word tokenizer does."""

    def __init__(self, tokenizer: str, lexicon: str):
        self._tokenizer = Tokenizer.from_file(tokenizer)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._lexicon = Lexicon(lexicon)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._tokens = [""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self._tokens[number] = f"{token} "
        self._numbers = [f"{i} " for i in range(len(self._tokens))]
        self._ends = np.array([t.endswith("</w> ") for t in self._tokens])
        self._pieces = Pieces(self._tokenizer, PATTERN, cut_at_blanks, self._encode, join_pairs)

    def _encode(self, words: list[str]) -> list[tuple[str, str]]:
        """The ids of each word and its tokens, either as text with a blank
        after each."""
        found = self._lexicon.find(words)
        unseen = [i for i, ids in enumerate(found) if ids is None]
        runs = [unseen[i : i + TOGETHER] for i in range(0, len(unseen), TOGETHER)]
        texts = [" ".join(words[i] for i in run) for run in runs]
        for run, done in zip(runs, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(done.ids, np.int64)
            begin = 0
            for i, end in zip(run, (np.flatnonzero(self._ends[ids]) + 1).tolist(), strict=True):
                found[i] = ids[begin:end]
                begin = end
        numbers, tokens = self._numbers, self._tokens
        return [("".join([numbers[i] for i in ids]), "".join([tokens[i] for i in ids])) for ids in (f.tolist() for f in found)]

    def digests(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Of each text: number of ids, and hashes of the ids and of the text
        decoded from them."""
        for group in text_groups(texts):
            plain = [t for t in group if self._pieces.plain(t)]
            # As the library lower-cases: a final sigma has no form of its own.
            folded = [normalize("NFC", t).replace("Σ", "σ").lower() for t in plain]
            found = dict(zip(plain, self._pieces.of(folded), strict=True))
            for text in group:
                if text in found:
                    ids, decoded = (part.removesuffix(" ") for part in join_pairs(found[text]))
                else:
                    done = self._tokenizer.encode(text, add_special_tokens=False).ids
                    ids, decoded = " ".join(map(str, done)), self._tokenizer.decode(done, skip_special_tokens=False)
                yield ids.count(" ") + bool(ids), sha256(ids.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()


_encoders: dict[tuple[str, str], WordEncoder] = {}


def encode_words(docs: DataFrame, tokenizer: str, words: int = WORDS) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text) with a word BPE.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by blanks),
    decoded_sha256 (of the text decoded from them). One row for each row of
    ``docs``; a null text counts as empty, which has no ids. ``words``: size of
    the lexicon; it changes the speed, never the ids. ``tokenizer``: path of the
    tokenizer's file on every machine."""
    spark = docs.sparkSession

    def compiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = Tokenizer.from_file(tokenizer)
        listed = [word for batch in batches for word in batch.column("word").to_pylist()]
        coded = library.encode_batch_fast(listed, add_special_tokens=False)
        whole = {w: e.ids for w, e in zip(listed, coded, strict=True) if sum(library.id_to_token(i).endswith("</w>") for i in e.ids) == 1}
        yield pa.RecordBatch.from_arrays([pa.array([compile_lexicon(whole)], pa.binary())], names=["lexicon"])

    lexicon = frequent_words(docs.select("text"), words).coalesce(1).mapInArrow(compiled, "lexicon binary").first()
    name = f"lexicon-{uuid.uuid4().hex}"
    shared = f"{fresh_dir(spark, 'lexicon')}/{name}"
    system, target = hadoop_path(spark, shared)
    with tempfile.TemporaryDirectory() as local:
        with open(f"{local}/{name}", "wb") as out:
            out.write(lexicon.lexicon if lexicon else compile_lexicon({}))
        system.copyFromLocalFile(hadoop_path(spark, f"file:{local}/{name}")[1], target)
    system.deleteOnExit(target.getParent())
    spark.sparkContext.addFile(target.toString())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (tokenizer, name)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = WordEncoder(tokenizer, SparkFiles.get(name))
        own = _encoders[key]
        for batch in batches:
            rows = list(own.digests([text or "" for text in batch.column("text").to_pylist()]))
            columns = [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def word_token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_words(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)

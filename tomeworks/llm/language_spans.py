"""The languages of a text, stretch by stretch.

A text is cut into words of one script. Only languages written in that script compete
for a word; how well it fits each is told by its letters with their neighbours. The
cheapest path through all words, where every change of language costs a fixed penalty
(Viterbi), parts the text into stretches of one language, so a name or a short word
that looks foreign does not part it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.llm.hashing import mixed
from tomeworks.llm.pieces import text_groups
from tomeworks.llm.toxic_spans import held_out

#: First and last code points of scripts; several languages may share one. Letters
#: of all other scripts count as one more.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9D)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
#: Buckets that letters with their neighbours are counted in.
BUCKETS = 1 << 18
#: A language is written in a script if so much of its text is.
OWN_SCRIPT = 0.01
#: Cost of a change of language (natural logarithm of the odds).
PENALTY = 12.0
#: Characters worked on at a time.
GROUP = 1 << 21
SPANS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: the number of its script (0 if it is no letter) and its
    lower-case form."""
    points = range(0x110000)
    letter = np.array([category(chr(c))[0] == "L" for c in points])
    script = np.full(len(points), len(SCRIPTS) + 1, np.uint8)
    for number, parts in enumerate(SCRIPTS.values(), 1):
        for first, last in parts:
            script[first : last + 1] = number
    lower = np.arange(len(points), dtype=np.uint32)
    for c in range(0x10000):
        if len(small := chr(c).lower()) == 1:
            lower[c] = ord(small)
    return np.where(letter, script, 0).astype(np.uint8), lower


@dataclass
class Words:
    """All words of some texts in a row."""

    begin: np.ndarray  # position of the first letter of each word in all texts together
    letters: np.ndarray  # number of its letters
    script: np.ndarray
    n: np.ndarray  # words in each text
    buckets: np.ndarray  # of each letter with its neighbours

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        scripts, lower = _characters()
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        offsets = np.cumsum([0, *map(len, texts)])
        script = np.concatenate([np.zeros(1, np.uint8), scripts[points], np.zeros(1, np.uint8)])
        edge = np.zeros(len(points) + 1, bool)
        edge[offsets] = True
        cut = edge | (script[1:] != script[:-1])  # before each character, and at the end
        inside = script[1:-1] != 0
        begin, end = np.flatnonzero(cut[:-1] & inside), np.flatnonzero(cut[1:] & inside) + 1
        small = lower[points].astype(np.uint64)
        before, after = np.roll(small, 1), np.roll(small, -1)
        before[begin], after[end - 1] = 0, 0
        at = np.flatnonzero(inside)
        buckets = mixed((before[at] << np.uint64(42)) | (small[at] << np.uint64(21)) | after[at]) % np.uint64(BUCKETS)
        return cls(begin, end - begin, script[1:-1][begin], np.diff(np.searchsorted(begin, offsets)), buckets.astype(np.int64))


@dataclass
class Languages:
    """What is known of each language."""

    names: list[str]
    fit: np.ndarray  # log probability of each bucket in each language
    written: np.ndarray  # whether words of a script may be of a language

    def scores(self, words: Words) -> np.ndarray:
        """How well each word fits each language; minus infinity if it can't be."""
        found = np.add.reduceat(self.fit[words.buckets], np.cumsum(words.letters) - words.letters, axis=0)
        return np.where(self.written[words.script], found, -np.inf)


def learn_languages(labelled: DataFrame) -> Languages:
    """Count the letters of all rows of ``labelled`` (text, lang; neither null). The
    driver gets the sums only, at most ``BUCKETS`` for each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = (np.array(batch.column(c).to_pylist(), object) for c in ("text", "lang"))
            for lang in sorted(set(langs)):
                seen, written = np.zeros(BUCKETS, np.int64), np.zeros(256, np.int64)
                for group in text_groups(texts[langs == lang].tolist(), GROUP):
                    words = Words.of(group)
                    seen += np.bincount(words.buckets, minlength=BUCKETS)
                    written += np.bincount(words.script, words.letters, 256).astype(np.int64)
                # Scripts are told apart from buckets by numbers below zero.
                kinds = np.concatenate([np.flatnonzero(seen), -np.flatnonzero(written)])
                n = np.concatenate([seen[seen > 0], written[written > 0]])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(kinds), pa.array(n)], names=["lang", "kind", "n"])

    found = labelled.select("text", "lang").mapInArrow(count, "lang string, kind long, n long")
    sums = found.groupBy("lang", "kind").agg(F.sum("n").alias("n")).toArrow()
    langs, kinds, n = np.array(sums["lang"].to_pylist(), object), sums["kind"].to_numpy(), sums["n"].to_numpy()
    names = sorted(set(langs))
    seen, written = np.zeros((BUCKETS, len(names))), np.zeros((256, len(names)))
    for k, name in enumerate(names):
        own = langs == name
        seen[kinds[own & (kinds >= 0)], k] = n[own & (kinds >= 0)]
        written[-kinds[own & (kinds < 0)], k] = n[own & (kinds < 0)]
    fit = np.log((seen + 0.5) / (seen.sum(0) + 0.5 * BUCKETS))
    own = written >= OWN_SCRIPT * written.sum(0)
    own[~own.any(1)] = True  # no language is known in this script
    return Languages(names, fit.astype(np.float32), own)


def cheapest_path(scores: np.ndarray, n: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word so that the sum of all scores, less the penalty for
    each change within a text, is highest. ``n``: words in each text. All texts take
    a step at a time."""
    order = np.argsort(-n, kind="stable")
    begin = (np.cumsum(n) - n)[order]
    live = np.searchsorted(-n[order], -np.arange(n.max(initial=0)), "left")  # texts with more words than that
    every = np.arange(scores.shape[1])
    best = np.zeros((len(n), scores.shape[1]))
    came, found = np.empty(scores.shape, np.int16), np.empty(len(scores), np.int64)
    for step, k in enumerate(live.tolist()):
        at, now = begin[:k] + step, best[:k]
        top = now.argmax(1)
        changed = (now[np.arange(k), top] - penalty)[:, None]
        came[at] = np.where(now >= changed, every, top[:, None])
        best[:k] = np.maximum(now, changed) + scores[at]
    state = best.argmax(1)
    for step, k in reversed(list(enumerate(live.tolist()))):
        at = begin[:k] + step
        found[at] = state[:k]
        state[:k] = came[at, state[:k]]
    return found


def label_texts(texts: list[str], known: Languages, penalty: float) -> tuple[list[str], np.ndarray, pa.Array]:
    """The main language of each text, the expected share of its letters in it, and
    all stretches."""
    words = Words.of(texts)
    if not len(words.begin) or not known.names:
        return ["und"] * len(texts), np.zeros(len(texts)), pa.array([[] for _ in texts], SPANS)
    scores = known.scores(words)
    path = cheapest_path(scores, words.n, penalty)
    text = np.repeat(np.arange(len(texts)), words.n)
    first = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (text[1:] != text[:-1])))
    last = np.append(first[1:], len(path)) - 1
    lang, owner = path[first], text[first]
    odds = np.add.reduceat(scores, first, axis=0)
    share = 1 / np.exp((odds - odds[np.arange(len(first)), lang][:, None]).clip(max=60)).sum(1)
    letters = np.add.reduceat(words.letters, first)
    size = len(known.names)
    of_each = np.bincount(owner * size + lang, letters, len(texts) * size).reshape(-1, size)
    main = of_each.argmax(1)
    mine = lang == main[owner]
    expected = np.bincount(owner[mine], (letters * share)[mine], len(texts)) / np.maximum(of_each.sum(1), 1)
    offsets = np.cumsum([0, *map(len, texts)])
    ends = pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts)))), pa.int32())
    names = pa.array(known.names, pa.string())
    parts = [pa.array(words.begin[first] - offsets[owner], pa.int32()), pa.array((words.begin + words.letters)[last] - offsets[owner], pa.int32()), names.take(pa.array(lang))]
    spans = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(parts, fields=list(SPANS.value_type)))
    return [known.names[k] if n else "und" for k, n in zip(main, words.n, strict=True)], expected.clip(0, 1), spans


def label_languages(docs: DataFrame, known: Languages, penalty: float = PENALTY) -> DataFrame:
    """Tell the languages of every text of ``docs`` (doc_id, text).

    Columns: doc_id, lang_pred (that of most letters; of equals, the first by name),
    score (0 to 1, the expected share of letters in it), spans (begin and end in
    characters, and language). A text that is null or has no letter, and every text if
    no language is known, is ``und`` with score 0. One row for each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for group in text_groups([t or "" for t in batch.column("text").to_pylist()], GROUP):
                langs, score, spans = label_texts(group, shared.value, penalty)
                columns = [batch.column("doc_id").slice(row, len(group)), pa.array(langs, pa.string()), pa.array(score), spans]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "spans"])
                row += len(group)

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, lang_pred string, score double, spans array<struct<begin:int,end:int,lang:string>>"
    return docs.select("doc_id", "text").mapInArrow(label, shape)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Tell the language of every document of ``documents``, as those with a recorded
    language teach; a quarter of them is left out for testing."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    taught = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    found = label_languages(docs, learn_languages(taught))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")

"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut into units (a word with the white space before it) and two of the
places between them part it into prefix, middle and suffix. All texts of an Arrow
batch are cut, sorted into parts and joined again together, by Arrow's own
functions. Where a text is cut and which form it takes depend on its doc_id and
the seed alone, so a repeated task or a rerun gives the same output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.llm.hashing import text_chunks

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE, NOTHING = (pa.scalar(mark, pa.large_binary()) for mark in (b"<P>", b"<S>", b"<M>", b""))
MARKER = "<[PSM]>"
#: Where one unit ends and the next begins: white space after another character.
UNIT_END = rb"([^ \t-\r])([ \t-\r])"
#: A byte that no UTF-8 text holds.
CUT = b"\xff"


def parted(texts: pa.Array, draws: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The number of units of each text (no nulls) and its prefix, middle and
    suffix. ``draws``: two random numbers for each text, which choose the cuts."""
    units = pc.split_pattern(pc.replace_substring_regex(texts, UNIT_END, b"\\1" + CUT + b"\\2"), CUT)
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    filled = pc.greater(pc.binary_length(flat), 0)  # an empty text has no unit
    flat, parent = flat.filter(filled), parent.filter(filled).to_numpy()
    n = np.bincount(parent, minlength=len(texts))
    ordinal = np.arange(len(parent)) - (np.cumsum(n) - n)[parent]
    cuts = np.sort(draws % (n + 1)[:, None], axis=1)[parent]
    role = (ordinal >= cuts[:, 0]).astype(int) + (ordinal >= cuts[:, 1])
    parts = []
    for wanted in range(3):
        mine = role == wanted
        ends = np.cumsum(np.bincount(parent[mine], minlength=len(texts)))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), flat.filter(pa.array(mine)))
        parts.append(pc.binary_join(lists, NOTHING))
    return n, parts


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` of 100 texts of ``docs`` (doc_id, text), of these
    ``suffix_first`` of 100 with the suffix before the prefix.

    Columns: doc_id, n (units), form (``plain``, ``psm`` for prefix, suffix, middle,
    or ``spm``), prefix_chars and middle_chars (null if plain), output. A null text
    counts as empty. Empty texts and those that hold a marker stay plain. One row
    for each row of ``docs``; rows with the same doc_id draw the same numbers, rows
    without one count as one id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("_digest", 1 + 8 * k, 8), 16, 10).cast("long").alias(f"_draw{k}") for k in range(4)]
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("_digest"))
    drawn = drawn.select("doc_id", "text", *draws)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, _, _ in text_chunks(batch.column("text")):
                part = batch.slice(row, end - row)
                texts = part.column("text").cast(pa.large_binary())
                draw = np.stack([part.column(f"_draw{k}").to_numpy() for k in range(4)], 1)
                n, (prefix, middle, suffix) = parted(texts, draw[:, :2])
                marked = pc.match_substring_regex(texts, MARKER).to_numpy(zero_copy_only=False)
                plain = (n == 0) | marked | (draw[:, 2] % 100 >= percent)
                form = np.where(plain, 0, np.where(draw[:, 3] % 100 >= suffix_first, 1, 2))
                psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, NOTHING)
                spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, NOTHING)
                output = pc.choose(pa.array(form), texts, psm, spm).cast(pa.large_string()).cast(pa.string())
                chars = [pc.if_else(pa.array(plain), None, pc.utf8_length(p.cast(pa.large_string())).cast(pa.int64())) for p in (prefix, middle)]
                names = pc.take(pa.array(["plain", "psm", "spm"]), pa.array(form))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), names, *chars, output], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return drawn.mapInArrow(rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, MARKER)
    first, second = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(first, parts[3], second))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every text of ``documents`` and list digests of the outputs and of
    the texts restored from them."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)

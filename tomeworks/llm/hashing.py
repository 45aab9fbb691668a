"""Words, shingles and MinHash values of whole Arrow text columns at once.

A text column is one long byte array with row offsets. Polynomial prefix sums
over that array give the hash of any stretch of text in a few NumPy steps, so
no Python code runs for a single word or character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed in one go; keeps the work arrays in the CPU's cache.
CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def _scales(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, 0 to ``n``."""
    global _powers
    if _powers.shape[1] <= n:
        steps = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        _powers = np.ones((2, n + 1), np.uint64)
        np.cumprod(np.broadcast_to(steps, (2, n)), axis=1, out=_powers[:, 1:])
    return _powers


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection for each seed)."""
    x = values + np.uint64((seed * _BASE + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0]+1, ...`` (``counts[0]`` of them), then the next."""
    shift = starts - (np.cumsum(counts) - counts)
    return np.repeat(shift, counts) + np.arange(int(counts.sum()))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column (null: empty) into runs of rows with about
    ``CHUNK_BYTES`` of text: first row, end row, bytes, row offsets in them."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and the number of words in each row.

    ``letters`` maps a byte to what it counts as within a word (to fold case)
    or to 0 if it separates words."""
    folded = letters[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = folded != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    up, down = _scales(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(folded * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def word_shingles(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words and the number of runs per row. A
    row with fewer words, but not none, is one run."""
    words, n = word_hashes(data, offsets, letters)
    first = np.cumsum(n) - n
    runs = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    at, end = ranges(first, runs), np.repeat(first + n, runs)
    padded = np.append(words, np.zeros(width, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = mixed(total) + np.where(at + k < end, padded[at + k], 0).astype(np.uint64)
    return mixed(total), runs


def char_shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` characters in the stretches of UTF-8 text
    from ``starts`` to ``ends``, and the number of runs in each. A shorter
    stretch, if not empty, is one run."""
    at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first, last = np.searchsorted(at, starts), np.searchsorted(at, ends)
    n = last - first
    runs = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    up, down = _scales(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    sums, scale = sums[at], down[at]
    whole = np.zeros(len(at), np.uint64)
    whole[:-width] = (sums[width:] - sums[:-width]) * scale[:-width]
    found = whole[ranges(first, runs)]
    short = np.flatnonzero((n > 0) & (n < width))
    found[(np.cumsum(runs) - runs)[short]] = (sums[last[short]] - sums[first[short]]) * scale[first[short]]
    return mixed(found), runs


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the bytes in each stretch of text."""
    up, down = _scales(len(data))
    found = []
    for seed in (1, 2):
        letters = mixed(np.arange(256, dtype=np.uint64), seed)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * up[: len(data)], out=sums[1:])
        found.append(mixed((sums[ends] - sums[starts]) * down[starts], seed))
    return found[0], found[1]


def min_hashes(shingles: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values (32 bits) for each row; no row may be empty."""
    seeds = mixed(np.arange(2 * size, dtype=np.uint64), 7)
    factors = (seeds[:size] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    masks = (seeds[size:] >> np.uint64(32)).astype(np.uint32)
    short, starts = (shingles >> np.uint64(32)).astype(np.uint32), np.cumsum(counts) - counts
    work, out = np.empty_like(short), np.empty((len(counts), size), np.uint32)
    if len(counts):
        for k in range(size):
            np.bitwise_xor(short, masks[k], out=work)
            np.multiply(work, factors[k], out=work)
            out[:, k] = np.minimum.reduceat(work, starts)
    return out


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` MinHash values; keys of
    different bands differ."""
    bands = signatures.shape[1] // rows
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), bands))
    for k in range(rows):
        keys = mixed(keys) + signatures[:, k : bands * rows : rows].astype(np.uint64)
    return mixed(keys).astype(np.int64)

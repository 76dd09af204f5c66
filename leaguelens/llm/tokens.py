"""Vectorised hashing of words and word shingles in Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(20290)
_ODD = lambda n: _RANDOM.integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A random value for each byte; white space counts nothing.
_BYTE = np.where(SPACE, np.uint64(0), _ODD(256))
#: The same with A-Z as a-z.
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_PLACE = _ODD(1 << 16)
_IN_SHINGLE = _ODD(64)
CHUNK_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting beats the hash table of ``np.unique`` here many times over."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes: first row, UTF-8 bytes, row bounds.

    NULL counts as empty.  A longer text is a run of its own, in one piece.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def run_hashes(data: np.ndarray, bounds: np.ndarray, first: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash runs of bytes that begin where ``first`` is set; return hashes and the row of each run."""
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data = data[starts[0] :]
    begins = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
    hashes = np.add.reduceat(values[data] * _PLACE[place & 0xFFFF], begins)
    return mixed(hashes), np.searchsorted(bounds, starts, "right") - 1


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word between white space, A-Z as a-z; return hashes and the row of each word."""
    word = ~SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    first[heads] = word[heads]
    return run_hashes(data, bounds, first, _FOLDED)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For every row its number and its sorted distinct shingles of ``width`` words.

    A text with fewer words has its whole word sequence as its only shingle;
    one without words has none.
    """
    for row, data, bounds in text_chunks(column):
        words, owner = word_hashes(data, bounds)
        counts = np.bincount(owner, minlength=len(bounds) - 1)
        ends = np.cumsum(counts)
        full = max(len(words) - width + 1, 0)
        shingles = np.zeros(full, np.uint64)
        for k in range(width):
            shingles += words[k : k + full] * _IN_SHINGLE[k]
        shingles = mixed(shingles)
        for k, (end, count) in enumerate(zip(ends.tolist(), counts.tolist(), strict=True)):
            begin = end - count
            if count >= width:
                yield row + k, distinct(shingles[begin : end - width + 1])
            else:
                whole = (words[begin:end] * _IN_SHINGLE[:count]).sum(dtype=np.uint64) + np.uint64(count) * _IN_SHINGLE[-1]
                yield row + k, mixed(np.array([whole] if count else [], np.uint64))

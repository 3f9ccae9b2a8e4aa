"""Words and word shingles of whole Arrow text columns, as 64-bit hashes.

A word is a run of bytes other than space and the ASCII controls 9 to 13, so
its limits are the same in UTF-8 bytes as in characters. All steps are numpy
operations over a slice of the column at a time, which bounds memory whatever
the batch size; a single text longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on uint64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd multipliers."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    size = 1 << max(SLICE_BYTES.bit_length() - 1, n.bit_length())
    if size not in _tables:
        if size > SLICE_BYTES:  # a rare long text: do not keep its tables
            return tuple(np.full(n + 1, b, np.uint64).cumprod() for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        _tables[size] = tuple(np.full(size + 1, b, np.uint64).cumprod() for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _tables[size]


@dataclass
class Words:
    """The words of some consecutive rows: row i has words bounds[i]:bounds[i+1]."""

    first_row: int
    data: np.ndarray  # bytes, A-Z in lower case if asked for
    offsets: np.ndarray  # of the rows in data
    starts: np.ndarray  # of the words in data
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.ends[word]].tobytes()


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: first row, bytes, row offsets. Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(column: pa.Array, lower: bool = True, max_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of each run of rows."""
    for row, data, offsets in text_slices(column, max_bytes):
        data = _LOWER[data] if lower else data
        inside = ~_SPACE[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[1:] > offsets[:-1]  # a word never runs on into the next row
        at = offsets[:-1][filled]
        first[at] = inside[at]
        at = offsets[1:][filled] - 1
        last[at] = inside[at]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
        hashes = mix64((sums[ends] - sums[starts]) * down[starts])
        yield Words(row, data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, with the bounds of each row's.

    A row with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    counts = np.diff(w.bounds)
    factors = odd_numbers(size, 7)
    n = len(w.hashes)
    runs = np.zeros(max(0, n - size + 1), np.uint64)
    for j in range(size):
        runs += mix64(w.hashes[j : j + len(runs)] * factors[j] + np.uint64(j))
    row_of = np.repeat(np.arange(w.rows), counts)
    whole = np.arange(len(runs)) + size <= w.bounds[1:][row_of[: len(runs)]]
    per_row = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    bounds = np.concatenate([[0], np.cumsum(per_row)])
    out = np.empty(bounds[-1], np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    single = np.zeros(bounds[-1], bool)
    single[bounds[short]] = True
    out[~single] = runs[whole]
    for row in short:
        part = w.hashes[w.bounds[row] : w.bounds[row + 1]]
        out[bounds[row]] = (mix64(part * factors[: len(part)] + np.arange(len(part), dtype=np.uint64))).sum() + np.uint64(len(part))
    return mix64(out), bounds

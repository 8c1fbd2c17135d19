"""Words of whole Arrow batches of texts, hashed with array operations.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts stay UTF-8: none of those bytes occurs
inside a longer character. Batches are worked off in slices of a quarter
megabyte, so memory follows the longest text and not the batch: a slice's
arrays take some fifty times its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of texts first..first+count-1 of a batch, in order."""

    first: int
    count: int
    hashes: np.ndarray  # uint64, one for each word
    bounds: np.ndarray  # count + 1 positions in hashes: where each text's words begin
    starts: np.ndarray  # first byte of each word in data
    data: np.ndarray  # the slice's bytes
    texts: np.ndarray  # count + 1 byte positions in data: where each text begins


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its texts; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about `most` bytes, or one longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def words(column: pa.Array, lower: bool = True, apart: np.ndarray = _SPACE) -> Iterator[Words]:
    """Hashed words of every text of a string column, slice by slice.

    apart tells for each of the 256 bytes whether it separates words.
    """
    data, offsets = text_buffer(column)
    for i, j in slices(offsets):
        part = data[offsets[i] : offsets[j]]
        at = (offsets[i : j + 1] - offsets[i]).astype(np.int64)
        part = _LOWER[part] if lower else part
        n = len(part)
        solid = ~apart[part]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        inner = at[:-1][at[:-1] < n]
        begins[inner] = solid[inner]
        starts = np.flatnonzero(begins)
        if len(starts):
            spans = np.diff(starts, append=n)
            places = np.arange(starts[0], n) - np.repeat(starts, spans)
            values = _BYTE[part[starts[0] :]] * _power_table(int(spans.max()))[places]
            values[~solid[starts[0] :]] = 0
            hashes = mix(np.add.reduceat(values, starts - starts[0]))
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(i, j - i, hashes, np.searchsorted(starts, at), starts, part, at)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each run of `size` words within a text, and the runs' bounds by text.

    A text with fewer words, but at least one, has a single run of them all.
    """
    n = len(hashes)
    counts = np.diff(bounds)
    total = np.zeros(n, dtype=np.uint64)
    step = np.uint64(0xD6E8FEB86659FD93)
    factor = np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(size):
            factor = factor * step
            total[: n - k] += hashes[k:] * factor
        keep = np.arange(n) - np.repeat(bounds[:-1], counts) <= np.repeat(counts, counts) - size
        short = np.flatnonzero((counts > 0) & (counts < size))
        for t in short:
            factor, whole = np.uint64(1), np.uint64(counts[t])
            for h in hashes[bounds[t] : bounds[t + 1]]:
                factor = factor * step
                whole = whole + h * factor
            total[bounds[t]] = whole
        keep[bounds[short]] = True
    found = np.flatnonzero(keep)
    return mix(total[found]), np.searchsorted(found, bounds)

"""Words, word hashes and shingles of many texts at once, on the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space and the control characters tab to carriage
return; A-Z count as a-z. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20   # texts are hashed in slices of about this many bytes, so temporaries stay small

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(max(n, 1), BASE, np.uint64), dtype=np.uint64)


_POWERS = _powers(256)


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` of consecutive rows; a null text is empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which words begin; a new text always begins a new word."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the index of its first word (one more entry at the end)."""
    global _POWERS
    starts = word_starts(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    longest = int(place.max()) + 1
    if longest > len(_POWERS):
        _POWERS = _powers(longest)
    values = _BYTE[data[starts[0]:]] * _POWERS[place]
    return mix(np.add.reduceat(values, starts - starts[0])), bounds


def count_words(column: pa.Array) -> np.ndarray:
    counts = [np.diff(np.searchsorted(word_starts(data, offsets), offsets)) for _, data, offsets in slices(column)]
    return np.concatenate(counts) if counts else np.zeros(0, np.int64)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive words."""
    n = len(hashes) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for j in range(size if n > 0 else 0):
        total = total * BASE + hashes[j:j + n]
    return mix(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` words.

    A text of fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    for _, data, offsets in slices(column):
        hashes, bounds = word_hashes(data, offsets)
        every = runs(hashes, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(every[a:b - size + 1])
            else:
                yield runs(hashes[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64)

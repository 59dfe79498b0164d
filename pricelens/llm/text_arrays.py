"""Word positions and rolling hashes of many texts at once, as numpy arrays.

A word is a run of bytes other than space and U+0009 to U+000D.  Those bytes
never occur inside a longer UTF-8 character, so words can be found on the
bytes themselves.  Texts are handled a few megabytes at a time; one text is
never split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled in one go.
SLICE_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_FACTOR, _WORD_FACTOR = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Rolling:
    """Hashes of many spans of one value sequence from a single running sum.

    A span's hash is its polynomial in an odd factor modulo 2**64.  Odd
    factors have an inverse, which moves each span back to position 0.
    """

    def __init__(self, factor: int):
        self.factor, self.inverse = factor, pow(factor, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def _total(self, values: np.ndarray) -> np.ndarray:
        n = len(values) + 1
        if len(self.up) < n:
            for name, base in (("up", self.factor), ("down", self.inverse)):
                powers = np.full(n, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        total = np.zeros(n, np.uint64)
        np.cumsum(values * self.up[: n - 1], out=total[1:])
        return total

    def spans(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = self._total(values)
        return mix((total[end] - total[start]) * self.down[start] + (end - start).astype(np.uint64))

    def every(self, values: np.ndarray, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` values, by start."""
        total = self._total(values)
        count = max(0, len(values) - width + 1)
        return mix((total[width : width + count] - total[:count]) * self.down[:count] + np.uint64(width))


_bytes, _words = _Rolling(_BYTE_FACTOR), _Rolling(_WORD_FACTOR)


class Texts:
    """The texts of one slice: bytes, row bounds and word bounds."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.rows = len(offsets) - 1
        dark = ~SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before, after = np.empty_like(dark), np.empty_like(dark)
        if len(data):
            before[0], before[1:] = False, dark[:-1]
            after[-1], after[:-1] = False, dark[1:]
        self.start = np.flatnonzero(dark & (~before | edge[:-1]))
        self.end = np.flatnonzero(dark & (~after | edge[1:])) + 1
        self.row = self.row_of(self.start)
        self.n_words = np.bincount(self.row, minlength=self.rows)

    def row_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, position, side="right") - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes lie in each row."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _bytes.spans(self.data.astype(np.uint64), start, end)

    def word_hash(self, lower: bool = False) -> np.ndarray:
        data = self.data
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data)
        return _bytes.spans(data.astype(np.uint64), self.start, self.end)

    def windows(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``width`` words within one row."""
        first = np.arange(max(0, len(values) - width + 1))
        first = first[self.row[first] == self.row[first + width - 1]]
        return first, _words.spans(values, first, first + width)


def runs(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` values, rows disregarded."""
    return _words.every(values, width)


def byte_runs(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` bytes, rows disregarded."""
    return _bytes.every(data.astype(np.uint64) + np.uint64(1), width)


def byte_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return _bytes.spans(data.astype(np.uint64) + np.uint64(1), start, end)


def in_row(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """One key for a value in its row."""
    return mix(value + mix(row.astype(np.uint64) + np.uint64(1)))


def repeated(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their row, and which of those are not the first."""
    key = in_row(row, value)
    _, first, group, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return count[group] > 1, first[group] != np.arange(len(key))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a text column into runs of rows of about ``size`` bytes; null is empty.

    Yields the first row, the row after the last, and their texts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, to, Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to

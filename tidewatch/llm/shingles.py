"""Word shingles of whole texts as 64-bit hashes, computed a chunk of bytes at a time.

The texts of an Arrow batch are hashed straight from its byte buffer: word
hashes come from one running sum over the bytes, shingle hashes from the word
hashes, so the work per byte does not depend on how the words fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidewatch.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Bytes hashed at once; a longer text makes a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Finds and hashes the words of texts: runs of bytes that are no ``separators``; with ``fold_case``, A-Z count as a-z."""

    def __init__(self, separators: bytes, fold_case: bool = True):
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if fold_case:
            values[65:91] = values[97:123]
        self.values = values
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self._grow(CHUNK_BYTES + 1)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last-plus-one byte of every word, and the number of words before each text."""
        n = len(data)
        inside = self.is_word[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < n)]
        first[edges] |= inside[edges]
        last[edges - 1] |= inside[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums over the bytes, from which :meth:`hashes` takes any span."""
        if len(data) >= len(self.up):
            self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.down[starts])


class ShingleHasher(WordHasher):
    """Hashes of the ``width``-word shingles of texts; ASCII white space separates words.

    A text with fewer than ``width`` words, but at least one, has its whole word
    sequence as its only shingle; a text without words (or null) has none.
    """

    def __init__(self, width: int):
        super().__init__(b" \t\n\v\f\r")
        self.width = width
        self.coefficients = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)

    def shingles(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The shingle hashes of each text, in order of appearance, repeats included."""
        starts, ends, at = self.find(data, offsets)
        words = self.hashes(self.sums(data), starts, ends)
        joined = np.zeros(max(len(words) - self.width + 1, 0), np.uint64)
        for i, c in enumerate(self.coefficients):
            joined += words[i : i + len(joined)] * c
        joined = mix(joined)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= self.width:
                yield joined[a : b - self.width + 1]
            elif b > a:
                yield mix((words[a:b] * self.coefficients[: b - a]).sum(keepdims=True, dtype=np.uint64))
            else:
                yield words[:0]


def text_chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes and offsets of a string column, whole texts at a time; a null text is empty."""
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_string()).fill_null("")
        if not len(part):
            continue
        _, ends, data = part.buffers()
        offsets = np.frombuffer(ends, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        a = 0
        while a < len(part):
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + chunk_bytes, "right")) - 1)
            yield data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            a = b

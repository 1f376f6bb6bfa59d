"""Hashes of words and word shingles, computed for whole Arrow columns at a time.

Words are runs of bytes other than space and \\t to \\r; A to Z count as a to z. A word's
hash is a polynomial over its bytes modulo 2^64, so the hashes of all words follow from
one running sum over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
_bytes = np.arange(256, dtype=np.uint64)
SPACE = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
CODES = mix(np.where((_bytes >= 65) & (_bytes <= 90), _bytes + np.uint64(32), _bytes) + np.uint64(1))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        first = start[i]
        j = max(i + 1, int(np.searchsorted(end, first + BLOCK, "right")))
        n = int(end[j - 1] - first)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(CODES[data[first:first + n]] * _power(BASE, n)[:n], out=total[1:])
        a, b = start[i:j] - first, end[i:j] - first
        out[i:j] = (total[b] - total[a]) * _power(pow(BASE, -1, 1 << 64), n)[a]
        i = j
    return mix(out + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts in a row. first[i]:first[i + 1] are those of text i."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `width` words and where each text's runs begin.

        A text with fewer words has its whole sequence as its only run; one without
        words has none.
        """
        counts = self.counts
        n = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
        first = np.concatenate([[0], np.cumsum(n)])
        weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], n)
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        total = np.zeros(len(at), np.uint64)
        for k in range(width):
            total += padded[at + k] * weights[k]
        for i in np.flatnonzero((counts > 0) & (counts < width)):
            own = self.hashes[self.first[i]:self.first[i + 1]]
            total[first[i]] = np.add.reduce(own * weights[:len(own)])
        return mix(total), first


def slices(column: pa.Array, limit: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `limit` bytes of text, or of one row."""
    size = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    total, i = np.concatenate([[0], np.cumsum(size)]), 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(total, total[i] + limit, "right")) - 1)
        yield i, j
        i = j


def split_words(column: pa.Array) -> Words:
    """Words of a string column; a null text has none."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    solid = ~SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(_hash_spans(data, start, end), np.searchsorted(start, bounds))

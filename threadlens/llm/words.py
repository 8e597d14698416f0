"""Hashes of the words and word windows of whole Arrow string columns, computed as array operations.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return. A
hash is a polynomial over random byte (or word) values modulo 2**64, scrambled at the end; prefix sums give
it for every word and window in one pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_SLICE = 1_000_000  # bytes of text to hash at once; the arrays take about forty times as much
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {k: np.ones(1, np.uint64) for k in (_BASE, _INVERSE)}


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = scramble(np.arange(1, 257, dtype=np.uint64))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def _sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=out[1:])
    return out


def hash_bytes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` bytes of ``data``, by its start."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    sums = _sums(_BYTE[data])
    return scramble((sums[size:] - sums[:-size]) * _power(_INVERSE, len(data) + 1)[:len(data) - size + 1])


class Words(NamedTuple):
    hashes: np.ndarray  # of every word of the column
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    begin: np.ndarray  # where each word begins and ends, in bytes from the start of the column
    end: np.ndarray


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of every text in order; ``lower`` folds A-Z. A null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        nowhere = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), nowhere, nowhere)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    ink = ~_BLANK[data]
    filled = offsets[1:] > offsets[:-1]
    opens, closes = ink.copy(), ink.copy()
    opens[1:] &= ~ink[:-1]
    closes[:-1] &= ~ink[1:]
    for edge, at in ((opens, offsets[:-1][filled]), (closes, offsets[1:][filled] - 1)):
        edge[at] = ink[at]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = _sums((_BYTE_LOWER if lower else _BYTE)[data])
    hashes = scramble((sums[end] - sums[begin]) * _power(_INVERSE, len(data))[begin])
    return Words(hashes, np.searchsorted(begin, offsets), begin, end)


def hash_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words inside one text: its hash, the index of its first word, its text."""
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text)) + np.repeat(words.first[:-1] - (np.cumsum(counts) - counts), counts)
    sums = _sums(words.hashes)
    return scramble((sums[at + size] - sums[at]) * _power(_INVERSE, len(words.hashes) + 1)[at]), at, text

"""Fingerprints of texts as sums over their paragraphs, so paragraphs can come and go in any order.

A fingerprint is a wide vector: the sum of one vector per paragraph, each lane modulo a power of two. The
first lanes hash a paragraph as a whole; they agree exactly when two texts have the same paragraphs, in any
order. The other lanes count the paragraph's hashed byte 8-grams with random signs; their angle tells how
much of two different texts agrees. Adding or subtracting a paragraph's vector inserts or deletes it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from threadlens.llm.slices import text_slices

EXACT_LANES = 32  # modulo 2**64
GRAM_LANES = 256  # modulo 2**32, more than a text has n-grams
_SLICE_BYTES = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def fingerprint_texts(texts: list[str]) -> list[bytes]:
    """The vector of each text: exact lanes, then n-gram lanes, little-endian."""
    parts = [(t or "").encode().split(b"\n") for t in texts]
    counts = np.array([len(p) for p in parts])
    first = np.cumsum(counts) - counts
    wide = b"".join(hashlib.shake_128(p).digest(8 * EXACT_LANES) for own in parts for p in own)
    exact = np.add.reduceat(np.frombuffer(wide, "<u8").reshape(-1, EXACT_LANES), first, axis=0)
    data = np.frombuffer(b"\n".join(p for own in parts for p in own) + b"\n", np.uint8)
    grams = np.zeros((len(texts), GRAM_LANES), np.int64)
    if len(data) > 8:
        breaks = np.cumsum(data == 10)
        two = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
        four = two[:-2] | two[2:] << np.uint64(16)
        eight = four[:-4] | four[4:] << np.uint64(32)
        whole = np.flatnonzero((breaks[7:] == breaks[:-7]) & (data[:-7] != 10))
        cell = (eight[whole] * _MIX >> np.uint64(55)).astype(np.int64)  # a lane and, as its last bit, a sign
        owner = np.repeat(np.arange(len(texts)), counts)[breaks[whole]]
        found = np.bincount(owner * (2 * GRAM_LANES) + cell, minlength=2 * grams.size).reshape(len(texts), GRAM_LANES, 2)
        grams = found[:, :, 0] - found[:, :, 1]
    return [a.tobytes() + b.tobytes() for a, b in zip(exact, grams.astype("<u4"))]


def _lanes(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    width = 8 * EXACT_LANES + 4 * GRAM_LANES
    raw = np.frombuffer(b"".join(vectors), np.uint8).reshape(-1, width)
    return (np.ascontiguousarray(raw[:, :8 * EXACT_LANES]).view("<u8"), np.ascontiguousarray(raw[:, 8 * EXACT_LANES:]).view("<u4"))


def combine(a: bytes, b: bytes, sign: int = 1) -> bytes:
    """The vector of both texts' paragraphs together or, with ``sign`` -1, of ``a`` without those of ``b``."""
    (exact_a, grams_a), (exact_b, grams_b) = _lanes(pd.Series([a])), _lanes(pd.Series([b]))
    if sign < 0:
        return (exact_a - exact_b).tobytes() + (grams_a - grams_b).tobytes()
    return (exact_a + exact_b).tobytes() + (grams_a + grams_b).tobytes()


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the vector of each text column in ``columns`` under the name given there, in place of
    the texts. A null text is empty, one empty paragraph; other columns and repeated rows stay as they are."""
    rest = [f for f in docs.schema if f.name not in columns and f.name not in columns.values()]
    schema = docs.select([f.name for f in rest]).schema
    for name in columns.values():
        schema = schema.add(name, "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, next(iter(columns)), _SLICE_BYTES):
                made = [pa.array(fingerprint_texts(part.column(c).to_pylist()), pa.binary()) for c in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in rest), *made],
                                                 names=[*(f.name for f in rest), *columns.values()])

    return docs.select([f.name for f in rest] + list(columns)).mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their vectors, from 0 to 1; 1 for equal vectors."""
    @F.pandas_udf("double")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        (exact_x, grams_x), (exact_y, grams_y) = _lanes(x), _lanes(y)
        u, v = grams_x.view("<i4").astype(np.float64), grams_y.view("<i4").astype(np.float64)
        size = np.sqrt((u * u).sum(axis=1) * (v * v).sum(axis=1))
        angle = np.clip((u * v).sum(axis=1) / np.maximum(size, 1), 0, 1)
        return pd.Series(np.where((exact_x == exact_y).all(axis=1), 1.0, angle))

    return alike(a, b)

"""Questions about all texts, answered by other tasks.

Texts are dealt to buckets of a few megabytes. Each bucket asks which of its fingerprints are frequent in the
whole table: it sends every distinct one once, with its count, to the task that owns that range of values,
which answers the buckets that hold a frequent one. Several steps can read the same buckets, so the texts
are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BUCKET_BYTES = 4_000_000
RANGE_BYTES = 8_000_000  # text whose fingerprints one range of values holds, on average
_COUNT_BITS = 8
_ASKED = pa.schema([("range", pa.int32()), ("bucket", pa.int32()), ("width", pa.int32()), ("gaps", pa.binary()),
                    ("counts", pa.binary())])
_KNOWN = pa.schema([("bucket", pa.int32()), ("keys", pa.binary())])


class Buckets:
    """The rows of ``docs`` with a ``bucket``, and a width of fingerprint that suits their number.

    Rows are dealt by ``doc_id``, or by their text where it is null.
    """

    def __init__(self, docs: DataFrame):
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.ranges = int(size // RANGE_BYTES) + 1
        self.bits = min(64 - _COUNT_BITS, max(40, size.bit_length() + 8))
        key = F.coalesce(F.xxhash64("doc_id"), F.lit(0)) + F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0)
        self.docs = docs.withColumn("bucket", F.pmod(key, F.lit(int(size // BUCKET_BYTES) + 1)).cast("int"))

    def frequent(self, fingerprints: Callable[[pa.Table], Iterator[np.ndarray]], least: int) -> DataFrame:
        """Per ``bucket``, rows of ``keys`` (sorted unsigned 64-bit integers) that it holds and that occur
        ``least`` times or more (up to 255) in all buckets. Different fingerprints may share a key."""
        ranges, bits = self.ranges, self.bits

        def ask(table: pa.Table) -> pa.Table:
            bucket = table.column("bucket")[0].as_py()
            parts = [np.unique(keys_of(h, bits), return_counts=True) for h in fingerprints(table)]
            keys, counts = _summed(np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in parts)]),
                                   np.concatenate([np.zeros(0, np.int64), *(np.minimum(n, least) for _, n in parts)]), least)
            edges = [-(-(r << bits) // ranges) for r in range(ranges + 1)]
            cuts = np.searchsorted(keys, np.array(edges[:-1], np.uint64)).tolist() + [len(keys)]
            rows = []
            for r, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    gaps = np.diff(keys[a:b], prepend=np.uint64(edges[r]))
                    width = max(1, (int(gaps.max()).bit_length() + 7) // 8)
                    raw = gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
                    rows.append({"range": r, "bucket": bucket, "width": width, "gaps": raw,
                                 "counts": counts[a:b].astype(np.uint8).tobytes()})
            return pa.Table.from_pylist(rows, schema=_ASKED)

        def answer(table: pa.Table) -> pa.Table:
            rows = table.to_pylist()
            start = -(-(rows[0]["range"] << bits) // ranges)
            held = []
            for row in rows:
                wide = np.zeros((len(row["counts"]), 8), np.uint8)
                wide[:, :row["width"]] = np.frombuffer(row["gaps"], np.uint8).reshape(-1, row["width"])
                held.append(np.cumsum(wide.view("<u8")[:, 0], dtype=np.uint64) + np.uint64(start))
            keys, counts = _summed(np.concatenate(held), np.concatenate(
                [np.frombuffer(row["counts"], np.uint8) for row in rows]).astype(np.int64), least)
            keys = keys[counts >= least]
            found = []
            for row, own in zip(rows, held):
                at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
                mine = keys[own[at] == keys]
                if len(mine):
                    found.append({"bucket": row["bucket"], "keys": mine.tobytes()})
            return pa.Table.from_pylist(found, schema=_KNOWN)

        asked = self.docs.groupBy("bucket").applyInArrow(ask, "range int, bucket int, width int, gaps binary, counts binary")
        return asked.groupBy("range").applyInArrow(answer, "bucket int, keys binary")


def keys_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The leading ``bits`` of 64-bit fingerprints."""
    return hashes >> np.uint64(64 - bits)


def _summed(keys: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order with their summed counts, cut to ``most``; ``counts`` are below 256."""
    both = np.sort(keys << np.uint64(_COUNT_BITS) | counts.astype(np.uint64))
    keys = both >> np.uint64(_COUNT_BITS)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(starts):
        return keys, np.zeros(0, np.int64)
    sums = np.add.reduceat((both & np.uint64((1 << _COUNT_BITS) - 1)).astype(np.int64), starts)
    return keys[starts], np.minimum(sums, most)


def known_keys(answers: pa.Table) -> np.ndarray:
    """All keys of a bucket's answers, sorted."""
    return np.sort(np.frombuffer(b"".join(answers.column("keys").to_pylist()), np.uint64))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values

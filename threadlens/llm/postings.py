"""Deal hashed entries of documents to buckets by hash, packed into few rows.

One row carries all entries of a slice of documents for one bucket: the documents' ids, how many entries
each has there, and the entries' hashes. A shuffle then moves about nine bytes an entry and no row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from threadlens.llm.words import scramble

ENTRIES = "bucket int, docs binary, counts binary, hashes binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())])


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def together(parts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]],
             entries: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Join neighbouring (document ids, index of each entry's document, hashes) up to about ``entries``."""
    held: list[tuple] = []
    documents = size = 0
    for doc_ids, text, hashes in parts:
        held.append((doc_ids, text + documents, hashes))
        documents, size = documents + len(doc_ids), size + len(hashes)
        if size >= entries:
            yield tuple(np.concatenate(x) for x in zip(*held))
            held, documents, size = [], 0, 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def deal(doc_ids: np.ndarray, text: np.ndarray, hashes: np.ndarray, buckets: int, by_document: bool = False) -> pa.RecordBatch:
    """Rows for the entries ``hashes``, each belonging to the document at ``doc_ids[text]``, dealt by hash or by document."""
    key = scramble(doc_ids.astype(np.uint64))[text] if by_document else hashes
    bucket = ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint32)
    order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
    bucket, text, hashes = bucket[order], text[order], hashes[order]
    opens = np.flatnonzero(np.diff(bucket.astype(np.int64) * (len(doc_ids) + 1) + text, prepend=-1))
    docs, counts = doc_ids[text[opens]], np.diff(np.append(opens, len(text))).astype(np.uint32)
    present, run = np.unique(bucket[opens], return_index=True)
    runs, entries = [*run.tolist(), len(opens)], [*opens[run].tolist(), len(text)]
    return pa.RecordBatch.from_arrays([
        pa.array(present.astype(np.int32)),
        pa.array([docs[a:b].tobytes() for a, b in zip(runs, runs[1:])], pa.binary()),
        pa.array([counts[a:b].tobytes() for a, b in zip(runs, runs[1:])], pa.binary()),
        pa.array([hashes[a:b].tobytes() for a, b in zip(entries, entries[1:])], pa.binary())], schema=_ARROW)


def by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Bring each bucket's rows to one task."""
    return rows.repartitionById(buckets, "bucket")


def gather(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a task, sorted by hash: hashes and document ids."""
    hashes, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for row in batch.to_pylist():
            hashes.append(np.frombuffer(row["hashes"], np.uint64))
            docs.append(np.repeat(np.frombuffer(row["docs"], np.int64), np.frombuffer(row["counts"], np.uint32)))
    all_hashes, all_docs = np.concatenate(hashes), np.concatenate(docs)
    order = np.argsort(all_hashes)
    return all_hashes[order], all_docs[order]


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal neighbours."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return starts, np.diff(np.append(starts, len(values)))

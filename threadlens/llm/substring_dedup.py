"""Remove word sequences that an earlier document already holds, with suffix trees split by prefix.

Every word position starts a suffix. Suffixes are dealt to groups by their leading words, so each group
holds whole subtrees of the corpus's suffix tree and fits a task. Only nodes at least ``min_words`` deep
matter, and every such node lies below exactly one node of that depth; a subtree is therefore kept as the
sorted fingerprints of its suffixes cut at that depth. Equal neighbours form a deep internal node: a repeat.
Overlapping repeats of a document join into its maximal repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from threadlens.llm import postings
from threadlens.llm.slices import free_name, text_slices
from threadlens.llm.words import WORD_SLICE, hash_windows, hash_words

MIN_WORDS = 50
_SUFFIXES = f"{postings.ENTRIES}, settled boolean"
_FOUND = pa.schema([("doc_id", pa.int64()), ("windows", pa.binary())])


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if a run of ``min_words`` words around it also starts in a document with a smaller
    ``doc_id``; the smallest holder keeps the passage. ``kept_text`` joins the kept words by one space. A
    null text has no words and an empty ``kept_text``. Rows without an id keep all words and take none from
    others; rows that repeat an id are judged alike. Columns of ``docs`` with those three names are replaced.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    buckets = postings.bucket_count(docs.sparkSession)
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    suffixes = texts.mapInArrow(_suffixes(min_words, buckets), _SUFFIXES)
    repeats = postings.by_bucket(suffixes, buckets).mapInArrow(_repeats(buckets), postings.ENTRIES)
    found_id, found = free_name(docs.columns, "_found_id"), free_name(docs.columns, "_found")
    windows = postings.by_bucket(repeats, buckets).mapInArrow(_of_documents, "doc_id bigint, windows binary").toDF(found_id, found)
    joined = docs.join(windows, F.col("doc_id").cast("long") == F.col(found_id), "left").drop(found_id)
    schema = docs.schema.add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(_remover(min_words, found), schema)


def _marked(rows: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*rows.columns, pa.array([settled] * len(rows), pa.bool_())],
                                      names=[*rows.schema.names, "settled"])


def _suffixes(min_words: int, buckets: int):
    """Entries of a slice's suffixes. Of suffixes that agree inside the slice only the smallest document's
    goes to its group; the others are repeats already and travel as finished rows, dealt by document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for part in text_slices(batch, "text", WORD_SLICE):
                hashes, _, text = hash_windows(hash_words(part.column("text")), min_words)
                yield part.column("doc_id").to_numpy(), text, hashes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, text, hashes in postings.together(hashed(batches)):
            if not len(hashes):
                continue
            order = np.argsort(hashes)
            hashes, text = hashes[order], text[order]
            settled = doc_ids[text] > _smallest(hashes, doc_ids[text])
            keep = np.flatnonzero(~settled)
            keep = keep[np.argsort(text[keep], kind="stable")]
            yield _marked(postings.deal(doc_ids, text[keep], hashes[keep], buckets), False)
            done = np.flatnonzero(settled)
            if len(done):
                done = done[np.argsort(text[done], kind="stable")]
                yield _marked(postings.deal(doc_ids, text[done], hashes[done], buckets, by_document=True), True)
    return run


def _smallest(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each entry of a list sorted by hash: the smallest document with its hash."""
    starts, lengths = postings.runs_of(hashes)
    return np.repeat(np.minimum.reduceat(docs, starts), lengths) if len(docs) else docs


def _repeats(buckets: int):
    """The repeats among a group's suffixes, packed by the bucket that their documents belong to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[pa.RecordBatch] = []

        def open_rows() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                settled, rows = batch.column("settled"), batch.select(["bucket", "docs", "counts", "hashes"])
                done.append(rows.filter(settled))
                yield rows.filter(pc.invert(settled))

        hashes, docs = postings.gather(open_rows())
        later = np.flatnonzero(docs > _smallest(hashes, docs))
        order = later[np.argsort(docs[later], kind="stable")]
        starts, lengths = postings.runs_of(docs[order])
        yield from done
        yield postings.deal(docs[order][starts], np.repeat(np.arange(len(starts)), lengths), hashes[order], buckets, by_document=True)
    return run


def _of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All repeated windows of each document, in one row."""
    hashes, docs = postings.gather(batches)
    order = np.argsort(docs, kind="stable")
    hashes, docs = hashes[order], docs[order]
    starts, lengths = postings.runs_of(docs)
    for i in range(0, len(starts), 10_000):
        own = [hashes[a:a + n].tobytes() for a, n in zip(starts[i:i + 10_000].tolist(), lengths[i:i + 10_000].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(docs[starts[i:i + 10_000]]), pa.array(own, pa.binary())], schema=_FOUND)


def _remover(min_words: int, found_name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", WORD_SLICE):
                found = part.column(found_name).to_pylist()
                words = hash_words(part.column("text"))
                hashes, at, _ = hash_windows(words, min_words)
                edge = np.zeros(len(words.hashes) + 1, np.int64)
                first_window = np.searchsorted(at, words.first)
                for i, known in enumerate(found):
                    if known:
                        a, b = first_window[i], first_window[i + 1]
                        hit = at[a:b][np.isin(hashes[a:b], np.frombuffer(known, np.uint64))]
                        np.add.at(edge, hit, 1)
                        np.add.at(edge, hit + min_words, -1)
                kept = np.cumsum(edge)[:-1] == 0
                removed = np.diff(np.append(0, np.cumsum(~kept))[words.first])
                out = []
                for i, (text, n) in enumerate(zip(part.column("text").to_pylist(), removed.tolist())):
                    own = (text or "").encode().split()
                    out.append(b" ".join(compress(own, kept[words.first[i]:words.first[i + 1]].tolist()) if n else own))
                columns = [c for c, name in zip(part.columns, part.schema.names) if name != found_name]
                names = [name for name in part.schema.names if name != found_name]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(out, pa.binary()).cast(pa.string()), pa.array(np.diff(words.first)),
                     pa.array(removed.astype(np.int64))], names=[*names, "kept_text", "n_words", "n_removed"])
    return run

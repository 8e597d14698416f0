"""Pack documents into token sequences of a fixed window by best-fit decreasing.

Each task packs its own documents, so nothing is shuffled. A document longer than the window is first cut
into full windows. The rest pieces are placed from the longest to the shortest, each in the open sequence
with the least room that still holds it; a segment tree over the remaining room finds that sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from threadlens.llm.pieces import tokenizer_pieces
from threadlens.llm.slices import text_slices

WINDOW = 2048
GROUP_IDS = 8_000_000
PIECE = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class OpenSequences:
    """Open sequences by remaining room; the tree counts the sequences below each node."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        if room:
            self._by_room[room].append(sequence)
            self._change(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``size``, and that room."""
        node = size + self._leaves
        while not self._count[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._by_room[room].pop(), room


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = 1) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) and return one row per piece of a document.

    A document's ids end with ``end_id``. ``start`` counts its ids before the piece, ``ids`` holds the
    piece's ids (little-endian unsigned 32-bit integers), ``doc_tokens`` all ids of the document, and
    ``offset`` is the piece's place in its sequence. A null text is empty; rows without an id or with a
    repeated id are packed like any other; other columns are ignored. Sequence ids are unique, not dense.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_packer(tokenizer_path, window, end_id), PIECE)


def _packer(tokenizer_path: str, window: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, sequence = tokenizer_pieces(tokenizer_path), TaskContext.get().partitionId() << 33
        open_sequences = OpenSequences(window)
        held: list[tuple] = []
        held_ids = 0

        def placed() -> pa.RecordBatch:
            nonlocal held, held_ids, sequence
            held.sort(key=lambda p: -len(p[2]))
            at = []
            for piece in held:
                size = len(piece[2]) // 4
                found = open_sequences.take_tightest(size)
                if found is None:
                    found, sequence = (sequence, window), sequence + 1
                at.append((found[0], window - found[1]))
                open_sequences.put(found[0], found[1] - size)
            columns = [*zip(*held), *zip(*at)]
            held, held_ids = [], 0
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 2 else pa.int64()) for i, c in enumerate(columns)],
                names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, lengths = pieces.encode_texts(part.column("text").to_pylist())
                data = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4").tobytes()
                at = 0
                for doc_id, n in zip(part.column("doc_id").to_pylist(), (lengths + 1).tolist()):
                    for start in range(0, n, window):
                        end = min(start + window, n)
                        held.append((doc_id, start, data[4 * (at + start):4 * (at + end)], n))
                    at += n
                held_ids += at
                if held_ids >= GROUP_IDS:
                    yield placed()
        if held:
            yield placed()
        pieces.forget()

    return pack

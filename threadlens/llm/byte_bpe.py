"""Byte-level BPE by replaying merges over a whole batch of words.

All distinct words of a batch lie in one sequence of tokens. An inverted index holds, for every token that
a merge can make, the positions of the pairs that make it. Merges are taken from the index in rank order;
each touches only its pair's two neighbours, whose new pairs enter the index.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from threadlens.llm.pieces import PieceEncoder, gather_runs
from threadlens.llm.slices import text_slices

# The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END, _GONE = -1, -2
_WORDS = 4_000  # replayed together; their lists stay in the processor's cache


class MergeReplay:
    """Merges over words, from the rank of every token's bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._byte = np.array([ranks[bytes([b])] for b in range(256)] + [_END])
        self._made = _Pairs(ranks, self.tokens)
        self._of_bytes = np.full((257, 257), -1)
        for a in range(256):
            for b in range(256):
                self._of_bytes[a, b] = ranks.get(bytes([a, b]), -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in order, and how many each has."""
        raw = np.full(sum(map(len, words)) + len(words) + 1, 256)
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64)
        inside = np.ones(len(raw), bool)
        inside[0] = inside[ends] = False
        raw[inside] = np.frombuffer(b"".join(words), np.uint8)
        made = self._of_bytes[raw[:-1], raw[1:]]
        at = np.flatnonzero(made >= 0)
        at = at[np.argsort(made[at], kind="stable")]
        first, starts = np.unique(made[at], return_index=True)
        bounds = [*starts.tolist(), len(at)]
        index = defaultdict(list, {r: at[a:b].tolist() for r, a, b in zip(first.tolist(), bounds, bounds[1:])})
        token = self._byte[raw].tolist()
        left, right = list(range(-1, len(raw) - 1)), list(range(1, len(raw) + 1))
        self._replay(index, token, left, right)
        token = np.array(token)
        live = token >= 0
        counts = np.append(0, np.cumsum(live))[ends]
        return token[live].astype(np.uint32), np.diff(counts, prepend=0)

    def _replay(self, index: dict[int, list[int]], token: list[int], left: list[int], right: list[int]) -> None:
        made, waiting = self._made, list(index)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            places = sorted(index.pop(rank))
            for k, i in enumerate(places):
                j = right[i]
                a, b = token[i], token[j]
                if a < 0 or b < 0 or made[a << 20 | b] != rank:
                    continue  # a neighbour's merge has taken part of the pair
                token[i], token[j] = rank, _GONE
                after = right[i] = right[j]
                left[after] = i
                before = left[i]
                lower = False
                a, b = token[before], token[after]
                if a >= 0 and (new := made[a << 20 | rank]) >= 0:
                    if new not in index:
                        heapq.heappush(waiting, new)
                    index[new].append(before)
                    lower = new < rank
                if b >= 0 and (new := made[rank << 20 | b]) >= 0:
                    if new not in index:
                        heapq.heappush(waiting, new)
                    index[new].append(i)
                    lower |= new < rank
                if lower and k + 1 < len(places):  # a merge of lower rank has become possible: it goes first
                    if rank not in index:
                        heapq.heappush(waiting, rank)
                    index[rank].extend(places[k + 1:])
                    break


class _Pairs(dict):
    """The token that each pair of tokens makes, or -1, looked up once."""

    def __init__(self, ranks: dict[bytes, int], tokens: list[bytes]):
        super().__init__()
        self._ranks, self._tokens = ranks, tokens

    def __missing__(self, pair: int) -> int:
        made = self[pair] = self._ranks.get(self._tokens[pair >> 20] + self._tokens[pair & 0xFFFFF], -1)
        return made


@lru_cache(maxsize=2)
def _replay_of(path: str) -> MergeReplay:
    with open(path, "rb") as lines:
        return MergeReplay({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@lru_cache(maxsize=2)
def _pieces_of(path: str, pattern: str) -> PieceEncoder:
    import regex

    replay, split = _replay_of(path), regex.compile(pattern)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words: dict[str, int] = {}
        parts = [[words.setdefault(w, len(words)) for w in split.findall(p)] for p in pieces]
        raw = [w.encode() for w in words]
        done = [replay.encode(raw[i:i + _WORDS]) for i in range(0, len(raw), _WORDS)]
        ids, lengths = (np.concatenate(x) for x in zip(*done)) if done else replay.encode(raw)
        number = np.array([w for p in parts for w in p], np.int64)
        starts = np.cumsum(lengths) - lengths
        ends = np.append(0, np.cumsum(lengths[number]))[np.cumsum([len(p) for p in parts], dtype=np.int64)]
        return gather_runs(ids, starts[number], lengths[number]), np.diff(ends, prepend=0)

    return PieceEncoder(encode)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every row of ``docs``.

    A null text is empty and has no ids; rows without an id or with a repeated id are encoded like any
    other; other columns are ignored. Special tokens in a text are ordinary text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces_of(ranks_path, pattern)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, lengths = pieces.encode_texts(part.column("text").to_pylist())
                ends = 4 * np.cumsum(lengths)
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(
                    [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())], pa.binary())], names=["doc_id", "ids"])
        pieces.forget()

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id bigint, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the bytes that the ids stand for. Null ids have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _replay_of(ranks_path).tokens.__getitem__
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                decoded = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, decoded binary")

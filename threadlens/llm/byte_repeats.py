"""Remove every passage of 100 bytes that occurs earlier in the corpus, with run-length text indexes.

Every window of 100 bytes contains one chosen run of 24 bytes, the same wherever the window's text occurs.
Windows whose chosen run is unique cannot repeat. The others travel, joined where they overlap, to the task
that owns their run: all places that can hold the same window meet there. That task indexes the first of the
passages that share a run (``run_index``) and streams the later ones through the index; matches of 100 bytes
or more are repeats.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadlens.llm.exchange import Buckets, among, keys_of, known_keys
from threadlens.llm.run_index import RunIndex, joined, suffix_ranks
from threadlens.llm.slices import text_slices
from threadlens.llm.words import hash_bytes

MIN_BYTES = 100
_CHOSEN = 24
_SLICE = 1_000_000
_GENERATION = 1_000_000
_PLACE = np.uint64((1 << 32) - 1)
_PASSAGES = ("range int, bucket int, docs binary, rows binary, starts binary, numbers binary, lengths binary, "
             "keys binary, text binary")
_SPANS = "bucket int, rows binary, begins binary, ends binary"
_KEPT = "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _passages(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows with the same chosen run: start of the first and of the last, hash of the run."""
    hashes, windows = hash_bytes(data, _CHOSEN), size - _CHOSEN + 1
    if len(data) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), hashes[:0]
    least, reach = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * reach <= windows:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < windows:
        least = np.minimum(least[:reach - windows], least[windows - reach:])
    chosen = (least & _PLACE).astype(np.int64)
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, np.maximum(offsets[1:] - size + 1, offsets[:-1]), 1)
    np.add.at(edge, offsets[1:], -1)
    inside = np.cumsum(edge[:len(chosen)]) == 0  # the window ends in the text that it starts in
    new = np.append(True, (chosen[1:] != chosen[:-1]) | ~inside[:-1])
    first = np.flatnonzero(inside & new)
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return first, last, hashes[chosen[first]]


class _Shared(NamedTuple):
    """Passages of a bucket that may occur elsewhere, in corpus order. Equal ones have one number."""
    row: np.ndarray
    start: np.ndarray  # in the row's text
    number: np.ndarray
    text: list[bytes]  # of each number
    key: np.ndarray  # of each number


def _in_order(table: pa.Table) -> pa.Table:
    """Rows in corpus order, those without an id last."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def _placed(table: pa.Table) -> pa.Table:
    """Rows in corpus order that have a place in it."""
    table = _in_order(table)
    return table.slice(0, len(table) - table.column("doc_id").null_count)


def _shared(table: pa.Table, known: np.ndarray, bits: int, size: int) -> _Shared:
    nothing = np.zeros(0, np.int64)
    rows, starts, numbers, keys, seen, before = [nothing], [nothing], [], [], {}, 0
    for batch in table.to_batches():
        for part in text_slices(batch, "text", _SLICE):
            data, offsets = _bytes_of(part.column("text"))
            a, b, hashes = _passages(data, offsets, size)
            hashes = keys_of(hashes, bits)
            kept = among(hashes, known)
            a, b = a[kept], b[kept] + size
            row = np.searchsorted(offsets, a, side="right") - 1
            rows.append(row + before)
            starts.append(a - offsets[row])
            raw, before = data.tobytes(), before + part.num_rows
            for x, y, key in zip(a.tolist(), b.tolist(), hashes[kept].tolist()):
                number = seen.setdefault(raw[x:y], len(seen))
                numbers.append(number)
                if number == len(keys):
                    keys.append(key)
    return _Shared(np.concatenate(rows), np.concatenate(starts), np.array(numbers, np.int64), list(seen),
                   np.array(keys, np.uint64))


def _windows(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where every window of joined passages begins, and how many each passage has."""
    counts = np.diff(starts) - size
    return np.repeat(starts[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum()), counts


def _repeated_windows(texts: list[bytes], keys: np.ndarray, size: int, generation: int) -> list[np.ndarray]:
    """For each of the different passages ``texts``, in corpus order, which of its windows occur in an earlier one.

    Only passages with the same key can share a window. The first of each key are indexed and the others
    streamed through the index. Those that are not repeated throughout go on to the next round, which
    indexes four times as many of a key: each passage is indexed at most once.
    """
    repeated = [np.zeros(len(t) - size + 1, bool) for t in texts]
    length = np.array([len(t) for t in texts])
    waiting, most = np.argsort(keys, kind="stable"), 1
    while True:
        key = keys[waiting]
        waiting = waiting[np.append(False, key[1:] == key[:-1]) | np.append(key[1:] == key[:-1], False)] if len(key) else waiting
        if not len(waiting):
            return repeated
        key = keys[waiting]
        opens = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        counts = np.diff(np.append(opens, len(key)))
        leads = np.arange(len(key)) - np.repeat(opens, counts) < most
        batch = np.repeat((np.cumsum(np.where(leads, length[waiting], 0))[opens] - 1) // generation, counts)
        left = []
        for own in np.split(np.arange(len(key)), np.flatnonzero(np.diff(batch)) + 1):
            leaders, others = waiting[own[leads[own]]], waiting[own[~leads[own]]]
            symbols, starts = joined([texts[i] for i in leaders.tolist()])
            rank, alike = suffix_ranks(symbols, starts, size)
            if most > 1:
                at, n = _windows(starts, size)
                order = np.argsort(alike[at], kind="stable")
                again = np.zeros(len(at), bool)
                again[order[1:]] = alike[at[order[1:]]] == alike[at[order[:-1]]]
                _note(repeated, leaders, again, n)
            index = RunIndex(symbols, starts, rank)
            for some in np.split(others, np.flatnonzero(np.diff(np.cumsum(length[others]) // generation)) + 1):
                symbols, starts = joined([texts[i] for i in some.tolist()])
                at, n = _windows(starts, size)
                _note(repeated, some, index.match_lengths(symbols, starts)[at] >= size, n)
            left.append(others)
        waiting = np.concatenate(left)
        waiting = waiting[[not repeated[i].all() for i in waiting.tolist()]] if len(waiting) else waiting
        most *= 4


def _note(repeated: list[np.ndarray], passages: np.ndarray, flags: np.ndarray, counts: np.ndarray) -> None:
    stops = np.cumsum(counts).tolist()
    for i, a, b in zip(passages.tolist(), [0, *stops], stops):
        repeated[i] |= flags[a:b]


def _spans(repeated: list[np.ndarray], starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated windows as bytes from ``begin`` to ``end``, and the passage that each lies in."""
    counts = np.array([len(r) for r in repeated], np.int64)
    flags = np.concatenate([np.zeros(1, bool), *(x for r in repeated for x in (r, np.zeros(1, bool)))]).astype(np.int8)
    steps = np.diff(flags)
    begins, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    firsts = np.cumsum(counts + 1) - counts - 1
    passage = np.searchsorted(firsts, begins, side="right") - 1
    shift = starts[passage] - firsts[passage]
    return begins + shift, ends + shift + size - 1, passage


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES, generation: int = _GENERATION) -> DataFrame:
    """``doc_id``, ``kept`` (UTF-8 bytes), ``n_bytes``, ``n_removed`` and the removed ``spans`` of ``docs``.

    A byte goes if a run of ``min_bytes`` bytes around it also starts earlier: in a document with a smaller
    ``doc_id``, or further up in its own. Overlapping runs count, and what is removed still counts as earlier
    text. A character can lose some of its bytes. Null texts are empty; rows without an id keep all and
    take nothing from others; rows that repeat an id are judged alike; other columns are ignored.
    ``generation`` is how many bytes a task indexes at a time.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = Buckets(texts)
    bits, ranges = buckets.bits, buckets.ranges
    passage_type, span_type, kept_type = (StructType.fromDDL(x) for x in (_PASSAGES, _SPANS, _KEPT))

    def chosen(table: pa.Table):
        for batch in _placed(table).to_batches():
            for part in text_slices(batch, "text", _SLICE):
                yield _passages(*_bytes_of(part.column("text")), min_bytes)[2]

    def collect(table: pa.Table, answered: pa.Table) -> pa.Table:
        out = []
        if len(table) and len(answered):
            bucket, table = table.column("bucket")[0].as_py(), _placed(table)
            found = _shared(table, known_keys(answered), bits, min_bytes)
            ids = table.column("doc_id").to_numpy()
            # The key's low bits: their high ones already decided who was asked about it.
            target = found.key % np.uint64(ranges)
            order = np.argsort(target[found.number], kind="stable")
            cuts = np.searchsorted(target[found.number][order], np.arange(ranges + 1, dtype=np.uint64)).tolist()
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a == b:
                    continue
                own = order[a:b]
                numbers, local = np.unique(found.number[own], return_inverse=True)
                texts = [found.text[n] for n in numbers.tolist()]
                out.append({"range": i, "bucket": bucket, "docs": ids[found.row[own]].astype(np.int64).tobytes(),
                            "rows": _packed(found.row[own]), "starts": _packed(found.start[own]), "numbers": _packed(local),
                            "lengths": _packed([len(t) for t in texts]), "keys": found.key[numbers].tobytes(), "text": b"".join(texts)})
        return pa.Table.from_pylist(out, schema=to_arrow_schema(passage_type))

    def search(table: pa.Table) -> pa.Table:
        seen: dict[bytes, int] = {}
        parts = table.to_pylist()
        docs_of, starts, number, keys = [], [], [], []
        for part in parts:
            ends = np.cumsum(_unpacked(part["lengths"])).tolist()
            own = np.array([seen.setdefault(part["text"][a:b], len(seen)) for a, b in zip([0, *ends], ends)])
            docs_of.append(np.frombuffer(part["docs"], np.int64))
            starts.append(_unpacked(part["starts"]))
            number.append(own[_unpacked(part["numbers"])])
            keys.append(np.frombuffer(part["keys"], np.uint64)[_unpacked(part["numbers"])])
        docs_of, starts, number, keys = (np.concatenate(x) for x in (docs_of, starts, number, keys))
        order = np.lexsort((starts, docs_of))
        first = order[np.unique(number[order], return_index=True)[1]]  # of each distinct passage
        texts, by_first = list(seen), np.lexsort((starts[first], docs_of[first]))
        windows: list = [None] * len(texts)
        ordered = [texts[i] for i in by_first.tolist()]
        for i, found in zip(by_first.tolist(), _repeated_windows(ordered, keys[first][by_first], min_bytes, generation)):
            windows[i] = found
        later = (docs_of != docs_of[first][number]) | (starts != starts[first][number])
        repeated = [np.ones(len(windows[n]), bool) if x else windows[n] for n, x in zip(number.tolist(), later.tolist())]
        out, at = [], 0
        for part in parts:
            rows = _unpacked(part["rows"])
            begins, ends, passage = _spans(repeated[at:at + len(rows)], starts[at:at + len(rows)], min_bytes)
            at += len(rows)
            if len(begins):
                out.append({"bucket": part["bucket"], "rows": _packed(rows[passage]), "begins": _packed(begins), "ends": _packed(ends)})
        return pa.Table.from_pylist(out, schema=to_arrow_schema(span_type))

    def cut(table: pa.Table, answered: pa.Table) -> pa.Table:
        table = _in_order(table)
        data, offsets = _bytes_of(pa.concat_arrays(table.column("text").chunks) if len(table) else pa.array([], pa.string()))
        edge = np.zeros(len(data) + 1, np.int32)
        for part in answered.to_pylist():
            before = offsets[_unpacked(part["rows"])]
            np.add.at(edge, before + _unpacked(part["begins"]), 1)
            np.add.at(edge, before + _unpacked(part["ends"]), -1)
        gone = np.cumsum(edge[:-1]) > 0
        out = []
        for doc_id, a, b in zip(table.column("doc_id").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
            own = gone[a:b] if doc_id is not None else np.zeros(b - a, bool)
            turns = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            out.append({"doc_id": doc_id, "kept": data[a:b][~own].tobytes(), "n_bytes": b - a, "n_removed": int(own.sum()),
                        "spans": [{"start": x, "end": y} for x, y in zip(turns[::2], turns[1::2])]})
        return pa.Table.from_pylist(out, schema=to_arrow_schema(kept_type))

    by_bucket = buckets.docs.groupBy("bucket")
    placed = by_bucket.cogroup(buckets.frequent(chosen, 2).groupBy("bucket")).applyInArrow(collect, _PASSAGES)
    spans = placed.groupBy("range").applyInArrow(search, _SPANS)
    return by_bucket.cogroup(spans.groupBy("bucket")).applyInArrow(cut, _KEPT)


def _packed(values) -> bytes:
    return np.asarray(values, np.uint32).tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint32).astype(np.int64)

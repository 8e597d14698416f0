"""How the tokens of two tokenizers lie over each other in the same texts.

Both tokenizers cut a text at every space that follows a visible character, so a text is aligned piece by
piece and each distinct piece only once. All new pieces of a batch form one interval of bytes. It is divided
at a place near its middle where tokens of both end, found by bisection, and both halves are divided in turn.
Intervals without such a place are the groups.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadlens.llm.pieces import piece_tokenizer, split_pieces
from threadlens.llm.slices import text_slices
from threadlens.session import work_path

MAX_PIECES = 400_000
MAX_WORDS = 8_000_000
RANGE_BYTES = 8_000_000
_ASKED = [("range", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())]
_COUNTS = [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
_GROUPS = [("groups_sha256", pa.string()), ("groups", pa.string())]
_ENCODED = pa.schema([("chunk", pa.int64()), *_COUNTS, *_GROUPS, ("pieces", pa.binary()), ("links", pa.binary()),
                      ("link_counts", pa.binary()), ("asked", pa.list_(pa.struct(_ASKED)))])
_ANSWER = pa.schema([("chunk", pa.int64()), ("pairs", pa.binary()), ("totals", pa.binary()), ("best", pa.binary())])
_RESULT = pa.schema([*_COUNTS, ("n_best", pa.int64()), ("count_sum", pa.int64()), *_GROUPS])


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the ascending ends ``a`` are also among the ascending ends ``b``; the last of both is.

    All open intervals are divided together. An interval tries the ends from its middle outwards.
    """
    shared = np.zeros(len(a), bool)
    if not len(a):
        return shared
    shared[-1] = True
    low, high = np.array([0]), np.array([len(a) - 1])
    tried = np.zeros(1, np.int64)
    while True:
        going = high - low > tried
        low, high, tried = low[going], high[going], tried[going]
        if not len(low):
            return shared
        at = low + (high - low) // 2 + np.where(tried % 2, -1, 1) * ((tried + 1) // 2)
        cut = b[np.searchsorted(b, a[at])] == a[at]
        shared[at[cut]] = True
        low = np.concatenate([low[~cut], low[cut], at[cut] + 1])
        high = np.concatenate([high[~cut], at[cut], high[cut]])
        tried = np.concatenate([tried[~cut] + 1, np.zeros(2 * int(cut.sum()), np.int64)])


@lru_cache(maxsize=2)
def _byte_level(path: str):
    """Encoder of pieces and the bytes of every id, for a byte-level file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # Byte-level vocabularies write visible Latin-1 characters as themselves and the other bytes from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    spelled = {i: bytes(byte[c] for c in token) for token, i in vocabulary.items() if all(c in byte for c in token)}
    return piece_tokenizer(path), [spelled.get(i, b"") for i in range(max(vocabulary.values()) + 1)]


@lru_cache(maxsize=2)
def _byte_fallback(path: str):
    """The same for a ``sentencepiece`` model that puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search("[^▁]▁", name) for name in names):
        raise ValueError("the model has pieces that reach over a space")
    spelled = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else b"" if model.is_unknown(i) or model.is_control(i)
               else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    space = model.piece_to_id("▁")

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [ids or [space] for ids in model.encode([p[1:] for p in pieces], num_threads=1)]
        return np.array(list(chain.from_iterable(found)), np.uint32), np.array([len(x) for x in found], np.int64)

    return encode, spelled


class _Aligned:
    """The numbered pieces of a chunk of documents with their groups and links."""

    def __init__(self, a_path: str, b_path: str):
        self._a, self._b = _byte_level(a_path), _byte_fallback(b_path)
        self._sizes = [np.array([len(t) for t in spelled]) for _, spelled in (self._a, self._b)]
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.text: list[str] = []
        self.counts = np.zeros((5, 0), np.int64)  # tokens of A and of B, groups, links, whether the bytes differ
        self.links: list[np.ndarray] = []
        self.uses = np.zeros(0, np.int64)

    def add_new(self) -> None:
        new = [" " + p for p in islice(self.number, len(self.text), None)]
        if not new:
            return
        raw = [p.encode() for p in new]
        sides, differ = [], np.zeros(len(new), bool)
        for (encode, spelled), sizes in zip((self._a, self._b), self._sizes):
            ids, n = encode(new)
            ends = np.cumsum(n)
            tokens = b"".join(map(spelled.__getitem__, ids.tolist()))
            length = np.diff(np.append(0, np.cumsum(sizes[ids]))[np.append(0, ends)])
            if tokens != b"".join(raw):
                stops = np.cumsum(length).tolist()
                differ |= np.array([tokens[x:y] != r for x, y, r in zip([0, *stops], stops, raw)])
            sides.append((ids.astype(np.int64), n))
        kept = ~differ
        sides = [(ids[np.repeat(kept, n)], np.where(kept, n, 0)) for ids, n in sides]
        (a, n_a), (b, n_b) = sides
        ends_a, ends_b = (np.cumsum(s[x]) for s, x in zip(self._sizes, (a, b)))
        last = np.cumsum(np.where(kept, [len(r) for r in raw], 0))
        shared = shared_cuts(ends_a, ends_b)
        both = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, both)] << 32 | b[np.searchsorted(ends_b, both)]
        n_links = np.diff(np.searchsorted(both, last, side="right"), prepend=0)
        cuts = ends_a[shared]
        n_groups = np.diff(np.searchsorted(cuts, last, side="right"), prepend=0)
        self.text += _written(a, b, np.flatnonzero(shared) + 1, np.searchsorted(ends_b, cuts) + 1, n_groups)
        self.counts = np.concatenate([self.counts, [n_a, n_b, n_groups, n_links, differ]], axis=1)
        self.links.append(links)
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))


def _written(a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray, n_groups: np.ndarray) -> list[str]:
    """The groups of every piece as ``a1,a2|b1;a3|b2``."""
    a_names, b_names = [*map(str, a.tolist())], [*map(str, b.tolist())]
    groups, x, y = [], 0, 0
    for p, q in zip(a_stops.tolist(), b_stops.tolist()):
        groups.append(f"{a_names[x]}|{b_names[y]}" if p - x == 1 == q - y else ",".join(a_names[x:p]) + "|" + ",".join(b_names[y:q]))
        x, y = p, q
    stops = np.cumsum(n_groups).tolist()
    return [";".join(groups[s:t]) for s, t in zip([0, *stops], stops)]


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, with_groups: bool = False) -> DataFrame:
    """Align the tokens of tokenizer A and tokenizer B over a space and the text of every row of ``docs``.

    A is a byte-level BPE file of the ``tokenizers`` library, B a ``sentencepiece`` model with byte fallback.
    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (between places where both end a token),
    ``n_links`` (pairs of an A and a B token that share bytes), ``n_best`` (links whose pair of ids is the most
    frequent of its B id in ``docs``, ties included), ``count_sum`` (the pairs' frequencies, summed over the
    links), ``groups_sha256`` and, if asked for, ``groups``: ids as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts whose tokens do not spell them, have zeros and empty strings. Special
    tokens in a text are plain text. Repeated rows and rows without an id count like any other; other columns
    are ignored. The intermediate table is written below the session's shared folder.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    path = work_path(docs.sparkSession, "aligned")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(_encoder(a_path, b_path, int(size // RANGE_BYTES) + 1, with_groups), from_arrow_schema(_ENCODED)).write.parquet(path)
    encoded = docs.sparkSession.read.parquet(path)
    asked = encoded.where("asked is not null").select("chunk", F.inline("asked"))
    answers = asked.groupBy("range").applyInArrow(_total, from_arrow_schema(_ANSWER))
    return encoded.drop("asked").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _finish, from_arrow_schema(_RESULT))


def _encoder(a_path: str, b_path: str, ranges: int, with_groups: bool):
    def dictionary(chunk: int, known: _Aligned) -> dict:
        """A chunk's pieces, and how often its texts link every pair of ids, dealt by B id."""
        links = np.concatenate([np.zeros(0, np.int64), *known.links])
        pairs, number = np.unique(links, return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, number, np.repeat(known.uses, known.counts[3]))
        used = counts > 0
        pairs, counts = pairs[used], counts[used]
        target = (pairs & 0xFFFFFFFF) % ranges
        order = np.argsort(target, kind="stable")
        cuts = np.searchsorted(target[order], np.arange(ranges + 1)).tolist()
        asked = [{"range": r, "pairs": pairs[order[x:y]].tobytes(), "counts": counts[order[x:y]].tobytes()}
                 for r, (x, y) in enumerate(zip(cuts, cuts[1:])) if x < y]
        return {"chunk": chunk, "links": links.tobytes(), "link_counts": known.counts[3].tobytes(), "asked": asked}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, known, words = TaskContext.get().partitionId() << 32, _Aligned(a_path, b_path), 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                if len(known.text) > MAX_PIECES or words > MAX_WORDS:
                    yield pa.RecordBatch.from_pylist([dictionary(chunk, known)], schema=_ENCODED)
                    chunk, known, words = chunk + 1, _Aligned(a_path, b_path), 0
                numbers = []
                for text in part.column("text").to_pylist():
                    pieces = split_pieces(" " + text) if text else []
                    # The first piece has the added space itself, unless that space stands alone.
                    pieces[:1] = [pieces[0][1:]] if pieces and pieces[0] else []
                    numbers.append(np.fromiter(map(known.number.__getitem__, pieces), np.int64, len(pieces)))
                known.add_new()
                out = []
                for doc_id, own in zip(part.column("doc_id").to_pylist(), numbers):
                    counts = known.counts[:, own].sum(axis=1).tolist()
                    if counts[4]:
                        own, counts = own[:0], [0] * 5
                    groups = ";".join(map(known.text.__getitem__, own.tolist()))
                    out.append({"chunk": chunk, "doc_id": doc_id, **dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts)),
                                "groups_sha256": sha256(groups.encode()).hexdigest() if groups else "",
                                "groups": groups if with_groups else None, "pieces": own.astype(np.uint32).tobytes()})
                    words += len(own)
                    known.uses += np.bincount(own, minlength=len(known.uses)) if len(own) > 1000 else 0
                    if len(own) <= 1000:
                        np.add.at(known.uses, own, 1)
                yield pa.RecordBatch.from_pylist(out, schema=_ENCODED)
        yield pa.RecordBatch.from_pylist([dictionary(chunk, known)], schema=_ENCODED)

    return run


def _total(table: pa.Table) -> pa.Table:
    """Sum the counts of all chunks, and tell every chunk the sums of its pairs and which are their B id's highest."""
    rows = table.to_pylist()
    held = [np.frombuffer(r["pairs"], np.int64) for r in rows]
    pairs, number = np.unique(np.concatenate(held), return_inverse=True)
    totals = np.zeros(len(pairs), np.int64)
    np.add.at(totals, number, np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows]))
    _, of = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(pairs), np.int64)
    np.maximum.at(highest, of, totals)
    best, out, at = totals == highest[of], [], 0
    for row, own in zip(rows, held):
        mine = number[at:(at := at + len(own))]
        out.append({"chunk": row["chunk"], "pairs": row["pairs"], "totals": totals[mine].tobytes(),
                    "best": best[mine].tobytes()})
    return pa.Table.from_pylist(out, schema=_ANSWER)


def _finish(encoded: pa.Table, answers: pa.Table) -> pa.Table:
    """Look every link of a chunk's pieces up, and sum over the pieces of each document."""
    is_dictionary = encoded.column("links").is_valid()
    dictionary = encoded.filter(is_dictionary).select(["links", "link_counts"]).to_pylist()[0]
    pairs, totals, best = (np.frombuffer(b"".join(answers.column(c).to_pylist()), t)
                           for c, t in (("pairs", np.int64), ("totals", np.int64), ("best", bool)))
    order = np.argsort(pairs)
    links, counts = np.frombuffer(dictionary["links"], np.int64), np.frombuffer(dictionary["link_counts"], np.int64)
    per_piece = np.zeros((2, len(counts)), np.int64)
    if len(pairs):
        # Pieces of texts without tokens may have links that nobody counted; no document here uses them.
        at = order[np.minimum(np.searchsorted(pairs, links, sorter=order), len(pairs) - 1)]
        ends = np.append(0, np.cumsum(counts))
        per_piece = np.array([np.diff(np.append(0, np.cumsum(x[at]))[ends]) for x in (best, totals)])
    docs = encoded.filter(pc.invert(is_dictionary))
    own = [np.frombuffer(p, np.uint32) for p in docs.column("pieces").to_pylist()]
    sums = np.array([per_piece[:, p].sum(axis=1) for p in own], np.int64).reshape(-1, 2)
    columns = {name: docs.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups")}
    columns |= {"n_best": pa.array(sums[:, 0]), "count_sum": pa.array(sums[:, 1])}
    return pa.table(columns).select(_RESULT.names)

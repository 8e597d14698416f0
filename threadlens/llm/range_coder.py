"""A context-mixing coder for token ids that codes many independent blocks side by side.

Three predictors share the range for each id. The order-2 and order-1 predictors name one id each: the one that
last followed the same two ids, or the same id. How much of the range it gets depends on their latest three
guesses there. The order-0 predictor spreads the rest over the block's ids by how often they occur. An id's
share is the sum of what all three give it, so frequent continuations cost a fraction of a bit.

A block's code begins with its ids and their counts; the rest is one number per block, kept in 64 bits and moved
out by 32 bits at a time (range asymmetric numeral systems, which encode from the last id to the first).
Every block is coded on its own. An encoder knows all ids and finds a block's predictions at once; a decoder
advances all blocks of a call one id at a time together, in array operations over the blocks.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 8_192
LANES = 1_280

_SLOT_BITS = 13  # a block's ids lie on this many slots; an id is known by its first one
_SLOTS = 1 << _SLOT_BITS
_TOTAL_BITS = 24
_TOTAL = 1 << _TOTAL_BITS
_MIX = 1_029  # spreads the id before the last over the order-2 cells
_U32, _UNIT, _TOP = np.uint64(32), np.uint64(_TOTAL_BITS), np.uint64(64 - _TOTAL_BITS)
_WORD = np.uint64(1 << 32)
# How likely a guess is right after the latest three in its place (1: the last was right, 2: the one before, 4).
_TRUST = np.array([0.03, 0.35, 0.2, 0.6, 0.15, 0.5, 0.4, 0.93])


def _shares() -> tuple[np.ndarray, np.ndarray]:
    """Shares of orders 1 and 2, and the size of a slot as a power of two, by order 1's latest guesses + 8 * order 2's."""
    second, first = np.repeat(_TRUST, 8), np.tile(_TRUST, 8)
    first = (1 - second) * first
    bits = np.rint(np.log2((1 - first - second) * _TOTAL / _SLOTS)).astype(np.int64)
    bits = np.minimum(bits, _TOTAL_BITS - _SLOT_BITS)
    guessed = _TOTAL - (_SLOTS << bits)
    of_second = (guessed * second / (first + second)).astype(np.int64)
    return np.array([guessed - of_second, of_second]), bits


_SHARES, _SLOT_SIZE = _shares()


def _in_lanes(run, items: list, lengths: list[int]) -> list:
    """Apply ``run`` to groups of at most ``LANES`` items, the longest first; results in the given order."""
    out: list = [None] * len(items)
    order = sorted(range(len(items)), key=lambda i: -lengths[i])
    for k in range(0, len(order), LANES):
        lanes = order[k:k + LANES]
        for i, result in zip(lanes, run([items[i] for i in lanes], np.array([lengths[i] for i in lanes]))):
            out[i] = result
    return out


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of at most ``BLOCK_IDS`` ids below 65,536; its length is not part of the code."""
    return _in_lanes(_encode, blocks, [len(b) for b in blocks])


def decode_blocks(codes: list[bytes], lengths: list[int]) -> list[np.ndarray]:
    """The ids of each block, from its code and its number of ids."""
    return _in_lanes(_decode, codes, lengths)


def _active(lengths: np.ndarray, steps: int) -> list[int]:
    """How many lanes, longest first, still have an id at each step."""
    return (len(lengths) - np.searchsorted(lengths[::-1], np.arange(steps), side="right")).tolist()


def _first_slots(counts: np.ndarray) -> np.ndarray:
    """Where each id's slots begin, and the end of the last; every id has at least one."""
    ends = np.cumsum(np.append(0, counts), dtype=np.int64)
    return ends * _SLOTS // max(1, int(ends[-1]))


def _guesses(cells: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id of a block the one before it in the same cell (or 0), and which of the three guesses before were right."""
    order = np.argsort(cells, kind="stable")
    cells, ids = cells[order], ids[order]
    same = cells[1:] == cells[:-1]
    guess, right = np.zeros((2, len(ids)), np.uint16)
    guess[1:] = ids[:-1] * same
    past = guess == ids
    for bit in range(3):
        past[1:] = past[:-1] & same
        past[:1] = False
        right += past * np.uint16(1 << bit)
    out = np.empty((2, len(ids)), np.uint16)
    out[0, order], out[1, order] = guess, right
    return out[0], out[1]


def _intervals(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the share of each id of a block begins in the range, and its size."""
    before = np.zeros(len(ids) + 2, np.uint16)
    before[2:] = ids
    last, older = before[1:-1], before[:-2]
    id1, right1 = _guesses(last, ids)
    id2, right2 = _guesses((last + older * np.uint16(_MIX)) & np.uint16(_SLOTS - 1), ids)
    right = (right1 + right2 * np.uint16(8)).astype(np.intp)
    share1, share2, bits = (table.astype(np.int32).take(right) for table in (*_SHARES, _SLOT_SIZE))
    begins = (ids.astype(np.int32) << bits) + (ids > id1) * share1 + (ids > id2) * share2
    return begins, (counts.astype(np.int32) << bits) + (ids == id1) * share1 + (ids == id2) * share2


def _first_slots(counts: np.ndarray) -> np.ndarray:
    """Where each id's slots begin, and the end of the last; every id has at least one."""
    ends = np.cumsum(np.append(0, counts), dtype=np.int64)
    return ends * _SLOTS // max(1, int(ends[-1]))


def _encode(blocks: list[np.ndarray], lengths: np.ndarray) -> list[bytes]:
    n, steps = len(blocks), int(lengths.max(initial=0))
    begins, sizes = np.zeros((2, n, steps), np.uint32)
    heads = []
    slot_of, slots_of = np.zeros((2, 1 << 16), np.uint16)
    for lane, block in enumerate(blocks):
        seen = np.bincount(block, minlength=1)
        known = np.flatnonzero(seen)
        slots = _first_slots(seen[known])
        slot_of[known], slots_of[known] = slots[:-1], np.diff(slots)
        begins[lane, :len(block)], sizes[lane, :len(block)] = _intervals(slot_of[block], slots_of[block])
        table = np.array([np.diff(known, prepend=0), seen[known]], "<u2")
        heads.append(zlib.compress(table.view(np.uint8).reshape(-1, 2).T.tobytes()))
    begins, sizes = np.ascontiguousarray(begins.T), np.ascontiguousarray(sizes.T)
    active, state = _active(lengths, steps), np.full(n, _WORD)
    words, filled = np.zeros((n, steps + 2), np.uint32), np.zeros(n, np.int64)
    for t in range(steps - 1, -1, -1):
        m = active[t]
        size, now = sizes[t, :m].astype(np.uint64), state[:m]
        full = np.flatnonzero(now >> _TOP >= size)
        if len(full):
            value, at = now[full], filled[full]
            words[full, at] = value
            filled[full] = at + 1
            now[full] = value >> _U32
        now += now // size * (np.uint64(_TOTAL) - size)
        now += begins[t, :m]
    lane = np.arange(n)
    words[lane, filled], words[lane, filled + 1] = state, state >> _U32
    return [head + w[k + 1::-1].astype("<u4").tobytes() for head, w, k in zip(heads, words, filled)]


def _decode(codes: list[bytes], lengths: np.ndarray) -> list[np.ndarray]:
    n, steps = len(codes), int(lengths.max(initial=0))
    words = np.zeros((n, max((len(c) for c in codes), default=0) // 4 + 2), np.uint32)
    slot_ids = np.zeros((n, _SLOTS), np.uint32)  # the id on each slot, and on how many slots it lies
    known = []
    for lane, code in enumerate(codes):
        head = zlib.decompressobj()
        table = np.frombuffer(head.decompress(code), np.uint8).reshape(2, -1).T.copy().view("<u2").reshape(2, -1)
        slots = _first_slots(table[1])
        known.append((np.cumsum(table[0], dtype=np.uint16), slots[:-1]))
        wide = np.diff(slots)
        slot_ids[lane, :slots[-1]] = np.repeat(slots[:-1] | wide << 16, wide)
        words[lane, :len(head.unused_data) // 4] = np.frombuffer(head.unused_data, "<u4")
    slot_ids, row = slot_ids.ravel(), np.arange(n) << _SLOT_BITS
    cells, cell_row = np.zeros(2 * n << _SLOT_BITS, np.uint16), np.array([row, row + (n << _SLOT_BITS)])
    state = (words[:, 0].astype(np.uint64) << _U32) | words[:, 1]
    next_word, words = np.arange(n) * words.shape[1] + 2, words.ravel()
    by_step = np.zeros((steps, n), np.uint16)
    context, older = np.zeros((2, n), np.int64), np.zeros(n, np.int64)
    for t, m in enumerate(_active(lengths, steps)):
        if m < context.shape[1]:
            context, older, cell_row, row = context[:, :m], older[:m], cell_row[:, :m], row[:m]
        where = cell_row + context
        cell = cells.take(where, mode="clip").astype(np.int64)
        right, guess = cell >> _SLOT_BITS, cell & (_SLOTS - 1)
        both = right[0] + (right[1] << 3)
        share, bits = np.empty_like(guess), _SLOT_SIZE.take(both, mode="clip")
        _SHARES[0].take(both, mode="clip", out=share[0])
        _SHARES[1].take(both, mode="clip", out=share[1])
        # Guessed ids have their extra shares in front of their slots; without those the rest is slots alone.
        begin = guess << bits
        begin[1] += (guess[1] > guess[0]) * share[0]
        now = state[:m]
        rest = now.view(np.int64) & (_TOTAL - 1)
        extra = np.empty_like(share)
        for k in (1, 0):
            np.minimum(np.maximum(rest - begin[k], 0), share[k], out=extra[k])
            rest -= extra[k]
        found = slot_ids.take(row + (rest >> bits), mode="clip").astype(np.int64)
        x = found & 0xFFFF
        hit = (guess == x).astype(np.int64)
        extra *= hit
        share *= hit
        size = ((found >> 16) << bits) + share[0] + share[1]
        now >>= _UNIT
        now *= size.view(np.uint64)
        now += (rest - (x << bits) + extra[0] + extra[1]).view(np.uint64)
        low = np.flatnonzero(now < _WORD)
        if len(low):
            at = next_word[low]
            now[low] = (now[low] << _U32) | words.take(at, mode="clip")
            next_word[low] = at + 1
        by_step[t, :m] = x
        learnt = (((right << 1) + hit) << _SLOT_BITS) + x
        cells[where.ravel()] = learnt.astype(np.uint16).ravel()  # the oldest of four guesses drops out
        context[0] = x
        np.bitwise_and(x + older, _SLOTS - 1, out=context[1])
        older = x * _MIX
    out, id_of = [], np.zeros(_SLOTS, np.uint16)
    for lane, length, (ids, slots) in zip(np.ascontiguousarray(by_step.T), lengths, known):
        id_of[slots] = ids
        out.append(id_of[lane[:length]])
    return out

"""A full-text index of repetitive text, kept as the runs of its Burrows-Wheeler transform.

The transform of a repetitive text consists of few long runs of equal bytes. ``RunIndex`` keeps the text,
those runs and the text positions of their first and last rows. Texts are streamed through it from their ends:
each step prepends a byte to the current match, or, where the match cannot go on, moves to the nearest run
that can and keeps as much of it as agrees there. That gives the length of the longest match at every byte.
"""

from __future__ import annotations

import numpy as np

_PACKED = 7  # symbols of nine bits in the first sort key


def joined(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All segments as symbols (a byte plus one), each followed by a 0, and where each begins."""
    starts = np.cumsum([0, *(len(s) + 1 for s in segments)])
    text = np.zeros(starts[-1], np.int64)
    inside = np.ones(len(text), bool)
    inside[starts[1:] - 1] = False
    text[inside] = np.frombuffer(b"".join(segments), np.uint8)
    text[inside] += 1
    return text, starts


def suffix_ranks(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Rank of every suffix within its segment, and which suffixes agree over ``depth`` symbols.

    A rank is the number of smaller suffixes; equal suffixes share one. The second array holds equal values
    for suffixes with equal first ``depth`` symbols, and is only meaningful for suffixes that long.
    """
    n = len(text)
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(n)  # symbols to the segment's end, its 0 included
    padded = np.append(text, np.zeros(_PACKED, np.int64))
    key = np.zeros(n, np.int64)
    for i in range(_PACKED):
        key = key << 9 | np.where(left > i, padded[i:i + n], 0)
    order = np.argsort(key)
    rank, open_places = np.empty(n, np.int64), order
    alike, known, reach = None, key[order], _PACKED
    base = np.zeros(n, np.int64)
    while True:
        fresh = np.append(True, known[1:] != known[:-1])[:len(known)]
        group = np.flatnonzero(fresh)
        first = np.repeat(group, np.diff(np.append(group, len(known))))
        # Places are sorted by their old rank first, so a group's rank is the old one plus its place in that group.
        rank[open_places] = base + first
        if alike is None and 2 * reach > depth:
            shifted = np.minimum(np.arange(n) + depth - reach, n - 1)
            alike = rank << 32 | rank[shifted]
        size = np.diff(np.append(group, len(known)))
        tied = np.repeat(size > 1, size) & (left[open_places] > reach)
        places = open_places[tied]
        if not len(places):
            break
        pair = rank[places] << 32 | rank[places + reach]
        by = np.argsort(pair)
        open_places, known = places[by], pair[by]
        old = known >> 32
        begins = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
        base = old - np.repeat(begins, np.diff(np.append(begins, len(old))))
        reach *= 2
    return rank, alike if alike is not None else rank


class RunIndex:
    """The index of ``text`` as made by ``joined``, from its suffix ranks."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, rank: np.ndarray):
        order = np.argsort(rank << 32 | np.arange(len(rank)))
        before = np.append(0, text[:-1])
        before[starts[:-1]] = 0
        last = before[order]
        self._text = text.astype(np.uint16)
        opens = np.flatnonzero(np.append(True, last[1:] != last[:-1]))
        length = np.diff(np.append(opens, len(last)))
        self._start, self._end, self._symbol = opens, opens + length - 1, last[opens]
        self._first, self._last = order[opens], order[opens + length - 1]
        self._by_symbol = np.argsort(self._symbol.astype(np.uint16), kind="stable")
        self._keys = self._symbol[self._by_symbol] << 32 | opens[self._by_symbol]
        # Row of a run's first byte after the step to it: rows are sorted by symbol, then as the runs are.
        self._step = np.empty(len(opens), np.int64)
        ahead = np.cumsum(length[self._by_symbol]) - length[self._by_symbol]
        self._step[self._by_symbol] = ahead

    def __len__(self) -> int:
        return len(self._text)

    def _agree(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many symbols from text positions ``a`` and ``b`` on agree, up to ``most``."""
        out = np.zeros(len(a), np.int64)
        going = np.flatnonzero(most > 0)
        for at in range(0, int(most.max(initial=0)), 16):
            reach = np.arange(at, at + 16)
            x = self._text[np.minimum(a[going, None] + reach, len(self._text) - 1)]
            y = self._text[np.minimum(b[going, None] + reach, len(self._text) - 1)]
            differ = np.concatenate([x != y, np.ones((len(going), 1), bool)], axis=1).argmax(axis=1)
            out[going] = np.minimum(at + differ, most[going])
            going = going[(differ == 16) & (most[going] > at + 16)]
            if not len(going):
                break
        return out

    def match_lengths(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For every symbol of other segments, the length of the longest match that starts there."""
        found = np.zeros(len(text), np.int64)
        lanes = np.argsort(np.diff(starts))[::-1]  # the longest first, so that open lanes lead the arrays
        sizes = np.diff(starts)[lanes] - 1
        at = starts[lanes] + sizes
        row, place, length = (np.zeros(len(lanes), np.int64) for _ in range(3))
        place += self._first[0]
        for n in (len(lanes) - np.cumsum(np.bincount(sizes)))[:-1].tolist():  # lanes still open at each step
            at[:n] -= 1
            symbol, i, p, k = text[at[:n]], row[:n], place[:n], length[:n]
            run = np.searchsorted(self._start, i, side="right") - 1
            off = np.flatnonzero(self._symbol[run] != symbol)
            if len(off):
                c = symbol[off]
                after = np.searchsorted(self._keys, c << 32 | i[off])
                best, kept, new_run, new_row = p[off], np.full(len(off), -1), run[off], i[off]
                for where, ends in ((after, False), (after - 1, True)):
                    r = self._by_symbol[np.clip(where, 0, len(self._keys) - 1)]
                    fits = (where >= 0) & (where < len(self._keys)) & (self._symbol[r] == c)
                    q = (self._last if ends else self._first)[r]
                    common = np.where(fits, self._agree(p[off], q, np.where(fits, k[off], 0)), -1)
                    better = common > kept
                    edge = (self._end if ends else self._start)[r]
                    best, kept = np.where(better, q, best), np.where(better, common, kept)
                    new_run, new_row = np.where(better, r, new_run), np.where(better, edge, new_row)
                run[off], i[off], p[off], k[off] = new_run, new_row, best, kept
            going = k >= 0  # otherwise the index lacks the symbol
            length[:n] = k + 1
            row[:n] = np.where(going, self._step[run] + i - self._start[run], i)
            place[:n] = np.where(going, p - 1, p)
            found[at[:n]] = length[:n]
        return found

"""Ratcliff/Obershelp ("gestalt") similarity of comment bodies.

``ratio(a, b) = 2 M / (len a + len b)`` where M sums the matching blocks found by
taking the longest common block (leftmost in ``a``, then in ``b``) and recursing on both
sides. With ``autojunk`` on and ``len b >= 200``, characters occurring more than
``1 + len(b) // 100`` times in ``b`` cannot start a match. Two empty strings score 1.
The measure is asymmetric. The Arrow-batched UDFs below compare all distinct pairs of a batch at once (bots repeat
texts). Only places where two texts have the same two characters (or one rare character, where common ones cannot start
a match) are looked at, for many pairs together, as array operations. Pairs with a text of more than 255 characters are
compared one by one with ``difflib.SequenceMatcher``, which implements the same measure. Spark does the pairing,
grouping and shuffling around them.
"""

from __future__ import annotations

import difflib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

LONGEST = 255  # characters; places in a text are kept in eight bits
PAIRS_AT_ONCE = 2_000  # at most 16,384: a pair's number is kept in 14 bits
_SEEDS_AT_ONCE = 2_000_000
_HELD_PAIRS = 200_000
_SLOTS = 1_024  # of each text, to look up where it has given characters


def gestalt_ratio(a: str, b: str, autojunk: bool = True) -> float:
    """Similarity of ``a`` to ``b`` in [0, 1]; nulls count as empty text."""
    return difflib.SequenceMatcher(None, a or "", b or "", autojunk=autojunk).ratio()


class _Texts:
    """Characters of several texts as numbers, and where each text has each of them."""

    def __init__(self, texts: list[str], autojunk: bool):
        self.size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.begin = np.cumsum(self.size) - self.size
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        known, self.chars = np.unique(points, return_inverse=True)
        self.known = len(known)
        self.text = np.repeat(np.arange(len(texts)), self.size)
        self.place = np.arange(len(points)) - self.begin[self.text]
        # Sorted by text, character and place; the place takes the last eight bits.
        self.found = np.sort((self.text * self.known + self.chars) << 8 | self.place)
        self.blanked = (self.size >= 200) & autojunk  # texts whose common characters cannot start a match
        first = np.flatnonzero(np.diff(self.found >> 8, prepend=-1))
        times = np.diff(np.append(first, len(points)))
        common = self.found[np.repeat(times > 1 + self.size[(self.found[first] >> 8) // self.known] // 100, times)]
        self.rare = np.ones(len(points), bool)
        self.rare[self.begin[(common >> 8) // self.known] + (common & 255)] = False

    def seeds(self, a: np.ndarray, b: np.ndarray, width: int):
        """Yield runs of pairs (first, last + 1) with their seeds: places where both texts have the same ``width`` characters.

        A seed is one number made of the pair, the diagonal (place in the second text minus place in the first) and
        the place in the first text, so that the seeds of one block are consecutive numbers.
        """
        if width == 1:
            unit, usable, units = self.chars, self.rare, self.known
        else:
            known, unit = np.unique(self.chars * self.known + np.append(self.chars[1:], 0), return_inverse=True)
            usable, units = self.place < self.size[self.text] - 1, len(known)
        slot = unit % _SLOTS
        index = np.sort((self.text[usable] * _SLOTS + slot[usable]) << 8 | self.place[usable])
        ends = np.cumsum(np.bincount(index >> 8, minlength=len(self.size) * _SLOTS))
        places = (index & 255).astype(np.int32)
        waiting = [(0, len(a))]
        while waiting:
            low, high = waiting.pop()
            first, second = a[low:high], b[low:high]
            n = np.maximum(self.size[first] - (width - 1), 0)
            pair = np.repeat(np.arange(high - low), n)
            i = np.arange(len(pair)) - (np.cumsum(n) - n)[pair]
            key = (second * _SLOTS)[pair] + slot[self.begin[first][pair] + i]
            times = ends[key] - np.where(key > 0, ends[key - 1], 0)
            upto = np.cumsum(times)
            count = int(upto[-1]) if len(upto) else 0
            if count > _SEEDS_AT_ONCE and high - low > 1:
                middle = (low + high) // 2
                waiting += [(low, middle), (middle, high)]
                continue
            j = places[np.repeat((ends[key] - upto).astype(np.int32), times) + np.arange(count, dtype=np.int32)]
            seeds = np.repeat(((pair << 17) + (256 << 8) + i - (i << 8)).astype(np.int32), times) + (j << 8)
            if units > _SLOTS:  # different characters may share a slot
                own = seeds >> 17
                seeds = seeds[unit[self.begin[first][own] + (seeds & 255)] == unit[self.begin[second][own] + j]]
            seeds.sort()
            yield low, high, seeds


def _extended(chars, a0, a1, b0, b1, x, x1, y, y1) -> None:
    """Lengthen blocks in place by equal characters on both sides, within their ranges."""
    grow = np.arange(len(x))
    while len(grow := grow[(x[grow] > a0[grow]) & (y[grow] > b0[grow])]):
        grow = grow[chars[x[grow] - 1] == chars[y[grow] - 1]]
        x[grow] -= 1
        y[grow] -= 1
    grow = np.arange(len(x))
    while len(grow := grow[(x1[grow] < a1[grow]) & (y1[grow] < b1[grow])]):
        grow = grow[chars[x1[grow]] == chars[y1[grow]]]
        x1[grow] += 1
        y1[grow] += 1


def _in_blocks(texts: _Texts, a: np.ndarray, b: np.ndarray, width: int, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each pair in blocks that hold a seed, and the ranges between those blocks.

    A range is a pair and the begin and end of a part of either text, as a column of five numbers.
    """
    total = np.zeros(len(a), np.int64)
    begin_a, begin_b = texts.begin[a], texts.begin[b]
    ranges = np.stack([np.arange(len(a)), begin_a, begin_a + texts.size[a], begin_b, begin_b + texts.size[b]])
    own, between = seeds >> 17, []  # the range of each seed
    while ranges.shape[1]:
        opens = np.ones(len(seeds), bool)
        opens[1:] = (np.diff(seeds) != 1) | (np.diff(own) != 0)
        first = np.flatnonzero(opens)
        i = seeds[first] & 255
        j = (seeds[first] >> 8 & 511) - 256 + i
        best = np.zeros(ranges.shape[1], np.int64)  # the longest, then leftmost in the first text, then in the second
        np.maximum.at(best, own[first], np.diff(np.append(first, len(seeds))) << 16 | (255 - i) << 8 | (255 - j))
        hit = best > 0
        between.append(ranges[:, ~hit])
        number = np.cumsum(hit, dtype=np.int32) - np.int32(1)
        best, (pair, a0, a1, b0, b1) = best[hit], ranges[:, hit]
        x, y = begin_a[pair] + 255 - (best >> 8 & 255), begin_b[pair] + 255 - (best & 255)
        x1, y1 = x + (best >> 16) + width - 1, y + (best >> 16) + width - 1
        if width == 1:  # characters too common to start a match still lengthen one
            _extended(texts.chars, a0, a1, b0, b1, x, x1, y, y1)
        total += np.bincount(pair, x1 - x, len(total)).astype(np.int64)
        # What lies before the block in both texts, and what lies behind it in both, are the next ranges.
        own = number[own]
        i = seeds & 255
        j = (seeds >> 8 & 511) - 256 + i
        ends_a, ends_b, after_a, after_b = (z.astype(np.int32) for z in (
            x - begin_a[pair] - width, y - begin_b[pair] - width, x1 - begin_a[pair], y1 - begin_b[pair]))
        behind = (i >= after_a[own]) & (j >= after_b[own])
        kept = np.flatnonzero(behind | ((i <= ends_a[own]) & (j <= ends_b[own])))
        seeds, own = seeds[kept], 2 * own[kept] + behind[kept]
        ranges = np.stack([[pair, a0, x, b0, y], [pair, x1, a1, y1, b1]], axis=2).reshape(5, -1)
    ranges = np.concatenate(between, axis=1)
    return total, ranges[:, (ranges[1] < ranges[2]) & (ranges[3] < ranges[4])]


def _in_single_matches(texts: _Texts, b: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Characters matched in each of ``ranges``, whose parts have no two consecutive characters in common.

    Every block is one character there: the first one of the first text that the second has too, at its first place.
    """
    pair, a0, a1, b0, b1 = ranges
    n, begin = a1 - a0, texts.begin[b[pair]]
    text, place, end = b[pair] * texts.known << 8, b0 - begin, b1 - begin
    found, chars, matched = np.append(texts.found, np.iinfo(np.int64).max), texts.chars << 8, np.zeros(len(pair), np.int64)
    active = len(n) - np.searchsorted(n[::-1], np.arange(n.max(initial=0)), side="right")
    for step, m in enumerate(active.tolist()):
        wanted = text[:m] + chars[a0[:m] + step]
        at = found[np.searchsorted(texts.found, wanted + place[:m])] - wanted
        hit = np.flatnonzero(at < end[:m])
        matched[hit] += 1
        place[hit] = at[hit] + 1
    return matched


def _matched(pairs: list[tuple[str, str]], autojunk: bool) -> np.ndarray:
    """Characters in matching blocks of each pair."""
    distinct = list(dict.fromkeys(t for pair in pairs for t in pair))
    number = dict(zip(distinct, range(len(distinct))))
    texts = _Texts(distinct, autojunk)
    a, b = np.array([(number[x], number[y]) for x, y in pairs]).T
    total = np.zeros(len(pairs), np.int64)
    for width, some in ((1, np.flatnonzero(texts.blanked[b])), (2, np.flatnonzero(~texts.blanked[b]))):
        if not len(some):
            continue
        for low, high, seeds in texts.seeds(a[some], b[some], width):
            own = some[low:high]
            total[own], ranges = _in_blocks(texts, a[own], b[own], width, seeds)
            if width == 1:  # without a rare character in common, only an equal beginning matches
                _, a0, a1, b0, b1 = ranges
                x, y = a0.copy(), b0.copy()
                _extended(texts.chars, a0, a1, b0, b1, a0.copy(), x, b0.copy(), y)
                matched = x - a0
            else:
                ranges = ranges[:, np.argsort(ranges[1] - ranges[2], kind="stable")]
                matched = _in_single_matches(texts, b[own], ranges)
            total[own] += np.bincount(ranges[0], matched, len(own)).astype(np.int64)
    return total


def gestalt_ratios(pairs: list[tuple[str, str]], autojunk: bool = True) -> np.ndarray:
    """``gestalt_ratio`` of every pair of texts."""
    out = np.ones(len(pairs))
    short = [i for i, (a, b) in enumerate(pairs) if 0 < len(a) + len(b) and max(len(a), len(b)) <= LONGEST]
    for k in range(0, len(short), PAIRS_AT_ONCE):
        some = short[k:k + PAIRS_AT_ONCE]
        own = [pairs[i] for i in some]
        out[some] = 2.0 * _matched(own, autojunk) / np.array([len(a) + len(b) for a, b in own])
    for i, (a, b) in enumerate(pairs):
        if max(len(a), len(b)) > LONGEST:
            out[i] = gestalt_ratio(a, b, autojunk)
    return out


def ratio_udf(autojunk: bool = True):
    """Arrow UDF ``(a string, b string) -> double``."""
    def ratios(a: pd.Series, b: pd.Series) -> pd.Series:
        place: dict = {}
        at = [place.setdefault((x or "", y or ""), len(place)) for x, y in zip(a, b)]
        return pd.Series(gestalt_ratios(list(place), autojunk)[at], dtype="float64")
    return F.pandas_udf(ratios, "double")


def ratios_to_history_udf(autojunk: bool = True):
    """Arrow UDF ``(body string, history array<string>) -> array<double>``: one ratio per history body."""
    def ratios(body: pd.Series, history: pd.Series) -> pd.Series:
        place: dict = {}
        at = [None if hist is None else [place.setdefault((a or "", b or ""), len(place)) for b in hist]
              for a, hist in zip(body, history)]
        found = gestalt_ratios(list(place), autojunk)
        return pd.Series([None if own is None else found[own] if own else [] for own in at], dtype="object")
    return F.pandas_udf(ratios, "array<double>")


def pair_ratio(a: Column, b: Column, autojunk: bool = True) -> Column:
    return ratio_udf(autojunk)(a, b)


def history_ratios(body: Column, history_bodies: Column, autojunk: bool = True) -> Column:
    return ratios_to_history_udf(autojunk)(body, history_bodies)


def with_ratios_to_earlier(rows: DataFrame, group: list[str], number: str, body: str = "body", wanted: str | None = None,
                           autojunk: bool = True, name: str = "ratios") -> DataFrame:
    """Add the array ``name``: the similarity of each row's text to every earlier text of its group, nulls left out.

    Each partition must hold whole groups; ``number`` counts the rows of a group from 0. Texts travel once, not once per
    later row. Rows whose ``wanted`` column is not true are compared with nothing, but others are compared with them.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier: list[str] = []
        for batch in batches:
            place: dict = {}
            at: list[int] = []
            ends, begin = [0], 0
            asked = batch.column(wanted).to_pylist() if wanted else [True] * batch.num_rows
            for i, (text, n, ask) in enumerate(zip(batch.column(body).to_pylist(), batch.column(number).to_pylist(), asked), 1):
                if n == 0:
                    earlier = []
                if ask:
                    at += [place.setdefault((text or "", b), len(place)) for b in earlier]
                ends.append(len(at))
                if text is not None:
                    earlier.append(text)
                if len(at) >= _HELD_PAIRS or i == batch.num_rows:
                    found = gestalt_ratios(list(place), autojunk)[np.array(at, np.int64)]
                    ratios = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.float64()))
                    part = batch.slice(begin, i - begin)
                    yield pa.RecordBatch.from_arrays([*part.columns, ratios], names=[*part.schema.names, name])
                    place, at, ends, begin = {}, [], [0], i

    schema = StructType([*rows.schema.fields]).add(name, ArrayType(DoubleType()))
    return rows.sortWithinPartitions(*group, number).mapInArrow(compare, schema)

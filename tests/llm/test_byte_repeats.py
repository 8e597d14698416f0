"""Removal of repeated bytes against a search for every window."""

import numpy as np
import pytest

from threadlens.llm import byte_repeats
from threadlens.llm.run_index import RunIndex, joined, suffix_ranks

SCHEMA = "doc_id long, text string, kept string, bucket int"


def _made_up():
    draw = np.random.RandomState(7)
    def text(n):
        return "".join(draw.choice(list("abcdé "), n))
    plain = [text(n) for n in (300, 99, 100, 101, 2500, 700)]
    passage, long = text(130), "ab" * 400
    return [*plain, plain[0], plain[2], plain[4][300:900] + text(40) + plain[4][1000:1400], passage + text(50), text(60) + passage,
            passage + "x" + passage, "z" + passage[5:], long, long[:150], "a" * 500, "", None, "é" * 200, *(text(30) + passage + text(30) for _ in range(20))]


def _expected(rows):
    first, out = {}, {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = set()
        for k in range(len(raw) - 99):
            if first.setdefault(raw[k:k + 100], (i, k)) != (i, k):
                gone.update(range(k, k + 100))
        spans = [k for k in sorted(gone) if k - 1 not in gone]
        out[i] = (len(raw), len(gone), spans, bytes(b for k, b in enumerate(raw) if k not in gone))
    return out


@pytest.mark.parametrize("generation", [3_000, 1_000_000])
def test_repeated_bytes_match_every_window(spark, generation):
    rows = list(enumerate(_made_up()))
    table = spark.createDataFrame([(*r, "x", 1) for r in [*rows, rows[4], (None, rows[0][1])]], SCHEMA)
    got = byte_repeats.remove_repeated_bytes(table, generation=generation).collect()
    assert len(got) == len(rows) + 2
    found = {r.doc_id: (r.n_bytes, r.n_removed, [s.start for s in r.spans], bytes(r.kept)) for r in got}
    assert found.pop(None) == (len(rows[0][1].encode()), 0, [], rows[0][1].encode())
    assert found == _expected(rows)


def test_no_documents(spark):
    assert byte_repeats.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_match_lengths_equal_direct_search():
    draw = np.random.RandomState(1)
    def segments(n, letters, size):
        return [bytes(draw.randint(97, 97 + letters, draw.randint(0, size)).astype(np.uint8)) for _ in range(n)]
    for _ in range(30):
        held, asked = segments(draw.randint(1, 12), draw.randint(1, 4), 40), segments(5, 4, 30)
        symbols, starts = joined(held)
        rank, _ = suffix_ranks(symbols, starts, 9)
        other, begins = joined(asked)
        found = RunIndex(symbols, starts, rank).match_lengths(other, begins)
        for text, begin in zip(asked, begins.tolist()):
            for k in range(len(text)):
                assert found[begin + k] == max(n for n in range(len(text) - k + 1) if any(text[k:k + n] in t for t in held))

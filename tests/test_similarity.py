"""Gestalt similarity: the Arrow UDFs against a direct computation, and the measure's own laws."""

import difflib

import numpy as np
from pyspark.sql import functions as F

from threadlens.functions import similarity
from threadlens.functions.similarity import (gestalt_ratio, gestalt_ratios, history_ratios, pair_ratio,
                                             with_ratios_to_earlier)
from threadlens.plans import authors


def test_known_values():
    assert gestalt_ratio("tide", "diet") == 0.25
    assert gestalt_ratio("diet", "tide") == 0.5
    assert gestalt_ratio("", "") == 1.0
    assert gestalt_ratio(None, None) == 1.0
    assert gestalt_ratio("abc", "") == 0.0


def test_autojunk_starts_at_200_characters():
    # Made-up near-copies that differ in the first character only.
    body = ("ab " * 70)[:199]
    a, b_short, b_long = "X" + body[:198], "Y" + body[:198], "Y" + body
    assert len(b_short) == 199 and len(b_long) == 200
    assert gestalt_ratio(a, b_short) > 0.99
    assert gestalt_ratio(a, b_long) == 0.0
    assert gestalt_ratio(a, b_long, autojunk=False) > 0.99
    for x, y in ((a, b_short), (a, b_long), (b_long, a)):
        assert gestalt_ratio(x, y) == difflib.SequenceMatcher(None, x, y).ratio()


def test_many_pairs_match_difflib():
    draw = np.random.RandomState(4)
    characters = list("ab é\U0001f600z")

    def made():  # made-up text of few different characters, around the lengths where the measure changes
        length = draw.choice([0, 1, 3, 20, 199, 200, 201, 254, 255, 256, 300])
        return "".join(draw.choice(characters[:draw.randint(1, 7)], length))

    pairs = [(made(), made()) for _ in range(1500)] + [("", "")]
    for autojunk in (True, False):
        want = [difflib.SequenceMatcher(None, a, b, autojunk=autojunk).ratio() for a, b in pairs]
        assert gestalt_ratios(pairs, autojunk).tolist() == want
    assert len(gestalt_ratios([])) == 0


def test_udfs_match_direct_computation(spark):
    rows = [("tide", "diet"), ("diet", "tide"), (None, None), ("héllo wörld", "hello world"), ("", "x"),
            ("same text", "same text"), ("a\nb\tc", "a b c")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r.r for r in df.select(pair_ratio(F.col("a"), F.col("b")).alias("r")).collect()]
    assert got == [gestalt_ratio(a, b) for a, b in rows]
    arr = spark.createDataFrame([("tide", ["diet", None, "tide"]), ("x", []), ("y", None)],
                                "a string, h array<string>")
    got = [r.r for r in arr.select(history_ratios(F.col("a"), F.col("h")).alias("r")).collect()]
    assert got == [[0.25, 0.0, 1.0], [], None]


def test_ratios_to_earlier_texts_of_the_group(spark, monkeypatch):
    # Made-up texts: several batches and parts of batches per group, repeated, empty and missing ones.
    monkeypatch.setattr(similarity, "_HELD_PAIRS", 7)
    texts = ["tide", None, "diet", "", "tide", "edit it", "x" * 300, "a tide", None, "tied"]
    rows = [(g, n, t, (g + n) % 3 > 0) for g in range(5) for n, t in enumerate(texts[g:] + texts[:g])]
    df = spark.createDataFrame(rows, "g int, n long, body string, asked boolean").repartition(3, "g")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        got = {(r.g, r.n): r for r in with_ratios_to_earlier(df, ["g"], "n", wanted="asked").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert len(got) == len(rows)
    for g, n, text, asked in rows:
        earlier = [t for h, m, t, _ in rows if h == g and m < n and t is not None]
        assert got[g, n].body == text
        assert got[g, n].ratios == ([gestalt_ratio(text, t) for t in earlier] if asked else [])


def test_many_seeds_are_compared_in_parts(monkeypatch):
    monkeypatch.setattr(similarity, "_SEEDS_AT_ONCE", 500)
    monkeypatch.setattr(similarity, "_SLOTS", 3)
    pairs = [("ab" * i + "c" * j, "ba" * j + "abc" * i) for i in range(1, 9) for j in range(1, 9)]
    assert gestalt_ratios(pairs).tolist() == [difflib.SequenceMatcher(None, a, b).ratio() for a, b in pairs]


def test_self_similarity_pairs_match_difflib(spark, sf0001):
    pairs = authors.self_similarity_pairs(spark, sf0001)
    hist = authors._with_history(spark, sf0001)
    bodies = {(r.author, r.link_id, r.created_utc): r.body for r in
              hist.select("author", "link_id", "created_utc", "body").collect()}
    got = pairs.collect()
    assert len(got) == pairs.count() > 0
    for r in got:
        a = bodies[(r.author, r.link_id, r.created_utc)]
        b = bodies[(r.author, r.prev_link_id, r.prev_created_utc)]
        assert r.ratio == difflib.SequenceMatcher(None, a, b).ratio()

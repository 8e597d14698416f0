"""Lexicon polarity: the library against a plain-Python reading of the same rules."""

import os

import regex
from pyspark.sql import functions as F

from tests.conftest import data_root
from threadlens.functions.sentiment import Lexicon, polarities, polarity
from threadlens.plans import text

WS = regex.compile(r"\p{White_Space}+")


def python_polarity(body, lex: Lexicon) -> float:
    if not body:
        return 0.0
    tokens = [t for t in WS.split(body.lower()) if t]
    values = []
    for i, t in enumerate(tokens):
        # Every form of the token whose removed end consists of marks only, longest first.
        forms = [t[:n] for n in range(len(t), 0, -1) if regex.fullmatch(r"(?:'s|[.,!?)])*", t[n:])]
        known = [f for f in forms if f in lex.polarity]
        if not known:
            continue
        v = lex.polarity[known[0]]
        prev = tokens[i - 1] if i >= 1 else None
        prev2 = tokens[i - 2] if i >= 2 else None
        if prev in lex.intensity:
            m = lex.intensity[prev]
            v = v * -0.5 / m if prev2 in lex.negations else v * m
        elif prev in lex.negations:
            v = v * -0.5
        if t.endswith("!"):
            v *= 1.25
        values.append(max(-1.0, min(1.0, v)))
    return sum(values) / len(values) if values else 0.0


def made_up_lexicon(spark):
    # A tiny made-up lexicon for the rule examples.
    rows = [("good", 0.5, None, "plain"), ("bad", -0.5, None, "plain"), ("great", 0.8, None, "plain"),
            ("very", None, 1.5, "intensifier"), ("not", None, None, "negation"), (":)", 0.5, None, "plain")]
    return spark.createDataFrame(rows, "word string, polarity double, intensity double, kind string")


def test_rule_examples(spark):
    lex = Lexicon.from_table(made_up_lexicon(spark))
    cases = {"good": 0.5, "not good": -0.25, "very bad": -0.75, "Good!": 0.625, "not very good": -1 / 6,
             "great great!": (0.8 + 1.0) / 2, "nothing here": 0.0, "": 0.0, None: 0.0, "good. bad's": 0.0,
             "very great!": 1.0, ":)": 0.5, ":).": 0.5, "very, good": 0.5, "not. good": 0.5, "great's!": 1.0,
             "good bad": 0.0}
    df = spark.createDataFrame([(k,) for k in cases], "body string")
    got = {r.body: r.p for r in df.select("body", polarity(F.col("body"), lex).alias("p")).collect()}
    for body, want in cases.items():
        assert abs(got[body] - want) < 1e-12, body
        assert abs(python_polarity(body, lex) - want) < 1e-12, body


def test_thread_comments_match_python(spark, sf001):
    from threadlens.sources.tables import Tables
    lex = Lexicon.from_table(Tables(spark, sf001).sentiment_lexicon)
    scored = text.comment_sentiment_scores(spark, sf001)
    bodies = {r.comment_id: r.body for r in Tables(spark, sf001).thread_comments.select("comment_id", "body").collect()}
    got = scored.collect()
    assert len(got) == len(bodies)
    for r in got:
        assert -1.0 <= r.sentiment_polarity <= 1.0
        assert abs(r.sentiment_polarity - python_polarity(bodies[r.comment_id], lex)) < 1e-9


def test_thread_sentiment_keeps_depth(spark):
    base = os.path.join(data_root(), "sf0.001")
    out = text.thread_comment_sentiment(spark, base)
    assert out.columns == ["req_name", "post_date", "post_id", "comment_id", "depth", "depth_rank", "comment",
                           "sentiment_polarity"]
    assert out.count() == text.study_comments(spark, base).count()


def test_large_lexicon_and_arrays(spark):
    # A made-up lexicon of 25,000 words and the rule examples' words.
    filler = spark.range(25_000).selectExpr("concat('w', id) AS word", "0.1D AS polarity", "CAST(NULL AS double) AS intensity",
                                            "'plain' AS kind")
    lex = Lexicon.from_table(made_up_lexicon(spark).unionByName(filler))
    df = spark.createDataFrame([(1, ["not good", None]), (2, ["very bad! w24999", ""]), (3, None), (4, [])],
                               "id long, bodies array<string>")
    got = {r.id: r.p for r in df.select("id", polarities("bodies", lex).alias("p")).collect()}
    assert got[1] == [-0.25, 0.0] and got[3] is None and got[4] == []
    assert abs(got[2][0] - (-0.9375 + 0.1) / 2) < 1e-12 and got[2][1] == 0.0

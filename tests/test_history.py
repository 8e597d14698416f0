"""History features against a plain-Python computation of the same definitions."""

import difflib
import json
import math

from pyspark.sql import functions as F

from tests.test_sentiment import python_polarity
from threadlens.functions.sentiment import Lexicon
from threadlens.operators.history import live_features, similarity_pairs
from threadlens.plans import authors
from threadlens.sources.tables import Tables

DAY30 = 30 * 86400.0


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    try:
        return float(str(v).strip())
    except ValueError:
        return None


def _flag(v):
    if v is None:
        return None
    t = (str(v).lower() if not isinstance(v, bool) else str(v).lower()).strip()
    return True if t in ("t", "true", "1", "1.0") else False if t in ("f", "false", "0", "0.0") else None


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else 0.0


def expected(cur_body, cur_sec, hist, lex, sim_body, sim_hist_bodies):
    n = len(hist)
    if n == 0:
        return dict.fromkeys(["n", "last30", "resp", "neg", "avg_score", "min_score", "contro", "ups",
                              "avg_diff", "max_diff", "avg_pol", "min_pol"], 0.0)
    ratios = [difflib.SequenceMatcher(None, sim_body, b).ratio() for b in sim_hist_bodies]
    pols = [python_polarity(h["body"], lex) for h in hist] + [python_polarity(cur_body, lex)]
    scores = [h["score"] for h in hist if h["score"] is not None]
    return {"n": n,
            "last30": sum(1 for h in hist if h["sec"] is not None and cur_sec is not None
                          and h["sec"] > cur_sec - DAY30),
            "resp": _mean([h["num_comments"] for h in hist]),
            "neg": 100.0 * sum(1 for h in hist if h["score"] is not None and h["score"] < 0) / n,
            "avg_score": _mean(scores), "min_score": min(scores) if scores else 0.0,
            "contro": _mean([h["controversiality"] for h in hist]), "ups": _mean([h["ups"] for h in hist]),
            "avg_diff": sum(ratios) / n, "max_diff": max(ratios),
            "avg_pol": sum(pols) / len(pols), "min_pol": min(pols)}


FEATURE_MAP = {"n": "recent_num_comments", "last30": "recent_num_last_30_days", "resp": "recent_avg_responses",
               "neg": "recent_percent_neg_score", "avg_score": "recent_avg_score", "min_score": "recent_min_score",
               "contro": "recent_avg_controversiality", "ups": "recent_avg_ups", "avg_diff": "recent_avg_diff_ratio",
               "max_diff": "recent_max_diff_ratio", "avg_pol": "recent_avg_sentiment_polarity",
               "min_pol": "recent_min_sentiment_polarity"}


def _close(a, b):
    return abs(float(a) - float(b)) < 1e-9


def test_live_features_match_python(spark, sf0001):
    lex = Lexicon.from_table(Tables(spark, sf0001).sentiment_lexicon)
    rows = [r.asDict() for r in authors.recent(spark, sf0001).withColumn(
        "sec", F.unix_micros("created_utc") / 1e6).collect()]
    got = {(r.author, r.link_id, r.created_utc): r for r in authors.live_history_features(spark, sf0001).collect()}
    assert len(got) == len(rows)
    by_author: dict = {}
    for r in rows:
        by_author.setdefault(r["author"], []).append(r)
    for comments in by_author.values():
        comments.sort(key=lambda r: (r["body"], r["link_id"] is None, r["link_id"] or "",
                                     r["created_utc"] is None, r["sec"] or 0))
        for i, c in enumerate(comments):
            hist = comments[:i]
            want = expected(c["body"], c["sec"], hist, lex, c["body"], [h["body"] for h in hist])
            g = got[(c["author"], c["link_id"], c["created_utc"])]
            assert g.target == "normal"
            for k, col in FEATURE_MAP.items():
                assert _close(g[col], want[k]), (col, g[col], want[k])


def _typed_body(b):
    return (b or "").replace("\\", "")[:200]


def test_history_orders(spark):
    import datetime as dt
    from threadlens.operators.history import attach_history
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    # Made-up comments of one author whose body order differs from their time order.
    rows = spark.createDataFrame([("a", "t3_1", t[0], "zz", 1.0), ("a", "t3_2", t[1], "aa", 2.0),
                                  ("a", "t3_3", t[2], "mm", 3.0)],
                                 "author string, link_id string, created_utc timestamp, body string, score double")
    for order, first in (("body", "t3_2"), ("time", "t3_1"), ("newest_first", "t3_3")):
        got = {r.link_id: r.history_size for r in attach_history(rows, order).collect()}
        assert got[first] == 0 and sorted(got.values()) == [0, 1, 2]


def test_texts_are_compared_in_many_tasks(spark, odd):
    pairs = similarity_pairs(authors.recent(spark, odd))
    assert pairs.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    assert pairs.count() == authors.history_pairs(spark, odd).count() > 0


def test_features_deal_comments_once(spark):
    rows = spark.createDataFrame([], "author string, link_id string, created_utc timestamp, body string, score double, "
                                     "num_comments double, controversiality double, ups double")
    plan = live_features(rows, Lexicon({}, {}, set()))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1

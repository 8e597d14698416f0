"""Word-cloud weights on made-up comments: words, phrases, plurals, numbers and empty texts."""

import datetime as dt
import math
import re
from collections import Counter

import numpy as np

from threadlens.operators.text import cloud_weights


def _cloud(texts, stop, threshold=30.0):
    """Words and phrases of one period with their counts, in plain Python."""
    words, pairs = Counter(), Counter()
    for text in texts:
        own = [re.sub("'s$", "", w) for w in re.findall(r"\w[\w']*", text.lower())]
        own = [w for w in own if w and not w.isdigit()]
        words.update(w for w in own if w not in stop)
        pairs.update((a, b) for a, b in zip(own, own[1:]) if a not in stop and b not in stop)
    form = {w: w[:-1] if w.endswith("s") and not w.endswith("ss") and w[:-1] in words else w for w in words}
    counts, phrases = Counter(), Counter()
    for w, n in words.items():
        counts[form[w]] += n
    for (a, b), n in pairs.items():
        phrases[form[a], form[b]] += n
    total, out = sum(counts.values()), Counter(counts)

    def part(k, n, x):
        return math.log(max(x, 1e-10)) * k + math.log(max(1 - x, 1e-10)) * (n - k)

    for (a, b), n in phrases.items():
        ca, cb = counts[a], counts[b]
        p, p1, p2 = cb / total, n / ca, (cb - n) / (total - ca)
        if -2 * (part(n, ca, p) + part(cb - n, total - ca, p) - part(n, ca, p1) - part(cb - n, total - ca, p2)) > threshold:
            out[f"{a} {b}"] = n
            out[a] -= n
            out[b] -= n
    return {term: n for term, n in out.items() if n > 0}


def test_cloud_weights_match_plain_python(spark):
    draw = np.random.RandomState(3)
    # Made-up comments: the phrase "solar panel" in singular and plural forms among drawn words.
    vocabulary = ["solar", "panel", "panels", "roof", "roofs", "glass", "the", "of", "42", "tom's", "tax", "taxs"]
    texts = [" ".join(draw.choice(vocabulary, draw.randint(0, 9))) for _ in range(300)]
    texts += ["solar panels"] * 40 + ["a solar panel"] * 35
    d = dt.date(2024, 4, 1)
    inp = spark.createDataFrame([("P", d, d, t) for t in texts], "req_name string, start_date date, end_date date, comment string")
    stop = spark.createDataFrame([("the", "english"), ("of", "english"), ("a", "english")], "term string, list_name string")
    got = {r.term: r.n for r in cloud_weights(inp, stop).collect()}
    assert got == _cloud(texts, {"the", "of", "a"})
    assert got["solar panel"] >= 75 and "solar panels" not in got


def test_cloud_weights_on_made_up_comments(spark):
    d = dt.date(2024, 4, 1)
    # Made-up comments: one phrase repeated often, a plural beside its singular, numbers and blanks.
    texts = ["ice cream is great"] * 40 + ["the dogs and the dog", "dogs", "123 456", "", None, "!!!", "Tom's dog"]
    rows = [("P", d, d, t) for t in texts]
    inp = spark.createDataFrame(rows, "req_name string, start_date date, end_date date, comment string")
    stop = spark.createDataFrame([("the", "english"), ("and", "english"), ("is", "english")],
                                 "term string, list_name string")
    out = {r.term: r for r in cloud_weights(inp, stop).collect()}
    assert None not in out and "" not in out
    assert "123" not in out and "the" not in out
    assert out["ice cream"].kind == "phrase" and out["ice cream"].n == 40
    assert "dogs" not in out and out["dog"].n == 4
    assert "tom" in out and "tom's" not in out
    assert max(r.weight for r in out.values()) == 1.0
    assert sorted(r.term_rank for r in out.values()) == list(range(1, len(out) + 1))


def test_cloud_of_a_single_word(spark):
    d = dt.date(2024, 4, 1)
    inp = spark.createDataFrame([("P", d, d, "spam spam spam")], "req_name string, start_date date, end_date date, comment string")
    stop = spark.createDataFrame([("the", "english")], "term string, list_name string")
    assert [(r.term, r.n, r.weight, r.term_rank) for r in cloud_weights(inp, stop).collect()] == [("spam", 3, 1.0, 1)]

"""Collocations of small made-up texts against a count of every phrase."""

import re
from collections import Counter

import numpy as np

from threadlens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int, bucket int"  # with names used inside


def _made_up():
    draw = np.random.RandomState(11)
    words = [f"w{i}" for i in range(12)]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! "]
    texts = []
    for i in range(60):
        picked = draw.choice(words, 90, p=np.arange(12, 0, -1) / 78)
        texts.append("".join(w + draw.choice(marks) for w in picked) + ["New York City", "new  york city", "é ü É"][i % 3] + " x" * (i % 4))
    return [(i, t, [None, "aa", "und", "bb"][i % 4]) for i, t in enumerate([*texts, texts[1], None, "", " .\n", "one"])]


def _expected(rows, least, top):
    counts, total = Counter(), Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for run in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", run)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for (lang, p), a in counts.items():
        if len(p) < 2 or a < least:
            continue
        score, _, l, r = min((1000 * a * total[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]])
                             for k in range(1, len(p)))
        longer = (q for (x, q), n in counts.items() if x == lang and len(p) < len(q) and n >= max(a, least))
        if not any(q[i:i + len(p)] == p for q in longer for i in range(len(q))):
            out.append((lang, " ".join(p), a, l, r, total[lang], score))
    out.sort(key=lambda x: (x[0], -x[-1], -x[2], x[1].encode()))
    ranks = Counter()
    ranked = []
    for lang, *rest in out:
        ranks[lang] += 1
        if ranks[lang] <= top:
            ranked.append((lang, ranks[lang], *rest))
    return ranked


def test_collocations_match_full_counts(spark):
    rows = _made_up()
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in [*rows, (None, "w1 w2", "aa"), (None, None, None)]], SCHEMA)
    for least, top in ((5, 1000), (3, 7)):
        got = [tuple(r) for r in collocations.mine_collocations(table, least, top=top).orderBy("lang", "rank").collect()]
        assert got == _expected([*rows, (None, "w1 w2", "aa")], least, top) and got


def test_no_documents_give_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_fingerprints_are_told_apart():
    data = np.frombuffer(b"ab ab cd ab", np.uint8)
    begin, end = np.array([0, 3, 6, 9]), np.array([2, 5, 8, 11])
    assert sorted(collocations._phrases(np.zeros(4, np.uint64), begin, end, data)) == [(0, 3), (2, 1)]

"""Influence of commenters against a direct solution of its equations."""

import numpy as np

from threadlens.operators.influence import answer_links, influence
from threadlens.sources.tables import Tables


def _expected(comments):
    """Answers received and influence of every author, from a dense matrix."""
    author = {(c.post_id, c.comment_id): c.author for c in comments}
    links = [(c.author, author.get((c.post_id, c.parent_id))) for c in comments if c.parent_id is not None]
    unnamed = (None, "", "[deleted]")
    links = [(a, b) for a, b in links if a not in unnamed and b not in unnamed and a != b]
    names = sorted({x for link in links for x in link})
    place, n = {x: i for i, x in enumerate(names)}, len(names)
    counts = np.zeros((n, n))
    for a, b in links:
        counts[place[b], place[a]] += 1
    sent = counts.sum(axis=0)
    passed = np.where(sent > 0, counts / np.maximum(sent, 1), 1 / n)
    values = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return {x: (int(counts[i].sum()), values[i]) for x, i in place.items()}


def _compare(df):
    got = {r.author: (r.answers_received, r.influence) for r in influence(answer_links(df)).collect()}
    want = _expected(df.collect())
    assert got.keys() == want.keys() and abs(sum(v for _, v in got.values()) - 1) < 1e-9
    for name, (answers, value) in want.items():
        assert got[name][0] == answers and abs(got[name][1] - value) <= 0.001 * value


def test_influence_of_stored_commenters(spark, odd):
    _compare(Tables(spark, odd).thread_comments.select("post_id", "comment_id", "parent_id", "author"))


def test_influence_circles_slowly(spark):
    # Made-up threads in which two people only answer each other, one is answered by many, and some have no name.
    rows = [(1, 1, None, "a"), (1, 2, 1, "b"), (1, 3, 2, "a"), (1, 4, 3, "b"), (1, 5, 1, "a"), (1, 6, 1, None), (1, 7, 6, "c"),
            (1, 8, 1, "[deleted]"), (2, 9, 1, "d"), (2, 10, None, "star"), *[(2, 20 + i, 10, f"fan{i}") for i in range(9)]]
    _compare(spark.createDataFrame(rows, "post_id long, comment_id long, parent_id long, author string"))


def test_no_links_no_rows(spark):
    none = spark.createDataFrame([(1, 1, None, "a")], "post_id long, comment_id long, parent_id long, author string")
    assert influence(answer_links(none)).count() == 0


def test_few_rounds_are_enough(spark, odd, monkeypatch):
    links = answer_links(Tables(spark, odd).thread_comments)
    kept, checkpoint = [], type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda df, *args: kept.append(df) or checkpoint(df, *args))
    assert influence(links).count() > 0
    assert 3 < len(kept) < 30  # one per round and three before them

"""Groups of copied comments against a comparison of every pair."""

import numpy as np

from threadlens.functions.sentiment import _WHITESPACE
from threadlens.plans import authors


def _expected(rows, min_shared=80):
    """Group of every row (by its index) that several authors share, from all pairs."""
    sets = [frozenset(w for w in _WHITESPACE.split(body.lower()) if w) for *_, body in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    kept = [i for i, s in enumerate(sets) if len(s) >= 5]
    for i in kept:
        for j in kept:
            if j < i and 100 * len(sets[i] & sets[j]) >= min_shared * len(sets[i] | sets[j]):
                group[max(root(i), root(j))] = min(root(i), root(j))
    members = {}
    for i in kept:
        members.setdefault(root(i), set()).add(i)
    return {frozenset(m) for m in members.values() if len({rows[i][0] for i in m}) > 1}


def _found(df, rows):
    index = {tuple(r[:2]): i for i, r in enumerate(rows)}
    groups = {}
    for r in df.collect():
        groups.setdefault((r.group_id, r.group_authors), set()).add(index[r.author, r.link_id])
    assert all(n == len({rows[i][0] for i in members}) for (_, n), members in groups.items())
    return {frozenset(m) for m in groups.values()}


def test_stored_comments_match_all_pairs(spark, odd):
    stored = authors.comment_dedup(spark, odd).select("author", "link_id", "created_utc", "body").collect()
    rows = [(r.author, (r.link_id, r.created_utc), r.body) for r in stored]
    found = authors.copied_comment_groups(spark, odd).collect()
    index = {(r[0], r[1]): i for i, r in enumerate(rows)}
    groups = {}
    for r in found:
        groups.setdefault(r.group_id, set()).add(index[r.author, (r.link_id, r.created_utc)])
    assert {frozenset(g) for g in groups.values()} == _expected(rows)

"""Reply trees: depth and level rank against a breadth-first walk, on a made-up forest."""

from threadlens.operators import threads
from threadlens.operators.threads import reply_depths, reply_paths, reply_tree_depths
from threadlens.plans import authors, study, text


def walk(comments):
    """Depth and level rank by walking each post's tree level by level in plain Python."""
    by_parent = {}
    ids = {(c[1], c[0]) for c in comments}
    for cid, post, parent, score in comments:
        by_parent.setdefault((post, parent), []).append((cid, score))
    out = {}
    for post in {c[1] for c in comments}:
        tops = sorted(by_parent.get((post, None), []), key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
        level = [((i,), cid) for i, (cid, _) in enumerate(tops)]
        depth = 1
        while level:
            level.sort()
            nxt = []
            for rank, (path, cid) in enumerate(level, start=1):
                out[cid] = (depth, rank)
                kids = sorted(by_parent.get((post, cid), []), key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
                nxt.extend((path + (i,), k) for i, (k, _) in enumerate(kids))
            level = [(p, c) for p, c in nxt]
            depth += 1
    orphans = {cid for cid, post, parent, _ in comments if cid not in out}
    assert all(parent is not None for cid, post, parent, _ in comments if cid in orphans)
    assert ids
    return out, orphans


def test_depths_match_walk(spark):
    # A made-up forest: two posts, ties on score, null scores, a missing parent (orphan chain) and a cycle.
    comments = [
        (1, 100, None, 5), (2, 100, None, 5), (3, 100, None, None), (4, 100, 1, 1), (5, 100, 1, 3),
        (6, 100, 2, 0), (7, 100, 4, 2), (8, 100, 6, 1), (9, 100, 99, 4), (10, 100, 9, 1),
        (11, 200, None, -1), (12, 200, 11, 7), (13, 200, 12, 7), (14, 200, 13, 7), (15, 200, 14, 1),
        (16, 200, 17, 1), (17, 200, 16, 1), (18, 200, 1, 2),
    ]
    df = spark.createDataFrame(comments, "comment_id long, post_id long, parent_id long, score long")
    got = {r.comment_id: r for r in reply_tree_depths(df).collect()}
    want, orphans = walk(comments)
    assert len(got) == len(comments)
    for cid, r in got.items():
        if cid in orphans:
            assert r.orphaned and r.depth is None and r.depth_rank is None
        else:
            assert not r.orphaned and (r.depth, r.depth_rank) == want[cid]
    assert orphans == {9, 10, 16, 17, 18}
    depths = {r.comment_id: (r.depth, r.orphaned) for r in reply_depths(df).collect()}
    assert depths == {cid: (r.depth, r.orphaned) for cid, r in got.items()}


def test_reply_cycle_keeps_paths_short(spark):
    # Made-up comments: two that answer each other, beside an ordinary chain.
    rows = [(1, 1, 2, 0), (2, 1, 1, 0), *[(10 + i, 1, 9 + i if i else None, 0) for i in range(20)]]
    made = spark.createDataFrame(rows, "comment_id long, post_id long, parent_id long, score long")
    got = {r.comment_id: r for r in reply_paths(made).collect()}
    assert got[1].orphaned and got[2].orphaned and len(got[29].path) == 20


def test_jobs_without_ranks_do_not_rank(spark, sf0001, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("comments are ranked")

    monkeypatch.setattr(threads, "with_group_position", refuse)
    for job in (study.distinct_commenters, authors.author_scrape_backlog, text.period_comment_volume, text.period_top_terms):
        assert job(spark, sf0001).columns

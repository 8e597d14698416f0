"""Exact sizes and layouts: draws, splits, slices, shards and approximate quartiles."""

import math

from pyspark.sql import functions as F

from threadlens.operators import sampling as S
from threadlens.plans import authors, labels


def _keys(df):
    return sorted(tuple(r) for r in df.collect())


def test_rebalance_sizes(spark, sf001):
    t = labels.targets(spark, sf001)
    trolls = t.where("target = 'troll'").count()
    bots = t.where("target = 'bot'").count()
    out = labels.class_rebalance_sample(spark, sf001)
    counts = {r.target: r["count"] for r in out.groupBy("target").count().collect()}
    assert counts.get("troll", 0) == trolls
    assert counts.get("bot", 0) == min(2 * trolls, bots)
    assert "normal" not in counts
    # Every drawn row exists in the input, and the draw is the same on a second run.
    assert out.exceptAll(t.select(*labels.TARGET_COLUMNS)).count() == 0
    assert _keys(out) == _keys(labels.class_rebalance_sample(spark, sf001))


def test_split_sizes_do_not_depend_on_partitioning(spark, sf001):
    rows = labels.relabelled(spark, sf001)
    n = rows.count()
    a = S.split_by_row(rows.repartition(3), 0.3, 16, rows.columns)
    b = S.split_by_row(rows.repartition(11, "author"), 0.3, 16, rows.columns)
    assert a.where("split = 'test'").count() == math.ceil(0.3 * n)
    assert a.count() == n
    cols = ["author", "link_id", "created_utc", "split"]
    assert _keys(a.select(*cols)) == _keys(b.select(*cols))


def test_split_by_author_keeps_authors_together(spark, sf001):
    out = labels.train_test_split(spark, sf001, by_author=True)
    assert out.groupBy("author").agg(F.count_distinct("split").alias("k")).where("k > 1").count() == 0


def test_even_slices_are_contiguous_and_even(spark, sf0001):
    out = authors.even_slices(spark, sf0001).collect()
    n = len(out)
    sizes = {}
    for r in out:
        sizes[r.slice] = sizes.get(r.slice, 0) + 1
    assert sorted(sizes) == list(range(8))
    assert sum(sizes.values()) == n
    assert all(sizes[k] == (k + 1) * n // 8 - k * n // 8 for k in range(8))
    ordered = sorted(out, key=lambda r: (r.author, r.link_id, r.created_utc))
    assert [r.slice for r in ordered] == sorted(r.slice for r in ordered)


def test_shards_hold_whole_authors(spark, sf0001):
    out = authors.author_shard_assignment(spark, sf0001)
    a = out.select("author").distinct().count()
    shards = math.ceil(a / 10000)
    assert out.where((F.col("shard") < 0) | (F.col("shard") >= shards)).count() == 0
    assert out.groupBy("author").agg(F.count_distinct("shard").alias("k")).where("k > 1").count() == 0
    assert out.count() == authors.typed_author_comments(spark, sf0001).count()


def test_approximate_quartiles_are_close(spark, sf001):
    exact = {(r.target, r.feature): r for r in labels.class_feature_summary(spark, sf001).collect()}
    approx = labels.class_feature_summary_approx(spark, sf001).collect()
    values = labels.targets(spark, sf001)
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.target, r.feature)]
        assert (r.n, r.min, r.max) == (e.n, e.min, e.max)
        vals = sorted(x[0] for x in values.where(F.col("target") == r.target).select(
            F.col(r.feature).cast("double")).collect() if x[0] is not None)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target_rank = q * (len(vals) - 1)
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - target_rank) for i in ranks) <= 0.01 * len(vals) + 1


def test_sort_and_class_helpers(spark):
    from threadlens.operators.authors import sort_comments
    from threadlens.operators.labels import drop_incomplete, filter_class
    from threadlens.operators.posts import sort_posts
    posts = spark.createDataFrame([(1, 5, 2), (2, None, 9), (3, 5, 7)], "post_id long, score long, num_comments long")
    assert [r.post_id for r in sort_posts(posts, ["score", "num_comments"]).collect()] == [3, 1, 2]
    comments = spark.createDataFrame([("b", "x", "t1", 1), ("a", None, "t1", 2), ("a", "y", "t2", 3)],
                                     "author string, body string, link_id string, created_utc long")
    assert [r.created_utc for r in sort_comments(comments).collect()] == [3, 2, 1]
    flags = spark.createDataFrame([(True, False, 1.0), (False, False, None), (False, True, 2.0), (True, True, 3.0)],
                                  "is_bot boolean, is_troll boolean, m double")
    assert filter_class(flags, "normal").count() == 1 and filter_class(flags, "bot").count() == 2
    assert drop_incomplete(flags, ["m"]).count() == 3

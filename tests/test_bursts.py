"""Posting bursts end after the longest pause, and not before."""

import datetime

from pyspark.sql import functions as F

from threadlens.operators.authors import posting_bursts


def test_a_pause_of_exactly_the_limit_belongs_to_the_burst(spark):
    start = datetime.datetime(2024, 5, 1, 12)
    seconds = {"a": [0, 1800, 3600, 5401, 5401], "b": [0, 1801], "B": [0, 0], "c": [7]}  # made-up comment times
    rows = [(who, f"t3_{i % 2}", start + datetime.timedelta(seconds=s)) for who, at in seconds.items() for i, s in enumerate(at)]
    df = spark.createDataFrame([*rows[::-1], ("a", "t3_9", None)], "author string, link_id string, created_utc timestamp")
    found = {(r.author, (r.burst_start - start).seconds, (r.burst_end - start).seconds, r.comments, r.posts) for r in posting_bursts(df).collect()}
    assert found == {("a", 0, 3600, 3, 2), ("a", 5401, 5401, 2, 2), ("B", 0, 0, 2, 2)}


def test_a_busy_author_is_put_in_order_by_stretches_of_time(spark):
    start = datetime.datetime(2024, 5, 1)
    rows = spark.range(20_000).select(F.lit("a").alias("author"), (F.col("id") % 7).cast("string").alias("link_id"),
                                      F.timestamp_seconds(F.col("id") * 10 + int(start.replace(tzinfo=datetime.UTC).timestamp())).alias("created_utc"))
    found = posting_bursts(rows)
    assert [(r.burst_end - r.burst_start, r.comments, r.posts) for r in found.collect()] == [(datetime.timedelta(seconds=199_990), 20_000, 7)]
    # Session windows merge a burst comment by comment, in time that grows with the square of its length.
    assert "session_window" not in found._jdf.queryExecution().toString()


def test_missing_names_and_posts(spark):
    start = datetime.datetime(2024, 5, 1, 12, 25)
    # Made-up comments at the edges of half hours.
    rows = [("a", None, 0), ("a", "t3_1", 9), ("a", "t3_1", 9), ("a", "t3_2", 38), ("a", "t3_3", 69), ("b", None, 0), ("b", None, 4),
            (None, "t3_1", 0), (None, "t3_1", 1), ("", "t3_1", 0), ("", "t3_1", 30), ("c", "t3_1", 0), ("c", "t3_1", 31)]
    df = spark.createDataFrame([(who, link, start + datetime.timedelta(minutes=m)) for who, link, m in rows],
                               "author string, link_id string, created_utc timestamp")
    found = posting_bursts(df)
    assert {(r.author, (r.burst_end - r.burst_start).seconds // 60, r.comments, r.posts) for r in found.collect()} == {
        ("a", 38, 4, 2), ("b", 4, 2, 0), ("", 30, 2, 1)}
    # The posts' names join the bursts once; bursts and their posts are not put together by another join.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1

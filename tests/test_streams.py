"""Streams: the final sink equals the batch result whatever the batches, restarts and redeliveries."""

import datetime
import json
import os
import re
import tempfile

import pytest
from pyspark.sql import Window, functions as F

from tests import oracle

from threadlens.functions.sentiment import Lexicon
from threadlens.operators import authors as A
from threadlens.operators.history import live_features
from threadlens.plans import authors, streams, text
from threadlens.sources.tables import Tables, read_table
from threadlens.streaming.features import NewestComments, current_features
from threadlens.streaming.ingest import stored_comments
from threadlens.streaming.mood import daily_mood
from threadlens.streaming.requests import stored_verdicts


def _feed(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` separate Parquet files into ``folder``, in ``order_col`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    names = []
    for p in range(1, parts + 1):
        target = os.path.join(folder, f"part-{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(target)
        names.append(target)
    return names


def _stage(src_dirs, feed):
    """Move staged part folders' files into the stream's input folder (a file arriving)."""
    for d in src_dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.replace(os.path.join(d, f), os.path.join(feed, f"{os.path.basename(d)}-{f}"))


def _in_folders(spark, base, tmp_path, *names):
    """A copy of the tables ``names`` in which each is a folder of several Parquet files."""
    for name in names:
        read_table(spark, base, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_ingest_reads_tables_of_several_files(spark, odd, tmp_path):
    split = _in_folders(spark, odd, tmp_path, "author_comments")
    want = oracle.spark_rows(authors.comment_dedup(spark, odd).select("author", "link_id", "created_utc"))
    for base in (odd, split):
        assert oracle.spark_rows(streams.author_comment_ingest(spark, base).select("author", "link_id", "created_utc")) == want


def test_author_features_read_tables_of_several_files(spark, odd, tmp_path):
    split = _in_folders(spark, odd, tmp_path, "author_comments", "sentiment_lexicon")
    want = oracle.spark_rows(authors.live_history_features(spark, odd))
    assert oracle.spark_rows(streams.author_feature_stream(spark, split)) == want


def test_daily_mood_reads_tables_of_several_files(spark, odd, tmp_path):
    split = _in_folders(spark, odd, tmp_path, "thread_comments", "archive_posts", "sentiment_lexicon")
    days = [{(r.community, r.comment_date): (r.comments, r.negative_comments) for r in found.collect()}
            for found in (streams.community_sentiment_stream(spark, base) for base in (odd, split))]
    assert days[0] == days[1] and days[0]


@pytest.mark.parametrize("newest_first", [False, True])
def test_ingest_in_runs_equals_dedup(spark, odd, newest_first):
    raw = read_table(spark, odd, "author_comments")
    work = tempfile.mkdtemp(prefix="ingest-test-")
    order = F.col("scraped_utc").desc_nulls_last() if newest_first else "scraped_utc"
    staged = _feed(spark, raw, os.path.join(work, "staged"), 3, order)
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    _stage(staged[:1], feed)
    streams.ingest_comment_files(spark, feed, None, table, ck, raw.schema)
    _stage(staged[1:], feed)
    streams.ingest_comment_files(spark, feed, None, table, ck, raw.schema, max_files_per_trigger=1)
    first = spark.read.parquet(table).count()
    # A second run over the same files with a fresh checkpoint adds nothing.
    streams.ingest_comment_files(spark, feed, None, table, os.path.join(work, "ck2"), raw.schema)
    assert spark.read.parquet(table).count() == first
    got = stored_comments(spark, table)
    want = authors.comment_dedup(spark, odd)
    key = ["author", "link_id", "created_utc"]
    assert got.count() == got.select(*key).distinct().count() == want.count()
    assert oracle.spark_rows(got.select(*key, "scraped_utc")) == oracle.spark_rows(want.select(*key, "scraped_utc"))


def _in_two_runs(spark, raw, order_col, run):
    """Feed ``raw`` as four files in ``order_col`` order: one, then a restart that finds the others."""
    work = tempfile.mkdtemp(prefix="restart-test-")
    staged = _feed(spark, raw, os.path.join(work, "staged"), 4, order_col)
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    where = dict(table_path=os.path.join(work, "table"), checkpoint=os.path.join(work, "ck"), schema=raw.schema)
    for some in (staged[:1], staged[1:]):
        _stage(some, feed)
        run(feed, **where)
    return where["table_path"]


@pytest.mark.parametrize("late", [False, True])
def test_daily_mood_counts_every_comment_once(spark, odd, late):
    t = Tables(spark, odd)
    raw, lexicon = t.thread_comments, Lexicon.from_table(t.sentiment_lexicon)
    order = F.col("created_utc").desc() if late else F.xxhash64("comment_id")
    table = _in_two_runs(spark, raw, order, lambda feed, **where: streams.community_mood_files(
        spark, feed, None, t.archive_posts, lexicon, max_files_per_trigger=1, **where))
    community = {r.post_id: r.community for r in t.archive_posts.collect()}
    mood = {r.comment_id: r.sentiment_polarity for r in text.comment_sentiment_scores(spark, odd).collect()}
    days = {}
    for r in raw.collect():
        if r.post_id in community:
            days.setdefault((community[r.post_id], r.created_utc // 86400), []).append(mood[r.comment_id])
    got = {(r.community, r.comment_date.toordinal() - 719163): r for r in daily_mood(spark, table).collect()}
    assert set(got) == set(days) and days
    for day, found in days.items():
        assert (got[day].comments, got[day].negative_comments) == (len(found), sum(x < -1e-12 for x in found))
        assert got[day].avg_polarity == pytest.approx(sum(found) / len(found), abs=1e-9)


@pytest.mark.parametrize("newest_first", [False, True])
def test_author_features_equal_full_rebuild(spark, odd, newest_first):
    raw = read_table(spark, odd, "author_comments")
    lexicon = Lexicon.from_table(Tables(spark, odd).sentiment_lexicon)
    order = F.col("scraped_utc").desc_nulls_last() if newest_first else F.xxhash64("link_id", "scraped_utc")
    table = _in_two_runs(spark, raw.union(raw.limit(30)), order, lambda feed, **where: streams.author_feature_files(
        spark, feed, None, lexicon, max_files_per_trigger=2, **where))
    want = authors.live_history_features(spark, odd)
    got = current_features(spark, table).withColumn("target", F.lit("normal")).select(*want.columns)
    assert oracle.spark_rows(got) == oracle.spark_rows(want)


def test_newest_comments_carry_their_fields_as_one_text():
    class Held(list):
        get = list.copy

        def put(self, rows):
            self[:] = rows

    comments = NewestComments(limit=2)
    comments._state = Held()
    early, late, unknown = (json.dumps({"source_file": "f", "score": "NaN", **at}) for at in ({"scraped_us": 5}, {"scraped_us": 7}, {}))
    rows = [("a", "t3_x", 1, late), ("a", "t3_y", 3, unknown), ("a", "t3_z", 2, unknown), ("a", "t3_z", 2, late), ("a", "t3_z", 2, early)]
    assert [tuple(r) for r in comments.handleInputRows(("a",), iter(rows), None)] == [("a", "t3_y", 3, unknown), ("a", "t3_z", 2, early)]
    assert comments._state == [("t3_y", 3, unknown), ("t3_z", 2, early)]
    assert not [*comments.handleInputRows(("a",), iter(rows), None)]  # repeated rows change nothing


def test_author_features_keep_odd_values(spark, odd, tmp_path):
    raw = read_table(spark, odd, "author_comments")
    number = {f.name: float(i) for i, f in enumerate(raw.schema) if f.dataType.typeName() == "double"}
    plain = {"source_file": "f", "link_id": "t3_a", "author": "x", "body": "good", "created_utc": 1.7e9, "scraped_utc": datetime.datetime(2024, 1, 1)}
    # Made-up comments with texts and numbers that are easily lost on the way.
    changes = [{}, {"body": None, "score": None}, {"body": "", "ups": float("nan")}, {"body": 'a "b"\n\t\u2028{}, \U0001f600', "score": -0.1},
               {"author_comment_karma": "NaN", "author_link_karma": "1e300"}, {"link_id": "t3_b", "scraped_utc": None, "num_comments": float("inf")},
               {"created_utc": None, "controversiality": 1e-17}, {"created_utc": None, "link_id": "t3_c", "author_verified": "true"}]
    rows = [{**number, **plain, "created_utc": 1.7e9 + i, **change} for i, change in enumerate(changes)]
    table = spark.createDataFrame([tuple(r.get(c) for c in raw.columns) for r in rows * 2], raw.schema)
    table.write.parquet(str(tmp_path / "feed"))
    lexicon = Lexicon.from_table(Tables(spark, odd).sentiment_lexicon)
    path = streams.author_feature_files(spark, str(tmp_path / "feed"), None, lexicon, str(tmp_path / "table"), str(tmp_path / "ck"), raw.schema)
    want = live_features(A.latest_comments(A.dedup_comments(A.typed_comments(table))), lexicon)
    got = current_features(spark, path)
    columns = [c for c in want.columns if c in got.columns]
    assert {*authors.LIVE_FEATURE_COLUMNS} - {*columns} == {"target"}
    assert got.count() == len(changes)
    assert sorted(map(str, got.select(*columns).collect())) == sorted(map(str, want.select(*columns).collect()))


def test_current_features_move_rows_once(spark, tmp_path):
    rows = [("a", "t3_1", 1, 0), ("a", "t3_2", 2, 0), ("a", "t3_2", 2, 3), ("a", "t3_2", 2, 3), ("a", None, None, 3), ("b", "t3_1", 1, 0), ("b", "t3_1", 1, 0)]
    table = spark.createDataFrame([(*r[:2], r[2] and datetime.datetime(2024, 1, r[2]), r[3]) for r in rows],
                                  "author string, link_id string, created_utc timestamp, revision long")
    table.write.parquet(str(tmp_path / "table"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = current_features(spark, str(tmp_path / "table"))
        assert sorted((r.author, r.link_id or "") for r in found.collect()) == [("a", ""), ("a", "t3_2"), ("b", "t3_1")]
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning(author" in plan
        assert not re.search(r"Exchange hashpartitioning\([^)]*created_utc", plan)
    finally:
        spark.conf.set(limit, before)

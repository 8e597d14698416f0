"""Study jobs over the post archive and reply trees.

Each public function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the result DataFrame. The ``*_SQL`` constants state the same
results as plain SQL over tables registered under their own names; the tests run them
in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadlens.operators.common import broadcast_if_small
from threadlens.operators import posts as P
from threadlens.operators.audience import audience_overlap, daily_audiences
from threadlens.operators.authors import distinct_authors, named_authors
from threadlens.operators.threads import reply_depths, reply_tree_depths as tree_depths
from threadlens.session import checkpoint_dir, work_path
from threadlens.sources.sinks import read_written, write_table
from threadlens.sources.tables import Tables

WINDOW_COMMUNITY = "citydesk"
WINDOW_START = "2024-04-01T00:00:00+00:00"
WINDOW_END = "2024-06-01T00:00:00+00:00"
DAILY_TOP_K = 5


def archive_window_scan(spark: SparkSession, base_dir: str, community: str = WINDOW_COMMUNITY,
                        start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Posts of one community created in a half-open UTC window, one row per post."""
    return P.scan_post_archive(Tables(spark, base_dir).archive_posts, community, start, end)


ARCHIVE_WINDOW_SCAN_SQL = """
SELECT DISTINCT post_id, community, to_timestamp(created_utc) AS created, author, stickied
FROM archive_posts
WHERE community = 'citydesk'
  AND created_utc >= epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00')
  AND created_utc <  epoch(TIMESTAMPTZ '2024-06-01 00:00:00+00')
"""


def archive_post_search(spark: SparkSession, base_dir: str, start=WINDOW_START, end=WINDOW_END,
                        filters: dict | None = None, columns=("created_utc", "title", "full_link")) -> DataFrame:
    """Archive posts that match any equality filters, with any columns; by default citydesk's unpinned posts."""
    if filters is None:
        filters = {"community": WINDOW_COMMUNITY, "stickied": False}
    return P.search_posts(Tables(spark, base_dir).archive_posts, start, end, filters, list(columns))


ARCHIVE_POST_SEARCH_SQL = """
SELECT DISTINCT post_id, created_utc, title, full_link
FROM archive_posts
WHERE community = 'citydesk' AND stickied = false
  AND created_utc >= epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00')
  AND created_utc <  epoch(TIMESTAMPTZ '2024-06-01 00:00:00+00')
"""


def archive_row_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive posts with exact repeated rows removed."""
    return P.distinct_rows(Tables(spark, base_dir).archive_posts)


ARCHIVE_ROW_DEDUP_SQL = "SELECT DISTINCT * FROM archive_posts"


def post_current_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each archive post with its latest looked-up score and comment count."""
    t = Tables(spark, base_dir)
    return P.current_scores(t.archive_posts, t.post_scores)


POST_CURRENT_SCORES_SQL = """
WITH latest AS (
  SELECT post_id, score, num_comments, fetched_utc,
         row_number() OVER (PARTITION BY post_id ORDER BY fetched_utc DESC) AS rn
  FROM post_scores)
SELECT a.post_id, l.score, l.num_comments, l.fetched_utc
FROM (SELECT DISTINCT post_id FROM archive_posts) a
LEFT JOIN latest l ON l.post_id = a.post_id AND l.rn = 1
"""


def daily_top_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest-scoring posts per community and UTC day over the whole archive."""
    t = Tables(spark, base_dir)
    return P.daily_top_posts(t.archive_posts, t.post_scores, DAILY_TOP_K)


_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER))"
_LATEST_SQL = """latest AS (
  SELECT post_id, score, num_comments,
         row_number() OVER (PARTITION BY post_id ORDER BY fetched_utc DESC) AS rn
  FROM post_scores)"""

DAILY_TOP_POSTS_SQL = f"""
WITH posts AS (SELECT DISTINCT post_id, community, created_utc FROM archive_posts),
{_LATEST_SQL},
ranked AS (
  SELECT p.community, {_UTC_DATE} AS post_date, p.post_id, l.score,
         row_number() OVER (PARTITION BY p.community, {_UTC_DATE}
                            ORDER BY l.score DESC NULLS LAST, p.post_id) AS day_rank
  FROM posts p LEFT JOIN latest l ON l.post_id = p.post_id AND l.rn = 1)
SELECT community, post_date, CAST(day_rank AS INTEGER) AS day_rank, post_id, score
FROM ranked WHERE day_rank <= 5
"""

_PULL_BOUNDS_SQL = """bounds AS (
  SELECT req_name, community, top_x, comment_levels,
         (make_date(CAST(split_part(timeframe[1], '/', 3) AS INTEGER),
                    CAST(split_part(timeframe[1], '/', 1) AS INTEGER),
                    CAST(split_part(timeframe[1], '/', 2) AS INTEGER)) - DATE '1970-01-01') * 86400 AS start_s,
         (make_date(CAST(split_part(timeframe[len(timeframe)], '/', 3) AS INTEGER),
                    CAST(split_part(timeframe[len(timeframe)], '/', 1) AS INTEGER),
                    CAST(split_part(timeframe[len(timeframe)], '/', 2) AS INTEGER)) - DATE '1970-01-01') * 86400 AS end_s
  FROM study_pulls)"""

_TIME_OF_DAY = ("lpad(CAST((created_utc % 86400) // 3600 AS VARCHAR), 2, '0') || ':' || "
                "lpad(CAST((created_utc % 3600) // 60 AS VARCHAR), 2, '0') || ':' || "
                "lpad(CAST(created_utc % 60 AS VARCHAR), 2, '0')")

_TAGS_SQL = f"""{_PULL_BOUNDS_SQL},
posts AS (SELECT DISTINCT post_id, community, created_utc, stickied FROM archive_posts),
tags AS (
  SELECT b.req_name, p.post_id, {_UTC_DATE} AS post_date, {_TIME_OF_DAY} AS created_utc_time,
         p.stickied, b.top_x, b.comment_levels
  FROM posts p JOIN bounds b
    ON p.community = b.community AND p.created_utc >= b.start_s AND p.created_utc < b.end_s)"""


def pull_post_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive posts tagged with every study pull whose community and date range they match."""
    t = Tables(spark, base_dir)
    return P.tag_pulls(t.archive_posts, t.study_pulls).select(
        "req_name", "post_id", "post_date", "created_utc_time", "stickied")


PULL_POST_TAGS_SQL = f"""
WITH {_TAGS_SQL}
SELECT req_name, post_id, post_date, created_utc_time, stickied FROM tags
"""

def pull_scores_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pull's posts with the score they had when the pull ended, so that later lookups change nothing."""
    t = Tables(spark, base_dir)
    ends = P.pull_bounds(t.study_pulls).select("req_name", F.timestamp_seconds("end_s").alias("pull_end"))
    posts = P.tag_pulls(t.archive_posts, t.study_pulls).select("req_name", "post_id")
    return P.scores_as_of(posts.join(broadcast_if_small(ends), "req_name"), t.post_scores, "pull_end").select(
        "req_name", "post_id", "pull_end", "score", "num_comments", "fetched_utc")


PULL_SCORES_AS_OF_SQL = f"""
WITH {_TAGS_SQL},
ends AS (SELECT t.req_name, t.post_id, b.end_s FROM tags t JOIN bounds b ON b.req_name = t.req_name),
seen AS (
  SELECT e.req_name, e.post_id, s.score, s.num_comments, s.fetched_utc,
         row_number() OVER (PARTITION BY e.req_name, e.post_id ORDER BY s.fetched_utc DESC) AS rn
  FROM ends e JOIN post_scores s ON s.post_id = e.post_id AND epoch_us(s.fetched_utc) < e.end_s * 1000000)
SELECT e.req_name, e.post_id, to_timestamp(e.end_s) AS pull_end, s.score, s.num_comments, s.fetched_utc
FROM ends e LEFT JOIN seen s ON s.req_name = e.req_name AND s.post_id = e.post_id AND s.rn = 1
"""

STUDY_TOP_POSTS_COLUMNS = ["req_name", "post_id", "post_date", "stickied", "created_utc_time",
                           "comment_count", "score", "day_rank"]


def study_post_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top posts per pull and day, with the pull's comment depth limit attached."""
    t = Tables(spark, base_dir)
    return P.study_top_posts(t.archive_posts, t.post_scores, t.study_pulls)


def write_post_list(spark: SparkSession, base_dir: str, out_path: str) -> str:
    """Write the study post list, replacing any previous one, one folder per pull."""
    top = study_post_list(spark, base_dir).select(*STUDY_TOP_POSTS_COLUMNS, "comment_levels")
    return write_table(top, out_path, partition_by=["req_name"])


def study_top_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top X posts per study pull and UTC day by current score (written, then read back)."""
    path = write_post_list(spark, base_dir, work_path(spark, "post_list"))
    return read_written(study_post_list(spark, base_dir).select(*STUDY_TOP_POSTS_COLUMNS), path)


STUDY_TOP_POSTS_SQL = f"""
WITH {_TAGS_SQL},
{_LATEST_SQL},
ranked AS (
  SELECT t.*, l.num_comments AS comment_count, l.score,
         row_number() OVER (PARTITION BY t.req_name, t.post_date
                            ORDER BY l.score DESC NULLS LAST, t.post_id) AS day_rank
  FROM tags t LEFT JOIN latest l ON l.post_id = t.post_id AND l.rn = 1)
SELECT req_name, post_id, post_date, stickied, created_utc_time, comment_count, score,
       CAST(day_rank AS INTEGER) AS day_rank
FROM ranked WHERE day_rank <= top_x
"""


def reply_tree_depths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth and level rank of every comment in every reply tree, with broken chains marked."""
    return tree_depths(Tables(spark, base_dir).thread_comments)


# Reply trees by recursion over levels: path = list of sibling positions from the top.
_TREE_SQL = """sib AS (
  SELECT comment_id, post_id, parent_id,
         row_number() OVER (PARTITION BY post_id, parent_id
                            ORDER BY score DESC NULLS LAST, comment_id) AS sib_pos
  FROM {comments}),
tree AS (
  SELECT comment_id, post_id, [sib_pos] AS path FROM sib WHERE parent_id IS NULL
  UNION ALL
  SELECT s.comment_id, s.post_id, list_append(t.path, s.sib_pos)
  FROM sib s JOIN tree t ON s.parent_id = t.comment_id AND s.post_id = t.post_id),
ranked AS (
  SELECT comment_id, post_id, CAST(len(path) AS BIGINT) AS depth,
         row_number() OVER (PARTITION BY post_id, len(path) ORDER BY path) AS depth_rank
  FROM tree)"""

REPLY_TREE_DEPTHS_SQL = f"""
WITH RECURSIVE {_TREE_SQL.format(comments='thread_comments')}
SELECT c.comment_id, c.post_id, c.parent_id, r.depth, CAST(r.depth_rank AS BIGINT) AS depth_rank,
       r.comment_id IS NULL AS orphaned
FROM thread_comments c LEFT JOIN ranked r ON r.comment_id = c.comment_id
"""


def _thread_rows(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = ("author", "body"),
                 ranked: bool = True) -> DataFrame:
    """Rows of study posts' reply trees, one per (pull, comment), orphans left out.

    Each distinct post's tree is flattened once; pulls are attached afterwards. The study's comments are read once,
    with only the ``columns`` asked for (``body`` is returned as ``comment``). ``depth_rank`` is found only if ``ranked``.
    """
    t = Tables(spark, base_dir)
    top = study_post_list(spark, base_dir).select("req_name", "post_id", "post_date", "comment_levels")
    checkpoint_dir(spark)
    top = top.checkpoint()
    comments = t.thread_comments.select("comment_id", "post_id", "parent_id", *(["score"] if ranked else []), *columns)
    chosen = comments.join(broadcast_if_small(top.select("post_id").distinct()), "post_id", "left_semi").checkpoint()
    depths = tree_depths(chosen) if ranked else reply_depths(chosen)
    depths = depths.where(~F.col("orphaned")).select("comment_id", "depth", *(["depth_rank"] if ranked else []))
    flat = chosen.drop("score").join(depths, "comment_id").join(broadcast_if_small(top), "post_id")
    return flat.withColumnRenamed("body", "comment")


THREAD_COMMENT_COLUMNS = ["req_name", "post_date", "post_id", "comment_id", "depth", "depth_rank", "comment"]
THREAD_AUTHOR_COLUMNS = ["req_name", "post_date", "post_id", "comment_id", "depth", "depth_rank", "author"]


def study_thread_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments of every study top post down to the pull's comment_levels, with depth and rank."""
    rows = _thread_rows(spark, base_dir, ("body",)).where(F.col("depth") <= F.col("comment_levels"))
    path = write_table(rows.select(*THREAD_COMMENT_COLUMNS), work_path(spark, "thread_comments"))
    return spark.read.parquet(path)


def study_thread_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors of every comment in study top-post threads, at every depth."""
    path = write_table(_thread_rows(spark, base_dir, ("author",)).select(*THREAD_AUTHOR_COLUMNS),
                       work_path(spark, "thread_authors"))
    return spark.read.parquet(path)


def distinct_commenters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct named authors (not null, empty or [deleted]) who commented in study threads."""
    return distinct_authors(named_authors(_thread_rows(spark, base_dir, ("author",), ranked=False)))


def community_audience_overlap(spark: SparkSession, base_dir: str, first=None, last=None) -> DataFrame:
    """Commenters that every two communities share, from daily summaries (written, then read back)."""
    t = Tables(spark, base_dir)
    path = write_table(daily_audiences(t.thread_comments, t.archive_posts), work_path(spark, "daily_audiences"))
    return audience_overlap(spark.read.parquet(path), first, last)


COMMUNITY_AUDIENCE_OVERLAP_SQL = """
WITH posts AS (SELECT DISTINCT post_id, community FROM archive_posts),
who AS (
  SELECT DISTINCT p.community, c.author FROM thread_comments c JOIN posts p ON p.post_id = c.post_id
  WHERE c.author <> '' AND c.author <> '[deleted]'),
sizes AS (SELECT community, count(*) AS n FROM who GROUP BY community),
together AS (
  SELECT a.community AS x, b.community AS y, count(*) AS n
  FROM who a JOIN who b ON a.author = b.author AND a.community < b.community GROUP BY x, y)
SELECT a.community AS community_a, b.community AS community_b, a.n AS commenters_a, b.n AS commenters_b,
       coalesce(s.n, 0) AS shared, coalesce(s.n, 0) / (a.n + b.n - coalesce(s.n, 0)) AS overlap
FROM sizes a JOIN sizes b ON a.community < b.community LEFT JOIN together s ON s.x = a.community AND s.y = b.community
"""


_STUDY_TREE_SQL = f"""{_TAGS_SQL},
{_LATEST_SQL},
top AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER (PARTITION BY t.req_name, t.post_date
                                   ORDER BY l.score DESC NULLS LAST, t.post_id) AS day_rank
    FROM tags t LEFT JOIN latest l ON l.post_id = t.post_id AND l.rn = 1) WHERE day_rank <= top_x),
chosen AS (SELECT * FROM thread_comments WHERE post_id IN (SELECT post_id FROM top)),
{_TREE_SQL.format(comments='chosen')},
rows AS (
  SELECT t.req_name, t.post_date, c.post_id, c.comment_id, r.depth, CAST(r.depth_rank AS BIGINT) AS depth_rank,
         t.comment_levels, c.author, c.body AS comment
  FROM chosen c JOIN ranked r ON r.comment_id = c.comment_id JOIN top t ON t.post_id = c.post_id)"""

STUDY_THREAD_COMMENTS_SQL = f"""
WITH RECURSIVE {_STUDY_TREE_SQL}
SELECT req_name, post_date, post_id, comment_id, depth, depth_rank, comment
FROM rows WHERE depth <= comment_levels
"""

STUDY_THREAD_AUTHORS_SQL = f"""
WITH RECURSIVE {_STUDY_TREE_SQL}
SELECT req_name, post_date, post_id, comment_id, depth, depth_rank, author FROM rows
"""

DISTINCT_COMMENTERS_SQL = f"""
WITH RECURSIVE {_STUDY_TREE_SQL}
SELECT DISTINCT author FROM rows WHERE author IS NOT NULL AND author <> '' AND author <> '[deleted]'
"""

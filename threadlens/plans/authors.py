"""Jobs over scraped author comments and profiles.

Every public function takes ``(spark, base_dir)`` and returns a DataFrame; ``*_SQL``
constants state the same results as SQL over the tables under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadlens.functions.sentiment import Lexicon
from threadlens.functions.timecols import epoch_to_timestamp
from threadlens.operators import authors as A
from threadlens.operators import history as H
from threadlens.operators import sampling as S
from threadlens.operators.copies import copied_comments
from threadlens.plans import study
from threadlens.session import work_path
from threadlens.sources.sinks import read_written, spread_by_folder, write_per_source, write_table
from threadlens.sources.tables import Tables

NTH_AUTHOR = "DailyDigestBot"
HEAD_ROWS = 1000
SLICES = 8


def typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.typed_comments(Tables(spark, base_dir).author_comments)


def deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.dedup_comments(typed(spark, base_dir))


def recent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each author's 25 newest deduplicated comments: the rows history features use."""
    return A.latest_comments(deduped(spark, base_dir))


def typed_author_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped comments without header lines or nameless rows, with text fields typed.

    Writes the typed table and, beside it, the header lines removed per scrape file; the
    typed table is read back.
    """
    paths = clean_author_comments(spark, base_dir, work_path(spark, "typed_comments"))
    return spark.read.parquet(paths["comments"]).select(*A.TYPED_COLUMNS)


def clean_author_comments(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the typed comments and, beside them, how many header lines each file lost."""
    raw = Tables(spark, base_dir).author_comments
    return {"comments": write_table(A.typed_comments(raw), f"{out_dir}/comments"),
            "header_rows": write_table(A.header_rows_by_source(raw), f"{out_dir}/header_rows")}


_TYPED_SQL = """typed AS (
  SELECT source_file, link_id, author,
         coalesce(lower(trim(author_verified)) IN ('t', 'true', '1', '1.0'), false) AS author_verified,
         TRY_CAST(trim(author_comment_karma) AS DOUBLE) AS author_comment_karma,
         TRY_CAST(trim(author_link_karma) AS DOUBLE) AS author_link_karma,
         num_comments, to_timestamp(created_utc) AS created_utc, score,
         coalesce(substring(replace(body, '\\', ''), 1, 200), '') AS body,
         downs, num_reports, controversiality, ups, scraped_utc
  FROM author_comments
  WHERE NOT coalesce(contains(author_link_karma, 'author_link_karma'), false)
    AND author IS NOT NULL AND author <> '')"""

TYPED_AUTHOR_COMMENTS_SQL = f"WITH {_TYPED_SQL} SELECT * FROM typed"


def source_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scrape file: rows, usable rows, header lines, nameless rows, unreadable karma."""
    return A.audit_sources(Tables(spark, base_dir).author_comments)


SOURCE_FILE_AUDIT_SQL = """
WITH flags AS (
  SELECT source_file,
         coalesce(contains(author_link_karma, 'author_link_karma'), false) AS header,
         author IS NULL OR author = '' AS blank,
         coalesce(trim(author_comment_karma) <> '' AND TRY_CAST(trim(author_comment_karma) AS DOUBLE) IS NULL, false)
      OR coalesce(trim(author_link_karma) <> '' AND TRY_CAST(trim(author_link_karma) AS DOUBLE) IS NULL, false) AS bad
  FROM author_comments),
c AS (
  SELECT source_file, count(*) AS rows,
         count(*) FILTER (WHERE header) AS header_rows,
         count(*) FILTER (WHERE NOT header AND blank) AS blank_author_rows,
         count(*) FILTER (WHERE NOT header AND NOT blank AND bad) AS bad_karma_rows
  FROM flags GROUP BY source_file)
SELECT source_file, rows, rows - header_rows - blank_author_rows - bad_karma_rows AS good_rows,
       header_rows, blank_author_rows, bad_karma_rows FROM c
"""


def comment_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (author, link_id, created_utc), keeping the earliest scrape."""
    return deduped(spark, base_dir).select("author", "link_id", "created_utc", "scraped_utc", "score", "ups", "body")


_DEDUP_SQL = """dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY author, link_id, created_utc
                                 ORDER BY scraped_utc NULLS LAST, source_file NULLS FIRST,
                                          author_verified NULLS FIRST, author_comment_karma NULLS FIRST,
                                          author_link_karma NULLS FIRST, num_comments NULLS FIRST,
                                          score NULLS FIRST, body NULLS FIRST, downs NULLS FIRST,
                                          num_reports NULLS FIRST, controversiality NULLS FIRST,
                                          ups NULLS FIRST) AS rn
    FROM typed) WHERE rn = 1)"""

COMMENT_DEDUP_SQL = f"""
WITH {_TYPED_SQL}, {_DEDUP_SQL}
SELECT author, link_id, created_utc, scraped_utc, score, ups, body FROM dedup
"""


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before and after key dedup, and rows removed, for each raw table with repeats."""
    t = Tables(spark, base_dir)
    sources = [
        ("archive_posts", t.archive_posts, ["post_id"]),
        ("post_scores", t.post_scores, ["post_id", "fetched_utc"]),
        ("author_comments", A.typed_comments(t.author_comments), A.COMMENT_KEY),
        ("labelled_comments", t.labelled_comments, A.COMMENT_KEY),
        ("score_requests", t.score_requests, ["request_id"]),
    ]
    parts = []
    for name, df, key in sources:
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_before"),
                            F.count_distinct(F.struct(*key)).alias("rows_after"))
                     .select(F.lit(name).alias("table_name"), "rows_before", "rows_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("rows_before").cast("long"), F.col("rows_after").cast("long"),
                      (F.col("rows_before") - F.col("rows_after")).cast("long").alias("rows_removed"))


DUPLICATE_REPORT_SQL = f"""
WITH {_TYPED_SQL},
r AS (
  SELECT 'archive_posts' AS table_name, (SELECT count(*) FROM archive_posts) AS rows_before,
         (SELECT count(*) FROM (SELECT DISTINCT post_id FROM archive_posts)) AS rows_after
  UNION ALL SELECT 'post_scores', (SELECT count(*) FROM post_scores),
         (SELECT count(*) FROM (SELECT DISTINCT post_id, fetched_utc FROM post_scores))
  UNION ALL SELECT 'author_comments', (SELECT count(*) FROM typed),
         (SELECT count(*) FROM (SELECT DISTINCT author, link_id, created_utc FROM typed))
  UNION ALL SELECT 'labelled_comments', (SELECT count(*) FROM labelled_comments),
         (SELECT count(*) FROM (SELECT DISTINCT author, link_id, created_utc FROM labelled_comments))
  UNION ALL SELECT 'score_requests', (SELECT count(*) FROM score_requests),
         (SELECT count(*) FROM (SELECT DISTINCT request_id FROM score_requests)))
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_removed FROM r
"""


def latest_author_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each author's 25 newest deduplicated comments with a 0-based ordinal."""
    return recent(spark, base_dir).select("author", "ordinal", "link_id", "created_utc")


_LATEST_SQL = """latest AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY author
                                      ORDER BY created_utc DESC NULLS LAST, link_id ASC NULLS LAST) - 1 AS INTEGER)
              AS ordinal
    FROM dedup) WHERE ordinal < 25)"""

LATEST_AUTHOR_COMMENTS_SQL = f"""
WITH {_TYPED_SQL}, {_DEDUP_SQL}, {_LATEST_SQL}
SELECT author, ordinal, link_id, created_utc FROM latest
"""


def _with_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.attach_history(recent(spark, base_dir))


def author_history_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each recent comment with the list of its author's earlier recent comments."""
    return _with_history(spark, base_dir).select("author", "link_id", "created_utc", "history_size", "history")


_HIST_SQL = """hist AS (
  SELECT author, link_id, created_utc, body, score,
         coalesce(list({'link_id': link_id, 'created_utc': created_utc, 'body': body, 'score': score})
           OVER (PARTITION BY author ORDER BY body ASC NULLS LAST, link_id ASC NULLS LAST, created_utc ASC NULLS LAST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []) AS history
  FROM latest)"""

AUTHOR_HISTORY_LISTS_SQL = f"""
WITH {_TYPED_SQL}, {_DEDUP_SQL}, {_LATEST_SQL}, {_HIST_SQL}
SELECT author, link_id, created_utc, CAST(len(history) AS INTEGER) AS history_size, history FROM hist
"""


def history_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (recent comment, earlier recent comment of the same author) pair."""
    return H.history_pairs(_with_history(spark, base_dir)).select(
        "author", "link_id", "created_utc", "prev_link_id", "prev_created_utc")


HISTORY_PAIRS_SQL = f"""
WITH {_TYPED_SQL}, {_DEDUP_SQL}, {_LATEST_SQL}, {_HIST_SQL}
SELECT author, link_id, created_utc, h.link_id AS prev_link_id, h.created_utc AS prev_created_utc
FROM (SELECT author, link_id, created_utc, unnest(history) AS h FROM hist)
"""


def self_similarity_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gestalt similarity of each recent comment to each earlier one by the same author."""
    return H.similarity_pairs(recent(spark, base_dir)).select(
        "author", "link_id", "created_utc", "prev_link_id", "prev_created_utc", "ratio")


def copied_comment_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-identical comments posted by several accounts, with their group (written, then read back)."""
    comments = deduped(spark, base_dir).select("author", "link_id", "created_utc", "body")
    return spark.read.parquet(write_table(copied_comments(comments), work_path(spark, "copied_comments")))


def author_posting_bursts(spark: SparkSession, base_dir: str, pause: str = "30 minutes") -> DataFrame:
    """Spells in which one account comments in quick succession."""
    return A.posting_bursts(deduped(spark, base_dir).select("author", "link_id", "created_utc"), pause)


AUTHOR_POSTING_BURSTS_SQL = f"""
WITH {_TYPED_SQL}, {_DEDUP_SQL},
steps AS (
  SELECT author, link_id, created_utc,
         coalesce(created_utc - lag(created_utc) OVER w > INTERVAL 30 MINUTE, true) AS opens
  FROM dedup WHERE created_utc IS NOT NULL WINDOW w AS (PARTITION BY author ORDER BY created_utc)),
runs AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY author ORDER BY created_utc) AS run FROM steps)
SELECT author, min(created_utc) AS burst_start, max(created_utc) AS burst_end, count(*) AS comments,
       count(DISTINCT link_id) AS posts
FROM runs GROUP BY author, run HAVING count(*) > 1
"""


LIVE_FEATURE_COLUMNS = ["link_id", "author", "author_verified", "author_comment_karma", "author_link_karma",
                        "created_utc", "body", *H.FEATURES, "target"]


def live_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows of the scraped comments (target ``normal``), not yet written."""
    lex = Lexicon.from_table(Tables(spark, base_dir).sentiment_lexicon)
    feats = H.live_features(recent(spark, base_dir), lex)
    return feats.withColumn("target", F.lit("normal")).select(*LIVE_FEATURE_COLUMNS)


def live_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve history features of each recent scraped comment (written, then read back)."""
    path = write_table(live_features(spark, base_dir), work_path(spark, "live_features"))
    return spark.read.parquet(path)


def commenter_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each typed comment with its author's profile; accounts without a profile drop out."""
    t = Tables(spark, base_dir)
    j = A.join_profiles(A.typed_comments(t.author_comments), t.author_profiles)
    return j.select("author", "link_id", "created_utc", "has_verified_email", "comment_karma", "link_karma",
                    "is_suspended")


COMMENTER_PROFILES_SQL = f"""
WITH {_TYPED_SQL}
SELECT t.author, t.link_id, t.created_utc, coalesce(p.has_verified_email, false) AS has_verified_email,
       CASE WHEN NOT p.is_suspended THEN CAST(p.comment_karma AS DOUBLE) END AS comment_karma,
       CASE WHEN NOT p.is_suspended THEN CAST(p.link_karma AS DOUBLE) END AS link_karma, p.is_suspended
FROM typed t JOIN author_profiles p ON p.author = t.author
"""


def author_shard_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed comments with a shard number per author, written one folder per shard."""
    sharded = A.assign_shards(typed(spark, base_dir)).select("author", "link_id", "created_utc", "shard")
    path = write_table(spread_by_folder(sharded, "shard"), work_path(spark, "author_shards"), partition_by=["shard"])
    return read_written(sharded, path)


def per_source_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed comments one folder per scrape file and report each folder's row count."""
    comments = typed(spark, base_dir)
    path = write_per_source(comments, work_path(spark, "per_source"))
    return read_written(comments, path).groupBy("source_file").agg(F.count(F.lit(1)).cast("long").alias("rows"))


PER_SOURCE_OUTPUTS_SQL = f"""
WITH {_TYPED_SQL} SELECT source_file, count(*) AS rows FROM typed GROUP BY source_file
"""


def _key_order():
    return [F.col("author").asc_nulls_last(), F.col("link_id").asc_nulls_last(),
            F.col("created_utc").asc_nulls_last()]


def even_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deduplicated comments cut into eight contiguous slices of near-equal size."""
    rows = deduped(spark, base_dir).select("author", "link_id", "created_utc")
    return S.even_slices(rows, _key_order(), SLICES).select("author", "link_id", "created_utc", "slice")


EVEN_SLICES_SQL = f"""
WITH {_TYPED_SQL}, {_DEDUP_SQL},
pos AS (SELECT author, link_id, created_utc,
               row_number() OVER (ORDER BY author NULLS LAST, link_id NULLS LAST, created_utc NULLS LAST) - 1 AS p,
               count(*) OVER () AS n FROM dedup)
SELECT author, link_id, created_utc, CAST(floor((p * 8 + 7) / n) AS INTEGER) AS slice FROM pos
"""


def head_subset(spark: SparkSession, base_dir: str, n: int = HEAD_ROWS) -> DataFrame:
    """The first ``n`` deduplicated comments by author, link_id, created_utc."""
    rows = deduped(spark, base_dir).select("author", "link_id", "created_utc")
    return S.head_subset(rows, n, _key_order())


HEAD_SUBSET_SQL = f"""
WITH {_TYPED_SQL}, {_DEDUP_SQL}
SELECT author, link_id, created_utc FROM dedup
ORDER BY author NULLS LAST, link_id NULLS LAST, created_utc NULLS LAST LIMIT 1000
"""


def nth_author_comment(spark: SparkSession, base_dir: str, author: str = NTH_AUTHOR, n: int = 0) -> DataFrame:
    """One author's deduplicated comment at 0-based position ``n`` in body, link, time order."""
    rows = deduped(spark, base_dir).where(F.col("author") == F.lit(author)).select(
        "author", "link_id", "created_utc", "body")
    return S.nth_row(rows, n, H.history_order())


NTH_AUTHOR_COMMENT_SQL = f"""
WITH {_TYPED_SQL}, {_DEDUP_SQL}
SELECT author, link_id, created_utc, body FROM dedup WHERE author = 'DailyDigestBot'
ORDER BY body NULLS LAST, link_id NULLS LAST, created_utc NULLS LAST LIMIT 1 OFFSET 0
"""


def author_scrape_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study commenters whose profile or comment history is still to be fetched.

    ``study_comments`` and ``last_comment`` say how much and how lately they wrote in study threads, so the
    most active can be fetched first.
    """
    rows = study._thread_rows(spark, base_dir, ("author", "created_utc"), ranked=False)
    wrote = rows.select("author", "comment_id", "created_utc").distinct()
    named = wrote.where(F.col("author").isNotNull() & ~F.col("author").isin("", "[deleted]"))
    active = named.groupBy("author").agg(F.count("*").alias("study_comments"),
                                         epoch_to_timestamp(F.max("created_utc")).alias("last_comment"))
    profiles = Tables(spark, base_dir).author_profiles.select("author").distinct().withColumn("_profile", F.lit(True))
    histories = typed(spark, base_dir).select("author").distinct().withColumn("_history", F.lit(True))
    joined = active.join(profiles, "author", "left").join(histories, "author", "left")
    return joined.select("author", F.col("_profile").isNull().alias("needs_profile"), F.col("_history").isNull().alias(
        "needs_history"), "study_comments", "last_comment").where("needs_profile OR needs_history")


AUTHOR_SCRAPE_BACKLOG_SQL = f"""
WITH RECURSIVE {study._STUDY_TREE_SQL}, {_TYPED_SQL},
wrote AS (
  SELECT c.author, count(*) AS study_comments, to_timestamp(max(c.created_utc)) AS last_comment
  FROM thread_comments c
  WHERE c.comment_id IN (SELECT comment_id FROM rows) AND c.author NOT IN ('', '[deleted]')
  GROUP BY c.author)
SELECT * FROM (
  SELECT author, author NOT IN (SELECT author FROM author_profiles) AS needs_profile,
         author NOT IN (SELECT author FROM typed) AS needs_history, study_comments, last_comment
  FROM wrote)
WHERE needs_profile OR needs_history
"""

"""Scraped author comments: typing, audit, dedup, latest comments, profiles and shards."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from threadlens.functions.flags import decode_flag
from threadlens.functions.text import typed_body
from threadlens.functions.timecols import seconds_to_timestamp
from threadlens.operators.ranking import top_per_group

COMMENT_KEY = ["author", "link_id", "created_utc"]
HEADER_MARK = "author_link_karma"
TYPED_COLUMNS = ["source_file", "link_id", "author", "author_verified", "author_comment_karma",
                 "author_link_karma", "num_comments", "created_utc", "score", "body", "downs",
                 "num_reports", "controversiality", "ups", "scraped_utc"]
LATEST_LIMIT = 25


def is_header_row(df_col_karma=None):
    c = F.col("author_link_karma") if df_col_karma is None else df_col_karma
    return F.coalesce(c.contains(HEADER_MARK), F.lit(False))


def is_blank_author():
    return F.col("author").isNull() | (F.col("author") == "")


def karma_value(c: str):
    """Karma text such as ``123``, ``123.0`` or ``123.0 `` to double; blank or non-numeric is null."""
    return F.trim(F.col(c)).try_cast("double")


def typed_comments(raw: DataFrame) -> DataFrame:
    """Drop repeated header lines and nameless rows, then type the text fields.

    Header rows are recognised by ``author_link_karma`` holding its own column name
    (rows with null karma stay). Bodies lose backslashes and are cut to 200 code points.
    """
    kept = raw.where(~is_header_row()).where(~is_blank_author())
    return kept.select(
        "source_file", "link_id", "author",
        decode_flag("author_verified").alias("author_verified"),
        karma_value("author_comment_karma").alias("author_comment_karma"),
        karma_value("author_link_karma").alias("author_link_karma"),
        "num_comments", seconds_to_timestamp("created_utc").alias("created_utc"), "score",
        typed_body("body").alias("body"), "downs", "num_reports", "controversiality", "ups", "scraped_utc")


def header_rows_by_source(raw: DataFrame) -> DataFrame:
    """How many header lines each scrape file had (the rows ``typed_comments`` removes as headers)."""
    return raw.groupBy("source_file").agg(F.count_if(is_header_row()).cast("long").alias("header_rows_removed"))


def audit_sources(raw: DataFrame) -> DataFrame:
    """Per scrape file: all rows, usable rows, header lines, nameless rows and unreadable karma."""
    header = is_header_row()
    blank = ~header & is_blank_author()
    karma_bad = F.lit(False)
    for c in ("author_comment_karma", "author_link_karma"):
        t = F.trim(F.col(c))
        karma_bad = karma_bad | F.coalesce((t != "") & t.try_cast("double").isNull(), F.lit(False))
    bad = ~header & ~blank & karma_bad
    agg = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(header).alias("header_rows"),
        F.count_if(blank).alias("blank_author_rows"), F.count_if(bad).alias("bad_karma_rows"))
    return agg.select(
        "source_file", F.col("rows").cast("long"),
        (F.col("rows") - F.col("header_rows") - F.col("blank_author_rows") - F.col("bad_karma_rows"))
        .cast("long").alias("good_rows"),
        F.col("header_rows").cast("long"), F.col("blank_author_rows").cast("long"),
        F.col("bad_karma_rows").cast("long"))


def dedup_comments(typed: DataFrame, key=COMMENT_KEY, first_by: str = "scraped_utc") -> DataFrame:
    """One row per comment key, keeping the earliest ``first_by``; a known value beats a missing one.

    A ``min`` over a struct led by ``first_by`` is an ordinary aggregate: it is combined
    map-side, so a prolific author's rows never gather in one task. Remaining fields
    break ties deterministically.
    """
    rest = [c for c in typed.columns if c not in key and c != first_by]
    best = typed.groupBy(*key).agg(F.min(F.struct(F.col(first_by).isNull().alias("_unknown"), first_by, *rest)).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in [first_by, *rest]]).select(*typed.columns)


def latest_comments(dedup: DataFrame, n: int = LATEST_LIMIT) -> DataFrame:
    """Each author's ``n`` newest comments (created_utc desc, then link_id) with a 0-based ordinal."""
    order = [F.col("created_utc").desc_nulls_last(), F.col("link_id").asc_nulls_last()]
    top = top_per_group(dedup, ["author"], order, n, name="_rank")
    return top.withColumn("ordinal", (F.col("_rank") - 1).cast("int")).drop("_rank")


def posting_bursts(comments: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Runs of two or more comments of one author in which each follows the one before by at most ``pause``.

    Comments without a time are left out. The rows may come in any order. Comments within one stretch of the
    length of ``pause`` always belong together, so they are summed up first: what is put in order of an author
    grows with the time that they have been active, not with their comments.
    """
    stretch = F.window("created_utc", pause)
    timed = comments.where(F.col("created_utc").isNotNull()).select("author", "created_utc", "link_id", stretch.alias("_stretch"))
    spans = timed.groupBy("author", "_stretch").agg(F.min("created_utc").alias("_first"), F.max("created_utc").alias("_last"),
                                                    F.count(F.lit(1)).alias("_comments"))
    order = Window.partitionBy("author").orderBy("_stretch.start")
    longest = F.unix_micros("_stretch.end") - F.unix_micros("_stretch.start")
    waited = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(order))
    begins = F.when(F.coalesce(waited > longest, F.lit(True)), F.col("_first"))
    spans = spans.withColumn("_begins", begins).withColumn("burst_start", F.last("_begins", ignorenulls=True).over(order))
    burst = Window.partitionBy("author", "burst_start")
    bursts = spans.select("author", "_stretch", "burst_start", F.max("_last").over(burst).alias("burst_end"),
                          F.sum("_comments").over(burst).alias("comments")).where("comments > 1")
    # Single comments drop out before posts are counted, so only those in bursts are moved again.
    linked = timed.select("author", "_stretch", "link_id").join(bursts, ["author", "_stretch"])
    return linked.groupBy("author", "burst_start").agg(
        F.max("burst_end").alias("burst_end"), F.max("comments").alias("comments"), F.count_distinct("link_id").alias("posts"))


def distinct_authors(df: DataFrame) -> DataFrame:
    return df.select("author").distinct()


def named_authors(df: DataFrame) -> DataFrame:
    """Drop null, empty and ``[deleted]`` authors."""
    return df.where(F.col("author").isNotNull() & (F.col("author") != "") & (F.col("author") != "[deleted]"))


def join_profiles(typed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each comment with its author's fetched profile; authors without one drop out.

    A hot author meets one profile row; AQE splits that skewed join partition.
    """
    prof = profiles.select(
        "author", F.coalesce(F.col("has_verified_email"), F.lit(False)).alias("has_verified_email"),
        F.when(~F.col("is_suspended"), F.col("comment_karma").cast("double")).alias("comment_karma"),
        F.when(~F.col("is_suspended"), F.col("link_karma").cast("double")).alias("link_karma"),
        "is_suspended")
    return typed.join(prof, "author")


def shard_count(n_authors: int, authors_per_shard: int = 10000) -> int:
    return max(1, math.ceil(n_authors / authors_per_shard))


def assign_shards(typed: DataFrame, authors_per_shard: int = 10000) -> DataFrame:
    """Shard = hash of the author modulo ceil(authors / authors_per_shard): an author never spans shards."""
    n = shard_count(typed.select("author").distinct().count(), authors_per_shard)
    return typed.withColumn("shard", F.pmod(F.xxhash64("author"), F.lit(n)).cast("int"))


def sort_comments(df: DataFrame, keys=("author", "body", "link_id", "created_utc")) -> DataFrame:
    """Comments ordered by the keys ascending with nulls last (Spark's default puts nulls first)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])

"""Post archive, score lookups and per-day top-post selection."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window, functions as F

from threadlens.functions.timecols import (date_start_epoch, epoch_to_timestamp, parse_study_date,
                                           utc_date, utc_time_of_day)
from threadlens.operators.common import broadcast_if_small
from threadlens.operators.ranking import top_per_group

def _score_order():
    return [F.col("score").desc_nulls_last(), F.col("post_id").asc()]


def _epoch(value) -> int:
    if isinstance(value, (int, float)):
        return int(value)
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(value.timestamp())


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal) collapse to one."""
    return df.distinct()


def distinct_posts(archive: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per post_id; repeated archive rows are exact copies, so any copy will do."""
    cols = cols or archive.columns
    return archive.select(*cols).dropDuplicates(["post_id"])


def scan_post_archive(archive: DataFrame, community: str, start, end,
                      fields=("post_id", "community", "created", "author", "stickied")) -> DataFrame:
    """Posts of one community with ``created_utc`` in ``[start, end)`` (UTC), one row per post.

    The bounds become literals on the stored epoch column, so Parquet pushes them down.
    """
    lo, hi = _epoch(start), _epoch(end)
    rows = (archive.where((F.col("community") == F.lit(community))
                          & (F.col("created_utc") >= F.lit(lo)) & (F.col("created_utc") < F.lit(hi)))
                   .select("post_id", "community", "created_utc", "author", "stickied"))
    rows = distinct_posts(rows).withColumn("created", epoch_to_timestamp("created_utc"))
    return rows.select(*fields)


def search_posts(archive: DataFrame, start, end, filters: dict, columns: list[str]) -> DataFrame:
    """``post_id`` and ``columns`` of the posts created in ``[start, end)`` (UTC) that equal every filter value.

    ``filters`` maps any columns to values, compared exactly; null equals nothing. Repeated archive rows
    give one row. Window and filters are plain comparisons with literals, which Parquet pushes down.
    """
    kept = archive.where((F.col("created_utc") >= F.lit(_epoch(start))) & (F.col("created_utc") < F.lit(_epoch(end))))
    for column, value in filters.items():
        kept = kept.where(F.col(column) == F.lit(value))
    return distinct_posts(kept, list(dict.fromkeys(["post_id", *columns])))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per post, the lookup with the greatest ``fetched_utc`` (partial aggregation, no full sort)."""
    return (scores.groupBy("post_id")
                  .agg(F.max_by(F.struct("score", "num_comments", "fetched_utc"), "fetched_utc").alias("_s"))
                  .select("post_id", "_s.score", "_s.num_comments", "_s.fetched_utc"))


def current_scores(archive: DataFrame, scores: DataFrame) -> DataFrame:
    """Each distinct archive post with its latest score lookup; posts without one keep nulls."""
    posts = archive.select("post_id").distinct()
    return posts.join(latest_scores(scores), "post_id", "left").select(
        "post_id", "score", "num_comments", "fetched_utc")


def pull_bounds(pulls: DataFrame) -> DataFrame:
    """Pulls with their half-open UTC range: first and last timeframe dates; middle dates ignored."""
    return pulls.select(
        "req_name", "community", "top_x", "comment_levels", "sort_comments_by",
        date_start_epoch(parse_study_date(F.element_at("timeframe", 1))).alias("start_s"),
        date_start_epoch(parse_study_date(F.element_at("timeframe", -1))).alias("end_s"))


def tag_pulls(archive: DataFrame, pulls: DataFrame) -> DataFrame:
    """One row per (pull, distinct post) whose community and creation time match the pull.

    The pulls' communities and overall time bounds are added as literal filters, so the
    archive scan skips everything no pull can match; the pull table itself is broadcast
    after a size check.
    """
    bounds = pull_bounds(pulls)
    summary = bounds.agg(F.min("start_s").alias("lo"), F.max("end_s").alias("hi"),
                         F.collect_set("community").alias("communities")).first()
    posts = archive.select("post_id", "community", "created_utc", "stickied")
    if summary is not None and summary.lo is not None:
        posts = posts.where(F.col("community").isin(list(summary.communities))
                            & (F.col("created_utc") >= F.lit(summary.lo))
                            & (F.col("created_utc") < F.lit(summary.hi)))
    posts = distinct_posts(posts)
    b = broadcast_if_small(bounds)
    joined = posts.join(b, (posts["community"] == b["community"])
                        & (posts["created_utc"] >= b["start_s"]) & (posts["created_utc"] < b["end_s"]))
    return joined.select(
        "req_name", "post_id", posts["community"], "created_utc", "stickied", "top_x", "comment_levels",
        utc_date(F.col("created_utc")).alias("post_date"),
        utc_time_of_day(F.col("created_utc")).alias("created_utc_time"))


def scores_as_of(moments: DataFrame, scores: DataFrame, moment: str) -> DataFrame:
    """``moments`` (with ``post_id``) and the post's last score lookup before the time in column ``moment``.

    Lookups and moments of a post lie in one time line, and each moment takes the lookup last seen on it, so
    no moment is paired with every lookup. A lookup at the very moment comes too late.
    """
    found = F.struct("score", "num_comments", "fetched_utc")
    latest = moments.agg(F.max(moment)).first()[0]
    lookups = scores.where(F.col("fetched_utc") < F.lit(latest)).select(
        "post_id", F.col("fetched_utc").alias("_at"), F.lit(1).alias("_lookup"), found.alias("_found"))
    line = moments.withColumns({"_at": F.col(moment), "_lookup": F.lit(0)}).unionByName(lookups, allowMissingColumns=True)
    so_far = Window.partitionBy("post_id").orderBy("_at", "_lookup").rowsBetween(Window.unboundedPreceding, 0)
    seen = line.withColumn("_seen", F.last("_found", ignorenulls=True).over(so_far)).where("_lookup = 0")
    return seen.select(*moments.columns, "_seen.score", "_seen.num_comments", "_seen.fetched_utc")


def daily_top_posts(archive: DataFrame, scores: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring posts per community and UTC day (score desc nulls last, then id)."""
    posts = distinct_posts(archive.select("post_id", "community", "created_utc"))
    scored = posts.join(latest_scores(scores), "post_id", "left").withColumn(
        "post_date", utc_date(F.col("created_utc")))
    top = top_per_group(scored, ["community", "post_date"], _score_order(), k, name="day_rank")
    return top.select("community", "post_date", F.col("day_rank").cast("int"), "post_id", "score")


def study_top_posts(archive: DataFrame, scores: DataFrame, pulls: DataFrame) -> DataFrame:
    """The top ``top_x`` posts per pull and UTC day by current score: the study's post list."""
    tagged = tag_pulls(archive, pulls)
    scored = tagged.join(latest_scores(scores), "post_id", "left")
    max_x = pulls.agg(F.max("top_x")).first()[0] or 0
    ranked = top_per_group(scored, ["req_name", "post_date"], _score_order(), int(max_x), name="day_rank")
    ranked = ranked.where(F.col("day_rank") <= F.col("top_x"))
    return ranked.select("req_name", "post_id", "post_date", "stickied", "created_utc_time",
                         F.col("num_comments").alias("comment_count"), "score",
                         F.col("day_rank").cast("int"), "comment_levels")


def sort_posts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Posts ordered by every key descending, nulls last (a range-partitioned global sort)."""
    return df.orderBy(*[F.col(k).desc_nulls_last() for k in keys])

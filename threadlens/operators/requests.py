"""Scoring requests: JSON payloads in, typed fields and features out, and the reverse encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from threadlens.functions.json_schemas import (HISTORY_FIELDS, REQUEST_HISTORY_FIELDS, parse_history,
                                               parse_request)
from threadlens.functions.timecols import epoch_seconds, epoch_to_timestamp, seconds_to_timestamp
from threadlens.operators.authors import COMMENT_KEY

REQUEST_FLAGS = ("no_follow", "author_verified", "over_18", "is_submitter")
# Fields a request must carry for the classifier to score it.
MODEL_REQUEST_FIELDS = ("created_utc", "author_comment_karma", "author_link_karma", "body")


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id with its typed fields.

    Redelivered requests are exact copies, so one copy per id is kept. ``parse_ok`` is
    false for empty or non-object payloads (all fields null); ``_hist`` is the parsed
    history array, null when ``recent_comments`` is missing or not a JSON array.
    """
    return parse_requests_rows(requests.dropDuplicates(["request_id"]))


def parse_requests_rows(requests: DataFrame) -> DataFrame:
    """``parse_requests`` for rows that are already one per request (no dedup step)."""
    r = requests.withColumn("_req", parse_request(F.col("payload")))
    r = r.withColumn("_hist", parse_history(F.col("_req.recent_comments"), REQUEST_HISTORY_FIELDS))
    return r.select(
        "request_id", "sent_utc", "received_utc", "payload",
        F.col("_req").isNotNull().alias("parse_ok"),
        *[F.col(f"_req.{c}").alias(c) for c in ("no_follow", "created_utc", "author_verified", "author_comment_karma",
                                                 "author_link_karma", "over_18", "is_submitter", "body")],
        "_hist")


def typed_request_view(parsed: DataFrame) -> DataFrame:
    """The public typed columns of parsed requests."""
    return parsed.select(
        "request_id", "parse_ok", "no_follow", epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
        "author_verified", "author_comment_karma", "author_link_karma", "over_18", "is_submitter", "body",
        F.when(F.col("_hist").isNotNull(), F.size("_hist")).cast("int").alias("history_size"))


def scorable(parsed: DataFrame) -> DataFrame:
    """Flag requests the model can score: a JSON object with every needed field and a history array."""
    ok = F.col("parse_ok") & F.col("_hist").isNotNull()
    for c in MODEL_REQUEST_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return parsed.withColumn("scorable", F.coalesce(ok, F.lit(False)))


def encode_requests(labelled: DataFrame) -> DataFrame:
    """Labelled comments with a parsable history, as scoring-request JSON payloads.

    ``created_utc`` is sent in seconds; ``recent_comments`` is the JSON text of the
    parsed history array, so parsing the payload returns the same fields and length.
    """
    parsed = labelled.withColumn("_hist", parse_history(F.col("recent_comments"), HISTORY_FIELDS)).where(
        F.col("_hist").isNotNull())
    payload = F.to_json(F.struct(
        F.col("no_follow"), epoch_seconds(F.col("created_utc")).alias("created_utc"), F.col("author_verified"),
        F.col("author_comment_karma"), F.col("author_link_karma"), F.col("over_18"), F.col("is_submitter"),
        F.col("body"), F.to_json(F.col("_hist")).alias("recent_comments")), {"ignoreNullFields": "false"})
    return parsed.select("author", "link_id", payload.alias("payload"))


def union_sources(labelled: DataFrame, scraped_typed: DataFrame) -> DataFrame:
    """Labelled and scraped comments by column name, one row per comment key.

    A labelled row beats a scraped one; among scraped rows the earliest known scrape wins. The
    choice is a ``min`` over a (priority, scrape time, ...) struct: a map-side aggregate.
    """
    lab = labelled.select("author", "link_id", seconds_to_timestamp("created_utc").alias("created_utc"),
                          F.lit("labelled").alias("source"), F.lit(0).alias("_prio"),
                          F.lit(None).cast("timestamp").alias("_scraped"), F.col("score").cast("double"), "body")
    scr = scraped_typed.select("author", "link_id", "created_utc", F.lit("scraped").alias("source"),
                               F.lit(1).alias("_prio"), F.col("scraped_utc").alias("_scraped"),
                               F.col("score").cast("double"), "body")
    both = lab.unionByName(scr)
    best = both.groupBy(*COMMENT_KEY).agg(F.min(F.struct("_prio", F.col("_scraped").isNull().alias("_unknown"), "_scraped", "score", "body", "source")).alias("_b"))
    return best.select(*COMMENT_KEY, "_b.source", "_b.score", "_b.body")

"""Every commenter's history features, kept current as scraped comments arrive.

A comment's features depend on its author's 25 newest comments only. The stream's state holds exactly those,
whole, for each author; a new comment pushes out the oldest, and an earlier scrape of a held comment replaces the
later one. Comments that have been pushed out can never come back, so files may arrive in any order.

Python receives rows value by value, so a comment travels and is held as its link, its time and one JSON text with
all other fields. The text is only read to decide between two scrapes of one comment.

When an author's newest comments change, their features are computed anew with the batch job's own code
and written to the feature table as the author's next revision. ``current_features`` reads each author's last.
A batch that is repeated after a failure writes the same rows again, which count once. The table and the
checkpoint belong together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from threadlens.functions.sentiment import Lexicon
from threadlens.operators.authors import COMMENT_KEY, LATEST_LIMIT, typed_comments
from threadlens.operators.history import live_features
from threadlens.streaming.requests import ROCKSDB_PROVIDER

_HELD_TYPE = "link_id string, created_us bigint, fields string"
# What a comment's JSON text holds: its scrape time, and the fields that decide between equal scrapes in order.
_FIELDS_TYPE = ("scraped_us bigint, source_file string, author_verified boolean, author_comment_karma double, "
                "author_link_karma double, num_comments double, score double, body string, downs double, "
                "num_reports double, controversiality double, ups double")
_FIELDS = dict(field.split() for field in _FIELDS_TYPE.split(", "))
_HeldComment = Row("author", "link_id", "created_us", "fields")


def precedence(fields: str) -> tuple:
    """Smaller for the scrape to keep of one comment: the earliest, a known time before a missing one."""
    found = json.loads(fields)
    values = [found.get(name) for name in _FIELDS]
    # JSON has no NaN or infinity: such numbers are written as text.
    values = [float(v) if v is not None and kind == "double" else v for v, kind in zip(values, _FIELDS.values())]
    return values[0] is None, *((value is not None, value) for value in values)


def newest(comments: dict[tuple, str], limit: int) -> dict[tuple, str]:
    """The ``limit`` newest of ``comments``, which are keyed by link and time; ties go to the smaller link."""
    order = sorted(comments, key=lambda k: (k[1] is None, -(k[1] or 0), k[0] is None, k[0] or ""))
    return {key: comments[key] for key in order[:limit]}


class NewestComments(StatefulProcessor):
    """Holds each author's newest comments and returns them all whenever one of them changes."""

    def __init__(self, limit: int = LATEST_LIMIT):
        self._limit = limit

    def init(self, handle) -> None:
        self._state = handle.getListState("newest", _HELD_TYPE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = {(link, created): fields for link, created, fields in self._state.get()}
        held = dict(before)
        for _, link, created, fields in rows:
            known = held.get((link, created))
            if known is None or (fields != known and precedence(fields) < precedence(known)):
                held[link, created] = fields
            if len(held) > 10 * self._limit:  # a busy author's rows pass through in bounded memory
                held = newest(held, self._limit)
        held = newest(held, self._limit)
        if held != before:
            self._state.put([(*comment, fields) for comment, fields in held.items()])
            for comment, fields in held.items():
                yield _HeldComment(key[0], *comment, fields)

    def close(self) -> None:
        pass


def start_author_features(stream: DataFrame, lexicon: Lexicon, table_path: str, checkpoint: str,
                          limit: int = LATEST_LIMIT, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Keep the feature table at ``table_path`` current with the scraped comments of ``stream``."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    typed = typed_comments(stream).withColumn("scraped_us", F.unix_micros("scraped_utc"))
    arrived = typed.select("author", "link_id", F.unix_micros("created_utc").alias("created_us"),
                           F.to_json(F.struct(*_FIELDS)).alias("fields"))
    changed = arrived.groupBy("author").transformWithState(NewestComments(limit), f"author string, {_HELD_TYPE}", "Update", "None")

    def revise(rows: DataFrame, batch: int) -> None:
        comments = rows.select("author", "link_id", F.timestamp_micros("created_us").alias("created_utc"),
                               F.from_json("fields", _FIELDS_TYPE).alias("fields")).select(
            "author", "link_id", "created_utc", "fields.*").drop("scraped_us", "source_file", "downs", "num_reports")
        features = live_features(comments, lexicon).withColumn("revision", F.lit(batch).cast("long"))
        features.write.mode("append").parquet(table_path)

    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(revise)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def current_features(spark: SparkSession, table_path: str) -> DataFrame:
    """The feature table as it stands: the last revision of each author's rows."""
    rows = spark.read.parquet(table_path)
    last = rows.groupBy("author").agg(F.max("revision").alias("revision"))
    # With the revision in the key, repeated rows are found where the join has put them.
    return rows.join(last, ["author", "revision"]).dropDuplicates([*COMMENT_KEY, "revision"]).drop("revision")

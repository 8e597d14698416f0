"""Incremental ingest of scraped comments into a clean table with one row per comment key.

Scrape files landing in a folder are read as a stream. Each micro-batch is typed (header
lines and nameless rows dropped) and reduced to the earliest scrape per (author, link_id,
created_utc) with a map-side ``min`` aggregate. Of those, the rows whose key is new, or whose
scrape is earlier than every stored one, are appended. ``stored_comments`` reads the table and
keeps the earliest scrape of each key, so the order in which files arrive does not matter.

The table is laid out by month of ``created_utc``, and a batch is compared only with the months
it holds. The stream's checkpoint records which files were processed; a replayed batch, or a
second run over the same files, adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators.authors import COMMENT_KEY, dedup_comments, typed_comments
from threadlens.sources.tables import path_exists

INGEST_COLUMNS = ["author", "link_id", "created_utc", "author_verified", "author_comment_karma", "author_link_karma",
                  "num_comments", "score", "body", "downs", "num_reports", "controversiality", "ups", "scraped_utc",
                  "source_file"]
STORED_SCHEMA = """author string, link_id string, created_utc timestamp, author_verified boolean,
    author_comment_karma double, author_link_karma double, num_comments double, score double, body string,
    downs double, num_reports double, controversiality double, ups double, scraped_utc timestamp,
    source_file string, created_month string"""


def earliest_scrapes(batch: DataFrame) -> DataFrame:
    """The earliest scrape per comment key in ``batch``, with the month folder it belongs to."""
    month = F.coalesce(F.date_format("created_utc", "yyyy-MM"), F.lit("unknown"))
    return dedup_comments(typed_comments(batch)).select(*INGEST_COLUMNS, month.alias("created_month"))


def new_rows(best: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``best`` that no row of ``stored`` with the same key precedes or equals in scrape time."""
    old = stored.select(*[F.col(k).alias(f"_old_{k}") for k in [*COMMENT_KEY, "scraped_utc"]])
    same = reduce(lambda a, b: a & b, [best[k].eqNullSafe(old[f"_old_{k}"]) for k in COMMENT_KEY])
    not_later = best["scraped_utc"].isNull() | F.coalesce(old["_old_scraped_utc"] <= best["scraped_utc"], F.lit(False))
    return best.join(old, same & not_later, "left_anti")


def append_batch(batch: DataFrame, table_path: str) -> None:
    """Append what ``batch`` adds to the table at ``table_path``."""
    spark = batch.sparkSession
    best = earliest_scrapes(batch)
    if path_exists(spark, table_path):
        months = [r.created_month for r in best.select("created_month").distinct().collect()]
        stored = spark.read.schema(STORED_SCHEMA).parquet(table_path).where(F.col("created_month").isin(months))
        best = new_rows(best, stored)
    best.hint("rebalance", F.col("created_month")).write.mode("append").partitionBy("created_month").parquet(table_path)


def stored_comments(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean comment table: the earliest stored scrape of each comment key."""
    return dedup_comments(spark.read.schema(STORED_SCHEMA).parquet(table_path).select(*INGEST_COLUMNS))


def start_ingest(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append what ``stream`` adds to the table at ``table_path``."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
                    .foreachBatch(lambda df, _batch_id: append_batch(df, table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()

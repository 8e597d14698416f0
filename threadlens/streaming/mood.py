"""Daily comment volume and mood per community, kept current as comments arrive.

New comment files are read as a stream. Its state holds one running total per community and UTC day, however
many comments there are. After each micro-batch the totals that changed are written to the daily table as
a new revision; ``daily_mood`` reads the last revision of each day. A batch that is repeated after a failure
writes the same totals again, so nothing is lost or counted twice. A late comment changes its own day.

The table and the checkpoint belong together: use both again to go on, or neither to start anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.functions.sentiment import Lexicon, polarity
from threadlens.functions.timecols import utc_date

DAY = ["community", "comment_date"]
REVISIONS = ("community string, comment_date date, comments bigint, polarity_sum double, negative_comments bigint, "
             "revision bigint")
ROUNDING = 1e-12  # polarities this close to 0 are 0


def daily_totals(comments: DataFrame, posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Comments, summed polarity and negative comments per community and UTC day.

    ``posts`` gives each post's community; comments on other posts are left out.
    """
    community = posts.select("post_id", "community").dropDuplicates(["post_id"])
    scored = comments.select("post_id", utc_date("created_utc").alias("comment_date"), polarity("body", lexicon).alias("_polarity"))
    return scored.join(community, "post_id").groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("comments"), F.sum("_polarity").alias("polarity_sum"),
        F.count_if(F.col("_polarity") < -ROUNDING).alias("negative_comments"))


def start_daily_mood(stream: DataFrame, posts: DataFrame, lexicon: Lexicon, table_path: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the daily table at ``table_path`` current with the comments of ``stream``."""
    def revise(totals: DataFrame, batch: int) -> None:
        # The totals are few, so they are gathered in few files, but only after many tasks have updated the state.
        totals.withColumn("revision", F.lit(batch).cast("long")).hint("rebalance").write.mode("append").parquet(table_path)

    writer = (daily_totals(stream, posts, lexicon).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(revise))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def daily_mood(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily table as it stands: volume, mean polarity and negative comments per community and day."""
    rows = spark.read.schema(REVISIONS).parquet(table_path)
    last = rows.groupBy(*DAY).agg(F.max_by(F.struct("comments", "polarity_sum", "negative_comments"), "revision").alias("_last"))
    return last.select(*DAY, "_last.comments", (F.col("_last.polarity_sum") / F.col("_last.comments")).alias("avg_polarity"),
                       "_last.negative_comments")

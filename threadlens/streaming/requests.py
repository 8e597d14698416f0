"""Scoring requests as they arrive, exactly once per request, across restarts.

New request files landing in a folder are read as a stream. Redelivered requests are
exact copies, so a stateful ``dropDuplicates`` on ``request_id`` (state kept in the
checkpoint, RocksDB-backed) lets each id through once, however late it arrives: no
watermark, so nothing is dropped for lateness. Each surviving request is scored by the
per-row verdict step shared with the batch job, and appended to a Parquet sink whose
commit log lives in the checkpoint, so a restart neither loses nor repeats rows.
Requests that cannot be scored keep their payload there: they are the quarantine.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.functions.sentiment import Lexicon
from threadlens.plans.scoring import QUARANTINE_COLUMNS, VERDICT_COLUMNS, verdicts

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_scoring(stream: DataFrame, lexicon: Lexicon, model: PipelineModel, table_path: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None,
                  state_store_provider: str | None = ROCKSDB_PROVIDER) -> StreamingQuery:
    """Start the query that appends every new request's verdict to the table at ``table_path``."""
    if state_store_provider:
        stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", state_store_provider)
    scored = verdicts(stream.dropDuplicates(["request_id"]), lexicon, model)
    kept = scored.withColumn("payload", F.when(~F.col("scorable"), F.col("payload")))
    writer = kept.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "1 minute"}
    return writer.trigger(**trigger).start(table_path)


def stored_verdicts(spark: SparkSession, table_path: str) -> DataFrame:
    """The verdict of every request scored so far."""
    return spark.read.parquet(table_path).select(*VERDICT_COLUMNS)


def quarantined_requests(spark: SparkSession, table_path: str) -> DataFrame:
    """The requests that could not be scored, with their payload."""
    return spark.read.parquet(table_path).where(~F.col("scorable")).select(*QUARANTINE_COLUMNS)


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to process everything present, and raise their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

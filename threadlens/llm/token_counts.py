"""Token totals by source, language and tokenizer version, kept up to date by batches of changes.

A change inserts or deletes a document's count with sign +1 or -1; a revised count is a delete of the old
one and an insert of the new one. Each batch is summed before it is stored, so totals are sums of small
tables. Storage only grows: an attempt writes its sums under its own name and then a commit record, and of
several commits of one batch the first counts. A repeated or half-finished batch changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from threadlens.llm.pieces import tokenizer_pieces
from threadlens.llm.slices import text_slices

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer_path: str, tokenizer: str) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``lang``, ``text``) as inserts, with ``n_tokens`` by one tokenizer
    version. A null text counts as a document without tokens; null sources and languages are groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = tokenizer_pieces(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch, "text"):
                _, lengths = pieces.encode_texts(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.select(["doc_id", "source", "lang"]).columns, pa.array(lengths, pa.int64())],
                                                 names=["doc_id", "source", "lang", "n_tokens"])
        pieces.forget()

    texts = docs.select(F.col("doc_id").cast("long"), "source", "lang", F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(run, "doc_id bigint, source string, lang string, n_tokens bigint")
    return counted.withColumn("tokenizer", F.lit(tokenizer)).withColumn("sign", F.lit(1))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace the counts ``old`` by ``new`` (both as ``count_tokens`` returns them)."""
    return old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))


def commit_batch(changes: DataFrame, root: str, batch_id: str) -> None:
    """Add the signed ``changes`` (``source``, ``lang``, ``tokenizer``, ``sign``, ``n_tokens``) below ``root``
    as batch ``batch_id``. Committing a batch again has no effect on the totals."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    sums = changes.groupBy(*GROUP).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
    sums.withColumn("attempt", F.lit(attempt)).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/sums")
    commit = changes.sparkSession.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
    commit.write.mode("append").parquet(f"{root.rstrip('/')}/commits")


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version; groups that are empty drop out."""
    first = spark.read.parquet(f"{root.rstrip('/')}/commits").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    sums = spark.read.parquet(f"{root.rstrip('/')}/sums").join(first.select("attempt"), "attempt", "left_semi")
    return sums.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents <> 0 or tokens <> 0")

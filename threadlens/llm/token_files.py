"""Documents as compressed token ids: files of coded blocks, written and read in parallel.

A file row is a run of whole documents in ascending id order. Its ids are cut into blocks that are coded
and checksummed on their own (``range_coder``), so a damaged block is noticed and costs no other block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from threadlens.llm.pieces import tokenizer_pieces
from threadlens.llm.range_coder import BLOCK_IDS, LANES, decode_blocks, encode_blocks
from threadlens.llm.slices import text_slices

ROW_IDS = 32 * BLOCK_IDS
ROW = ("part int, ids_before bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
       "blocks array<struct<n_ids: int, crc32: bigint, code: binary>>")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order to ``path``.

    Each document's ids end with ``end_id``. A null text is empty; rows without an id come first; rows that
    repeat an id stay, next to each other. Other columns are ignored. Ids must be below 65,536.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(_encoder(tokenizer_path, end_id), ROW).write.parquet(path)


def _encoder(tokenizer_path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, before = tokenizer_pieces(tokenizer_path), TaskContext.get().partitionId(), 0
        rows: list[tuple[list, list[int], np.ndarray]] = []
        held: tuple[list, list[int], list[np.ndarray]] = ([], [], [])

        def coded() -> pa.RecordBatch:
            nonlocal before, rows
            blocks = [ids[i:i + BLOCK_IDS] for _, _, ids in rows for i in range(0, len(ids), BLOCK_IDS)]
            codes = iter(zip(blocks, encode_blocks(blocks)))
            out = []
            for doc_ids, lengths, ids in rows:
                own = [next(codes) for _ in range(0, len(ids), BLOCK_IDS)]
                out.append({"part": part, "ids_before": before, "n_ids": len(ids), "doc_ids": doc_ids,
                            "doc_lengths": lengths, "blocks": [
                                {"n_ids": len(b), "crc32": zlib.crc32(b.astype("<u4").tobytes()), "code": c}
                                for b, c in own]})
                before += len(ids)
            rows = []
            return pa.RecordBatch.from_pylist(out, schema=_ROW_ARROW)

        for batch in batches:
            for part_of in text_slices(batch, "text"):
                ids, lengths = pieces.encode_texts(part_of.column("text").to_pylist())
                ends = np.cumsum(lengths)
                ids = np.insert(ids, ends, end_id)
                if len(ids) and int(ids.max()) >= 1 << 16:
                    raise ValueError("token ids of 65,536 and more are not supported")
                ends += np.arange(1, len(ends) + 1)
                begin = 0
                for doc_id, length, end in zip(part_of.column("doc_id").to_pylist(), (lengths + 1).tolist(), ends.tolist()):
                    held[0].append(doc_id)
                    held[1].append(length)
                    if end - begin + sum(map(len, held[2])) >= ROW_IDS:
                        rows.append((held[0], held[1], np.concatenate([*held[2], ids[begin:end]]).astype(np.uint16)))
                        held, begin = ([], [], []), end
                held[2].append(ids[begin:])
                if sum(len(r[2]) for r in rows) >= LANES * BLOCK_IDS:
                    yield coded()
        if held[0]:
            rows.append((held[0], held[1], np.concatenate(held[2]).astype(np.uint16)))
        pieces.forget()
        if rows:
            yield coded()

    return encode


_ROW_ARROW = pa.schema([
    ("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())),
    ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("crc32", pa.int64()), ("code", pa.binary())])))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit integers). Fails on a block whose ids do not match its checksum."""
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")
    placed = rows.join(F.broadcast(parts.select("part", before.alias("part_start"))), "part")  # a row per write task
    return placed.select((F.col("part_start") + F.col("ids_before")).alias("start"), "doc_ids", "doc_lengths",
                         "blocks").mapInArrow(_decode, "doc_id bigint, start bigint, ids binary")


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        per_call = max(1, LANES * BLOCK_IDS // ROW_IDS)
        for i in range(0, batch.num_rows, per_call):
            rows = batch.slice(i, per_call).to_pylist()
            blocks = [b for r in rows for b in r["blocks"]]
            ids = decode_blocks([b["code"] for b in blocks], [b["n_ids"] for b in blocks])
            wide = [x.astype("<u4").tobytes() for x in ids]
            for b, x in zip(blocks, wide):
                if zlib.crc32(x) != b["crc32"]:
                    raise ValueError("a block of token ids does not match its checksum")
            own, doc_ids, starts, out = iter(wide), [], [], []
            for r in rows:
                data, at = b"".join(next(own) for _ in r["blocks"]), 0
                for doc_id, length in zip(r["doc_ids"], r["doc_lengths"]):
                    doc_ids.append(doc_id)
                    starts.append(r["start"] + at)
                    out.append(data[4 * at:4 * (at + length)])
                    at += length
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                                              pa.array(out, pa.binary())], names=["doc_id", "start", "ids"])

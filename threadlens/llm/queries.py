"""Each corpus operator applied to its whole table with production parameters.

Every function takes the session and the folder that holds the tables as ``{name}.parquet``. Tokenizer
files come from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadlens.llm import (byte_bpe, byte_repeats, collocations, embedding_dedup, language_id, line_dedup, ngram_join,
                            packing, substring_dedup, token_alignment, token_counts, token_files)
from threadlens.session import work_path
from threadlens.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed 2048-token sequences."""
    pieces = packing.pack_documents(read_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def coded_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as coded token files, read them back and describe each document from them."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    docs = token_files.read_token_files(spark, path)
    return docs.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 words that an earlier document holds are removed."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    kept = substring_dedup.remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates (80% common 5-word shingles) of each document."""
    return ngram_join.join_similar(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the three quarters that are not held out."""
    docs = read_table(spark, base_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.fit_languages(docs.where(~F.col("held_out")))
    return language_id.predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def repeated_line_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the multi-line blocks that occur earlier in the corpus."""
    return line_dedup.remove_repeated_chunks(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links and groups (cosine 0.95) among all embeddings."""
    return embedding_dedup.near_duplicates(read_table(spark, base_dir, "embeddings"))


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and tokens per source and language, from a rollup that takes the corpus in as one batch."""
    root = work_path(spark, "token-totals")
    tokenizer = "byte_bpe_50k"
    inserts = token_counts.count_tokens(read_table(spark, base_dir, "documents"), _tokenizer(f"{tokenizer}.json"), tokenizer)
    token_counts.commit_batch(inserts, root, "documents")
    return token_counts.totals(spark, root)


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded by merge ranks and decoded again."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, base_dir, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps once every run of 100 bytes that starts earlier in the corpus is removed."""
    kept = byte_repeats.remove_repeated_bytes(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a byte-fallback BPE vocabulary match in every document."""
    docs = read_table(spark, base_dir, "documents")
    return token_alignment.align_tokenizers(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")).drop("groups")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most above chance."""
    return collocations.mine_collocations(read_table(spark, base_dir, "documents"))

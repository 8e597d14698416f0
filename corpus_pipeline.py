"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists its steps in order. Each takes the session, the documents its predecessor kept and the
folder of the input tables, and returns documents again; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadlens.llm import language_id, line_dedup, ngram_join, packing, substring_dedup
from threadlens.llm.slices import free_name
from threadlens.session import work_path


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The same columns with a new ``text`` and, where present, its length in ``n_chars``."""
    changed = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _aside(docs: DataFrame, *made: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its own columns of the names that a step makes under other names, and the way back."""
    other = {c: free_name(docs.columns, c) for c in docs.columns if c.lower() in made}
    return docs.withColumnsRenamed(other), {v: k for k, v in other.items()}


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in some language; texts that are null or have no letter go."""
    model = language_id.fit_languages(docs)
    if not model.languages:  # without a labelled text, having letters is all that can be told
        return docs.where(language_id.has_letter(F.col("text")))
    own, back = _aside(docs, "lang_pred", "score")
    predicted = language_id.predict_languages(own, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return predicted.select(own.columns).withColumnsRenamed(back)


def first_line_chunks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut blocks of lines that an earlier document holds; a document left without text goes."""
    own, back = _aside(docs, "n_lines", "n_removed_lines")
    kept = line_dedup.remove_repeated_chunks(own)
    kept = kept.where((F.col("n_removed_lines") == 0) | (F.trim("text") != ""))
    return _with_text(kept.select(own.columns).withColumnsRenamed(back), F.col("text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and documents without an id."""
    later = ngram_join.join_similar(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds; a document left without words goes."""
    own, back = _aside(docs, "kept_text", "n_words", "n_removed")
    kept = substring_dedup.remove_repeated_passages(own).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _with_text(kept, text).select(own.columns).withColumnsRenamed(back)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, placed in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("line_dedup", first_line_chunks),
    ("near_duplicates", one_of_each_group),
    ("passages", first_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each stage's result to the session's shared folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

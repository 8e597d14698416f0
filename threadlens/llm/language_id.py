"""Language identification with a string kernel.

Two texts are as alike as the byte n-grams of one to four bytes that occur in both (presence, not counts),
relative to the sizes of both n-gram sets. Kernel ridge regression learns one score per language against
the rest, in the space that a few landmark texts span (Nyström). As the kernel is a product of presence
vectors, landmarks and coefficients fold into one matrix, and a batch of texts is scored by one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from threadlens.llm.slices import free_name, text_slices
from threadlens.operators.common import broadcast_if_small

LONGEST_GRAM = 4
DIMENSIONS = 1 << 14
TEXTS_PER_LANGUAGE = 500
LANDMARKS_PER_LANGUAGE = 64
RIDGE = 1e-2
UNDETERMINED = "und"
_SLICE_BYTES = 1_000_000
_MIX = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # one row per n-gram hash, one column per language


def presence(texts: pa.Array) -> np.ndarray:
    """Which hashed n-grams each text has, as rows of 0 and 1."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if offsets[-1] == offsets[0]:
        return out
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * DIMENSIONS, np.diff(offsets))
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        gram = (gram[:len(data) - n + 1] << np.uint32(8)) | data[n - 1:]
        if not len(gram):
            break
        inside = row[n - 1:] == row[:len(gram)]
        hashed = ((gram + np.uint32(n)) * _MIX) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
        out.ravel()[(row[:len(gram)] + hashed)[inside]] = 1
    return out


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE,
                  landmarks_per_language: int = LANDMARKS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Fits on at most ``texts_per_language`` texts of each language, drawn by a hash of their id; rows with a
    null text or language are left out, as are those labelled ``und``, which is no language. Only the drawn
    texts' n-gram sets reach the driver.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text is not null and length(text) > 0").where(
        F.col("lang") != UNDETERMINED)
    ids = usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("_hash"))
    sizes = broadcast_if_small(ids.groupBy(F.col("lang").alias("_of")).agg(F.count("*").alias("_size")))
    # The smallest hashes win. They lie in the first part of the hash range, over twice as wide as needed on
    # average, so a frequent language does not bring all its ids to one task.
    low = F.col("_hash") / 2.0**64 + 0.5 <= (2.0 * texts_per_language + 50) / F.col("_size")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_hash", "doc_id"))
    drawn = ids.join(sizes, (F.col("lang") == F.col("_of")) & low).select("doc_id", "lang", rank.alias("_rank")).where(
        F.col("_rank") <= texts_per_language)
    drawn = F.broadcast(drawn.select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang"), "_rank"))  # bounded draw
    texts = usable.join(drawn, (F.col("doc_id") == F.col("_id")) & (F.col("lang") == F.col("_lang")))
    rows = texts.select("lang", "_rank", "text").mapInArrow(_grams_of_texts, "lang string, rank int, grams binary").collect()
    rows.sort(key=lambda r: (r["lang"], r["rank"]))
    if not rows:
        return LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32))
    grams = np.array([np.unpackbits(np.frombuffer(r["grams"], np.uint8)) for r in rows], np.float32)
    grams /= np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))
    languages = sorted({r["lang"] for r in rows})
    landmarks = grams[[r["rank"] <= landmarks_per_language for r in rows]]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    strong = values > 1e-6 * values.max()
    to_space = vectors[:, strong] / np.sqrt(values[strong])
    mapped = (grams @ landmarks.T) @ to_space
    truth = np.array([[1.0 if r["lang"] == x else -1.0 for x in languages] for r in rows])
    weight = 1 / np.array([sum(r["lang"] == q["lang"] for q in rows) for r in rows])  # languages count alike
    ridge = RIDGE * np.eye(mapped.shape[1])
    solved = np.linalg.solve(mapped.T @ (mapped * weight[:, None]) + ridge, mapped.T @ (truth * weight[:, None]))
    return LanguageModel(languages, (landmarks.T @ (to_space @ solved)).astype(np.float32))


def _grams_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", _SLICE_BYTES):
            packed = np.packbits(presence(part.column("text")).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("_rank"), pa.array(
                [r.tobytes() for r in packed], pa.binary())], names=["lang", "rank", "grams"])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text if nothing was learnt.
    Columns of ``docs`` with those two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.schema.add("lang_pred", "string").add("score", "double")
    letter = free_name(docs.columns, "_letter")
    return docs.withColumn(letter, has_letter(F.col("text"))).mapInArrow(_predictor(model, letter), schema)


def _predictor(model: LanguageModel, letter_name: str):
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                best, score = np.full(part.num_rows, len(model.languages)), np.zeros(part.num_rows)
                if model.languages:
                    grams = presence(part.column("text"))
                    margins = grams @ model.weights / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))
                    letter = part.column(letter_name).to_numpy(zero_copy_only=False)
                    best = np.where(letter, margins.argmax(axis=1), best)
                    score = np.where(letter, np.clip((margins.max(axis=1) + 1) / 2, 0, 1), 0.0).astype(np.float64)
                columns = [(c, n) for c, n in zip(part.columns, part.schema.names) if n != letter_name]
                yield pa.RecordBatch.from_arrays([*[c for c, _ in columns], pa.array(names[best], pa.string()), pa.array(score)],
                                                 names=[*[n for _, n in columns], "lang_pred", "score"])
    return run

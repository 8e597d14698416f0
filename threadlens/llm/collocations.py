"""Phrases whose words occur together far more often than their parts would by chance.

Every sequence of up to five words gets a polynomial fingerprint. Tasks exchange fingerprints with their
counts; only sequences whose fingerprint is frequent are looked up again in the texts, compared with each
other byte by byte and written out as phrases, whose counts are then exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadlens.llm.exchange import Buckets, among, keys_of, known_keys
from threadlens.llm.pieces import gather_runs
from threadlens.llm.slices import text_slices
from threadlens.llm.words import Words, hash_windows, hash_words, scramble
from threadlens.operators.ranking import top_per_group
from threadlens.session import checkpoint_dir

LONGEST = 5
LEAST = 100
TOP = 2000
NO_LANGUAGE = "und"
_COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])
# Characters that end a run of words: . , ; : ! ? and line breaks (line feed to carriage return).
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[ord(c) for c in ".,;:!?\v\f\r"]] = 10


def _runs(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of all runs of ``texts``, the bytes they point into, and the text of each run."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _PLAIN[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    cuts = np.union1d(offsets, np.flatnonzero(data == 10))
    runs = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return hash_words(runs), data, np.searchsorted(offsets, cuts[:-1], side="right") - 1


def _sequences(table: pa.Table, longest: int) -> Iterator[tuple]:
    """Per slice of texts and length: fingerprints, index of the first word, language; then the slice itself."""
    for batch in table.combine_chunks().to_batches():
        for part in text_slices(batch, "text"):
            words, data, text = _runs(part.column("text"))
            languages = part.column("lang").dictionary_encode()
            names = languages.dictionary.to_pylist()
            seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in names], np.uint64)
            language = languages.indices.to_numpy()[text]
            for size in range(1, longest + 1):
                hashes, at, run = hash_windows(words, size)
                yield scramble(hashes + seeds[language[run]]), at, language[run], size, words, data, names


def _phrases(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Occurrences grouped by equal bytes: index of one of them, and how many there are. Occurrences that
    differ from the first one with their fingerprint (by blanks, or by chance) come alone."""
    order = np.argsort(hashes, kind="stable")
    opens = np.append(True, hashes[order][1:] != hashes[order][:-1])[:len(order)]
    group = np.cumsum(opens) - 1
    first = order[np.flatnonzero(opens)][group]
    length = (end - begin)[order]
    same = length == (end - begin)[first]
    checked = np.flatnonzero(same)
    a = gather_runs(data, begin[order][checked], length[checked])
    b = gather_runs(data, begin[first][checked], length[checked])
    if len(checked):
        same[checked] = np.add.reduceat(a != b, np.cumsum(length[checked]) - length[checked], dtype=np.int64) == 0
    counts = np.bincount(group[same], minlength=int(opens.sum()))
    yield from zip(order[np.flatnonzero(opens)].tolist(), counts.tolist())
    yield from ((i, 1) for i in order[~same].tolist())


def count_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of every phrase of up to ``longest`` words that occurs
    ``least`` times or more (at most 255) in a language, overlaps included.

    Words are lower-cased (A-Z) and separated by spaces and tabs; ``.,;:!?`` and line breaks end a run of
    words that phrases lie in. An empty phrase of 0 words counts all words of its language. Null texts are
    empty and a null ``lang`` is ``und``. Repeated rows count each time; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    buckets = Buckets(texts)
    bits, ranges = buckets.bits, buckets.ranges
    answers = buckets.frequent(lambda table: (s[0] for s in _sequences(table, longest)), least)

    def count(table: pa.Table, answered: pa.Table) -> pa.Table:
        known, found = known_keys(answered), Counter()
        for hashes, at, language, size, words, data, names in _sequences(table, longest) if len(table) else ():
            if size == 1:
                found.update({(0, name, "", 0): n for name, n in zip(names, np.bincount(language, minlength=len(names)).tolist())})
            kept = among(keys_of(hashes, bits), known)
            hashes, at, language = hashes[kept], at[kept], language[kept]
            begin, end, target = words.begin[at], words.end[at + size - 1], hashes % np.uint64(ranges)
            for i, n in _phrases(hashes, begin, end, data):
                phrase = b" ".join(data[begin[i]:end[i]].tobytes().split()).decode()
                found[int(target[i]), names[language[i]], phrase, size] += n
        rows = sorted((*key, n) for key, n in found.items())
        columns = [*zip(*rows)] or [()] * 5
        targets = np.array(columns[0], np.int32)
        opens = np.flatnonzero(np.diff(targets, prepend=-1))
        phrases = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns[1:], _COUNTED)], fields=[*_COUNTED])
        return pa.table([pa.array(targets[opens]), pa.ListArray.from_arrays(pa.array([*opens, len(rows)], pa.int32()), phrases)],
                        names=["range", "found"])

    def add(table: pa.Table) -> pa.Table:
        found = pa.Table.from_struct_array(pa.chunked_array([c.flatten() for c in table.column("found").chunks]))
        total = found.group_by(["lang", "phrase", "words"]).aggregate([("n", "sum")]).rename_columns(_COUNTED.names)
        return total.filter((pc.field("n") >= least) | (pc.field("words") == 0))

    counted = buckets.docs.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
        count, from_arrow_schema(pa.schema([("range", pa.int32()), ("found", pa.list_(pa.struct([*_COUNTED])))])))
    return counted.groupBy("range").applyInArrow(add, from_arrow_schema(_COUNTED))


def _part(first, length):
    """Words ``first`` (from 1) and on of the column ``phrase``."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def mine_collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how far they exceed chance.

    ``a`` is a phrase's count and ``n`` the number of words of its language. Cut after some word, its parts
    occur ``l`` and ``r`` times; ``score`` is ``floor(1000 * a * n / (l * r))`` at the cut where it is lowest.
    Phrases that only occur inside a longer frequent one are left out. Ties go to the more frequent phrase,
    then to the smaller in byte order. ``count_phrases`` says what counts as a phrase.
    """
    checkpoint_dir(docs.sparkSession)
    counts = count_phrases(docs, least, longest).checkpoint()
    total = counts.where("words = 0").select("lang", F.col("n").alias("_words"))
    parts = counts.where("words > 0").select("lang", F.col("phrase").alias("_part"), F.col("n").alias("_n"))
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("*", _part(F.lit(1), F.col("cut")).alias("_left"), _part(F.col("cut") + 1, F.col("words")).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("_part").alias(side), F.col("_n").alias(name)), ["lang", side])
    cuts = cuts.join(total, "lang").selectExpr(
        "lang", "phrase", "a", "_words as n",
        "struct((1000BD * cast(a as decimal(17,0)) * cast(_words as decimal(17,0))) "
        "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0))) as score, cut, l, r) as best")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min("best").alias("best"))

    spans = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> "
                   "array_join(slice(split(phrase, ' '), i, k), ' '))))")
    inside = found.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("_longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where("_longer is null or _longer < a").select(
        "lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    ranked = top_per_group(kept, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

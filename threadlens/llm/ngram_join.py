"""Join documents whose sets of word n-grams overlap, by T-occurrence search over inverted lists.

1. Every document's distinct n-grams are hashed and dealt to buckets; a bucket's sorted entries are its
   inverted lists. Only n-grams that occur in two documents go on, with the length of their list.
2. A document with too few shared n-grams for any partner drops out. Equal sets are represented by one.
3. Two similar documents share one of their rarest n-grams (all but the required overlap, plus one). Each
   such short list yields candidates: first its most central document with the others, then, between documents
   that are not connected yet, the remaining pairs.
4. Each query document is searched against the inverted lists of its candidates with DivideSkip: short
   lists are merged with a heap, long ones probed by binary search, until the overlap is proved or refuted.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from threadlens.llm import postings
from threadlens.operators.components import components
from threadlens.llm.slices import text_slices
from threadlens.llm.words import WORD_SLICE, hash_windows, hash_words, scramble
from threadlens.session import work_path

NGRAM = 5
SIMILARITY_PERCENT = 80
CANDIDATES_PER_SEARCH = 1_000
_SETS = "doc_id bigint, n_shingles bigint, digest binary, shared binary, n_shared bigint"
_LIST_ENTRY = np.dtype([("docs", "<u4"), ("hash", "<u8")])


def join_similar(docs: DataFrame, ngram: int = NGRAM, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per ``doc_id`` of ``docs``: ``n_shingles`` and ``component_id``.

    Words are lower-cased (A-Z). A document's set holds its distinct runs of ``ngram`` words, or its whole
    text if it has fewer. Documents link when ``100 * shared >= percent * all`` n-grams of both;
    ``component_id`` is the smallest id reachable by links. A null text or one without words links with
    nothing. Rows that repeat an id are one document with the n-grams of all of them; rows without an id are
    left out; other columns are ignored.
    """
    spark = docs.sparkSession
    buckets = postings.bucket_count(spark)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    path = work_path(spark, "ngram-sets")
    entries = texts.mapInArrow(_entries(ngram, buckets), postings.ENTRIES)
    lists = postings.by_bucket(entries, buckets).mapInArrow(_lists(buckets), postings.ENTRIES)
    postings.by_bucket(lists, buckets).mapInArrow(_sets(percent), _SETS).write.parquet(path)
    per_doc = spark.read.parquet(path)
    able = per_doc.where("shared is not null")
    equal = able.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    copies = able.join(equal.withColumnRenamed("doc_id", "first_id"), ["digest", "n_shingles"]).select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    sets_path = work_path(spark, "ngram-candidates")
    equal.select("doc_id").join(able, "doc_id").select("doc_id", "n_shingles", "n_shared", "shared").write.parquet(sets_path)
    sets = spark.read.parquet(sets_path)

    rare_path = work_path(spark, "ngram-short-lists")
    sets.mapInArrow(_rarest(percent), "doc_id bigint, n bigint, n_shared bigint, room bigint, gram bigint").write.parquet(rare_path)
    rare = spark.read.parquet(rare_path)
    # The member with the fewest n-grams of its own is the likeliest to be similar to all others.
    central = F.min(F.struct((1 - F.col("n_shared") / F.col("n")).alias("own_share"), "doc_id", "n", "room"))
    heads = rare.groupBy("gram").agg(central.alias("c"), F.count("*").alias("size")).where("size > 1").select(
        "gram", F.col("c.doc_id").alias("head"), F.col("c.n").alias("x_n"), F.col("c.room").alias("x_room"))
    # At the first n-gram that two documents share, the n-grams from there on must make up the overlap.
    enough = (100 + percent) * F.least("room", "x_room") >= percent * (F.col("n") + F.col("x_n"))
    listed = rare.join(heads, "gram")
    near = listed.where("doc_id <> head").where(enough).select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _checkpoint(_search(near, sets, percent))

    joined = components(links)
    at = listed.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").join(
        joined.select(F.col("id").alias("head"), F.col("component_id").alias("head_component")), "head", "left").select(
        "gram", "doc_id", "n", "room", F.coalesce("component_id", "doc_id").alias("own"),
        F.coalesce("head_component", "head").alias("main"), "head")
    at = _checkpoint(at)
    apart = at.where("own <> main").select("gram", *[F.col(c).alias(f"x_{c}") for c in ("doc_id", "n", "room", "own")])
    rest = (apart.join(at.where("doc_id <> head"), "gram").where("x_own <> own")
            .where("own = main or x_doc_id < doc_id")
            .where(enough)
            .select(F.least("x_doc_id", "doc_id").alias("a"), F.greatest("x_doc_id", "doc_id").alias("b")).distinct())
    more = _search(rest, sets, percent)
    whole = components(links.union(more).union(copies))
    return per_doc.join(whole, per_doc.doc_id == whole.id, "left").select(
        "doc_id", F.col("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def _entries(ngram: int, buckets: int):
    """The n-gram entries of every document, and a row per document with its set's size and digest."""
    def hashed(batches: Iterator[pa.RecordBatch], about: list[pa.RecordBatch]):
        for batch in batches:
            for part in text_slices(batch, "text", WORD_SLICE):
                doc_ids = part.column("doc_id").to_numpy()
                words = hash_words(part.column("text"), lower=True)
                hashes, _, text = hash_windows(words, ngram)
                first = np.searchsorted(text, np.arange(len(doc_ids) + 1))
                sets = []
                for i, n in enumerate(np.diff(words.first).tolist()):
                    if 0 < n < ngram:  # a short text's one n-gram: all its words, told apart by their number
                        whole, _, _ = hash_windows(hash_words(part.column("text").slice(i, 1), lower=True), n)
                        sets.append(scramble(whole ^ np.uint64(n)))
                    else:
                        sets.append(np.unique(hashes[first[i]:first[i + 1]]))
                sizes = np.array([len(s) for s in sets])
                digests = b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets)
                about.append(_about(doc_ids, sizes, np.frombuffer(digests, "V16"), int(doc_ids[0]) % buckets))
                yield doc_ids, np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about: list[pa.RecordBatch] = []
        for doc_ids, text, hashes in postings.together(hashed(batches, about)):
            yield postings.deal(doc_ids, text, hashes, buckets)
            yield from about
            about.clear()
    return run


def _about(docs: np.ndarray, sizes: np.ndarray, digests: np.ndarray, bucket: int) -> pa.RecordBatch:
    """A row that tells the number of n-grams and the set digest of documents."""
    return pa.RecordBatch.from_arrays([
        pa.array([bucket], pa.int32()), pa.array([docs.astype(np.int64).tobytes()], pa.binary()), pa.array([None], pa.binary()),
        pa.array([sizes.astype(np.int64).tobytes() + digests.tobytes()], pa.binary())], names=["bucket", "docs", "counts", "hashes"])


def _read_about(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs = np.frombuffer(row["docs"], np.int64)
    return docs, np.frombuffer(row["hashes"][:8 * len(docs)], np.int64), np.frombuffer(row["hashes"][8 * len(docs):], "V16")


def _lists(buckets: int):
    """A bucket's inverted lists, dealt back by document: every n-gram with a list of two or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about = []

        def entry_rows() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                about.extend(_read_about(r) for r in batch.filter(pc.is_null(batch.column("counts"))).to_pylist())
                yield batch.filter(pc.is_valid(batch.column("counts")))

        hashes, docs = postings.gather(entry_rows())
        _, lengths = postings.runs_of(hashes)
        shared = np.repeat(lengths, lengths) > 1
        hashes, docs = hashes[shared], docs[shared]
        order = np.lexsort((docs, hashes))
        hashes, docs = hashes[order], docs[order]
        again = np.append(False, (hashes[1:] == hashes[:-1]) & (docs[1:] == docs[:-1])) if len(docs) else np.zeros(0, bool)
        if again.any():  # rows that repeat an id: their common n-grams count once
            repeated, times = np.unique(docs[again], return_counts=True)
            about.append((repeated, -times, np.zeros(len(repeated), "V16")))
            hashes, docs = hashes[~again], docs[~again]
        _, lengths = postings.runs_of(hashes)
        length = np.repeat(lengths, lengths)
        entries = np.empty(len(docs), _LIST_ENTRY)
        entries["docs"], entries["hash"] = np.minimum(length, 2**32 - 1), hashes
        entries, docs = entries[length > 1], docs[length > 1]
        order = np.lexsort((docs, docs % buckets))
        entries, docs = entries[order], docs[order]
        starts, lengths = postings.runs_of(docs % buckets)
        for a, n in zip(starts.tolist(), lengths.tolist()):
            first, counts = postings.runs_of(docs[a:a + n])
            yield pa.RecordBatch.from_arrays([
                pa.array([int(docs[a] % buckets)], pa.int32()), pa.array([docs[a:a + n][first].tobytes()], pa.binary()),
                pa.array([counts.astype(np.uint32).tobytes()], pa.binary()), pa.array([entries[a:a + n].tobytes()], pa.binary())],
                names=["bucket", "docs", "counts", "hashes"])
        if about:
            docs, sizes, digests = (np.concatenate(x) for x in zip(*about))
            for bucket in np.unique(docs % buckets).tolist():
                own = docs % buckets == bucket
                yield _about(docs[own], sizes[own], digests[own], bucket)
    return run


def _sets(percent: int):
    """One row per document; only those that share enough for a partner bring their shared n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, digests, shared = defaultdict(int), defaultdict(set), defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                if row["counts"] is None:
                    for doc, size, digest in zip(*(x.tolist() for x in _read_about(row))):
                        sizes[doc] += size
                        if size >= 0:
                            digests[doc].add(bytes(digest))
                    continue
                at = 0
                for doc, n in zip(np.frombuffer(row["docs"], np.int64).tolist(), np.frombuffer(row["counts"], np.uint32).tolist()):
                    shared[doc].append(row["hashes"][at:at + n * _LIST_ENTRY.itemsize])
                    at += n * _LIST_ENTRY.itemsize
        docs = list(sizes)
        for i in range(0, len(docs), 2_000):
            out = []
            for doc in docs[i:i + 2_000]:
                grams, n = b"".join(shared.pop(doc, [])), sizes[doc]
                n_shared = len(grams) // _LIST_ENTRY.itemsize
                # Rows that repeat an id with different texts have no digest in common: the id stands for it.
                digest = next(iter(digests[doc])) if len(digests[doc]) == 1 else str(doc).encode()
                able = n > 0 and 100 * n_shared >= percent * n
                out.append({"doc_id": doc, "n_shingles": n, "digest": digest, "shared": grams if able else None, "n_shared": n_shared})
            yield pa.RecordBatch.from_pylist(out, schema=_SETS_ARROW)
    return run


_SETS_ARROW = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("shared", pa.binary()),
                         ("n_shared", pa.int64())])


def _rarest(percent: int):
    """Each document's shared n-grams with the shortest lists, enough that any partner holds one of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, n, n_shared, shared in zip(*(c.to_pylist() for c in batch.columns)):
                grams = np.frombuffer(shared, _LIST_ENTRY)
                grams = grams["hash"][np.lexsort((grams["hash"], grams["docs"]))]
                grams = grams[:len(grams) - math.ceil(n * percent / 100) + 1]
                k = len(grams)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(k, doc_id)), pa.array(np.full(k, n)), pa.array(np.full(k, n_shared)),
                    pa.array(n_shared - np.arange(k)), pa.array(grams.view(np.int64))], names=["doc_id", "n", "n_shared", "room", "gram"])
    return run


def _search(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that are similar enough. A document with very many candidates is searched
    in several groups of them."""
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / CANDIDATES_PER_SEARCH).cast("int").alias("groups"))
    held = sets.select(F.col("doc_id").alias("_id"), F.col("n_shingles").alias("n"), "shared")
    queries = groups.join(held, groups.a == held._id).select(
        "a", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), F.lit(None).cast("long").alias("b"), "n", "shared")
    others = pairs.join(groups, "a").join(held, F.col("b") == held._id).select(
        "a", F.pmod(F.xxhash64("b"), F.col("groups")).cast("int").alias("part"), "b", "n", "shared")
    return (queries.union(others).repartition("a", "part").sortWithinPartitions("a", "part", F.asc_nulls_first("b"))
            .mapInArrow(_searcher(percent), "a bigint, b bigint"))


def _searcher(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for i in range(0, batch.num_rows, 256) for r in batch.slice(i, 256).to_pylist())
        for (a, _), group in groupby(rows, key=lambda r: (r["a"], r["part"])):
            query = next(group)
            ids, sizes, grams = [], [], []
            for r in group:
                ids.append(r["b"])
                sizes.append(r["n"])
                grams.append(np.frombuffer(r["shared"], _LIST_ENTRY)["hash"])
            if ids:
                own = np.sort(np.frombuffer(query["shared"], _LIST_ENTRY)["hash"])
                needed = [-(-percent * (query["n"] + n) // (100 + percent)) for n in sizes]
                found = [ids[i] for i in occurring(own, grams, needed)]
                yield pa.RecordBatch.from_arrays([pa.array([a] * len(found), pa.int64()), pa.array(found, pa.int64())],
                                                 names=["a", "b"])
    return run


def occurring(query: np.ndarray, sets: list[np.ndarray], needed: list[int]) -> list[int]:
    """Indices of the ``sets`` that hold at least ``needed`` of the sorted, distinct ``query`` values.

    DivideSkip: the longest inverted lists are set aside; a set that reaches the smallest overlap must occur
    in the others often enough, which a heap merge of their entries counts; those that do are looked up in
    the long lists by binary search.
    """
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    at = np.minimum(np.searchsorted(query, values), max(len(query) - 1, 0))
    hit = query[at] == values if len(query) else np.zeros(len(values), bool)
    entries = np.sort(at[hit] * len(sets) + owner[hit])  # inverted lists, one after the other
    sizes = np.bincount(entries // len(sets), minlength=len(query))
    begins = np.cumsum(sizes) - sizes
    least = max(1, min(needed))
    order = np.argsort(-sizes, kind="stable")
    n_long = min(least - 1, int(least / (0.01 * math.log2(len(sets) + 1) + 1)))
    long, short = order[:n_long], order[n_long:]
    lists = [(entries[begins[i]:begins[i] + sizes[i]] - i * len(sets)).tolist() for i in short.tolist() if sizes[i]]
    counts = [(i, sum(1 for _ in same)) for i, same in groupby(heapq.merge(*lists))]
    counts = [(i, c) for i, c in counts if c >= least - n_long]
    if not counts:
        return []
    held = np.array([i for i, _ in counts])
    probes = long[:, None] * len(sets) + held
    place = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
    total = (entries[place] == probes).sum(axis=0) + np.array([c for _, c in counts])
    return [i for i, t in zip(held.tolist(), total.tolist()) if t >= needed[i]]

"""Corpus operators on small made-up tables, against brute-force versions and exact round trips."""

import base64
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from threadlens.llm import (byte_bpe, embedding_dedup, fingerprints, language_id, line_dedup, ngram_join, packing,
                            pieces, range_coder, substring_dedup, token_counts, token_files)
from threadlens.session import work_path

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, _id string, hash string"  # two names that operators use inside


def _texts() -> list[str | None]:
    """Made-up documents: random words, copies, near copies, shared passages and odd texts."""
    draw = np.random.RandomState(3)
    words = [f"w{i}" for i in range(400)]
    plain = [" ".join(draw.choice(words, 120)) for _ in range(12)]
    near = plain[0].split()
    near[60] = "changed"
    passage = " ".join(draw.choice(words, 60))
    return [*plain, plain[0], plain[0], " ".join(near), plain[1].upper(), f"{plain[2]} {passage}", f"{passage} {plain[3]}",
            f"x {passage} y", None, "", "  ", "one", "ONE", "a b\tc", "\n\n", "é  ü\xa0 x\n y ", " ".join(draw.choice(words, 9000)), "12 !"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "aa", "s", "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_ngram_join_matches_all_pairs(docs, nothing):
    sets = {}
    for i, text in enumerate(_texts()):
        w = _words((text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert ngram_join.join_similar(nothing).count() == 0


def test_near_duplicate_stage_keeps_rows_without_id(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "other text"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert set(corpus_pipeline.one_of_each_group(spark, table, "").collect()) == {rows[i] for i in (0, 2, 3, 4)}


def test_occurrence_search_counts_overlaps():
    draw = np.random.RandomState(1)
    query = np.unique(draw.randint(0, 500, 120)).astype(np.uint64)
    sets = [np.unique(draw.choice(600, k)).astype(np.uint64) for k in (5, 80, 200, 400)] + [query]
    for need in (1, 10, 60, len(query)):
        assert ngram_join.occurring(query, sets, [need] * 5) == [i for i, s in enumerate(sets) if len(np.intersect1d(query, s)) >= need]


def test_repeated_passages_match_brute_force(docs, nothing):
    first, expected = {}, {}
    texts = {i: _words(t) for i, t in enumerate(_texts())}
    for i, w in texts.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for i, w in texts.items():
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    rows = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows if r.doc_id is not None} == expected
    assert len(rows) == docs.count() and [r.kept_text for r in rows if r.doc_id is None] == ["no id"]
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_line_chunks_keep_first_occurrence(spark, docs, nothing):
    block = [f"line {i} of a shared block" for i in range(30)]
    rows = [(1, "\n".join(["top", *block])), (2, "\n".join(["other", "start", *block, "end"])), (3, "alone\nhere"), (4, None), (5, "")]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[1].n_removed_lines == 0
    kept = got[2].text.split("\n")
    assert got[2].n_removed_lines >= 20 and len(kept) == 33 - got[2].n_removed_lines and kept[0] == "other"
    assert got[3].text == rows[2][1] and got[4].text is None and got[5].text == ""
    assert line_dedup.remove_repeated_chunks(docs).count() == docs.count()
    assert line_dedup.remove_repeated_chunks(nothing).count() == 0
    plan = line_dedup.remove_repeated_chunks(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan


def test_later_copies_lose_all_lines(spark):
    draw = np.random.RandomState(8)
    texts = ["\n".join(f"made-up line {i} {k}" + "\n" * draw.choice([0, 0, 2, 3]) for k in range(2 + i % 30)) for i in range(90)]
    rows = [(i + 1000 * copy, t) for copy in range(3) for i, t in enumerate(texts)]
    got = line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in got} == {
        i: (t, 0) if i < 1000 else ("", t.count("\n") + 1) for i, t in rows}


def test_embeddings_match_all_pairs(spark):
    draw = np.random.RandomState(5)
    base = draw.standard_normal((40, 64))
    near = base[np.repeat(np.arange(8), 12)] + 0.02 * draw.standard_normal((96, 64))
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), base[0].tolist()]
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [float("inf")] + [1.0] * 63]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd])]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    for _ in range(10):
        label = np.array([label[row].min() for row in link])
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")).collect()}
    assert [(got[i].n_links, got[i].component_id) for i in range(len(unit))] == list(zip((link.sum(1) - 1).tolist(), label.tolist()))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(unit), len(rows)))


def test_embeddings_count_copies_and_repeated_ids(spark):
    v, near, w = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0]
    rows = [(1, v), (1, v), (2, v), (2, [2.0, -0.0, 0.0]), (5, near), (None, v), (7, w), (7, [0.0, 0.1, 1.0]), (8, w), (9, None), (9, w), (10, None)]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {tuple(r) for r in got} == {(1, 8, 1, True), (2, 8, 1, False), (5, 4, 1, False), (7, 2, 7, True), (8, 2, 7, False),
                                       (9, 2, 7, False), (10, 0, 10, True)} and len(got) == 7


def test_vectors_that_share_many_cells_meet_once(spark, monkeypatch):
    compare = embedding_dedup._comparer

    def watched(cosine):
        def run(batches):
            batches = list(batches)
            assert sum(b.num_rows for b in batches) <= 2
            return compare(cosine)(iter(batches))
        return run

    monkeypatch.setattr(embedding_dedup, "_comparer", watched)
    rows = spark.createDataFrame([(1, [1.0] * 16), (2, [1.0] * 15 + [1.001])], "vec_id long, embedding array<double>").coalesce(1)
    assert {tuple(r) for r in embedding_dedup.near_duplicates(rows).collect()} == {(1, 1, 1, True), (2, 1, 1, False)}


def test_cells_are_compared_whole_across_batches():
    unit = np.array([0.6, 0.8])
    cell = int(embedding_dedup.lattice_cells(unit[None]).min())
    rows = [{"cell": cell, "low": 0, "high": 0, "block": 0, "id": i, "copies": 1, "vector": unit.tobytes()} for i in range(5)]
    found = [r for batch in embedding_dedup._comparer(0.95)(pa.RecordBatch.from_pylist(rows[i:i + 2]) for i in (0, 2, 4)) for r in batch.to_pylist()]
    assert found == [{"id": i, "links": 4, "hangs_on": 0} for i in range(5)]


def test_cell_links_vectors_of_every_length():
    short, long = np.array([1.0, 0.0]), np.array([0.0, 0.6, 0.8])
    cell = int(embedding_dedup.lattice_cells(long[None]).min())
    rows = [{"cell": cell, "low": 0, "high": 0, "block": 0, "id": i, "copies": 1, "vector": v.tobytes()} for i, v in enumerate([short, long, long])]
    found = [r for batch in embedding_dedup._comparer(0.95)(iter([pa.RecordBatch.from_pylist(rows)])) for r in batch.to_pylist()]
    assert found == [{"id": 1, "links": 1, "hangs_on": 1}, {"id": 2, "links": 1, "hangs_on": 1}]


def test_lattice_points_are_nearest():
    x = np.random.RandomState(2).standard_normal((200, 8)) * 2
    near = embedding_dedup.lattice_points(x)[0] / 2
    roots = np.array([[s * (k == i) + t * (k == j) for k in range(8)] for i in range(8) for j in range(i) for s in (1, -1) for t in (1, -1)])
    halves = np.array([[(1 if b >> k & 1 else -1) / 2 for k in range(8)] for b in range(256) if b.bit_count() % 2 == 0])
    for point, value in zip(near, x):
        others = point + np.concatenate([roots, halves])
        assert ((point - value) ** 2).sum() <= ((others - value) ** 2).sum(axis=1).min() + 1e-9


@pytest.mark.parametrize("lengths", [[0, 1, 5], [range_coder.BLOCK_IDS, 100, 3000]])
def test_range_coder_round_trip(lengths):
    draw = np.random.RandomState(4)
    for top in (1, 50, 1 << 16):
        blocks = [draw.randint(0, top, n).astype(np.uint16) for n in lengths]
        codes = range_coder.encode_blocks(blocks)
        assert all(np.array_equal(a, b) for a, b in zip(blocks, range_coder.decode_blocks(codes, lengths)))


def _ids(text, end):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(BPE)
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_token_files_round_trip(spark, docs, nothing):
    path = work_path(spark, "test-token-files")
    token_files.write_token_files(docs, path, BPE)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    texts = dict(enumerate(_texts())) | {None: "no id"}
    assert len(rows) == docs.count() and all(r.ids == _ids(texts[r.doc_id], 0) for r in rows)
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows)])[:-1].tolist()
    assert [r.doc_id for r in rows[1:]] == sorted(r.doc_id for r in rows[1:])


def test_words_are_merged_once_whatever_stands_beside_them():
    encoder, asked = pieces.PieceEncoder(pieces.tokenizer_pieces(BPE)._encode, at_words=True), []
    encode = encoder._encode
    encoder._encode = lambda new: asked.extend(new) or encode(new)
    texts = ["a wordy, wordy. (wordy) wordy!\nwordy", "", "it's 'tis été, × ×, 3rd\xa0 x \u3000 y\n\nz  <|endoftext|>", " wordy"]
    ids, lengths = encoder.encode_texts(texts)
    assert sorted(p for p in asked if "wordy" in p) == [" wordy", "wordy"]
    assert ids.astype("<u4").tobytes() == b"".join(_ids(t, 0)[:-4] for t in texts)
    assert lengths.tolist() == [len(_ids(t, 0)) // 4 - 1 for t in texts]


def test_packing_places_every_token_once(docs, nothing):
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), BPE).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        by_doc[r.doc_id] = by_doc.get(r.doc_id, b"") + r.ids
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + len(r.ids) // 4
    assert by_doc == {i: _ids(t, 1) for i, t in [*enumerate(_texts()), (None, "no id")]}
    assert max(by_sequence.values()) <= packing.WINDOW
    assert packing.pack_documents(nothing, BPE).count() == 0


def test_merge_replay_equals_library(docs):
    import tiktoken
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict(enumerate(_texts())) | {None: "no id"}
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text) and r.decoded == text.encode()


def test_fingerprints_add_and_compare(spark):
    a, b, swapped, other = fingerprints.fingerprint_texts(["first paragraph\nsecond one", "third", "second one\nfirst paragraph", "x"])
    assert a == swapped != other
    together = fingerprints.fingerprint_texts(["third\nsecond one\nfirst paragraph"])[0]
    assert fingerprints.combine(a, b) == together and fingerprints.combine(together, b, -1) == a
    text = " ".join(f"word{i * i % 97}" for i in range(200))
    long = ("a" * 40_000, "a" * 30_000 + text)
    rows = spark.createDataFrame([(1, text, text[:900] + "something else"), (2, None, ""), (3, *long)], "doc_id long, a string, b string")
    made = fingerprints.add_fingerprints(rows, {"a": "x", "b": "y"})
    near = {r[0]: r[1] for r in made.select("doc_id", fingerprints.likeness(made.x, made.y)).collect()}
    assert 0.7 < near[1] < 1 and near[2] == 1 and 0.9 < near[3] < 1


def test_language_held_out_accuracy(spark):
    draw = np.random.RandomState(6)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["tion", "eau", "ou"]}  # made-up languages
    rows = [(i, " ".join("".join(draw.choice(parts[x], 3)) for _ in range(20)), x) for i in range(300) for x in [list(parts)[i % 3]]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ...", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(table.where("doc_id < 200"))
    got = language_id.predict_languages(table.where("doc_id >= 200"), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in got)
    assert language_id.predict_languages(table, language_id.fit_languages(table.limit(0))).where("lang_pred <> 'und'").count() == 0


@pytest.mark.parametrize("labels", [[None], ["und"], ["und", "aa", None]])
def test_language_stage_keeps_texts_with_letters(spark, labels):
    texts = ["some words", "more words here", "other text", None, "", "12 ...", "é"]
    rows = [(i, t, labels[i % len(labels)]) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(corpus_pipeline.known_language(spark, table, "").collect()) == [rows[i] for i in (0, 1, 2, 6)]


def test_token_totals_follow_changes(spark, docs):
    root = work_path(spark, "test-token-totals")
    first = token_counts.count_tokens(docs, BPE, "v1")
    token_counts.commit_batch(first, root, "load")
    token_counts.commit_batch(first, root, "load")  # a repeated batch
    texts = [*_texts(), _texts()[5]]
    total = {r.source: (r.documents, r.tokens) for r in token_counts.totals(spark, root).collect()}
    assert total["s"] == (len(texts), sum(len(_ids(t, 0)) // 4 - 1 for t in texts))
    one = first.where("doc_id = 0")
    token_counts.commit_batch(token_counts.revisions(one, one.selectExpr("* except (n_tokens)", "7L as n_tokens")), root, "revise")
    changed = {r.source: r.tokens for r in token_counts.totals(spark, root).collect()}
    assert changed["s"] == total["s"][1] - len(_ids(texts[0], 0)) // 4 + 1 + 7
    token_counts.commit_batch(first.selectExpr("* except (sign)", "-1 as sign").where("doc_id <> 0"), root, "delete")
    assert {r.source: (r.documents, r.tokens) for r in token_counts.totals(spark, root).where("source = 's'").collect()} == {"s": (1, 7)}


def test_text_digest_of_kept_words():
    assert hashlib.sha256(b" ".join(b"a\xc2\xa0b  c\n".split())).hexdigest() == hashlib.sha256("a\xa0b c".encode()).hexdigest()

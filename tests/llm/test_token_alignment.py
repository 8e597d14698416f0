"""Token alignment of small made-up texts against a comparison of every pair of tokens."""

import hashlib
import os
from collections import Counter

import numpy as np

from threadlens.llm import token_alignment

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, chunk string, pieces int"


def _made_up():
    draw = np.random.RandomState(2)
    letters = list("aeinorst  xyzé,.1漢\n")
    return ["the quick brown fox", "", None, " ", "  lead", "trail ", "a  b   c", "tabs\tand\nlines \n x", "▁x", "x▁y", "<|endoftext|> <0x0A>", "Ａ漢字🙂 é",
            "\xa0nbsp\xa0 x", "word " * 50, "\x1c sep \x85 x", "\x00nul", *("".join(draw.choice(letters, 200)) for _ in range(20))]


def _tokens(text):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(A)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=B)
    found = a.encode(" " + text, add_special_tokens=False)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    left = [(i, bytes(byte[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    whole = (" " + text).encode()
    return (left, right) if b"".join(t for _, t in left) == b"".join(t for _, t in right) == whole else ([], [])


def _spans(tokens):
    ends = np.cumsum([len(t) for _, t in tokens]).tolist()
    return [(i, e - len(t), e) for (i, t), e in zip(tokens, ends)]


def test_alignment_matches_every_pair(spark):
    rows = [*enumerate(_made_up()), (3, "the fox"), (None, "the dog")]
    docs, totals = [], Counter()
    for doc_id, text in rows:
        a, b = map(_spans, _tokens(text) if text else ([], []))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {f for *_, f in b})
        groups = ";".join(",".join(str(i) for i, _, e in a if x < e <= y) + "|" + ",".join(str(j) for j, _, f in b if x < f <= y)
                          for x, y in zip([0, *cuts], cuts))
        totals.update(links)
        docs.append((doc_id, len(a), len(b), len(cuts), links, groups))
    highest = {}
    for (_, j), n in totals.items():
        highest[j] = max(n, highest.get(j, 0))
    expected = Counter((d, a, b, g, len(links), sum(totals[x] == highest[x[1]] for x in links), sum(totals[x] for x in links),
                        hashlib.sha256(text.encode()).hexdigest() if text else "", text) for d, a, b, g, links, text in docs)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    assert Counter(map(tuple, token_alignment.align_tokenizers(table, A, B, with_groups=True).collect())) == expected


def test_no_documents(spark):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), A, B).count() == 0


def test_cuts_are_the_common_ends():
    draw = np.random.RandomState(4)
    for n in range(1, 60):
        a, b = (np.append(np.unique(draw.randint(1, 100, n)), 100) for _ in range(2))
        assert token_alignment.shared_cuts(a, b).tolist() == np.isin(a, b).tolist()

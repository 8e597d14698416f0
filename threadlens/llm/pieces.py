"""Token ids of whole texts, encoding each distinct piece of a batch once.

Byte-level BPE splits a text before it merges, and a split always falls between a visible character and
the space behind it; the usual split pattern also parts letters, digits and punctuation. A text is therefore
the sequence of its pieces cut at such places, and its ids are the pieces' ids in order. Texts repeat their
pieces, so a numbered dictionary of pieces and one gather of their ids replace most of the merging.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, count, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa

MAX_PIECES = 400_000
MAX_PIECE_IDS = 8_000_000
_BLANK_THEN_SPACE = re.compile(r"\s ")
_SPACE_AFTER_VISIBLE = re.compile(r"(?<=\S) ")
_WORD = re.compile("[ ]?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")

# Kinds of bytes, and between which of them a text may be cut.
_OTHER, _BLANK, _SPACE, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _WIDE = range(8)
_KIND = np.array([
    _WIDE if b > 127 else _SPACE if b == 32 else _BLANK if 9 <= b <= 13 else _OTHER if b < 32 or b == 127
    else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _APOSTROPHE if b == 39 else _MARK
    for b in range(256)], np.uint8)
_AT_SPACES, _AT_WORDS = np.zeros((2, 64), bool)
for _left in (_LETTER, _DIGIT, _MARK, _APOSTROPHE):
    _AT_SPACES[8 * _left + _SPACE] = _AT_WORDS[8 * _left + _SPACE] = _AT_WORDS[8 * _left + _BLANK] = True
for _left, _right in ((_LETTER, _DIGIT), (_LETTER, _MARK), (_LETTER, _APOSTROPHE), (_DIGIT, _LETTER), (_DIGIT, _MARK),
                      (_DIGIT, _APOSTROPHE), (_MARK, _LETTER), (_MARK, _DIGIT)):  # an apostrophe may begin "'ll"
    _AT_WORDS[8 * _left + _right] = True
_WIDE_BLANKS = np.array([int.from_bytes(chr(c).encode()) for c in (
    0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


def split_pieces(text: str) -> list[str]:
    """Cut at every space that follows a visible character, dropping that space."""
    if _BLANK_THEN_SPACE.search(text):
        return _SPACE_AFTER_VISIBLE.split(text)
    return text.split(" ")


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s:s+n]`` for every (s, n)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def _cuts(raw: np.ndarray, at_words: bool) -> np.ndarray:
    """Before which bytes of UTF-8 text a new piece begins: spaces behind visible characters, or all ends of words."""
    kind = _KIND[raw]
    cut = np.zeros(len(raw), bool)
    cut[1:] = (_AT_WORDS if at_words else _AT_SPACES)[kind[:-1] * np.uint8(8) + kind[1:]]
    wide = np.flatnonzero((kind[:-1] == _WIDE) & (kind[1:] != _WIDE)) + 1
    wide = wide[wide >= 3]
    lead, last = raw[wide - 2].astype(np.int64), raw[wide - 1]
    two = lead << 8 | last
    visible = ~np.isin(two, _WIDE_BLANKS) & ~np.isin(raw[wide - 3].astype(np.int64) << 16 | two, _WIDE_BLANKS)
    cut[wide] = visible & (kind[wide] == _SPACE)
    if at_words:
        letter = (lead >= 0xC3) & (lead <= 0xC8) & (last != 0x97) & (last != 0xB7)  # accented Latin, without two signs
        cut[wide] |= letter & (kind[wide] != _LETTER) & (kind[wide] != _OTHER)
        after = np.flatnonzero((kind[1:-1] == _BLANK) & (kind[2:] == _LETTER)) + 2  # words behind a single line end
        cut[after] = (kind[after - 2] >= _LETTER) & (kind[after - 2] != _WIDE)
    return cut


class PieceEncoder:
    """Encodes batches of texts through a bounded dictionary of pieces.

    ``encode`` gives the ids of each string of a list as one flat array and the number of ids of each. With
    ``at_words``, it must part letters, digits and punctuation, as the split pattern of most byte-level files does.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], at_words: bool = False):
        self._encode, self._at_words = encode, at_words
        self.forget()

    def forget(self) -> None:
        """Empty the dictionary; a task does so at its end, as its worker may then wait for long."""
        self._number: dict[str, int] = defaultdict(count().__next__)
        self._ids = np.zeros(0, np.uint32)
        self._lengths = np.zeros(0, np.int64)

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order (uint32), and how many each text has."""
        if len(self._number) > MAX_PIECES or len(self._ids) > MAX_PIECE_IDS:
            self.forget()
        column = pa.array(texts, pa.large_string())
        ends = np.frombuffer(column.buffers()[1], np.int64, len(texts) + 1)
        if not ends[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data = column.buffers()[2]
        cut = _cuts(np.frombuffer(data, np.uint8, int(ends[-1])), self._at_words)
        cut[ends[:-1][np.diff(ends) > 0]] = True
        begins = np.append(np.flatnonzero(cut), ends[-1])
        pieces = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), data).dictionary_encode()
        known = len(self._lengths)
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self._number.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        new = list(islice(self._number, known, None))
        if new:
            ids, lengths = self._encode(new)
            self._ids = np.concatenate([self._ids, ids])
            self._lengths = np.concatenate([self._lengths, lengths])
        starts = np.cumsum(self._lengths) - self._lengths
        n = self._lengths[numbers]
        ids_before = np.append(0, np.cumsum(n))[np.searchsorted(begins, ends)]
        return gather_runs(self._ids, starts[numbers], n), np.diff(ids_before)


@lru_cache(maxsize=2)
def tokenizer_pieces(path: str) -> PieceEncoder:
    """The piece encoder of a byte-level BPE file of the ``tokenizers`` library, one per Python worker."""
    tokenizer = _tokenizer(path)
    encode = piece_tokenizer(path)
    if not _parts_words(tokenizer):
        return PieceEncoder(encode)
    encode_words = _word_tokenizer(tokenizer)

    def encode_both(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_word = np.fromiter((_WORD.fullmatch(p) is not None for p in pieces), bool, len(pieces))
        ids, lengths = encode_words([p for p, w in zip(pieces, is_word) if w])
        others, other_lengths = encode([p for p, w in zip(pieces, is_word) if not w])
        n, at = np.zeros((2, len(pieces)), np.int64)
        n[is_word], n[~is_word] = lengths, other_lengths
        at[is_word] = np.cumsum(lengths) - lengths
        at[~is_word] = len(ids) + np.cumsum(other_lengths) - other_lengths
        return gather_runs(np.concatenate([ids, others]), at, n), n

    return PieceEncoder(encode_both, at_words=True)


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # special strings inside a text are ordinary text
    return tokenizer


def _parts_words(tokenizer) -> bool:
    """Whether the file splits texts by the byte-level pattern alone, which parts letters, digits and punctuation."""
    from tokenizers.pre_tokenizers import ByteLevel

    split = tokenizer.pre_tokenizer
    if not all(t.special for t in tokenizer.get_added_tokens_decoder().values()):
        return False  # such tokens are looked for in a text before it is split
    return tokenizer.normalizer is None and isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space


def _word_tokenizer(tokenizer) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """The ids of words, with or without a space in front, by the merges of ``tokenizer``. The words need no
    splitting, so they are spelled in the file's byte alphabet here and only merged by the library."""
    merge, id_of = tokenizer.model.tokenize, attrgetter("id")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = np.zeros(256, "<u4")
    letter[plain] = plain
    letter[letter == 0] = np.arange(256, 512 - len(plain))
    letter[10] = 10  # between the words

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = array("I"), []
        for k in range(0, len(words), 1000):
            spelled = letter[np.frombuffer("\n".join(words[k:k + 1000]).encode(), np.uint8)].tobytes().decode("utf-32-le")
            for tokens in map(merge, spelled.split("\n")):
                lengths.append(len(tokens))
                ids.extend(map(id_of, tokens))
        return np.array(ids, np.uint32), np.array(lengths, np.int64)

    return encode


def piece_tokenizer(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """The ids of each string of a list as one flat array, and how many each has, by a file of that library."""
    tokenizer = _tokenizer(path)
    opens = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, i in tokenizer.get_vocab().items():
        opens[i] = token.startswith("Ġ")  # how the file writes a leading space

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces with just their leading space are encoded many to a call and told apart by that space."""
        lengths = np.zeros(len(pieces), np.int64)
        plain = [i for i, p in enumerate(pieces) if p.rfind(" ") == 0 and not p[-1].isspace()]
        texts = ["".join(pieces[i] for i in plain[k:k + 1000]) for k in range(0, len(plain), 1000)]
        rest = sorted(set(range(len(pieces))).difference(plain))
        found = tokenizer.encode_batch_fast(texts + [pieces[i] for i in rest], add_special_tokens=False)
        flat = np.array(list(chain.from_iterable(e.ids for e in found[:len(texts)])), dtype=np.uint32)
        begins = np.flatnonzero(opens[flat])
        lengths[plain] = np.diff(np.append(begins, len(flat)))
        others = [e.ids for e in found[len(texts):]]
        lengths[rest] = [len(x) for x in others]
        at = np.zeros(len(pieces), np.int64)
        at[plain] = begins
        at[rest] = len(flat) + np.cumsum(lengths[rest]) - lengths[rest]
        both = np.concatenate([flat, np.array(list(chain.from_iterable(others)), dtype=np.uint32)])
        return gather_runs(both, at, lengths), lengths

    return encode

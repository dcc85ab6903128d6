"""Token ids of whole texts with a public tokenizer file.

A tokenizer first splits a text into words and marks and encodes each on its own. The same
split is made here, so that the ids of parts seen before come from a bounded memo.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SUFFIXES = "'[sStTmMdD]|'[rR][eE]|'[vV][eE]|'[lL][lL]"
#: How tokenizers that keep white space split a text, and those that drop it and fold case.
SPACED_PARTS = regex.compile(rf" ?\p{{L}}+|'(?:s|t|re|ve|m|ll|d)| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PARTS = regex.compile(rf"\p{{L}}+|{SUFFIXES}|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
#: The same for texts that are all ASCII; the second for texts already in lower case.
ASCII_PARTS = re.compile(r" ?[A-Za-z]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
ASCII_WORDS = re.compile(r"[a-z]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^\t-\r a-z0-9]+")
BORDER = regex.compile(rf"(?<=[^{SPACE}])[{SPACE}]")
BLOCK_CHARS = 1_000_000
#: The one letter whose lower case is a letter and a mark, which parts a word from what follows.
DOTTED_I = "\u0130"
#: How vocabularies write a blank and the end of a word.
BLANK, WORD_END = "Ġ", "</w>"


class TokenIds:
    """Encodes texts to packed little-endian 32-bit ids, with `end_id` after each text."""

    def __init__(self, path: str, end_id: int, keeps_spaces: bool, memo_size: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        #: Texts that hold the start of a special token, such as an end mark, are left to the tokenizer as a whole.
        self.special = os.path.commonprefix([t.content for t in self.tokenizer.get_added_tokens_decoder().values()])
        self.end = np.array([end_id], "<u4").tobytes()
        self.keeps_spaces = keeps_spaces
        vocabulary = self.tokenizer.get_vocab()
        #: Whether an id starts a part with a blank, or ends a part where blanks are dropped.
        self.marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self.marked[[i for t, i in vocabulary.items() if (t.startswith(BLANK) if keeps_spaces else t.endswith(WORD_END))]] = True
        self.memo: dict[str, bytes] = {}
        self.memo_size = memo_size

    def __call__(self, text: str | None) -> bytes:
        text = text or ""
        if self.special and self.special in text:
            return self.encode([text])[0].tobytes() + self.end
        if self.tokenizer.normalizer and (DOTTED_I in text or not is_normalized("NFC", text)):
            text = self.tokenizer.normalizer.normalize_str(text)
        return b"".join(self.block(b) for b in blocks(text)) + self.end

    def parts(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_PARTS.findall(text) if self.keeps_spaces else ASCII_WORDS.findall(text.lower())
        return (SPACED_PARTS if self.keeps_spaces else PARTS).findall(text)

    def block(self, text: str) -> bytes:
        parts = self.parts(text)
        if len(self.memo) > self.memo_size:
            self.memo.clear()
        if new := list(set(parts).difference(self.memo)):
            self.add(new)
        return b"".join(map(self.memo.__getitem__, parts))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def add(self, parts: list[str]) -> None:
        """Encode new parts: those that stay apart in a row as one text, the others one by one."""
        row = [p for p in parts if p[0] == " " and p[-1].isalpha()] if self.keeps_spaces else parts
        ids = self.encode([("" if self.keeps_spaces else " ").join(row)])[0]
        marks = np.flatnonzero(self.marked[ids])
        if len(marks) == len(row):
            cuts = [*marks.tolist(), len(ids)] if self.keeps_spaces else [0, *(marks + 1).tolist()]
            packed = ids.tobytes()
            self.memo.update((p, packed[4 * a : 4 * b]) for p, (a, b) in zip(row, pairwise(cuts)))
        rest = [p for p in parts if p not in self.memo]
        self.memo.update((p, ids.tobytes()) for p, ids in zip(rest, self.encode(rest)))


def blocks(text: str) -> Iterator[str]:
    """Cut a long text before white space that follows a word, so that parts stay whole."""
    start = 0
    while len(text) - start > BLOCK_CHARS and (border := BORDER.search(text, start + BLOCK_CHARS)):
        yield text[start : border.start()]
        start = border.start()
    yield text[start:] if start else text


ENCODERS: dict[tuple, TokenIds] = {}


def encoder(path: str, end_id: int, keeps_spaces: bool) -> TokenIds:
    """One encoder for each Python worker, so that its memo lasts over tasks."""
    key = (path, end_id, keeps_spaces)
    if key not in ENCODERS:
        ENCODERS[key] = TokenIds(*key)
    return ENCODERS[key]


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids of several texts as one Arrow column of integer lists."""
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def packed_lists(column: pa.ListArray) -> list[bytes]:
    """The inverse of id_lists."""
    raw = column.flatten().to_numpy().astype("<u4", copy=False).tobytes()
    ends = 4 * (column.offsets.to_numpy().astype(np.int64) - column.offsets[0].as_py())
    return [raw[a:b] for a, b in zip(ends, ends[1:])]

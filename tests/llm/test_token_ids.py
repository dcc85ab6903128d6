"""Token ids and pieces equal those of the libraries on random texts made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from promolens.llm.piece_transducer import transducer
from promolens.llm.token_ids import TokenIds

BITS = ["<|endoftext|>", "<|startoftext|>", "<|end", "İ", "İ!", "'S", "'ll", "ß", "Σ", "é", "́", "ﬁ", " ", "  ", "\n", "\t", "\xa0", "　", "▁", "a", "The", "ing", "RE", "12", "٣", "²", "_", ".", "--", "☃", "𝔘", "\U0001f600", "​", "\x00", "\x85", "한글", "中"]


def random_texts(n: int) -> list[str]:
    pick = random.Random(6)
    return ["".join(pick.choices(BITS, k=pick.randint(0, 14))) for _ in range(n)]


@pytest.mark.parametrize("name, keeps_spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_token_ids_equal_the_library(name, keeps_spaces):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own = Tokenizer.from_file(path), TokenIds(path, 1, keeps_spaces)
    for text in random_texts(20_000):
        assert np.frombuffer(own(text), "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 1], repr(text)


def test_piece_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), transducer(path)
    for text in random_texts(20_000) + ["a" * 3000, "to be or " * 500]:
        packed = own.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == library.encode(text), repr(text)
        assert own.decode(packed) == text.replace("▁", " ")


def test_only_one_division_has_a_finite_weight():
    own = transducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def divisions(text, left=""):
        if not text:
            yield 0.0, []
        for stop in range(1, len(text) + 1):
            if text[:stop] in own.pieces:
                for weight, rest in divisions(text[stop:], text[:stop]):
                    yield own.weight(left, text[:stop]) + weight, [text[:stop], *rest]

    for word in ("▁stones", "▁unhappily", "▁aaaaaa", "tokenise", "▁Wherever"):
        finite = [path for weight, path in divisions(word) if weight == 0]
        assert finite == [own.shortest_path(word)]

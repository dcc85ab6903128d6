"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model is compiled into states and arcs. Arcs that spell pieces form a tree from the
start state, over normalised characters (a blank is read as the mark for one); the end of a
piece writes its id and leads back to the start. A character without a piece of its own is
read by an arc that writes its bytes. Going on from one piece to the next has a weight: 0 if
the model's merges keep the two apart, infinite if they would join across the border.

A text is composed with the transducer, which gives the lattice of all its divisions into
pieces, and the path with the least sum of weights is its encoding. Texts are cut where no
piece can reach over, and a bounded memo keeps the ids of parts seen before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from promolens.llm.token_ids import id_lists, packed_lists

BLANK = "▁"
#: A run of letters or of other characters, each with the blanks before it.
PART = re.compile(f"{BLANK}*(?:[^\\W\\d_²]+|(?:(?!{BLANK})[\\W\\d_²])+)|{BLANK}+")


class PieceTransducer:
    """Compiled from a BPE model file with byte fallback and identity normalisation."""

    def __init__(self, path: str, memo_size: int = 600_000):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = {model.id_to_piece(i): i for i in plain}
        self.texts = {i: p.replace(BLANK, " ").encode() for p, i in pieces.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts.update({i: bytes([b]) for b, i in enumerate(self.bytes)})
        if crossing := [p for p in pieces if len(PART.findall(p)) > 1]:
            raise ValueError(f"pieces reach over the places where texts are cut: {crossing[:5]}")
        #: For each state, the arcs that go on from it by character, and the piece that ends there.
        self.arcs: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        for piece in pieces:
            state = 0
            for char in piece:
                if char not in self.arcs[state]:
                    self.arcs[state][char] = len(self.arcs)
                    self.arcs.append({})
                    self.ends.append(None)
                state = self.arcs[state][char]
            self.ends[state] = piece
        self.pieces = pieces
        #: When each piece is merged: pieces with a higher score come first, and after their parts.
        self.ranks = {p: -model.get_score(i) for p, i in pieces.items()}
        self.edges = {p: (self.edge(p, last=False), self.edge(p, last=True)) for p in pieces}
        self.weights: dict[tuple[str, str], float] = {}
        self.memo: dict[str, bytes] = {}
        self.memo_size = memo_size

    def merged(self, text: str) -> list[list[str]]:
        """The parts of `text` before and after each merge, by the best score and leftmost first."""
        steps = [list(text)]
        while len(steps[-1]) > 1:
            parts = steps[-1]
            ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            i = ranks.index(min(ranks))
            if ranks[i] == np.inf:
                break
            steps.append([*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]])
        return steps

    def edge(self, piece: str, last: bool) -> list[tuple[str, float, float]]:
        """What stands at the first or last place of `piece` while it is merged, from when and until when."""
        held = list(dict.fromkeys(parts[-1 if last else 0] for parts in self.merged(piece)))
        since = [-np.inf, *(self.ranks[p] for p in held[1:])]
        return list(zip(held, since, [*since[1:], np.inf]))

    def weight(self, left: str, right: str) -> float:
        """0 if `right` may follow `left` (empty: at the start), infinite if a merge joins what stands at their border."""
        key = (left, right)
        if (known := self.weights.get(key)) is not None:
            return known
        if len(self.weights) > 2 * self.memo_size:
            self.weights.clear()
        value = 0.0
        if left in self.edges and right in self.edges:
            for a, a_since, a_until in self.edges[left][1]:
                for b, b_since, b_until in self.edges[right][0]:
                    rank = self.ranks.get(a + b)
                    # Of equal ranks the leftmost is merged first.
                    if rank is not None and max(a_since, b_since) <= rank < a_until and rank <= b_until:
                        value = np.inf
        self.weights[key] = value
        return value

    def shortest_path(self, text: str) -> list[str]:
        """Pieces and characters without a piece on the path of least weight.

        Of all paths to a place only one has a finite weight, so each place keeps one.
        """
        arcs, ends, weight = self.arcs, self.ends, self.weight
        before: list[str | None] = [""] + [None] * len(text)
        for start in range(len(text)):
            left = before[start]
            if text[start] not in arcs[0] or ends[arcs[0][text[start]]] is None:
                before[start + 1] = before[start + 1] or text[start]
            state = 0
            for stop in range(start, len(text)):
                state = arcs[state].get(text[stop])
                if state is None:
                    break
                piece = ends[state]
                if piece is not None and before[stop + 1] is None and weight(left, piece) == 0:
                    before[stop + 1] = piece
        path, stop = [], len(text)
        while stop:
            path.append(before[stop])
            stop -= len(path[-1])
        return path[::-1]

    def part_ids(self, part: str) -> bytes:
        ids = []
        for piece in self.shortest_path(part):
            ids += [self.pieces[piece]] if piece in self.pieces else [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Packed little-endian 32-bit ids; none for a null or empty text."""
        if not text:
            return b""
        parts = PART.findall(BLANK + text.replace(" ", BLANK))
        if len(self.memo) > self.memo_size:
            self.memo.clear()
        for part in set(parts).difference(self.memo):
            self.memo[part] = self.part_ids(part)
        return b"".join(map(self.memo.__getitem__, parts))

    def decode(self, packed: bytes) -> str:
        """The text of packed ids: the inverse path, without the blank that encoding puts first."""
        text = b"".join(map(self.texts.__getitem__, np.frombuffer(packed, "<u4").tolist()))
        return text.decode("utf-8", "replace").removeprefix(" ")


TRANSDUCERS: dict[str, PieceTransducer] = {}


def transducer(path: str) -> PieceTransducer:
    """One transducer for each Python worker, so that its memo lasts over tasks."""
    if path not in TRANSDUCERS:
        TRANSDUCERS[path] = PieceTransducer(path)
    return TRANSDUCERS[path]


def encode_pieces(docs: DataFrame, model: str, decoded: str | None = None) -> DataFrame:
    """doc_id and pieces, the ids of its whole text; a null or empty text has none.

    `decoded` names a further column for the text that the ids give back. Rows with a null
    or repeated doc_id are encoded like any other; an empty table stays empty.
    """
    names = ["doc_id", "pieces"] + ([decoded] if decoded else [])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [transducer(model).encode(t.as_py()) for t in batch["text"]]
            texts = [pa.array([transducer(model).decode(p) for p in packed], pa.string())] if decoded else []
            yield pa.RecordBatch.from_arrays([batch["doc_id"], id_lists(packed), *texts], names)

    schema = "doc_id long, pieces array<int>" + (f", {decoded} string" if decoded else "")
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and the text of its `pieces`; no pieces give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([transducer(model).decode(p) for p in packed_lists(batch["pieces"])], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, text string")

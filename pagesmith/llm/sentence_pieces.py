"""SentencePiece encoding and decoding of text columns, for merge-type (BPE) models.

The library's result is the one sequence of pieces in which every two neighbours, merged
anew from single characters, come out as these same two pieces. It is found from left to
right: an Aho-Corasick automaton gives the longest piece that starts at each place; where
it does not fit its left neighbour, shorter ones are tried; where none fits, the place is
marked in a bit field and the piece before it is replaced by a shorter one.

Made for models without text normalisation, with a space before the text and byte
fallback (``piece_bpe_32k.model``). The driver reads the model file and sends its pieces
to the workers, which need no access to its path.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.llm.batches import by_bytes, lists, texts

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Words, and pairs of pieces, that a worker keeps.
KEPT = 600_000
#: Ways to cut a text where no merge can reach across: letters apart from marks and digits,
#: words apart, or not at all. The first holds for a model that has no piece across a cut.
PARTS = [
    re.compile(r" *[^\W\d_²]+| *(?:[\d_²]|[^\w \n])+| +|\n"),
    re.compile(r" *[^ \n]+| +|\n"),
    re.compile(r"(?s).+"),
]


def shared_pieces(spark: SparkSession, path: str | None = None):
    """The pieces of a model file (default: in the folder that TOKENIZER_DIR names) with
    their scores, as a broadcast variable of about a MB, whatever the data."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    if not any(map(model.is_byte, range(model.vocab_size()))):
        raise ValueError("the model has no byte pieces to fall back on")
    kinds = [(model.is_byte, "byte"), (model.is_control, "control"), (model.is_unknown, "unknown")]
    kind = lambda i: next((name for holds, name in kinds if holds(i)), "text")
    return spark.sparkContext.broadcast([(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.vocab_size())])


class Pieces(dict):
    """From a word, with the spaces before it, to its ids as little-endian unsigned 32-bit
    integers; a text's ids are its words' ids one after another."""

    def __init__(self, pieces: list[tuple[str, float, str]]) -> None:
        import ahocorasick

        self.ids = {p.replace(SPACE, " "): i for i, (p, _, kind) in enumerate(pieces) if kind == "text"}
        self.scores = {p: pieces[i][1] for p, i in self.ids.items()}
        self.bytes = [i for i, (_, _, kind) in enumerate(pieces) if kind == "byte"]
        self.surfaces = [self._surface(i, *p) for i, p in enumerate(pieces)]
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        self.words = next(p.findall for p in PARTS if all(p.fullmatch(piece) for piece in self.ids))
        starts = lambda p: next((n for n in range(len(p) - 1, 1, -1) if p[:n] in self.ids), min(len(p) - 1, 1))
        #: Length of the next shorter piece with which each begins; its first character
        #: always counts as one, and after that nothing is left.
        self.shorter = {p: starts(p) for p in self.ids}
        self.neighbours: dict[tuple[str, str], bool] = {}

    def _surface(self, i: int, piece: str, score: float, kind: str) -> bytes:
        if kind == "byte":
            return bytes([self.bytes.index(i)])
        return {"control": b"", "unknown": " ⁇ ".encode()}.get(kind, piece.replace(SPACE, " ").encode())

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by the model's own rule: merge the neighbours whose
        piece has the highest score, the leftmost first, until none make a piece."""
        parts = list(text)
        while found := [(self.scores[p], -i) for i, p in enumerate(map(add, parts, parts[1:])) if p in self.scores]:
            i = -max(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fit(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are next to each other (``left`` may be empty)."""
        pair = left, right
        known = self.neighbours.get(pair)
        if known is None:
            if len(self.neighbours) >= KEPT:
                self.neighbours.clear()
            self.neighbours[pair] = known = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def split(self, word: str) -> list[str]:
        """The pieces of a word; characters that the model lacks stand alone."""
        longest = bytearray(len(word))
        for last, size in self.matches.iter(word):
            longest[last - size + 1] = size  # later matches from the same place are longer
        failed = bytearray(len(word) // 8 + 1)
        found, left, at, size = [], "", 0, longest[0] or 1
        while at < len(word):
            end = at + size
            piece = word[at:end]
            if not size:
                failed[at >> 3] |= 1 << (at & 7)
                size = len(found.pop())
                at, left = at - size, found[-1] if found else ""
            elif failed[end >> 3] >> (end & 7) & 1 or not self.fit(left, piece):
                size = self.shorter.get(piece, 0)
            else:
                found.append(piece)
                left, at, size = piece, end, longest[end] or 1 if end < len(word) else 0
        return found

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT:
            self.clear()
        ids = array("I")
        for piece in self.split(word):
            i = self.ids.get(piece)
            ids.extend([self.bytes[b] for b in piece.encode()] if i is None else [i])
        packed = ids.tobytes()
        if len(word) < 100:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.words(" " + text.replace(SPACE, " ")))) if text else b""


_kept: dict[int, Pieces] = {}


def _pieces(shared) -> Pieces:
    """This worker's store for a model; it outlives the task."""
    key = hash(tuple(shared.value))
    if key not in _kept:
        _kept.clear()
        _kept[key] = Pieces(shared.value)
    return _kept[key]


def encoded(docs: DataFrame, pieces) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs`` (``doc_id``, ``text``; other columns are
    left out, repeated rows stay). Null and empty texts give an empty array. ``pieces``
    comes from ``shared_pieces``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        model = _pieces(pieces)
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                rows = [model.encode(t) for t in texts(batch.column("text"))]
                ids = lists(np.frombuffer(b"".join(rows), np.int32), [len(r) // 4 for r in rows], pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decoded(rows: DataFrame, pieces) -> DataFrame:
    """``(doc_id, ids, text)``: the text of each row's ``ids``, without a first space, which
    encoding puts there. Bytes that form no character become U+FFFD; null ids give a
    null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        surfaces = pa.array(_pieces(pieces).surfaces, pa.binary())
        for whole in batches:
            for batch in by_bytes(whole, "ids", 2 << 20):
                ids = batch.column("ids")
                parts = lists(surfaces.take(ids.flatten()), pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), pa.binary())
                joined = pc.binary_join(parts, b"")
                try:
                    text = joined.cast(pa.string())
                except pa.ArrowInvalid:
                    text = pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
                text = pc.if_else(pc.starts_with(text, " "), pc.utf8_slice_codeunits(text, 1), text)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pc.if_else(ids.is_valid(), text, None)], names=["doc_id", "ids", "text"])

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")

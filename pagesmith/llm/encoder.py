"""Token ids of texts, each distinct word encoded once per worker.

Made for ``tokenizers`` JSON files of lower-casing, byte-level BPE models that drop white
space (``word_bpe_49k.json``): a text's ids are then its words' ids one after another.
The driver reads the vocabulary file and sends it to the workers, which need no access
to its path.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pagesmith.llm.batches import utf8

VOCABULARY = "word_bpe_49k.json"
#: Words, and pieces of words, whose ids a worker keeps: about 200 MB at most.
KEPT_WORDS = 600_000


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def shared_vocabulary(spark: SparkSession, path: str | None = None):
    """The vocabulary file's text as a broadcast variable (a few MB, whatever the data)."""
    with open(vocabulary_path(path), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where it is printable
    Latin-1, else the next unused letter from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


#: Marks that end a word without belonging to it; none of them starts a contraction.
END_MARKS = ".,;:!?#$%&*|"


class WordIds(dict):
    """From a white-space separated word in UTF-8 to its ids as little-endian unsigned
    32-bit integers. The library's model encodes each piece that the vocabulary's own
    split pattern makes of a word; words share pieces, so those are stored as well."""

    def __init__(self, vocabulary: str) -> None:
        import regex

        spec = json.loads(vocabulary)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.around_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.letters = byte_letters()
        self.stored: dict[str, bytes] = {}
        self.prepare(vocabulary, spec)

    def prepare(self, vocabulary: str, spec: dict) -> None:
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(vocabulary).model

    def ids_of_piece(self, piece: bytes) -> list[int]:
        return [t.id for t in self.model.tokenize("".join([self.letters[b] for b in piece]))]

    def _piece(self, piece: str) -> bytes:
        packed = self.stored.get(piece)
        if packed is None:
            if len(self.stored) >= KEPT_WORDS:
                self.stored.clear()
            self.stored[piece] = packed = array("I", self.ids_of_piece(piece.encode("utf-8"))).tobytes()
        return packed

    def _part(self, part: str) -> bytes:
        if not part.isascii():
            # letter by letter: a capital sigma at a word's end must not become a final sigma
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
        part = part.lower()
        letters = part.rstrip(END_MARKS)
        if letters.isalpha():  # most words, spared the pattern: one run of letters, one of marks
            marks = part[len(letters) :]
            return self._piece(letters) + self._piece(marks) if marks else self._piece(letters)
        return b"".join(map(self._piece, self.split(part)))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        if self.added and "<" in text:
            parts = self.around_added.split(text)
            packed = b"".join(array("I", [self.added[p]]).tobytes() if p in self.added else self._part(p) for p in parts)
        else:
            packed = self._part(text)
        self[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


_kept: dict[tuple[type, int], WordIds] = {}


def word_ids(vocabulary: str, kind: type[WordIds] = WordIds) -> WordIds:
    """This worker's store for a vocabulary; it outlives the task."""
    key = kind, hash(vocabulary)
    if key not in _kept:
        _kept.clear()
        _kept[key] = kind(vocabulary)
    return _kept[key]


def token_count(text: Column | str, vocabulary) -> Column:
    """Number of ids of a text column (null: 0), by a shared vocabulary."""

    def count(column: pa.Array) -> pa.Array:
        ids = word_ids(vocabulary.value)
        return pa.array([len(ids.encode(t)) // 4 for t in utf8(column)], type=pa.int64())

    return F.arrow_udf(count, "bigint")(text)

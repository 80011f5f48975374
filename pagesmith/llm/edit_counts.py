"""Token counts of documents that are edited, without encoding them anew.

Short runs of a document's words are the leaves of a segment tree whose nodes sum characters
and tokens.
The leaves are columns beside the text, so they can be stored with it and outlive the run.
An edit finds its leaves by the character sums, encodes only the text that it touches and
the word it runs into, and renews the sums above those leaves.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagesmith.llm.batches import by_bytes, lists, texts
from pagesmith.llm.encoder import word_ids

SPACE = " \t\n\r\x0b\x0c"
EDITS = "array<struct<start:int,end:int,text:string>>"
#: Characters and tokens of each leaf of a text.
LEAVES = "struct<chars:array<int>,tokens:array<int>>"
#: A leaf ends with the word that reaches a multiple of so many characters.
LEAF_CHARS = 64


def cut(text: str):
    """Where the leaves of a text that is not empty begin, and where its words do. White space
    belongs to the word before it; at the start of the text it counts as a word."""
    import numpy as np

    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = (letters == 32) | ((letters >= 9) & (letters <= 13))
    words = np.concatenate([[0], np.flatnonzero(~space[1:] & space[:-1]) + 1])
    return words[np.diff(words // LEAF_CHARS, prepend=-1) > 0], words


def _parts(text: str) -> list[str]:
    return [text[a:b] for a, b in pairwise([*cut(text)[0].tolist(), len(text)])] if text else []


class CountedText:
    """A text whose token count follows its edits. Every leaf but the last that has text
    ends in white space, which no token spans. With ``leaves``, the characters and tokens of
    each leaf as ``stored`` gave them, nothing is encoded to begin with."""

    def __init__(self, text: str, count: Callable[[str], int], leaves: tuple[list[int], list[int]] | None = None) -> None:
        import numpy as np

        self.count = count
        self.encoded = 0
        self.touched: set[int] = set()
        if leaves is None:
            self.leaves: list[str] = _parts(text) or [""]
            leaves = [len(x) for x in self.leaves], [count(x) for x in self.leaves]
        else:
            self.leaves = [text[a:b] for a, b in pairwise(accumulate(leaves[0], initial=0))] or [""]
        level = np.zeros((len(self.leaves), 2), np.int64)
        if leaves[0]:
            level[:, 0], level[:, 1] = leaves
        self.levels = [level]
        while len(level) > 1:
            if len(level) % 2:
                level = self.levels[-1] = np.concatenate([level, np.zeros((1, 2), np.int64)])
            level = level.reshape(-1, 2, 2).sum(axis=1)
            self.levels.append(level)

    @property
    def chars(self) -> int:
        return int(self.levels[-1][0, 0])

    @property
    def tokens(self) -> int:
        return int(self.levels[-1][0, 1])

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def stored(self) -> tuple[list[int], list[int]]:
        """Characters and tokens of each leaf; those that edits made long are cut."""
        chars, tokens = [], []
        for i, (leaf, n) in enumerate(zip(self.leaves, self.levels[0][:, 1].tolist())):
            parts = _parts(leaf) if i in self.touched else [leaf] if leaf else []
            chars += map(len, parts)
            tokens += [n] if len(parts) == 1 else map(self.count, parts)
        return chars, tokens

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and the place in it. The end
        of the text belongs to the last leaf that has text."""
        if not self.chars:
            return 0, 0
        at_end = position >= self.chars
        position, leaf = (self.chars - 1 if at_end else position), 0
        for level in reversed(self.levels[:-1]):
            leaf *= 2
            if position >= level[leaf, 0]:
                position -= int(level[leaf, 0])
                leaf += 1
        return leaf, position + at_end

    def edit(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to before ``end``; bounds
        beyond the text are drawn in."""
        start = min(max(start, 0), self.chars)
        end = min(max(end, start), self.chars)
        (first, head), (last, tail) = self.find(start), self.find(end)
        touched = self.leaves[first][:head] + text + self.leaves[last][tail:]
        following = end - tail + len(self.leaves[last])
        if touched and touched[-1] not in SPACE and following < self.chars:
            last, _ = self.find(following)  # the text now runs into the next word
            touched += self.leaves[last]
        self.leaves[first : last + 1] = [touched] + [""] * (last - first)
        self.levels[0][first : last + 1] = 0
        self.levels[0][first] = len(touched), self.count(touched)
        self.encoded += len(touched)
        self.touched.add(first)
        for below, above in zip(self.levels, self.levels[1:]):
            first, last = first // 2, last // 2
            above[first : last + 1] = below[2 * first : 2 * last + 2].reshape(-1, 2, 2).sum(axis=1)


def _as_leaves(chars: list, tokens: list) -> pa.Array:
    """One row of leaves for each pair of number arrays."""
    import numpy as np

    joined = [np.concatenate([np.zeros(0, np.int32), *x]).astype(np.int32) for x in (chars, tokens)]
    lengths = [len(x) for x in chars]
    return pa.StructArray.from_arrays([lists(x, lengths, pa.int32()) for x in joined], ["chars", "tokens"])


def with_leaves(docs: DataFrame, vocabulary, text: str = "text", leaves: str = "leaves") -> DataFrame:
    """``docs`` with the leaves of a text column (``LEAVES``) as column ``leaves``, in place of
    any of that name; a null or empty text has none."""
    docs = docs.drop(leaves)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        words = word_ids(vocabulary.value)
        for whole in batches:
            for batch in by_bytes(whole, text):
                chars, tokens = [], []
                for value in texts(batch.column(text)):
                    if not value:
                        chars.append([])
                        tokens.append([])
                        continue
                    begins, each = cut(value)
                    counts = np.zeros(len(each), np.int32)
                    counts[int(value[0] in SPACE) :] = np.fromiter(map(len, map(words.__getitem__, value.encode("utf-8").split())), np.int32) // 4
                    tokens.append(np.add.reduceat(counts, np.searchsorted(each, begins)))
                    chars.append(np.diff(begins, append=len(value)))
                yield pa.RecordBatch.from_arrays([*batch.columns, _as_leaves(chars, tokens)], names=[*batch.schema.names, leaves])

    kind = StructType.fromDDL(f"{leaves} {LEAVES}")
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *kind.fields]))


def token_sum(leaves: Column | str) -> Column:
    """Tokens of a text by its leaves."""
    tokens = (F.col(leaves) if isinstance(leaves, str) else leaves)["tokens"]
    return F.aggregate(tokens, F.lit(0).cast("bigint"), lambda total, n: total + n)


def edited(counted: DataFrame, edits: str | Callable[[str], list[dict]], vocabulary, text: str = "text", leaves: str = "leaves") -> DataFrame:
    """``counted`` with text and leaves as ``edits`` make them, the number of edits
    (``n_edits``) and the characters encoded for them (``encoded_chars``). The result can be
    stored and edited again.

    ``edits`` names a column (``EDITS``) or is a function that finds a text's edits. They are
    applied in order, each to the text that the ones before it left; positions count
    characters. Null or no edits change nothing; a null text is empty; a null replacement
    removes; null bounds mean the text's start and end, and bounds beyond it are drawn in.
    Each row is edited on its own, repeated ones alike."""
    counted = counted.drop("n_edits", "encoded_chars")
    others = [f for f in counted.schema.fields if f.name not in (text, leaves)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary.value)
        count = lambda part: len(words.encode(part.encode("utf-8"))) // 4
        for whole in batches:
            for batch in by_bytes(whole, text):
                values, held = batch.column(text).to_pylist(), batch.column(leaves).to_pylist()
                steps = batch.column(edits).to_pylist() if isinstance(edits, str) else [edits(v or "") for v in values]
                encoded = [0] * len(values)
                for i, todo in enumerate(steps):
                    if not todo:
                        continue
                    one = CountedText(values[i] or "", count, (held[i]["chars"], held[i]["tokens"]))
                    for e in filter(None, todo):
                        one.edit(e["start"] or 0, one.chars if e["end"] is None else e["end"], e["text"] or "")
                    values[i], encoded[i] = one.text, one.encoded
                    held[i] = dict(zip(("chars", "tokens"), one.stored()))
                new = _as_leaves([h["chars"] for h in held], [h["tokens"] for h in held])
                numbers = [pa.array([len(x or []) for x in steps], pa.int32()), pa.array(encoded, pa.int64())]
                columns = [*[batch.column(f.name) for f in others], pa.array(values, pa.string()), new, *numbers]
                yield pa.RecordBatch.from_arrays(columns, names=[*[f.name for f in others], text, leaves, "n_edits", "encoded_chars"])

    added = StructType.fromDDL(f"{text} string, {leaves} {LEAVES}, n_edits int, encoded_chars bigint")
    return counted.mapInArrow(run, StructType([*others, *added.fields]))


#: What stands for personal data in training text: e-mail addresses, IPv4 addresses, and
#: digits as long as a phone or card number.
MASKS = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "[EMAIL]"),
    (r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.])", "[IP]"),
    (r"(?<!\d)\+?\d(?:[ ()-]{0,2}\d){6,18}(?!\d)", "[NUMBER]"),
)


_personal = re.compile("|".join(f"({pattern})" for pattern, _ in MASKS)).finditer


def masking_edits(text: str) -> list[dict]:
    """The edits that mask personal data in a text (see ``MASKS``)."""
    shift, edits = 0, []
    for m in _personal(text):
        mask = MASKS[m.lastindex - 1][1]
        edits.append({"start": m.start() + shift, "end": m.end() + shift, "text": mask})
        shift += len(mask) - len(m[0])
    return edits

"""Byte-pair encoding and decoding of text columns.

A piece's symbols form a doubly linked list; a priority queue holds every neighbouring
pair that has a merge rank, lowest rank and leftmost first. Merging a pair relinks its
neighbours and queues the new pairs; queue entries whose symbols have changed since are
skipped when they come up. Decoding concatenates the ids' vocabulary strings.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesmith.llm.batches import by_bytes, lists, utf8
from pagesmith.llm.encoder import WordIds, word_ids


class Bpe(WordIds):
    """Encodes pieces by its own merges and decodes ids."""

    def prepare(self, vocabulary: str, spec: dict) -> None:
        ids, suffix = spec["model"]["vocab"], spec["model"].get("end_of_word_suffix") or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.inner = [ids[letter] for letter in self.letters]
        self.final = [ids[letter + suffix] for letter in self.letters]
        strings = {i: s for s, i in [*ids.items(), *self.added.items()]}
        self.strings = [strings.get(i, "") for i in range(max(strings) + 1)]

    def ids_of_piece(self, piece: bytes) -> list[int]:
        symbols = [self.inner[b] for b in piece]
        symbols[-1] = self.final[piece[-1]]
        return self.merged(symbols)

    def merged(self, symbols: list[int]) -> list[int]:
        """The symbols left after all merges, in order of rank."""
        merges, end = self.merges, len(symbols)
        left, right = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(m[0], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (m := merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = right[i]
            m = merges.get((symbols[i], symbols[j])) if j < end else None
            if m is None or m[0] != rank:
                continue  # a symbol has been merged since: a rank belongs to one pair
            symbols[i], symbols[j] = m[1], -1
            right[i] = after = right[j]
            if after < end:
                left[after] = i
                if new := merges.get((m[1], symbols[after])):
                    heapq.heappush(queue, (new[0], i))
            before = left[i]
            if before >= 0 and (new := merges.get((symbols[before], m[1]))):
                heapq.heappush(queue, (new[0], before))
        return [s for s in symbols if s >= 0]


def encoded(docs: DataFrame, vocabulary) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs`` (``doc_id``, ``text``; other columns are
    left out). Null and blank texts give an empty array. ``vocabulary`` is the file's text
    as a broadcast variable."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        model = word_ids(vocabulary.value, Bpe)
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                rows = [model.encode(t) for t in utf8(batch.column("text"))]
                ids = lists(np.frombuffer(b"".join(rows), np.int32), [len(r) // 4 for r in rows], pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decoded(rows: DataFrame, vocabulary, separator: str = " ") -> DataFrame:
    """``(doc_id, ids, text)``: the vocabulary strings of each row's ``ids``, in order. This
    vocabulary's strings mark word ends themselves and have no decoder, so they are set
    apart by ``separator``. Null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        strings = pa.array(word_ids(vocabulary.value, Bpe).strings)
        for whole in batches:
            for batch in by_bytes(whole, "ids", 2 << 20):
                ids = batch.column("ids")
                parts = lists(strings.take(ids.flatten()), pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), pa.string())
                text = pc.if_else(ids.is_valid(), pc.binary_join(parts, separator), None)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, text], names=["doc_id", "ids", "text"])

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")

"""Packing of encoded documents into sequences of one length, by concatenating and cutting.

All documents, each closed by an end id, form one stream that is cut every ``length``
ids; only the last sequence can be short. Two passes give every document its place: the
first encodes each partition, writes the ids with their offsets in it and totals them;
the second adds the prefix sum of the totals and cuts. No row moves between partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesmith.llm.batches import by_bytes, utf8
from pagesmith.llm.encoder import shared_vocabulary, word_ids
from pagesmith.session import ship_package, work_path

ENCODED = "doc_id bigint, part int, before bigint, n bigint, ids binary"
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def encode_partitions(docs: DataFrame, vocabulary, end_id: int) -> DataFrame:
    """One row per document of ``(doc_id, text)``: its ids with ``end_id`` (little-endian,
    32 bits), their number, its partition and the ids before it there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        words, end = word_ids(vocabulary.value), end_id.to_bytes(4, "little")
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                ids = [words.encode(t) + end for t in utf8(batch.column("text"))]
                n = [len(x) // 4 for x in ids]
                first = [before + x for x in accumulate(n, initial=0)]
                before = first.pop()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([part] * len(n), pa.int32()), pa.array(first, pa.int64()), pa.array(n, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "before", "n", "ids"],
                )

    return docs.mapInArrow(run, ENCODED)


def cut(encoded: DataFrame, length: int) -> DataFrame:
    """The pieces of every document, cut where the stream passes a multiple of ``length``."""
    totals = encoded.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()  # a row per partition
    bases = dict(zip([r.part for r in totals], accumulate((r.n for r in totals), initial=0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for whole in batches:
            for batch in by_bytes(whole, "ids"):
                doc, part, before, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "part", "before", "n"))
                place = before + np.array([bases[p] for p in part.tolist()], dtype=np.int64)
                first, last = place // length, (place + n - 1) // length
                row = np.repeat(np.arange(len(n)), last - first + 1)
                sequence = np.arange(len(row)) - np.searchsorted(row, row) + first[row]
                start = np.maximum(place[row], sequence * length)
                size = np.minimum((place + n)[row], (sequence + 1) * length) - start
                # the pieces follow one another as the documents do: only offsets are new
                edges = np.concatenate([[0], np.cumsum(size * 4)]).astype(np.int32)
                ids = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(b"".join(batch.column("ids").to_pylist()))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (start - place[row], size)), ids, *map(pa.array, (n[row], sequence, start - sequence * length))],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    return encoded.mapInArrow(run, PIECES)


def pack(docs: DataFrame, length: int = 2048, end_id: int = 1, vocabulary: str | None = None) -> DataFrame:
    """One row per piece of each document: ``ids`` (little-endian, 32 bits) are ``length``
    ids of document ``doc_id`` from ``start`` on, at ``offset`` of sequence
    ``sequence_id``; ``doc_tokens`` counts the document's ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. A null text is an
    empty document, which still has its end id. Repeated rows and ids are packed each on
    their own. The encoded ids are written below the shared folder, so that both passes
    see the same partitions even when an executor is lost between them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_path(spark, "encoded", fresh=True)
    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    encode_partitions(narrow, shared_vocabulary(spark, vocabulary), end_id).write.option("compression", "zstd").parquet(path)
    return cut(spark.read.schema(ENCODED).parquet(path), length)

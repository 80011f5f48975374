"""Token-id files in patched frame-of-reference blocks.

Ids are stored in blocks of 128. A block keeps its smallest id and the others' differences
from it, packed at the width that nine in ten of them need; the wider ones leave their
high bits to a list of exceptions. An index of block starts gives access to any block.

A dataset is a folder of Parquet files in order of ``doc_id``. Each row is one segment of
whole documents: the packed ids as one binary value, beside them the documents' ids and
lengths. Spark writes and commits the files, so they can lie in any store that it reaches,
and a task that is run again leaves no second copy.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.llm.batches import by_bytes, utf8
from pagesmith.llm.encoder import shared_vocabulary, word_ids
from pagesmith.session import ship_package

MAGIC = b"PFR1"
BLOCK = 128
#: Ids after which a segment ends with its document.
SEGMENT = 1 << 18
SEGMENTS = "part int, before bigint, n bigint, doc_ids array<bigint>, lengths array<bigint>, payload binary"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def pack_ids(ids) -> bytes:
    """A segment's payload: magic, number of ids, of packed bytes and of exceptions; each
    block's minimum, width and start; the packed bytes; positions and high bits of the
    exceptions. All numbers are little-endian."""
    import numpy as np

    ids = np.asarray(ids, dtype=np.uint32)
    n = len(ids)
    if n == 0:
        return MAGIC + struct.pack("<QQQ", 0, 0, 0)
    # the last block is filled up with its last id, which adds no width
    blocks = np.concatenate([ids, np.full(-n % BLOCK, ids[-1], np.uint32)]).reshape(-1, BLOCK)
    lowest = blocks.min(axis=1)
    rest = blocks - lowest[:, None]
    common = np.partition(rest, BLOCK * 9 // 10, axis=1)[:, BLOCK * 9 // 10]
    widths = np.ceil(np.log2(common.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.uint64) * (BLOCK // 8))]).astype(np.uint64)
    packed = np.zeros(int(starts[-1]), np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        bits = (rest[rows][:, :, None] >> np.arange(width, dtype=np.uint32)) & 1
        data = np.packbits(bits.astype(np.uint8).reshape(len(rows), -1), axis=1, bitorder="little")
        packed[starts[rows].astype(np.int64)[:, None] + np.arange(width * BLOCK // 8)] = data
    high = (rest.astype(np.uint64) >> widths[:, None]).astype(np.uint32).ravel()
    where = np.flatnonzero(high).astype(np.uint32)
    header = MAGIC + struct.pack("<QQQ", n, len(packed), len(where))
    return header + b"".join(x.tobytes() for x in (lowest, widths, starts[:-1], packed, where, high[where]))


def unpack_ids(payload: bytes):
    """The ids of a segment as an array of unsigned 32-bit integers."""
    import numpy as np

    if payload[:4] != MAGIC:
        raise ValueError("not a token segment")
    n, size, exceptions = struct.unpack_from("<QQQ", payload, 4)
    if n == 0:
        return np.zeros(0, np.uint32)
    blocks, at = -(-n // BLOCK), 28

    def read(kind, count: int):
        nonlocal at
        out = np.frombuffer(payload, kind, count, at)
        at += out.nbytes
        return out

    lowest, widths, starts = read(np.uint32, blocks), read(np.uint8, blocks), read(np.uint64, blocks).astype(np.int64)
    packed, where, high = read(np.uint8, size), read(np.uint32, exceptions), read(np.uint32, exceptions)
    rest = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        data = packed[starts[rows][:, None] + np.arange(width * BLOCK // 8)]
        bits = np.unpackbits(data, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        rest[rows] = bits @ (1 << np.arange(width, dtype=np.uint32))
    flat = rest.ravel()
    flat[where] |= high << widths[where // BLOCK].astype(np.uint32)
    return (rest + lowest[:, None]).ravel()[:n]


def write_token_files(docs: DataFrame, path: str, end_id: int = 1, vocabulary: str | None = None, partitions: int | None = None) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are left out) and write the ids,
    each document's closed by ``end_id``, to the new folder ``path`` in order of
    ``doc_id``. A null text is an empty document, a null id comes first, rows with equal
    ids follow one another in order of a hash of their text."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = shared_vocabulary(spark, vocabulary)
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        from pyspark import TaskContext

        words, end = word_ids(shared.value), end_id.to_bytes(4, "little")
        part, before = TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0

        def segment() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([size], pa.int64()), pa.array([keys], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())), pa.array([pack_ids(np.frombuffer(b"".join(ids), np.uint32))], pa.binary())],
                names=["part", "before", "n", "doc_ids", "lengths", "payload"],
            )

        for whole in batches:
            for batch in by_bytes(whole, "text"):
                for key, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                    keys.append(key)
                    ids.append(words.encode(text) + end)
                    size += len(ids[-1]) // 4
                    if size >= SEGMENT:
                        yield segment()
                        keys, ids, before, size = [], [], before + size, 0
        if keys:
            yield segment()

    order = ["doc_id", "tie"]
    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("tie"), F.col("text").alias("text"))
    ordered = narrow.repartitionByRange(count, *order).sortWithinPartitions(*order).select("doc_id", "text")
    ordered.mapInArrow(run, SEGMENTS).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian, 32 bits)."""
    ship_package(spark)
    segments = spark.read.schema(SEGMENTS).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()  # a row per partition
    bases = dict(zip([r.part for r in totals], accumulate((r.n for r in totals), initial=0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            for row in range(batch.num_rows):
                part, before, lengths, payload = (batch.column(c)[row].as_py() for c in ("part", "before", "lengths", "payload"))
                ends = np.cumsum(lengths)
                edges = np.concatenate([[0], ends * 4]).astype(np.int32)
                ids = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(edges), pa.py_buffer(unpack_ids(payload).tobytes())])
                starts = bases[part] + before + ends - np.array(lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), ids],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return segments.select("part", "before", "doc_ids", "lengths", "payload").mapInArrow(run, DOCUMENTS)

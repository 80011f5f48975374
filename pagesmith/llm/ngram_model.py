"""Language-model scores from a Bloom filter of quantised word-pair counts.

Training counts single words exactly and word pairs approximately. A pair seen ``c`` times
is stored in a Bloom filter once for each level 1 to 1 + floor(log2 c); its count is read
back by probing level after level until one is missing. Probabilities mix the two:

    P(w | h) = (1 - mix) * P(w) + mix * count(h w) / count(h)

where P(w) is the additively smoothed word frequency. The filter is made of segments, each
built by one task from the pairs that hash to it, and sent to the workers in parts of
bounded size, so no task holds more than one part however large the corpus. The texts are
read once, with the first part; pairs that belong to later parts are stored by part, and
each of these is then probed for its own pairs alone. Word counts reach the documents by a
join, never by a broadcast.

Text is lower-cased (A-Z) and split at ASCII white space; every document ends in an end
token, which also stands before its first word. Words are known by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesmith.llm.batches import by_bytes, utf8
from pagesmith.session import ship_package, work_path

MIX = 0.3
#: Bits of the filter for each stored level, and how many of them mark one.
ENTRY_BITS, MARKS = 12, 6
BLOCK_BITS = 512
#: Training tokens for each segment of the filter, which makes 0.75 MB at most and mostly
#: a third of that; segments in a part that is broadcast, and those fetched at once.
SEGMENT_TOKENS, PART_SEGMENTS, FETCHED = 1 << 19, 256, 16
#: Bytes of text that are scored together with one copy of their words' counts.
GROUP_BYTES = 16 << 20
KEPT_WORDS = 500_000
TEXT_AT_ONCE = 2 << 20
KEYS_AT_ONCE = 1 << 23
#: What the score of a pair needs beside its count.
PAIR = [("pair", "<u8"), ("base", "<f4"), ("before", "<f4")]


class _Hashes(dict):
    """XXH64 of words, as this worker met them."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


_hashes = _Hashes()


def hashed(words):
    """The words' hashes as an array."""
    import numpy as np

    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def token_keys(texts: list[bytes]):
    """Hashes of all the texts' tokens one after another, and each text's number of them.
    The end token has the hash of the empty word, which no text holds."""
    import numpy as np

    words = [t.lower().split() for t in texts]
    for w in words:
        w.append(b"")
    lengths = np.array([len(w) for w in words], np.int64)
    keys = np.fromiter(map(_hashes.__getitem__, chain.from_iterable(words)), np.uint64, int(lengths.sum()))
    return keys, lengths


def _mixed(x):
    import numpy as np

    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def pair_keys(keys, segment_bits: int):
    """For each token of ``keys`` the pair that it forms with the one before: its segment
    in the upper part of the number, 32 bits of hash below. Segments grow in number, not in
    size, so the few pairs that share a hash stay as rare."""
    import numpy as np

    before = np.concatenate([[_hashes[b""]], keys[:-1]]).astype(np.uint64)
    return _mixed(before * np.uint64(0x94D049BB133111EB) + keys) >> np.uint64(32 - segment_bits)


def _marks(low, level: int, blocks):
    """A stored level's block among ``blocks``, and its bits there."""
    import numpy as np

    x = _mixed(low + np.uint64(level << 44))
    y = _mixed(x)
    return ((x >> np.uint64(32)) * blocks) >> np.uint64(32), [(y >> np.uint64(9 * i)) & np.uint64(BLOCK_BITS - 1) for i in range(MARKS)]


def word_counts(train: DataFrame) -> DataFrame:
    """``(key, n)``: exact counts of all tokens of column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: Counter = Counter()

        def counted() -> pa.RecordBatch:
            keys = hashed(met).view("int64")
            batch = pa.RecordBatch.from_arrays([pa.array(keys), pa.array(list(met.values()), pa.int64())], names=["key", "n"])
            met.clear()
            return batch

        for whole in batches:
            for batch in by_bytes(whole, "text", TEXT_AT_ONCE):
                for text in utf8(batch.column("text")):
                    met.update(text.lower().split())
                met[b""] += batch.num_rows
                if len(met) >= KEPT_WORDS:
                    yield counted()
        if met:
            yield counted()

    return train.select("text").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def pair_filter(train: DataFrame, segment_bits: int) -> DataFrame:
    """``(segment, bits)``: the filter over all word pairs of column ``text``. Tasks count
    their own pairs first and send four bytes of hash for each."""

    def packed(pairs: list) -> pa.RecordBatch:
        import numpy as np

        found, n = np.unique(np.concatenate(pairs), return_counts=True)
        low = found.astype(np.uint32)
        segments, first = np.unique(found >> np.uint64(32), return_index=True)
        edges = [*first.tolist(), len(found)]
        spans = list(zip(edges, edges[1:]))
        return pa.RecordBatch.from_arrays(
            [pa.array(segments.astype(np.int32)), pa.array([low[a:b].tobytes() for a, b in spans]), pa.array([n[a:b].astype(np.uint32).tobytes() for a, b in spans])],
            names=["segment", "low", "n"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for whole in batches:
            for batch in by_bytes(whole, "text", TEXT_AT_ONCE):
                kept.append(pair_keys(token_keys(utf8(batch.column("text")))[0], segment_bits))
                size += len(kept[-1])
                if size >= KEYS_AT_ONCE:
                    yield packed(kept)
                    kept, size = [], 0
        if kept:
            yield packed(kept)

    def build(table: pa.Table) -> pa.Table:
        import numpy as np

        low = np.frombuffer(b"".join(table.column("low").to_pylist()), np.uint32)
        pairs, where = np.unique(low.astype(np.uint64), return_inverse=True)
        n = np.bincount(where, np.frombuffer(b"".join(table.column("n").to_pylist()), np.uint32))
        levels = 1 + np.floor(np.log2(n)).astype(np.int64)
        blocks = -(-int(levels.sum()) * ENTRY_BITS // BLOCK_BITS)
        bits = np.zeros(blocks * BLOCK_BITS, np.bool_)
        for level in range(1, int(levels.max()) + 1):
            block, marks = _marks(pairs[levels >= level], level, np.uint64(blocks))
            for mark in marks:
                bits[(block * np.uint64(BLOCK_BITS) + mark).astype(np.int64)] = True
        return pa.table({"segment": table.column("segment").slice(0, 1), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    counted = train.select("text").mapInArrow(count, "segment int, low binary, n binary")
    return counted.groupBy("segment").applyInArrow(build, "segment int, bits binary")


class FilterPart:
    """``size`` segments of the filter from ``start`` on. They are fetched little by little
    into one buffer, so the filter is held only once."""

    def __init__(self, pairs: DataFrame, start: int, size: int) -> None:
        import numpy as np

        self.start = np.uint64(start)
        self.blocks, self.first, self.bits = np.zeros(size, np.uint64), np.zeros(size, np.uint64), bytearray()
        for at in range(start, start + size, FETCHED):
            for row in pairs.where(F.col("segment").between(at, min(at + FETCHED, start + size) - 1)).collect():
                place = row.segment - start
                self.first[place], self.blocks[place] = len(self.bits) * 8 // BLOCK_BITS, len(row.bits) * 8 // BLOCK_BITS
                self.bits += row.bits

    def counts(self, pairs):
        """The count of each pair of this part's segments as its levels tell it; zero for pairs not found."""
        import numpy as np

        bits = np.frombuffer(self.bits, np.uint8)
        segment = ((pairs >> np.uint64(32)) - self.start).astype(np.int64)
        found, here, level = np.zeros(len(pairs)), np.flatnonzero(self.blocks[segment]), 1
        while len(here):
            at = segment[here]
            block, marks = _marks(pairs[here] & np.uint64((1 << 32) - 1), level, self.blocks[at])
            start, alive = (block + self.first[at]) * np.uint64(BLOCK_BITS // 8), np.arange(len(here))
            for mark in marks:
                m = mark[alive]
                byte = bits[(start[alive] + (m >> np.uint64(3))).astype(np.int64)]
                alive = alive[(byte >> (m & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            here = here[alive]
            found[here] = (2 ** (level - 1) + 2**level - 1) / 2
            level += 1
        return found


SCORES = "doc_id bigint, digest bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, part_score double, part int, pairs binary"
COLUMNS = ["doc_id", "digest", "held_out", "n_tokens", "n_known", "base_score", "part_score", "part", "pairs"]


def _likely(pairs, counts, mix: float):
    """log10 probability of each pair (``PAIR``) with its count; by its last word alone where
    the first is unknown."""
    import numpy as np

    before = pairs["before"]
    seen = np.minimum(counts, before) / np.maximum(before, 1)
    return np.log10(np.where(before > 0, (1 - mix) * pairs["base"] + mix * seen, pairs["base"]))


def _sums(values, lengths):
    """Sums of consecutive runs, none of them empty."""
    import numpy as np

    return np.add.reduceat(values, np.cumsum(lengths) - lengths)


def _scored(docs: DataFrame, counts: DataFrame, part, part_segments: int, segment_bits: int, tokens: int, words: int, mix: float) -> DataFrame:
    """One row per document with its scores by the first part of the filter (``part`` 0), and
    one for each later part that some of its pairs belong to, with these ``pairs``."""

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        met: dict[int, list] = {}
        for whole in batches:
            for batch in by_bytes(whole, "text", TEXT_AT_ONCE):
                here: dict[int, set] = {}
                for group, text in zip(batch.column("group").to_pylist(), utf8(batch.column("text"))):
                    here.setdefault(group, {b""}).update(text.lower().split())
                for group, found in here.items():
                    met.setdefault(group, []).append(hashed(found))
        for group, parts in met.items():
            keys = np.unique(np.concatenate(parts)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), group, np.int32)), pa.array(keys)], names=["to", "key"])

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        import numpy as np

        order = np.argsort(known := right.column("key").to_numpy().view(np.uint64))
        known, n = known[order], right.column("n").to_numpy()[order]
        out = []
        for whole in left.to_batches():
            for batch in by_bytes(whole, "text", TEXT_AT_ONCE):
                keys, lengths = token_keys(utf8(batch.column("text")))
                at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                c = np.where(known[at] == keys, n[at], 0) if len(known) else np.zeros(len(keys), np.int64)
                end = np.searchsorted(known, np.uint64(_hashes[b""]))
                first = n[end] if end < len(known) and known[end] == _hashes[b""] else 0
                pairs = np.empty(len(keys), PAIR)
                base = (c + 0.5) / (tokens + 0.5 * (words + 1))
                pairs["pair"], pairs["base"], pairs["before"] = pair_keys(keys, segment_bits), base, np.concatenate([[first], c[:-1]])
                place = (pairs["pair"] >> np.uint64(32)).astype(np.int64) // part_segments
                place[pairs["before"] == 0] = 0  # no part is asked for their count
                found, here = np.zeros(len(keys)), np.flatnonzero((place == 0) & (pairs["before"] > 0))
                found[here] = part.value.counts(pairs["pair"][here])
                now = np.where(place == 0, _likely(pairs, found, mix), 0.0)
                about = [batch.column(c) for c in ("doc_id", "digest", "held_out")]
                about += [pa.array(lengths), *(pa.array(_sums(x, lengths)) for x in ((c > 0).astype(np.int64), np.log10(base)))]
                none = pa.nulls(len(lengths), pa.binary())
                out.append(pa.table([*about, pa.array(_sums(now, lengths)), pa.array(np.zeros(len(lengths), np.int32)), none], names=COLUMNS))
                for later in np.unique(place[place > 0]).tolist():
                    belongs = place == later
                    size = _sums(belongs.astype(np.int64), lengths)
                    edges = pa.py_buffer(np.concatenate([[0], np.cumsum(size * pairs.itemsize)]).astype(np.int32))
                    packed = pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, edges, pa.py_buffer(pairs[belongs].tobytes())])
                    rows = pa.table([*about, pa.nulls(len(size), pa.float64()), pa.array(np.full(len(size), later, np.int32)), packed], names=COLUMNS)
                    out.append(rows.filter(pa.array(size > 0)))
        return pa.concat_tables(out) if out else pa.table([[]] * len(COLUMNS), schema=SCHEMA)

    needed = docs.mapInArrow(wanted, "to int, key bigint").join(counts, "key")
    return docs.groupBy("group").cogroup(needed.groupBy("to")).applyInArrow(score, SCORES)


SCHEMA = pa.schema(list(zip(COLUMNS, [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int32(), pa.binary()])))


def _probed(rows: DataFrame, part, mix: float) -> DataFrame:
    """``rows`` of a later part with ``part_score`` filled in from their ``pairs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for whole in batches:
            for batch in by_bytes(whole, "pairs", TEXT_AT_ONCE):
                packed = batch.column("pairs").to_pylist()
                pairs = np.frombuffer(b"".join(packed), PAIR)
                lengths = np.array([len(x) for x in packed], np.int64) // pairs.itemsize
                score = pa.array(_sums(_likely(pairs, part.value.counts(pairs["pair"]), mix), lengths))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in COLUMNS[:6]), score], names=COLUMNS[:7])

    return rows.select(*COLUMNS[:6], "pairs").mapInArrow(run, rows.select(COLUMNS[:7]).schema)


def _stored(table: DataFrame) -> DataFrame:
    """``table`` written below the shared folder and read from there."""
    path = work_path(table.sparkSession, "ngram_model", fresh=True)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def scores(docs: DataFrame, held_out: Column, mix: float = MIX, segment_tokens: int = SEGMENT_TOKENS, part_segments: int = PART_SEGMENTS) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row
    of ``docs`` (``doc_id``, ``text``; other columns are left out).

    The model learns from the rows where ``held_out`` is false. ``n_known`` counts tokens
    seen in training; ``base_score`` is the log10 probability by single words alone,
    ``score`` that by the whole model. A null text is an empty document, whose only token
    is its end. Without any training text every token has probability 1."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = rows.where(~F.col("held_out"))
    counts = _stored(word_counts(train))
    words, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    segment_bits = max(0, (tokens // segment_tokens).bit_length())
    segments = 1 << segment_bits
    pairs = _stored(pair_filter(train, segment_bits))

    def part(start: int):
        return spark.sparkContext.broadcast(FilterPart(pairs, start, min(part_segments, segments - start)))

    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES + 1)
    digest = F.xxhash64("text")
    dealt = rows.select("*", digest.alias("digest"), F.pmod(F.xxhash64("doc_id", digest), F.lit(groups)).cast("int").alias("group")).repartition("group")
    path, probed = (work_path(spark, name, fresh=True) for name in ("ngram_scores", "ngram_part_scores"))
    shared = part(0)
    _scored(dealt, counts, shared, part_segments, segment_bits, tokens, words, mix).write.partitionBy("part").parquet(path)
    shared.destroy()  # its scores are written: no later job asks for it
    scored = spark.read.schema(SCORES).parquet(path)
    passes = scored.where("part = 0").select(*COLUMNS[:7], F.lit(1).alias("copies"))
    for start in range(part_segments, segments, part_segments):
        shared = part(start)
        _probed(scored.where(F.col("part") == start // part_segments), shared, mix).write.mode("append").parquet(probed)
        shared.destroy()
    if segments > part_segments:
        passes = passes.unionByName(spark.read.schema(passes.drop("copies").schema).parquet(probed).withColumn("copies", F.lit(0)))
    # equal rows have equal scores: they are summed as one and told apart by number again
    same = passes.groupBy("doc_id", "digest", "held_out", "n_tokens", "n_known").agg(
        F.max("base_score").alias("base_score"), F.sum("part_score").alias("score"), F.sum("copies").cast("int").alias("copies")
    )
    return same.select("*", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("_")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", (F.col("score") / F.col("copies")).alias("score")
    )

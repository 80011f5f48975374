"""Near copies by SimHash fingerprints, found through tables of distances to pivots.

Each distinct fingerprint gets a row of Hamming distances to fixed reference fingerprints
(the pivots). By the triangle inequality two fingerprints are at least as far apart as
any of their coordinates, so a pair is discarded by its largest coordinate difference,
and the few that survive are compared bit by bit.

The pivots also say which pairs to look at. They come in groups that differ from the zero
pivot within one byte only, chosen so that a group's distances tell that byte. Two
differing bits touch two bytes at most, so a linked pair agrees in the coordinates of six
groups of the eight: fingerprints are compared where six groups agree. No such bucket can
hold more than 65,536 distinct fingerprints, whatever the data.
"""

from __future__ import annotations

from itertools import combinations, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesmith.llm.batches import lists, utf8
from pagesmith.operators.components import component_roots
from pagesmith.session import checkpointed, ship_package

#: Within a byte, the numbers of set bits under these masks differ between any two values.
BYTE_MASKS = (35, 36, 160, 85, 198, 207)
#: Most bits by which linked fingerprints may differ: as many bytes are left out of a key.
MAX_BITS = 2
HASHED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Each bit is 1 where over half of the shingles' XXH64 values (seed 42) have a 1."""
    import numpy as np
    import xxhash

    words = text.lower().split()  # of bytes: changes A-Z only and splits at ASCII white space
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    n, ones = len(words) - k + 1, np.zeros(64, np.int64)
    for first in range(0, n, HASHED_AT_ONCE):
        values = np.fromiter(hashes, np.uint64, min(HASHED_AT_ONCE, n - first))
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column | str, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text column as a signed long; without words it is zero."""

    def run(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in utf8(column)], type=pa.int64())

    return F.arrow_udf(run, "bigint")(text)


def pivot_distances(values):
    """Hamming distances of fingerprints (unsigned) to the zero pivot and to six pivots
    for each byte: a row of 49 for each."""
    import numpy as np

    pivots = [0] + [mask << (8 * byte) for byte in range(8) for mask in BYTE_MASKS]
    return np.bitwise_count(values[:, None] ^ np.array(pivots, np.uint64)).astype(np.int8)


def bucket_keys(fingerprint: Column | str) -> Column:
    """One key for each choice of bytes to leave out, made of the other groups' distances."""
    kept = [set(range(8)) - set(out) for out in combinations(range(8), MAX_BITS)]

    def run(column: pa.Array) -> pa.Array:
        import numpy as np

        table = pivot_distances(column.to_numpy(zero_copy_only=False).view(np.uint64)).astype(np.int64)
        # a group's distances less the zero pivot's depend on its own byte alone
        groups = (table[:, 1:] - table[:, :1]).reshape(-1, 8, len(BYTE_MASKS)) + 8
        signs = (groups * 17 ** np.arange(len(BYTE_MASKS))).sum(axis=2).astype(np.uint64)
        keys = np.empty((len(table), len(kept)), np.uint64)
        for k, use in enumerate(kept):
            key = np.full(len(table), k + 1, np.uint64)
            for byte in sorted(use):
                key = (key ^ signs[:, byte]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            keys[:, k] = key
        return lists(keys.view(np.int64).ravel(), np.full(len(table), len(kept)), pa.int64())

    return F.arrow_udf(run, "array<bigint>")(fingerprint)


def bucket_links(members: Column | str, max_bits: int) -> Column:
    """The linked pairs within each list of fingerprints."""
    def run(column: pa.Array) -> pa.Array:
        import numpy as np

        values = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        sizes = np.array([len(x) for x in column], np.int64)
        bucket, ends = np.repeat(np.arange(len(sizes)), sizes), np.repeat(np.cumsum(sizes), sizes)
        table, here, found = pivot_distances(values), np.arange(len(values)), []
        for step in range(1, int(sizes.max(initial=0))):
            here = here[here + step < ends[here]]
            near = here[np.abs(table[here] - table[here + step]).max(axis=1, initial=0) <= max_bits]
            near = near[np.bitwise_count(values[near] ^ values[near + step]) <= max_bits]
            found.append(np.stack([near, near + step]))
        first, second = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        order = np.argsort(bucket[first], kind="stable")
        signed = values.view(np.int64)
        pairs = pa.StructArray.from_arrays([pa.array(signed[x[order]]) for x in (first, second)], ["a", "b"])
        offsets = np.concatenate([[0], np.cumsum(np.bincount(bucket[first], minlength=len(sizes)))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pairs)

    return F.arrow_udf(run, "array<struct<a:bigint,b:bigint>>")(members)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct values in column ``fingerprint`` that differ in
    ``max_bits`` bits or fewer."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    keyed = distinct.select("fingerprint", F.explode(bucket_keys("fingerprint")).alias("key"))
    buckets = keyed.groupBy("key").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    links = buckets.select(F.explode(bucket_links("members", max_bits)).alias("link"))
    return links.select(F.least("link.a", "link.b").alias("a"), F.greatest("link.a", "link.b").alias("b")).distinct()


def fingerprint_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, root)`` for every distinct fingerprint of ``marked``: ``root`` is the
    smallest fingerprint that links lead to. Copies count once, so they cost one row."""
    distinct = marked.select("fingerprint").distinct()
    roots = component_roots(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs`` (``doc_id``,
    ``text``; other columns are left out).

    Documents are linked where their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the smallest id that links lead to, a document's own included.
    Null and blank texts have fingerprint zero and are linked like any other. Repeated ids
    stay repeated; a null id is a component's smallest only if it has no other."""
    ship_package(docs.sparkSession)
    marked = checkpointed(docs.select("doc_id", fingerprints("text", shingle_words).alias("fingerprint")))
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = first.join(fingerprint_groups(marked, max_bits), "fingerprint")
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = checkpointed(rooted.join(lowest, "root").select("fingerprint", "component_id"))
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, all columns, without near copies: of each group that
    ``near_copies`` finds the row with the smallest ``doc_id`` stays (of equal ids that with
    the smallest hash of its text; rows without an id only in groups that have none)."""
    ship_package(docs.sparkSession)
    marked = checkpointed(docs.select("doc_id", F.xxhash64("text").alias("digest"), fingerprints("text", shingle_words).alias("fingerprint")))
    rows = marked.groupBy("fingerprint").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest")).alias("row"))
    chosen = rows.join(fingerprint_groups(marked, max_bits), "fingerprint").groupBy("root").agg(F.min("row").alias("row"))
    chosen = checkpointed(chosen.select(F.col("row.doc_id").alias("_id"), F.col("row.digest").alias("_digest")))
    packed = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_own"), F.xxhash64("text").alias("_hash"))
    met = packed.join(chosen, F.col("_own").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_digest")), "left_semi")
    return met.dropDuplicates(["_own", "_hash"]).select("_row.*")

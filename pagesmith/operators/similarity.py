"""Near-duplicate pages: word 5-gram shingles, MinHash banding and exact verification.

Pages are compared by the Jaccard similarity of their sets of five-word shingles.
Candidates come from MinHash locality-sensitive hashing (``bands`` x ``rows`` hashes,
all JVM expressions), so no page is compared with every other; every candidate is then
verified with its true Jaccard similarity. Pages with identical shingle sets are first
collapsed to one representative, so a large group of copies costs one signature and
never fills a band bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesmith.functions.batches import made_in_pieces
from pagesmith.operators.components import component_roots
from pagesmith.operators.enrich import bodies
from pagesmith.session import stored
from pagesmith.sources.staging import extraction_time

SHINGLE_WORDS = 5


def _merged(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Join by shuffle and merge. A broadcast would pass through the driver, which then needs
    memory for each side that the planner takes for a small one."""
    return left.join(right.hint("merge"), on)


def page_texts(staged: DataFrame) -> DataFrame:
    """``(source_key, text)``: section bodies of the key's newest record joined by spaces
    and lower-cased; among distinct tied records the smallest text is used."""
    key = F.col("_pipeline.source_key")
    rec = staged.select(
        key.alias("source_key"),
        extraction_time().alias("t"),
        F.col("_pipeline.run_id").alias("r"),
        F.lower(bodies(" ")).alias("text"),
    )
    # no join: the planner takes long texts for short ones and would broadcast them
    tied = rec.where(F.col("source_key").isNotNull()).groupBy("source_key", "t", "r").agg(F.min("text").alias("text"))
    return tied.groupBy("source_key").agg(F.max_by("text", F.struct("t", "r")).alias("text"))


def shingle_set(text: str | None, n: int = SHINGLE_WORDS) -> list[int]:
    """Sorted distinct signed 64-bit hashes (xxh64) of the runs of ``n`` consecutive
    white-space separated words of ``text``; empty under ``n`` words."""
    import xxhash

    words = (text or "").split()
    out = set()
    for i in range(len(words) - n + 1):
        h = xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode("utf-8"))
        out.add(h - (1 << 64) if h >= 1 << 63 else h)
    return sorted(out)


def _shingle_sets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    import numpy as np

    return made_in_pieces(texts, lambda t: np.array(shingle_set(t), dtype=np.int64), pa.list_(pa.int64()), lambda sh: sh.nbytes)


def shingled(texts: DataFrame) -> DataFrame:
    """``(source_key, sh)`` for pages with at least one shingle (Arrow-batched Python)."""
    from pagesmith.session import ship_package

    ship_package(texts.sparkSession)
    # not deterministic, so that the filter does not make all shingles a second time
    hashes = F.arrow_udf(_shingle_sets, "array<bigint>").asNondeterministic()
    return texts.select("source_key", hashes("text").alias("sh")).where(F.size("sh") > 0)


def stored_shingles(texts: DataFrame) -> DataFrame:
    """``shingled`` pages with a ``digest`` of their shingle set, written once. The planner then
    knows how large the sets are, and does not broadcast them."""
    return stored(shingled(texts).withColumn("digest", F.sha2(F.to_json("sh"), 256)))


def copy_groups(sh: DataFrame) -> DataFrame:
    """Pages with identical shingle sets: ``(source_key, rep, group_size)`` where ``rep``
    is the smallest key of the group. Sets are told by their digests and partially
    aggregated, so a huge group of copies is reduced map-side and never gathered into one list."""
    groups = sh.groupBy("digest").agg(F.min("source_key").alias("rep"), F.count(F.lit(1)).alias("group_size"))
    return _merged(sh.select("source_key", "digest"), groups, "digest").select("source_key", "rep", "group_size")


def representatives(sh: DataFrame, groups: DataFrame) -> DataFrame:
    """The pages of ``sh`` that stand for their group of copies."""
    return _merged(sh, groups.where(F.col("source_key") == F.col("rep")).select("source_key"), "source_key")


_MASK = (1 << 64) - 1


def _seeds(k: int) -> "np.ndarray":
    import numpy as np

    return np.array([((i + 1) * 0x9E3779B97F4A7C15) & _MASK for i in range(k)], dtype=np.uint64)


def band_keys(shingles: pd.Series, bands: int, rows: int) -> pd.Series:
    """MinHash band keys of each shingle set: ``bands * rows`` seeded 64-bit mixes of the
    shingle hashes, minimised per seed, then each band's ``rows`` minima folded into one
    key. Vectorised with numpy over the whole set (a shingles x seeds matrix per page)."""
    import numpy as np

    seeds = _seeds(bands * rows)
    out = []
    with np.errstate(over="ignore"):
        for arr in shingles:
            x = np.asarray(arr, dtype=np.int64).view(np.uint64)[:, None] ^ seeds[None, :]
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            x = x ^ (x >> np.uint64(31))
            sig = x.min(axis=0).reshape(bands, rows)
            key = np.zeros(bands, dtype=np.uint64)
            for r in range(rows):
                key = (key ^ sig[:, r]) * np.uint64(0x100000001B3)
            out.append(key.view(np.int64))
    return pd.Series(out)


def candidate_pairs(reps: DataFrame, bands: int, rows: int) -> DataFrame:
    """Representative pairs ``(a, b)``, ``a < b``, sharing at least one MinHash band."""
    from pagesmith.session import ship_package

    ship_package(reps.sparkSession)
    keys = F.pandas_udf(lambda s: band_keys(s, bands, rows), "array<bigint>")
    banded = reps.select("source_key", F.posexplode(keys("sh")).alias("band", "bucket"))
    a = banded.select(F.col("source_key").alias("a"), "band", "bucket")
    b = banded.select(F.col("source_key").alias("b"), "band", "bucket")
    return _merged(a, b, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def verified_pairs(reps: DataFrame, cands: DataFrame, threshold: float) -> DataFrame:
    """Candidates with true Jaccard similarity at least ``threshold``."""
    left = reps.select(F.col("source_key").alias("a"), F.col("sh").alias("sa"))
    right = reps.select(F.col("source_key").alias("b"), F.col("sh").alias("sb"))
    j = _merged(_merged(cands, left, "a"), right, "b")
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    return j.select("a", "b", (inter / union).alias("similarity")).where(F.col("similarity") >= threshold)


def near_duplicate_pairs(texts: DataFrame, threshold: float = 0.8, bands: int = 32, rows: int = 4) -> DataFrame:
    """Pairs ``key_a < key_b`` whose shingle sets have Jaccard similarity >= ``threshold``
    (the true value, as ``similarity``). With the default banding a pair at 0.8 is
    missed with probability about 5e-8, at 0.9 about 1e-15."""
    sh = stored_shingles(texts)
    groups = copy_groups(sh)
    reps = representatives(sh, groups)
    rep_pairs = verified_pairs(reps, candidate_pairs(reps, bands, rows), threshold)
    members = groups.select("source_key", "rep")
    ma = members.select(F.col("source_key").alias("ka"), F.col("rep").alias("a"))
    mb = members.select(F.col("source_key").alias("kb"), F.col("rep").alias("b"))
    across = _merged(_merged(rep_pairs, ma, "a"), mb, "b").select("ka", "kb", "similarity")
    within = _merged(ma, mb.withColumnRenamed("b", "a"), "a").where(F.col("ka") < F.col("kb")).select(
        "ka", "kb", F.lit(1.0).alias("similarity")
    )
    both = across.unionByName(within)
    return both.select(
        F.least("ka", "kb").alias("key_a"), F.greatest("ka", "kb").alias("key_b"), "similarity"
    ).where(F.col("key_a") < F.col("key_b")).distinct()


def duplicate_clusters(texts: DataFrame, threshold: float = 0.8, bands: int = 32, rows: int = 4) -> DataFrame:
    """Connected components of pages linked by similarity >= ``threshold``, named by their
    smallest key: ``(source_key, cluster_key, cluster_size)`` for clusters of two or more.

    Copies are linked through their group's representative, and components of the
    representative graph are found in about as many joins as a chain's length has digits in
    base two, so no pair list within a group and
    no whole component is ever gathered in one place."""
    sh = stored_shingles(texts)
    groups = copy_groups(sh)
    reps = representatives(sh, groups)
    edges = stored(verified_pairs(reps, candidate_pairs(reps, bands, rows), threshold).select("a", "b"))
    roots = component_roots(edges).withColumnRenamed("node", "rep")
    members = groups.join(roots, "rep", "left").select("source_key", F.coalesce("root", "rep").alias("cluster_key"))
    sizes = members.groupBy("cluster_key").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_key").where(F.col("cluster_size") >= 2).select(
        "source_key", "cluster_key", "cluster_size"
    )

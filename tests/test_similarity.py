"""Near-duplicate pairs and clusters against exhaustive comparison, on made-up texts
with a large group of exact copies, near copies, a chain and unrelated pages."""

import itertools
import random

import pytest

from pagesmith.operators.similarity import duplicate_clusters, near_duplicate_pairs, shingle_set, stored_shingles


def _texts():
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    base = [rng.choice(vocab) for _ in range(200)]
    rows = [(f"copy{i:02d}", " ".join(base)) for i in range(12)]  # a group of exact copies
    near = list(base)
    near[100] = "changed"
    rows.append(("near1", " ".join(near)))
    chain = [rng.choice(vocab) for _ in range(300)]
    for i in range(4):  # each step edits a few words, so neighbours link but the ends may not
        rows.append((f"chain{i}", " ".join(chain)))
        for j in rng.sample(range(300), 6):
            chain[j] = rng.choice(vocab)
    for i in range(20):
        rows.append((f"other{i:02d}", " ".join(rng.choice(vocab) for _ in range(150))))
    rows.append(("short", "too short"))
    rows.append(("empty", None))
    return rows


def _truth(rows):
    sh = {k: set(shingle_set(t)) for k, t in rows}
    out = {}
    for a, b in itertools.combinations(sorted(k for k in sh if sh[k]), 2):
        out[(a, b)] = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
    return out


def test_pairs(spark):
    rows = _texts()
    truth = _truth(rows)
    df = spark.createDataFrame(rows, "source_key string, text string")
    got = {(r.key_a, r.key_b): r.similarity for r in near_duplicate_pairs(df).collect()}
    assert {p for p, j in truth.items() if j >= 0.9} <= set(got)
    assert all(truth[p] >= 0.7 and abs(truth[p] - s) <= 0.1 for p, s in got.items())


def test_clusters(spark):
    rows = _texts()
    truth = _truth(rows)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, b), j in truth.items():
        if j >= 0.8:
            parent[find(a)] = find(b)
    comps = {}
    for k in list(parent):
        comps.setdefault(find(k), set()).add(k)
    expected = {k: (min(c), len(c)) for c in comps.values() if len(c) > 1 for k in c}
    df = spark.createDataFrame(rows, "source_key string, text string")
    got = {r.source_key: (r.cluster_key, r.cluster_size) for r in duplicate_clusters(df).collect()}
    assert got == expected
    assert got["copy05"] == ("copy00", 13)


@pytest.fixture
def long_texts(spark, tmp_path):
    """Texts that Parquet keeps in few bytes, though each has thousands of shingles."""
    words = "concat_ws(' ', transform(sequence(1, 4000), i -> concat('w', (id * i) % 4001)))"
    spark.range(1, 101).selectExpr("concat('k', id) AS source_key", f"{words} AS text", "repeat('other ', 100) AS other").repartition(1).write.parquet(f"{tmp_path}/t")
    return spark.read.parquet(f"{tmp_path}/t").select("source_key", "text")


def _planned_bytes(df):
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def test_planner_knows_the_size_of_shingle_sets(spark, long_texts):
    sets = stored_shingles(long_texts)
    held = sum(8 * r.n for r in sets.selectExpr("size(sh) AS n").collect())
    assert held > 3_000_000 and _planned_bytes(sets.select("source_key", "sh")) > held / 2


def test_pairs_do_not_broadcast_shingle_sets(spark, long_texts):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")  # the sets hold three times as much
    try:
        plan = near_duplicate_pairs(long_texts)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_pairs_need_no_driver_memory_for_joins(spark):
    texts = [(f"k{i}", " ".join(f"w{i // 2}x{j}" for j in range(40)) + " end" * (i % 2)) for i in range(8)]
    pairs = near_duplicate_pairs(spark.createDataFrame(texts, "source_key string, text string"))
    assert {(r.key_a, r.key_b) for r in pairs.collect()} == {(f"k{i}", f"k{i + 1}") for i in range(0, 8, 2)}
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

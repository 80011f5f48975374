"""Jobs that keep state, over inputs that arrive in parts or are odd."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from pagesmith.operators.components import component_roots
from pagesmith.operators.inference import fallback_infer
from pagesmith.plans import usage


def in_parts(spark, source, target, table, key, parts=3):
    """Yield after each arrival of one more part of ``table`` in folder ``target``."""
    whole = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    os.makedirs(os.path.join(target, f"{table}.parquet"), exist_ok=True)
    for part in range(parts):
        staged = os.path.join(target, f"part-{part}")
        whole.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part).coalesce(1).write.parquet(staged)
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(staged, name), os.path.join(target, f"{table}.parquet", name))
        yield part


def rows(df):
    return sorted(map(str, df.collect()))


def test_late_payloads_appear_in_the_audit(spark, small_dir, tmp_path):
    target = str(tmp_path / "in")
    os.makedirs(target)
    shutil.copy(os.path.join(small_dir, "model_calls.parquet"), target)
    for _ in in_parts(spark, small_dir, target, "call_payloads", "request_id", parts=2):
        found = rows(usage.payload_audit(spark, target))
    assert found == rows(usage.payload_audit(spark, small_dir))


def _always_failing():
    return lambda messages: {"reply": None, "status_code": 503, "input_tokens": None, "output_tokens": None, "error": "down"}


def test_fallback_never_returns_to_an_endpoint(spark):
    asked = spark.createDataFrame([(1, "a")], "id int, endpoint string").withColumn(
        "messages", F.array(F.struct(F.lit("user").alias("role"), F.lit("hi").alias("content")))
    )
    routes = {"a": "b", "b": "a", "c": None}
    done = fallback_infer(asked, dict.fromkeys(routes, _always_failing), routes).collect()
    assert [(r.served_by, r.attempt) for r in done] == [(None, 2)]


def test_components_of_a_chain_a_star_and_a_cycle(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    found = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 120)}, 201: 200, 202: 200}
    assert component_roots(spark.createDataFrame([], "a int, b int")).collect() == []

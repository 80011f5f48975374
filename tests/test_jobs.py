"""End-to-end jobs: streams against their batch forms and across restarts, reply
ingestion reruns, model calls through a made-up stand-in backend, approximate
aggregates within their bounds, and the learned classifiers' held-out accuracy."""

import json
import math
import threading
import time

from pyspark.sql import functions as F

from pagesmith.operators import inference, usage as usage_ops
from pagesmith.plans import enrichment, pages
from pagesmith.session import job_path, read_table
from pagesmith.sources.tables import calls
from tests.compare import rows


def _echo_backend():
    # a made-up model: answers with the last message's length, fails on "fail"
    def chat(messages):
        text = messages[-1]["content"]
        if "fail" in text:
            return {"status_code": 503, "error": "HTTP 503"}
        return {"reply": json.dumps({"page_metadata": {"title": str(len(text))}}), "status_code": 200,
                "input_tokens": len(text), "output_tokens": 3}

    return chat


def test_batch_infer_calls_each_row_once(spark):
    df = spark.createDataFrame([(i, "fail" if i % 4 == 0 else f"text {i}") for i in range(40)], "id long, prompt string")
    out = inference.ai_query(df, F.col("prompt"), _echo_backend, partitions=4).collect()
    assert len(out) == 40
    assert sum(r.status_code == 503 for r in out) == 10
    assert all(r.answer is None for r in out if r.status_code == 503)


def _slow_backend():
    # a made-up model that takes its time and tells how many calls it had under way
    lock, under_way = threading.Lock(), [0]

    def chat(messages):
        with lock:
            under_way[0] += 1
            seen = under_way[0]
        time.sleep(0.2)
        with lock:
            under_way[0] -= 1
        return {"reply": str(seen), "status_code": 200}

    return chat


def test_calls_run_side_by_side_in_a_task(spark):
    df = spark.range(32).withColumn("prompt", F.lit("hi"))
    rows = inference.ai_query(df, F.col("prompt"), _slow_backend, partitions=1, in_flight=8).collect()
    assert sorted(r.id for r in rows) == list(range(32)) and max(int(r.answer) for r in rows) == 8


def test_calls_pass_over_an_endpoint_that_keeps_failing(spark):
    def fails():
        return lambda messages: {"status_code": 503, "error": "HTTP 503"}

    message = F.array(F.struct(F.lit("user").alias("role"), F.lit("hi").alias("content")))
    df = spark.range(50).select("id", F.lit("a").alias("endpoint"), message.alias("messages"))
    ask = lambda patience: inference.ask(df, {"a": fails, "b": _echo_backend}, "endpoint", {"a": "b"}, in_flight=1, partitions=1, patience=patience).collect()
    assert sum(len(r.attempts) for r in ask(None)) == 100
    rows = ask(5)
    assert sum(len(r.attempts) for r in rows) == 55 and all(r.attempts[-1].endpoint == "b" for r in rows)


def test_fallback_sends_only_failures_on(spark):
    def fails():
        return lambda messages: {"status_code": 500, "error": "HTTP 500"}

    def works():
        return lambda messages: {"reply": "ok", "status_code": 200}

    msgs = F.array(F.struct(F.lit("user").alias("role"), F.col("q").alias("content")))
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], "id long, endpoint string, q string").withColumn("messages", msgs)
    out = {r.id: (r.served_by, r.attempt) for r in inference.fallback_infer(
        df, {"a": fails, "b": works, "c": fails}, {"a": "b", "b": None, "c": "a"}).collect()}
    assert out == {1: ("b", 2), 2: ("b", 1), 3: ("b", 3)}


def test_approximate_aggregates_within_bounds(spark, mid_dir):
    c = calls(spark, mid_dir)
    exact = {}
    for r in c.select("endpoint", "ts", "latency_ms", "caller").collect():
        exact.setdefault((r.endpoint, r.ts.date()), []).append((r.latency_ms, r.caller))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in usage_ops.latency_quantiles_approx(c).collect():
        vals = sorted(v for v, _ in exact[(r.endpoint, r.day)])
        n = len(vals)
        assert r.calls == n and r.p50 <= r.p95 <= r.p99
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)
    for r in usage_ops.distinct_callers_approx(c).collect():
        true = len({cl for _, cl in exact[(r.endpoint, r.day)]})
        assert abs(r.distinct_callers - true) <= 0.05 * true and 1 <= r.distinct_callers <= r.calls


def test_classifiers_report_holdout_accuracy(spark, mid_dir):
    types = {r.content_type for r in pages.content_type_classifier(spark, mid_dir).collect()}
    assert types <= {"blog_post", "ebook_toc", "article", "podcast", "report"}
    metrics = json.loads(spark.read.text(job_path(spark, mid_dir, "models", "content_type_classifier") + "/metrics").first()[0])
    assert metrics["holdout_accuracy"] >= 0.9
    topics = enrichment.topic_classifier(spark, mid_dir)
    labels = {r.label for r in read_table(spark, mid_dir, "lexicon").where("kind = 'topic'").select("label").distinct().collect()}
    assert {r.topic for r in topics.collect()} <= labels
    keys = read_table(spark, mid_dir, "staged_records").select("_pipeline.source_key").distinct().count()
    assert topics.count() == keys


def test_content_queries_are_ordered(spark, mid_dir):
    from pagesmith.plans import records

    types = [r.content_type for r in records.section_topics(spark, mid_dir).collect()]
    key = [(t is not None, t or "") for t in types]
    assert key == sorted(key)
    titles = [r.source_page for r in records.cta_targets(spark, mid_dir).collect()]
    key = [(t is not None, t or "") for t in titles]
    assert key == sorted(key)


def test_rules_vs_model_agreement_counts(spark, small_dir):
    from pagesmith.plans import pages as page_jobs
    from pagesmith.plans.records import records as current

    rows = {r.field: r for r in page_jobs.rules_vs_model_agreement(spark, small_dir).collect()}
    assert set(rows) == {"title", "content_type", "language", "publish_date", "headline",
                         "n_sections", "n_quotes", "n_authors", "n_ctas", "n_chapters"}
    staged_keys = {r.k for r in current(spark, small_dir).selectExpr("_pipeline.source_key AS k").collect()}
    fetched_keys = {r.source_key for r in page_jobs.archive_latest_html(spark, small_dir).select("source_key").collect()}
    both = len(staged_keys & fetched_keys)
    for r in rows.values():
        assert r.pages == both and 0 <= r.agreeing <= r.pages
        assert abs(r.agreement - r.agreeing / r.pages) < 1e-12

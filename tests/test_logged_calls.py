"""Extraction that resumes, and calls that reach the log. The models are made up."""

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagesmith.plans import logged_calls, model_jobs, pages
from pagesmith.session import job_path, read_table


def _model(log_dir, stop_at=None):
    """Notes every page it is asked for; ends its task when it has seen ``stop_at`` pages."""

    def backend():
        def chat(messages):
            if stop_at is not None and len(os.listdir(log_dir)) >= stop_at:
                raise SystemExit("stopped")
            tempfile.mkstemp(dir=log_dir)
            return {"reply": json.dumps({"page_metadata": {"title": "t"}}), "status_code": 200}

        return chat

    return backend


def _failing():
    return lambda messages: {"status_code": 503, "error": "HTTP 503"}


def _own_log(spark, data_dir):
    return spark.read.parquet(job_path(spark, data_dir, "own_usage_log"))


def test_extraction_after_a_stop_and_an_outage(spark, odd_dir, tmp_path):
    expected = {r.source_key for r in pages.rerun_pending_extractions(spark, odd_dir).collect()}
    assert len(expected) > 4
    first, second = tmp_path / "first", tmp_path / "second"
    first.mkdir(), second.mkdir()
    run = lambda chat, alt=_failing, **options: logged_calls.extract_pending_pages(
        spark, odd_dir, {"ep-chat-large": chat, "ep-chat-alt": alt}, "ep-chat-large", **options
    ).collect()

    with pytest.raises(Exception):  # one call at a time: none is in flight when the job stops
        run(_model(str(first), stop_at=3), partitions=1, in_flight=1)
    rows = run(_failing)
    outcomes = Counter((r.outcome, r.served_by, r.attempts) for r in rows)
    assert outcomes == {("staged", "ep-chat-large", 1): 3, ("failed", None, 2): len(expected) - 3}
    for _ in range(2):
        rows = run(_failing, _model(str(second)))
        assert sorted(r.source_key for r in rows) == sorted(expected) and {r.outcome for r in rows} == {"staged"}
        assert Counter((r.served_by, r.attempts) for r in rows) == {("ep-chat-large", 1): 3, ("ep-chat-alt", 2): len(expected) - 3}
        assert len(os.listdir(second)) == len(expected) - 3
    assert spark.read.json(job_path(spark, odd_dir, "extraction_staging")).count() == len(expected)
    log = _own_log(spark, odd_dir).where("caller = 'svc-content-extract'")
    assert (log.count(), log.select("request_id").distinct().count()) == (n := 3 + 4 * (len(expected) - 3), n)
    assert Counter(r[0] for r in log.select("attempt").collect()) == {1: 3 + 2 * (len(expected) - 3), 2: 2 * (len(expected) - 3)}


def test_unserved_calls_are_sent_until_served(spark, odd_dir, tmp_path):
    names = [r.endpoint for r in read_table(spark, odd_dir, "endpoints").collect()]
    run = lambda backend: {r.request_id: r for r in logged_calls.resend_unserved_calls(spark, odd_dir, dict.fromkeys(names, backend)).collect()}
    down, up = run(_failing), run(_model(str(tmp_path)))
    sent = {i for i, r in down.items() if r.outcome == "failed"}
    calls = read_table(spark, odd_dir, "model_calls").toPandas().drop_duplicates("request_id")
    open_calls = calls[(calls.operation != "extract") & (calls.status_code != 200) & ~calls.request_id.isin(calls.parent_request_id)]
    assert set(down) == set(up) == set(open_calls.request_id) and sent
    assert {r.outcome for r in up.values()} <= {"served", "unsendable"} and {i for i, r in up.items() if r.outcome == "served"} == sent
    assert all((r.attempts, r.answer) == ((1, '{"page_metadata": {"title": "t"}}') if i in sent else (0, None)) for i, r in up.items())
    assert len(os.listdir(tmp_path)) == len(sent)
    run(_failing)
    assert len(os.listdir(tmp_path)) == len(sent)


def test_model_jobs_reach_the_log(spark, small_dir, tmp_path):
    model = _model(str(tmp_path))
    model_jobs.extract_records_with_model(spark, small_dir, model, "ep-test")
    model_jobs.web_content_enriched(spark, small_dir, model, "ep-test")
    model_jobs.competitive_report(spark, small_dir, model, "ep-test")
    model_jobs.run_ai_query(spark, small_dir, model, "ep-test")
    log = _own_log(spark, small_dir).where("endpoint = 'ep-test'")
    bodies = spark.read.parquet(job_path(spark, small_dir, "own_payload_audit"))
    assert log.count() == len(os.listdir(tmp_path)) == log.join(bodies.where("response_body is not null"), "request_id").count()
    assert {r[0] for r in log.select("operation").distinct().collect()} == {"extract", "classify", "summarize", "entities", "query"}


def test_every_own_call_is_logged(spark, small_dir, tmp_path):
    backends = {"ep-chat-large": _failing, "ep-chat-alt": _model(str(tmp_path))}
    log = logged_calls.own_call_log(spark, small_dir, backends, "ep-chat-large")
    rows = log.collect()
    fetched = {r[0] for r in read_table(spark, small_dir, "fetches").where((F.col("status_code") == 200) & (F.col("html") != "")).select("source_key").collect()}
    staged = {r[0] for r in read_table(spark, small_dir, "staged_records").select("_pipeline.source_key").collect()}
    asked = {(k, "extract") for k in fetched} | {(k, o) for k in staged for o in ("classify", "summarize", "entities", "query")}
    assert sorted((r.source_key, r.operation, r.attempt, r.status_code) for r in rows) == sorted(
        (k, o, a, s) for k, o in asked for a, s in ((1, 503), (2, 200))
    )
    assert len({r.request_id for r in rows}) == len(rows) and max(r.request_id for r in rows) < 0
    assert all(r.request_body and (r.response_body is not None) == (r.status_code == 200) for r in rows)

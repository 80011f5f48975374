"""Model jobs around the call log: resumable extraction, repairs after an outage, and a
report of the service's own calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.operators import enrich, fetch_reports
from pagesmith.operators.inference import MESSAGES_SCHEMA, Backend, build_requests, last_call
from pagesmith.operators.lexicon import topic_keywords
from pagesmith.plans.model_calls import ask_and_log, fallback_routes, log_calls, resume_calls, stage_answers
from pagesmith.plans.model_jobs import ENTITY_PROMPT, SUMMARY_PROMPT, TOPIC_PROMPT, VALUE_PROP_PROMPT, prompt_text
from pagesmith.plans.records import records
from pagesmith.session import read_table
from pagesmith.sources.archive import archived_pages


def extract_pending_pages(spark: SparkSession, data_dir: str, backends: dict[str, Backend], endpoint: str, **options) -> DataFrame:
    """Send only pages without a current extraction to the model and return what became of each.

    Each page's reply is saved as it comes in, so a stop loses only the calls in flight. The
    next run never asks for a served page again and sends those whose calls all failed
    anew. All attempts are logged, accepted records staged and rejected replies
    quarantined. ``options`` are those of ``ask``, such as ``in_flight``."""
    if endpoint not in backends:
        raise ValueError(f"no backend for endpoint {endpoint!r}")
    pending = fetch_reports.pending_pages(
        read_table(spark, data_dir, "fetches"), read_table(spark, data_dir, "staged_records"), read_table(spark, data_dir, "model_replies"),
        "fetch_id", "html",
    ).withColumn("call_key", F.concat_ws(" ", F.lit("extract"), "fetch_id", "source_key"))
    requests = build_requests(pending).select("call_key", "source_key", "url", "fetch_id", "fetched_at", F.lit("extract").alias("operation"), "messages")
    routes = fallback_routes(spark, data_dir, backends)
    states = resume_calls(spark, data_dir, "extraction", requests, backends, endpoint, "svc-content-extract", routes=routes, **options)
    # a page fetched anew since its last extraction counts with its newest fetch
    newest = states.groupBy("source_key").agg(F.max_by(F.struct(*states.columns), F.struct("fetched_at", "fetch_id")).alias("s")).select("s.*")
    accepted = stage_answers(newest, "extraction", data_dir).select("call_key", "accepted")
    served, calls = last_call()["served_by"], last_call()["calls"]
    outcome = F.when(F.col("served_by").isNull(), "failed").when(F.col("accepted"), "staged").otherwise("rejected")
    became = newest.select("call_key", served.alias("served_by"), calls.alias("attempts")).join(accepted, "call_key", "left")
    return pending.select("call_key", "source_key", "url", "fetch_id").join(became, "call_key").select(
        "source_key", "url", "fetch_id", outcome.alias("outcome"), "served_by", "attempts"
    )


def own_call_log(spark: SparkSession, data_dir: str, backends: dict[str, Backend], endpoint: str,
                 caller: str = "svc-content-extract") -> DataFrame:
    """Extract every archived page and enrich every staged one with the model, log each call
    attempt and return this run's attempts as the usage log and the payload audit hold them."""
    labels = ", ".join(sorted(topic_keywords(read_table(spark, data_dir, "lexicon"))))
    text = F.max(F.struct(F.col("page_metadata.title").alias("title"), enrich.bodies("\n").alias("text"))).alias("p")
    pages = records(spark, data_dir).groupBy(F.col("_pipeline.source_key").alias("source_key")).agg(text)
    title, body = F.col("p.title"), F.col("p.text")
    asks = {
        "classify": prompt_text(TOPIC_PROMPT, F.lit(labels), body),
        "summarize": prompt_text(SUMMARY_PROMPT, body),
        "entities": prompt_text(ENTITY_PROMPT, body),
        "query": prompt_text(VALUE_PROP_PROMPT, title, body),
    }
    questions = pages.select("source_key", F.explode(F.create_map(*[x for k, v in asks.items() for x in (F.lit(k), v)])).alias("operation", "prompt"))
    enrichment = questions.select(
        "source_key", "operation", F.array(F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content"))).alias("messages")
    )
    extraction = build_requests(archived_pages(read_table(spark, data_dir, "fetches"))).select("source_key", F.lit("extract").alias("operation"), "messages")
    requests = extraction.unionByName(enrichment).withColumn("call_key", F.concat_ws(" ", "operation", "source_key"))
    answers = ask_and_log(spark, data_dir, requests, backends, endpoint, caller, routes=fallback_routes(spark, data_dir, backends))
    log, audit = log_calls(answers.limit(0), caller, data_dir)
    mine = log.join(answers.select("run_id").distinct(), "run_id", "left_semi")
    return mine.join(audit, "request_id").select(
        "request_id", "ts", "caller", "endpoint", "operation", "source_key", "attempt", "status_code", "request_body", "response_body"
    )


def logged_messages(body: Column) -> Column:
    """The messages of a logged request body; one that is not such JSON is a message itself."""
    parsed = F.from_json(body, f"struct<messages: {MESSAGES_SCHEMA}>")["messages"]
    whole = F.array(F.struct(F.lit("user").alias("role"), body.alias("content")))
    return F.when(body.isNotNull(), F.coalesce(parsed, whole))


def resend_unserved_calls(spark: SparkSession, data_dir: str, backends: dict[str, Backend], **options) -> DataFrame:
    """Send every logged enrichment call that neither succeeded nor was retried again, to its
    own endpoint and on along the fallbacks, and return what became of each.

    Answers are saved as they come in, and a later run sends only calls not yet served. A
    call without a logged body, or of an endpoint that is not configured, is not sent."""
    calls = read_table(spark, data_dir, "model_calls").select("request_id", "operation", "source_key", "endpoint", "status_code", "parent_request_id")
    retried = calls.select(F.col("parent_request_id").alias("request_id")).where("request_id is not null")
    unserved = calls.where("operation <> 'extract' and not status_code <=> 200").join(retried, "request_id", "left_anti").distinct()
    bodies = read_table(spark, data_dir, "call_payloads").select("request_id", "request_body").distinct()
    known = read_table(spark, data_dir, "endpoints").select("endpoint", F.lit(True).alias("configured"))
    rows = unserved.join(bodies, "request_id", "left").join(known, "endpoint", "left").withColumn("call_key", F.concat_ws(" ", F.lit("resend"), "request_id"))
    sendable = rows.where("configured and request_body is not null")
    requests = sendable.select("call_key", "operation", "source_key", "endpoint", logged_messages(F.col("request_body")).alias("messages"))
    states = resume_calls(spark, data_dir, "unserved", requests, backends, F.col("endpoint"), "svc-resend", routes=fallback_routes(spark, data_dir, backends), **options)
    last = last_call()
    became = states.select("call_key", last["served_by"].alias("served_by"), last["reply"].alias("answer"), last["calls"].alias("attempts"))
    outcome = F.when(F.col("attempts").isNull(), "unsendable").when(F.col("served_by").isNull(), "failed").otherwise("served")
    return rows.join(became, "call_key", "left").select(
        "request_id", "operation", "source_key", "request_body", outcome.alias("outcome"), F.coalesce("attempts", F.lit(0)).alias("attempts"), "served_by", "answer"
    )

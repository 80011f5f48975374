"""Jobs that call the network: fetching pages and model-backed extraction and enrichment.

Each takes the transport or model backend to use, so the same job runs against a live
service or an injected stand-in. Results of paid or remote calls are written once to
the shared work folder and read back, so later actions never repeat the calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.functions.fence import strip_fence
from pagesmith.operators import enrich, normalize
from pagesmith.operators.inference import Backend, build_requests, last_call
from pagesmith.operators.lexicon import caseless_terms, topic_keywords
from pagesmith.operators.usage import fallback_chains
from pagesmith.plans.model_calls import ask_and_log, stage_answers
from pagesmith.plans.records import records
from pagesmith.plans.replies import read_staging
from pagesmith.session import job_path, read_table
from pagesmith.sources.archive import archived_pages
from pagesmith.sources.catalog import DEFAULT_NAMESPACE, save_table
from pagesmith.sources.fetch import Transport, fetch_pages, url_manifest


def fetch_manifest_pages(spark: SparkSession, data_dir: str, transport: Transport | None = None,
                         run_id: str = "run-adhoc", **options) -> DataFrame:
    """Resolve the manifest, fetch every page (browser headers, 30 s timeout) and write
    each attempt, with status, error and raw HTML, to the fetch log under its run.
    ``options`` are those of ``fetch_pages``, such as ``per_host``."""
    attempts = fetch_pages(url_manifest(read_table(spark, data_dir, "manifest")), transport, **options)
    path = job_path(spark, data_dir, "fetch_log")
    (
        attempts.withColumn("run_id", F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )
    return spark.read.parquet(path).where(F.col("run_id") == run_id)


def extract_records_with_model(spark: SparkSession, data_dir: str, backend: Backend, endpoint: str,
                               run_id: str = "run-model", **options) -> DataFrame:
    """Send every archived page to the model, parse and stamp the replies, quarantine
    rejects and stage accepted records as JSON under the run; returns the staged run."""
    pages = archived_pages(read_table(spark, data_dir, "fetches"))
    requests = build_requests(pages).select(
        F.col("source_key").alias("call_key"), "source_key", "url", F.lit("extract").alias("operation"), "messages"
    )
    answers = ask_and_log(spark, data_dir, requests, {endpoint: backend}, endpoint, "svc-content-extract", **options)
    stage_answers(answers.withColumn("run_id", F.lit(run_id)), f"{run_id}_model", data_dir)
    return read_staging(spark, job_path(spark, data_dir, f"{run_id}_model_staging"))


def prompt_text(template: str, *cols: Column) -> Column:
    return F.format_string(template, *[F.coalesce(c, F.lit("")) for c in cols])


#: The logged operation of each question; all others are free-form queries.
OPERATIONS = {"topic": "classify", "summary": "summarize", "entities": "entities"}


def answered(spark: SparkSession, data_dir: str, rows: DataFrame, asks: dict[str, Column], backend: Backend, endpoint: str) -> DataFrame:
    """``rows`` (source_key and others) with a column for the model's answer to each of ``asks``,
    null where its call failed. Equal rows share their answers."""
    row = rows.select("*", F.xxhash64(*rows.columns).alias("_row"))
    prompts = F.array(*[F.struct(F.lit(k).alias("ask"), F.lit(OPERATIONS.get(k, "query")).alias("operation"), v.alias("prompt")) for k, v in asks.items()])
    questions = row.dropDuplicates(["_row"]).select("_row", "source_key", F.explode(prompts).alias("q"))
    requests = questions.select(
        F.concat_ws(" ", "q.ask", "_row").alias("call_key"), "_row", "source_key", "q.ask", "q.operation",
        F.array(F.struct(F.lit("user").alias("role"), F.col("q.prompt").alias("content"))).alias("messages"),
    )
    answers = ask_and_log(spark, data_dir, requests, {endpoint: backend}, endpoint, "svc-enrichment")
    given = answers.groupBy("_row").pivot("ask", list(asks)).agg(F.first(last_call()["reply"]))
    return row.join(given, "_row", "left").drop("_row")


def run_ai_query(spark: SparkSession, data_dir: str, backend: Backend, endpoint: str = "model",
                 question: str = "In one sentence, what is the main message of this page?\n\nTitle: %s\n\n%s") -> DataFrame:
    """One free-form model question per current record; answers are written once and
    read back."""
    recs = records(spark, data_dir).select(
        F.col("_pipeline.source_key").alias("source_key"),
        prompt_text(question, F.col("page_metadata.title"), enrich.bodies("\n")).alias("prompt"),
    )
    return answered(spark, data_dir, recs, {"answer": F.col("prompt")}, backend, endpoint)


VALUE_PROP_PROMPT = (
    "For a chief information officer, state in one sentence the value this page offers.\n\nTitle: %s\n\n%s"
)
TOPIC_PROMPT = "Classify the page into one of: %s. Answer with the label only.\n\n%s"
SUMMARY_PROMPT = "Summarize the page in about 100 words.\n\n%s"
ENTITY_PROMPT = (
    "List the people, organizations, products and technologies named in the page as a JSON object with "
    "keys person, organization, product and technology, each a list of names.\n\n%s"
)
COMPETITOR_PROMPT = "Which of these competitors does the page mention: %s? Answer with a JSON list of names.\n\n%s"


def _competitors(lexicon: DataFrame) -> list[str]:
    return sorted({t for ts in caseless_terms(lexicon, "competitor").values() for t in ts})


def web_content_enriched(spark: SparkSession, data_dir: str, backend: Backend, endpoint: str = "model") -> DataFrame:
    """The wide table with model-made topic, summary, entities, value proposition and
    competitor mentions for every page, materialized with full replacement. A topic that is
    not among the lexicon's labels counts as no answer."""
    lex = read_table(spark, data_dir, "lexicon")
    labels, competitors = sorted(topic_keywords(lex)), _competitors(lex)
    raw = normalize.web_content_raw(records(spark, data_dir))
    text = F.coalesce(F.col("full_text"), F.col("title"))
    asks = {
        "topic": prompt_text(TOPIC_PROMPT, F.lit(", ".join(labels)), text),
        "summary": prompt_text(SUMMARY_PROMPT, text),
        "entities": prompt_text(ENTITY_PROMPT, text),
        "value_prop": prompt_text(VALUE_PROP_PROMPT, F.col("title"), text),
        "competitors": prompt_text(COMPETITOR_PROMPT, F.lit(", ".join(competitors)), text),
    }
    enriched = answered(spark, data_dir, raw, asks, backend, endpoint)
    given = F.when(F.trim("topic").isin(labels), F.trim("topic"))
    return save_table(enriched.withColumn("topic", given), "web_content_enriched", DEFAULT_NAMESPACE)


def competitive_report(spark: SparkSession, data_dir: str, backend: Backend, endpoint: str = "model") -> DataFrame:
    """Each page's value proposition for a chief information officer beside the competitors
    it mentions, both as the model answers (one row per competitor, or one row with none).
    Only names from the lexicon count; an answer that is not a JSON list has none."""
    names = _competitors(read_table(spark, data_dir, "lexicon"))
    pages = records(spark, data_dir).select(
        F.col("_pipeline.source_key").alias("source_key"), F.col("page_metadata.source_url").alias("source_url"),
        F.col("page_metadata.title").alias("title"), enrich.bodies("\n").alias("text"),
    )
    asks = {
        "value_prop": prompt_text(VALUE_PROP_PROMPT, F.col("title"), F.col("text")),
        "competitors": prompt_text(COMPETITOR_PROMPT, F.lit(", ".join(names)), F.col("text")),
    }
    answers = answered(spark, data_dir, pages, asks, backend, endpoint)
    listed = F.from_json(strip_fence(F.col("competitors")), "array<string>")
    known = F.array_intersect(listed, F.array(*map(F.lit, names)).cast("array<string>"))
    return answers.select("source_key", "source_url", "value_prop", F.explode_outer(known).alias("competitor"))


def retry_failed_calls(spark: SparkSession, data_dir: str, backends: dict[str, Backend], patience: int = 20) -> DataFrame:
    """Send the log's failed first attempts on along each endpoint's configured fallback
    until one succeeds or the chain ends; records which endpoint served each call and on
    which attempt. Requests reuse the logged messages. A call without a fallback or without
    logged messages stays at its first attempt, and one that a logged retry has already
    served is left out. An endpoint that fails ``patience`` times in a row is passed over for
    a minute where a call has another to go to."""
    calls = read_table(spark, data_dir, "model_calls").distinct()
    payloads = read_table(spark, data_dir, "call_payloads").distinct()
    served = fallback_chains(calls).where("served").select("request_id")
    failed = calls.where((F.col("status_code") != 200) & F.col("parent_request_id").isNull()).join(served, "request_id", "left_anti")
    logged = F.from_json("request_body", "struct<messages: array<struct<role: string, content: string>>>")["messages"]
    req = failed.join(payloads.select("request_id", "request_body"), "request_id", "left").select(
        "request_id", "caller", "operation", "source_key", "endpoint", logged.alias("messages"), F.concat_ws(" ", F.lit("retry"), "request_id").alias("call_key")
    )
    routes = {r["endpoint"]: r["fallback_endpoint"] for r in read_table(spark, data_dir, "endpoints").select("endpoint", "fallback_endpoint").collect()}
    onward = F.create_map(*[x for k, v in routes.items() for x in (F.lit(k), F.lit(v).cast("string"))])[F.col("endpoint")]
    sent = ask_and_log(
        spark, data_dir, req, backends, onward, "svc-retry", routes=routes, tried=F.col("endpoint"), patience=patience
    )
    last = last_call()
    attempt = F.when(F.size("attempts") > 0, last["calls"] + 1).otherwise(1)
    return sent.select(
        "request_id", "caller", "operation", "endpoint", last["served_by"].alias("served_by"), attempt.alias("attempt"), last["status_code"].alias("status_code"), last["error"].alias("error")
    )

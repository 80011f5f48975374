"""Jobs that follow model calls: latency, missing payloads, endpoint swaps, where each
record came from, how far each page is, and enrichment rebuilt from logged answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesmith.operators import call_reports
from pagesmith.operators.inference import parse_replies
from pagesmith.plans.records import latest_records
from pagesmith.session import read_table
from pagesmith.sources.catalog import save_table
from pagesmith.sources.tables import calls, endpoints, payloads


def enrichment_latency_by_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily latency quantiles of successful enrichment calls per operation and endpoint."""
    return call_reports.latency_by_operation(calls(spark, data_dir, ["operation", "endpoint", "ts", "status_code", "latency_ms"]))


def payload_audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls without a logged payload although logging was on when they were made."""
    return call_reports.payload_coverage(
        calls(spark, data_dir, ["endpoint", "ts"]), payloads(spark, data_dir, []), read_table(spark, data_dir, "payload_logging_history")
    )


def model_swap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and rate-limit breaches if one endpoint's calls had gone to another."""
    return call_reports.endpoint_swaps(calls(spark, data_dir, ["endpoint", "ts", "input_tokens", "output_tokens"]), endpoints(spark, data_dir))


def record_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current record with the model call that made it and the fetch that call saw."""
    latest = latest_records(spark, data_dir).select("source_key", "run_id", "extracted_at", "model_endpoint")
    log = calls(spark, data_dir, ["source_key", "endpoint", "operation", "status_code", "caller", "ts", "latency_ms"])
    return call_reports.record_provenance(latest, log, read_table(spark, data_dir, "fetches"))


def page_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage every page of the manifest has reached, from fetch to enrichment."""
    replies = parse_replies(read_table(spark, data_dir, "model_replies").select("source_key", "reply")).select("source_key", "accepted")
    return call_reports.page_progress(
        read_table(spark, data_dir, "manifest"), read_table(spark, data_dir, "fetches"), read_table(spark, data_dir, "staged_records"),
        replies, calls(spark, data_dir, ["source_key", "operation", "status_code"]),
    )


def enrichment_from_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page enrichment from answers already paid for and logged, fully replaced as a table."""
    log = calls(spark, data_dir, ["source_key", "operation", "status_code", "ts"])
    found = call_reports.logged_enrichment(log, payloads(spark, data_dir, ["response_body"]), read_table(spark, data_dir, "lexicon"))
    return save_table(found, "enrichment_from_audit")


def answer_reuse_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that repeated an answered request, and what reusing the logged answers would have saved."""
    log = calls(spark, data_dir, ["endpoint", "operation", "status_code", "ts", "latency_ms", "input_tokens", "output_tokens"])
    return call_reports.answer_reuse(log, payloads(spark, data_dir, ["request_body", "response_body"]), endpoints(spark, data_dir))


# ---------------------------------------------------------------------------------------
# SQL stating what each job returns (DuckDB, with the raw tables as views).

REUSABLE_ANSWERS_SQL = """
WITH logged AS (
  SELECT c.*, p.request_body, p.response_body
  FROM (SELECT DISTINCT * FROM model_calls) c JOIN (SELECT DISTINCT * FROM call_payloads) p USING (request_id)),
judged AS (
  SELECT *, coalesce(input_tokens, 0) AS i, coalesce(output_tokens, 0) AS o, EXISTS (
    SELECT 1 FROM logged b
    WHERE b.endpoint = a.endpoint AND b.request_body = a.request_body AND b.request_id <> a.request_id
      AND b.status_code = 200 AND b.response_body IS NOT NULL AND b.ts + to_milliseconds(b.latency_ms) < a.ts) AS known
  FROM logged a)
SELECT j.endpoint, operation, count(*) AS calls, count(*) FILTER (WHERE known) AS reusable,
       count(*) FILTER (WHERE known AND status_code IS DISTINCT FROM 200) AS failures_avoided,
       CAST(coalesce(sum(i + o) FILTER (WHERE known), 0) AS BIGINT) AS tokens_saved,
       CAST(coalesce(sum(i) FILTER (WHERE known), 0) * any_value(e.input_micros)
            + coalesce(sum(o) FILTER (WHERE known), 0) * any_value(e.output_micros) AS BIGINT) AS micros_saved
FROM judged j LEFT JOIN endpoints e ON e.endpoint = j.endpoint
GROUP BY j.endpoint, operation
"""

LATENCY_BY_OPERATION_SQL = """
WITH c AS (
  SELECT operation, endpoint, CAST(timezone('UTC', ts) AS DATE) AS day, latency_ms,
         row_number() OVER g AS nth, count(*) OVER (PARTITION BY operation, endpoint, CAST(timezone('UTC', ts) AS DATE)) AS n
  FROM (SELECT DISTINCT * FROM model_calls)
  WHERE status_code = 200 AND operation <> 'extract'
  WINDOW g AS (PARTITION BY operation, endpoint, CAST(timezone('UTC', ts) AS DATE) ORDER BY latency_ms))
SELECT operation, endpoint, day, count(*) AS calls,
       min(latency_ms) FILTER (WHERE nth * 100 >= n * 50) AS p50,
       min(latency_ms) FILTER (WHERE nth * 100 >= n * 95) AS p95,
       min(latency_ms) FILTER (WHERE nth * 100 >= n * 99) AS p99
FROM c GROUP BY ALL
"""

PAYLOAD_COVERAGE_SQL = """
WITH c AS (
  SELECT request_id, endpoint, ts, request_id IN (SELECT request_id FROM call_payloads) AS logged
  FROM (SELECT DISTINCT * FROM model_calls)),
judged AS (
  SELECT c.request_id, any_value(c.endpoint) AS endpoint, any_value(c.ts) AS ts, any_value(c.logged) AS logged,
         first(h.payload_logging ORDER BY h.valid_from DESC NULLS LAST, h.payload_logging DESC NULLS LAST) AS is_on
  FROM c LEFT JOIN payload_logging_history h
    ON h.endpoint = c.endpoint AND h.valid_from <= c.ts AND (h.valid_to IS NULL OR h.valid_to > c.ts)
  GROUP BY c.request_id)
SELECT endpoint, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE is_on) AS required,
       count(*) FILTER (WHERE is_on AND NOT logged) AS missing,
       count(*) FILTER (WHERE is_on IS NOT TRUE AND logged) AS unexpected,
       count(*) FILTER (WHERE is_on IS NULL) AS unknown
FROM judged GROUP BY 1, 2
"""

ENDPOINT_SWAPS_SQL = """
WITH c AS (
  SELECT endpoint, date_trunc('minute', ts) AS minute, coalesce(input_tokens, 0) AS i, coalesce(output_tokens, 0) AS o
  FROM (SELECT DISTINCT * FROM model_calls)),
m AS (SELECT endpoint, minute, count(*) AS n, sum(i + o) AS tokens FROM c GROUP BY 1, 2),
total AS (SELECT endpoint, count(*) AS calls, sum(i) AS i, sum(o) AS o FROM c GROUP BY 1),
over_cap AS (
  SELECT a.endpoint, t.endpoint AS target, count(*) AS minutes_over
  FROM m a JOIN endpoints t ON a.endpoint <> t.endpoint
  LEFT JOIN m b ON b.endpoint = t.endpoint AND b.minute = a.minute
  WHERE a.n + coalesce(b.n, 0) > t.rpm OR a.tokens + coalesce(b.tokens, 0) > t.tpm
  GROUP BY 1, 2)
SELECT total.endpoint, t.endpoint AS target, calls,
       CAST(i * s.input_micros + o * s.output_micros AS BIGINT) AS cost_micros,
       CAST(i * t.input_micros + o * t.output_micros AS BIGINT) AS target_cost_micros,
       coalesce(minutes_over, 0) AS minutes_over
FROM total JOIN endpoints t ON total.endpoint <> t.endpoint
LEFT JOIN endpoints s ON s.endpoint = total.endpoint
LEFT JOIN over_cap v ON v.endpoint = total.endpoint AND v.target = t.endpoint
"""

RECORD_PROVENANCE_SQL = """
WITH timed AS (
  SELECT _pipeline.source_key AS source_key, _pipeline.run_id AS run_id, _pipeline.model_endpoint AS model_endpoint,
         (TRY_CAST(regexp_replace(trim(_pipeline.extraction_timestamp), '[Zz]$', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AS extracted_at
  FROM staged_records),
latest AS (
  SELECT * FROM timed QUALIFY row_number() OVER (
    PARTITION BY source_key ORDER BY extracted_at DESC NULLS LAST, run_id DESC NULLS LAST, model_endpoint DESC NULLS LAST) = 1),
made AS (
  SELECT l.source_key, c.request_id, c.caller, c.ts
  FROM latest l JOIN (SELECT DISTINCT * FROM model_calls) c
    ON c.source_key = l.source_key AND c.endpoint = l.model_endpoint AND c.operation = 'extract' AND c.status_code = 200
   AND c.ts + to_milliseconds(c.latency_ms) <= l.extracted_at
  QUALIFY row_number() OVER (PARTITION BY l.source_key ORDER BY c.ts DESC, c.request_id DESC) = 1),
seen AS (
  SELECT m.source_key, f.fetch_id, f.fetched_at
  FROM made m JOIN fetches f ON f.source_key = m.source_key AND f.status_code = 200 AND length(f.html) > 0 AND f.fetched_at <= m.ts
  QUALIFY row_number() OVER (PARTITION BY m.source_key ORDER BY f.fetched_at DESC, f.fetch_id DESC) = 1)
SELECT l.source_key, l.run_id, l.extracted_at, l.model_endpoint, m.request_id, m.caller, s.fetch_id, s.fetched_at
FROM latest l LEFT JOIN made m USING (source_key) LEFT JOIN seen s USING (source_key)
"""

LOGGED_ENRICHMENT_SQL = """
WITH answers AS (
  SELECT c.source_key, c.operation, c.ts, c.request_id,
         trim(json_extract_string(p.response_body, '$.choices[0].message.content'), E' \\t\\r\\n') AS answer
  FROM (SELECT DISTINCT * FROM model_calls) c JOIN (SELECT DISTINCT * FROM call_payloads) p USING (request_id)
  WHERE c.status_code = 200 AND c.source_key IS NOT NULL),
judged AS (
  SELECT a.*, CASE operation
      WHEN 'classify' THEN (SELECT min(label) FROM lexicon WHERE kind = 'topic' AND lower(trim(label)) = lower(answer))
      WHEN 'summarize' THEN answer
      WHEN 'entities' THEN CASE WHEN json_valid(answer) AND answer LIKE '{%' THEN answer END END AS value
  FROM answers a WHERE answer <> ''),
newest AS (
  SELECT * FROM judged WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_key, operation ORDER BY ts DESC, request_id DESC) = 1)
SELECT source_key, max(value) FILTER (WHERE operation = 'classify') AS topic,
       max(value) FILTER (WHERE operation = 'summarize') AS summary,
       max(value) FILTER (WHERE operation = 'entities') AS entities
FROM newest GROUP BY 1
"""

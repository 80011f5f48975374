"""Jobs over the model-call log, endpoint settings and logged payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.operators import guardrails, usage
from pagesmith.session import job_path, path_exists, read_table
from pagesmith.sources.tables import calls, endpoints, payloads


def call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage log of record: appended to a date-partitioned log table, where each
    request id is kept once however often it is delivered or appended."""
    return usage.append_to_log(calls(spark, data_dir), job_path(spark, data_dir, "call_log"))


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_report(calls(spark, data_dir, ["caller", "endpoint", "ts", "status_code", "input_tokens", "output_tokens", "latency_ms"]))


def cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.cost_attribution(calls(spark, data_dir, ["caller", "endpoint", "input_tokens", "output_tokens"]), endpoints(spark, data_dir))


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.rate_limit_audit(calls(spark, data_dir, ["endpoint", "ts", "input_tokens", "output_tokens"]), endpoints(spark, data_dir))


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.late_log_rows(calls(spark, data_dir, ["ts", "logged_at"]))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.latency_quantiles_approx(calls(spark, data_dir, ["endpoint", "ts", "latency_ms"]))


def distinct_callers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.distinct_callers_approx(calls(spark, data_dir, ["endpoint", "ts", "caller"]))


def caller_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.caller_daily_spend(calls(spark, data_dir, ["caller", "ts", "endpoint", "input_tokens", "output_tokens"]), endpoints(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_spenders(calls(spark, data_dir, ["caller", "endpoint", "input_tokens", "output_tokens"]), endpoints(spark, data_dir))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.error_bursts(calls(spark, data_dir, ["endpoint", "ts", "status_code", "input_tokens", "output_tokens"]))


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_rollup(calls(spark, data_dir, ["endpoint", "operation", "status_code", "input_tokens", "output_tokens"]))


def caller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.caller_sessions(calls(spark, data_dir, ["caller", "ts", "input_tokens", "output_tokens"]))


def token_budget_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.token_budget_breaches(calls(spark, data_dir, ["caller", "ts", "input_tokens", "output_tokens"]))


def hot_pages_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.hot_pages_top(calls(spark, data_dir, ["operation", "source_key", "caller"]))


def page_extraction_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.page_extraction_cost(calls(spark, data_dir, ["operation", "source_key", "endpoint", "status_code", "input_tokens", "output_tokens"]), endpoints(spark, data_dir))


def fallback_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.fallback_chains(calls(spark, data_dir, ["parent_request_id", "endpoint", "status_code", "caller", "operation"]))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = read_table(spark, data_dir, "staged_records").select(
        F.col("_pipeline.source_key").alias("source_key")
    ).distinct()
    return usage.enrichment_coverage(keys, calls(spark, data_dir, ["source_key", "status_code", "operation"]))


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call with its logged bodies. Calls and bodies are appended to audit tables of
    their own, keyed by request id, and joined when read, so that a body that arrives
    after its call still shows."""
    seen = append_by_request_id(
        calls(spark, data_dir, ["ts", "caller", "endpoint", "operation", "status_code"]), job_path(spark, data_dir, "audited_calls"), "ts"
    )
    bodies = append_by_request_id(
        payloads(spark, data_dir, ["request_body", "response_body", "logged_at"]), job_path(spark, data_dir, "audited_bodies"), "logged_at"
    )
    return usage.payload_audit(seen, bodies.drop("logged_at"))


def append_by_request_id(rows: DataFrame, path: str, time: str) -> DataFrame:
    """Append rows whose request id is not yet in the Parquet table at ``path``, and return the
    table. Copies of a row have one ``time``; the table has a folder for each day, and only
    those of the new rows' days are read for known ids."""
    spark = rows.sparkSession
    dated = rows.withColumn("_day", F.to_date(time))
    if path_exists(spark, path):
        days = [r[0] for r in dated.select("_day").distinct().collect()]
        known = spark.read.parquet(path).where(F.col("_day").isin(days)).select("_day", "request_id")
        dated = dated.join(known, ["_day", "request_id"], "left_anti")
    dated.select(*rows.columns, "_day").write.mode("append").partitionBy("_day").parquet(path)
    return spark.read.schema(dated.select(*rows.columns, "_day").schema).parquet(path).drop("_day")


def redact_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrails.redact_pii(payloads(spark, data_dir, ["request_body"]))


def content_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrails.content_filter(payloads(spark, data_dir, ["request_body"]), read_table(spark, data_dir, "lexicon"))


def pii_exposure_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrails.pii_exposure_by_caller(payloads(spark, data_dir, ["request_body"]), calls(spark, data_dir, ["caller"]))


# ---------------------------------------------------------------------------------------
# SQL stating what each job returns (DuckDB, with the raw tables as views).

CALLS_SQL = "WITH calls AS (SELECT DISTINCT * FROM model_calls)\n"
_DAY_SQL = "CAST(timezone('UTC', ts) AS DATE)"
_MINUTE_SQL = "(date_trunc('minute', timezone('UTC', ts)) AT TIME ZONE 'UTC')"
_TOKENS_SQL = "(coalesce(input_tokens, 0) + coalesce(output_tokens, 0))"

CALL_LOG_SQL = CALLS_SQL + "SELECT * FROM calls"

USAGE_REPORT_SQL = CALLS_SQL + f"""
SELECT caller, endpoint, {_DAY_SQL} AS day, count(*) AS calls,
       count(*) FILTER (WHERE status_code <> 200) AS errors,
       CAST(coalesce(sum(input_tokens), 0) AS BIGINT) AS input_tokens,
       CAST(coalesce(sum(output_tokens), 0) AS BIGINT) AS output_tokens,
       max(latency_ms) AS max_latency_ms, avg(latency_ms) AS mean_latency_ms
FROM calls GROUP BY 1, 2, 3
"""

COST_BY_CALLER_ENDPOINT_SQL = CALLS_SQL + """,
per AS (SELECT caller, endpoint, count(*) AS calls,
               CAST(coalesce(sum(input_tokens), 0) AS BIGINT) AS input_tokens,
               CAST(coalesce(sum(output_tokens), 0) AS BIGINT) AS output_tokens
        FROM calls GROUP BY 1, 2)
SELECT per.caller, per.endpoint, per.calls, per.input_tokens, per.output_tokens,
       CAST(per.input_tokens * e.input_micros + per.output_tokens * e.output_micros AS BIGINT) AS cost_micros
FROM per LEFT JOIN endpoints e ON per.endpoint = e.endpoint
"""

RATE_LIMIT_MINUTES_SQL = CALLS_SQL + f""",
per AS (SELECT endpoint, {_MINUTE_SQL} AS minute, count(*) AS requests, CAST(sum({_TOKENS_SQL}) AS BIGINT) AS tokens
        FROM calls GROUP BY 1, 2)
SELECT per.endpoint, per.minute, per.requests, per.tokens,
       per.requests > e.rpm AS over_rpm, per.tokens > e.tpm AS over_tpm
FROM per JOIN endpoints e ON per.endpoint = e.endpoint
"""

LATE_LOG_ROWS_SQL = CALLS_SQL + f"""
SELECT {_DAY_SQL} AS day, count(*) AS calls,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(ts) > 3600000000) AS late,
       CAST(floor(max(epoch_us(logged_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM calls GROUP BY 1
"""

_PRICED_SQL = """priced AS (SELECT endpoint, input_micros, output_micros FROM endpoints
                WHERE input_micros IS NOT NULL AND output_micros IS NOT NULL)"""

CALLER_DAILY_SPEND_SQL = CALLS_SQL + f""", {_PRICED_SQL}
SELECT c.caller, CAST(timezone('UTC', c.ts) AS DATE) AS day, count(*) AS calls,
       CAST(coalesce(sum(coalesce(c.input_tokens, 0) * p.input_micros + coalesce(c.output_tokens, 0) * p.output_micros), 0) AS BIGINT) AS cost_micros,
       count(*) FILTER (WHERE p.endpoint IS NULL) AS unpriced_calls
FROM calls c LEFT JOIN priced p ON c.endpoint = p.endpoint
GROUP BY 1, 2
"""

TOP_SPENDERS_SQL = CALLS_SQL + f""", {_PRICED_SQL},
spend AS (SELECT c.endpoint, c.caller,
                 sum(coalesce(c.input_tokens, 0) * p.input_micros + coalesce(c.output_tokens, 0) * p.output_micros) AS cost
          FROM calls c JOIN priced p ON c.endpoint = p.endpoint GROUP BY 1, 2)
SELECT endpoint, CAST(rank AS INTEGER) AS rank, caller, CAST(cost AS BIGINT) AS cost_micros
FROM (SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY cost DESC, caller ASC) AS rank FROM spend)
WHERE rank <= 5
"""

ERROR_BURSTS_SQL = CALLS_SQL + f""",
per AS (SELECT endpoint, {_MINUTE_SQL} AS minute, count(*) AS calls,
               count(*) FILTER (WHERE status_code <> 200) AS errors
        FROM calls GROUP BY 1, 2)
SELECT endpoint, minute, calls, errors, errors / calls AS error_rate
FROM per WHERE calls >= 10 AND errors / calls >= 0.5
"""

USAGE_ROLLUP_SQL = CALLS_SQL + f"""
SELECT CASE grouping(endpoint, operation) WHEN 0 THEN 'endpoint_operation' WHEN 1 THEN 'endpoint' ELSE 'total' END AS level,
       endpoint, operation, count(*) AS calls, CAST(sum({_TOKENS_SQL}) AS BIGINT) AS tokens,
       count(*) FILTER (WHERE status_code <> 200) AS errors
FROM calls GROUP BY ROLLUP (endpoint, operation)
"""

CALLER_SESSIONS_SQL = CALLS_SQL + f""",
marked AS (
  SELECT caller, ts, {_TOKENS_SQL} AS tok,
         CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY caller ORDER BY ts) <= 1800000000 THEN 0 ELSE 1 END AS new
  FROM calls),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY caller ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM marked)
SELECT caller, min(ts) AS session_start, max(ts) AS session_end, count(*) AS calls, CAST(sum(tok) AS BIGINT) AS tokens
FROM numbered GROUP BY caller, sid
"""

TOKEN_BUDGET_BREACHES_SQL = CALLS_SQL + f""",
per AS (SELECT caller, {_DAY_SQL} AS day, count(*) AS calls, CAST(sum({_TOKENS_SQL}) AS BIGINT) AS tokens
        FROM calls GROUP BY 1, 2)
SELECT caller, day, calls, tokens, tokens - 200000 AS over_by FROM per WHERE tokens > 200000
"""

HOT_PAGES_SQL = CALLS_SQL + """,
per AS (SELECT source_key, count(*) AS calls, count(DISTINCT caller) AS distinct_callers
        FROM calls WHERE operation <> 'extract' AND source_key IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, source_key ASC) AS INTEGER) AS rank, source_key, calls, distinct_callers
FROM per ORDER BY calls DESC, source_key ASC LIMIT 20
"""

PAGE_EXTRACTION_COST_SQL = CALLS_SQL + f""", {_PRICED_SQL}
SELECT c.source_key, count(*) AS calls, count(*) FILTER (WHERE c.status_code <> 200) AS failed,
       CAST(coalesce(sum(c.input_tokens), 0) AS BIGINT) AS input_tokens,
       CAST(coalesce(sum(c.output_tokens), 0) AS BIGINT) AS output_tokens,
       CAST(coalesce(sum(coalesce(c.input_tokens, 0) * p.input_micros + coalesce(c.output_tokens, 0) * p.output_micros), 0) AS BIGINT) AS cost_micros,
       count(*) FILTER (WHERE p.endpoint IS NULL) AS unpriced_calls
FROM calls c LEFT JOIN priced p ON c.endpoint = p.endpoint
WHERE c.operation = 'extract' AND c.source_key IS NOT NULL
GROUP BY 1
"""

RETRY_CHAINS_SQL = """
WITH RECURSIVE calls AS (SELECT DISTINCT * FROM model_calls),
nxt AS (SELECT parent_request_id AS cur, min(request_id) AS rid
        FROM calls WHERE parent_request_id IS NOT NULL GROUP BY 1),
chain(start_id, cur, endpoints, status, depth) AS (
  SELECT request_id, request_id, [endpoint], status_code, 1 FROM calls WHERE parent_request_id IS NULL
  UNION ALL
  SELECT chain.start_id, c.request_id, list_append(chain.endpoints, c.endpoint), c.status_code, chain.depth + 1
  FROM chain JOIN nxt ON nxt.cur = chain.cur JOIN calls c ON c.request_id = nxt.rid),
last AS (SELECT start_id, arg_max(endpoints, depth) AS endpoints, arg_max(status, depth) AS final_status,
                max(depth) AS n FROM chain GROUP BY 1)
SELECT s.request_id, s.caller, s.operation, last.endpoints, CAST(last.n AS INTEGER) AS n_attempts,
       last.final_status, last.final_status = 200 AS served
FROM last JOIN calls s ON s.request_id = last.start_id
"""

ENRICHMENT_COVERAGE_SQL = CALLS_SQL + """,
pages AS (SELECT DISTINCT _pipeline.source_key AS source_key FROM staged_records),
per AS (SELECT source_key,
               bool_or(status_code = 200 AND operation = 'classify') AS classified,
               bool_or(status_code = 200 AND operation = 'summarize') AS summarized,
               bool_or(status_code = 200 AND operation = 'entities') AS entities,
               bool_or(status_code = 200 AND operation = 'query') AS queried,
               count(DISTINCT request_id) FILTER (WHERE operation <> 'extract') AS enrich_calls
        FROM calls WHERE source_key IS NOT NULL GROUP BY 1)
SELECT pages.source_key, coalesce(classified, false) AS classified, coalesce(summarized, false) AS summarized,
       coalesce(entities, false) AS entities, coalesce(queried, false) AS queried,
       coalesce(enrich_calls, 0) AS enrich_calls
FROM pages LEFT JOIN per ON pages.source_key = per.source_key
"""

PAYLOAD_AUDIT_SQL = CALLS_SQL + """,
p AS (SELECT DISTINCT request_id, request_body, response_body FROM call_payloads)
SELECT c.request_id, c.ts, c.caller, c.endpoint, c.operation, c.status_code,
       p.request_id IS NOT NULL AS logged, p.request_body, p.response_body
FROM calls c LEFT JOIN p ON c.request_id = p.request_id
"""

BLOCKED_TERMS_SQL = """
WITH terms AS (SELECT DISTINCT lower(trim(term)) AS t FROM lexicon WHERE kind = 'blocked' AND trim(term) <> ''),
p AS (SELECT DISTINCT request_id, request_body FROM call_payloads),
txt AS (SELECT request_id,
               lower(CASE WHEN json_valid(request_body)
                          THEN coalesce(array_to_string(CAST(json_extract_string(request_body, '$.messages[*].content') AS VARCHAR[]), chr(10)), '')
                          ELSE request_body END) AS text
        FROM p),
m AS (SELECT request_id, coalesce(list_sort(list(t) FILTER (WHERE t IS NOT NULL)), []) AS matched
      FROM txt LEFT JOIN terms ON contains(txt.text, terms.t) GROUP BY 1)
SELECT request_id, len(matched) > 0 AS blocked, matched AS matched_terms FROM m
"""

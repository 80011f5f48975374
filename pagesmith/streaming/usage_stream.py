"""Per-minute usage and rate-limit alerts maintained from the call log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.functions.timeutil import utc_minute
from pagesmith.session import read_table
from pagesmith.streaming.common import compacted_view, run_until_caught_up, stream_home, stream_table, write_batch

# Log rows may arrive up to this late and still count.
ALLOWED_LATENESS = "4 days"

MINUTE_SCHEMA = "endpoint string, minute timestamp, calls bigint, errors bigint, tokens bigint"


def minute_counts_stream(calls: DataFrame) -> DataFrame:
    """Streaming per-endpoint, per-minute counts; redelivered rows count once.

    The watermark bounds both the de-duplication state and the window state: a
    request id is remembered, and a minute kept open, for the allowed lateness only."""
    tokens = F.coalesce("input_tokens", F.lit(0)) + F.coalesce("output_tokens", F.lit(0))
    deduped = calls.withWatermark("ts", ALLOWED_LATENESS).dropDuplicates(["request_id", "ts"])
    return deduped.groupBy("endpoint", F.window("ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status_code") != 200).cast("long").alias("errors"),
        F.sum(tokens).cast("long").alias("tokens"),
    ).select("endpoint", F.col("w.start").alias("minute"), "calls", "errors", "tokens")


def current_rows(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The table as of the latest batch: for each key, its row from the newest batch."""
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return newest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def usage_stream_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the minutely usage stream over the log until caught up and return the table.

    Each micro-batch appends the minutes it changed (update mode) to an update log;
    the table is each endpoint-minute's newest version, so a minute updated by late
    rows is replaced, not duplicated."""
    home = stream_home(spark, "usage_minutely", data_dir)
    updates = f"{home}/updates"
    stream = minute_counts_stream(stream_table(spark, data_dir, "model_calls"))
    run_until_caught_up(stream, lambda df, bid: write_batch(df, updates, bid), f"{home}/checkpoint")
    view = compacted_view(spark, updates, MINUTE_SCHEMA, lambda rows: current_rows(rows, ["endpoint", "minute"]))
    return view.select("endpoint", utc_minute(F.col("minute")).alias("minute"), "calls", "errors", "tokens")


ALERT_SCHEMA = "endpoint string, minute timestamp, requests bigint, tokens bigint, over_rpm boolean, over_tpm boolean"


def rate_limit_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for endpoint-minutes over their request or token caps, raised as log rows
    stream in and updated when later rows raise a minute's counts."""
    home = stream_home(spark, "rate_limit_alerts", data_dir)
    alerts = f"{home}/alerts"
    caps = read_table(spark, data_dir, "endpoints").select("endpoint", "rpm", "tpm")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        flagged = df.join(caps, "endpoint", "inner").select(
            "endpoint", "minute", F.col("calls").alias("requests"), "tokens",
            (F.col("calls") > F.col("rpm")).alias("over_rpm"), (F.col("tokens") > F.col("tpm")).alias("over_tpm"),
        ).where(F.col("over_rpm") | F.col("over_tpm"))
        write_batch(flagged, alerts, batch_id)

    stream = minute_counts_stream(stream_table(spark, data_dir, "model_calls"))
    run_until_caught_up(stream, on_batch, f"{home}/checkpoint")
    view = compacted_view(spark, alerts, ALERT_SCHEMA, lambda rows: current_rows(rows, ["endpoint", "minute"]))
    return view.select("endpoint", utc_minute(F.col("minute")).alias("minute"), "requests", "tokens", "over_rpm", "over_tpm")


# SQL stating the final tables (DuckDB, with the raw tables as views): they equal these batch results.
MINUTE_USAGE_SQL = """
WITH calls AS (SELECT DISTINCT * FROM model_calls)
SELECT endpoint, (date_trunc('minute', timezone('UTC', ts)) AT TIME ZONE 'UTC') AS minute, count(*) AS calls,
       count(*) FILTER (WHERE status_code <> 200) AS errors,
       CAST(sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0)) AS BIGINT) AS tokens
FROM calls GROUP BY 1, 2
"""

CAP_BREACHES_SQL = """
WITH calls AS (SELECT DISTINCT * FROM model_calls),
per AS (SELECT endpoint, (date_trunc('minute', timezone('UTC', ts)) AT TIME ZONE 'UTC') AS minute, count(*) AS requests,
               CAST(sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0)) AS BIGINT) AS tokens
        FROM calls GROUP BY 1, 2)
SELECT per.endpoint, per.minute, per.requests, per.tokens, per.requests > e.rpm AS over_rpm, per.tokens > e.tpm AS over_tpm
FROM per JOIN endpoints e ON per.endpoint = e.endpoint
WHERE per.requests > e.rpm OR per.tokens > e.tpm
"""

"""Redacted payload audit and reply ingestion maintained as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.operators.guardrails import redact_pii
from pagesmith.operators.inference import parse_replies
from pagesmith.plans.replies import current_by_key, newest_per_key, read_staging, stage_replies
from pagesmith.schema import STAGED_SCHEMA
from pagesmith.session import path_exists, read_table
from pagesmith.streaming.common import read_batches, run_until_caught_up, stream_home, stream_table, write_batch

REDACTED_SCHEMA = "request_id bigint, redacted_body string, n_card int, n_email int, n_ipv4 int, n_phone int"


def payload_redaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store only redacted request bodies, with personal-data counts, as payloads arrive.

    Each micro-batch is redacted before anything is written; request ids already in
    the audit table (redeliveries, or a batch replayed after a restart) are skipped, so
    every request id is written once."""
    home = stream_home(spark, "payload_redaction", data_dir)
    audit = f"{home}/audit"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        redacted = redact_pii(df.dropDuplicates(["request_id"]))
        have = read_batches(spark, audit, REDACTED_SCHEMA)
        have = have.where(F.col("batch_id") != batch_id).select("request_id")
        write_batch(redacted.join(have, "request_id", "left_anti"), audit, batch_id)

    stream = stream_table(spark, data_dir, "call_payloads").select("request_id", "request_body")
    run_until_caught_up(stream, on_batch, f"{home}/checkpoint", output_mode="append")
    return read_batches(spark, audit, REDACTED_SCHEMA).drop("batch_id")


def reply_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest model replies as they arrive: each micro-batch is parsed, rejects go to the
    quarantine with their reason, and accepted records are staged under the batch. The
    staging view (newest record per key over the staging table and all staged batches)
    does not depend on how the stream was cut into batches."""
    home = stream_home(spark, "reply_ingest", data_dir)
    staging, quarantine = f"{home}/staging", f"{home}/quarantine"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        parsed = parse_replies(df).persist()
        try:
            write_batch(
                parsed.where(~F.col("accepted")).select("request_id", "source_key", "run_id", "reply", "reject_reason"),
                quarantine, batch_id,
            )
            stage_replies(parsed, f"{staging}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    stream = stream_table(spark, data_dir, "model_replies")
    run_until_caught_up(stream, on_batch, f"{home}/checkpoint", output_mode="append")
    staged = read_staging(spark, staging) if path_exists(spark, staging) else spark.createDataFrame([], STAGED_SCHEMA)
    new = current_by_key(staged, "reply")
    old = current_by_key(read_table(spark, data_dir, "staged_records"), "staged")
    return newest_per_key(old.unionByName(new))

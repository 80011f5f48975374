"""The one way in which jobs ask a model: every attempt reaches the usage log, and its
request and response bodies the payload audit.

The service's own calls have a log and an audit of their own, shaped like the delivered
ones. Their request ids are negative, so they never meet a delivered id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.operators.inference import Backend, ask, last_call, parse_replies
from pagesmith.plans.replies import stage_replies, write_quarantine
from pagesmith.plans.usage import append_by_request_id
from pagesmith.session import job_path, path_exists, read_table


def fallback_routes(spark: SparkSession, data_dir: str, backends: dict[str, Backend]) -> dict[str, str | None]:
    """The configured fallback of every endpoint that has a backend."""
    rows = read_table(spark, data_dir, "endpoints").where(F.col("endpoint").isin(list(backends)))
    return {r["endpoint"]: r["fallback_endpoint"] for r in rows.select("endpoint", "fallback_endpoint").collect()}


def request_id(attempt: Column) -> Column:
    """An id of its own for every attempt, whenever it was made; the same however often it is logged."""
    return -F.shiftrightunsigned(F.xxhash64("call_key", attempt["endpoint"], attempt["started_micros"]), 1) - 1


def log_calls(answers: DataFrame, caller: str, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Add every attempt of ``answers`` to the usage log and its bodies to the payload audit;
    attempts already there are left alone. Returns both as read back.

    ``answers`` comes from ``ask`` with call_key, run_id, operation and source_key."""
    spark = answers.sparkSession
    a = F.col("a")
    tries = answers.select("call_key", "run_id", "operation", "source_key", "request_body", "attempts", F.posexplode("attempts").alias("i", "a"))
    before = F.filter(F.slice("attempts", 1, F.col("i")), lambda b: b["turn"] == a["turn"])
    tries = tries.withColumns({"request_id": request_id(a), "before": before}).drop("attempts")
    started = F.timestamp_micros("a.started_micros")
    usage = tries.select(
        "request_id", "run_id", started.alias("ts"), F.current_timestamp().alias("logged_at"), F.lit(caller).alias("caller"), "a.endpoint",
        "operation", "source_key", "a.status_code", "a.input_tokens", "a.output_tokens", "a.latency_ms", (F.size("before") + 1).alias("attempt"),
        F.when(F.size("before") > 0, request_id(F.try_element_at("before", F.lit(-1)))).alias("parent_request_id"),
    )
    message = F.struct(F.lit("assistant").alias("role"), F.col("a.reply").alias("content"))
    tokens = F.struct(F.col("a.input_tokens").alias("prompt_tokens"), F.col("a.output_tokens").alias("completion_tokens"))
    response = F.to_json(F.struct(F.array(F.struct(message.alias("message"))).alias("choices"), tokens.alias("usage")))
    bodies = tries.select(
        "request_id", started.alias("logged_at"), "request_body", F.when(F.col("a.status_code") == 200, response).alias("response_body")
    )
    return (
        append_by_request_id(usage, job_path(spark, data_dir, "own_usage_log"), "ts"),
        append_by_request_id(bodies, job_path(spark, data_dir, "own_payload_audit"), "logged_at"),
    )


def ask_and_log(spark: SparkSession, data_dir: str, requests: DataFrame, backends: dict[str, Backend], start: Column | str,
                caller: str, saved: str | None = None, **options) -> DataFrame:
    """Ask the model once for every row of ``requests`` (call_key, operation, source_key,
    messages), log all attempts and return the written answers with ``attempts``,
    ``request_body`` and a ``run_id``. ``start`` is an endpoint's name or a column of names.

    Each answer is kept below the shared folder as it comes in: for this run alone, so that
    a task that starts again asks nothing twice, or in ``saved`` for later runs too."""
    run_id = f"run-{uuid.uuid4().hex}"
    path = job_path(spark, data_dir, "answers", run_id)
    start = F.lit(start) if isinstance(start, str) else start
    asked = ask(requests.withColumn("run_id", F.lit(run_id)), backends, start, saved=saved or job_path(spark, data_dir, "saved_calls", run_id), **options)
    asked.write.parquet(path)
    answers = spark.read.parquet(path)
    log_calls(answers, caller, data_dir)
    return answers


def resume_calls(spark: SparkSession, data_dir: str, job: str, requests: DataFrame, backends: dict[str, Backend], start: Column | str,
                 caller: str, **options) -> DataFrame:
    """Like ``ask_and_log``, but only for requests that no earlier run of ``job`` has served;
    returns the newest state of every request the job ever sent, without its body.

    A request whose calls all failed is sent again by the next run. After a stop, the next
    run takes the answers that had come in from the shared folder and logs their attempts."""
    table = job_path(spark, data_dir, "served_calls", job)
    if path_exists(spark, table):
        served = spark.read.parquet(table).where(last_call()["served_by"].isNotNull()).select("call_key")
        requests = requests.join(served, "call_key", "left_anti")
    saved = job_path(spark, data_dir, "saved_calls", job)
    answers = ask_and_log(spark, data_dir, requests, backends, start, caller, saved, **options)
    answers.drop("request_body").write.mode("append").parquet(table)
    states = spark.read.parquet(table)
    return states.groupBy("call_key").agg(F.max_by(F.struct(*states.columns), F.size("attempts")).alias("s")).select("s.*")


def stage_answers(answers: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Parse the served extraction answers once, quarantine rejects, stage accepted records
    and return the parsed answers. ``answers`` has source_key and url beside those of ``ask``."""
    spark = answers.sparkSession
    last, state = F.try_element_at("attempts", F.lit(-1)), last_call()
    replies = answers.where(state["served_by"].isNotNull()).select(
        "call_key", "source_key", "url", "run_id", request_id(last).alias("request_id"), state["served_by"].alias("endpoint"),
        state["reply"].alias("reply"), F.timestamp_micros(last["started_micros"] + last["latency_ms"] * 1000).alias("replied_at"),
    )
    path = job_path(spark, data_dir, f"{name}_parsed", uuid.uuid4().hex)
    parse_replies(replies).write.parquet(path)
    parsed = spark.read.parquet(path)
    write_quarantine(parsed, job_path(spark, data_dir, f"{name}_quarantine"))
    stage_replies(parsed, job_path(spark, data_dir, f"{name}_staging"))
    return parsed

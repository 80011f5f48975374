"""Reports that join the model-call log with logged payloads, endpoint settings and pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesmith.functions.timeutil import utc_date, utc_minute
from pagesmith.sources.archive import is_good_fetch

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def latency_by_operation(calls: DataFrame) -> DataFrame:
    """Exact p50, p95 and p99 latency of successful enrichment calls per operation, endpoint
    and UTC day. Calls are first counted per latency value, so a hot endpoint's window
    holds its distinct latencies and not its calls."""
    keys = ["operation", "endpoint", "day"]
    good = calls.where((F.col("status_code") == 200) & (F.col("operation") != "extract"))
    per = good.groupBy("operation", "endpoint", utc_date(F.col("ts")).alias("day"), "latency_ms").agg(F.count(F.lit(1)).alias("n"))
    timed = F.when(F.col("latency_ms").isNotNull(), F.col("n"))
    group = Window.partitionBy(*keys)
    so_far = F.sum(timed).over(group.orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, 0))
    ranked = per.withColumns({"below": so_far, "timed": F.sum(timed).over(group)})

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("below") * 100 >= F.col("timed") * percent, F.col("latency_ms"))).alias(f"p{percent}")

    return ranked.groupBy(*keys).agg(F.sum("n").alias("calls"), quantile(50), quantile(95), quantile(99))


def payload_coverage(calls: DataFrame, payloads: DataFrame, settings: DataFrame) -> DataFrame:
    """Per endpoint and UTC day, how many calls should have a logged payload and lack one.

    Each endpoint's setting periods form one short list, so a call meets its endpoint once
    however many periods there are. The latest period that covers the call decides."""
    periods = settings.groupBy("endpoint").agg(F.collect_set(F.struct("valid_from", "payload_logging", "valid_to")).alias("periods"))
    rows = (
        calls.select("request_id", "endpoint", "ts")
        .join(payloads.select("request_id", F.lit(True).alias("logged")).distinct(), "request_id", "left")
        .join(periods, "endpoint", "left")
    )
    in_force = F.filter("periods", lambda p: (p["valid_from"] <= F.col("ts")) & (p["valid_to"].isNull() | (p["valid_to"] > F.col("ts"))))
    # the greatest start wins, then true over false
    latest = F.array_max(F.transform(in_force, lambda p: F.struct(p["valid_from"], p["payload_logging"].alias("on"))))
    judged = rows.select("endpoint", utc_date(F.col("ts")).alias("day"), F.coalesce("logged", F.lit(False)).alias("logged"), latest["on"].alias("on"))
    return judged.groupBy("endpoint", "day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("on")).alias("required"),
        F.count_if(F.col("on") & ~F.col("logged")).alias("missing"),
        F.count_if(~F.coalesce("on", F.lit(False)) & F.col("logged")).alias("unexpected"),
        F.count_if(F.col("on").isNull()).alias("unknown"),
    )


def endpoint_swaps(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """What every endpoint's calls would have cost on each other endpoint, and in how many
    minutes they would have broken its limits. The log is reduced to endpoint-minutes
    before endpoints are paired."""
    tokens = F.coalesce(F.sum("input_tokens"), F.lit(0)), F.coalesce(F.sum("output_tokens"), F.lit(0))
    minutes = calls.groupBy("endpoint", utc_minute(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), tokens[0].alias("tokens_in"), tokens[1].alias("tokens_out")
    )
    own = minutes.select(
        F.col("endpoint").alias("target"), "minute", F.col("n").alias("own_n"), (F.col("tokens_in") + F.col("tokens_out")).alias("own_tokens")
    )
    target = endpoints.select(
        F.col("endpoint").alias("target"), "rpm", "tpm", F.col("input_micros").alias("to_in"), F.col("output_micros").alias("to_out")
    )
    prices = endpoints.select("endpoint", "input_micros", "output_micros")
    # both sides of this pairing are endpoint names, one row each
    pairs = minutes.select("endpoint").distinct().join(target, ~F.col("endpoint").eqNullSafe(F.col("target")))
    moved = pairs.join(minutes, "endpoint").join(own, ["target", "minute"], "left").join(prices, "endpoint", "left")
    requests = F.col("n") + F.coalesce("own_n", F.lit(0))
    used = F.col("tokens_in") + F.col("tokens_out") + F.coalesce("own_tokens", F.lit(0))
    cost = F.sum(F.col("tokens_in") * F.col("input_micros") + F.col("tokens_out") * F.col("output_micros"))
    target_cost = F.sum(F.col("tokens_in") * F.col("to_in") + F.col("tokens_out") * F.col("to_out"))
    return moved.groupBy("endpoint", "target").agg(
        F.sum("n").alias("calls"),
        cost.alias("cost_micros"),
        target_cost.alias("target_cost_micros"),
        F.count_if((requests > F.col("rpm")) | (used > F.col("tpm"))).alias("minutes_over"),
    )


def record_provenance(latest: DataFrame, calls: DataFrame, fetches: DataFrame) -> DataFrame:
    """The model call behind each page's current record, and the fetch that the call saw.

    ``latest`` has one row per page: source_key, run_id, extracted_at and model_endpoint."""
    made = calls.where((F.col("operation") == "extract") & (F.col("status_code") == 200)).select(
        "source_key", F.col("endpoint").alias("model_endpoint"), "request_id", "caller", "ts",
        F.timestamp_micros(F.unix_micros("ts") + F.col("latency_ms") * 1000).alias("ended_at"),
    )
    call = (
        latest.join(made, ["source_key", "model_endpoint"])
        .where(F.col("ended_at") <= F.col("extracted_at"))
        .groupBy("source_key")
        .agg(F.max(F.struct("ts", "request_id", "caller")).alias("call"))
    )
    good = fetches.where(is_good_fetch()).select("source_key", "fetched_at", "fetch_id")
    seen = (
        call.join(good, "source_key")
        .where(F.col("fetched_at") <= F.col("call.ts"))
        .groupBy("source_key")
        .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("fetch"))
    )
    return latest.join(call, "source_key", "left").join(seen, "source_key", "left").select(
        "source_key", "run_id", "extracted_at", "model_endpoint", "call.request_id", "call.caller", "fetch.fetch_id", "fetch.fetched_at"
    )


def page_progress(manifest: DataFrame, fetches: DataFrame, staged: DataFrame, replies: DataFrame, calls: DataFrame) -> DataFrame:
    """How far every page of the manifest has come. ``replies`` has source_key and accepted.

    Each table is reduced to one row per page before it is joined."""
    fetched = fetches.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status_code", F.struct("fetched_at", "fetch_id")).alias("last_status_code"),
        F.bool_or(F.coalesce(is_good_fetch(), F.lit(False))).alias("fetched"),
    )
    answered = replies.groupBy("source_key").agg(F.bool_or("accepted").alias("accepted"))
    recorded = staged.select(F.col("_pipeline.source_key").alias("source_key"), F.lit(True).alias("staged")).distinct()
    used = calls.where((F.col("status_code") == 200) & (F.col("operation") != "extract")).select("source_key", F.lit(True).alias("used")).distinct()
    pages = manifest.select("source_key").distinct()
    for facts in (fetched, answered, recorded, used):
        pages = pages.join(facts, "source_key", "left")
    extracted = F.col("staged").isNotNull() | F.coalesce("accepted", F.lit(False))
    stage = (
        F.when(extracted & F.col("used").isNotNull(), "enriched")
        .when(extracted, "extracted")
        .when(F.col("accepted").isNotNull(), "rejected")
        .when(F.col("fetched"), "fetched")
        .when(F.col("attempts").isNotNull(), "fetch_failed")
        .otherwise("not_fetched")
    )
    return pages.select("source_key", stage.alias("stage"), F.coalesce("attempts", F.lit(0)).cast("long").alias("fetch_attempts"), "last_status_code")


def _is_json_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing else. A JSON reader stops after the
    first value, so the text is read as the first of two items of a list."""
    listed = F.concat(F.lit("["), text, F.lit(",true]"))
    items = F.when(F.try_parse_json(listed).isNotNull(), F.size(F.from_json(listed, "array<string>")))
    return F.coalesce(items == 2, F.lit(False)) & F.startswith(F.ltrim(text), F.lit("{"))


def logged_enrichment(calls: DataFrame, payloads: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Topic, summary and entities of each page from the newest valid answers in the logs.

    A topic counts when it is one of the lexicon's topic labels (case and outer white space
    ignored), entities when they are one JSON object, a summary when it is not empty."""
    asked = calls.where(
        (F.col("status_code") == 200) & F.col("source_key").isNotNull() & F.col("operation").isin("classify", "summarize", "entities")
    )
    content = F.regexp_replace(F.get_json_object("response_body", "$.choices[0].message.content"), _EDGE_SPACE, "")
    answers = asked.join(payloads, "request_id").select(
        "source_key", "operation", F.struct("ts", "request_id").alias("at"), F.nullif(content, F.lit("")).alias("answer")
    ).where(F.col("answer").isNotNull())
    plain = F.lower(F.regexp_replace("label", _EDGE_SPACE, ""))
    labels = lexicon.where(F.col("kind") == "topic").groupBy(plain.alias("plain")).agg(F.min("label").alias("label"))
    rows = answers.join(labels, (F.col("operation") == "classify") & (F.lower("answer") == F.col("plain")), "left")

    def newest(operation: str, value: Column, valid: Column) -> Column:
        return F.max_by(value, F.when((F.col("operation") == operation) & valid, F.col("at")))

    found = rows.groupBy("source_key").agg(
        newest("classify", F.col("label"), F.col("label").isNotNull()).alias("topic"),
        newest("summarize", F.col("answer"), F.lit(True)).alias("summary"),
        newest("entities", F.col("answer"), _is_json_object(F.col("answer"))).alias("entities"),
    )
    return found.where(F.coalesce("topic", "summary", "entities").isNotNull())


def answer_reuse(calls: DataFrame, payloads: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per endpoint and operation: calls with a logged payload, those whose very request the
    endpoint had answered before they were made, and what reusing the answers would have saved.

    The first answer to each request is found by partial aggregation on a digest of its
    body, so a request that fills much of the log stays cheap."""
    logged = calls.join(
        payloads.select("request_id", F.sha2("request_body", 256).alias("body"), F.col("response_body").isNotNull().alias("answered")), "request_id"
    )
    ended = F.unix_micros("ts") + F.col("latency_ms") * 1000
    first = logged.where((F.col("status_code") == 200) & F.col("answered")).groupBy("endpoint", "body").agg(F.min(ended).alias("known_from"))
    known = F.coalesce(F.col("known_from") < F.unix_micros("ts"), F.lit(False))
    spent = {c: F.when(known, F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint") for c in ("input_tokens", "output_tokens")}
    totals = logged.join(first, ["endpoint", "body"], "left").groupBy("endpoint", "operation").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(known).alias("reusable"),
        F.count_if(known & ~F.col("status_code").eqNullSafe(F.lit(200))).alias("failures_avoided"),
        *[F.sum(v).alias(c) for c, v in spent.items()],
    )
    cost = F.col("input_tokens") * F.col("input_micros") + F.col("output_tokens") * F.col("output_micros")
    prices = endpoints.select("endpoint", "input_micros", "output_micros")
    return totals.join(F.broadcast(prices), "endpoint", "left").select(
        "endpoint", "operation", "calls", "reusable", "failures_avoided",
        (F.col("input_tokens") + F.col("output_tokens")).alias("tokens_saved"), cost.cast("bigint").alias("micros_saved"),
    )

"""Usage, cost and reliability analytics over the model-call log.

Every function takes the de-duplicated call log (``distinct_calls``) unless it says
otherwise. Aggregations are plain ``groupBy``s, so Spark combines map-side before the
shuffle and a hot caller, endpoint or page only ships partial sums. Endpoint settings
are a small dimension joined after aggregation, broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesmith.functions.timeutil import utc_date, utc_minute

def _day():
    return utc_date(F.col("ts")).alias("day")


def _tokens() -> Column:
    return F.coalesce(F.col("input_tokens"), F.lit(0)) + F.coalesce(F.col("output_tokens"), F.lit(0))


def _errors() -> Column:
    return F.count_if(F.col("status_code") != 200).cast("long")


def usage_report(calls: DataFrame) -> DataFrame:
    """Calls, errors, tokens and latency per caller, endpoint and UTC day."""
    return calls.groupBy("caller", "endpoint", _day()).agg(
        F.count(F.lit(1)).alias("calls"),
        _errors().alias("errors"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def _cost(in_tok: Column, out_tok: Column) -> Column:
    return in_tok * F.col("input_micros") + out_tok * F.col("output_micros")


def cost_attribution(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Tokens and spend per caller and endpoint; null cost for an unpriced or unknown endpoint."""
    per = calls.groupBy("caller", "endpoint").agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens"),
    )
    prices = endpoints.select("endpoint", "input_micros", "output_micros")
    return per.join(prices, "endpoint", "left").select(
        "caller", "endpoint", "calls", "input_tokens", "output_tokens",
        _cost(F.col("input_tokens"), F.col("output_tokens")).cast("long").alias("cost_micros"),
    )


def _priced_parts(calls: DataFrame, endpoints: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and endpoint: calls and spend, with unpriced calls counted apart."""
    per = calls.groupBy(*keys, "endpoint").agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).alias("in_tok"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).alias("out_tok"),
    )
    prices = (
        endpoints.where(F.col("input_micros").isNotNull() & F.col("output_micros").isNotNull())
        .select("endpoint", "input_micros", "output_micros")
    )
    joined = per.join(prices, "endpoint", "left")
    priced = F.col("input_micros").isNotNull()
    return joined.select(
        *keys,
        "endpoint",
        "calls",
        F.when(priced, _cost(F.col("in_tok"), F.col("out_tok"))).alias("cost"),
        F.when(~priced, F.col("calls")).otherwise(F.lit(0)).alias("unpriced"),
    )


def caller_daily_spend(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Spend per caller and UTC day; calls that cannot be priced are counted apart."""
    parts = _priced_parts(calls.withColumn("day", utc_date(F.col("ts"))), endpoints, ["caller", "day"])
    return parts.groupBy("caller", "day").agg(
        F.sum("calls").cast("long").alias("calls"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("long").alias("cost_micros"),
        F.sum("unpriced").cast("long").alias("unpriced_calls"),
    )


def page_extraction_cost(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """What extracting each page has cost across runs."""
    ext = calls.where((F.col("operation") == "extract") & F.col("source_key").isNotNull())
    per = ext.groupBy("source_key", "endpoint").agg(
        F.count(F.lit(1)).alias("calls"),
        _errors().alias("failed"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).alias("in_tok"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).alias("out_tok"),
    )
    prices = (
        endpoints.where(F.col("input_micros").isNotNull() & F.col("output_micros").isNotNull())
        .select("endpoint", "input_micros", "output_micros")
    )
    joined = per.join(prices, "endpoint", "left")
    priced = F.col("input_micros").isNotNull()
    return joined.groupBy("source_key").agg(
        F.sum("calls").cast("long").alias("calls"),
        F.sum("failed").cast("long").alias("failed"),
        F.sum("in_tok").cast("long").alias("input_tokens"),
        F.sum("out_tok").cast("long").alias("output_tokens"),
        F.coalesce(F.sum(F.when(priced, _cost(F.col("in_tok"), F.col("out_tok")))), F.lit(0)).cast("long").alias("cost_micros"),
        F.sum(F.when(priced, 0).otherwise(F.col("calls"))).cast("long").alias("unpriced_calls"),
    )


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int, spread: int = 64,
                  salt_by: str | None = None) -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order`` (ties broken by the order's last
    term), with ``rank`` from 1.

    Skew-safe in two passes: rows are first ranked within (group, salt) slices, where
    the salt spreads a large group over ``spread`` tasks, and only each slice's first
    ``k`` rows go on to the final per-group ranking, so no task sees a whole hot group."""
    salt = F.pmod(F.xxhash64(F.col(salt_by or group)), F.lit(spread))
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    local = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    return local.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k).drop("_salt", "_r")


def top_spenders(calls: DataFrame, endpoints: DataFrame, k: int = 5) -> DataFrame:
    """For each priced endpoint, the ``k`` callers who spent most (ties by caller)."""
    parts = _priced_parts(calls, endpoints, ["caller"]).where(F.col("cost").isNotNull())
    top = top_per_group(parts, "endpoint", [F.col("cost").desc(), F.col("caller").asc()], k, salt_by="caller")
    return top.select("endpoint", "rank", "caller", F.col("cost").cast("long").alias("cost_micros"))


def rate_limit_audit(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Requests and tokens per configured endpoint and UTC minute, flagged against caps."""
    per = calls.groupBy("endpoint", utc_minute(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(_tokens()).cast("long").alias("tokens"),
    )
    return flag_caps(per, endpoints)


def flag_caps(per_minute: DataFrame, endpoints: DataFrame) -> DataFrame:
    caps = endpoints.select("endpoint", "rpm", "tpm")
    return per_minute.join(caps, "endpoint", "inner").select(
        "endpoint", "minute", "requests", "tokens",
        (F.col("requests") > F.col("rpm")).alias("over_rpm"),
        (F.col("tokens") > F.col("tpm")).alias("over_tpm"),
    )


def minute_usage(calls: DataFrame) -> DataFrame:
    """Calls, errors and tokens per endpoint and UTC minute."""
    return calls.groupBy("endpoint", utc_minute(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("calls"),
        _errors().alias("errors"),
        F.sum(_tokens()).cast("long").alias("tokens"),
    )


def error_bursts(calls: DataFrame, min_calls: int = 10, min_error_rate: float = 0.5) -> DataFrame:
    """Endpoint-minutes with at least ``min_calls`` calls and an error rate of at least
    ``min_error_rate``."""
    per = minute_usage(calls).withColumn("error_rate", F.col("errors") / F.col("calls"))
    return per.where((F.col("calls") >= min_calls) & (F.col("error_rate") >= min_error_rate)).select(
        "endpoint", "minute", "calls", "errors", "error_rate"
    )


def late_log_rows(calls: DataFrame) -> DataFrame:
    """Per UTC day of call start: calls, calls logged over an hour late, longest delay."""
    delay = F.unix_micros("logged_at") - F.unix_micros("ts")
    return calls.groupBy(_day()).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(delay > 3_600_000_000).cast("long").alias("late"),
        F.floor(F.max(delay) / 1_000_000).cast("long").alias("max_delay_seconds"),
    )


def latency_quantiles_approx(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per endpoint and UTC day (rank error about
    ``1/accuracy`` of the group size), from mergeable per-task sketches."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return calls.groupBy("endpoint", _day()).agg(F.count(F.lit(1)).alias("calls"), q.alias("q")).select(
        "endpoint", "day", "calls",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p95"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def distinct_callers_approx(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct callers per endpoint and UTC day (HyperLogLog++)."""
    return calls.groupBy("endpoint", _day()).agg(
        F.count(F.lit(1)).alias("calls"),
        F.approx_count_distinct("caller", rsd).alias("est"),
    ).select(
        "endpoint", "day", "calls",
        F.least(F.greatest(F.col("est"), F.lit(1)), F.col("calls")).cast("long").alias("distinct_callers"),
    )


def usage_rollup(calls: DataFrame) -> DataFrame:
    """Calls, tokens and errors by endpoint and operation, by endpoint, and overall."""
    r = calls.rollup("endpoint", "operation").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(_tokens()).cast("long").alias("tokens"),
        _errors().alias("errors"),
        F.grouping_id().alias("g"),
    )
    level = F.when(F.col("g") == 0, "endpoint_operation").when(F.col("g") == 1, "endpoint").otherwise("total")
    return r.select(level.alias("level"), "endpoint", "operation", "calls", "tokens", "errors")


def token_budget_breaches(calls: DataFrame, budget: int = 200_000) -> DataFrame:
    """Caller-days whose tokens exceed ``budget``."""
    per = calls.groupBy("caller", _day()).agg(
        F.count(F.lit(1)).alias("calls"), F.sum(_tokens()).cast("long").alias("tokens")
    )
    return per.where(F.col("tokens") > budget).select(
        "caller", "day", "calls", "tokens", (F.col("tokens") - budget).alias("over_by")
    )


def hot_pages_top(calls: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pages with most enrichment calls (ties by key). The top-k is taken per
    partition and merged, never by sorting everything in one task."""
    enrich = calls.where((F.col("operation") != "extract") & F.col("source_key").isNotNull())
    per = enrich.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("calls"), F.countDistinct("caller").alias("distinct_callers")
    )
    top = per.orderBy(F.col("calls").desc(), F.col("source_key").asc()).limit(k)
    w = Window.orderBy(F.col("calls").desc(), F.col("source_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "source_key", "calls", "distinct_callers")


def caller_sessions(calls: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per caller: a new one starts after more than ``gap_minutes`` idle.

    Skew-safe in two passes. Calls are first sessionized within (caller, hour) slices,
    so one busy caller is spread over many tasks; the resulting partial sessions (a few
    per caller and hour) are then chained per caller, merging neighbours whose gap is at
    most the limit. Both passes give exactly the sessions of one ordered scan.
    """
    gap = gap_minutes * 60_000_000
    micros = F.unix_micros("ts")
    c = calls.select("caller", "ts", micros.alias("us"), _tokens().alias("tok")).withColumn(
        "slice", F.floor(F.col("us") / 3_600_000_000)
    )
    w1 = Window.partitionBy("caller", "slice").orderBy("us")
    local = (
        c.withColumn("new", F.coalesce((F.col("us") - F.lag("us").over(w1)) > gap, F.lit(True)).cast("int"))
        .withColumn("sid", F.sum("new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("caller", "slice", "sid")
        .agg(
            F.min("us").alias("start"), F.max("us").alias("end"),
            F.count(F.lit(1)).alias("calls"), F.sum("tok").alias("tokens"),
        )
    )
    w2 = Window.partitionBy("caller").orderBy("start", "end")
    chained = (
        local.withColumn(
            "new",
            F.coalesce((F.col("start") - F.max("end").over(w2.rowsBetween(Window.unboundedPreceding, -1))) > gap, F.lit(True)).cast("int"),
        )
        .withColumn("session", F.sum("new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("caller", "session")
        .agg(
            F.min("start").alias("start"), F.max("end").alias("end"),
            F.sum("calls").cast("long").alias("calls"), F.sum("tokens").cast("long").alias("tokens"),
        )
    )
    return chained.select(
        "caller",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "calls",
        "tokens",
    )


def enrichment_coverage(staged_keys: DataFrame, calls: DataFrame) -> DataFrame:
    """Which enrichment operations succeeded at least once for every staged page."""
    ok = F.col("status_code") == 200
    op = F.col("operation")
    per = calls.where(F.col("source_key").isNotNull()).groupBy("source_key").agg(
        F.max(ok & (op == "classify")).alias("classified"),
        F.max(ok & (op == "summarize")).alias("summarized"),
        F.max(ok & (op == "entities")).alias("entities"),
        F.max(ok & (op == "query")).alias("queried"),
        F.countDistinct(F.when(op != "extract", F.col("request_id"))).alias("enrich_calls"),
    )
    return staged_keys.join(per, "source_key", "left").select(
        "source_key",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ["classified", "summarized", "entities", "queried"]],
        F.coalesce(F.col("enrich_calls"), F.lit(0)).cast("long").alias("enrich_calls"),
    )


def payload_audit(calls: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each call with its logged request and response bodies (null when not logged)."""
    bodies = payloads.select("request_id", "request_body", "response_body", F.lit(True).alias("_logged"))
    return calls.join(bodies, "request_id", "left").select(
        "request_id", "ts", "caller", "endpoint", "operation", "status_code",
        F.coalesce(F.col("_logged"), F.lit(False)).alias("logged"),
        "request_body", "response_body",
    )


def fallback_chains(calls: DataFrame) -> DataFrame:
    """Each call's retry chain across fallback endpoints and whether it was served.

    A chain starts at a call with no parent and follows the retry whose parent is the
    previous call. Chains are extended one hop per round with an equi-join on the
    request id, so the work is distributed and rounds stop when no chain grows. Chains
    that stop are set aside, and only the growing ones are checkpointed for the next
    round, so each round works on the chains still open and never recomputes earlier
    rounds.
    """
    from pagesmith.session import checkpointed

    steps = calls.select("request_id", "parent_request_id", "endpoint", "status_code")
    # the retry taken after each call (the smallest id if a call was retried twice)
    nxt = (
        steps.where(F.col("parent_request_id").isNotNull())
        .groupBy(F.col("parent_request_id").alias("cur"))
        .agg(F.min_by(F.struct("request_id", "endpoint", "status_code"), F.col("request_id")).alias("n"))
    )
    nxt = checkpointed(nxt)
    chains = calls.where(F.col("parent_request_id").isNull()).select(
        "request_id", "caller", "operation",
        F.col("request_id").alias("cur"),
        F.array("endpoint").alias("endpoints"),
        F.array("request_id").alias("seen"),
        F.col("status_code").alias("final_status"),
    )
    finished: list[DataFrame] = []
    while True:
        step = chains.join(nxt, "cur", "left")
        grows = F.col("n").isNotNull() & ~F.array_contains("seen", F.col("n.request_id"))
        # chains that end here are set aside; only growing ones go to the next round
        finished.append(step.where(~grows).drop("n"))
        chains = checkpointed(
            step.where(grows).select(
                "request_id", "caller", "operation",
                F.col("n.request_id").alias("cur"),
                F.concat("endpoints", F.array("n.endpoint")).alias("endpoints"),
                F.concat("seen", F.array("n.request_id")).alias("seen"),
                F.col("n.status_code").alias("final_status"),
            )
        )
        if chains.limit(1).count() == 0:
            break
    out = finished[0]
    for f in finished[1:]:
        out = out.unionByName(f)
    return out.select(
        "request_id", "caller", "operation", "endpoints",
        F.size("endpoints").cast("int").alias("n_attempts"),
        "final_status",
        (F.col("final_status") == 200).alias("served"),
    )


def append_to_log(new_calls: DataFrame, path: str) -> DataFrame:
    """Append calls to the log table at ``path`` (Parquet, partitioned by call date).

    Only calls whose ``request_id`` is not yet in the log are written, so appending the
    same rows again changes nothing. Returns the log as read back.
    """
    from pyspark.sql.utils import AnalysisException

    spark = new_calls.sparkSession
    rows = new_calls.withColumn("call_date", utc_date(F.col("ts")))
    try:
        existing = spark.read.parquet(path).select("request_id", "call_date")
        dates = rows.select("call_date").distinct()
        existing = existing.join(dates, "call_date", "left_semi").select("request_id")
        rows = rows.join(existing, "request_id", "left_anti")
    except AnalysisException:
        pass
    rows.write.mode("append").partitionBy("call_date").parquet(path)
    return spark.read.parquet(path).drop("call_date")

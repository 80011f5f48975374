"""Model extraction and model-backed functions as DataFrame operators.

A *backend* is a picklable factory: called once per task, it returns a function that
answers one chat request. Requests run on executors, several at a time in each task, and
every call's reply, status, tokens, latency and error are kept, so a failed call never
stops the job. Results should be written once and read back: every action on an uncached
plan would call the model again.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesmith.functions.fence import strip_fence
from pagesmith.functions.replies import check
from pagesmith.schema import RECORD_FIELDS, RECORD_SCHEMA, extraction_prompt

# One chat request: a list of {"role", "content"} messages -> a result dict with keys
# reply, status_code, input_tokens, output_tokens and error.
ChatFn = Callable[[list[dict[str, str]]], dict[str, Any]]
Backend = Callable[[], ChatFn]

def build_requests(pages: DataFrame, prompt: str | None = None) -> DataFrame:
    """Add ``messages``: the system prompt, then the labelled URL and the untrimmed HTML."""
    prompt = extraction_prompt() if prompt is None else prompt
    user = F.concat(F.lit("Source URL: "), F.col("url"), F.lit("\n\nHTML:\n"), F.col("html"))
    return pages.withColumn(
        "messages",
        F.array(
            F.struct(F.lit("system").alias("role"), F.lit(prompt).alias("content")),
            F.struct(F.lit("user").alias("role"), user.alias("content")),
        ),
    )


class HttpChatBackend:
    """Chat completions over HTTP(S) with the ``{"messages", "temperature", "max_tokens"}``
    request and ``{"choices": [{"message": {"content"}}], "usage"}`` response shape.

    The token is read from the environment variable named by ``token_env`` on the
    executor, so it never appears in a column, a plan or a log.
    """

    def __init__(self, url: str, token_env: str | None = None, temperature: float = 0.0,
                 max_tokens: int = 8192, timeout: float = 120.0, transport: Callable | None = None):
        self.url, self.token_env = url, token_env
        self.temperature, self.max_tokens, self.timeout = temperature, max_tokens, timeout
        self.transport = transport

    def __call__(self) -> ChatFn:
        import os
        import urllib.error
        import urllib.request

        token = os.environ.get(self.token_env, "") if self.token_env else ""

        def post(body: bytes, headers: dict[str, str]) -> tuple[int, str]:
            if self.transport is not None:
                return self.transport(self.url, body, headers, self.timeout)
            req = urllib.request.Request(self.url, data=body, headers=headers, method="POST")
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as e:
                return e.code, e.read().decode("utf-8", "replace")

        def chat(messages: list[dict[str, str]]) -> dict[str, Any]:
            headers = {"Content-Type": "application/json"}
            if token:
                headers["Authorization"] = f"Bearer {token}"
            body = json.dumps({"messages": messages, "temperature": self.temperature, "max_tokens": self.max_tokens})
            status, text = post(body.encode("utf-8"), headers)
            if status != 200:
                return {"status_code": status, "error": f"HTTP {status}"}
            doc = json.loads(text)
            usage = doc.get("usage") or {}
            return {
                "reply": doc["choices"][0]["message"]["content"],
                "status_code": status,
                "input_tokens": usage.get("prompt_tokens"),
                "output_tokens": usage.get("completion_tokens"),
            }

        return chat


def _timed_call(chats: dict[str, ChatFn], endpoint: str, messages: list[dict[str, str]]) -> dict[str, Any]:
    """One chat call with its start and latency; a failure is recorded in the result, so the job goes on."""
    started, clock = time.time_ns() // 1000, time.monotonic()
    try:
        if endpoint not in chats:
            raise LookupError(f"no backend for endpoint {endpoint!r}")
        res = dict(chats[endpoint](messages))
    except Exception as e:
        res = {"status_code": None, "error": f"{type(e).__name__}: {e}"}
    latency = int((time.monotonic() - clock) * 1000)
    return {"endpoint": endpoint, "started_micros": started} | res | {"latency_ms": latency}


MESSAGES_SCHEMA = "array<struct<role: string, content: string>>"


class SavedCalls:
    """The attempts made for each request, in one small file per request below a folder that
    all workers reach (any store that Arrow opens). A request's file is replaced as soon as
    its calls have finished, so a lost task or a stopped job loses only calls in flight."""

    def __init__(self, folder: str) -> None:
        from pyarrow import fs

        self.store, self.root = fs.FileSystem.from_uri(folder if "://" in folder else folder.removeprefix("file:"))

    def _path(self, key: str) -> str:
        name = hashlib.sha256(key.encode()).hexdigest()
        return f"{self.root}/{name[:2]}/{name}.json"

    def read(self, key: str) -> list[dict[str, Any]]:
        try:
            with self.store.open_input_stream(self._path(key)) as f:
                return json.loads(f.read())
        except FileNotFoundError:
            return []

    def write(self, key: str, attempts: list[dict[str, Any]]) -> None:
        path = self._path(key)
        part = f"{path}.{uuid.uuid4().hex}"
        self.store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with self.store.open_output_stream(part) as f:
            f.write(json.dumps(attempts).encode())
        self.store.move(part, path)


class _Outages:
    """Endpoints that a task leaves alone for a while, as they failed ``patience`` times in a row."""

    def __init__(self, patience: int | None, pause: float) -> None:
        self.patience, self.pause = patience, pause
        self.failures: dict[str, int] = {}
        self.until: dict[str, float] = {}

    def resting(self, endpoint: str) -> bool:
        return time.monotonic() < self.until.get(endpoint, 0.0)

    def note(self, endpoint: str, ok: bool) -> None:
        self.failures[endpoint] = 0 if ok else self.failures.get(endpoint, 0) + 1
        if self.patience and self.failures[endpoint] >= self.patience:
            self.until[endpoint] = time.monotonic() + self.pause


ATTEMPTS_SCHEMA = (
    "array<struct<turn int, endpoint string, started_micros bigint, reply string, status_code int, input_tokens bigint, "
    "output_tokens bigint, latency_ms bigint, error string>>"
)


def ask(requests: DataFrame, backends: dict[str, Backend], start: Column | str, routes: dict[str, str | None] | None = None,
        messages_col: str = "messages", in_flight: int = 8, saved: str | None = None, tried: Column | None = None,
        patience: int | None = None, pause: float = 60.0, partitions: int | None = None) -> DataFrame:
    """Send every row's messages to the endpoint that ``start`` names; a failed call goes on
    along ``routes`` until one succeeds, none is left or an endpoint would repeat.

    Each task keeps up to ``in_flight`` requests under way at once, so a backend's function
    must bear calls from several threads; rows leave the task as they finish. Replaces the
    messages by ``request_body`` (JSON text) and adds ``attempts``, one entry per call; a row
    without messages or endpoint has none.

    ``saved`` names a shared folder where each request's attempts are kept under its
    ``call_key``: one that was served before is not sent again, and one that failed is sent
    anew as its next ``turn``, behind the attempts it had. ``tried`` names an endpoint not
    to go back to. With ``patience``, an endpoint that failed so many times in a row is
    passed over for ``pause`` seconds by requests that have another to go to."""
    from pyspark.sql.types import StringType, StructField, StructType

    from pagesmith.session import ship_package

    spark = requests.sparkSession
    ship_package(spark)
    routes = routes or {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats, outages = {name: make() for name, make in backends.items()}, _Outages(patience, pause)
        kept = SavedCalls(saved) if saved else None

        def answer(row: dict[str, Any]) -> list[dict[str, Any]]:
            earlier = kept.read(row["call_key"]) if kept else []
            if earlier and earlier[-1]["status_code"] == 200:
                return earlier
            turn, calls = (earlier[-1]["turn"] if earlier else 0) + 1, []
            messages = json.loads(row["request_body"]).get("messages")
            at, passed = row["_start"] if messages else None, {row["_tried"]}
            while at is not None and at not in passed and (at in chats or not calls):
                passed.add(at)
                onward = routes.get(at)
                if not (outages.resting(at) and onward in chats and onward not in passed):
                    calls.append({"turn": turn} | _timed_call(chats, at, messages))
                    ok = calls[-1].get("status_code") == 200
                    outages.note(at, ok)
                    if ok:
                        break
                at = onward
            if kept:
                kept.write(row["call_key"], earlier + calls)
            return earlier + calls

        def finished(under_way: dict, least: int) -> Iterator[pa.RecordBatch]:
            while len(under_way) > least:
                for call in wait(under_way, return_when=FIRST_COMPLETED).done:
                    row = under_way.pop(call).drop_columns(["_start", "_tried"])
                    yield pa.RecordBatch.from_arrays([*row.columns, pa.array([json.dumps(call.result())])], names=[*row.schema.names, "attempts"])

        with ThreadPoolExecutor(in_flight) as pool:
            under_way: dict = {}
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1)
                    sent = row.select([c for c in ("call_key", "request_body", "_start", "_tried") if c in row.schema.names])
                    under_way[pool.submit(answer, sent.to_pylist()[0])] = row
                    yield from finished(under_way, in_flight - 1)
            yield from finished(under_way, 0)

    body = F.to_json(F.struct(F.col(messages_col).alias("messages")))
    asked = requests.withColumn("request_body", body).drop(messages_col)
    start = F.col(start) if isinstance(start, str) else start
    tried = F.lit(None) if tried is None else tried
    # a fixed number of tasks: few bytes can be many calls, so Spark must not merge them
    spread = asked.withColumns({"_start": start.cast("string"), "_tried": tried.cast("string")}).repartition(
        partitions or 2 * spark.sparkContext.defaultParallelism
    )
    answered = spread.mapInArrow(run, StructType([*asked.schema.fields, StructField("attempts", StringType())]))
    return answered.withColumn("attempts", F.from_json("attempts", ATTEMPTS_SCHEMA))


def last_call(attempts: Column | str = "attempts") -> dict[str, Column]:
    """What came of a request in the end, from its attempts: ``served_by`` and ``reply``
    (null unless served), the last call's status and error, and the calls of its last turn."""
    column = F.col(attempts) if isinstance(attempts, str) else attempts
    last = F.try_element_at(column, F.lit(-1))
    served = F.coalesce(last["status_code"] == 200, F.lit(False))
    return {
        "served_by": F.when(served, last["endpoint"]),
        "reply": F.when(served, last["reply"]),
        "status_code": last["status_code"],
        "error": last["error"],
        "calls": F.size(F.filter(column, lambda a: a["turn"] == last["turn"])),
    }


def parse_replies(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Add ``body`` (fence removed), ``accepted``, ``reject_reason``, ``has_type_error``
    and ``record`` (the parsed record, null for rejects)."""
    body = strip_fence(F.col(reply_col))
    checked = replies.withColumn("body", body).withColumn("_chk", check(F.col("body")))
    return checked.select(
        "*",
        F.col("_chk.reject_reason").isNull().alias("accepted"),
        F.col("_chk.reject_reason").alias("reject_reason"),
        F.col("_chk.has_type_error").alias("has_type_error"),
        F.from_json(F.col("_chk.record_json"), RECORD_SCHEMA).alias("record"),
    ).drop("_chk")


def utc_iso(ts: Column, session_tz: str) -> Column:
    """An instant as ISO-8601 text in UTC with a ``Z`` suffix."""
    return F.concat(F.date_format(F.to_utc_timestamp(ts, session_tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))


def stamp_lineage(records: DataFrame, endpoint: Column | str, run_id: Column | str,
                  extracted_at: Column | None = None) -> DataFrame:
    """Add ``_pipeline``: requested source key, UTC extraction time, endpoint and run.

    ``source_url`` is pinned to the URL that was requested, so joins never depend on
    how a model echoed it. Expects ``source_key``, ``url`` and the record branches."""
    spark = records.sparkSession
    tz = spark.conf.get("spark.sql.session.timeZone")
    ts = extracted_at if extracted_at is not None else F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    endpoint = F.lit(endpoint) if isinstance(endpoint, str) else endpoint
    run_id = F.lit(run_id) if isinstance(run_id, str) else run_id
    pinned = F.col("page_metadata").withField("source_url", F.col("url"))
    return records.withColumn("page_metadata", pinned).withColumn(
        "_pipeline",
        F.struct(
            F.col("source_key").alias("source_key"),
            utc_iso(ts, tz).alias("extraction_timestamp"),
            endpoint.alias("model_endpoint"),
            run_id.alias("run_id"),
        ),
    )


def records_from_replies(parsed: DataFrame) -> DataFrame:
    """Accepted parsed replies as record branches beside their request columns."""
    return parsed.where("accepted").select("*", *[F.col(f"record.{f}").alias(f) for f in RECORD_FIELDS]).drop("record")


def ai_query(df: DataFrame, prompt: Column, backend: Backend, system: str | None = None,
             partitions: int | None = None, in_flight: int = 8) -> DataFrame:
    """Run a free-form prompt per row; adds the model's answer, status and error."""
    msgs = [F.struct(F.lit("user").alias("role"), prompt.alias("content"))]
    if system:
        msgs.insert(0, F.struct(F.lit("system").alias("role"), F.lit(system).alias("content")))
    out = ask(df.withColumn("_messages", F.array(*msgs)), {"model": backend}, F.lit("model"), messages_col="_messages",
              in_flight=in_flight, partitions=partitions)
    last = last_call()
    return out.select(*df.columns, last["reply"].alias("answer"), last["status_code"].alias("status_code"), last["error"].alias("error"))


def fallback_infer(requests: DataFrame, backends: dict[str, Backend], routes: dict[str, str | None],
                   start_col: str = "endpoint", messages_col: str = "messages", **options) -> DataFrame:
    """Call each row's endpoint; a failed call moves on to the endpoint's configured fallback
    until one succeeds or the chain ends. Adds ``served_by`` (null when no endpoint
    succeeded), ``attempt``, ``reply``, ``status_code`` and ``error``; ``options`` are those of ``ask``."""
    out = ask(requests, backends, start_col, routes, messages_col, **options)
    last = last_call()
    columns = [c for c in requests.columns if c != messages_col]
    return out.select(*columns, *[last[c].alias(c) for c in ("served_by", "reply", "status_code", "error")], last["calls"].alias("attempt"))

"""Fetching pages and asking a chat service through transports made up for the test."""

import json
import os
import time

from pagesmith.operators.inference import HttpChatBackend, ai_query
from pagesmith.sources.fetch import fetch_pages


def test_fetch_records_every_outcome(spark):
    def transport(url, headers, timeout):
        if url.endswith("slow"):
            raise TimeoutError("x" * 1000)
        if url.endswith("gone"):
            return 404, "<p>not here</p>"
        return 200, f"{headers['User-Agent'].split('/')[0]} {timeout}"

    pages = spark.createDataFrame([(k, f"https://site.example/{k}") for k in ("ok", "gone", "slow")], "source_key string, url string")
    got = {r.source_key: (r.status_code, r.error, r.html) for r in fetch_pages(pages, transport).collect()}
    assert got == {
        "ok": (200, None, "Mozilla 30.0"),
        "gone": (404, "HTTP 404", "<p>not here</p>"),
        "slow": (None, "TimeoutError: " + "x" * 1000, None),
    }


def test_hosts_are_fetched_side_by_side_but_one_request_at_a_time_each(spark, tmp_path):
    def transport(url, headers, timeout):
        host = url.split("/")[2]
        with open(f"{tmp_path}/{host}", "x"):  # fails while the host has another request
            time.sleep(0.05)
        busy = len(os.listdir(tmp_path))
        os.remove(f"{tmp_path}/{host}")
        return 200, str(busy)

    pages = spark.createDataFrame([(f"{h}-{i}", f"https://h{h}.example/{i}") for h in range(6) for i in range(5)], "source_key string, url string")
    rows = fetch_pages(pages, transport, partitions=1, per_host=1, in_flight=4).collect()
    assert len({r.source_key for r in rows}) == 30 and {r.status_code for r in rows} == {200}
    assert 2 <= max(int(r.html) for r in rows) <= 4


def test_chat_service_request_and_reply(spark, monkeypatch):
    monkeypatch.setenv("CHAT_TOKEN_FOR_TEST", "made-up")

    def transport(url, body, headers, timeout):
        sent = json.loads(body)
        asked = sent["messages"][-1]["content"]
        if asked == "fail":
            return 429, "busy"
        if asked == "odd":
            return 200, "{}"
        reply = [url, headers["Authorization"], timeout, sent["temperature"], sent["max_tokens"], asked]
        return 200, json.dumps({"choices": [{"message": {"content": json.dumps(reply)}}], "usage": {"prompt_tokens": 7}})

    chat = HttpChatBackend("https://chat.example/v1", "CHAT_TOKEN_FOR_TEST", transport=transport)()
    ok = chat([{"role": "user", "content": "hello"}])
    assert json.loads(ok["reply"]) == ["https://chat.example/v1", "Bearer made-up", 120.0, 0.0, 8192, "hello"]
    assert (ok["status_code"], ok["input_tokens"], ok["output_tokens"]) == (200, 7, None)

    asked = spark.createDataFrame([("fail",), ("odd",)], "p string")
    rows = ai_query(asked, asked.p, HttpChatBackend("https://chat.example/v1", transport=transport)).collect()
    assert {r.p: (r.status_code, r.error) for r in rows} == {"fail": (429, "HTTP 429"), "odd": (None, "KeyError: 'choices'")}

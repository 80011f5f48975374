"""The URL manifest and fetching pages over HTTP on executors."""

from __future__ import annotations

import datetime as _dt
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Request headers of an ordinary desktop browser.
BROWSER_HEADERS = {
    "User-Agent": "Mozilla/5.0 (X11; Linux x86_64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/124.0 Safari/537.36",
    "Accept": "text/html,application/xhtml+xml,application/xml;q=0.9,*/*;q=0.8",
    "Accept-Language": "en-US,en;q=0.9",
}

FETCH_SCHEMA = (
    "source_key string, url string, fetched_at timestamp, status_code int, error string, "
    "elapsed_ms bigint, html string"
)

# transport(url, headers, timeout) -> (status_code, text); raises on a network failure.
Transport = Callable[[str, dict, float], tuple[int, str]]


def url_manifest(manifest: DataFrame) -> DataFrame:
    """One URL per page key: surrounding white space removed, empty dropped, the smallest
    (code-point order) kept."""
    url = F.nullif(F.regexp_replace("url", r"^\s+|\s+$", ""), F.lit(""))
    return (
        manifest.select("source_key", url.alias("url"))
        .where(F.col("url").isNotNull())
        .groupBy("source_key")
        .agg(F.min("url").alias("url"))
    )


def http_transport(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            charset = resp.headers.get_content_charset() or "utf-8"
            return resp.status, resp.read().decode(charset, "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


# A task passes fetched pages on once it holds this many characters of HTML.
HELD_CHARS = 8_000_000


def _attempts(rows: list[dict]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["source_key", "url", "fetched_at", "status_code", "error", "elapsed_ms", "html"])
    out["status_code"] = out["status_code"].astype("Int32")
    for c in ["error", "html"]:
        out[c] = out[c].astype(object).where(out[c].notna(), None)
    return out


def _fetch_partitions(transport: Transport, headers: dict, timeout: float, in_flight: int):
    def fetched(key: str, url: str) -> dict:
        start = time.monotonic()
        status, html, error = None, None, None
        try:
            status, html = transport(url, headers, timeout)
            if status >= 400:
                error = f"HTTP {status}"
        except Exception as e:  # recorded per row; other pages go on
            error = f"{type(e).__name__}: {e}"
        return {
            "source_key": key, "url": url, "fetched_at": pd.Timestamp(_dt.datetime.now(_dt.timezone.utc)),
            "status_code": status, "error": error, "elapsed_ms": int((time.monotonic() - start) * 1000), "html": html,
        }

    def results(pdf: pd.DataFrame, pool: ThreadPoolExecutor) -> Iterator[dict]:
        """Up to ``in_flight`` requests at once, but one at a time to each host."""
        waiting: dict[str, deque] = {}
        for host, key, url in zip(pdf["host"], pdf["source_key"], pdf["url"]):
            waiting.setdefault(host, deque()).append((key, url))
        free, under_way = deque(waiting), {}
        while free or under_way:
            while free and len(under_way) < in_flight:
                host = free.popleft()
                under_way[pool.submit(fetched, *waiting[host].popleft())] = host
            for done in wait(under_way, return_when=FIRST_COMPLETED).done:
                host = under_way.pop(done)
                if waiting[host]:
                    free.append(host)
                yield done.result()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(in_flight) as pool:
            for pdf in batches:
                rows, held = [], 0
                for row in results(pdf, pool):
                    rows.append(row)
                    held += len(row["html"] or "")
                    if held >= HELD_CHARS:
                        yield _attempts(rows)
                        rows, held = [], 0
                if rows:
                    yield _attempts(rows)

    return run


def fetch_pages(manifest: DataFrame, transport: Transport | None = None, headers: dict | None = None,
                timeout: float = 30.0, partitions: int | None = None, per_host: int = 8, in_flight: int = 16) -> DataFrame:
    """GET every manifest URL with browser headers; one row per attempt with status,
    error and HTML. A 4xx/5xx answer or a network failure is recorded, never raised.

    A site's pages are spread over at most ``per_host`` tasks by a salt of the URL, and each
    task sends one request at a time to a host, so no site gets more than ``per_host`` at
    once. Each task has up to ``in_flight`` requests to different hosts under way."""
    from pagesmith.session import ship_package

    ship_package(manifest.sparkSession)
    headers = dict(BROWSER_HEADERS if headers is None else headers)
    host = F.coalesce(F.lower(F.try_parse_url(F.col("url"), F.lit("HOST"))), F.lit(""))
    m = manifest.select("source_key", "url", host.alias("host"))
    spread = [F.col("host"), F.pmod(F.xxhash64("url"), F.lit(per_host))]
    m = m.repartition(partitions, *spread) if partitions else m.repartition(*spread)
    return m.mapInPandas(_fetch_partitions(transport or http_transport, headers, timeout, in_flight), FETCH_SCHEMA)

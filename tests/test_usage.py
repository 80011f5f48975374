"""Usage analytics against plain-Python versions on made-up logs with one hot caller."""

import datetime as dt
import random

from pagesmith.operators import usage


def _log(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    rows = []
    rid = 0
    for caller, n in [("hot", 3000), ("a", 50), ("b", 5)]:
        t = t0
        for _ in range(n):
            t += dt.timedelta(seconds=rng.choice([1, 30, 600, 1799, 1800, 1801, 7200]))
            rid += 1
            rows.append((rid, t, t, caller, "ep", "query", None, 200, rng.choice([None, 10]), 5, 100, 1, None))
    rows += rows[:20]  # redelivered copies
    schema = ("request_id long, ts timestamp, logged_at timestamp, caller string, endpoint string, operation string, "
              "source_key string, status_code int, input_tokens long, output_tokens long, latency_ms long, attempt int, "
              "parent_request_id long")
    return spark.createDataFrame(rows, schema), rows


def test_sessions_split_at_gaps(spark):
    df, rows = _log(spark)
    calls = df.distinct()
    uniq = {r[0]: r for r in rows}.values()
    expected = set()
    for caller in {r[3] for r in uniq}:
        mine = sorted((r for r in uniq if r[3] == caller), key=lambda r: r[1])
        start = prev = mine[0][1]
        n, tok = 0, 0
        for r in mine:
            if (r[1] - prev).total_seconds() > 1800:
                expected.add((caller, start, prev, n, tok))
                start, n, tok = r[1], 0, 0
            n += 1
            tok += (r[8] or 0) + (r[9] or 0)
            prev = r[1]
        expected.add((caller, start, prev, n, tok))
    got = {
        (r.caller, r.s, r.e, r.calls, r.tokens)
        for r in usage.caller_sessions(calls)
        .selectExpr("caller", "unix_micros(session_start) AS s", "unix_micros(session_end) AS e", "calls", "tokens")
        .collect()
    }

    def micros(x):
        return int(x.timestamp() * 1_000_000)

    assert got == {(c, micros(s), micros(e), n, t) for c, s, e, n, t in expected}


def test_fallback_chains(spark):
    schema = ("request_id long, ts timestamp, logged_at timestamp, caller string, endpoint string, operation string, "
              "source_key string, status_code int, input_tokens long, output_tokens long, latency_ms long, attempt int, "
              "parent_request_id long")
    t = dt.datetime(2026, 9, 1)
    rows = [
        (1, t, t, "c", "e1", "q", None, 503, 1, None, 5, 1, None),
        (2, t, t, "c", "e2", "q", None, 500, 1, None, 5, 2, 1),
        (3, t, t, "c", "e3", "q", None, 200, 1, 1, 5, 3, 2),
        (4, t, t, "d", "e1", "q", None, 200, 1, 1, 5, 1, None),
        (5, t, t, "d", "e2", "q", None, 200, 1, 1, 5, 2, 99),  # parent missing: starts no chain
    ]
    got = {r.request_id: (r.endpoints, r.n_attempts, r.final_status, r.served)
           for r in usage.fallback_chains(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (["e1", "e2", "e3"], 3, 200, True), 4: (["e1"], 1, 200, True)}

"""How far pages have come, over rows made up for the test."""

from pagesmith.operators import call_reports


def test_page_progress_takes_the_furthest_stage(spark):
    manifest = spark.createDataFrame([(k,) for k in "abcdefga"], "source_key string")
    fetches = spark.sql("""
      SELECT * FROM VALUES ('a', 1L, TIMESTAMP'2026-09-01', 200, '<p>'), ('d', 2L, TIMESTAMP'2026-09-01', 200, '<p>'),
        ('d', 3L, TIMESTAMP'2026-09-02', NULL, NULL), ('e', 4L, TIMESTAMP'2026-09-01', 200, ''), ('e', 5L, TIMESTAMP'2026-09-01', 404, NULL)
      AS t(source_key, fetch_id, fetched_at, status_code, html)""")
    staged = spark.sql("SELECT named_struct('source_key', k) AS _pipeline FROM VALUES ('a'), ('a'), ('b') AS t(k)")
    replies = spark.createDataFrame([("c", False), ("g", False), ("g", True)], "source_key string, accepted boolean")
    calls = spark.createDataFrame(
        [("a", "classify", 200), ("b", "extract", 200), ("b", "classify", 503), ("d", "classify", 200)],
        "source_key string, operation string, status_code int",
    )
    rows = call_reports.page_progress(manifest, fetches, staged, replies, calls).collect()
    assert sorted(map(tuple, rows)) == [
        ("a", "enriched", 1, 200), ("b", "extracted", 0, None), ("c", "rejected", 0, None), ("d", "fetched", 2, None),
        ("e", "fetch_failed", 2, 404), ("f", "not_fetched", 0, None), ("g", "extracted", 0, None),
    ]


def test_logged_answers_must_be_valid(spark):
    answers = [("classify", " Budget "), ("classify", "other"), ("entities", '{"a": []}'), ("entities", '{"a": []} and more'), ("entities", "[]")]
    calls = spark.createDataFrame([(i, "p", op, 200) for i, (op, _) in enumerate(answers)], "request_id long, source_key string, operation string, status_code int")
    calls = calls.selectExpr("*", "timestamp_seconds(request_id) AS ts")
    payloads = spark.createDataFrame([(i, a) for i, (_, a) in enumerate(answers)], "request_id long, a string").selectExpr(
        "request_id", "to_json(named_struct('choices', array(named_struct('message', named_struct('content', a))))) AS response_body"
    )
    lexicon = spark.createDataFrame([("topic", "budget"), ("topic", "Budget")], "kind string, label string")
    assert [tuple(r) for r in call_reports.logged_enrichment(calls, payloads, lexicon).collect()] == [("p", "Budget", None, '{"a": []}')]

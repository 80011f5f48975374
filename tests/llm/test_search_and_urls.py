import numpy as np
from pyspark.sql import functions as F

from pagesmith.llm import url_rules, vector_search

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]


def test_top_matches_equal_all_products(spark):
    rnd = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rnd.normal(size=(700, 8)))]
    rows += [(900 + i, rows[3][1]) for i in range(30)] + [(2000, None), (2010, [float("nan")] * 8), (2020, [None] * 8), (2030, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, x array<double>").select("vec_id", vector_search.whole_components("x").alias("vector"))
    whole = {i: np.floor(np.array(v) * 1024).astype(np.int64) for i, v in rows if i < 2000}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    for sizes in ({}, {"shard_rows": 100, "block_queries": 20}):
        found = vector_search.top_matches(vectors, F.col("vec_id") % 10 == 0, k=5, **sizes)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.top_matches(vectors.limit(0), F.lit(True)).collect() == []


def test_repeated_rows_take_one_place(spark):
    rows = [(0, [1])] * 3 + [(1, [90])] * 12 + [(1, [95]), (2, [80])] + [(i, [i]) for i in range(3, 60)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    for sizes in ({}, {"shard_rows": 10}):
        found = vector_search.top_matches(vectors, F.col("vec_id") == 0, k=5, **sizes)
        assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 95), (0, 2, 2, 80), (0, 3, 59, 59), (0, 4, 58, 58), (0, 5, 57, 57)]


def test_listed_rules(spark):
    urls = ["http://a.example.com/en/1?x", "https://WWW.Example.COM/en/", "http://example.com/de", "http://notexample.com/en/", "x", None, "ftp://h.org?q=/en/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rows = {r.page_id: tuple(r)[2:] for r in url_rules.judged(pages, RULES).select("page_id", "url", "host", "path", "rule", "verdict").collect()}
    assert rows[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert rows[1] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert rows[2][2:] == ("com/", "allow") and rows[3][2:] == ("com/", "allow")
    assert rows[4][:3] == rows[5][:3] == ("", "", None) and rows[6][:3] == ("h.org", "", None)
    assert url_rules.judged(pages.limit(0), RULES).collect() == []


def test_mined_rules_need_several_domains(spark):
    """All URLs are made up. Three domains block their casino pages, and one of them its English ones."""
    listed = [(f"{d}.org/casino/", "block") for d in "abc"] + [("a.org/en/", "block"), ("org/", "allow")]
    urls = [f"http://{s}.{d}.org/{path}/{i}" for d in "abcde" for s in ("www", "m") for path in ("casino", "en", "news") if d < "d" or path == "news" for i in range(20)]
    urls += ["http://new.net/casino/1", "http://new.net/en/1", "http://new.net/news/1", "http://new.net/other/1", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = {r.url: r for r in url_rules.judged(pages, listed).collect()}
    open_urls = {u: r.verdict for u, r in rows.items() if r.rule is None}
    assert open_urls == {None: "allow", **{f"http://new.net/{path}/1": "block" if path == "casino" else "allow" for path in ("casino", "en", "news", "other")}}
    assert len(rows) == len(urls)

"""Reports over a few made-up pages, with results worked out by hand."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from pagesmith.operators import enrich
from pagesmith.operators.normalize import web_content_raw
from pagesmith.plans import pages
from pagesmith.schema import STAGED_SCHEMA

PAGES = [
    ("a", "On apples", ["Apples and pears. An apple a day.", None, "Pears again"]),
    ("b", "Rust", ["Rust is a language; rusty is not. RUST!"]),
    ("c", "Pears", ["Pears, apples"]),
    ("d", None, None),
]
LEXICON = [
    ("topic", "fruit", "apples"), ("topic", "fruit", " Pears "), ("topic", "code", "rust"), ("topic", "art", "painting"),
    ("competitor", "x", "Apple"), ("competitor", "y", "apple"), ("competitor", "y", "Rust is"), ("entity", "product", "Apple"),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = []
    for key, title, texts in PAGES:
        sections = texts and [{"heading": "h", "body_text": t, "key_points": []} for t in texts]
        rows.append({
            "page_metadata": {"title": title, "source_url": f"https://site.example/{key}", "content_type": "article"},
            "authors": [{"name": "Ann"}, {"name": None}] if key == "a" else None,
            "content_body": {"headline": title, "sections": sections, "quotes": [{"text": "so it is"}] if key == "b" else []},
            "_pipeline": {"source_key": key},
        })
    lines = spark.createDataFrame([(json.dumps(r),) for r in rows], "line string")
    return lines.select(F.from_json("line", STAGED_SCHEMA).alias("r")).select("r.*")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "kind string, label string, term string")


def test_wide_table(records):
    rows = {r.source_key: r for r in web_content_raw(records).collect()}
    assert rows["a"][:8] == ("a", "https://site.example/a", "On apples", "article", ["Ann", None], "On apples", "Apples and pears. An apple a day.\nPears again", [])
    assert rows["b"].quotes == ["so it is"] and rows["b"].authors == []
    assert rows["d"].full_text is None and rows["d"].title is None
    whole = json.loads(rows["a"].raw_json)
    assert whole["_pipeline"]["source_key"] == "a" and len(whole["content_body"]["sections"]) == 3 and whole["compliance"] is None


def test_topic_report(records, lexicon):
    rows = {tuple(r) for r in enrich.topic_report(records, lexicon).collect()}
    url = "https://site.example/"
    assert rows == {("a", f"{url}a", "On apples", "fruit", 2), ("b", f"{url}b", "Rust", "code", 1), ("c", f"{url}c", "Pears", "fruit", 2), ("d", f"{url}d", None, None, 1)}


def test_competitor_mentions(records, lexicon):
    rows = {tuple(r) for r in enrich.competitor_mentions(records, lexicon).collect()}
    assert rows == {("a", "https://site.example/a", "Apple", 1), ("b", "https://site.example/b", "Rust is", 1)}


def test_topic_label_agreement(spark, records, lexicon):
    at = lambda day: datetime.datetime(2026, 9, day)
    labels = [("a", "art", at(1)), ("a", " Fruit", at(2)), ("b", "code", at(1)), ("c", "code", at(1)), ("d", "fruit", at(1)), ("unknown", "fruit", at(1))]
    given = spark.createDataFrame([(k, t, "ann", d) for k, t, d in labels], "source_key string, topic string, annotator string, labeled_at timestamp")
    rows = {tuple(r) for r in enrich.topic_label_agreement(enrich.ai_classify_topics(records, lexicon), given).collect()}
    assert rows == {("fruit", 2, 1, 0.5), ("code", 2, 1, 0.5)}


def test_section_topics_from_html(spark, tmp_path):
    page = "<html><head><title>{0}</title></head><body><article itemtype='Article'><h1>{0}</h1><h2>First</h2><p>x</p><li>one</li><h2>Second</h2><p>y</p></article></body></html>"
    at = lambda day: datetime.datetime(2026, 9, day)
    rows = [(1, "k", "u", "r", at(1), 200, page.format("Old")), (2, "k", "u", "r", at(2), 200, page.format("New")), (3, "k", "u", "r", at(3), 500, "<p>down</p>")]
    fetches = spark.createDataFrame(rows, "fetch_id bigint, source_key string, url string, run_id string, fetched_at timestamp, status_code int, html string")
    fetches.write.parquet(str(tmp_path / "fetches.parquet"))
    found = pages.html_section_topics(spark, str(tmp_path)).collect()
    assert [(r.page_title, r.section_topic, r.key_points) for r in found] == [("New", "First", ["one"]), ("New", "Second", [])]

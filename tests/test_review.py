"""Markup rules scored against reviewed records (page and reviews made up for the test)."""

from pagesmith.operators.review import field_accuracy
from pagesmith.schema import RECORD_SCHEMA

HTML = """<html lang="en"><head><title>Plan  well</title></head><body><article><h1>Plan</h1><p>Intro.</p>
<h2>Why</h2><p>Because.</p><ul><li>One</li><li>Two</li></ul><blockquote><p>Quoted</p></blockquote></article></body></html>"""


def test_accuracy_per_field_and_type(spark):
    sections = [{"heading": None, "body_text": "Intro."}, {"heading": "Why", "body_text": " Because. ", "key_points": ["One", "Two"]}]
    good = {
        "page_metadata": {"title": "Plan well", "language": "en", "content_type": "article", "meta_description": "", "tags": None},
        "content_body": {"headline": "Plan", "sections": sections, "quotes": [{"text": "Quoted"}]},
        "compliance": {"cookie_consent_required": False},
    }
    slip = good | {"page_metadata": good["page_metadata"] | {"title": "plan well"}}
    schema = "fetch_id long, source_key string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA)
    rows = [tuple([i, "k", *[r.get(f) for f in RECORD_SCHEMA.fieldNames()]]) for i, r in enumerate((good, slip, good))]
    fetches = spark.createDataFrame([(0, "https://a.example/", HTML), (1, "https://a.example/", HTML), (2, "https://a.example/", "")], "fetch_id long, url string, html string")
    got = {r.field: (r.content_type, r.reviewed, r.correct, r.accuracy) for r in field_accuracy(spark.createDataFrame(rows, schema), fetches).collect()}
    assert len(got) == 22
    assert got.pop("title") == ("article", 2, 1, 0.5)
    assert set(got.values()) == {("article", 2, 2, 1.0)}

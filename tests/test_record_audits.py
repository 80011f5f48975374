"""Records judged by schema and by reviews, and tables refreshed from replies (rows made up for the test)."""

import json

from pagesmith.operators.review import invented_text, record_accuracy, schema_breaks
from pagesmith.schema import RECORD_SCHEMA, STAGED_SCHEMA
from pagesmith.sources.staging import current_records
from tests.compare import rows


def staged(spark, items):
    return spark.read.schema(STAGED_SCHEMA).json(spark.sparkContext.parallelize([json.dumps(x) for x in items]))


def lineage(key, endpoint="m1", run="r1"):
    return {"source_key": key, "run_id": run, "model_endpoint": endpoint, "extraction_timestamp": "2024-01-01T00:00:00Z"}


FULL = {
    "page_metadata": {"language": "en", "publish_date": "2024-02-29", "content_type": "report", "categories": [], "tags": []},
    "authors": [], "content_body": {"sections": [{"heading": "h", "key_points": []}, None], "quotes": []}, "ebook_structure": None,
    "calls_to_action": [], "related_content": [], "embedded_media": [{"media_type": None}], "compliance": None,
}


def test_schema_breaks(spark):
    odd = FULL | {
        "page_metadata": {"language": "en\n", "publish_date": "2023-02-29", "content_type": "", "categories": None, "tags": []},
        "content_body": {"sections": [{"key_points": None}, {"key_points": None}], "quotes": []},
        "embedded_media": [{"media_type": "Video"}, {"media_type": "video"}, None],
        "compliance": {"third_party_services": None},
    }
    found = schema_breaks(staged(spark, [FULL | {"_pipeline": lineage("good")}, odd | {"_pipeline": lineage("odd")}])).collect()
    assert {tuple(r) for r in found} == {
        ("odd", f"{field}", value, "m1")
        for field, value in [
            ("page_metadata.language", "en\n"), ("page_metadata.publish_date", "2023-02-29"), ("page_metadata.content_type", ""),
            ("page_metadata.categories", None), ("content_body.sections.key_points", None), ("embedded_media.media_type", "Video"),
            ("compliance.third_party_services", None),
        ]
    }
    assert len(found) == 7


def test_accuracy_of_endpoints(spark):
    given = FULL | {"page_metadata": {"title": "Plan"}, "compliance": {"privacy_policy_url": "/privacy", "third_party_services": ["a", "b"]}}
    same = given | {"compliance": {"privacy_policy_url": "https://x.example/privacy", "third_party_services": ["b", "a", "a"]}}
    slip = same | {"page_metadata": {"title": "Plan | Site"}}
    made = staged(spark, [
        same | {"_pipeline": lineage("k")}, same | {"_pipeline": lineage("k")}, slip | {"_pipeline": lineage("k", "m2")},
        slip | {"_pipeline": lineage("k", "m1", "other run")},
    ])
    reviews = staged(spark, [given]).selectExpr("1L AS fetch_id", "'k' AS source_key", *RECORD_SCHEMA.fieldNames())
    fetches = spark.createDataFrame([(1, "r1", "https://x.example/a/b")] * 2, "fetch_id long, run_id string, url string")
    got = {(r.endpoint, r.field): (r.compared, r.correct, r.accuracy) for r in record_accuracy(reviews, fetches, made).collect()}
    assert len(got) == 44 and got.pop(("m2", "title")) == (1, 0, 0.0)
    assert set(got.values()) == {(1, 1, 1.0)}


def test_invented_text(spark):
    page = "<HTML><title>Plan &amp; go</title><script>Secret</script><h1>Big\u00a0<b>news</b></h1><p>One</p><!-- Hidden </html>"
    record = FULL | {
        "page_metadata": {"title": "Plan & go", "meta_description": "made up"},
        "content_body": {"headline": "Big news", "sections": [{"heading": "one", "key_points": ["One", "Secret", None]}, {"heading": "Hidden"}]},
        "calls_to_action": [{"cta_text": "", "cta_url": "https://nowhere.example/"}],
    }
    fetches = spark.createDataFrame(
        [(1, "k", "2023-12-30", 200, "old"), (2, "k", "2023-12-31", 200, page), (3, "k", "2023-12-31", 500, page), (4, "k", "2024-01-02", 200, "new")],
        "fetch_id long, source_key string, at string, status_code int, html string",
    ).selectExpr("*", "CAST(at AS timestamp) AS fetched_at")
    found = invented_text(current_records(staged(spark, [record | {"_pipeline": lineage("k")}, record | {"_pipeline": lineage("never fetched")}])), fetches)
    assert {tuple(r) for r in found.collect()} == {
        ("k", "content_body.sections.heading", "one", 2, False), ("k", "content_body.sections.heading", "Hidden", 2, False),
        ("k", "content_body.sections.key_points", "Secret", 2, False),
    }

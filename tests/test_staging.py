"""Staging files: JSON Lines per run, pretty-printed one-file-per-page documents, and
re-staging a run (record contents are made up for the tests)."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from pagesmith.schema import STAGED_SCHEMA
from pagesmith.sources.staging import current_records, load_staged, stage_json


def _record(key, ts, title, run):
    return {
        "page_metadata": {"source_url": f"https://x.example/{key}", "title": title, "categories": [], "tags": []},
        "authors": [], "content_body": {"headline": title, "sections": [], "quotes": []},
        "_pipeline": {"source_key": key, "extraction_timestamp": ts, "model_endpoint": "e", "run_id": run},
    }


def test_pretty_files_and_reruns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pretty = os.path.join(folder, "pretty")
    os.makedirs(pretty)
    for key, ts, title in [("a", "2026-09-01T00:00:00", "A1"), ("b", "2026-09-01T00:00:00Z", "B1")]:
        with open(os.path.join(pretty, f"{key}.json"), "w") as f:
            json.dump(_record(key, ts, title, "r1"), f, indent=2)
    docs = load_staged(spark, pretty, multiline=True)
    assert sorted(r.page_metadata.title for r in docs.collect()) == ["A1", "B1"]

    lines = os.path.join(folder, "lines")
    newer = spark.createDataFrame([(json.dumps(_record("a", "2026-09-02T00:00:00", "A2", "r2")),)], "j string")
    newer = newer.select(F.from_json("j", STAGED_SCHEMA).alias("r")).select("r.*")
    stage_json(docs, lines, "r1")
    stage_json(newer, lines, "r2")
    stage_json(newer, lines, "r2")  # staging a run again replaces it
    staged = load_staged(spark, lines)
    assert staged.count() == 3
    cur = {r._pipeline.source_key: r.page_metadata.title for r in current_records(staged).collect()}
    assert cur == {"a": "A2", "b": "B1"}

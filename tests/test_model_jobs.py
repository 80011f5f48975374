"""Jobs that ask a model, with made-up answers."""

import json
from pagesmith.plans import model_jobs
from pagesmith.session import read_table


def test_a_topic_must_be_one_of_the_labels(spark, small_dir):
    def backend():
        return lambda messages: {"reply": "no such label", "status_code": 200}

    rows = model_jobs.web_content_enriched(spark, small_dir, backend).select("topic", "summary").distinct().collect()
    assert [tuple(r) for r in rows] == [(None, "no such label")]

"""Fence removal and reply validation on hand-written replies (made up for the tests)."""

import json

import pyarrow as pa
from pagesmith.operators.inference import parse_replies

F3 = "```"
OBJ = json.dumps({"page_metadata": {"title": "T"}, "content_body": {"sections": []}})

CASES = [
    # reply, body after fence rule, accepted reason
    (OBJ, OBJ, None),
    ("{}", "{}", None),
    (F3 + "json\n" + OBJ + "\n" + F3, OBJ + "\n", None),
    (F3 + "json\n" + OBJ + "\n" + F3 + "\nSome prose.", OBJ + "\n", None),
    (F3 + "json\n" + OBJ, OBJ, None),
    (F3 + "json\n" + '{"a": "x' + F3 + 'y"}\n' + F3, '{"a": "x' + F3 + 'y"}\n', None),
    (F3 + "json " + OBJ + F3, F3 + "json " + OBJ, "not_json"),
    (" " + F3 + "json\n" + OBJ + "\n" + F3, " " + F3 + "json\n" + OBJ + "\n" + F3, "not_json"),
    (OBJ[:-5], OBJ[:-5], "not_json"),
    ("{'a': 1}", "{'a': 1}", "not_json"),
    ("", "", "empty"),
    ("   ", "   ", "empty"),
    (None, None, "empty"),
    ("[1, 2]", "[1, 2]", "not_object"),
    ("null", "null", "not_object"),
    (OBJ + "\nNote: done.", OBJ + "\nNote: done.", None),
    ("Here is the JSON: " + OBJ, "Here is the JSON: " + OBJ, "not_json"),
]


def test_parse_replies_gives_records(spark):
    df = spark.createDataFrame([(1, OBJ), (2, F3 + "json\n" + OBJ + "\n" + F3), (3, "nope")], "request_id long, reply string")
    rows = {r.request_id: r for r in parse_replies(df).collect()}
    assert rows[1].accepted and rows[1].record.page_metadata.title == "T"
    assert rows[2].accepted and rows[2].record.page_metadata.title == "T"
    assert not rows[3].accepted and rows[3].reject_reason == "not_json" and rows[3].record is None


def _python_steps(df):
    return df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")


def test_accepted_records_are_checked_once(spark):
    replies = spark.range(3).selectExpr("id AS request_id", "'{}' AS reply")
    assert _python_steps(parse_replies(replies).where("accepted").select("request_id", "record")) == 1


def test_rejected_replies_are_checked_once(spark):
    replies = spark.range(3).selectExpr("id AS request_id", "'{}' AS reply")
    assert _python_steps(parse_replies(replies).where("NOT accepted").select("request_id", "reject_reason")) == 1

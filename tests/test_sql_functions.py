"""The enrichment functions from SQL (the texts and the model are made up)."""

from pagesmith.functions.sql import register_ai_query, register_offline


def test_offline_functions(spark):
    register_offline(spark)
    r = spark.sql("""
      SELECT ai_classify('Our Agents plan the budget; agents act.', array('budget', 'agents', 'cloud')) AS a,
             ai_classify('nothing here', array('budget')) AS b,
             ai_classify('budget agents', array('agents', 'budget')) AS c,
             ai_summarize('One two three. Four five!  Six seven eight nine.', 5) AS d,
             ai_summarize('One two three four five six seven.', 3) AS e,
             ai_summarize(NULL, 3) AS f
    """).first()
    assert (r.a, r.b, r.c) == ("agents", None, "agents")
    assert r.d == "One two three. Four five!"
    assert r.e == "One two three"
    assert r.f is None


def test_ai_query_from_sql(spark):
    def upper():
        return lambda messages: {"reply": messages[-1]["content"].upper(), "status_code": 200}

    register_ai_query(spark, {"ep-upper": upper})
    rows = spark.sql("SELECT ai_query('ep-upper', p) AS a, ai_query('missing', p) AS b FROM VALUES ('hi'), ('yo') AS t(p)").collect()
    assert sorted(r.a for r in rows) == ["HI", "YO"] and all(r.b is None for r in rows)


def test_sql_enrichment_agrees_with_the_dataframe_functions(spark, odd_dir):
    from pagesmith.operators import enrich
    from pagesmith.plans import enrichment
    from pagesmith.plans.records import records
    from pagesmith.session import read_table

    # titles and headlines are removed, as the SQL statement reads section text only
    pages = records(spark, odd_dir).selectExpr(
        "_pipeline", "named_struct('title', CAST(NULL AS STRING)) AS page_metadata",
        "named_struct('headline', CAST(NULL AS STRING), 'sections', content_body.sections) AS content_body",
    )
    lexicon = read_table(spark, odd_dir, "lexicon")
    got = enrichment.enrich_in_sql(spark, odd_dir).collect()
    assert len({r.topic for r in got}) > 2

    def pairs(rows):
        return sorted((r[0], r[1] or "") for r in rows)

    assert pairs((r.source_key, r.topic) for r in got) == pairs(enrich.ai_classify_topics(pages, lexicon).select("source_key", "topic").collect())
    assert pairs((r.source_key, r.summary) for r in got) == pairs(enrich.ai_summarize(pages).select("source_key", "summary").collect())
    nothing = '{"person":[],"organization":[],"product":[]}'
    found = enrich.ai_extract_entities(pages, lexicon, ["person", "organization", "product"]).collect()
    assert any(r.entities is None for r in got)
    assert pairs((r.source_key, r.entities or nothing) for r in got) == pairs(found)

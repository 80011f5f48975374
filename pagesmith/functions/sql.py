"""The enrichment functions under their SQL names, for use in ``spark.sql``.

``ai_classify``, ``ai_summarize`` and ``ai_extract`` are SQL functions (bodies in Spark SQL, so they
run in the JVM); ``ai_query`` calls a model backend through an Arrow-batched pandas UDF
marked non-deterministic, so a plan never calls it twice for one row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.operators.enrich import caseless_term_table
from pagesmith.operators.lexicon import bounded, term_table

# The label whose terms occur most often in the text as whole words; ties go to the earlier
# label; no occurrence gives null. A label without terms in the lexicon is its own term.
AI_CLASSIFY_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION ai_classify(text STRING, labels ARRAY<STRING>)
RETURNS STRING
RETURN (
  SELECT CASE WHEN best.neg < 0 THEN best.label END
  FROM (
    SELECT array_min(transform(labels, (l, i) -> named_struct(
      'neg', -aggregate(
        CASE WHEN exists(known, k -> k.label = l) THEN filter(known, k -> k.label = l AND contains(body, k.term))
             ELSE array(named_struct('label', l, 'term', lower(l), 'pattern', concat('(?<![\\p{L}\\p{N}])\\Q', lower(l), '\\E(?![\\p{L}\\p{N}])'))) END,
        0, (n, k) -> n + regexp_count(body, k.pattern)),
      'pos', i, 'label', l))) AS best
    FROM (SELECT lower(text) AS body, (SELECT collect_list(struct(label, term, pattern)) FROM ai_topic_terms) AS known))
)
"""

# Lexicon terms of the given entity types found in the text, as JSON text keyed by type.
AI_EXTRACT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION ai_extract(text STRING, types ARRAY<STRING>)
RETURNS STRING
RETURN (
  SELECT CASE WHEN body IS NOT NULL THEN to_json(map_from_entries(transform(types, t -> struct(t, array_sort(transform(
      filter(known, k -> k.label = t AND contains(lower(body), lower(k.term)) AND regexp_count(body, k.pattern) > 0),
      k -> k.term)))))) END
  FROM (SELECT text AS body, (SELECT collect_list(struct(label, term, pattern)) FROM ai_entity_terms) AS known)
)
"""

# Leading sentences within the word budget, or the first words of a long first sentence.
AI_SUMMARIZE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION ai_summarize(text STRING, n_words INT)
RETURNS STRING
RETURN (
  SELECT CASE
    WHEN t IS NULL THEN NULL
    WHEN k > 0 THEN array_join(slice(s, 1, k), ' ')
    ELSE array_join(slice(split(s[0], ' '), 1, n_words), ' ')
  END
  FROM (
    SELECT t, s, size(filter(transform(z, (x, i) -> aggregate(slice(z, 1, i + 1), 0, (a, b) -> a + b)), c -> c <= n_words)) AS k
    FROM (
      SELECT t, s, transform(s, x -> size(split(x, ' '))) AS z
      FROM (SELECT t, split(t, '(?<=[.!?。]) ') AS s
            FROM (SELECT nullif(trim(regexp_replace(text, '(?U)\\\\s+', ' ')), '') AS t)))))
"""


def register_offline(spark: SparkSession, lexicon: DataFrame | None = None) -> None:
    """Register ``ai_classify(text, labels)``, ``ai_summarize(text, n_words)`` and
    ``ai_extract(text, types)``. The terms of labels and entity types come from ``lexicon``
    (kind, label, term); without one, labels stand for themselves and no entity is known."""
    if lexicon is None:
        lexicon = spark.createDataFrame([], "kind string, label string, term string")
    topics = term_table(lexicon, "topic", lower=True).withColumn("pattern", bounded(False))
    entities = caseless_term_table(lexicon, "entity").withColumn("pattern", bounded(True))
    topics.createOrReplaceTempView("ai_topic_terms")
    entities.createOrReplaceTempView("ai_entity_terms")
    for statement in (AI_CLASSIFY_SQL, AI_SUMMARIZE_SQL, AI_EXTRACT_SQL):
        spark.sql(statement)


def register_ai_query(spark: SparkSession, backends: dict, in_flight: int = 8) -> None:
    """Register ``ai_query(endpoint, prompt)``: one chat call per row through the backend
    named by ``endpoint`` (made once per batch of rows), ``in_flight`` at once in each task.
    A failed call, an unknown endpoint and a null prompt answer null."""
    from pagesmith.session import ship_package

    ship_package(spark)

    def run(endpoints: pd.Series, prompts: pd.Series) -> pd.Series:
        chats = {name: backends[name]() for name in set(endpoints) if name in backends}

        def answer(endpoint: str, prompt: str) -> str | None:
            if endpoint not in chats or prompt is None:
                return None
            try:
                res = chats[endpoint]([{"role": "user", "content": prompt}])
            except Exception:  # the query goes on
                return None
            return res.get("reply") if res.get("status_code") == 200 else None

        with ThreadPoolExecutor(in_flight) as pool:
            return pd.Series(list(pool.map(answer, endpoints, prompts)), dtype=object)

    udf = F.pandas_udf(run, "string").asNondeterministic()
    spark.udf.register("ai_query", udf)

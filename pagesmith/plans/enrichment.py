"""Offline enrichment jobs over current records and the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesmith.functions.sql import register_ai_query, register_offline
from pagesmith.operators import enrich, normalize
from pagesmith.operators.inference import Backend
from pagesmith.plans.records import records
from pagesmith.session import job_path, read_table


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def _index(spark: SparkSession, data_dir: str) -> str:
    """Where the index of the pages' words is kept; a run adds the pages that are new."""
    return job_path(spark, data_dir, "page_words")


def ai_classify_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.ai_classify_topics(records(spark, data_dir), _lexicon(spark, data_dir), _index(spark, data_dir))


def ai_summarize(spark: SparkSession, data_dir: str, n_words: int = 100) -> DataFrame:
    return enrich.ai_summarize(records(spark, data_dir), n_words)


def ai_extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.ai_extract_entities(records(spark, data_dir), _lexicon(spark, data_dir), index=_index(spark, data_dir))


ENRICH_PAGES_SQL = """
SELECT source_key, source_url,
       ai_classify(full_text, (SELECT array_sort(collect_set(label)) FROM page_lexicon WHERE kind = 'topic')) AS topic,
       ai_summarize(full_text, 100) AS summary,
       ai_extract(full_text, array('person', 'organization', 'product')) AS entities
FROM wide_pages
"""


def enrich_in_sql(spark: SparkSession, data_dir: str, backends: dict[str, Backend] | None = None) -> DataFrame:
    """Topic, summary and entities of every page from one SQL statement over the wide table.
    ``ai_query`` is registered beside the functions it calls, for the given backends."""
    register_offline(spark, _lexicon(spark, data_dir))
    register_ai_query(spark, backends or {})
    _lexicon(spark, data_dir).createOrReplaceTempView("page_lexicon")
    normalize.web_content_raw(records(spark, data_dir)).createOrReplaceTempView("wide_pages")
    return spark.sql(ENRICH_PAGES_SQL)


def entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.entity_report(ai_extract_entities(spark, data_dir))


def competitor_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.competitor_mentions(records(spark, data_dir), _lexicon(spark, data_dir), _index(spark, data_dir))


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.topic_report(records(spark, data_dir), _lexicon(spark, data_dir), _index(spark, data_dir))


def topic_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.topic_label_agreement(ai_classify_topics(spark, data_dir), read_table(spark, data_dir, "topic_labels"))


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn page topics from human labels (newest label per key) and keyword-hit
    features of the page text; predict a topic for every staged page. The fitted model
    and its held-out accuracy are saved below the shared work folder."""
    from pyspark.sql import functions as F

    from pagesmith.operators import learn
    from pagesmith.operators.lexicon import topic_keywords
    from pagesmith.session import checkpointed

    lex = _lexicon(spark, data_dir)
    topics = sorted(topic_keywords(lex))
    feats = learn.topic_features(records(spark, data_dir), lex, topics)
    feats = feats.groupBy("source_key").agg(*[F.max(c).alias(c) for c in feats.columns if c != "source_key"])
    feats = checkpointed(learn.topic_shares(feats, len(topics)))
    labels = enrich.human_topics(read_table(spark, data_dir, "topic_labels")).where(
        F.col("topic").isin(topics)
    ).select("source_key", F.col("topic").alias("label_text"))
    unlabelled = feats.join(labels, "source_key", "left_anti")
    pseudo = learn.keyword_pseudo_labels(unlabelled, topics)
    trained, preds = learn.train_and_predict(feats, labels, learn.topic_pipeline(len(topics)), pseudo)
    learn.save(trained, job_path(spark, data_dir, "models", "topic_classifier"))
    return preds.select("source_key", F.col("predicted").alias("topic"))

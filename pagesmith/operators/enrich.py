"""Offline enrichment: classify, summarize and extract entities with column expressions.

These are the checkable forms of the model-backed functions in ``inference``: the
same questions answered by keyword hits, leading sentences and term lists, so results
are deterministic and can be compared with SQL. All run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesmith.functions.text import collapse_ws
from pagesmith.operators.lexicon import indexed_words, label_hits, term_table, text_key, text_words, with_term_hits
from pagesmith.session import checkpointed, stored

DEFAULT_ENTITY_TYPES = ["person", "organization", "product", "technology"]


def bodies(sep: str) -> Column:
    """Section body texts in order, joined by ``sep``; null bodies are skipped."""
    return F.array_join(F.transform("content_body.sections", lambda s: s["body_text"]), sep)


def page_text() -> Column:
    """Title, headline and section bodies joined by newlines."""
    return F.concat_ws("\n", F.col("page_metadata.title"), F.col("content_body.headline"), bodies("\n"))


def _with_hits(records: DataFrame, text: Column, terms: DataFrame, ignore_case: bool, index: str | None, *cols: Column) -> DataFrame:
    """``(source_key, *cols, text, hits)`` per record, with the terms found in ``text``. All
    term queries share one index of the pages' words, kept at ``index`` if given."""
    page = records.select(F.col("_pipeline.source_key").alias("source_key"), text.alias("text"), page_text().alias("page"), *cols)
    rows = stored(page.withColumn("key", text_key(F.col("page"))))
    pages = rows.select("key", F.col("page").alias("text"))
    return with_term_hits(rows.drop("page"), terms, ignore_case, indexed_words(pages, index) if index else text_words(pages)).drop("key")


def _topics(records: DataFrame, lexicon: DataFrame, text: Column, index: str | None, *extra: Column) -> DataFrame:
    """``(source_key, *extra, topic, hits)`` per record: the label whose keywords occur most
    often in ``text`` (word-bounded); ties go to the label first in ascending order."""
    rows = _with_hits(records, text, term_table(lexicon, "topic", lower=True), False, index, *extra)
    labels = F.array_distinct(F.transform("hits", lambda h: h["label"]))
    best = F.array_min(F.transform(labels, lambda label: F.struct((-label_hits(label)).alias("neg"), label.alias("label"))))
    names = [c for c in rows.columns if c not in ("source_key", "text", "hits")]
    return rows.select("source_key", *names, best["label"].alias("topic"), F.coalesce(-best["neg"], F.lit(0)).cast("int").alias("hits"))


def ai_classify_topics(records: DataFrame, lexicon: DataFrame, index: str | None = None) -> DataFrame:
    """Topic of each record from the lexicon's topic keywords, over lower-cased section text."""
    return _topics(records, lexicon, F.lower(bodies("\n")), index)


def summarize(text: Column, n_words: int) -> Column:
    """``struct(summary, word_count)``: the longest run of leading sentences with at most
    ``n_words`` words, or the first ``n_words`` words when the first sentence is longer.

    Sentences end at ``.``, ``!``, ``?`` or the ideographic full stop before white space
    or the end; words are runs of non-white-space."""
    t = F.nullif(collapse_ws(text), F.lit(""))
    sentences = F.split(t, r"(?<=[.!?。]) ")
    sizes = F.transform(sentences, lambda s: F.size(F.split(s, " ")))
    running = F.transform(sizes, lambda _, i: F.aggregate(F.slice(sizes, 1, i + 1), F.lit(0), lambda a, b: a + b))
    k = F.size(F.filter(running, lambda c: c <= n_words))
    first_words = F.array_join(F.slice(F.split(F.element_at(sentences, 1), " "), 1, n_words), " ")
    summary = F.when(k > 0, F.array_join(F.slice(sentences, 1, F.greatest(k, F.lit(1))), " ")).otherwise(first_words)
    summary = F.when(t.isNotNull(), summary)
    return F.struct(
        summary.alias("summary"),
        F.coalesce(F.size(F.split(summary, " ")), F.lit(0)).cast("int").alias("word_count"),
    )


def ai_summarize(records: DataFrame, n_words: int = 100) -> DataFrame:
    s = summarize(bodies(" "), n_words)
    return records.select(F.col("_pipeline.source_key").alias("source_key"), s["summary"].alias("summary"), s["word_count"].alias("word_count"))


def caseless_term_table(lexicon: DataFrame, kind: str) -> DataFrame:
    """``(label, term)`` with terms equal ignoring case collapsed to the smallest spelling."""
    t = term_table(lexicon, kind, lower=False)
    return t.groupBy("label", F.lower("term").alias("_l")).agg(F.min("term").alias("term")).select("label", "term")


def ai_extract_entities(records: DataFrame, lexicon: DataFrame, types: list[str] | None = None, index: str | None = None) -> DataFrame:
    """Entities of each record as compact JSON keyed by type, from the lexicon's term lists
    (case-insensitive, word-bounded)."""
    types = list(types or DEFAULT_ENTITY_TYPES)
    terms = caseless_term_table(lexicon, "entity").where(F.col("label").isin(types))
    rows = _with_hits(records, page_text(), terms, True, index)
    named = lambda kind: F.array_sort(F.transform(F.filter("hits", lambda h: h["label"] == kind), lambda h: h["term"]))
    return rows.select("source_key", F.to_json(F.struct(*[named(t).alias(t) for t in types])).alias("entities"))


def entity_report(entities: DataFrame, types: list[str] | None = None) -> DataFrame:
    """One row per page, entity type and entity found, from ``ai_extract_entities`` rows."""
    types = list(types or DEFAULT_ENTITY_TYPES)
    parsed = entities.select("source_key", F.from_json("entities", "map<string,array<string>>").alias("m"))
    return (
        parsed.select("source_key", F.explode("m").alias("entity_type", "terms"))
        .select("source_key", "entity_type", F.explode("terms").alias("entity"))
    )


def competitor_mentions(records: DataFrame, lexicon: DataFrame, index: str | None = None) -> DataFrame:
    """Mentions of each lexicon competitor per record (case-insensitive, word-bounded)."""
    terms = caseless_term_table(lexicon.withColumn("label", F.lit("competitor")), "competitor")
    rows = _with_hits(records, page_text(), terms, True, index, F.col("page_metadata.source_url").alias("source_url"))
    return rows.select("source_key", "source_url", F.explode("hits").alias("h")).select(
        "source_key", "source_url", F.col("h.term").alias("competitor"), F.col("h.n").cast("int").alias("mentions")
    )


def topic_report(records: DataFrame, lexicon: DataFrame, index: str | None = None) -> DataFrame:
    """Topic of every record with the number of records sharing it. The topics are saved
    once; topics are few and hot, so they are counted by a partially aggregated ``groupBy``
    and not through a window."""
    url, title = F.col("page_metadata.source_url").alias("source_url"), F.col("page_metadata.title").alias("title")
    rows = checkpointed(_topics(records, lexicon, F.lower(bodies("\n")), index, url, title).drop("hits"))
    counts = rows.groupBy(F.col("topic").alias("_topic")).agg(F.count(F.lit(1)).alias("n_pages_in_topic"))
    return rows.join(counts, F.col("topic").eqNullSafe(F.col("_topic")), "inner").select(
        "source_key", "source_url", "title", "topic", "n_pages_in_topic"
    )


def human_topics(topic_labels: DataFrame) -> DataFrame:
    """Per key, the newest label, trimmed and lower-cased (ties to the smallest)."""
    norm = F.lower(F.trim("topic"))
    return topic_labels.groupBy("source_key").agg(
        F.min(F.struct((-F.unix_micros("labeled_at")).alias("t"), norm.alias("topic")))["topic"].alias("topic")
    )


def topic_label_agreement(predictions: DataFrame, topic_labels: DataFrame) -> DataFrame:
    """Per human topic: labelled keys, keys the classifier agrees on, and accuracy."""
    pred = predictions.groupBy("source_key").agg(F.min("topic").alias("predicted"))
    joined = human_topics(topic_labels).join(pred, "source_key", "inner")
    agree = F.coalesce(F.col("predicted") == F.col("topic"), F.lit(False))
    return joined.groupBy("topic").agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(agree).cast("long").alias("agree")
    ).select("topic", "labelled", "agree", (F.col("agree") / F.col("labelled")).alias("accuracy"))

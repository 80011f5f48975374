"""From nested records to flat tables.

Each function takes current records (see ``current_records``) and returns one table.
Unnesting is always outer: a record whose list is null or empty keeps one placeholder
row with null child columns, so every page stays visible in every table. Nothing is
de-duplicated. None of these operators shuffles: they are projections and generators
over the records, pipelined in one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesmith.functions.timeutil import iso_date

def _page_url():
    return F.col("page_metadata.source_url").alias("page_url")


def extracted_pages(records: DataFrame) -> DataFrame:
    """One row per record: lineage, metadata and headline; time and date typed."""
    return records.select(
        F.col("_pipeline.source_key").alias("source_key"),
        F.col("extracted_at"),
        F.col("_pipeline.model_endpoint").alias("model_endpoint"),
        F.col("page_metadata.source_url").alias("url"),
        F.col("page_metadata.title").alias("title"),
        F.col("page_metadata.content_type").alias("content_type"),
        F.col("page_metadata.language").alias("language"),
        iso_date(F.col("page_metadata.publish_date")).alias("publish_date"),
        F.col("page_metadata.read_time").alias("read_time"),
        F.col("page_metadata.categories").alias("categories"),
        F.col("page_metadata.tags").alias("tags"),
        F.col("content_body.headline").alias("headline"),
        F.col("content_body.subheadline").alias("subheadline"),
    )


def extracted_authors(records: DataFrame) -> DataFrame:
    """One row per author per record."""
    return records.select(_page_url(), F.explode_outer("authors").alias("a")).select(
        "page_url",
        F.col("a.name").alias("author_name"),
        F.col("a.title").alias("author_title"),
        F.col("a.organization").alias("organization"),
        F.col("a.bio").alias("bio"),
    )


def extracted_sections(records: DataFrame) -> DataFrame:
    """One row per section, with its 0-based position and the page's content type."""
    return records.select(
        _page_url(),
        F.col("page_metadata.content_type").alias("content_type"),
        F.posexplode_outer("content_body.sections").alias("section_order", "s"),
    ).select(
        "page_url",
        "content_type",
        F.col("section_order").cast("int").alias("section_order"),
        F.col("s.heading").alias("heading"),
        F.col("s.body_text").alias("body_text"),
        F.col("s.key_points").alias("key_points"),
    )


def extracted_quotes(records: DataFrame) -> DataFrame:
    """One row per quote, anonymous quotes included."""
    return records.select(_page_url(), F.explode_outer("content_body.quotes").alias("q")).select(
        "page_url",
        F.col("q.text").alias("quote_text"),
        F.col("q.speaker").alias("speaker"),
        F.col("q.speaker_title").alias("speaker_title"),
    )


def extracted_ebook_chapters(records: DataFrame) -> DataFrame:
    """One row per chapter of records typed exactly ``ebook_toc``; chapters found on pages
    of other types never appear. The schema is fixed, so no ebook gives a typed empty table."""
    ebooks = records.where(F.col("page_metadata.content_type") == "ebook_toc")
    return ebooks.select(
        _page_url(),
        F.col("ebook_structure.ebook_title").alias("ebook_title"),
        F.explode_outer("ebook_structure.chapters").alias("c"),
    ).select(
        "page_url",
        "ebook_title",
        F.col("c.chapter_number").cast("int").alias("chapter_number"),
        F.col("c.chapter_title").alias("chapter_title"),
        F.col("c.sections").alias("section_titles"),
    )


def extracted_ctas(records: DataFrame) -> DataFrame:
    """One row per call to action; a button has a null URL."""
    return records.select(_page_url(), F.explode_outer("calls_to_action").alias("c")).select(
        "page_url",
        F.col("c.cta_text").alias("cta_text"),
        F.col("c.cta_url").alias("cta_url"),
        F.col("c.cta_context").alias("cta_context"),
    )


OUTPUT_TABLES = {
    "extracted_pages": extracted_pages,
    "extracted_authors": extracted_authors,
    "extracted_sections": extracted_sections,
    "extracted_quotes": extracted_quotes,
    "extracted_ebook_chapters": extracted_ebook_chapters,
    "extracted_ctas": extracted_ctas,
}


def related_content_flat(records: DataFrame) -> DataFrame:
    """Staged related-content items, one row per item (position from 0)."""
    return records.select(
        F.col("_pipeline.source_key").alias("source_key"),
        _page_url(),
        F.posexplode_outer("related_content").alias("position", "r"),
    ).select(
        "source_key", "page_url", F.col("position").cast("int").alias("position"),
        "r.title", "r.url", "r.description", "r.content_type",
    )


def embedded_media_flat(records: DataFrame) -> DataFrame:
    """Staged embedded media, one row per item (position from 0)."""
    return records.select(
        F.col("_pipeline.source_key").alias("source_key"),
        _page_url(),
        F.posexplode_outer("embedded_media").alias("position", "m"),
    ).select(
        "source_key", "page_url", F.col("position").cast("int").alias("position"),
        "m.media_type", "m.platform", "m.title", "m.embed_url",
    )


def compliance_flat(records: DataFrame) -> DataFrame:
    """Staged compliance facts, one row per third-party service."""
    return records.select(
        F.col("_pipeline.source_key").alias("source_key"),
        _page_url(),
        F.col("compliance.privacy_policy_url").alias("privacy_policy_url"),
        F.col("compliance.cookie_consent_required").alias("cookie_consent_required"),
        F.explode_outer("compliance.third_party_services").alias("service"),
    )


def web_content_raw(records: DataFrame) -> DataFrame:
    """One wide row per record: parsed columns beside the whole record as JSON."""
    from pagesmith.schema import STAGED_SCHEMA

    full = F.array_join(F.transform("content_body.sections", lambda s: s["body_text"]), "\n")
    has_body = F.exists(F.coalesce(F.col("content_body.sections"), F.array()), lambda s: s["body_text"].isNotNull())
    record = F.struct(*[F.col(f.name) for f in STAGED_SCHEMA.fields])
    return records.select(
        F.col("_pipeline.source_key").alias("source_key"),
        F.col("page_metadata.source_url").alias("source_url"),
        F.col("page_metadata.title").alias("title"),
        F.col("page_metadata.content_type").alias("content_type"),
        F.coalesce(F.transform("authors", lambda a: a["name"]), F.array().cast("array<string>")).alias("authors"),
        F.col("content_body.headline").alias("headline"),
        F.when(has_body, full).alias("full_text"),
        F.coalesce(F.transform("content_body.quotes", lambda q: q["text"]), F.array().cast("array<string>")).alias("quotes"),
        F.to_json(record, {"ignoreNullFields": "false"}).alias("raw_json"),
    )


def record_contents(records: DataFrame) -> DataFrame:
    """One row per record: its page's main fields and how many parts of each kind it has."""

    def number(path: str, counts: Column | None = None) -> Column:
        n = F.when(F.col(path).isNotNull() & (F.lit(True) if counts is None else counts), F.size(path))
        return F.coalesce(n, F.lit(0))

    return records.select(
        F.col("_pipeline.source_key").alias("source_key"),
        F.col("_pipeline.run_id").alias("run_id"),
        "extracted_at",
        F.col("page_metadata.source_url").alias("url"),
        F.col("page_metadata.title").alias("title"),
        F.col("page_metadata.content_type").alias("content_type"),
        F.col("content_body.headline").alias("headline"),
        number("authors").alias("n_authors"),
        number("content_body.sections").alias("n_sections"),
        number("content_body.quotes").alias("n_quotes"),
        number("ebook_structure.chapters", F.col("page_metadata.content_type") == "ebook_toc").alias("n_chapters"),
        number("calls_to_action").alias("n_ctas"),
    )

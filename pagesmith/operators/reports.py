"""Queries over the normalized tables and current records.

The first three are the core content queries (section topics, attributed quotes,
call-to-action targets); the rest summarise current records. Wide page text is never
carried into a join or sort: only the columns a report needs are projected first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesmith.functions.html import url_host
from pagesmith.functions.text import collapse_ws
from pagesmith.functions.timeutil import iso_date
from pagesmith.operators.enrich import bodies

def _key():
    return F.col("_pipeline.source_key").alias("source_key")


def section_topics(pages: DataFrame, sections: DataFrame) -> DataFrame:
    """Headings and key points of every section with its page's type and title, ordered by
    type, section position and page URL (nulls first)."""
    p = pages.select(F.col("url"), F.col("content_type").alias("p_type"), F.col("title").alias("page_title"))
    s = sections.where(F.col("heading").isNotNull()).select("page_url", "section_order", "heading", "key_points")
    joined = p.join(s, p["url"] == s["page_url"], "inner")
    return joined.orderBy(
        F.col("p_type").asc_nulls_first(), F.col("section_order").asc_nulls_first(), F.col("url").asc_nulls_first()
    ).select(
        F.col("p_type").alias("content_type"), "page_title",
        F.col("heading").alias("section_topic"), "key_points",
    )


def attributed_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with a named speaker (an empty name counts as named)."""
    return quotes.where(F.col("speaker").isNotNull()).select("speaker", "speaker_title", "quote_text")


def cta_targets(ctas: DataFrame, pages: DataFrame) -> DataFrame:
    """Calls to action labelled by page title, ordered by title (nulls first) then URL."""
    p = pages.select("url", F.col("title").alias("source_page"))
    joined = ctas.join(p, ctas["page_url"] == p["url"], "inner")
    return joined.orderBy(F.col("source_page").asc_nulls_first(), F.col("url").asc_nulls_first()).select(
        "source_page", "cta_text", "cta_url", "cta_context"
    )


def author_directory(records: DataFrame) -> DataFrame:
    """Authors across records: pages written, organizations and job titles."""
    a = records.select(_key(), F.explode("authors").alias("a")).select(
        "source_key",
        F.nullif(collapse_ws(F.col("a.name")), F.lit("")).alias("author_name"),
        F.trim("a.organization").alias("org"),
        F.trim("a.title").alias("job"),
    ).where(F.col("author_name").isNotNull())
    return a.groupBy("author_name").agg(
        F.countDistinct("source_key").alias("n_pages"),
        F.array_sort(F.collect_set("org")).alias("organizations"),
        F.array_sort(F.collect_set("job")).alias("titles"),
    )


def speaker_leaderboard(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most quoted speakers (ties by name), with distinct pages quoting them."""
    q = records.select(_key(), F.explode("content_body.quotes").alias("q")).select(
        "source_key", F.col("q.speaker").alias("speaker")
    ).where(F.col("speaker").isNotNull() & (F.col("speaker") != ""))
    per = q.groupBy("speaker").agg(F.count(F.lit(1)).alias("quotes"), F.countDistinct("source_key").alias("n_pages"))
    top = per.orderBy(F.col("quotes").desc(), F.col("speaker").asc()).limit(k)
    w = Window.orderBy(F.col("quotes").desc(), F.col("speaker").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "speaker", "quotes", "n_pages")


def cta_destinations(records: DataFrame) -> DataFrame:
    """Calls to action with a URL, per target host and page content type."""
    c = records.select(
        _key(), F.col("page_metadata.content_type").alias("content_type"), F.explode("calls_to_action").alias("c")
    ).where(F.col("c.cta_url").isNotNull())
    return c.groupBy(url_host(F.col("c.cta_url")).alias("target_host"), "content_type").agg(
        F.count(F.lit(1)).alias("n_ctas"), F.countDistinct("source_key").alias("n_pages")
    )


def normalized_language(lang: Column) -> Column:
    """``EN`` and ``en-US`` both become ``en``; empty gives null."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(lang)), r"^[^-_]*", 0), F.lit(""))


def language_content_mix(records: DataFrame) -> DataFrame:
    return records.groupBy(
        normalized_language(F.col("page_metadata.language")).alias("language"),
        F.col("page_metadata.content_type").alias("content_type"),
    ).agg(F.countDistinct(F.col("_pipeline.source_key")).alias("n_pages"))


def tag_cooccurrence(records: DataFrame) -> DataFrame:
    """Pages per unordered pair of distinct tags that appear on the same page.

    Tags are gathered per page (a bounded list) and paired inside the row with array
    functions, so no join or shuffle of pairs between pages is needed."""
    t = records.select(_key(), F.explode("page_metadata.tags").alias("tag")).select(
        "source_key", F.trim("tag").alias("tag")
    ).where(F.col("tag").isNotNull() & (F.col("tag") != ""))
    per_page = t.groupBy("source_key").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    n = F.size("tags")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.transform(
                F.slice("tags", i + 1, F.greatest(n - i, F.lit(1))),
                lambda b: F.struct(F.element_at("tags", i).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    p = per_page.where(n >= 2).select("source_key", F.explode(pairs).alias("p"))
    p = p.where(F.col("p.tag_a") < F.col("p.tag_b"))
    return p.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.countDistinct("source_key").alias("n_pages")
    )


def privacy_gaps(records: DataFrame) -> DataFrame:
    """Records that load third-party services but lack a privacy link or cookie banner."""
    services = F.coalesce(F.col("compliance.third_party_services"), F.array().cast("array<string>"))
    n = F.size(F.array_distinct(F.filter(services, lambda s: s.isNotNull())))
    link = F.coalesce(F.col("compliance.privacy_policy_url") != "", F.lit(False))
    banner = F.coalesce(F.col("compliance.cookie_consent_required"), F.lit(False))
    rows = records.select(
        _key(), F.col("page_metadata.source_url").alias("page_url"),
        n.cast("int").alias("n_services"), link.alias("has_privacy_link"), banner.alias("has_cookie_banner"),
    )
    return rows.where((F.col("n_services") > 0) & ~(F.col("has_privacy_link") & F.col("has_cookie_banner")))


def ebook_section_index(records: DataFrame) -> DataFrame:
    """One row per section title under each chapter of each ``ebook_toc`` record."""
    e = records.where(F.col("page_metadata.content_type") == "ebook_toc").select(
        _key(), F.col("ebook_structure.ebook_title").alias("ebook_title"),
        F.explode("ebook_structure.chapters").alias("c"),
    )
    return e.select(
        "source_key", "ebook_title",
        F.col("c.chapter_number").cast("int").alias("chapter_number"),
        F.col("c.chapter_title").alias("chapter_title"),
        F.posexplode("c.sections").alias("pos", "section_title"),
    ).select(
        "source_key", "ebook_title", "chapter_number", "chapter_title",
        (F.col("pos") + 1).cast("int").alias("section_position"), "section_title",
    )


def publish_calendar(records: DataFrame) -> DataFrame:
    month = F.trunc(iso_date(F.col("page_metadata.publish_date")), "month")
    return records.groupBy(month.alias("month"), F.col("page_metadata.content_type").alias("content_type")).agg(
        F.countDistinct(F.col("_pipeline.source_key")).alias("n_pages")
    )


def normalized_body(records: DataFrame) -> DataFrame:
    """``(source_key, text)``: section bodies joined by a space, lower-cased, white space
    collapsed; empty text is dropped."""
    text = F.nullif(collapse_ws(F.lower(bodies(" "))), F.lit(""))
    return records.select(_key(), text.alias("text")).where(F.col("text").isNotNull())


def duplicate_content_pages(records: DataFrame) -> DataFrame:
    """Pages whose normalized body text equals another page's.

    Groups are summarised with a partially aggregated ``groupBy`` (smallest key and key
    count per text) and joined back; no group is ever collected into one list."""
    t = normalized_body(records).distinct()
    groups = t.groupBy("text").agg(
        F.min("source_key").alias("group_key"), F.countDistinct("source_key").alias("group_size")
    ).where(F.col("group_size") > 1)
    return t.join(groups, "text", "inner").groupBy("source_key").agg(
        F.min("group_key").alias("group_key"), F.max("group_size").alias("group_size")
    )

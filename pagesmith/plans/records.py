"""Jobs over the staging area: the six output tables, the content queries and reports.

Every job resolves the staging area to its current records first (newest extraction
per page key, identical copies once, distinct ties kept) and works from those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.operators import normalize, reports
from pagesmith.operators.inference import parse_replies
from pagesmith.operators.review import invented_text, record_accuracy, schema_breaks
from pagesmith.plans.replies import read_staging, stage_replies, write_quarantine
from pagesmith.schema import STAGED_SCHEMA
from pagesmith.session import job_path, read_table, stored
from pagesmith.sources.catalog import DEFAULT_NAMESPACE, save_table, save_tables
from pagesmith.sources.staging import current_records, extraction_time, record_digest


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records of the staging table."""
    return current_records(read_table(spark, data_dir, "staged_records"))


def _published(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return save_table(normalize.OUTPUT_TABLES[name](records(spark, data_dir)), name, DEFAULT_NAMESPACE)


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page table (one row per current record), fully replaced in the namespace."""
    return _published(spark, data_dir, "extracted_pages")


def extracted_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author table, with a placeholder row for records without authors."""
    return _published(spark, data_dir, "extracted_authors")


def extracted_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The section table with 0-based positions."""
    return _published(spark, data_dir, "extracted_sections")


def extracted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote table, anonymous quotes included."""
    return _published(spark, data_dir, "extracted_quotes")


def extracted_ebook_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ebook chapter table; typed even when no record is an ebook."""
    return _published(spark, data_dir, "extracted_ebook_chapters")


def extracted_ctas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call-to-action table."""
    return _published(spark, data_dir, "extracted_ctas")


def publish_extracted_tables(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Resolve the staging area once (persisted for the six-way fan-out), fully replace
    the six output tables in ``namespace`` and return each table's row count."""
    recs = records(spark, data_dir).persist()
    try:
        saved = save_tables({n: f(recs) for n, f in normalize.OUTPUT_TABLES.items()}, namespace)
    finally:
        recs.unpersist()
    counts = [t.select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for n, t in saved.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def schema_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of current records that break the schema the extraction prompt demands."""
    return schema_breaks(records(spark, data_dir))


def verbatim_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of current records that the fetched page does not contain: extraction must copy
    text and invent none."""
    return invented_text(records(spark, data_dir), read_table(spark, data_dir, "fetches"))


def staged_and_replied(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The staging table's records and those of all accepted model replies. Rejected replies
    go to the quarantine table of job ``name``."""
    parsed = parse_replies(read_table(spark, data_dir, "model_replies"))
    write_quarantine(parsed, job_path(spark, data_dir, f"{name}_quarantine"))
    staging = job_path(spark, data_dir, f"{name}_staging")
    stage_replies(parsed, staging)
    old = read_table(spark, data_dir, "staged_records").select(*[f.name for f in STAGED_SCHEMA.fields])
    return old.unionByName(read_staging(spark, staging))


def refresh_extracted_tables(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Rebuild the six output tables from the staging area and the newest model replies, and
    return each current record with the number of its parts.

    Tables are replaced in whole by new folders: queries that began before go on reading the
    old rows, and a rerun without new replies gives the same tables."""
    current = stored(current_records(staged_and_replied(spark, data_dir, "refresh")))
    save_tables({n: f(current) for n, f in normalize.OUTPUT_TABLES.items()}, namespace)
    return normalize.record_contents(current)


def endpoint_record_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each model endpoint's records per field, on pages that people reviewed."""
    made = staged_and_replied(spark, data_dir, "endpoint_accuracy")
    return record_accuracy(read_table(spark, data_dir, "reviewed_records"), read_table(spark, data_dir, "fetches"), made)


def _narrow_records(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    """Current records resolved once and cut to the columns a two-sided query needs,
    checkpointed so both sides of its join read them instead of resolving twice."""
    from pagesmith.session import checkpointed

    return checkpointed(records(spark, data_dir).select(*cols))


def section_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """First content query: section headings and key points by content type and page."""
    recs = _narrow_records(
        spark, data_dir,
        F.struct(
            F.col("page_metadata.source_url").alias("source_url"),
            F.col("page_metadata.title").alias("title"),
            F.col("page_metadata.content_type").alias("content_type"),
        ).alias("page_metadata"),
        F.struct(
            F.transform(
                "content_body.sections",
                lambda x: F.struct(x["heading"].alias("heading"), x["key_points"].alias("key_points")),
            ).alias("sections")
        ).alias("content_body"),
    )
    pages_side = recs.select(
        F.col("page_metadata.source_url").alias("url"),
        F.col("page_metadata.title").alias("title"),
        F.col("page_metadata.content_type").alias("content_type"),
    )
    sections_side = recs.select(
        F.col("page_metadata.source_url").alias("page_url"),
        F.posexplode_outer("content_body.sections").alias("section_order", "s"),
    ).select(
        "page_url", F.col("section_order").cast("int").alias("section_order"),
        F.col("s.heading").alias("heading"), F.col("s.key_points").alias("key_points"),
    )
    return reports.section_topics(pages_side, sections_side)


def attributed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second content query: quotes with a named speaker."""
    return reports.attributed_quotes(normalize.extracted_quotes(records(spark, data_dir)))


def cta_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third content query: calls to action labelled by their page's title."""
    recs = _narrow_records(spark, data_dir, "page_metadata", "calls_to_action")
    pages_side = recs.select(F.col("page_metadata.source_url").alias("url"), F.col("page_metadata.title").alias("title"))
    return reports.cta_targets(normalize.extracted_ctas(recs), pages_side)


def related_content_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.related_content_flat(records(spark, data_dir))


def embedded_media_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.embedded_media_flat(records(spark, data_dir))


def compliance_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.compliance_flat(records(spark, data_dir))


def web_content_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table (parsed columns beside the record's JSON), fully replaced."""
    return save_table(normalize.web_content_raw(records(spark, data_dir)), "web_content_raw", DEFAULT_NAMESPACE)


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page key: the run, time and endpoint of its current record, and how many rows,
    distinct versions and tied current versions it has.

    Copies are told by a digest, so no whole record is shuffled; a ``groupBy`` per key then
    keeps counts and the newest (time, run, endpoint) as partial aggregates."""
    staged = read_table(spark, data_dir, "staged_records")
    key = F.col("_pipeline.source_key")
    rows = staged.groupBy(key.alias("source_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    versions = staged.select("_pipeline", extraction_time().alias("extracted_at"), record_digest().alias("digest")).distinct()
    newest = F.struct(F.col("extracted_at").alias("t"), F.col("_pipeline.run_id").alias("r"))
    per = versions.groupBy(key.alias("source_key")).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.max(newest).alias("top"),
        F.max_by(F.col("_pipeline.model_endpoint"), newest).alias("model_endpoint"),
    )
    top = per.select(F.col("source_key").alias("_k"), F.col("top").alias("_top"))
    tied = (
        versions.join(top, key.eqNullSafe(F.col("_k")), "inner")
        .where(newest.eqNullSafe(F.col("_top")))
        .groupBy(F.col("_k").alias("_k2"))
        .agg(F.count(F.lit(1)).alias("n_latest"))
    )
    rows = rows.withColumnRenamed("source_key", "_k1")
    return (
        per.join(rows, F.col("source_key").eqNullSafe(F.col("_k1")), "inner")
        .join(tied, F.col("source_key").eqNullSafe(F.col("_k2")), "inner")
        .select(
            "source_key", F.col("top.r").alias("run_id"), F.col("top.t").alias("extracted_at"),
            "model_endpoint", "n_rows", "n_versions", "n_latest",
        )
    )


def author_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.author_directory(records(spark, data_dir))


def speaker_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.speaker_leaderboard(records(spark, data_dir))


def cta_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cta_destinations(records(spark, data_dir))


def language_content_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.language_content_mix(records(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tag_cooccurrence(records(spark, data_dir))


def privacy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.privacy_gaps(records(spark, data_dir))


def ebook_section_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ebook_section_index(records(spark, data_dir))


def publish_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.publish_calendar(records(spark, data_dir))


def duplicate_content_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_content_pages(records(spark, data_dir))


# ---------------------------------------------------------------------------------------
# SQL stating what each job returns (DuckDB, with the raw tables as views).

CURRENT_RECORDS_SQL = """
WITH distinct_records AS (SELECT DISTINCT * FROM staged_records),
timed AS (
  SELECT *, (TRY_CAST(regexp_replace(trim(_pipeline.extraction_timestamp), '[Zz]$', '') AS TIMESTAMP)
             AT TIME ZONE 'UTC') AS extracted_at
  FROM distinct_records),
cur AS (
  SELECT * FROM timed
  QUALIFY rank() OVER (PARTITION BY _pipeline.source_key
                       ORDER BY extracted_at DESC NULLS LAST, _pipeline.run_id DESC NULLS LAST) = 1)
"""

EXTRACTED_PAGES_SQL = CURRENT_RECORDS_SQL + """
SELECT _pipeline.source_key AS source_key, extracted_at, _pipeline.model_endpoint AS model_endpoint,
       page_metadata.source_url AS url, page_metadata.title AS title, page_metadata.content_type AS content_type,
       page_metadata.language AS language,
       CASE WHEN regexp_full_match(page_metadata.publish_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(page_metadata.publish_date AS DATE) END AS publish_date,
       page_metadata.read_time AS read_time, page_metadata.categories AS categories, page_metadata.tags AS tags,
       content_body.headline AS headline, content_body.subheadline AS subheadline
FROM cur
"""

EXTRACTED_AUTHORS_SQL = CURRENT_RECORDS_SQL + """
SELECT page_metadata.source_url AS page_url, a.name AS author_name, a.title AS author_title,
       a.organization AS organization, a.bio AS bio
FROM cur, LATERAL (SELECT unnest(CASE WHEN len(authors) > 0 THEN authors ELSE [NULL] END) AS a)
"""

EXTRACTED_SECTIONS_SQL = CURRENT_RECORDS_SQL + """
SELECT page_metadata.source_url AS page_url, page_metadata.content_type AS content_type,
       CASE WHEN len(content_body.sections) > 0 THEN CAST(i - 1 AS INTEGER) END AS section_order,
       s.heading AS heading, s.body_text AS body_text, s.key_points AS key_points
FROM cur, LATERAL (
  SELECT unnest(CASE WHEN len(content_body.sections) > 0 THEN content_body.sections ELSE [NULL] END) AS s,
         unnest(CASE WHEN len(content_body.sections) > 0 THEN range(1, len(content_body.sections) + 1) ELSE [NULL] END) AS i)
"""

EXTRACTED_QUOTES_SQL = CURRENT_RECORDS_SQL + """
SELECT page_metadata.source_url AS page_url, q.text AS quote_text, q.speaker AS speaker, q.speaker_title AS speaker_title
FROM cur, LATERAL (SELECT unnest(CASE WHEN len(content_body.quotes) > 0 THEN content_body.quotes ELSE [NULL] END) AS q)
"""

EXTRACTED_EBOOK_CHAPTERS_SQL = CURRENT_RECORDS_SQL + """
SELECT page_metadata.source_url AS page_url, ebook_structure.ebook_title AS ebook_title,
       CAST(c.chapter_number AS INTEGER) AS chapter_number, c.chapter_title AS chapter_title, c.sections AS section_titles
FROM cur, LATERAL (SELECT unnest(CASE WHEN len(ebook_structure.chapters) > 0 THEN ebook_structure.chapters ELSE [NULL] END) AS c)
WHERE page_metadata.content_type = 'ebook_toc'
"""

EXTRACTED_CTAS_SQL = CURRENT_RECORDS_SQL + """
SELECT page_metadata.source_url AS page_url, c.cta_text AS cta_text, c.cta_url AS cta_url, c.cta_context AS cta_context
FROM cur, LATERAL (SELECT unnest(CASE WHEN len(calls_to_action) > 0 THEN calls_to_action ELSE [NULL] END) AS c)
"""

PUBLISHED_TABLE_COUNTS_SQL = CURRENT_RECORDS_SQL + """
SELECT 'extracted_pages' AS table_name, count(*) AS n_rows FROM cur
UNION ALL SELECT 'extracted_authors', CAST(sum(greatest(coalesce(len(authors), 0), 1)) AS BIGINT) FROM cur
UNION ALL SELECT 'extracted_sections', CAST(sum(greatest(coalesce(len(content_body.sections), 0), 1)) AS BIGINT) FROM cur
UNION ALL SELECT 'extracted_quotes', CAST(sum(greatest(coalesce(len(content_body.quotes), 0), 1)) AS BIGINT) FROM cur
UNION ALL SELECT 'extracted_ebook_chapters', CAST(coalesce(sum(greatest(coalesce(len(ebook_structure.chapters), 0), 1)), 0) AS BIGINT)
          FROM cur WHERE page_metadata.content_type = 'ebook_toc'
UNION ALL SELECT 'extracted_ctas', CAST(sum(greatest(coalesce(len(calls_to_action), 0), 1)) AS BIGINT) FROM cur
"""

SECTION_TOPICS_SQL = (
    "WITH p AS (" + EXTRACTED_PAGES_SQL + "), s AS (" + EXTRACTED_SECTIONS_SQL + """)
SELECT p.content_type, p.title AS page_title, s.heading AS section_topic, s.key_points
FROM p JOIN s ON p.url = s.page_url
WHERE s.heading IS NOT NULL
ORDER BY p.content_type NULLS FIRST, s.section_order NULLS FIRST, p.url NULLS FIRST
"""
)

ATTRIBUTED_QUOTES_SQL = "WITH q AS (" + EXTRACTED_QUOTES_SQL + """)
SELECT speaker, speaker_title, quote_text FROM q WHERE speaker IS NOT NULL
"""

CTA_TARGETS_SQL = "WITH p AS (" + EXTRACTED_PAGES_SQL + "), c AS (" + EXTRACTED_CTAS_SQL + """)
SELECT p.title AS source_page, c.cta_text, c.cta_url, c.cta_context
FROM c JOIN p ON c.page_url = p.url
ORDER BY p.title NULLS FIRST, p.url NULLS FIRST
"""

LATEST_VERSIONS_SQL = """
WITH timed AS (
  SELECT *, (TRY_CAST(regexp_replace(trim(_pipeline.extraction_timestamp), '[Zz]$', '') AS TIMESTAMP)
             AT TIME ZONE 'UTC') AS extracted_at
  FROM (SELECT DISTINCT * FROM staged_records)),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY _pipeline.source_key
                         ORDER BY extracted_at DESC NULLS LAST, _pipeline.run_id DESC NULLS LAST) AS rk
  FROM timed),
n AS (SELECT _pipeline.source_key AS k, count(*) AS n_rows FROM staged_records GROUP BY 1)
SELECT r._pipeline.source_key AS source_key, any_value(r._pipeline.run_id) FILTER (WHERE rk = 1) AS run_id,
       any_value(r.extracted_at) FILTER (WHERE rk = 1) AS extracted_at,
       max(r._pipeline.model_endpoint) FILTER (WHERE rk = 1) AS model_endpoint,
       any_value(n.n_rows) AS n_rows, count(*) AS n_versions, count(*) FILTER (WHERE rk = 1) AS n_latest
FROM ranked r JOIN n ON r._pipeline.source_key IS NOT DISTINCT FROM n.k
GROUP BY 1
"""

RELATED_CONTENT_ITEMS_SQL = CURRENT_RECORDS_SQL + """
SELECT _pipeline.source_key AS source_key, page_metadata.source_url AS page_url,
       CASE WHEN len(related_content) > 0 THEN CAST(i - 1 AS INTEGER) END AS position,
       r.title AS title, r.url AS url, r.description AS description, r.content_type AS content_type
FROM cur, LATERAL (
  SELECT unnest(CASE WHEN len(related_content) > 0 THEN related_content ELSE [NULL] END) AS r,
         unnest(CASE WHEN len(related_content) > 0 THEN range(1, len(related_content) + 1) ELSE [NULL] END) AS i)
"""

EMBEDDED_MEDIA_ITEMS_SQL = CURRENT_RECORDS_SQL + """
SELECT _pipeline.source_key AS source_key, page_metadata.source_url AS page_url,
       CASE WHEN len(embedded_media) > 0 THEN CAST(i - 1 AS INTEGER) END AS position,
       m.media_type AS media_type, m.platform AS platform, m.title AS title, m.embed_url AS embed_url
FROM cur, LATERAL (
  SELECT unnest(CASE WHEN len(embedded_media) > 0 THEN embedded_media ELSE [NULL] END) AS m,
         unnest(CASE WHEN len(embedded_media) > 0 THEN range(1, len(embedded_media) + 1) ELSE [NULL] END) AS i)
"""

COMPLIANCE_SERVICES_SQL = CURRENT_RECORDS_SQL + """
SELECT _pipeline.source_key AS source_key, page_metadata.source_url AS page_url,
       compliance.privacy_policy_url AS privacy_policy_url,
       compliance.cookie_consent_required AS cookie_consent_required, s AS service
FROM cur, LATERAL (SELECT unnest(CASE WHEN len(compliance.third_party_services) > 0
                                      THEN compliance.third_party_services ELSE [NULL] END) AS s)
"""

AUTHOR_DIRECTORY_SQL = CURRENT_RECORDS_SQL + """,
a AS (
  SELECT _pipeline.source_key AS source_key,
         nullif(trim(regexp_replace(x.name, '\\s+', ' ', 'g')), '') AS author_name,
         trim(x.organization) AS org, trim(x.title) AS job
  FROM cur, LATERAL (SELECT unnest(authors) AS x))
SELECT author_name, count(DISTINCT source_key) AS n_pages,
       list_sort(list_distinct(list(org))) AS organizations,
       list_sort(list_distinct(list(job))) AS titles
FROM a WHERE author_name IS NOT NULL GROUP BY author_name
"""

SPEAKER_LEADERBOARD_SQL = CURRENT_RECORDS_SQL + """,
q AS (SELECT _pipeline.source_key AS source_key, x.speaker AS speaker
      FROM cur, LATERAL (SELECT unnest(content_body.quotes) AS x)),
per AS (SELECT speaker, count(*) AS quotes, count(DISTINCT source_key) AS n_pages
        FROM q WHERE speaker IS NOT NULL AND speaker <> '' GROUP BY speaker)
SELECT CAST(row_number() OVER (ORDER BY quotes DESC, speaker ASC) AS INTEGER) AS rank, speaker, quotes, n_pages
FROM per ORDER BY quotes DESC, speaker ASC LIMIT 10
"""

CTA_DESTINATIONS_SQL = CURRENT_RECORDS_SQL + """,
c AS (SELECT _pipeline.source_key AS source_key, page_metadata.content_type AS content_type, x.cta_url AS u
      FROM cur, LATERAL (SELECT unnest(calls_to_action) AS x))
SELECT nullif(lower(regexp_extract(trim(u), '^[Hh][Tt][Tt][Pp][Ss]?://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '') AS target_host,
       content_type, count(*) AS n_ctas, count(DISTINCT source_key) AS n_pages
FROM c WHERE u IS NOT NULL GROUP BY 1, 2
"""

LANGUAGE_CONTENT_MIX_SQL = CURRENT_RECORDS_SQL + """
SELECT nullif(regexp_extract(lower(trim(page_metadata.language)), '^[^-_]*', 0), '') AS language,
       page_metadata.content_type AS content_type, count(DISTINCT _pipeline.source_key) AS n_pages
FROM cur GROUP BY 1, 2
"""

TAG_PAIRS_SQL = CURRENT_RECORDS_SQL + """,
t AS (SELECT DISTINCT _pipeline.source_key AS source_key, trim(x) AS tag
      FROM cur, LATERAL (SELECT unnest(page_metadata.tags) AS x))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.source_key) AS n_pages
FROM t a JOIN t b ON a.source_key IS NOT DISTINCT FROM b.source_key AND a.tag < b.tag
WHERE a.tag IS NOT NULL AND a.tag <> '' AND b.tag IS NOT NULL AND b.tag <> ''
GROUP BY 1, 2
"""

PRIVACY_GAPS_SQL = CURRENT_RECORDS_SQL + """,
g AS (SELECT _pipeline.source_key AS source_key, page_metadata.source_url AS page_url,
             CAST(coalesce(len(list_distinct(list_filter(compliance.third_party_services, lambda x: x IS NOT NULL))), 0) AS INTEGER) AS n_services,
             coalesce(compliance.privacy_policy_url <> '', false) AS has_privacy_link,
             coalesce(compliance.cookie_consent_required, false) AS has_cookie_banner
      FROM cur)
SELECT * FROM g WHERE n_services > 0 AND NOT (has_privacy_link AND has_cookie_banner)
"""

EBOOK_SECTION_INDEX_SQL = CURRENT_RECORDS_SQL + """,
c AS (SELECT _pipeline.source_key AS source_key, ebook_structure.ebook_title AS ebook_title, unnest(ebook_structure.chapters) AS ch
      FROM cur WHERE page_metadata.content_type = 'ebook_toc')
SELECT source_key, ebook_title, CAST(ch.chapter_number AS INTEGER) AS chapter_number, ch.chapter_title AS chapter_title,
       CAST(i AS INTEGER) AS section_position, ch.sections[i] AS section_title
FROM c, LATERAL (SELECT unnest(range(1, len(ch.sections) + 1)) AS i)
"""

PUBLISH_CALENDAR_SQL = CURRENT_RECORDS_SQL + """
SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(page_metadata.publish_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     THEN TRY_CAST(page_metadata.publish_date AS DATE) END) AS DATE) AS month,
       page_metadata.content_type AS content_type, count(DISTINCT _pipeline.source_key) AS n_pages
FROM cur GROUP BY 1, 2
"""

DUPLICATE_BODIES_SQL = CURRENT_RECORDS_SQL + """,
t AS (SELECT DISTINCT _pipeline.source_key AS source_key,
             nullif(trim(regexp_replace(lower(array_to_string(list_transform(content_body.sections, lambda s: s.body_text), ' ')), '\\s+', ' ', 'g')), '') AS text
      FROM cur),
g AS (SELECT text, min(source_key) AS group_key, count(DISTINCT source_key) AS group_size
      FROM t WHERE text IS NOT NULL GROUP BY text HAVING count(DISTINCT source_key) > 1)
SELECT t.source_key, min(g.group_key) AS group_key, max(g.group_size) AS group_size
FROM t JOIN g USING (text) GROUP BY t.source_key
"""


def near_duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of pages whose current body texts are near copies (MinHash candidates,
    verified by true Jaccard similarity of five-word shingles, kept at 0.8 and above)."""
    from pagesmith.operators.similarity import near_duplicate_pairs, page_texts

    return near_duplicate_pairs(page_texts(read_table(spark, data_dir, "staged_records")))


def duplicate_page_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of near-copy pages (similarity 0.8 and above, linked transitively)."""
    from pagesmith.operators.similarity import duplicate_clusters, page_texts

    return duplicate_clusters(page_texts(read_table(spark, data_dir, "staged_records")))

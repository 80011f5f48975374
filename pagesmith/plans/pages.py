"""Jobs over fetch attempts and the raw-HTML archive: the manifest, the archive,
rule-based field extraction and fetch reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.operators import fetch_reports, fields, reports
from pagesmith.operators.inference import stamp_lineage
from pagesmith.operators.review import field_accuracy
from pagesmith.session import job_path, read_table
from pagesmith.sources.archive import archived_pages, latest_good_fetch, write_archive
from pagesmith.sources.fetch import url_manifest as _url_manifest


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return archived_pages(read_table(spark, data_dir, "fetches"))


def url_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _url_manifest(read_table(spark, data_dir, "manifest"))


def archive_latest_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's latest good fetch, written as Parquet partitioned by run and read back."""
    archive = latest_good_fetch(read_table(spark, data_dir, "fetches"))
    return write_archive(archive, job_path(spark, data_dir, "html_archive"))


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pages(spark, data_dir)
    return p.select("source_key", fields.page_metadata(F.col("url"), F.col("html")).alias("m")).select(
        "source_key", "m.source_url", "m.title", "m.language", "m.meta_description",
        "m.publish_date", "m.read_time", "m.categories", "m.tags",
    )


def detect_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pages(spark, data_dir)
    return p.select("source_key", fields.detect_content_type(F.col("url"), F.col("html")).alias("content_type"))


def _positions(p: DataFrame, arr, cols: list[str]) -> DataFrame:
    return p.select("source_key", F.posexplode(arr).alias("position", "x")).select(
        "source_key", F.col("position").cast("int").alias("position"), *[F.col(f"x.{c}").alias(c) for c in cols]
    )


def page_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positions(_pages(spark, data_dir), fields.page_authors(F.col("html")), ["name", "title", "organization", "bio"])


def page_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positions(_pages(spark, data_dir), fields.page_quotes(F.col("html")), ["text", "speaker", "speaker_title"])


def page_ctas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positions(_pages(spark, data_dir), fields.page_ctas(F.col("html")), ["cta_text", "cta_url", "cta_context"])


def related_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positions(
        _pages(spark, data_dir), fields.related_content(F.col("html")), ["title", "url", "description", "content_type"]
    )


def embedded_media(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positions(
        _pages(spark, data_dir), fields.embedded_media(F.col("html")), ["media_type", "platform", "title", "embed_url"]
    )


def page_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pages(spark, data_dir)
    return p.select("source_key", fields.page_compliance(F.col("html")).alias("c")).select(
        "source_key", "c.privacy_policy_url", "c.cookie_consent_required", "c.third_party_services"
    )


def ebook_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pages(spark, data_dir).select("source_key", fields.ebook_structure(F.col("html")).alias("e"))
    return p.select("source_key", "e.ebook_title", F.explode("e.chapters").alias("c")).select(
        "source_key", "ebook_title", "c.chapter_number", "c.chapter_title", "c.sections"
    )


def page_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline, subheadline and each ordered section (body and key points) of every page."""
    from pagesmith.functions.html import strip_noise

    p = _pages(spark, data_dir).select("source_key", strip_noise(F.col("html")).alias("_h"))
    p = fields.with_content_body(p, "_h", "b")
    return p.select("source_key", "b.headline", "b.subheadline", F.posexplode_outer("b.sections").alias("section_order", "s")).select(
        "source_key", "headline", "subheadline", F.col("section_order").cast("int").alias("section_order"),
        F.col("s.heading").alias("heading"), F.col("s.body_text").alias("body_text"), F.col("s.key_points").alias("key_points"),
    )


def rules_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full records built from archived HTML by markup rules, stamped ``rules-v1`` and
    with the run of the fetch they were read from."""
    spark_n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    latest = latest_good_fetch(read_table(spark, data_dir, "fetches")).repartition(spark_n, "source_key")
    rec = fields.rules_record(latest.select("source_key", "url", "html", "run_id", "fetched_at"))
    return stamp_lineage(rec, fields.RULES_ENDPOINT, F.col("run_id"), F.col("fetched_at")).drop("run_id", "fetched_at")


def rules_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based records, staged as JSON under the shared work folder and read back."""
    from pagesmith.schema import STAGED_SCHEMA

    rec = rules_records(spark, data_dir)
    path = job_path(spark, data_dir, "rules_staging")
    rec.select(*[f.name for f in STAGED_SCHEMA.fields]).write.mode("overwrite").option(
        "ignoreNullFields", False
    ).json(path)
    return spark.read.schema(STAGED_SCHEMA).json(path)


def html_section_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first content query answered from archived HTML alone.

    Each page's latest good fetch gives one rule-based record, so only the fields the
    query needs are derived (title, content type, sections) and checkpointed once; the
    page and section sides of the query's URL join both read that checkpoint.
    """
    from pagesmith.session import checkpointed
    from pagesmith.sources.archive import archived_pages as _archived
    from pagesmith.functions.html import strip_noise

    p = _archived(read_table(spark, data_dir, "fetches"))
    p = p.select("url", "html", strip_noise(F.col("html")).alias("_h"))
    url, html, h = F.col("url"), F.col("html"), F.col("_h")
    meta = fields.page_metadata(url, html, h)
    p = fields.with_content_body(p, "_h", "b")
    narrow = checkpointed(
        p.select(
            "url",
            meta["title"].alias("title"),
            meta["content_type"].alias("content_type"),
            F.col("b.sections").alias("sections"),
        )
    )
    page_rows = narrow.select("url", "title", "content_type")
    section_rows = narrow.select(
        F.col("url").alias("page_url"),
        F.posexplode_outer("sections").alias("section_order", "s"),
    ).select(
        "page_url", F.col("section_order").cast("int").alias("section_order"),
        F.col("s.heading").alias("heading"), F.col("s.key_points").alias("key_points"),
    )
    return reports.section_topics(page_rows, section_rows)


def page_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_reports.page_sizes(read_table(spark, data_dir, "fetches"))


def page_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_reports.page_change_log(read_table(spark, data_dir, "fetches"))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_reports.fetch_health(read_table(spark, data_dir, "fetches"))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_reports.run_counts(
        read_table(spark, data_dir, "fetches"),
        read_table(spark, data_dir, "staged_records"),
        read_table(spark, data_dir, "model_replies"),
    )


def rerun_pending_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_reports.rerun_pending_extractions(
        read_table(spark, data_dir, "fetches"),
        read_table(spark, data_dir, "staged_records"),
        read_table(spark, data_dir, "model_replies"),
    )


# ---------------------------------------------------------------------------------------
# SQL stating what each job returns (DuckDB, with the raw tables as views).

_GOOD_FETCH_SQL = "status_code = 200 AND html IS NOT NULL AND length(html) > 0"

URL_MANIFEST_SQL = """
SELECT source_key, min(trim(url)) AS url FROM manifest
WHERE url IS NOT NULL AND trim(url) <> '' GROUP BY source_key
"""

LATEST_GOOD_FETCH_SQL = f"""
SELECT source_key, url, fetch_id, run_id, fetched_at, CAST(length(html) AS INTEGER) AS n_chars, html
FROM fetches WHERE {_GOOD_FETCH_SQL}
QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

LATEST_GOOD_FETCH_ENTRY_SQL = "SELECT * EXCLUDE (html) FROM (" + LATEST_GOOD_FETCH_SQL + ")"

FETCH_SIZES_SQL = """
SELECT fetch_id, source_key, run_id, CAST(length(html) AS INTEGER) AS n_chars FROM fetches WHERE status_code = 200
"""

PAGE_CHANGES_SQL = f"""
WITH g AS (SELECT fetch_id, source_key, run_id, html,
                  lag(fetch_id) OVER (PARTITION BY source_key ORDER BY fetched_at, fetch_id) AS previous_fetch_id,
                  lag(html) OVER (PARTITION BY source_key ORDER BY fetched_at, fetch_id) AS prev_html
           FROM fetches WHERE {_GOOD_FETCH_SQL})
SELECT fetch_id, source_key, run_id, previous_fetch_id, html <> prev_html AS changed
FROM g WHERE previous_fetch_id IS NOT NULL
"""

FETCH_HEALTH_SQL = """
SELECT lower(regexp_extract(trim(url), '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host,
       CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       count(*) AS attempts, count(*) FILTER (WHERE status_code = 200) AS ok,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status_code IS NULL) AS no_response,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM fetches GROUP BY 1, 2
"""

RUN_COUNTS_SQL = f"""
WITH runs AS (SELECT run_id FROM fetches UNION SELECT _pipeline.run_id FROM staged_records
              UNION SELECT run_id FROM model_replies),
f AS (SELECT run_id, count(*) AS n_attempts,
             count(DISTINCT source_key) FILTER (WHERE {_GOOD_FETCH_SQL}) AS n_fetched FROM fetches GROUP BY 1),
s AS (SELECT _pipeline.run_id AS run_id, count(*) AS n_staged,
             count(*) FILTER (WHERE page_metadata.content_type = 'ebook_toc') AS n_ebooks FROM staged_records GROUP BY 1),
r AS (SELECT run_id, count(*) AS n_replies FROM model_replies GROUP BY 1)
SELECT runs.run_id, coalesce(n_attempts, 0) AS n_attempts, coalesce(n_fetched, 0) AS n_fetched,
       coalesce(n_staged, 0) AS n_staged, coalesce(n_replies, 0) AS n_replies, coalesce(n_ebooks, 0) AS n_ebooks
FROM runs LEFT JOIN f ON runs.run_id IS NOT DISTINCT FROM f.run_id
LEFT JOIN s ON runs.run_id IS NOT DISTINCT FROM s.run_id
LEFT JOIN r ON runs.run_id IS NOT DISTINCT FROM r.run_id
"""

PENDING_EXTRACTIONS_SQL = "WITH latest AS (" + LATEST_GOOD_FETCH_SQL + """),
s AS (SELECT _pipeline.source_key AS k,
             max(TRY_CAST(regexp_replace(trim(_pipeline.extraction_timestamp), '[Zz]$', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AS s_at
      FROM staged_records GROUP BY 1),
r AS (SELECT source_key AS k, max(replied_at) AS r_at FROM model_replies
      WHERE reply IS NOT NULL AND reply <> '' GROUP BY 1)
SELECT latest.source_key, latest.url, latest.run_id, latest.fetched_at
FROM latest LEFT JOIN s ON latest.source_key = s.k LEFT JOIN r ON latest.source_key = r.k
WHERE NOT coalesce(s.s_at >= latest.fetched_at, false) AND NOT coalesce(r.r_at >= latest.fetched_at, false)
"""


def content_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the five content types from archived HTML markup, labelled by each key's
    current staged record, and predict a type for every archived page. The fitted
    model and its held-out accuracy are saved below the shared work folder."""
    from pagesmith.operators import learn
    from pagesmith.plans.records import records
    from pagesmith.schema import CONTENT_TYPES

    feats = learn.content_type_features(_pages(spark, data_dir))
    labels = (
        records(spark, data_dir)
        .select(F.col("_pipeline.source_key").alias("source_key"), F.col("page_metadata.content_type").alias("label_text"))
        .where(F.col("label_text").isin(CONTENT_TYPES))
        .groupBy("source_key").agg(F.min("label_text").alias("label_text"))
    )
    trained, preds = learn.train_and_predict(feats, labels, learn.content_type_pipeline())
    learn.save(trained, job_path(spark, data_dir, "models", "content_type_classifier"))
    return preds.select("source_key", F.col("predicted").alias("content_type"))


def extraction_field_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the markup rules per record field and content type, on reviewed pages."""
    return field_accuracy(read_table(spark, data_dir, "reviewed_records"), read_table(spark, data_dir, "fetches"))


def rules_vs_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the markup-rule record of each page's latest good fetch agrees with its
    current model-made staged record, per field: pages compared, pages agreeing, rate.

    Text fields are compared after white-space collapsing; list fields by their length.
    Both sides are one row per key before the join, so the join is key-to-key."""
    from pagesmith.functions.text import collapse_ws
    from pagesmith.plans.records import records

    def facts(df: DataFrame, prefix: str) -> DataFrame:
        def n(c: str) -> Column:
            return F.coalesce(F.size(c), F.lit(0)).cast("string")

        return df.select(
            F.col("_pipeline.source_key").alias("source_key"),
            F.struct(
                collapse_ws(F.col("page_metadata.title")).alias("title"),
                F.col("page_metadata.content_type").alias("content_type"),
                F.lower(F.col("page_metadata.language")).alias("language"),
                F.col("page_metadata.publish_date").alias("publish_date"),
                collapse_ws(F.col("content_body.headline")).alias("headline"),
                n("content_body.sections").alias("n_sections"),
                n("content_body.quotes").alias("n_quotes"),
                n("authors").alias("n_authors"),
                n("calls_to_action").alias("n_ctas"),
                n("ebook_structure.chapters").alias("n_chapters"),
            ).alias(prefix),
        )

    rules = facts(rules_records(spark, data_dir), "r")
    model = facts(records(spark, data_dir), "m")
    names = ["title", "content_type", "language", "publish_date", "headline",
             "n_sections", "n_quotes", "n_authors", "n_ctas", "n_chapters"]
    joined = rules.join(model, "source_key", "inner")
    per_field = joined.select(
        "source_key",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("field"), F.col(f"r.{n}").eqNullSafe(F.col(f"m.{n}")).alias("agree"))
            for n in names
        ])).alias("x"),
    )
    return per_field.groupBy(F.col("x.field").alias("field")).agg(
        F.countDistinct("source_key").alias("pages"),
        F.countDistinct(F.when(F.col("x.agree"), F.col("source_key"))).alias("agreeing"),
    ).withColumn("agreement", F.col("agreeing") / F.col("pages"))


# Privacy link, cookie banner and external script hosts of each archived page.
PAGE_COMPLIANCE_SQL = r"""
WITH latest AS (
  SELECT source_key, html FROM fetches
  WHERE status_code = 200 AND html IS NOT NULL AND length(html) > 0
  QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY fetched_at DESC, fetch_id DESC) = 1),
c AS (
  SELECT source_key, html,
         regexp_replace(regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', ' ', 'g'),
             '(?is)<script\b[^>]*>.*?</script\s*>', ' ', 'g'), '(?is)<style\b[^>]*>.*?</style\s*>', ' ', 'g') AS h
  FROM latest),
links AS (
  SELECT source_key, list_filter(
           list_transform(regexp_extract_all(h, '(?is)<a\b[^>]*>', 0),
                          lambda t: coalesce(nullif(regexp_extract(t, '(?is)\shref\s*=\s*"([^"]*)"', 1), ''),
                                             regexp_extract(t, '(?is)\shref\s*=\s*''([^'']*)''', 1))),
           lambda u: contains(lower(u), 'privacy')) AS hrefs,
         regexp_matches(h, '(?is)<[a-z][a-z0-9]*\b[^>]*\sid\s*=\s*["'']cookie-consent["'']') AS cookie,
         list_transform(regexp_extract_all(html, '(?is)<script\b[^>]*>', 0),
                        lambda t: coalesce(nullif(regexp_extract(t, '(?is)\ssrc\s*=\s*"([^"]*)"', 1), ''),
                                           regexp_extract(t, '(?is)\ssrc\s*=\s*''([^'']*)''', 1))) AS srcs
  FROM c)
SELECT source_key, hrefs[1] AS privacy_policy_url, cookie AS cookie_consent_required,
       list_sort(list_distinct(list_filter(list_transform(srcs,
           lambda s: CASE WHEN regexp_matches(trim(s), '(?i)^https?://') THEN nullif(lower(regexp_extract(trim(s), '(?i)^https?://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '') END),
           lambda x: x IS NOT NULL))) AS third_party_services
FROM links
"""


# Audio, video, frame and image elements with a source, in page order.
EMBEDDED_MEDIA_SQL = r"""
WITH latest AS (
  SELECT source_key, html FROM fetches
  WHERE status_code = 200 AND html IS NOT NULL AND length(html) > 0
  QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY fetched_at DESC, fetch_id DESC) = 1),
c AS (
  SELECT source_key,
         regexp_replace(regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', ' ', 'g'),
             '(?is)<script\b[^>]*>.*?</script\s*>', ' ', 'g'), '(?is)<style\b[^>]*>.*?</style\s*>', ' ', 'g') AS h
  FROM latest),
tags AS (
  SELECT source_key, list_filter(regexp_extract_all(h, '(?is)<(?:audio|video|iframe|img)\b[^>]*>', 0),
                                 lambda t: regexp_matches(t, '(?is)\ssrc\s*=\s*["'']')) AS ts
  FROM c),
items AS (SELECT source_key, unnest(ts) AS t, unnest(range(len(ts))) AS i FROM tags)
SELECT source_key, CAST(i AS INTEGER) AS position,
       CASE lower(regexp_extract(t, '^<\s*([A-Za-z0-9]+)', 1)) WHEN 'audio' THEN 'podcast' WHEN 'img' THEN 'image' ELSE 'video' END AS media_type,
       CASE WHEN regexp_matches(trim(replace(replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(t, '(?is)\ssrc\s*=\s*"') AND (NOT regexp_matches(t, '(?is)\ssrc\s*=\s*''') OR strpos(lower(t), ' src="') > 0) THEN regexp_extract(t, '(?is)\ssrc\s*=\s*"([^"]*)"', 1) WHEN regexp_matches(t, '(?is)\ssrc\s*=\s*''') THEN regexp_extract(t, '(?is)\ssrc\s*=\s*''([^'']*)''', 1) END, '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&copy;', '©'), '&middot;', '·'), '&nbsp;', chr(160)), '&amp;', '&')), '(?i)^https?://') THEN nullif(lower(regexp_extract(trim(replace(replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(t, '(?is)\ssrc\s*=\s*"') AND (NOT regexp_matches(t, '(?is)\ssrc\s*=\s*''') OR strpos(lower(t), ' src="') > 0) THEN regexp_extract(t, '(?is)\ssrc\s*=\s*"([^"]*)"', 1) WHEN regexp_matches(t, '(?is)\ssrc\s*=\s*''') THEN regexp_extract(t, '(?is)\ssrc\s*=\s*''([^'']*)''', 1) END, '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&copy;', '©'), '&middot;', '·'), '&nbsp;', chr(160)), '&amp;', '&')), '(?i)^https?://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '') END AS platform,
       replace(replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(t, '(?is)\stitle\s*=\s*"') AND (NOT regexp_matches(t, '(?is)\stitle\s*=\s*''') OR strpos(lower(t), ' title="') > 0) THEN regexp_extract(t, '(?is)\stitle\s*=\s*"([^"]*)"', 1) WHEN regexp_matches(t, '(?is)\stitle\s*=\s*''') THEN regexp_extract(t, '(?is)\stitle\s*=\s*''([^'']*)''', 1) END, '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&copy;', '©'), '&middot;', '·'), '&nbsp;', chr(160)), '&amp;', '&') AS title,
       replace(replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(t, '(?is)\ssrc\s*=\s*"') AND (NOT regexp_matches(t, '(?is)\ssrc\s*=\s*''') OR strpos(lower(t), ' src="') > 0) THEN regexp_extract(t, '(?is)\ssrc\s*=\s*"([^"]*)"', 1) WHEN regexp_matches(t, '(?is)\ssrc\s*=\s*''') THEN regexp_extract(t, '(?is)\ssrc\s*=\s*''([^'']*)''', 1) END, '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&copy;', '©'), '&middot;', '·'), '&nbsp;', chr(160)), '&amp;', '&') AS embed_url
FROM items
"""


# Author blocks of each archived page: name, job title, organization and bio spans.
AUTHOR_BLOCKS_SQL = r"""
WITH latest AS (
  SELECT source_key, html FROM fetches
  WHERE status_code = 200 AND html IS NOT NULL AND length(html) > 0
  QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY fetched_at DESC, fetch_id DESC) = 1),
c AS (
  SELECT source_key,
         regexp_replace(regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', ' ', 'g'),
             '(?is)<script\b[^>]*>.*?</script\s*>', ' ', 'g'), '(?is)<style\b[^>]*>.*?</style\s*>', ' ', 'g') AS h
  FROM latest),
blocks AS (
  SELECT source_key, regexp_extract_all(h, '(?is)<address\b[^>]*?\sclass\s*=\s*["''][^"'']*?\bauthor\b[^>]*>(.*?)</address\s*>', 1) AS bs
  FROM c),
items AS (SELECT source_key, unnest(bs) AS b, unnest(range(len(bs))) AS i FROM blocks)
SELECT source_key, CAST(i AS INTEGER) AS position, CASE WHEN regexp_matches(b, '(?is)<span\b[^>]*?\sclass\s*=\s*["''][^"'']*?\bname\b[^>]*>(.*?)</span\s*>') THEN nullif(trim(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(b, '(?is)<span\b[^>]*?\sclass\s*=\s*["''][^"'']*?\bname\b[^>]*>(.*?)</span\s*>', 1), '(?s)<[^>]*>', '', 'g'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&copy;', '©'), '&middot;', '·'), '&nbsp;', chr(160)), '&amp;', '&'), '[\s\x{a0}]+', ' ', 'g')), '') END AS name, CASE WHEN regexp_matches(b, '(?is)<span\b[^>]*?\sclass\s*=\s*["''][^"'']*?\btitle\b[^>]*>(.*?)</span\s*>') THEN nullif(trim(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(b, '(?is)<span\b[^>]*?\sclass\s*=\s*["''][^"'']*?\btitle\b[^>]*>(.*?)</span\s*>', 1), '(?s)<[^>]*>', '', 'g'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&copy;', '©'), '&middot;', '·'), '&nbsp;', chr(160)), '&amp;', '&'), '[\s\x{a0}]+', ' ', 'g')), '') END AS title, CASE WHEN regexp_matches(b, '(?is)<span\b[^>]*?\sclass\s*=\s*["''][^"'']*?\borg\b[^>]*>(.*?)</span\s*>') THEN nullif(trim(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(b, '(?is)<span\b[^>]*?\sclass\s*=\s*["''][^"'']*?\borg\b[^>]*>(.*?)</span\s*>', 1), '(?s)<[^>]*>', '', 'g'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&copy;', '©'), '&middot;', '·'), '&nbsp;', chr(160)), '&amp;', '&'), '[\s\x{a0}]+', ' ', 'g')), '') END AS organization, CASE WHEN regexp_matches(b, '(?is)<span\b[^>]*?\sclass\s*=\s*["''][^"'']*?\bbio\b[^>]*>(.*?)</span\s*>') THEN nullif(trim(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(b, '(?is)<span\b[^>]*?\sclass\s*=\s*["''][^"'']*?\bbio\b[^>]*>(.*?)</span\s*>', 1), '(?s)<[^>]*>', '', 'g'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&copy;', '©'), '&middot;', '·'), '&nbsp;', chr(160)), '&amp;', '&'), '[\s\x{a0}]+', ' ', 'g')), '') END AS bio
FROM items
"""

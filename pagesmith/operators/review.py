"""Extracted records judged: against records that people reviewed, and by the rules of the
extraction schema."""

from __future__ import annotations

from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from pagesmith.functions.html import decode_entities
from pagesmith.functions.text import collapse_ws
from pagesmith.operators.fields import article_text, rules_record
from pagesmith.schema import CONTENT_TYPES, MEDIA_TYPES, RECORD_FIELDS, RECORD_SCHEMA
from pagesmith.sources.archive import is_good_fetch

_METADATA = ["title", "language", "meta_description", "publish_date", "read_time", "categories", "tags", "content_type"]
_LISTS = ["authors", "calls_to_action", "related_content", "embedded_media"]
_COMPLIANCE = ["privacy_policy_url", "cookie_consent_required", "third_party_services"]
_ARTICLE = ["headline", "subheadline", "headings", "key_points", "body_text"]


def _plain(value: Column, dtype: DataType) -> Column:
    """The value with outer and repeated white space removed, and empty text and lists as null."""
    if isinstance(dtype, StringType):
        return F.nullif(collapse_ws(value), F.lit(""))
    if isinstance(dtype, ArrayType):
        return F.when(F.size(value) > 0, F.transform(value, lambda x: _plain(x, dtype.elementType)))
    if isinstance(dtype, StructType):
        return F.struct(*[_plain(value[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    return value


def _fields(record: str, article: Column) -> Column:
    """The compared fields of the record in struct column ``record``."""

    def part(path: str) -> Column:
        return F.col(f"{record}.{path}")

    chapters = F.transform(
        part("ebook_structure.chapters"),
        lambda c: F.struct(part("ebook_structure.ebook_title").alias("ebook_title"), c["chapter_number"].alias("chapter_number"),
                           c["chapter_title"].alias("chapter_title"), c["sections"].alias("sections")),
    )
    return F.struct(
        *[part(f"page_metadata.{f}").alias(f) for f in _METADATA],
        *[part(f).alias(f) for f in _LISTS],
        part("content_body.quotes").alias("quotes"),
        chapters.alias("chapters"),
        *[part(f"compliance.{f}").alias(f) for f in _COMPLIANCE],
        *[article[f].alias(f) for f in _ARTICLE],
    )


def _reviewed_article(record: str) -> Column:
    """A reviewed record's article, its sections run together; nulls are skipped."""
    sections = F.col(f"{record}.content_body.sections")
    return F.struct(
        F.col(f"{record}.content_body.headline").alias("headline"),
        F.col(f"{record}.content_body.subheadline").alias("subheadline"),
        F.array_compact(sections["heading"]).alias("headings"),
        F.array_compact(F.flatten(F.array_compact(sections["key_points"]))).alias("key_points"),
        F.array_join(sections["body_text"], " ").alias("body_text"),
    )


def field_accuracy(reviews: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per record field and reviewed content type: reviews, reviews that the rules agree with
    on the reviewed fetch's HTML, and their share. Reviews of fetches without HTML are left out."""
    branches = [c for c in reviews.columns if c not in ("fetch_id", "source_key", "reviewer", "reviewed_at")]
    held = fetches.where(F.length("html") > 0).select("fetch_id", "url", "html")
    pages = reviews.select("fetch_id", "source_key", F.struct(*branches).alias("given")).join(held, "fetch_id")
    found = rules_record(pages.withColumn("article", article_text(F.col("html"))))
    made = F.struct(*[F.col(b) for b in branches])
    both = found.withColumn("made", made).select(
        _fields("given", _reviewed_article("given")).alias("given"), _fields("made", F.col("article")).alias("made")
    )
    found = both.select(F.col("given.content_type").alias("content_type"), F.explode(_compared(both)).alias("r"))
    return (
        found.groupBy(F.col("r.field").alias("field"), "content_type")
        .agg(F.count(F.lit(1)).alias("reviewed"), F.count_if("r.same").alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("reviewed"))
    )


def _compared(both: DataFrame) -> Column:
    """For each field of the structs ``given`` and ``made`` whether they agree."""
    right = [
        F.struct(
            F.lit(f.name).alias("field"),
            _plain(F.col(f"given.{f.name}"), f.dataType).eqNullSafe(_plain(F.col(f"made.{f.name}"), f.dataType)).alias("same"),
        )
        for f in both.schema["given"].dataType.fields
    ]
    return F.array(*right)


def _resolved(url: Column, base: Column) -> Column:
    """An address as a browser on page ``base`` reads it; one that cannot be read stays."""

    def run(urls: pa.Array, bases: pa.Array) -> pa.Array:
        def full(url: str | None, base: str | None) -> str | None:
            try:
                return url and urljoin(base or "", url.strip())
            except ValueError:
                return url

        return pa.array(map(full, urls.to_pylist(), bases.to_pylist()), pa.string())

    return F.arrow_udf(run, "string")(url, base)


def record_accuracy(reviews: DataFrame, fetches: DataFrame, made: DataFrame) -> DataFrame:
    """Per model endpoint and record field: pairs of a review and a model's record of the same
    page and run, pairs that agree, and their share.

    ``made`` holds staged records; identical ones count once. Third-party services are
    compared as a set and privacy policy links as full addresses."""
    seen = fetches.select("fetch_id", "run_id", "url").distinct()
    given = reviews.select("fetch_id", "source_key", F.struct(*RECORD_FIELDS).alias("given")).join(seen, "fetch_id")
    records = made.distinct().select(
        F.col("_pipeline.source_key").alias("source_key"), F.col("_pipeline.run_id").alias("run_id"),
        F.col("_pipeline.model_endpoint").alias("endpoint"), F.struct(*RECORD_FIELDS).alias("made"),
    )
    pairs = given.join(records, ["source_key", "run_id"]).withColumns({
        f"{side}_link": _resolved(F.col(f"{side}.compliance.privacy_policy_url"), F.col("url")) for side in ("given", "made")
    })

    def fields(side: str) -> Column:
        services = F.array_sort(F.array_distinct(_plain(F.col(f"{side}.compliance.third_party_services"), ArrayType(StringType()))))
        found = _fields(side, _reviewed_article(side))
        return found.withField("third_party_services", services).withField("privacy_policy_url", F.col(f"{side}_link"))

    both = pairs.select("endpoint", fields("given").alias("given"), fields("made").alias("made"))
    return (
        both.select("endpoint", F.explode(_compared(both)).alias("r"))
        .groupBy("endpoint", F.col("r.field").alias("field"))
        .agg(F.count(F.lit(1)).alias("compared"), F.count_if("r.same").alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("compared"))
    )


#: What the extraction prompt demands of single values; null is always allowed.
_VALUE_RULES = {
    "page_metadata.language": lambda v: F.rlike(v, F.lit(r"^[a-z]{2}\z")),
    "page_metadata.publish_date": lambda v: F.rlike(v, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")) & v.try_cast("date").isNotNull(),
    "page_metadata.content_type": lambda v: v.isin(CONTENT_TYPES),
    "embedded_media.media_type": lambda v: v.isin(MEDIA_TYPES),
}


def _breaks(value: Column, dtype: DataType, path: str) -> Column | None:
    """What breaks the schema in a value and below it, as an array; null if nothing can."""
    broken = lambda v: F.array(F.struct(F.lit(path).alias("field"), v.cast("string").alias("value")))
    none = F.array().cast("array<struct<field:string,value:string>>")
    if isinstance(dtype, StructType):
        parts = [b for f in dtype.fields if (b := _breaks(value[f.name], f.dataType, f"{path}.{f.name}".lstrip("."))) is not None]
        return F.when(value.isNotNull(), F.concat(*parts)).otherwise(none) if parts else None
    if isinstance(dtype, ArrayType):
        within = _breaks(F.lit(None).cast(dtype.elementType), dtype.elementType, path)
        below = none if within is None else F.flatten(F.transform(value, lambda x: _breaks(x, dtype.elementType, path)))
        return F.when(value.isNull(), broken(F.lit(None))).otherwise(below)
    if path in _VALUE_RULES:
        return F.when(value.isNotNull() & ~_VALUE_RULES[path](value), broken(value)).otherwise(none)
    return None


def schema_breaks(records: DataFrame) -> DataFrame:
    """Each distinct value of a page's record that breaks the extraction schema: a language,
    date or type written otherwise than the prompt demands, and null in place of a list.
    Of records that share the value, the greatest endpoint name is given."""
    whole = F.struct(*RECORD_FIELDS)
    found = records.select("_pipeline", F.explode(_breaks(whole, RECORD_SCHEMA, "")).alias("b"))
    return found.groupBy(F.col("_pipeline.source_key").alias("source_key"), F.col("b.field").alias("field"), F.col("b.value").alias("value")).agg(
        F.max("_pipeline.model_endpoint").alias("model_endpoint")
    )


#: Parts of a record whose text must be the page's own wording, and fields in them that need not be.
_COPIED = ("authors", "content_body", "ebook_structure", "calls_to_action", "related_content")
_NOT_COPIED = ("cta_url", "url", "content_type")


def _texts(value: Column, dtype: DataType, path: str) -> Column | None:
    """All text in a value with its path, as an array; null if the type holds none."""
    if isinstance(dtype, StringType):
        return F.array(F.struct(F.lit(path).alias("field"), value.alias("value")))
    if isinstance(dtype, StructType):
        parts = [_texts(value[f.name], f.dataType, f"{path}.{f.name}") for f in dtype.fields if f.name not in _NOT_COPIED]
        return F.concat(*[p for p in parts if p is not None])
    if isinstance(dtype, ArrayType):
        return F.coalesce(F.flatten(F.transform(value, lambda x: _texts(x, dtype.elementType, path))), F.array())
    return None


def _squeezed(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)\s+", "")


def invented_text(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Text of each page's record that the page, as last fetched before the extraction, does
    not contain; white space is ignored. ``page_cut`` tells that the HTML has no end, so the
    text may have been lost with it. Records without such a fetch are left out.

    ``records`` has ``extracted_at``. The fetch is chosen on narrow columns; only then is its
    HTML joined."""
    good = fetches.where(is_good_fetch())
    texts = [_texts(F.col(part), RECORD_SCHEMA[part].dataType, part) for part in _COPIED]
    title = F.array(F.struct(F.lit("page_metadata.title").alias("field"), F.col("page_metadata.title").alias("value")))
    kept = records.select(
        F.col("_pipeline.source_key").alias("source_key"), "extracted_at",
        F.array_distinct(F.filter(F.concat(title, *texts), lambda t: t["value"].isNotNull())).alias("texts"),
    )
    seen = (
        kept.select("source_key", "extracted_at").distinct()
        .join(good.select("source_key", "fetched_at", "fetch_id"), "source_key")
        .where(F.col("fetched_at") <= F.col("extracted_at"))
        .groupBy("source_key", "extracted_at").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("f"))
        .select("source_key", "extracted_at", "f.*")
    )
    html = good.select("source_key", "fetched_at", "fetch_id", "html")
    both = kept.join(seen.join(html, ["source_key", "fetched_at", "fetch_id"]), ["source_key", "extracted_at"])
    shown = F.regexp_replace("html", r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)", " ")
    page = _squeezed(decode_entities(F.regexp_replace(shown, r"(?s)<[^>]*>", "")))
    # as a lambda's argument the page's text is made once, not for each value
    missing = F.transform(F.array(page), lambda p: F.filter("texts", lambda t: ~F.contains(p, _squeezed(t["value"]))))
    cut = ~F.rlike("html", F.lit(r"(?i)</html\s*>"))
    return both.select("source_key", F.explode(F.flatten(missing)).alias("t"), "fetch_id", cut.alias("page_cut")).select(
        "source_key", "t.field", "t.value", "fetch_id", "page_cut"
    ).distinct()

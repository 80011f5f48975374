"""The one declared shape of an extraction record.

Every other description of the record is derived from ``RECORD_SCHEMA``: the schema
text in the extraction prompt, the reply parser, the staging reader and the typed
empty tables. Nothing is inferred from data.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

S = T.StringType()


def _arr(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAGE_METADATA = _struct(
    ("source_url", S), ("title", S), ("language", S), ("meta_description", S),
    ("publish_date", S), ("read_time", S), ("content_type", S),
    ("categories", _arr(S)), ("tags", _arr(S)),
)
AUTHOR = _struct(("name", S), ("title", S), ("organization", S), ("bio", S))
SECTION = _struct(("heading", S), ("body_text", S), ("key_points", _arr(S)))
QUOTE = _struct(("text", S), ("speaker", S), ("speaker_title", S))
CONTENT_BODY = _struct(
    ("headline", S), ("subheadline", S), ("sections", _arr(SECTION)), ("quotes", _arr(QUOTE)),
)
CHAPTER = _struct(("chapter_number", T.IntegerType()), ("chapter_title", S), ("sections", _arr(S)))
EBOOK_STRUCTURE = _struct(("ebook_title", S), ("chapters", _arr(CHAPTER)))
CTA = _struct(("cta_text", S), ("cta_url", S), ("cta_context", S))
RELATED = _struct(("title", S), ("url", S), ("description", S), ("content_type", S))
MEDIA = _struct(("media_type", S), ("platform", S), ("title", S), ("embed_url", S))
COMPLIANCE = _struct(
    ("privacy_policy_url", S), ("cookie_consent_required", T.BooleanType()),
    ("third_party_services", _arr(S)),
)
PIPELINE = _struct(("source_key", S), ("extraction_timestamp", S), ("model_endpoint", S), ("run_id", S))

# What a model is asked to return for one page.
RECORD_SCHEMA = _struct(
    ("page_metadata", PAGE_METADATA),
    ("authors", _arr(AUTHOR)),
    ("content_body", CONTENT_BODY),
    ("ebook_structure", EBOOK_STRUCTURE),
    ("calls_to_action", _arr(CTA)),
    ("related_content", _arr(RELATED)),
    ("embedded_media", _arr(MEDIA)),
    ("compliance", COMPLIANCE),
)

# A staged record: the model's record plus the lineage stamped by the writer.
STAGED_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("_pipeline", PIPELINE, True)])

RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]

# The five page types and three media types a record may name.
CONTENT_TYPES = ["blog_post", "ebook_toc", "article", "podcast", "report"]
MEDIA_TYPES = ["podcast", "video", "image"]

_HINTS = {
    "language": "ISO 639-1 code",
    "publish_date": "YYYY-MM-DD",
    "content_type": " | ".join(CONTENT_TYPES),
    "media_type": " | ".join(MEDIA_TYPES),
}


def _example(dt: T.DataType, name: str = "") -> object:
    if isinstance(dt, T.StructType):
        return {f.name: _example(f.dataType, f.name) for f in dt.fields}
    if isinstance(dt, T.ArrayType):
        return [_example(dt.elementType, name)]
    if isinstance(dt, T.IntegerType):
        return "integer"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "string" + (f" ({_HINTS[name]})" if name in _HINTS else "") + " or null"


def schema_text() -> str:
    """The record shape as an annotated JSON example, for the extraction prompt."""
    return json.dumps(_example(RECORD_SCHEMA), indent=2)


def extraction_prompt() -> str:
    """System prompt for model extraction, written from the declared schema: its shape, and
    what the reply parser accepts for each kind of value in it."""
    return (
        "You are given the address and the raw HTML of a web page. Describe the page as one JSON object "
        "that a program will parse against this shape:\n\n" + schema_text() + "\n\n"
        "Every key of the shape must be there. A text is the page's own wording, or null where the page has none; "
        "a list may be empty but not null; an integer or boolean is not put in quotes. "
        f"content_type is one of {', '.join(CONTENT_TYPES)}, judged by the page's layout, and media_type is one of "
        f"{', '.join(MEDIA_TYPES)}. The program reads your whole answer, so write nothing before or after the object."
    )

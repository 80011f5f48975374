"""HTML column expressions built on Java regular expressions.

Pages are conventional markup, not XML: tags may be upper-case, attributes single- or
double-quoted, ``<p>`` left unclosed and the document cut off. The helpers here cover
that markup without a parser, so every rule stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named and numeric entities decoded in text, with ``&amp;`` last so that an escaped
# entity such as ``&amp;lt;`` becomes ``&lt;`` and not ``<``.
ENTITIES = [
    ("&quot;", '"'),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&#39;", "'"),
    ("&copy;", "©"),
    ("&middot;", "·"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
]

# Quoted attribute value: group 1 is the quote, group 2 the value.
_QUOTED = r"""\s*=\s*(["'])(.*?)\1"""


def strip_noise(html: Column) -> Column:
    """Drop comments, scripts and styles, whose text may look like markup."""
    x = F.regexp_replace(html, r"(?s)<!--.*?-->", " ")
    x = F.regexp_replace(x, r"(?is)<script\b[^>]*>.*?</script\s*>", " ")
    return F.regexp_replace(x, r"(?is)<style\b[^>]*>.*?</style\s*>", " ")


def decode_entities(text: Column) -> Column:
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def clean_text(fragment: Column) -> Column:
    """Tags removed, entities decoded, white-space runs collapsed, trimmed, empty as null."""
    text = decode_entities(F.regexp_replace(fragment, r"(?s)<[^>]*>", ""))
    text = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    return F.nullif(text, F.lit(""))


def has_class(word: str) -> str:
    """Lookahead, used right after a tag name, for a class attribute containing ``word``."""
    return r"""(?=[^>]*?\sclass\s*=\s*["'][^"']*?\b""" + word + r"""\b)"""


def elements(html: Column, tag: str, class_word: str | None = None) -> Column:
    """Inner markup of every complete ``tag`` element (closing tag present), in page order."""
    cls = has_class(class_word) if class_word else ""
    pattern = rf"(?is)<{tag}\b{cls}[^>]*>(.*?)</{tag}\s*>"
    return F.regexp_extract_all(html, F.lit(pattern), 1)


def first_element(html: Column, tag: str, class_word: str | None = None) -> Column:
    """Inner markup of the first complete ``tag`` element, or null."""
    cls = has_class(class_word) if class_word else ""
    pattern = rf"(?is)<{tag}\b{cls}[^>]*>(.*?)</{tag}\s*>"
    return F.when(html.rlike(pattern), F.regexp_extract(html, pattern, 1))


def open_tags(html: Column, tag_alternation: str) -> Column:
    """Every complete opening tag of the given names, e.g. ``meta`` or ``audio|img``."""
    return F.regexp_extract_all(html, F.lit(rf"(?is)<(?:{tag_alternation})\b[^>]*>"), 0)


def attr(tag: Column, name: str) -> Column:
    """Raw value of attribute ``name`` in an opening tag, or null when absent."""
    pattern = rf"(?is)\s{name}{_QUOTED}"
    return F.when(tag.rlike(pattern), F.regexp_extract(tag, pattern, 2))


def tag_name(tag: Column) -> Column:
    return F.lower(F.regexp_extract(tag, r"^<\s*([A-Za-z0-9]+)", 1))


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute http(s) URL, else null."""
    absolute = F.trim(url).rlike(r"(?i)^https?://")
    host = F.try_parse_url(F.trim(url), F.lit("HOST"))
    return F.when(absolute, F.nullif(F.lower(host), F.lit("")))


# A paragraph ends at ``</p>`` or, when left unclosed, where the next block starts or
# its container closes. Only ``<`` positions are tested, with possessive quantifiers,
# so scanning a paragraph is linear in its length.
_BLOCKS = (
    "p|h[1-6]|ul|ol|li|div|blockquote|aside|nav|footer|section|article|address|table"
    "|cite|figure|body|html"
)
_PARA_BODY = rf"((?:[^<]++|<(?!/?(?:{_BLOCKS})\b))*+)"


def paragraphs(fragment: Column, class_word: str | None = None) -> Column:
    """Inner markup of every ``<p>`` in the fragment, closed or not, in order."""
    cls = has_class(class_word) if class_word else ""
    return F.regexp_extract_all(fragment, F.lit(rf"(?is)<p\b{cls}[^>]*>{_PARA_BODY}"), 1)


def outer_elements(html: Column, tag: str, class_word: str | None = None) -> Column:
    """Every complete ``tag`` element with its opening tag, in page order."""
    cls = has_class(class_word) if class_word else ""
    return F.regexp_extract_all(html, F.lit(rf"(?is)<{tag}\b{cls}[^>]*>.*?</{tag}\s*>"), 0)


def opening_tag(element: Column) -> Column:
    return F.regexp_extract(element, r"^<[^>]*>", 0)


def inner(element: Column, tag: str) -> Column:
    return F.regexp_extract(element, rf"(?is)^<[^>]*>(.*)</{tag}\s*>$", 1)

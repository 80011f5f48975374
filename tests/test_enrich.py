"""Offline enrichment against a plain-Python reading of the same rules."""

import json
import re
from collections import Counter

from pagesmith.operators import enrich
from pagesmith.session import read_table
from pagesmith.sources.staging import current_records

EDGE = r"(?<![^\W_]){}(?![^\W_])"


def _count(text, term, flags=0):
    return len(re.findall(EDGE.format(re.escape(term)), text, flags))


def _records(spark, data_dir):
    return current_records(read_table(spark, data_dir, "staged_records"))


def _bodies(r, sep):
    secs = (r.content_body.sections if r.content_body else None) or []
    return sep.join(s.body_text for s in secs if s.body_text is not None)


def _summary(text, n):
    t = " ".join(text.split())
    if not t:
        return None, 0
    sentences = re.split(r"(?<=[.!?。]) ", t)
    total, k = 0, 0
    for s in sentences:
        total += len(s.split(" "))
        if total > n:
            break
        k += 1
    out = " ".join(sentences[:k]) if k else " ".join(sentences[0].split(" ")[:n])
    return out, len(out.split())


def test_summarize(spark, mid_dir):
    recs = _records(spark, mid_dir)
    for n in (100, 7):
        expected = Counter((r._pipeline.source_key, *_summary(_bodies(r, " "), n)) for r in recs.collect())
        got = Counter((r.source_key, r.summary, r.word_count) for r in enrich.ai_summarize(recs, n).collect())
        assert got == expected

"""Text helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def collapse_ws(text: Column) -> Column:
    """White-space runs (any script) collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))

"""Column helpers for DataFrame-only operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with new columns that are evaluated once for each row. The optimizer copies a
    projected expression to wherever its column is used, filters included; it moves
    nothing across a generator, so these go through one."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once: it becomes a lambda's argument, where a
    repeated expression inside a lambda would be evaluated for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)

"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = [
    "manifest", "fetches", "staged_records", "model_replies", "model_calls",
    "call_payloads", "endpoints", "lexicon", "topic_labels", "pages", "payload_logging_history",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if v is pd.NA:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.itertuples(index=False))


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    s = spark_df.toPandas()
    assert list(s.columns) == list(duck_df.columns)
    a, b = rows(s), rows(duck_df)
    only_spark, only_duck = a - b, b - a
    assert not only_spark and not only_duck, (
        f"only in Spark: {list(only_spark.elements())[:3]}; only in SQL: {list(only_duck.elements())[:3]}"
    )

"""Readers for the service's raw tables, with the de-duplication each one promises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesmith.session import read_table


def distinct_calls(model_calls: DataFrame) -> DataFrame:
    """The usage log with redelivered rows collapsed.

    Redeliveries of a call are identical rows, so a whole-row ``distinct`` removes them:
    it hashes every column (a hot caller or page spreads over all partitions) and drops
    copies map-side before the shuffle.
    """
    return model_calls.distinct()


def calls(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The de-duplicated call log, optionally only ``columns`` (plus ``request_id``).

    Copies of a call are identical in every column, so de-duplicating the chosen
    columns with the request id gives the same calls while the scan reads only them."""
    df = read_table(spark, data_dir, "model_calls")
    if columns is not None:
        df = df.select("request_id", *[c for c in columns if c != "request_id"])
    return distinct_calls(df)


def payloads(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Logged payloads, one row per request (redeliveries are identical), optionally
    only ``columns`` (plus ``request_id``)."""
    df = read_table(spark, data_dir, "call_payloads")
    if columns is not None:
        df = df.select("request_id", *[c for c in columns if c != "request_id"])
    return df.distinct()


def endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "endpoints")

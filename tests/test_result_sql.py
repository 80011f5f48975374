"""Every job with a SQL statement of its result returns exactly what the SQL states, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from pagesmith.plans import pages, records, usage


def _as_instants(df):
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    return df.select(
        *[F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name) for f in df.schema.fields]
    )


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from tests.compare import rows

    jobs = [usage.usage_report, records.extracted_pages, usage.rate_limit_audit, usage.caller_sessions, usage.late_log_rows]
    try:
        for job in jobs:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            utc = rows(_as_instants(job(spark, small_dir)).toPandas())
            spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
            local = rows(_as_instants(job(spark, small_dir)).toPandas())
            assert utc == local, job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

"""The raw-HTML archive: each page's latest good fetch, kept byte for byte.

Extraction reads the archive instead of the network, so it can be rerun at will.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_COLUMNS = ["source_key", "url", "fetch_id", "run_id", "fetched_at", "n_chars", "html"]


def is_good_fetch() -> Column:
    """A good fetch answered 200 with non-empty HTML."""
    return (F.col("status_code") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)


def latest_good_fetch(fetches: DataFrame) -> DataFrame:
    """One row per ``source_key``: its good fetch with the greatest ``fetched_at``, then the
    greatest ``fetch_id``. Adds ``n_chars`` (code points of the HTML).

    ``max_by`` is a plain aggregate, so each map task keeps only its newest fetch per key
    before the shuffle: HTML crosses the network once per key and task, and a key with a
    huge number of fetches does not pile up in one task.
    """
    good = fetches.where(is_good_fetch())
    newest = good.groupBy("source_key").agg(
        F.max_by(
            F.struct("url", "fetch_id", "run_id", "fetched_at", "html"),
            F.struct("fetched_at", "fetch_id"),
        ).alias("f")
    )
    return newest.select(
        "source_key", "f.url", "f.fetch_id", "f.run_id", "f.fetched_at",
        F.length("f.html").alias("n_chars"), "f.html",
    )


def write_archive(archive: DataFrame, path: str) -> DataFrame:
    """Write the archive as Parquet partitioned by run and read it back."""
    archive.select(*ARCHIVE_COLUMNS).write.mode("overwrite").partitionBy("run_id").parquet(path)
    return read_archive(archive.sparkSession, path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)


def archived_pages(fetches: DataFrame) -> DataFrame:
    """``(source_key, url, html)`` of each page's latest good fetch: the input of extraction.

    Extraction is CPU work per page, so the pages are spread over a fixed number of
    partitions (at least the cluster's parallelism and the shuffle width) instead of
    the few large ones that size-based coalescing would make of them."""
    spark = fetches.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return latest_good_fetch(fetches).select("source_key", "url", "html").repartition(n, "source_key")

"""The raw-HTML archive kept current as fetch results stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.sources.archive import is_good_fetch
from pagesmith.streaming.common import compacted_view, run_until_caught_up, stream_home, stream_table, write_batch

ENTRY_SCHEMA = "source_key string, url string, fetch_id bigint, run_id string, fetched_at timestamp, n_chars int, html string"


def newest_entries(rows: DataFrame) -> DataFrame:
    """Per key, the good fetch with the greatest ``fetched_at``, then ``fetch_id``."""
    order = F.struct("fetched_at", "fetch_id")
    best = rows.groupBy("source_key").agg(
        F.max_by(F.struct("url", "fetch_id", "run_id", "fetched_at", "n_chars", "html"), order).alias("e")
    )
    return best.select("source_key", "e.url", "e.fetch_id", "e.run_id", "e.fetched_at", "e.n_chars", "e.html")


def fetch_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive by page key as fetches arrive.

    Each micro-batch writes its newest good fetch per key as an upsert; the archive is
    the newest entry per key over all upserts, so an older fetch arriving late never
    replaces a newer one, whatever the arrival order."""
    home = stream_home(spark, "fetch_archive", data_dir)
    upserts = f"{home}/upserts"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        good = df.where(is_good_fetch()).withColumn("n_chars", F.length("html"))
        write_batch(newest_entries(good), upserts, batch_id)

    stream = stream_table(spark, data_dir, "fetches")
    run_until_caught_up(stream, on_batch, f"{home}/checkpoint", output_mode="append")
    archive = compacted_view(spark, upserts, ENTRY_SCHEMA, lambda rows: newest_entries(rows.drop("batch_id")))
    return archive.drop("html")

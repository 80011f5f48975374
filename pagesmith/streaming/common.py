"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.session import path_exists, work_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The raw table ``name`` read as a file stream (its files in ``data_dir``), with
    the schema taken from the files."""
    path = os.path.join(data_dir, f"{name}.parquet")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_home(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder for one job's checkpoint and tables, distinct per input folder."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return work_path(spark, "streams", job, tag)


def run_until_caught_up(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "update") -> None:
    """Process everything available now through ``batch_fn``, then stop. Progress is in
    ``checkpoint``, so the next run starts where this one ended."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<id>``; replaying the batch after
    a restart replaces that folder, so no row is written twice."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All written batches (with ``batch_id``), or an empty frame when none exist yet."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("int"))


def compacted_view(spark: SparkSession, updates: str, schema, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current table of an update log, read from its newest snapshot plus the batches
    after it, and snapshotted again when new batches exist.

    ``reduce`` turns rows with a ``batch_id`` into the current rows (newest per key);
    a snapshot keeps that result under ``<updates>_snapshots/upto=<last batch>``, so a
    later read prunes every batch folder it already covers instead of reading them all."""
    snaps = f"{updates}_snapshots"
    batches = read_batches(spark, updates, schema)
    last = batches.agg(F.max("batch_id")).first()[0]
    snap = spark.read.parquet(snaps) if path_exists(spark, snaps) else None
    upto = snap.agg(F.max("upto")).first()[0] if snap else None
    if upto is not None:
        base = snap.where(F.col("upto") == upto).drop("upto").withColumn("batch_id", F.lit(upto).cast("int"))
        rows = base.unionByName(batches.where(F.col("batch_id") > upto), allowMissingColumns=True)
    else:
        rows = batches
    current = reduce(rows)
    if last is not None and (upto is None or last > upto):
        current.write.mode("overwrite").parquet(f"{snaps}/upto={last}")
        return spark.read.parquet(f"{snaps}/upto={last}")
    return current

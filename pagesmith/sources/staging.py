"""The JSON staging area: one record per extracted page, with lineage.

Records are written as JSON Lines, one folder per run, and read back with the declared
``STAGED_SCHEMA`` (never inferred). Re-extracting a key adds a newer record;
``current_records`` resolves each key to its newest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.functions.timeutil import utc_text_time
from pagesmith.schema import STAGED_SCHEMA

def _key():
    return F.col("_pipeline.source_key")


def extraction_time() -> Column:
    """``_pipeline.extraction_timestamp`` read as a UTC instant (a trailing Z is ignored)."""
    return utc_text_time(F.col("_pipeline.extraction_timestamp"))


def record_digest() -> Column:
    """A record's digest, the same for identical records only. Removing copies by it needs no
    shuffle of whole records where a report reads few of their columns."""
    fields = [F.col(f.name) for f in STAGED_SCHEMA.fields]
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)


def current_records(staged: DataFrame) -> DataFrame:
    """Per ``_pipeline.source_key``, the records with the greatest extraction time, then
    the greatest run id. Byte-identical records count once; distinct records that are
    still tied all stay. Adds ``extracted_at``.

    The newest (time, run) per key is found with a partially aggregated ``groupBy``, so
    a key holding a large share of the rows is pre-reduced on every map task instead of
    landing in one window partition; the join back is an equi-join the adaptive planner
    can split when one key is hot.
    """
    recs = staged.withColumn("extracted_at", extraction_time())
    newest = recs.groupBy(_key().alias("_nk")).agg(
        F.max(F.struct(F.col("extracted_at").alias("t"), F.col("_pipeline.run_id").alias("r"))).alias("_nv")
    )
    joined = recs.join(
        newest,
        _key().eqNullSafe(F.col("_nk"))
        & F.col("extracted_at").eqNullSafe(F.col("_nv.t"))
        & F.col("_pipeline.run_id").eqNullSafe(F.col("_nv.r")),
        "inner",
    )
    return joined.drop("_nk", "_nv").withColumn("_copy", record_digest()).dropDuplicates(["_copy"]).drop("_copy")


def load_staged(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read staged JSON with the declared schema. ``multiline`` reads one pretty-printed
    document per file."""
    return (
        spark.read.schema(STAGED_SCHEMA)
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .json(path)
    )


def stage_json(records: DataFrame, path: str, run_id: str) -> str:
    """Write records of one run as JSON Lines under ``<path>/run_id=<run_id>``.

    Writing the same run again replaces its folder, so a rerun never duplicates records;
    other runs are untouched. Null fields are written out, so the files carry every field.
    """
    target = f"{path.rstrip('/')}/run_id={run_id}"
    (
        records.select(*[f.name for f in STAGED_SCHEMA.fields])
        .write.mode("overwrite")
        .option("ignoreNullFields", False)
        .json(target)
    )
    return target

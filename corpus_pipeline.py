"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those that it
keeps, with the same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.llm import packing, quality, secrets, simhash
from pagesmith.llm.columns import computed
from pagesmith.session import checkpointed, read_table, work_path


def _set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns a stage reads, and all columns beside them under names of their own, so
    that none can clash with what the stage adds."""
    return docs.select(*needed, *[F.col(f"`{c}`").alias(f"_own_{i}") for i, c in enumerate(docs.columns)])


def _restored(docs: DataFrame, result: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` from ``result``, those in ``new`` replaced."""
    return result.select(*[new.get(c, F.col(f"_own_{i}")).alias(c) for i, c in enumerate(docs.columns)])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the adaptive quality rules keep."""
    signalled = quality.with_signals(_set_aside(docs, "text", "lang", "source"))
    limits = checkpointed(quality.thresholds(signalled))
    return _restored(docs, quality.judged(signalled, limits).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each(docs, shingle_words=3, max_bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their text replaced by a mask and ``n_chars`` anew."""
    found = secrets.with_spans(_set_aside(docs, "text"))
    spans = computed(found, _spans=secrets.all_spans(secrets.cutoffs(found)))
    row = computed(spans, _text=secrets.masked(F.col("text"), F.col("_spans")))
    return _restored(docs, row, text=F.col("_text"), n_chars=F.length("_text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 2,048."""
    return packing.pack(docs, length=2048, end_id=1)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written below the shared
    folder before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "pipeline", name.replace(" ", "_"), fresh=True)
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs

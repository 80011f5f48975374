import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_over_the_odd_tables(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).withColumns({"signals": F.lit(1), "known": F.lit(2)})
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, odd_dir)
        result.write.parquet(path := str(tmp_path / name))
        kept = spark.read.parquet(path)
        if name != "packing":
            assert kept.columns == docs.columns and 0.7 * before < kept.count() <= before
            docs = kept
    assert docs.where("text rlike 'AKIA[A-Z0-9]{16}'").count() == 0
    assert kept.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()

"""Learned classifiers over pages, with Spark ML pipelines.

Both classifiers are trained on four fifths of the labelled keys (a fixed hash split)
and scored on the held-out fifth; the fitted pipeline is saved for reuse and the
held-out accuracy is reported with the predictions. Features are computed with JVM
expressions, so training and scoring stay distributed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.operators.enrich import page_text
from pagesmith.operators.lexicon import label_hits, term_table, text_key, with_term_hits
from pagesmith.session import stored

HOLDOUT_FOLDS = 5


def holdout(key: Column) -> Column:
    """True for the held-out fifth of keys (a stable hash split)."""
    return F.pmod(F.xxhash64(key), F.lit(HOLDOUT_FOLDS)) == 0


@dataclass
class Trained:
    model: PipelineModel
    holdout_accuracy: float | None
    n_train: int
    n_holdout: int


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    scorer = PipelineModel([s for s in model.stages if not isinstance(s, StringIndexerModel)])
    scored = scorer.transform(df)
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels).transform(scored)


def train_and_predict(features: DataFrame, labels: DataFrame, pipeline: Pipeline,
                      extra_train: DataFrame | None = None) -> tuple[Trained, DataFrame]:
    """Fit ``pipeline`` on the labelled keys outside the held-out fifth, score that fifth,
    and predict every row of ``features``. ``labels`` has ``source_key, label_text``;
    ``extra_train`` (same columns as the labelled features, plus ``weight``) adds
    weighted training rows that are never scored."""
    labelled = features.join(labels, "source_key", "inner")
    train = labelled.where(~holdout(F.col("source_key"))).withColumn("weight", F.lit(1.0))
    if extra_train is not None:
        train = train.unionByName(extra_train.select(*train.columns))
    test = labelled.where(holdout(F.col("source_key")))
    model = pipeline.fit(train)
    acc = _predict(model, test).select(F.avg((F.col("predicted") == F.col("label_text")).cast("double"))).first()[0]
    trained = Trained(model, acc, train.count(), test.count())
    return trained, _predict(model, features).select("source_key", "predicted")


def save(trained: Trained, path: str) -> None:
    """Save the fitted pipeline and its held-out metrics (JSON) below ``path``."""
    trained.model.write().overwrite().save(f"{path}/model")
    metrics = {"holdout_accuracy": trained.holdout_accuracy, "n_train": trained.n_train, "n_holdout": trained.n_holdout}
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/metrics"
    )


def topic_features(records: DataFrame, lexicon: DataFrame, labels: list[str]) -> DataFrame:
    """Per current record: ``source_key`` and one keyword-hit count per topic label, over
    the page's title, headline and section bodies."""
    staged = records.select(F.col("_pipeline.source_key").alias("source_key"), F.lower(page_text()).alias("text"))
    rows = with_term_hits(stored(staged.withColumn("key", text_key(F.col("text")))), term_table(lexicon, "topic", lower=True), False)
    return rows.select("source_key", *[label_hits(F.lit(label)).cast("double").alias(f"hits_{i}") for i, label in enumerate(labels)])


def topic_shares(features: DataFrame, n_labels: int) -> DataFrame:
    """Each topic's share of a page's keyword hits (0 when the page has none), which
    makes pages of any length comparable."""
    total = sum((F.col(f"hits_{i}") for i in range(n_labels)), F.lit(0.0))
    shares = [
        F.when(total > 0, F.col(f"hits_{i}") / total).otherwise(F.lit(0.0)).alias(f"share_{i}") for i in range(n_labels)
    ]
    return features.select("*", *shares)


def keyword_pseudo_labels(features: DataFrame, labels: list[str], min_share: float = 0.6,
                          weight: float = 0.3) -> DataFrame:
    """Training rows for pages whose keyword hits point clearly at one topic (its share
    at least ``min_share``), labelled with that topic at a lower ``weight``; they keep the
    model sensible for topics with few or no human labels."""
    shares = F.array(*[F.struct(F.col(f"share_{i}").alias("s"), F.lit(label).alias("label")) for i, label in enumerate(labels)])
    best = F.array_max(shares)
    return features.where(best["s"] >= min_share).select(
        "*", best["label"].alias("label_text"), F.lit(weight).alias("weight")
    )


def topic_pipeline(n_labels: int) -> Pipeline:
    """Multinomial logistic regression over each topic's share of keyword hits."""
    cols = [f"share_{i}" for i in range(n_labels)]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
            LogisticRegression(maxIter=200, regParam=0.01, weightCol="weight"),
        ]
    )


def content_type_features(pages: DataFrame) -> DataFrame:
    """Markup tokens of a page: tag names with their class and itemtype words, which
    carry its layout, plus the URL host's first label."""
    tags = F.regexp_extract_all(F.lower("html"), F.lit(r"<([a-z0-9]+)\b([^>]*)>"), 0)
    marks = F.transform(
        tags,
        lambda t: F.concat_ws(
            " ",
            F.regexp_extract(t, r"^<([a-z0-9]+)", 1),
            F.regexp_replace(F.regexp_extract(t, r"""class\s*=\s*["']([^"']*)""", 1), r"(\S+)", "cls_$1"),
            F.regexp_replace(F.regexp_extract(t, r"""itemtype\s*=\s*["'][^"']*/([^"'/]*)""", 1), r"(\S+)", "it_$1"),
        ),
    )
    host = F.regexp_extract(F.lower(F.try_parse_url(F.col("url"), F.lit("HOST"))), r"^([^.]*)", 1)
    return pages.select("source_key", F.concat_ws(" ", F.concat(F.lit("host_"), host), F.array_join(marks, " ")).alias("marks"))


def content_type_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="marks", outputCol="tokens", pattern=r"\s+"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 14),
            StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
            LogisticRegression(maxIter=200, regParam=0.01, weightCol="weight"),
        ]
    )

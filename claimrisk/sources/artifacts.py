"""Saved model bundles: the fitted model, its category vocabulary and feature order.

Everything is written with Spark's own writers, so a bundle can live on any storage the
cluster shares and be loaded by a later job that did not fit it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators.boosting import BoostedModel


@dataclass
class ModelBundle:
    kind: str
    model: object
    vocabulary: DataFrame
    feature_order: list[str]


def save_bundle(spark: SparkSession, folder: str, kind: str, model, vocabulary: DataFrame,
                feature_order: list[str]) -> None:
    if kind == "boosted":
        model.save(spark, f"{folder}/model")
    else:
        model.write().overwrite().save(f"{folder}/model")
    vocabulary.select("column_name", "value", "code").write.mode("overwrite").parquet(f"{folder}/vocabulary")
    (spark.createDataFrame(list(enumerate(feature_order, start=1)), "position int, feature string")
     .coalesce(1).write.mode("overwrite").parquet(f"{folder}/feature_order"))
    spark.createDataFrame([(kind,)], "kind string").coalesce(1).write.mode("overwrite").json(f"{folder}/kind")


def load_bundle(spark: SparkSession, folder: str) -> ModelBundle:
    kind = spark.read.json(f"{folder}/kind").first()["kind"]
    model = (BoostedModel.load(spark, f"{folder}/model") if kind == "boosted"
             else LinearRegressionModel.load(f"{folder}/model"))
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    order = [r["feature"] for r in spark.read.parquet(f"{folder}/feature_order").orderBy("position").collect()]
    return ModelBundle(kind, model, vocabulary, order)

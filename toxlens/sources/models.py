"""Saving and loading fitted models with Spark ML persistence."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.ml.feature import CountVectorizerModel, IDFModel
from pyspark.sql import SparkSession

# Spark ML class names written in a saved model's metadata, and their loaders.
LOADERS = {
    "org.apache.spark.ml.PipelineModel": PipelineModel,
    "pyspark.ml.pipeline.PipelineModel": PipelineModel,
    "org.apache.spark.ml.classification.LogisticRegressionModel": LogisticRegressionModel,
    "org.apache.spark.ml.classification.NaiveBayesModel": NaiveBayesModel,
    "org.apache.spark.ml.feature.CountVectorizerModel": CountVectorizerModel,
    "org.apache.spark.ml.feature.IDFModel": IDFModel,
}


def save_model(model, path: str) -> None:
    """Save a fitted model or pipeline (replacing what is at ``path``)."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str):
    """Load a model saved by :func:`save_model`, whatever its type."""
    kind = spark.read.json(f"{path}/metadata").first()["class"]
    if kind not in LOADERS:
        raise ValueError(f"no loader for saved model class {kind}")
    return LOADERS[kind].load(path)

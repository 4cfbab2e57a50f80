"""Jobs that score the held-out test set and evaluate both models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.operators import metrics as E
from toxlens.operators import models as M
from toxlens.operators import profile as P
from toxlens.plans.flow import CorpusFlow, get_flow
from toxlens.sources.files import csv_sink, parquet_sink
from toxlens.sources.storage import fresh_path

log = logging.getLogger(__name__)

NB_NAME = "Naive Bayes"
LR_NAME = "Logistic Regression"


def nb_scored(flow: CorpusFlow, docs: DataFrame | None = None) -> DataFrame:
    """``row_no, label, raw_0, raw_1, score, prediction`` from the naive Bayes model."""
    docs = flow.test() if docs is None else docs
    out = M.class_scores(flow.naive_bayes().transform(docs), ["row_no", "label"])
    return out.withColumnRenamed("probability", "score")


def lr_scored(flow: CorpusFlow, docs: DataFrame | None = None) -> DataFrame:
    """``row_no, label, score, prediction`` from the logistic model."""
    docs = flow.test() if docs is None else docs
    out = flow.logistic().transform(docs)
    return out.select(
        "row_no", "label", M.positive_probability().alias("score"), F.col("prediction").cast("int").alias("prediction")
    )


def score_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class log scores, probability of hate speech and prediction per test document."""
    s = nb_scored(get_flow(spark, data_dir))
    return s.select("row_no", "raw_0", "raw_1", F.col("score").alias("probability"), "prediction")


def positive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, label, score``: the naive Bayes probability of label 1 used by ROC and AUC."""
    return nb_scored(get_flow(spark, data_dir)).select("row_no", "label", "score")


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable verdict and confidence (the larger class probability) per test document."""
    s = nb_scored(get_flow(spark, data_dir))
    return s.select("row_no", "prediction", *M.label_predictions(probability="score"))


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic scoring from a coefficient table. The coefficients here are
    derived from the naive Bayes model (``b_j = theta_1j − theta_0j``,
    ``b0 = log_prior_1 − log_prior_0``), not from a trained logistic model,
    which makes the scores exactly reproducible."""
    flow = get_flow(spark, data_dir)
    nb = flow.naive_bayes()
    theta = nb.theta.toArray()
    pi = nb.pi.toArray()
    return M.score_with_coefficients(flow.test(), (theta[1] - theta[0]).tolist(), float(pi[1] - pi[0]))


def score_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model, row_no, label, score, prediction`` for both models."""
    flow = get_flow(spark, data_dir)
    nb = nb_scored(flow).select(F.lit(NB_NAME).alias("model"), "row_no", "label", "score", "prediction")
    lr = lr_scored(flow).select(F.lit(LR_NAME).alias("model"), "row_no", "label", "score", "prediction")
    return nb.unionByName(lr)


def score_training_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` training documents with the smallest line numbers, scored by naive Bayes."""
    flow = get_flow(spark, data_dir)
    sample = P.preview(flow.train(), n, ["row_no"])
    return nb_scored(flow, sample).select("row_no", "label", F.col("score").alias("probability"), "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes test counts by actual and predicted label, all four cells."""
    return E.confusion_matrix(nb_scored(get_flow(spark, data_dir)))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes accuracy, precision, recall and F1 for the hate-speech class."""
    return E.binary_metrics(nb_scored(get_flow(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support for naive Bayes."""
    return E.classification_report(nb_scored(get_flow(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the naive Bayes test scores."""
    return E.roc_curve(nb_scored(get_flow(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the naive Bayes ROC curve."""
    return E.roc_auc(nb_scored(get_flow(spark, data_dir)))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the naive Bayes ROC curve from equal-count score bins."""
    return E.approx_roc_auc(nb_scored(get_flow(spark, data_dir)))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded test metrics of both models, one row per model."""
    return E.compare_models(score_test_set(spark, data_dir))


def evaluate_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model comparison over the test set, stored as Parquet and written as
    CSV, with each model's confusion matrix and ROC curve (partitioned by
    model); the best model by rounded F1 is logged."""
    out = out_dir or fresh_path(spark, "evaluation")
    scored = parquet_sink(score_test_set(spark, data_dir), f"{out}/scored")
    result = parquet_sink(E.compare_models(scored), f"{out}/comparison")
    csv_sink(result, f"{out}/model_comparison", single_file=True)
    parquet_sink(E.confusion_matrix(scored, by=["model"]), f"{out}/confusion", partition_by=["model"])
    parquet_sink(E.roc_curve(scored, by=["model"]), f"{out}/roc", partition_by=["model"])
    best = E.best_model(result).first()
    if best is not None:
        log.info("best model by rounded f1: %s (%s)", best["model"], best["f1"])
    return result


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the highest rounded test F1 (ties by name)."""
    return E.best_model(evaluate_models(spark, data_dir))


def toxic_detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes on the general document table with its toxicity labels,
    end to end with default settings: metrics on its test documents."""
    flow = get_flow(spark, data_dir, source="documents")
    return E.binary_metrics(nb_scored(flow), with_count="n_test")

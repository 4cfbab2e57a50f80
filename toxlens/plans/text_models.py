"""Feature chain and naive Bayes model fitted on a given set of documents and on nothing else.

Used where several models are compared: cross-validation, retraining, and the
search for wrong labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxlens.operators import features as FE
from toxlens.operators import models as M
from toxlens.operators import sampling as S
from toxlens.plans.flow import FlowParams


@dataclass
class TextFeatures:
    """Word counts and IDF weighting over ``filtered_tokens``, and the documents per label that they were fitted on."""

    model: PipelineModel
    per_label: dict[int, int]

    def training_set(self, docs: DataFrame) -> DataFrame:
        """``row_no, label, class_weight, raw_features, features`` of the fitted documents."""
        weighted = S.with_class_weights(docs, S.weights_from_counts(docs.sparkSession, self.per_label))
        return self.model.transform(weighted).select("row_no", "label", "class_weight", "raw_features", "features")

    def naive_bayes(self, training_set: DataFrame, smoothing: float = 1.0) -> NaiveBayesModel:
        idf = self.model.stages[-1].getScalingVec().toArray()
        return M.fit_naive_bayes(M.label_totals(training_set, idf), smoothing=smoothing)


def fit_features(docs: DataFrame, params: FlowParams) -> TextFeatures:
    """Vocabulary and IDF of ``docs`` (``filtered_tokens, label``)."""
    vocabulary = FE.fit_vocabulary(docs, size=params.vocab_size, min_df=params.min_df).checkpoint()
    per_label = {r["label"]: r["n"] for r in docs.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    idf = FE.idf_from_counts(vocabulary, sum(per_label.values()))
    return TextFeatures(PipelineModel(stages=[FE.count_vectorizer(FE.vocabulary_terms(vocabulary)), FE.idf_scaler(idf)]), per_label)


def fit_text_model(docs: DataFrame, params: FlowParams) -> PipelineModel:
    """Features and naive Bayes in one model over ``filtered_tokens``."""
    features = fit_features(docs, params)
    return PipelineModel(stages=[*features.model.stages, features.naive_bayes(features.training_set(docs), params.smoothing)])


def margin() -> F.Column:
    """Log odds of label 1 from ``raw_0`` and ``raw_1``, rounded so that equal texts have equal ones."""
    return F.round(F.col("raw_1") - F.col("raw_0"), 6).alias("margin")

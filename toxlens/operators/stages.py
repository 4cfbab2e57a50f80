"""ML pipeline stages built from this package's column functions.

``TextCleaner`` turns raw text into ``clean_text`` and ``tokens`` with the same
expressions as the batch jobs, so a saved ``PipelineModel`` goes from raw text
to a prediction in one unit and scores batch and streaming tables alike.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxlens.functions import text as T


class TextCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``outputCol`` (cleaned text) and ``tokens`` (its words, split at spaces)."""

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "clean_text"):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="clean_text")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.getOutputCol()
        return dataset.withColumn(out, T.clean_text(self.getInputCol())).withColumn("tokens", T.tokenize(out))


class LogOdds(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``outputCol``: the score of label 1 minus that of label 0, rounded to six decimals so that equal texts have equal ones."""

    @keyword_only
    def __init__(self, inputCol: str = "rawPrediction", outputCol: str = "margin"):
        super().__init__()
        self._setDefault(inputCol="rawPrediction", outputCol="margin")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        raw = vector_to_array(self.getInputCol())
        return dataset.withColumn(self.getOutputCol(), F.round(raw[1] - raw[0], 6))


def text_stages(text: str) -> list:
    """Raw text → ``clean_text``, ``tokens``, ``filtered_tokens``."""
    return [
        TextCleaner(inputCol=text, outputCol="clean_text"),
        StopWordsRemover(inputCol="tokens", outputCol="filtered_tokens"),
    ]


def scoring_chain(text: str, feature_model: PipelineModel, classifier) -> PipelineModel:
    """One model from raw ``text`` to ``prediction``: cleaning, stop words,
    term counts, IDF and the classifier."""
    return PipelineModel(stages=[*text_stages(text), *feature_model.stages, classifier])

"""Jobs of the training flow: vocabulary, TF-IDF, weights, split and models.

All of them share the stored stages of :class:`toxlens.plans.flow.CorpusFlow`
for their input folder, so the corpus is cleaned, split and fitted once and
every later job reads the stored tables and saved models.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.operators import features as FE
from toxlens.operators import models as M
from toxlens.operators import sampling as S
from toxlens.plans.flow import CorpusFlow, FlowParams, get_flow
from toxlens.sources.storage import fresh_path

log = logging.getLogger(__name__)

TRAINING_TABLES = ["vocabulary", "idf", "feature_model", "train", "test"]


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``idx, term, tf, df`` of the model vocabulary."""
    return get_flow(spark, data_dir).vocabulary()


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, idx, n``: vocabulary word counts per labelled document."""
    flow = get_flow(spark, data_dir)
    counted = flow.feature_model().stages[0].transform(flow.documents())
    long = FE.vector_entries(counted, "raw_features", ["row_no"], value="n")
    return long.withColumn("n", F.col("n").cast("long"))


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``idx, term, df, idf`` of the fitted IDF model."""
    return get_flow(spark, data_dir).idf()


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, idx, value``: TF-IDF weights per labelled document."""
    flow = get_flow(spark, data_dir)
    return FE.vector_entries(flow.feature_model().transform(flow.documents()), "features", ["row_no"])


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, label, class_weight`` of every labelled document."""
    flow = get_flow(spark, data_dir)
    return S.with_class_weights(flow.documents(), flow.weights()).select("row_no", "label", "class_weight")


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, label`` of the exact 80% training sample."""
    return get_flow(spark, data_dir).train_documents().select("row_no", "label")


def bernoulli_sample(spark: SparkSession, data_dir: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Independent seeded coin flips per document (same fraction per label)."""
    docs = get_flow(spark, data_dir).documents()
    return S.bernoulli_flag(docs, fraction=fraction, seed=seed).where("is_train").select("row_no", "label")


def holdout_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test set: one row per (clean_text, label) pair absent from training."""
    return get_flow(spark, data_dir).test_documents().select("row_no", "clean_text", "label")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label in the training and test sets."""
    flow = get_flow(spark, data_dir)
    return S.split_summary(flow.train_documents(), flow.test_documents())


def training_sets_long(flow: CorpusFlow) -> DataFrame:
    """Train and test TF-IDF sets in long form: ``split, row_no, label,
    class_weight, idx, value`` (a zero vector keeps one row with null idx)."""
    keep = ["split", "row_no", "label", "class_weight"]
    tr = FE.vector_entries(flow.train().withColumn("split", F.lit("train")), "features", keep)
    te = FE.vector_entries(flow.test().withColumn("split", F.lit("test")), "features", keep)
    return tr.unionByName(te)


def _report_split(flow: CorpusFlow) -> None:
    sizes = S.split_summary(flow.train(), flow.test()).collect()
    log.info("split sizes: %s", [(r["split"], r["label"], r["n"]) for r in sizes])


def build_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary, IDF and weights fitted on all labelled documents, then the
    stored train and test sets in long form."""
    flow = get_flow(spark, data_dir)
    flow.renew(*TRAINING_TABLES)
    _report_split(flow)
    return training_sets_long(flow)


def build_training_sets_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`build_training_sets` with vocabulary, IDF and weights fitted
    on the training documents only (no test leakage)."""
    flow = get_flow(spark, data_dir, params=FlowParams(fit_on="train"))
    flow.renew(*TRAINING_TABLES)
    _report_split(flow)
    return training_sets_long(flow)


def _mismatches(fitted, reloaded, df: DataFrame) -> int:
    """Rows where a reloaded model scores differently from the fitted one."""
    other = reloaded.copy().setProbabilityCol("__p").setRawPredictionCol("__r").setPredictionCol("__y")
    both = other.transform(fitted.transform(df))
    differ = (vector_to_array("probability") != vector_to_array("__p")) | (F.col("prediction") != F.col("__y"))
    return both.where(differ).count()


def train_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save class-weighted L2 logistic regression; ``idx, term,
    coefficient`` with the intercept as idx -1. The saved model is reloaded
    and must score the training set identically."""
    flow = get_flow(spark, data_dir)
    flow.renew("logistic")
    fitted = flow.fresh_logistic()
    flow.publish("logistic")
    bad = _mismatches(fitted, flow.logistic(), flow.train())
    if bad:
        raise RuntimeError(f"reloaded logistic model scores {bad} training rows differently")
    log.info("logistic summary: %s", M.logistic_summary(spark, fitted).collect())
    return M.logistic_coefficients(spark, fitted, flow.terms())


def logistic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training summary of a freshly fitted logistic model."""
    flow = get_flow(spark, data_dir)
    return M.logistic_summary(spark, flow.fresh_logistic())


def train_naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save weighted multinomial naive Bayes; ``label, idx, term,
    log_prior, log_likelihood``. The saved model is reloaded and must score
    the training set identically."""
    flow = get_flow(spark, data_dir)
    flow.renew("naive_bayes")
    fitted = flow.fresh_naive_bayes()
    model = flow.naive_bayes(fitted)
    flow.publish("naive_bayes")
    bad = _mismatches(fitted, model, flow.train())
    if bad:
        raise RuntimeError(f"reloaded naive Bayes model scores {bad} training rows differently")
    log.info("naive Bayes shape: %s", M.naive_bayes_summary(spark, model).collect())
    return M.naive_bayes_parameters(spark, model, flow.terms())


def naive_bayes_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and log priors of the saved naive Bayes model."""
    return M.naive_bayes_summary(spark, get_flow(spark, data_dir).naive_bayes())


def nb_indicative_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Words with the largest naive Bayes log-likelihood ratio for hate speech."""
    flow = get_flow(spark, data_dir)
    return M.indicative_terms(M.naive_bayes_parameters(spark, flow.naive_bayes(), flow.terms()), k)


def lr_indicative_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The vocabulary words that most favour the hate-speech label under the
    saved logistic model (largest coefficients)."""
    flow = get_flow(spark, data_dir)
    return M.top_coefficients(M.logistic_coefficients(spark, flow.logistic(), flow.terms()), k)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the chain from raw text to naive Bayes prediction as one model,
    load it in a new session and score the test documents from their raw text."""
    flow = get_flow(spark, data_dir)
    flow.stage()
    flow.test()
    path = f"{fresh_path(spark, 'round-trip')}/chain"
    flow.fitted_chain("naive_bayes", text="tweet").write().save(path)
    later = spark.newSession()
    chain = PipelineModel.load(path)
    raw = later.read.parquet(flow.saved_path("stage")).select("row_no", "tweet")
    test_ids = later.read.parquet(flow.saved_path("test")).select("row_no")
    scored = chain.transform(raw.join(test_ids, "row_no", "left_semi"))
    return scored.select(
        "row_no", M.positive_probability().alias("probability"), F.col("prediction").cast("int").alias("prediction")
    )

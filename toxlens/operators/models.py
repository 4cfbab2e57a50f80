"""Training and scoring: class-weighted logistic regression and naive Bayes."""

from __future__ import annotations

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

POSITIVE_NAME = "HATE SPEECH"
NEGATIVE_NAME = "NOT HATE SPEECH"


def fit_logistic(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    weight: str = "class_weight",
    reg: float = 0.01,
    elastic_net: float = 0.0,
    max_iter: int = 100,
    tol: float = 1e-6,
) -> LogisticRegressionModel:
    """Weighted binomial logistic regression with intercept and standardisation.

    Minimises ``Σ w (ln(1 + e^m) − y m) / Σ w + (reg / 2) Σ v_j b_j²`` with
    ``v_j`` the weighted variance of feature ``j`` (L-BFGS on Spark; each
    iteration is one distributed gradient aggregation).
    """
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        weightCol=weight,
        regParam=reg,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        standardization=True,
        fitIntercept=True,
        family="binomial",
    )
    return lr.fit(train)


def logistic_coefficients(spark: SparkSession, model: LogisticRegressionModel, terms: list[str]) -> DataFrame:
    """``idx, term, coefficient`` plus the intercept as idx -1 with null term."""
    coef = model.coefficients.toArray().tolist()
    rows = [(-1, None, float(model.intercept))] + [(i, t, float(c)) for i, (t, c) in enumerate(zip(terms, coef))]
    return spark.createDataFrame(rows, "idx int, term string, coefficient double")


def logistic_summary(spark: SparkSession, model: LogisticRegressionModel, history_tail: int = 10) -> DataFrame:
    """``metric, step, value``: feature count, intercept, iterations, objective
    history (length and last values) and the weighted training AUC. The
    summary exists only on a freshly fitted model."""
    rows = [
        ("n_features", None, float(model.numFeatures)),
        ("intercept", None, float(model.intercept)),
    ]
    if model.hasSummary:
        s = model.summary
        hist = list(s.objectiveHistory)
        rows += [("iterations", None, float(s.totalIterations)), ("history_length", None, float(len(hist)))]
        start = max(0, len(hist) - history_tail)
        rows += [("objective", i, float(v)) for i, v in enumerate(hist) if i >= start]
        rows += [("training_auc", None, float(s.areaUnderROC))]
    return spark.createDataFrame(rows, "metric string, step int, value double")


def label_totals(train: DataFrame, idf: list[float], counts: str = "raw_features", label: str = "label", weight: str = "class_weight") -> DataFrame:
    """One row per label that stands for all its rows in :func:`fit_naive_bayes`: ``label, class_weight, features``.

    All rows of a label have one weight, so their TF-IDF sum is the IDF times
    their summed word counts. Whole numbers add up exactly in any order, so the
    fitted model is the same for any partitioning. Two vectors of the size of
    the vocabulary reach Spark's driver.
    """
    # Counts are not negative, so their L1 norm is their sum.
    sums = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.max(weight).alias("w"), Summarizer.normL1(F.col(counts)).alias("sum")).collect()
    rows = [(int(r[label]), float(r["w"] * r["n"]), Vectors.dense(r["sum"].toArray() * idf / r["n"])) for r in sorted(sums, key=lambda r: r[label])]
    return train.sparkSession.createDataFrame(rows, StructType([StructField(label, IntegerType()), StructField(weight, DoubleType()), StructField("features", VectorUDT())]))


def fit_naive_bayes(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    weight: str = "class_weight",
    smoothing: float = 1.0,
    labels: tuple[int, ...] = (0, 1),
) -> NaiveBayesModel:
    """Weighted multinomial naive Bayes on non-negative (TF-IDF) features:
    one distributed aggregation of per-class feature sums.

    Spark fits one class per label present. A label missing from the training
    rows joins as one row without words and next to no weight, so its feature
    sums are 0 and its prior is that of no documents.
    """
    present = {r[0] for r in train.select(label).distinct().collect()}
    if missing := sorted(set(labels) - present):
        size = train.schema[features].metadata.get("ml_attr", {}).get("num_attrs")
        if size is None:
            first = train.select(features).first()
            size = first[0].size if first else 1
        empty = [(int(v), 1e-300, Vectors.sparse(size, {})) for v in missing]
        rows = train.sparkSession.createDataFrame(empty, StructType([StructField(label, IntegerType()), StructField(weight, DoubleType()), StructField(features, VectorUDT())]))
        train = train.select(F.col(label).cast("int").alias(label), F.col(weight).cast("double").alias(weight), features).unionByName(rows)
    nb = NaiveBayes(featuresCol=features, labelCol=label, weightCol=weight, smoothing=smoothing, modelType="multinomial")
    return nb.fit(train)


def naive_bayes_parameters(spark: SparkSession, model: NaiveBayesModel, terms: list[str]) -> DataFrame:
    """``label, idx, term, log_prior, log_likelihood`` (classes × vocabulary)."""
    pi = model.pi.toArray().tolist()
    theta = model.theta.toArray()
    rows = [
        (c, i, t, float(pi[c]), float(theta[c, i]))
        for c in range(len(pi))
        for i, t in enumerate(terms)
    ]
    return spark.createDataFrame(rows, "label int, idx int, term string, log_prior double, log_likelihood double")


def naive_bayes_summary(spark: SparkSession, model: NaiveBayesModel) -> DataFrame:
    """``label, log_prior, n_classes, n_features, model_type`` of a fitted model."""
    pi = model.pi.toArray().tolist()
    rows = [(c, float(p), int(model.numClasses), int(model.numFeatures), model.getModelType()) for c, p in enumerate(pi)]
    return spark.createDataFrame(rows, "label int, log_prior double, n_classes int, n_features int, model_type string")


def indicative_terms(parameters: DataFrame, k: int = 20) -> DataFrame:
    """Terms with the largest ``theta_1 − theta_0``, ties by term; rank 1..k."""
    ratio = (
        parameters.groupBy("idx", "term")
        .agg(
            (F.max(F.when(F.col("label") == 1, F.col("log_likelihood")))
             - F.max(F.when(F.col("label") == 0, F.col("log_likelihood")))).alias("log_ratio")
        )
        .orderBy(F.desc("log_ratio"), F.asc("term"))
        .limit(k)
    )
    from pyspark.sql.window import Window

    w = Window.orderBy(F.desc("log_ratio"), F.asc("term"))
    return ratio.select(F.row_number().over(w).cast("int").alias("rank"), "term", "log_ratio")


def top_coefficients(coefficients: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vocabulary terms with the largest coefficients, ties by term."""
    from pyspark.sql.window import Window

    terms = coefficients.where(F.col("idx") >= 0).orderBy(F.desc("coefficient"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("coefficient"), F.asc("term"))
    return terms.select(F.row_number().over(w).cast("int").alias("rank"), "term", "coefficient")


def positive_probability(probability: str = "probability") -> F.Column:
    """Probability of label 1: element 1 of the probability vector."""
    return vector_to_array(F.col(probability)).getItem(1)


def class_scores(scored: DataFrame, keep: list[str]) -> DataFrame:
    """``raw_0, raw_1, probability, prediction`` from a scored table."""
    raw = vector_to_array(F.col("rawPrediction"))
    return scored.select(
        *keep,
        raw.getItem(0).alias("raw_0"),
        raw.getItem(1).alias("raw_1"),
        positive_probability().alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def label_predictions(prediction: str = "prediction", probability: str = "probability_1") -> list[F.Column]:
    """Readable verdict and confidence = max(p, 1 − p) for probability ``p`` of label 1."""
    p = F.col(probability)
    return [
        F.when(F.col(prediction) == 1, F.lit(POSITIVE_NAME)).otherwise(F.lit(NEGATIVE_NAME)).alias("label_name"),
        F.greatest(p, F.lit(1.0) - p).alias("confidence"),
    ]


def score_with_coefficients(docs: DataFrame, coefficients: list[float], intercept: float, key: str = "row_no", features: str = "features") -> DataFrame:
    """Logistic scores of feature vectors: ``key, margin, probability, prediction``.

    The margin is the intercept plus the dot product, taken inside each row.
    """
    weighted = ElementwiseProduct(scalingVec=Vectors.dense(coefficients), inputCol=features, outputCol="__weighted").transform(docs)
    m = F.aggregate(F.unwrap_udt("__weighted").getField("values"), F.lit(0.0), lambda total, x: total + x) + F.lit(float(intercept))
    scored = weighted.select(key, m.alias("margin"))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return scored.select(key, "margin", p.alias("probability"), (p > F.lit(0.5)).cast("int").alias("prediction"))

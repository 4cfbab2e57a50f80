"""What people who review posts and labels need from the models: honest probabilities, doubtful labels, the next posts to label, and the reach of chance."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from toxlens.operators import models as M
from toxlens.operators.stages import LogOdds
from toxlens.plans.evaluation import LR_NAME, NB_NAME
from toxlens.plans.flow import get_flow
from toxlens.plans.text_models import fit_features, margin
from toxlens.plans.tuning import out_of_fold_margins
from toxlens.sources import tables
from toxlens.sources.storage import mark_complete, new_version


def fit_calibration(pool: DataFrame) -> IsotonicRegressionModel:
    """The non-decreasing function of ``margin`` closest to ``label``; between neighbouring margins it is a straight line.

    Rows are first summed up per distinct margin. Every task then pools its own
    range of margins, and only the pooled steps reach Spark's driver.
    """
    groups = pool.groupBy("margin").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n"))
    return IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="n", predictionCol="calibrated").fit(groups)


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``post_id, score, probability``: the naive Bayes score of every post, and how often posts with such a score are hate speech.

    The calibration is fitted on training documents scored by models that never
    saw them. It is saved with the model as one chain from raw text to probability.
    """
    flow = get_flow(spark, data_dir)
    stages = [*flow.chain("naive_bayes").stages, LogOdds(), fit_calibration(out_of_fold_margins(flow))]
    path = new_version(f"{flow.models}/calibrated")
    PipelineModel(stages=stages).write().save(f"{path}/model")
    mark_complete(spark, path)
    scored = PipelineModel.load(f"{path}/model").transform(tables.read_posts(spark, data_dir, "text"))
    return scored.select("post_id", M.positive_probability().alias("score"), F.col("calibrated").alias("probability"))


def f1_intervals(cells: dict[tuple[int, int, int], int], resamples: int = 20_000, seed: int = 7) -> list[tuple[float, float, float, float]]:
    """F1, the bounds of its middle 95 % over resamples, and the share of resamples won, for two models.

    ``cells`` counts documents by label and the two predictions. Drawing
    documents with replacement draws these counts from a multinomial
    distribution, so the number of documents makes no difference to the work.
    """
    keys, counts = np.array(list(cells)).reshape(-1, 3), np.array(list(cells.values()), np.int64)
    if not counts.sum():
        return [(0.0, 0.0, 0.0, 0.0)] * 2
    draws = np.vstack([counts, np.random.default_rng(seed).multinomial(counts.sum(), counts / counts.sum(), resamples)])
    f1 = []
    for k in (1, 2):
        hits = draws @ (keys[:, 0] & keys[:, k])
        either = draws @ (keys[:, 0] + keys[:, k])
        f1.append(np.divide(2 * hits, either, out=np.zeros(len(draws)), where=either > 0))
    wins = (f1[0][1:] > f1[1][1:]).mean(), (f1[1][1:] > f1[0][1:]).mean()
    return [(float(f[0]), *map(float, np.quantile(f[1:], (0.025, 0.975))), float(w)) for f, w in zip(f1, wins)]


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model, f1, lower, upper, wins``: how far chance in the test documents could move each model's F1.

    The test set is scored by both models in one pass and counted in at most eight cells.
    """
    flow = get_flow(spark, data_dir)
    logistic = flow.logistic().copy().setPredictionCol("other").setProbabilityCol("p").setRawPredictionCol("r")
    scored = logistic.transform(flow.naive_bayes().transform(flow.test()))
    cells = scored.groupBy("label", F.col("other").cast("int").alias("lr"), F.col("prediction").cast("int").alias("nb")).count().collect()
    found = f1_intervals({tuple(r[:3]): r[3] for r in sorted(cells)})
    return spark.createDataFrame([(n, *v) for n, v in zip((LR_NAME, NB_NAME), found)], "model string, f1 double, lower double, upper double, wins double")


def suspect_labels(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """``row_no, label, margin, tweet`` of corpus lines whose label a model contradicts that never saw their text.

    Folds go by a digest of the cleaned text, so equal texts are always judged
    by a model fitted without any of them.
    """
    flow = get_flow(spark, data_dir)
    fold = F.conv(F.substring(F.md5("clean_text"), 1, 8), 16, 10).cast("long") % folds
    docs = flow.stage().where(F.col("label").isNotNull()).select("row_no", "label", "tweet", "filtered_tokens", fold.alias("fold"))
    found = None
    for k in range(folds):
        fit = docs.where(F.col("fold") != k)
        features = fit_features(fit, flow.params)
        model = features.naive_bayes(features.training_set(fit), flow.params.smoothing)
        scored = M.class_scores(model.transform(features.model.transform(docs.where(F.col("fold") == k))), ["row_no", "label", "tweet"])
        rows = scored.select("row_no", "label", margin(), "tweet").where("(label = 0 AND margin > 0) OR (label = 1 AND margin < 0)")
        found = rows if found is None else found.unionByName(rows)
    return found


def annotation_queue(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """``rank, post_id, text, margin``: the ``size`` posts that the model is least sure of, for annotators to label next.

    Left out are posts without a word of the vocabulary and posts whose cleaned
    text is labelled already. Equal cleaned texts count once. Texts are compared by
    digest, and only those of the chosen posts are fetched.
    """
    flow = get_flow(spark, data_dir)
    digest = F.unhex(F.md5("clean_text")).alias("digest")
    posts = tables.read_posts(spark, data_dir, "text")
    known = F.size(F.unwrap_udt("raw_features").getField("indices")) > 0
    scored = M.class_scores(flow.chain("naive_bayes").transform(posts), ["post_id", "clean_text", known.alias("known")])
    # Equal texts know the same words. Spark would move a filter on single posts below their scoring and clean and count every text again for it.
    first = F.min("post_id").alias("post_id"), F.min("margin").alias("margin"), F.bool_or("known").alias("known")
    distinct = scored.select("post_id", digest, margin(), "known").groupBy("digest").agg(*first).where("known").drop("known")
    new = distinct.join(flow.documents().select(digest).distinct(), "digest", "left_anti")
    order = [F.abs("margin"), F.col("post_id")]
    chosen = new.orderBy(*order).limit(size).select("post_id", "margin", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    return posts.join(F.broadcast(chosen), "post_id").select("rank", "post_id", "text", "margin")

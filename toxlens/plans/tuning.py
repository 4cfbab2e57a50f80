"""Choosing model settings and the flagging cut-off by cross-validation.

The training documents are dealt into folds by their place in the sample. For
every fold, vocabulary, IDF, class weights and models are fitted on the other
folds only. The test documents take no part in any choice.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.operators import metrics as E
from toxlens.operators import models as M
from toxlens.operators import sampling as S
from toxlens.operators.ordered import running_totals
from toxlens.plans.evaluation import LR_NAME, NB_NAME
from toxlens.plans.flow import CorpusFlow, FlowParams, get_flow
from toxlens.plans.text_models import TextFeatures, fit_features, margin

SMOOTHING = (1.0, 10.0, 100.0)
L2_STRENGTH = (0.001, 0.01, 0.1)


def fold_features(flow: CorpusFlow, folds: int = 3) -> Iterator[tuple[TextFeatures, DataFrame, DataFrame]]:
    """Per fold, the features fitted on the other folds, the vectors of their documents and of the fold's own."""
    docs = S.with_sample_position(flow.train_documents(), seed=flow.params.seed).withColumn("fold", F.col("position") % folds).checkpoint()
    for k in range(folds):
        fit, held_out = docs.where(F.col("fold") != k), docs.where(F.col("fold") == k)
        features = fit_features(fit, flow.params)
        yield features, features.training_set(fit).checkpoint(), features.model.transform(held_out).select("row_no", "label", "features").checkpoint()


def out_of_fold_margins(flow: CorpusFlow) -> DataFrame:
    """``label, margin`` of every training document, from a naive Bayes model that never saw its fold."""
    pooled = None
    for features, train, held_out in fold_features(flow):
        scored = M.class_scores(features.naive_bayes(train).transform(held_out), ["label"]).select("label", margin())
        pooled = scored if pooled is None else pooled.unionByName(scored)
    return pooled


def tune_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model, value, mean_f1, chosen`` for each naive Bayes smoothing and logistic L2 strength.

    Both models are then fitted on all training documents with their chosen
    value and saved for scoring. A tie goes to the smaller value.
    """
    found: dict[tuple[str, float], list[float]] = {}
    for features, train, held_out in fold_features(get_flow(spark, data_dir)):
        fitted = [(NB_NAME, v, features.naive_bayes(train, v)) for v in SMOOTHING]
        fitted += [(LR_NAME, v, M.fit_logistic(train, reg=v)) for v in L2_STRENGTH]
        scored = None
        for name, value, model in fitted:
            rows = model.transform(held_out).select(F.lit(name).alias("model"), F.lit(value).alias("value"), "label", F.col("prediction").cast("int").alias("prediction"))
            scored = rows if scored is None else scored.unionByName(rows)
        f1 = {(r["model"], r["value"]): r["f1"] for r in E.binary_metrics(scored, by=["model", "value"]).collect()}  # a row per model and value
        for name, value, _ in fitted:
            found.setdefault((name, value), []).append(f1.get((name, value), 0.0))
    means = {key: sum(values) / len(values) for key, values in found.items()}
    best = {name: min((-mean, value) for (n, value), mean in means.items() if n == name)[1] for name in (NB_NAME, LR_NAME)}
    tuned = get_flow(spark, data_dir, params=FlowParams(fit_on="train", smoothing=best[NB_NAME], reg=best[LR_NAME]))
    tuned.publish("naive_bayes")
    tuned.publish("logistic")
    rows = [(name, value, mean, int(best[name] == value)) for (name, value), mean in means.items()]
    return spark.createDataFrame(rows, "model string, value double, mean_f1 double, chosen int")


def best_cutoff(scored: DataFrame, margin: str = "margin", label: str = "label") -> float | None:
    """The margin from which flagging gives the highest F1 for class 1; a tie goes to the larger one."""
    groups = E.score_groups(scored, label, margin).checkpoint()
    positives = groups.agg(F.sum("pos")).first()[0]
    if positives is None:
        return None
    totals = running_totals(groups, "score", ["pos", "neg"], descending=True)
    f1 = F.try_divide(2.0 * F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg") + F.lit(positives))
    return totals.select("score", f1.alias("f1")).orderBy(F.desc("f1"), F.desc("score")).first()["score"]


def choose_flag_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rule, cutoff, precision, recall, f1`` on the test documents: the default rule of naive Bayes
    against the log-odds cut-off that does best on the training documents, each scored without its fold."""
    flow = get_flow(spark, data_dir)
    cutoff = best_cutoff(out_of_fold_margins(flow))
    test = M.class_scores(flow.naive_bayes().transform(flow.test()), ["label"]).select("label", "prediction", margin())
    flagged = F.coalesce(F.col("margin") >= F.lit(cutoff).cast("double"), F.lit(False)).cast("int")
    rules = F.array(
        F.struct(F.lit("default").alias("rule"), F.lit(0.0).alias("cutoff"), F.col("prediction").alias("flag")),
        F.struct(F.lit("chosen").alias("rule"), F.lit(cutoff).cast("double").alias("cutoff"), flagged.alias("flag")),
    )
    both = test.select("label", F.inline(rules))
    return E.binary_metrics(both, prediction="flag", by=["rule", "cutoff"]).select("rule", "cutoff", "precision", "recall", "f1")

"""Metrics on eight scored rows worked out by hand, and against brute force."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from toxlens.operators import metrics as E

ROWS = [(1, 0.9), (1, 0.8), (0, 0.8), (0, 0.6), (1, 0.5), (0, 0.3), (0, 0.2), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    rows = [(y, s, int(s > 0.5)) for y, s in ROWS]
    return spark.createDataFrame(rows, "label int, score double, prediction int")


def test_confusion_and_binary(scored):
    cells = {(r.actual, r.predicted): r.n for r in E.confusion_matrix(scored).collect()}
    assert cells == {(0, 0): 3, (0, 1): 2, (1, 0): 1, (1, 1): 2}
    m = E.binary_metrics(scored).first()
    assert m.accuracy == pytest.approx(5 / 8)
    assert m.precision == pytest.approx(1 / 2)
    assert m.recall == pytest.approx(2 / 3)
    assert m.f1 == pytest.approx(4 / 7)


def test_report(scored):
    rep = {r.row: r for r in E.classification_report(scored).collect()}
    assert rep["1"].f1 == pytest.approx(round(4 / 7, 4))
    assert rep["0"].precision == pytest.approx(0.75) and rep["0"].recall == pytest.approx(0.6)
    assert rep["macro avg"].f1 == pytest.approx(round(13 / 21, 4))
    assert rep["weighted avg"].f1 == pytest.approx(round(53 / 84, 4))
    assert rep["accuracy"].precision is None and rep["accuracy"].support == 8


def test_roc_curve_and_auc(scored):
    pts = sorted(E.roc_curve(scored).collect(), key=lambda r: -r.threshold)
    assert [r.threshold for r in pts] == [float("inf"), 0.9, 0.8, 0.6, 0.5, 0.1]
    assert (pts[2].fpr, pts[2].tpr) == pytest.approx((1 / 5, 2 / 3))
    assert E.roc_auc(scored).first().auc == pytest.approx(5 / 6)
    assert E.approx_roc_auc(scored, bins=100).first().approx_auc == pytest.approx(5 / 6, rel=0.01)


def test_edge_cases(spark):
    one_class = spark.createDataFrame([(0, 0.2, 0), (0, 0.7, 1)], "label int, score double, prediction int")
    assert E.roc_auc(one_class).first().auc is None
    none_predicted = spark.createDataFrame([(1, 0.2, 0), (0, 0.1, 0)], "label int, score double, prediction int")
    assert E.binary_metrics(none_predicted).first().precision == 0.0


@pytest.mark.parametrize("seed", [7, 8])
def test_auc_matches_pair_count(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.randint(0, 1), rnd.choice([0.0, 1.0, round(rnd.random(), 2)])) for _ in range(400)]
    df = spark.createDataFrame([(y, s, int(s > 0.5)) for y, s in rows], "label int, score double, prediction int")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(Fraction(1) if p > n else Fraction(1, 2) if p == n else 0 for p in pos for n in neg)
    assert E.roc_auc(df).first().auc == pytest.approx(float(wins / (len(pos) * len(neg))))
    grouped = E.compare_models(df.withColumn("model", df.label * 0 + 1))
    assert grouped.first().auc == pytest.approx(round(float(wins / (len(pos) * len(neg))), 4))


def test_auc_equals_spark_evaluator(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    from tests.registry import job

    scored = job("positive_probability")(spark, sf001)
    ours = E.roc_auc(scored).first().auc
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    theirs = evaluator.evaluate(scored.select(F.col("label").cast("double").alias("label"), "score"))
    assert ours == pytest.approx(theirs, rel=1e-9)


def test_roc_of_an_empty_and_of_a_one_class_table(spark):
    empty = spark.createDataFrame([], "label int, score double, model string")
    assert [tuple(r) for r in E.roc_curve(empty).collect()] == [(float("inf"), None, None)]
    assert E.roc_auc(empty).first().auc is None and E.approx_roc_auc(empty).first().approx_auc is None
    assert E.roc_auc(empty, by=["model"]).collect() == []
    positive = spark.createDataFrame([(1, 0.5), (1, 0.2)], "label int, score double")
    assert [tuple(r) for r in E.roc_curve(positive).orderBy("tpr").collect()] == [(float("inf"), None, 0.0), (0.5, None, 0.5), (0.2, None, 1.0)]


def test_groups_are_ranked_on_their_own(spark):
    rows = [("a", y, s) for y, s in ((1, 0.9), (0, 0.8), (1, 0.8), (0, 0.1))] + [("b", y, s) for y, s in ((0, 0.95), (1, 0.85), (1, 0.3), (0, 0.2), (0, 0.2))]
    scored = spark.createDataFrame(rows, "model string, label int, score double")
    assert {r.model: r.auc for r in E.roc_auc(scored, by=["model"]).collect()} == {"a": 3.5 / 4, "b": 4 / 6}
    both = {tuple(r) for r in E.roc_curve(scored, by=["model"]).collect()}
    assert both == {(m, *r) for m in "ab" for r in E.roc_curve(scored.where(scored.model == m)).collect()}

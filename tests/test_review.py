"""Calibration, intervals, doubtful labels and model promotion against plain versions."""

from __future__ import annotations

import hashlib
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from toxlens.operators import metrics as E
from toxlens.operators import models as M
from toxlens.plans import evaluation, promotion, review, tuning
from toxlens.plans.flow import FlowParams, get_flow
from toxlens.plans.text_models import fit_text_model


def pooled(rows: list[tuple[int, float]]) -> dict[float, float]:
    """Isotonic regression by pooling neighbours that violate the order."""
    blocks: list[list] = []
    for m in sorted({m for _, m in rows}):
        ys = [y for y, other in rows if other == m]
        blocks.append([sum(ys), len(ys), [m]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, n, ms = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + n, blocks[-1][2] + ms]
    return {m: s / n for s, n, ms in blocks for m in ms}


def test_calibration_equals_pooling_by_hand(spark):
    pick = random.Random(3)
    rows = [(int(pick.random() < 1 / (1 + np.exp(-m))), m) for m in (round(pick.gauss(0, 2), 1) for _ in range(500))]
    want = pooled(rows)
    model = review.fit_calibration(spark.createDataFrame(rows, "label int, margin double").repartition(7))
    asked = [*want, -99.0, 99.0, 0.05]
    got = {r.margin: r.calibrated for r in model.transform(spark.createDataFrame([(m,) for m in asked], "margin double")).collect()}
    known = sorted(want)
    assert np.allclose([got[m] for m in asked], np.interp(asked, known, [want[m] for m in known]))


def test_probability_never_falls_as_the_score_rises(spark, sf0001):
    rows = review.calibrated_scores(spark, sf0001).orderBy("score", "probability").collect()
    assert all(a.probability <= b.probability for a, b in zip(rows, rows[1:])) and {0 <= r.probability <= 1 for r in rows} == {True}
    pool = tuning.out_of_fold_margins(get_flow(spark, sf0001))
    means = review.fit_calibration(pool).transform(pool).agg(F.avg("label"), F.avg("calibrated")).first()
    assert np.isclose(*means)


def test_intervals_cover_the_true_f1_and_resampled_documents():
    pick, covered = np.random.default_rng(5), 0
    share = np.array([0.5, 0.05, 0.05, 0.04, 0.04, 0.05, 0.07, 0.2])
    cells = [(y, a, b) for y in (0, 1) for a in (0, 1) for b in (0, 1)]
    f1 = lambda counts: 2 * sum(n for (y, a, _), n in zip(cells, counts) if y and a) / sum(n * (y + a) for (y, a, _), n in zip(cells, counts))
    for _ in range(200):
        _, low, high, _ = review.f1_intervals(dict(zip(cells, pick.multinomial(800, share).tolist())), resamples=2000)[0]
        covered += low <= f1(share) <= high
    assert 180 <= covered <= 199
    counts = pick.multinomial(300, share)
    documents = np.repeat(np.arange(8), counts)
    drawn = [f1(np.bincount(pick.choice(documents, 300), minlength=8)) for _ in range(4000)]
    value, low, high, _ = review.f1_intervals(dict(zip(cells, counts.tolist())))[0]
    assert np.isclose(value, f1(counts)) and 0.01 < np.mean(np.array(drawn) < low) < 0.04 and 0.96 < np.mean(np.array(drawn) <= high) < 0.99
    assert review.f1_intervals({}) == [(0, 0, 0, 0)] * 2


def test_interval_rows_hold_the_measured_f1(spark, sf0001):
    rows = {r.model: r for r in review.metric_intervals(spark, sf0001).collect()}
    want = {r.model: r.f1 for r in E.binary_metrics(evaluation.score_test_set(spark, sf0001), by=["model"]).collect()}
    assert {m: r.f1 for m, r in rows.items()} == want and sum(r.wins for r in rows.values()) <= 1
    assert all(r.lower <= r.f1 <= r.upper for r in rows.values())


def test_suspects_are_judged_without_their_own_text(spark, sf0001):
    docs = get_flow(spark, sf0001).documents()
    want = []
    for k in range(3):
        fold = F.udf(lambda t: int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 3, "int")("clean_text")
        scored = M.class_scores(fit_text_model(docs.where(fold != k), FlowParams()).transform(docs.where(fold == k)), ["row_no", "label"])
        want += [(r.row_no, r.label) for r in scored.collect() if round(r.raw_1 - r.raw_0, 6) * (1 - 2 * r.label) > 0]
    got = review.suspect_labels(spark, sf0001).collect()
    assert got and sorted((r.row_no, r.label) for r in got) == sorted(want)


def test_queue_holds_the_least_sure_new_texts(spark, sf0001):
    rows = review.annotation_queue(spark, sf0001, size=50).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and rows
    assert [(abs(r.margin), r.post_id) for r in rows] == sorted((abs(r.margin), r.post_id) for r in rows)


def test_the_queue_cleans_each_post_once(spark, sf0001):
    plan = review.annotation_queue(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[^a-z]+") == 1


def documents(spark, count: int, wrong: bool):
    """Made-up documents; with ``wrong``, their labels are swapped."""
    pick = random.Random(6)
    rows = []
    for k in range(count):
        label = k % 2
        rows.append((k, ["grub" if label else "kadu", *pick.choices(["memo", "tiska", "holu"], k=3)], label ^ wrong))
    return spark.createDataFrame(rows, "row_no long, filtered_tokens array<string>, label int")


def test_only_a_better_model_is_promoted(spark, scratch_dir):
    folder, test = f"{scratch_dir}/served", documents(spark, 60, False)
    bad, good = documents(spark, 80, True), documents(spark, 120, False)
    promotion.serve(spark, folder, fit_text_model(bad, FlowParams()), 80)
    kept = lambda rows: {r.model: (r.n_train, r.f1, r.kept) for r in rows.collect()}
    assert kept(promotion.retrain_and_promote(folder, good, test)) == {"served": (80, 0, 0), "candidate": (120, 1, 1)}
    assert kept(promotion.retrain_and_promote(folder, bad, test)) == {"served": (120, 1, 1), "candidate": (80, 0, 0)}
    assert kept(promotion.retrain_and_promote(folder, good, test))["served"] == (120, 1, 1)
    code = f"""
from pyspark.sql import SparkSession
from toxlens.plans.promotion import served
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
model, n = served(spark, {folder!r})
row = model.transform(spark.createDataFrame([(["grub"],)], "filtered_tokens array<string>")).first()
assert n == 120 and row.prediction == 1
"""
    subprocess.run([sys.executable, "-c", code], check=True, cwd=Path(__file__).parents[1])


def test_backfill_reports_changed_verdicts_and_renews_all(spark, scratch_dir):
    posts = spark.createDataFrame([(1, "kadu memo"), (2, "GRUB!"), (3, None), (4, "unseen")], "post_id long, text string")
    old, new = (fit_text_model(documents(spark, 80, wrong), FlowParams()) for wrong in (True, False))
    folder = f"{scratch_dir}/verdicts"
    assert promotion.backfill_verdicts(posts, folder, old).collect() == []
    changed = promotion.backfill_verdicts(posts, folder, new).collect()
    assert {(r.post_id, r.prediction) for r in changed} == {(1, 0), (2, 1)} and all((r.old_score > 0.5) != (r.new_score > 0.5) for r in changed)
    assert promotion.backfill_verdicts(posts, folder, new).collect() == []


def test_naive_bayes_is_the_same_for_any_partitioning(spark, sf0001):
    train = get_flow(spark, sf0001).train()
    idf = get_flow(spark, sf0001).feature_model().stages[-1].getScalingVec().toArray()
    fits = [M.fit_naive_bayes(M.label_totals(train.repartition(n), idf)) for n in (3, 16)]
    assert (fits[0].theta.toArray() == fits[1].theta.toArray()).all() and fits[0].pi == fits[1].pi
    plain = M.fit_naive_bayes(train)
    assert np.allclose(plain.theta.toArray(), fits[0].theta.toArray(), rtol=1e-10)
    assert_same_rows([[float(v)] for v in plain.pi], [[float(v)] for v in fits[0].pi])

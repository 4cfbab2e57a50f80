"""Cross-validated choices, checked by trying everything in plain Python."""

from __future__ import annotations

import hashlib
import random


from toxlens.operators import sampling as S
from toxlens.plans import evaluation, tuning


def test_positions_follow_the_sample_order(spark):
    rows = [(k, k % 3 // 2) for k in random.Random(1).sample(range(10**6), 400)]
    got = {r.row_no: r.position for r in S.with_sample_position(spark.createDataFrame(rows, "row_no long, label int"), prefix_len=1).collect()}
    for label in (0, 1):
        mine = sorted((hashlib.md5(f"42:{k}".encode()).hexdigest(), k) for k, y in rows if y == label)
        assert [got[k] for _, k in mine] == list(range(len(mine)))


def test_best_cutoff_of_all(spark):
    pick = random.Random(2)
    rows = [(int(pick.random() < 0.3), round(pick.gauss(0, 1), 1)) for _ in range(300)]
    f1 = lambda t: 2 * sum(y for y, m in rows if m >= t) / (sum(m >= t for _, m in rows) + sum(y for y, _ in rows))
    want = max({m for _, m in rows}, key=lambda t: (f1(t), t))
    assert tuning.best_cutoff(spark.createDataFrame(rows, "label int, margin double")) == want
    assert tuning.best_cutoff(spark.createDataFrame([], "label int, margin double")) is None


def test_cutoff_report_keeps_the_default_rule(spark, sf0001):
    rows = {r.rule: r for r in tuning.choose_flag_cutoff(spark, sf0001).collect()}
    plain = evaluation.binary_metrics(spark, sf0001).first()
    assert set(rows) == {"default", "chosen"} and rows["default"].cutoff == 0
    assert (rows["default"].precision, rows["default"].recall, rows["default"].f1) == (plain.precision, plain.recall, plain.f1)


def test_tuning_chooses_one_value_per_model(spark, sf0001):
    rows = tuning.tune_models(spark, sf0001).collect()
    assert len(rows) == 6
    for name in {r.model for r in rows}:
        mine = [r for r in rows if r.model == name]
        best = min(mine, key=lambda r: (-r.mean_f1, r.value))
        assert [r.value for r in mine if r.chosen] == [best.value]
    assert all(0 <= r.mean_f1 <= 1 for r in rows)

"""Class weights, the exact stratified sample and the EXCEPT DISTINCT test set."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from toxlens.operators import sampling as S


def brute_force_sample(rows, fraction=0.8, seed=42):
    chosen = set()
    for label in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == label), key=lambda r: (hashlib.md5(f"{seed}:{r[0]}".encode()).hexdigest(), r[0]))
        chosen |= {r[0] for r in mine[: math.floor(len(mine) * fraction)]}
    return chosen


@pytest.mark.parametrize("prefix_len", [1, 2, 5])
def test_stratified_sample_matches_sort(spark, prefix_len):
    rnd = random.Random(prefix_len)
    rows = [(k, int(rnd.random() < 0.1)) for k in rnd.sample(range(10**9), 3000)] + [(7, 1), (8, 1)]
    df = spark.createDataFrame(rows, "row_no long, label int")
    flagged = S.with_training_flag(df, prefix_len=prefix_len)
    got = {r.row_no for r in flagged.where("is_train").collect()}
    assert got == brute_force_sample(rows)
    assert flagged.count() == len(rows)


def test_tiny_label_gets_no_training_rows(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "row_no long, label int")
    got = {r.row_no for r in S.with_training_flag(df).where("is_train").collect()}
    assert got == brute_force_sample([(1, 1), (2, 0), (3, 0)])


def test_holdout_except(spark):
    rows = [(1, "a", 0, True), (2, "a", 0, False), (3, "b", 0, False), (4, "b", 0, False), (5, "a", 1, False)]
    df = spark.createDataFrame(rows, "row_no long, clean_text string, label int, is_train boolean")
    assert sorted(r.row_no for r in S.holdout_except(df).collect()) == [3, 5]


def test_class_weights_sum_to_n(spark):
    df = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(100)], "row_no long, label int")
    w = S.with_class_weights(df, S.label_weights(df))
    assert w.agg({"class_weight": "sum"}).first()[0] == pytest.approx(100)
    only = spark.createDataFrame([(1, 0), (2, 0)], "row_no long, label int")
    assert {r.label: r.class_weight for r in S.label_weights(only).collect()} == {0: 0.5, 1: 1.0}

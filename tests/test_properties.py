"""Properties: results do not depend on partitioning; train and test are disjoint."""

from __future__ import annotations

import random

from toxlens.operators import features as FE
from toxlens.operators import metrics as E
from toxlens.operators import sampling as S
from toxlens.plans.flow import get_flow


def test_split_and_vocabulary_ignore_partitioning(spark, sf0001):
    docs = get_flow(spark, sf0001).documents()
    a = {r.row_no for r in S.with_training_flag(docs).where("is_train").collect()}
    b = {r.row_no for r in S.with_training_flag(docs.repartition(7)).where("is_train").collect()}
    assert a == b
    va = FE.fit_vocabulary(docs, min_df=2).collect()
    vb = FE.fit_vocabulary(docs.repartition(5), min_df=2).collect()
    assert sorted(va) == sorted(vb)


def test_auc_ignores_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 3), 0) for _ in range(2000)]
    df = spark.createDataFrame(rows, "label int, score double, prediction int")
    a = E.roc_auc(df).first().auc
    b = E.roc_auc(df.repartition(13)).first().auc
    assert abs(a - b) < 1e-12


def test_train_and_test_share_no_pair(spark, sf0001):
    flow = get_flow(spark, sf0001)
    train = {(r.clean_text, r.label) for r in flow.train_documents().collect()}
    test = flow.test_documents().collect()
    assert not train & {(r.clean_text, r.label) for r in test}
    assert len({(r.clean_text, r.label) for r in test}) == len(test)
